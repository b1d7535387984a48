"""Means and covariances from sums that roll up from vehicles to models without a second scan."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build count, sum and sum-of-products aggregates. ``columns`` must not contain nulls."""
    return [expr(f"sum({term}) AS {name}") for name, term in _terms(columns).items()]


def pool_moments(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that combine the moments of several groups."""
    return [F.sum(name).alias(name) for name in _terms(columns)]


def blend_moments(
    columns: Sequence[str], prior_col: str, prior_readings: int
) -> list[Column]:
    """Add the moments in struct ``prior_col``, scaled to ``prior_readings``, to each row's own."""
    return [
        expr(
            f"{name} + {prior_readings} * {prior_col}.{name} / {prior_col}.readings"
        ).alias(name)
        for name in _terms(columns)
    ]


def mean(name: str) -> Column:
    """Return a column's mean from its aggregated moments."""
    return expr(f"sum_{name} / readings")


def mean_product(a: str, b: str) -> Column:
    """Return the mean of the product of ``a`` and ``b``."""
    return expr(f"sum_{min(a, b)}_{max(a, b)} / readings")


def covariance(a: str, b: str) -> Column:
    """Return the population covariance of ``a`` and ``b``."""
    return mean_product(a, b) - mean(a) * mean(b)


def _terms(columns: Sequence[str]) -> dict[str, str]:
    terms = {"readings": "1"} | {f"sum_{name}": name for name in columns}
    for a, b in combinations_with_replacement(sorted(columns), 2):
        terms[f"sum_{a}_{b}"] = f"double({a}) * {b}"
    return terms
