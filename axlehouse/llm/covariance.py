"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

The concentration steps (C-steps) follow Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999), with ridge regularization as in Boudt et al.,
"The Minimum Regularized Covariance Determinant Estimator" (2020).

Each C-step needs the moments of the points nearest to the current estimate. Instead of sorting a
group, it aggregates the moments into narrow distance buckets and accumulates them nearest first.
This reduces a group of any size to a bounded number of rows before the shuffle. The estimates stay
in a DataFrame, where column expressions compute each covariance's Cholesky factor.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    row_number,
    sqrt,
)

from axlehouse.operators.joins import choose_join_strategy, lookup_join
from axlehouse.storage import checkpoint_dataframe

# Distance buckets per unit of ln(1 + squared distance). The cutoff bucket is weighted pro rata.
SHELLS = 64
# The C-steps have converged once no group's log-determinant decreases by more than this.
TOLERANCE = 0.01
REWEIGHTING_CONFIDENCE = 0.975


def with_robust_distances(
    df: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Add the Mahalanobis ``distance`` of each ``vector`` from the MCD estimate of its ``group``.

    MCD fits the ``support`` fraction of a group's distinct vectors with the smallest covariance
    determinant, so it tolerates an outlier fraction of up to ``1 - support``. The squares of
    ``min_stddevs`` are added to the variances. A null vector gets a null distance.
    """
    builder = _VectorSqlBuilder(min_stddevs)
    points = df.filter("vector IS NOT NULL").select("group", "vector").distinct()
    estimates = minimum_covariance_determinant(points, min_stddevs, support)
    joined = lookup_join(df, estimates, ["group"], "left")
    return builder.measured(joined).select(
        *df.columns, sqrt("squared").alias("distance")
    )


def minimum_covariance_determinant(
    points: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Fit the reweighted mean ``m<i>``, Cholesky factor ``l<i>_<j>`` and ``log_det`` per ``group``.

    Two initial estimates are refined together: the sample mean and covariance, and the median with
    a diagonal IQR-based covariance. The one with the smaller final determinant is selected.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    builder = _VectorSqlBuilder(min_stddevs)
    points = checkpoint_dataframe(points)
    estimates = checkpoint_dataframe(builder.starts(points))
    # The estimates keep the same row count and schema, so choose the join strategy only once.
    join = choose_join_strategy(estimates)

    def compute_distances(current_estimates: DataFrame) -> DataFrame:
        return builder.measured(join(points, current_estimates, ["group"], "inner"))

    while True:
        estimates = checkpoint_dataframe(
            builder.concentrated(compute_distances(estimates), support)
        )
        if (
            estimates.filter(col("least_before") - col("log_det") > TOLERANCE).count()
            == 0
        ):
            break

    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    best_estimates = estimates.withColumn("place", rank).filter("place = 1")
    threshold = chi_square_quantile(REWEIGHTING_CONFIDENCE, builder.size)
    inliers = compute_distances(best_estimates).filter(col("squared") <= threshold)
    return builder.factored(
        builder.summed(inliers, "group"), REWEIGHTING_CONFIDENCE, "group"
    )


class _VectorSqlBuilder:
    """SQL builder for fixed-length vectors. Moment columns are ``n``, ``s<i>`` and ``s<i>_<j>``."""

    def __init__(self, min_stddevs: Sequence[float]):
        self.least_spreads = min_stddevs
        self.size = len(min_stddevs)
        self.axes = range(self.size)
        self.cells = [(i, j) for i in self.axes for j in range(i + 1)]
        self.moments = {
            "n": "1D",
            **{f"s{i}": f"vector[{i}]" for i in self.axes},
            **{f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self.cells},
        }

    def summed(self, points: DataFrame, *keys: str) -> DataFrame:
        sums = (expr(f"sum({term}) AS {name}") for name, term in self.moments.items())
        return points.groupBy(*keys).agg(*sums)

    def starts(self, points: DataFrame) -> DataFrame:
        classical_estimates = self.factored(
            self.summed(points, "group"), 1, "group"
        ).drop("log_det")
        quartiles = (
            expr(
                f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 1000) AS q{i}"
            )
            for i in self.axes
        )
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        stddevs = [
            f"hypot((q{i}[2] - q{i}[0]) / 1.349, {self.least_spreads[i]})"
            for i in self.axes
        ]
        median_estimates = (
            points.groupBy("group")
            .agg(*quartiles)
            .selectExpr(
                "group",
                *(f"q{i}[1] AS m{i}" for i in self.axes),
                *(
                    f"{stddevs[i] if i == j else '0D'} AS l{i}_{j}"
                    for i, j in self.cells
                ),
            )
        )
        return (
            classical_estimates.withColumn("start", lit(0))
            .unionByName(median_estimates.withColumn("start", lit(1)))
            .withColumns(dict.fromkeys(["least_before", "log_det"], lit(math.inf)))
        )

    def measured(self, df: DataFrame) -> DataFrame:
        """Add each row's ``squared`` Mahalanobis distance, computed by forward substitution."""
        whitened_exprs = (
            f"(vector[{i}] - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i}"
            f" AS z{i}"
            for i in self.axes
        )
        squared_distance = " + ".join(f"z{i} * z{i}" for i in self.axes)
        return df.selectExpr("*", *whitened_exprs, f"{squared_distance} AS squared")

    def concentrated(self, distances: DataFrame, support: float) -> DataFrame:
        """Run one C-step: re-estimate from the nearest ``support`` fraction of the points."""
        keys = ["group", "start", "least_before"]
        bucketed = distances.withColumns(
            {
                "shell": floor(log1p("squared") * SHELLS),
                "least_before": least("least_before", "log_det"),
            }
        )
        window = Window.partitionBy("group", "start")
        support_size = ceil(F.sum("n").over(window) * support)
        preceding_count = F.sum("n").over(window.orderBy("shell")) - col("n")
        support_moments = (
            self.summed(bucketed, *keys, "shell")
            .withColumn(
                "share", least((support_size - preceding_count) / col("n"), lit(1.0))
            )
            .filter("share > 0")
            .groupBy(keys)
            .agg(*(expr(f"sum(share * {name}) AS {name}") for name in self.moments))
        )
        return self.factored(support_moments, support, *keys)

    def factored(self, moments: DataFrame, fraction: float, *keys: str) -> DataFrame:
        """Compute the mean, Cholesky factor and log-determinant from ``moments``.

        The moments cover the nearest ``fraction`` of the points, so a consistency correction
        scales the covariance to account for the truncated tails.
        """
        correction = 1.0
        if fraction < 1:
            correction = fraction / chi_square_cdf(
                chi_square_quantile(fraction, self.size), self.size + 2
            )
        cholesky_exprs = []
        for i, j in self.cells:
            residual = f"{correction}D * (s{i}_{j} / n - m{i} * m{j})"
            residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            diagonal = f"sqrt({residual} + {self.least_spreads[i] ** 2}D)"
            cholesky_exprs.append(
                f"{diagonal if i == j else f'({residual}) / l{j}_{j}'} AS l{i}_{j}"
            )
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        mean_exprs = (f"s{i} / n AS m{i}" for i in self.axes)
        return moments.selectExpr(
            *keys, *mean_exprs, *cholesky_exprs, f"{log_det} AS log_det"
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    total = term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    for k in count(1):
        term *= x / (shape + k)
        if total + term == total:
            return total
        total += term


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high
