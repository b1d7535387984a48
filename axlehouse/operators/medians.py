"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, struct, when

from axlehouse.operators.joins import lookup_join

ACCURACY = 10_000


def with_median_candidate(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a low-cardinality copy of ``value_col`` with the same median per group.

    Spark's ``median`` holds all of a group's distinct values in one task. To limit memory use, a
    quantile sketch with bounded rank error finds lower and upper bounds for each large group's
    median. Clamping values to these bounds preserves the exact median and leaves about a
    thousandth of the values distinct. Small groups are not clamped. Null keys form groups too.
    """
    margin = 4 / ACCURACY
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], ACCURACY)
    keyed_df = df.withColumn("_group", struct(*keys))
    bounds_df = (
        keyed_df.groupBy("_group")
        .agg(bounds.alias("_bracket"), count(value_col).alias("_size"))
        .filter(col("_size") > ACCURACY)
    )
    lower = col("_bracket")[0]
    upper = col("_bracket")[1]
    clamped = when(col(value_col) < lower, lower).when(col(value_col) > upper, upper)
    return lookup_join(keyed_df, bounds_df, ["_group"], "left").select(
        *df.columns, clamped.otherwise(col(value_col)).alias(output_col)
    )
