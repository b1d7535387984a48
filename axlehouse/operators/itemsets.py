"""Frequent itemset mining with a maximum itemset size."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    try_divide,
)

from axlehouse.operators.joins import lookup_join
from axlehouse.storage import checkpoint_dataframe


def frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    max_size: int,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items that meet ``min_baskets`` and ``min_support``.

    Each row of ``df`` pairs a basket with a non-null item. The result has the sorted ``items``,
    the ``baskets`` count and ``support``, the fraction of all baskets containing the itemset.

    As in Apriori (Agrawal and Srikant, 1994), only frequent itemsets are extended, one item at a
    time. Spark ML's FP-growth has no size limit, so a few dozen items that always co-occur would
    produce billions of itemsets. Infrequent items are pruned before baskets are aggregated, which
    bounds basket size by the number of frequent items. Identical baskets are deduplicated and
    weighted by their count.
    """
    basket_items = checkpoint_dataframe(df.select(*basket_cols, item_col).distinct())
    num_baskets = basket_items.select(*basket_cols).distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(min_support * num_baskets)
    )

    frequent_items = (
        basket_items.groupBy(item_col)
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    levels = [frequent_items.select(array(item_col).alias("items"), "baskets")]
    # Each row holds a frequent prefix and the remaining basket items that could extend it.
    prefixes = _extend_itemsets(
        lookup_join(
            basket_items, frequent_items.select(item_col), [item_col], "left_semi"
        )
        .groupBy(*basket_cols)
        .agg(array_sort(collect_list(item_col)).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("weight"))
        .withColumn("items", F.slice("rest", 1, 0))
    )
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(
            checkpoint_dataframe(prefixes.filter(F.size("rest") > 0))
        )
        level = (
            candidates.groupBy("items")
            .agg(F.sum("weight").alias("baskets"))
            .filter(is_frequent)
        )
        levels.append(level)
        if size < max_size:
            prefixes = lookup_join(
                candidates, level.select("items"), ["items"], "left_semi"
            )
    return reduce(DataFrame.unionByName, levels).withColumn(
        "support", try_divide("baskets", lit(num_baskets))
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Explode ``rest``, appending each item to ``items`` and keeping later items in ``rest``."""
    return prefixes.select("*", posexplode("rest")).selectExpr(
        "array_append(items, col) AS items",
        "slice(rest, pos + 2, size(rest)) AS rest",
        "weight",
    )
