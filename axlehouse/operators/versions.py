"""Operators for versioned records: deduplication, upsert and diff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from axlehouse.operators.joins import split_by_keys


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return ``columns`` from each key's latest row, plus ``agg_exprs`` over all the key's rows.

    ``order_by`` must order the rows without ties. Rows with a null key are dropped, or kept
    individually if ``keep_null_keys`` is set. Using an aggregate instead of a ranking window means
    each task shuffles only one candidate per key, however many versions the key has.
    """
    sort_key = struct(*order_by)
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if keep_null_keys:
        grouped = df.groupBy(*keys, when(~has_key, sort_key).alias("_alone"))
    else:
        grouped = df.filter(has_key).groupBy(*keys)
    latest_df = grouped.agg(
        max_by(struct(*columns), sort_key).alias("_latest"), *agg_exprs
    ).drop("_alone")
    return latest_df.select(
        *["_latest.*" if name == "_latest" else name for name in latest_df.columns]
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``, keeping each key's entire latest row by ``order_by``.

    ``merge_action`` indicates whether a row's key was in both inputs (``updated``), in the source
    only (``inserted``) or in the target only (``kept``), and ``merged_rows`` counts its source
    rows. Precedence depends on ``order_by`` rather than arrival order, so the same records are
    selected however the source is batched, reordered or replayed. Target-only rows pass through
    without deduplication.
    """
    matched_df, unmatched_df = split_by_keys(target_df, source_df, [key])
    combined_df = matched_df.withColumn("_is_new", lit(False)).unionByName(
        source_df.select(*target_df.columns, lit(True).alias("_is_new"))
    )
    merge_action = (
        when(bool_and("_is_new"), "inserted")
        .when(bool_or("_is_new"), "updated")
        .otherwise("kept")
    )
    value_cols = [name for name in target_df.columns if name != key]
    agg_exprs = [
        merge_action.alias("merge_action"),
        count_if("_is_new").alias("merged_rows"),
    ]
    return latest_per_key(
        combined_df, [key], order_by, value_cols, agg_exprs, keep_null_keys=True
    ).unionByName(
        unmatched_df.selectExpr("*", "'kept' AS merge_action", "0L AS merged_rows")
    )


def diff_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``before_df`` into ``after_df``.

    Both inputs must have one row per key. For updates, ``changed_columns`` lists the ``columns``
    that differ under null-safe comparison.
    """
    old_df = before_df.select(*keys, struct(*columns).alias("_old"))
    new_df = after_df.select(*keys, struct(*columns).alias("_new"))
    changed_cols = [
        expr(f"if(_old.{name} <=> _new.{name}, NULL, '{name}')") for name in columns
    ]
    change_type = (
        when(col("_old").isNull(), "INSERT")
        .when(col("_new").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .filter("NOT (_old <=> _new)")
        .select(
            *keys,
            change_type.alias("change_type"),
            when(change_type == "UPDATE", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
