"""Skew-resistant window operators.

A window partitioned only by key sorts that key's whole history in one task. These operators split
each key's rows into slices, process the slices independently, and then resolve slice boundaries
using only the first and last row of each slice.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from axlehouse.functions.clock import time_bucket

# Default slicing: by hour for time series and by line range for files.
SLICE = timedelta(hours=1)
LINE_SLICE_EXPR = "line_no DIV 100000"


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none.

    ``order_by`` must be unique within a key, and each value of ``slice_by`` must cover one
    contiguous range of that ordering.
    """
    return _with_neighbour(df, key, order_by, columns, slice_by, "previous", step=1)


def with_next(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the following row. See :func:`with_previous`."""
    return _with_neighbour(df, key, order_by, columns, slice_by, "next", step=-1)


def _with_neighbour(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    slice_by: Column,
    output_col: str,
    step: int,
) -> DataFrame:
    neighbour = lag(struct(*columns), step)
    # The slice comes first because keys tend to share a long prefix, which makes them slow to sort.
    slice_window = Window.partitionBy("_slice", key).orderBy(*order_by)
    is_trailing_boundary = lead("_slice", step).over(slice_window).isNull()
    windowed_df = df.withColumn("_slice", slice_by).withColumns(
        {output_col: neighbour.over(slice_window), "_far_edge": is_trailing_boundary}
    )
    is_leading_boundary = col(output_col).isNull()
    boundary_df = (
        windowed_df.filter(is_leading_boundary | col("_far_edge"))
        .withColumn(
            "_across", neighbour.over(Window.partitionBy(key).orderBy(*order_by))
        )
        .filter(is_leading_boundary)
        .select(*df.columns, col("_across").alias(output_col))
    )
    return (
        windowed_df.filter(~is_leading_boundary)
        .select(*df.columns, output_col)
        .unionByName(boundary_df)
    )


def repartition_by_slice(
    df: DataFrame, key: str, time_col: str, slice_width: timedelta = SLICE
) -> DataFrame:
    """Repartition by time slice and key so that :func:`aggregate_slices` need not shuffle ``df``.

    Its own shuffle would also carry each row's slice and a hash of it, which does not compress.
    """
    return df.repartition(time_bucket(time_col, slice_width), key)


def aggregate_slices(
    df: DataFrame,
    key: str,
    time_col: str,
    metrics: Mapping[str, Column],
    neighbour: Literal["previous", "next"] = "previous",
    slice_width: timedelta = SLICE,
) -> DataFrame:
    """Sum ``metrics`` per key and slice, keeping one of the slice's timestamps in ``time_col``.

    ``df`` must have one row per key and timestamp. A metric may reference the current row's columns
    and the adjacent row's, which are in the struct named by ``neighbour``. Each row is windowed
    once. Cross-slice contributions come from one summary per slice holding its first and last row.
    """
    value_cols = [name for name in df.columns if name != key]
    step = 1 if neighbour == "previous" else -1
    leading_agg, trailing_agg = (min_by, max_by)[::step]
    sliced_df, slice_window = _assign_time_slices(df, key, time_col, slice_width)
    # Lagging a whole struct would make the shuffle and the sort hold every value twice.
    neighbour_struct = struct(
        *[lag(name, step).over(slice_window).alias(name) for name in value_cols]
    )
    has_neighbour = isnotnull(col(neighbour)[time_col])
    inner_metrics = {
        f"_inner_{name}": when(has_neighbour, metric)
        for name, metric in metrics.items()
    }
    # Aggregating the boundary rows as structs makes Spark use a sort aggregate over the already
    # sorted slices, which needs no hash table.
    slice_summary_df = (
        sliced_df.withColumn(neighbour, neighbour_struct)
        .withColumns(inner_metrics)
        .groupBy("_cell", "_slice", key)
        .agg(
            *[F.sum(name).alias(name) for name in inner_metrics],
            trailing_agg(struct(*value_cols), time_col).alias("_far"),
            leading_agg(struct(*value_cols), time_col).alias("_near"),
        )
    )
    boundary_neighbour = lag("_far", step).over(
        Window.partitionBy(key).orderBy("_slice")
    )
    sum_exprs = [
        f"coalesce(_inner_{name} + {name}, _inner_{name}, {name}) AS {name}"
        for name in metrics
    ]
    boundary_df = slice_summary_df.select(
        key, *inner_metrics, "_near.*", boundary_neighbour.alias(neighbour)
    ).withColumns(dict(metrics))
    return boundary_df.selectExpr(key, time_col, *sum_exprs)


def filter_with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    condition: Column,
    slice_width: timedelta = SLICE,
) -> DataFrame:
    """Add the ``previous`` row as a struct and filter on ``condition``, which may reference it.

    ``df`` must have one row per key and timestamp. Each row is windowed once within its slice;
    only matching rows and slice boundary rows reach the second window.
    """
    previous = lag(struct(*[name for name in df.columns if name != key]))
    sliced_df, slice_window = _assign_time_slices(df, key, time_col, slice_width)
    neighbour_cols = {
        "previous": previous.over(slice_window),
        "_next": lead(time_col).over(slice_window),
    }
    is_boundary = isnull("previous") | isnull("_next")
    merge_window = Window.partitionBy(key, when(~is_boundary, col("_slice"))).orderBy(
        time_col
    )
    return (
        sliced_df.withColumns(neighbour_cols)
        .filter(is_boundary | condition)
        .select(
            *df.columns,
            coalesce("previous", previous.over(merge_window)).alias("previous"),
        )
        .filter(condition)
    )


def _assign_time_slices(
    df: DataFrame, key: str, time_col: str, slice_width: timedelta
) -> tuple[DataFrame, WindowSpec]:
    # Sorting by a hash first lets the 64-bit sort prefix resolve nearly every comparison.
    sliced_df = df.withColumn("_slice", time_bucket(time_col, slice_width))
    slice_window = Window.partitionBy("_cell", "_slice", key).orderBy(time_col)
    return sliced_df.withColumn("_cell", xxhash64("_slice", key)), slice_window


def with_position(
    df: DataFrame, key: str, order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add ``position``, a 0-based index per key. ``slice_by`` must increase with ``order_by``."""
    sliced_df = df.withColumn("_slice", slice_by)
    slice_offset = F.sum("count").over(Window.partitionBy(key).orderBy("_slice")) - col(
        "count"
    )
    offsets_df = (
        sliced_df.groupBy(key, "_slice")
        .count()
        .select(key, "_slice", slice_offset.alias("_before"))
    )
    slice_row_number = row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    return sliced_df.join(offsets_df, [key, "_slice"]).select(
        *df.columns, (col("_before") + slice_row_number - 1).alias("position")
    )


def assign_interval_groups(
    df: DataFrame, key: str, start_col: str, reach: Column
) -> DataFrame:
    """Add ``spell``, a group ID shared by a key's transitively overlapping intervals.

    An interval joins the preceding group if it starts at or before the ``reach`` (inclusive end)
    of any earlier interval. Pre-aggregate to one row per key and time bucket to bound the size of
    each window partition.
    """
    key_window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(reach).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _with_run_id(df, "spell", col(start_col) <= max_previous_end, key_window)


def find_flagged_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    flag_col: str,
    max_gap: timedelta,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    slice_width: timedelta = SLICE,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive flagged rows.

    ``df`` must have one row per key and timestamp. An unflagged row or a gap over ``max_gap`` ends
    a run. The result has ``run_start``, ``run_end`` and each column in ``agg_funcs``. The aggregate
    functions must support re-aggregating partial results, as ``sum`` and ``max`` do.
    """
    agg_exprs = [
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
    ]

    def continues_run(window: WindowSpec) -> Column:
        is_within_gap = col("run_start") <= lag("run_end").over(window) + lit(max_gap)
        return is_within_gap & (col(flag_col) == lag(flag_col).over(window))

    slice_window = Window.partitionBy(key, "_slice").orderBy("run_start")
    intervals_df = df.withColumns(
        {
            "_slice": time_bucket(time_col, slice_width),
            "run_start": col(time_col),
            "run_end": col(time_col),
        }
    ).withColumns(
        {
            "_opens": lag(time_col).over(slice_window).isNull(),
            "_closes": lead(time_col).over(slice_window).isNull(),
        }
    )
    partial_runs_df = (
        _with_run_id(intervals_df, "_piece", continues_run(slice_window), slice_window)
        .groupBy(key, "_slice", "_piece", flag_col)
        .agg(
            *agg_exprs,
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
        )
    )

    # Merge runs that touch a slice boundary in one window partition per key. The rest are complete.
    is_boundary = col("_opens") | col("_closes")
    candidate_runs_df = partial_runs_df.filter(col(flag_col) | is_boundary).withColumn(
        "_lane", when(~is_boundary, col("_slice"))
    )
    merge_window = Window.partitionBy(key, "_lane").orderBy("run_start")
    return (
        _with_run_id(
            candidate_runs_df,
            "_run",
            col("_opens") & continues_run(merge_window),
            merge_window,
        )
        .filter(flag_col)
        .groupBy(key, "_lane", "_run")
        .agg(*agg_exprs)
        .drop("_lane", "_run")
    )


def _with_run_id(
    df: DataFrame, output_col: str, continues_run: Column, window: WindowSpec
) -> DataFrame:
    """Add a run ID that increments at every row where ``continues_run`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn(output_col, when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn(output_col, F.sum(output_col).over(cumulative_window))
