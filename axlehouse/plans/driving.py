"""Driving reports derived from consecutive readings: trips, distance, idling and fuel.

Telemetry is skewed: one tracker may send a third of all readings. To avoid sorting a vehicle's
readings in one task, reports deduplicate with an aggregate and then process each time slice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from axlehouse.functions.clock import event_date, interval_seconds, time_bucket
from axlehouse.functions.geo import has_fix, haversine_km
from axlehouse.functions.sensors import in_range
from axlehouse.operators.joins import lookup_join
from axlehouse.operators.sequences import (
    repartition_by_slice,
    assign_interval_groups,
    aggregate_slices,
    filter_with_previous,
)
from axlehouse.plans.vehicles import get_vehicle_make_models
from axlehouse.sources.datasets import read_table, read_tables
from axlehouse.storage import checkpoint_dataframe

# A tracker is considered offline if the gap between its readings exceeds this.
MAX_GAP = timedelta(minutes=30)

# Normal driving does not change the fuel level by this much between two readings.
FUEL_JUMP_PCT = 20


def filter_valid_readings(telemetry_df: DataFrame) -> DataFrame:
    """Return readings with a non-null vehicle ID and timestamp."""
    return telemetry_df.filter("vehicle_id IS NOT NULL AND event_ts IS NOT NULL")


def _deduplicate_readings(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by vehicle and timestamp, keeping the row that sorts first by ``columns``."""
    deduplicated_df = readings_df.groupBy("event_ts", "vehicle_id").agg(
        F.min(struct(*columns)).alias("least")
    )
    return deduplicated_df.select("vehicle_id", "event_ts", "least.*")


def _is_within_gap(max_gap: timedelta) -> Column:
    return col("event_ts") - col("previous.event_ts") <= lit(max_gap)


def _distance_from_previous_km() -> Column:
    return haversine_km(
        *map(col, ["previous.gps_lat", "previous.gps_lon", "gps_lat", "gps_lon"])
    )


def sessionize_trips(
    telemetry_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Sessionize each vehicle's readings into trips, splitting at gaps longer than ``max_gap``.

    A slice of width ``max_gap`` cannot contain such a gap. Each slice is therefore pre-aggregated,
    and only the slice summaries are sorted and merged into trips.
    """
    slice_summary_df = (
        filter_valid_readings(telemetry_df)
        .groupBy("vehicle_id", time_bucket("event_ts", max_gap))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("readings"),
            F.sum("speed_kmph").alias("speed_sum"),
            count("speed_kmph").alias("speed_count"),
            F.max("speed_kmph").alias("max_speed_kmph"),
            count_if("harsh_braking").alias("harsh_braking_events"),
        )
    )
    return (
        assign_interval_groups(
            slice_summary_df,
            "vehicle_id",
            "first_ts",
            reach=col("last_ts") + lit(max_gap),
        )
        .groupBy("vehicle_id", "spell")
        .agg(
            F.min("first_ts").alias("trip_start"),
            F.max("last_ts").alias("trip_end"),
            F.sum("readings").alias("readings"),
            try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias(
                "avg_speed_kmph"
            ),
            F.max("max_speed_kmph").alias("max_speed_kmph"),
            F.sum("harsh_braking_events").alias("harsh_braking_events"),
        )
        .drop("spell")
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips with speed and braking metrics."""
    return sessionize_trips(read_table(spark, data_dir, "telemetry"))


def compute_daily_distances(
    telemetry_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Sum distances between consecutive GPS fixes, assigning each segment to the day it ends."""
    gps_fixes_df = _deduplicate_readings(
        filter_valid_readings(telemetry_df).filter(has_fix()), "gps_lat", "gps_lon"
    )
    gps_fixes_df = repartition_by_slice(gps_fixes_df, "vehicle_id", "event_ts")
    is_valid_segment = _is_within_gap(max_gap)
    metrics = {
        "fixes": lit(1),
        "hops": when(is_valid_segment, 1).otherwise(0),
        "distance_km": when(is_valid_segment, _distance_from_previous_km()).otherwise(
            0.0
        ),
    }
    return (
        aggregate_slices(gps_fixes_df, "vehicle_id", "event_ts", metrics)
        .groupBy("vehicle_id", event_date())
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's daily distance, computed from its GPS track."""
    return compute_daily_distances(read_table(spark, data_dir, "telemetry"))


def compute_idle_time(
    telemetry_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute daily observed and idle seconds. A reading's state lasts until the next reading."""
    idle_states_df = (
        filter_valid_readings(telemetry_df)
        .groupBy("vehicle_id", "event_ts")
        .agg(bool_or(expr("speed_kmph = 0 AND rpm > 0")).alias("is_idle"))
    )
    gap = col("next.event_ts") - col("event_ts")
    duration = when(gap <= lit(max_gap), gap)
    metrics = {"observed": duration, "idle": when(col("is_idle"), duration)}
    return (
        aggregate_slices(
            idle_states_df, "vehicle_id", "event_ts", metrics, neighbour="next"
        )
        .groupBy("vehicle_id", event_date())
        .agg(
            *[
                interval_seconds(F.sum(name)).alias(f"{name}_seconds")
                for name in metrics
            ]
        )
        .fillna(0.0, ["observed_seconds", "idle_seconds"])
        .withColumn("idle_share", try_divide("idle_seconds", "observed_seconds"))
    )


def daily_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each vehicle was stationary with its engine running, per day."""
    return compute_idle_time(read_table(spark, data_dir, "telemetry"))


def detect_fuel_jumps(
    telemetry_df: DataFrame,
    min_change_pct: float = FUEL_JUMP_PCT,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Detect fuel changes of at least ``min_change_pct``. Drops must occur within ``max_gap``."""
    fuel_levels_df = (
        filter_valid_readings(telemetry_df)
        .filter(in_range("fuel_pct"))
        .groupBy("vehicle_id", "event_ts")
        .agg(F.min("fuel_pct").alias("fuel_pct"))
    )
    change = col("fuel_pct") - col("previous.fuel_pct")
    # Round to six decimals so that floating-point error cannot affect changes exactly at the
    # threshold. Rounding is slow, so a cheaper check first excludes changes well below it.
    meets_threshold = (F.abs(change) > min_change_pct - 1) & (
        F.abs(F.round(change, 6)) >= min_change_pct
    )
    is_jump = meets_threshold & ((change > 0) | _is_within_gap(max_gap))
    return filter_with_previous(
        fuel_levels_df, "vehicle_id", "event_ts", is_jump
    ).select(
        "vehicle_id",
        "event_ts",
        when(change > 0, "refuel").otherwise("sudden_drop").alias("jump_type"),
        col("previous.event_ts").alias("previous_ts"),
        col("previous.fuel_pct").alias("previous_pct"),
        "fuel_pct",
        F.round(change, 6).alias("change_pct"),
    )


def fuel_level_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refuelling, and sudden losses that suggest a leak or theft."""
    return detect_fuel_jumps(read_table(spark, data_dir, "telemetry"))


def compute_fuel_consumption(
    telemetry_df: DataFrame, vehicles_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute percent of a tank used per 100 km, for each vehicle and its current make and model.

    A segment counts only if both ends have a GPS fix and a fuel level, with no fuel jump between.
    """
    readings_df = filter_valid_readings(telemetry_df).filter(
        has_fix() & expr(in_range("fuel_pct"))
    )
    gps_fixes_df = _deduplicate_readings(readings_df, "gps_lat", "gps_lon", "fuel_pct")
    fuel_used = col("previous.fuel_pct") - col("fuel_pct")
    is_gradual = (F.abs(fuel_used) < FUEL_JUMP_PCT - 1) | (
        F.abs(F.round(fuel_used, 6)) < FUEL_JUMP_PCT
    )
    is_valid_segment = _is_within_gap(max_gap) & is_gradual
    metrics = {
        "distance_km": when(is_valid_segment, _distance_from_previous_km()),
        "fuel_used_pct": when(is_valid_segment, fuel_used),
    }
    vehicle_totals_df = checkpoint_dataframe(
        aggregate_slices(gps_fixes_df, "vehicle_id", "event_ts", metrics)
        .groupBy("vehicle_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .filter("distance_km IS NOT NULL")
        .join(get_vehicle_make_models(vehicles_df), "vehicle_id")
    )
    model_consumption_df = vehicle_totals_df.groupBy("kind").agg(
        expr(
            "try_divide(100 * sum(fuel_used_pct), sum(distance_km)) AS model_pct_per_100km"
        )
    )
    return lookup_join(vehicle_totals_df, model_consumption_df, ["kind"]).selectExpr(
        "vehicle_id",
        "kind.*",
        "distance_km",
        "fuel_used_pct",
        "try_divide(100 * fuel_used_pct, distance_km) AS pct_per_100km",
        "model_pct_per_100km",
    )


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's fuel consumption with the average for its make and model."""
    return compute_fuel_consumption(
        *read_tables(spark, data_dir, "telemetry", "vehicles")
    )
