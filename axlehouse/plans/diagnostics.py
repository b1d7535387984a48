"""Diagnostic summaries for post-load checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lit,
    spark_partition_id,
)

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.sensors import FULL_TANK_PCT, MAX_PLAUSIBLE_TEMP_C
from axlehouse.plans.reporting import build_daily_fact
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.schemas import READING_SCHEMA
from axlehouse.sources.datasets import read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    count_dfs = [
        read_table(spark, data_dir, table_name).agg(
            lit(table_name).alias("table_name"), count("*").alias("row_count")
        )
        for table_name in ("vehicles", "maintenance", "telemetry_raw", "telemetry")
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def vehicles_per_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested vehicle rows and current vehicles per depot, highest row count first.

    Every snapshot ingests each vehicle again, which is why the two counts differ so much.
    """
    vehicles_df = read_table(spark, data_dir, "vehicles")
    ingested_df = vehicles_df.selectExpr("depot", "false AS is_current")
    current_df = get_current_attributes(vehicles_df, "depot").selectExpr(
        "depot", "true AS is_current"
    )
    return (
        ingested_df.unionByName(current_df)
        .groupBy("depot")
        .agg(
            count_if(~col("is_current")).alias("vehicle_count"),
            count_if("is_current").alias("current_count"),
        )
        .orderBy(desc("vehicle_count"))
    )


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's mean engine temperature and maximum speed, hottest first."""
    # Round to ten decimals first so that floating-point summation order cannot affect rounding ties.
    mean_temp = F.round(F.round(avg("engine_temp_c"), 10), 2)
    return (
        read_table(spark, data_dir, "telemetry")
        .groupBy("vehicle_id")
        .agg(mean_temp.alias("avg_temp"), F.max("speed_kmph").alias("max_speed"))
        .orderBy(desc_nulls_first("avg_temp"), "vehicle_id")
    )


def telemetry_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest reading."""
    return read_table(spark, data_dir, "telemetry").agg(
        F.max("event_ts").alias("latest_event_ts")
    )


def fleet_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak temperature, lowest fuel and most harsh braking events of any vehicle-day."""
    return build_daily_fact(read_table(spark, data_dir, "telemetry")).agg(
        F.max("max_engine_temp_c").alias("hottest_temp"),
        F.min("min_fuel_pct").alias("lowest_fuel"),
        F.max("harsh_braking_events").alias("most_braking_events"),
    )


def warm_days_preview(
    spark: SparkSession, data_dir: str, threshold_c: float = 90, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` vehicle-days with an engine temperature above ``threshold_c``."""
    return (
        build_daily_fact(read_table(spark, data_dir, "telemetry"))
        .filter(col("max_engine_temp_c") > threshold_c)
        .orderBy(asc_nulls_last("vehicle_id"), asc_nulls_last("event_date"))
        .limit(limit)
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an implausibly high fuel level or temperature, highest fuel first."""
    # A stuck gauge repeats one value and skews the sort. The second key spreads its rows over tasks.
    return (
        read_table(spark, data_dir, "telemetry")
        .filter(
            (col("fuel_pct") > FULL_TANK_PCT)
            | (col("engine_temp_c") > MAX_PLAUSIBLE_TEMP_C)
        )
        .select(*READING_SCHEMA.names)
        .orderBy(desc_nulls_first("fuel_pct"), spark_partition_id())
    )


def anomalous_days(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """List vehicle-days with harsh braking, overheating or fuel stuck above full, newest first."""
    alert_conditions = {
        name: expr(condition) for name, condition in rules.day_conditions.items()
    }
    is_gauge_stuck = col("min_fuel_pct") > FULL_TANK_PCT
    return (
        build_daily_fact(read_table(spark, data_dir, "telemetry"), rules)
        .filter(
            alert_conditions["High Temp"]
            | alert_conditions["Harsh Braking"]
            | is_gauge_stuck
        )
        .select(
            "vehicle_id",
            "event_date",
            "harsh_braking_events",
            "max_engine_temp_c",
            "min_fuel_pct",
        )
        .orderBy(desc_nulls_first("event_date"), "vehicle_id")
    )


def get_latest_runs(runs_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently scheduled entries of a run log."""
    return runs_df.orderBy(desc("scheduled_time"), "task_name", desc("batch_id")).limit(
        limit
    )


def recent_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent scheduled task runs."""
    return get_latest_runs(read_table(spark, data_dir, "task_runs"))
