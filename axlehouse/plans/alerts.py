"""Alert reports: streaks, depot alert rates, vehicle health and time to service.

All reports first aggregate to one row per vehicle and day. Joins and windows by vehicle are
therefore bounded by the number of days, however many readings a tracker sends.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    rank,
    unix_date,
    when,
)

from axlehouse.functions.alert_rules import DAILY_AGGREGATES, DEFAULT_RULES, AlertRules
from axlehouse.functions.clock import event_date, week_start
from axlehouse.operators.sequences import assign_interval_groups
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.plans.workshop import get_latest_orders, get_service_days
from axlehouse.sources.datasets import read_table, read_tables


def vehicle_days(
    telemetry_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate readings per vehicle and day. ``alert_type`` is null on days without an alert."""
    return (
        telemetry_df.groupBy("vehicle_id", event_date())
        .agg(
            count("*").alias("readings"),
            F.max("event_ts").alias("last_event_ts"),
            *map(expr, DAILY_AGGREGATES),
        )
        .withColumn("alert_type", expr(rules.alert_type))
    )


def find_alert_days(
    telemetry_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return vehicle-days with an alert, ignoring readings with a null vehicle ID or timestamp."""
    return vehicle_days(filter_valid_readings(telemetry_df), rules).filter(
        "alert_type IS NOT NULL"
    )


def find_alert_streaks(
    telemetry_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive alert days and count the days that meet each condition."""
    days_per_condition = [
        count_if(expr(condition)).alias(f"{name.lower().replace(' ', '_')}_days")
        for name, condition in rules.day_conditions.items()
    ]
    next_day = date_add("event_date", 1)
    return (
        assign_interval_groups(
            find_alert_days(telemetry_df, rules),
            "vehicle_id",
            "event_date",
            reach=next_day,
        )
        .groupBy("vehicle_id", "spell")
        .agg(
            F.min("event_date").alias("streak_start"),
            F.max("event_date").alias("streak_end"),
            count("*").alias("alert_days"),
            *days_per_condition,
        )
        .drop("spell")
    )


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how long each vehicle's alerts persist."""
    return find_alert_streaks(read_table(spark, data_dir, "telemetry"))


def compute_depot_alert_rates(
    telemetry_df: DataFrame, vehicles_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of vehicle-days with an alert, per current depot and week."""
    previous_week_window = (
        Window.partitionBy("depot")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("alert_rate"))
    return (
        vehicle_days(filter_valid_readings(telemetry_df), rules)
        .join(get_current_attributes(vehicles_df, "depot"), "vehicle_id")
        .groupBy("depot", week_start("event_date"))
        .agg(
            count_distinct("vehicle_id").alias("vehicles"),
            count("*").alias("vehicle_days"),
            count("alert_type").alias("alert_days"),
        )
        .withColumn("alert_rate", col("alert_days") / col("vehicle_days"))
        .withColumn("previous_rate", F.max("alert_rate").over(previous_week_window))
        .withColumn("depot_rank", rank().over(rank_window))
    )


def depot_weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly alert rates across depots."""
    return compute_depot_alert_rates(
        *read_tables(spark, data_dir, "telemetry", "vehicles")
    )


def build_health_profiles(
    vehicles_df: DataFrame,
    telemetry_df: DataFrame,
    maintenance_df: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each registered vehicle with its reading, alert and work order totals."""
    alert_date = when(col("alert_type").isNotNull(), col("event_date"))
    telemetry_summary_df = (
        vehicle_days(telemetry_df, rules)
        .groupBy("vehicle_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.max("last_event_ts").alias("last_event_ts"),
            count(alert_date).alias("alert_days"),
            F.max(alert_date).alias("last_alert_date"),
        )
    )
    maintenance_summary_df = (
        get_latest_orders(
            maintenance_df,
            "vehicle_id",
            "service_date",
            "parts_cost_inr",
            "downtime_hours",
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("work_orders"),
            F.sum("parts_cost_inr").alias("parts_cost_inr"),
            F.sum("downtime_hours").alias("downtime_hours"),
            F.max("service_date").alias("last_service_date"),
        )
    )
    return (
        get_current_attributes(vehicles_df, "depot", "make", "model", "status")
        .join(telemetry_summary_df, "vehicle_id", "left")
        .join(maintenance_summary_df, "vehicle_id", "left")
        .fillna(
            0,
            [
                "readings",
                "alert_days",
                "work_orders",
                "parts_cost_inr",
                "downtime_hours",
            ],
        )
    )


def vehicle_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle combining its master data, readings, alerts and maintenance."""
    return build_health_profiles(
        *read_tables(spark, data_dir, "vehicles", "telemetry", "maintenance")
    )


def compute_service_lags(
    telemetry_df: DataFrame,
    maintenance_df: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each alert day with the last service before it and the first one on or after it."""
    alerts_df = find_alert_days(telemetry_df, rules).select(
        "vehicle_id", "event_date", "alert_type"
    )
    services_df = get_service_days(maintenance_df).withColumn(
        "event_date", col("service_date")
    )
    vehicle_window = Window.partitionBy("vehicle_id")
    epoch_day = unix_date("event_date")
    lookback_window = vehicle_window.orderBy(epoch_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    lookahead_window = vehicle_window.orderBy(epoch_day.desc())
    return (
        alerts_df.unionByName(services_df, allowMissingColumns=True)
        .withColumn(
            "previous_service_date", F.max("service_date").over(lookback_window)
        )
        .withColumn("next_service_date", F.min("service_date").over(lookahead_window))
        .filter("alert_type IS NOT NULL")
        .withColumn("days_to_service", datediff("next_service_date", "event_date"))
        .drop("service_date")
    )


def alert_to_service_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full alert history with the number of days until the vehicle's next service."""
    return compute_service_lags(
        *read_tables(spark, data_dir, "telemetry", "maintenance")
    )
