"""Engine temperature reports: overheating, drift, service effects and threshold backtesting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.clock import event_date, time_bucket
from axlehouse.functions.sensors import MAX_PLAUSIBLE_TEMP_C
from axlehouse.operators.joins import join_nearby_days, lookup_join
from axlehouse.operators.sequences import find_flagged_runs
from axlehouse.plans.driving import MAX_GAP, filter_valid_readings
from axlehouse.plans.workshop import get_service_days, visits
from axlehouse.sources.datasets import read_table, read_tables


def _filter_temperature_readings(telemetry_df: DataFrame) -> DataFrame:
    return filter_valid_readings(telemetry_df).filter("engine_temp_c IS NOT NULL")


def detect_overheat_episodes(
    telemetry_df: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Find runs of high-temperature readings, ending at a normal reading or a gap over ``max_gap``.

    With slices of width ``max_gap``, any reading that could interrupt a run shares a slice with a
    high-temperature reading. The other slices, the vast majority, are filtered out before sorting.
    """
    join_keys = ["vehicle_id", "slice"]
    readings_df = (
        _filter_temperature_readings(telemetry_df)
        .select("vehicle_id", "event_ts", "engine_temp_c", "coolant_ok")
        .withColumn("slice", time_bucket("event_ts", max_gap))
    )
    overheat_slices_df = readings_df.filter(rules.is_hot).select(*join_keys).distinct()
    deduplicated_df = (
        lookup_join(readings_df, overheat_slices_df, join_keys, "left_semi")
        .groupBy("vehicle_id", "event_ts")
        .agg(
            bool_or(expr(rules.is_hot)).alias("is_hot"),
            lit(1).alias("moments"),
            F.max("engine_temp_c").alias("peak_temp_c"),
            bool_or(expr("coolant_ok IS FALSE")).alias("coolant_fault"),
        )
    )
    agg_funcs = {"moments": F.sum, "peak_temp_c": F.max, "coolant_fault": bool_or}
    runs_df = find_flagged_runs(
        deduplicated_df, "vehicle_id", "event_ts", "is_hot", max_gap, agg_funcs
    )
    return runs_df.withColumnsRenamed(
        {"run_start": "episode_start", "run_end": "episode_end"}
    )


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheating episodes with their start, end, peak temperature and coolant state."""
    return detect_overheat_episodes(read_table(spark, data_dir, "telemetry"))


def compute_temperature_drift(
    telemetry_df: DataFrame, baseline_days: int = 14
) -> DataFrame:
    """Compare each vehicle's daily mean temperature with a rolling mean of the preceding days."""
    baseline_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        filter_valid_readings(telemetry_df)
        .filter(col("engine_temp_c") <= MAX_PLAUSIBLE_TEMP_C)
        .groupBy("vehicle_id", event_date())
        .agg(avg("engine_temp_c").alias("avg_temp"))
        .select(
            "*",
            count("*").over(baseline_window).alias("baseline_days"),
            avg("avg_temp").over(baseline_window).alias("baseline_temp"),
        )
        .withColumn("temp_ratio", try_divide("avg_temp", "baseline_temp"))
    )


def engine_temp_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engine temperature drift to identify upward trends before they trigger alerts."""
    return compute_temperature_drift(read_table(spark, data_dir, "telemetry"))


def compute_service_effects(
    maintenance_df: DataFrame,
    telemetry_df: DataFrame,
    window_days: int = 7,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare temperatures in the ``window_days`` before and after a visit, excluding its date."""
    daily_df = (
        _filter_temperature_readings(telemetry_df)
        .groupBy("vehicle_id", event_date())
        .agg(
            count("*").alias("readings"),
            F.sum("engine_temp_c").alias("temp_sum"),
            count_if(expr(rules.is_hot)).alias("high_temp"),
        )
    )
    periods = {"before": col("offset_days") < 0, "after": col("offset_days") > 0}

    def sum_for_period(column: str, period: str) -> Column:
        return F.sum(when(periods[period], col(column)).otherwise(0))

    def compute_mean_temp(period: str) -> Column:
        return try_divide(
            sum_for_period("temp_sum", period), sum_for_period("readings", period)
        )

    day_offsets = range(-window_days, window_days + 1)
    nearby_days_df = join_nearby_days(
        visits(maintenance_df),
        daily_df,
        "vehicle_id",
        "service_date",
        "event_date",
        day_offsets,
    )
    return (
        nearby_days_df.filter("offset_days <> 0")
        .groupBy("vehicle_id", "service_date", "work_type")
        .agg(
            *[
                sum_for_period("readings", period).alias(f"readings_{period}")
                for period in periods
            ],
            *[
                compute_mean_temp(period).alias(f"avg_temp_{period}")
                for period in periods
            ],
            *[
                sum_for_period("high_temp", period).alias(f"high_temp_{period}")
                for period in periods
            ],
        )
    )


def service_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engine temperatures in the week before and the week after each service."""
    return compute_service_effects(
        *read_tables(spark, data_dir, "maintenance", "telemetry")
    )


def backtest_temperature_limits(
    telemetry_df: DataFrame,
    maintenance_df: DataFrame,
    limits_c: Sequence[int] = range(90, 121),
    horizon_days: int = 7,
) -> DataFrame:
    """Evaluate how well each temperature threshold predicts a service in the next ``horizon_days``.

    ``precision`` is the fraction of alerting vehicle-days followed by a service. ``recall`` is the
    fraction of vehicle-days followed by a service that had an alert. Days whose horizon extends
    past the end of the maintenance log are excluded.
    """
    last_complete_day = maintenance_df.agg(
        date_sub(F.max("service_date"), horizon_days)
    ).scalar()
    daily_peaks_df = (
        _filter_temperature_readings(telemetry_df)
        .groupBy("vehicle_id", event_date())
        .agg(ceil(F.max("engine_temp_c")).alias("peak"))
    )
    services_df = get_service_days(maintenance_df).withColumn(
        "event_date", col("service_date")
    )
    lookahead_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1, horizon_days)
    )
    outcomes_df = (
        daily_peaks_df.unionByName(services_df, allowMissingColumns=True)
        .withColumn("is_serviced", count("service_date").over(lookahead_window) > 0)
        .filter(isnotnull("peak") & (col("event_date") <= last_complete_day))
        .groupBy("peak")
        .agg(count("*").alias("days"), count_if("is_serviced").alias("serviced"))
    )
    alert_days = expr("sum(if(peak > limit_c, days, 0))")
    true_positives = expr("sum(if(peak > limit_c, serviced, 0))")
    return (
        outcomes_df.withColumn("limit_c", explode(lit(list(limits_c))))
        .groupBy("limit_c")
        .agg(
            alert_days.alias("alert_days"),
            true_positives.alias("followed_by_service"),
            try_divide(true_positives, alert_days).alias("precision"),
            try_divide(true_positives, F.sum("serviced")).alias("recall"),
        )
        .orderBy("limit_c")
    )


def temp_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision-recall trade-off for alternative temperature alert thresholds."""
    return backtest_temperature_limits(
        *read_tables(spark, data_dir, "telemetry", "maintenance")
    )
