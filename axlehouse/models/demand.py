"""Forecast weekly workshop orders for each work type.

The forecast combines moving averages with different window lengths. Each is weighted by the inverse
of its historical squared error for that work type (Bates and Granger, 1969), so stable demand
favours long windows and changing demand favours short ones. The result is clamped to within one
standard error of the recent average, so a one-off spike months ago cannot inflate it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from axlehouse.plans.workshop import get_latest_orders
from axlehouse.sources.datasets import read_table
from axlehouse.storage import checkpoint_dataframe

# The Monday on which the forecast starts.
DEFAULT_START = date(2024, 12, 2)

RECENT_WEEKS = 8
AVERAGE_WEEKS = (4, RECENT_WEEKS, 13, 26)
# Half-life of the exponential decay used to weight each moving average's historical errors.
HALF_LIFE_WEEKS = 26


def weekly_orders(maintenance: DataFrame, start: date) -> DataFrame:
    """Count orders per work type and ``week`` offset, where week 0 begins on ``start``."""
    return (
        get_latest_orders(maintenance, "work_type", "service_date")
        .dropna(subset=["work_type", "service_date"])
        .groupBy(
            "work_type", floor(datediff("service_date", lit(start)) / 7).alias("week")
        )
        .agg(count("*").alias("orders"))
    )


def forecast_weekly_levels(history: DataFrame) -> DataFrame:
    """Compute ``forecast_orders`` per work type. ``history`` must end before week 0."""
    first_week = history.agg(F.min("week")).scalar()
    calendar = (
        history.select("work_type")
        .distinct()
        .withColumn("first_week", first_week)
        .select("work_type", explode(sequence("first_week", lit(0))).alias("week"))
    )
    week_window = Window.partitionBy("work_type").orderBy("week")
    moving_averages = [
        avg("orders").over(week_window.rowsBetween(-weeks, -1)).alias(str(weeks))
        for weeks in AVERAGE_WEEKS
    ]
    is_past = col("week") < 0
    decay = when(
        is_past & isnotnull("average"), F.pow(2, col("week") / HALF_LIFE_WEEKS)
    )
    squared_error = F.pow(col("average") - col("orders"), 2)
    weighted_mse = try_divide(F.sum(decay * squared_error), F.sum(decay))
    clamped_forecast = "least(greatest(blend, recent - margin), recent + margin)"
    return (
        calendar.join(history, ["work_type", "week"], "left")
        .fillna(0, ["orders"])
        .select("*", *moving_averages)
        .unpivot(["work_type", "week", "orders"], None, "length", "average")
        .groupBy("work_type", "length")
        .agg(
            (1 / greatest(weighted_mse, lit(1e-6))).alias("weight"),
            F.max(when(~is_past, col("average"))).alias("level"),
        )
        .groupBy("work_type")
        .agg(
            expr("sum(weight * level) / sum(weight) AS blend"),
            expr(f"max(level) FILTER (WHERE length = '{RECENT_WEEKS}') AS recent"),
        )
        .withColumn("margin", sqrt(col("recent") / RECENT_WEEKS))
        .selectExpr("work_type", f"{clamped_forecast} AS forecast_orders")
    )


def forecast(maintenance: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual order counts for ``weeks`` weeks from ``start``."""
    weekly_counts = checkpoint_dataframe(weekly_orders(maintenance, start))
    return (
        forecast_weekly_levels(weekly_counts.filter("week < 0"))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .join(weekly_counts, ["work_type", "week"], "left")
        .select(
            "work_type",
            date_add(lit(start), 7 * col("week")).alias("week_start"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            "forecast_orders",
        )
    )


def forecast_workshop_demand(
    spark: SparkSession, data_dir: str, start: date = DEFAULT_START
) -> DataFrame:
    """Forecast four weeks of orders per work type for staffing and spare parts planning."""
    return forecast(read_table(spark, data_dir, "maintenance"), start)
