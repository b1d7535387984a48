"""Fault code reports: frequency by model, lift before service, and co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    when,
)

from axlehouse.functions.clock import event_date
from axlehouse.operators.itemsets import frequent_itemsets
from axlehouse.operators.joins import join_nearby_days
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.vehicles import get_vehicle_make_models
from axlehouse.plans.workshop import visits
from axlehouse.sources.datasets import read_table, read_tables


def count_codes_by_model(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the reading count and share of vehicles affected per current make, model and code."""
    vehicle_code_counts = (
        telemetry.withColumn("code", explode(array_distinct("dtc_codes")))
        .filter("code IS NOT NULL")
        .groupBy("vehicle_id", "code")
        .agg(count("*").alias("readings"), F.max("event_ts").alias("last_event_ts"))
    )
    fleet = get_vehicle_make_models(vehicles)
    return (
        vehicle_code_counts.join(fleet, "vehicle_id")
        .groupBy("kind", "code")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("vehicles"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
        .join(fleet.groupBy("kind").agg(count("*").alias("fleet_size")), "kind")
        .withColumn("vehicle_share", col("vehicles") / col("fleet_size"))
        .select(
            "kind.*", "code", "readings", "vehicles", "vehicle_share", "last_event_ts"
        )
    )


def fault_codes_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fault codes and the number of vehicles affected for each make and model."""
    return count_codes_by_model(*read_tables(spark, data_dir, "telemetry", "vehicles"))


def compute_code_lift(
    maintenance: DataFrame, telemetry: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute lift: how often a code precedes visits of one work type relative to all visits.

    Only includes visits whose vehicle sent a valid reading in the preceding ``lookback_days``.
    """
    # Add a null sentinel code to every vehicle-day, so the null group holds the total visit count.
    is_total_row = col("code").isNull()
    codes = expr("array_union(coalesce(dtc_codes, array()), array(NULL))")
    daily_codes = (
        filter_valid_readings(telemetry)
        .select("vehicle_id", event_date(), explode(codes).alias("code"))
        .distinct()
    )
    visit_codes = join_nearby_days(
        visits(maintenance),
        daily_codes,
        "vehicle_id",
        "service_date",
        "event_date",
        range(-lookback_days, 0),
    )
    counts = visit_codes.groupBy("work_type", "code").agg(
        count_distinct("vehicle_id", "service_date").alias("visits_with_code")
    )
    work_type_window = Window.partitionBy("work_type")
    code_window = Window.partitionBy("code")
    return (
        counts.withColumn("all_with_code", F.sum("visits_with_code").over(code_window))
        .withColumns(
            {
                "visits": F.max(when(is_total_row, col("visits_with_code"))).over(
                    work_type_window
                ),
                "all_visits": F.max(when(is_total_row, col("all_with_code"))).over(
                    work_type_window
                ),
            }
        )
        .filter(~is_total_row)
        .withColumn(
            "lift", expr("(visits_with_code / visits) / (all_with_code / all_visits)")
        )
        .select("work_type", "code", "visits_with_code", "visits", "lift")
    )


def fault_codes_before_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fault codes tend to precede each work type."""
    return compute_code_lift(*read_tables(spark, data_dir, "maintenance", "telemetry"))


def find_frequent_code_sets(
    telemetry: DataFrame,
    max_size: int = 4,
    min_days: int = 5,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find frequent itemsets of fault codes, using each vehicle-day with a code as a basket."""
    daily_codes = (
        filter_valid_readings(telemetry)
        .select("vehicle_id", event_date(), explode("dtc_codes").alias("code"))
        .filter("code IS NOT NULL")
    )
    itemsets = frequent_itemsets(
        daily_codes,
        ["vehicle_id", "event_date"],
        "code",
        max_size,
        min_days,
        min_support,
    )
    return itemsets.selectExpr(
        "array_join(items, ',') AS codes",
        "size(items) AS set_size",
        "baskets",
        "support",
    )


def fault_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fault codes that frequently co-occur on the same vehicle and day."""
    return find_frequent_code_sets(read_table(spark, data_dir, "telemetry"))
