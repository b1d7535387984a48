"""Approximate reports. Tasks shuffle small mergeable sketches, so hot keys do not cause skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    to_date,
    xxhash64,
)

from axlehouse.functions.clock import event_date, week_start
from axlehouse.functions.sensors import SENSORS
from axlehouse.operators.joins import lookup_join
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.sources.datasets import read_table, read_tables
from axlehouse.sources.versioned import SnapshotTable
from axlehouse.storage import new_work_folder

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_vehicle_sketches(telemetry: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Build daily reading counts and HyperLogLog vehicle sketches (8 KB each, about 0.8% error)."""
    # Hash the id first: the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), log2_buckets)
    return (
        filter_valid_readings(telemetry)
        .groupBy(event_date())
        .agg(count("*").alias("readings"), sketch.alias("vehicles"))
    )


def estimate_vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct vehicles per day, week and month, and overall."""
    periods_expr = """
        stack(4, 'day', event_date, 'week', trunc(event_date, 'week'),
                 'month', trunc(event_date, 'month'), 'all', NULL) AS (grain, period_start)
    """
    return (
        sketches.selectExpr(periods_expr, "readings", "vehicles")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
        )
    )


def approx_reporting_vehicles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct reporting vehicles from the stored sketches."""
    sketches = daily_vehicle_sketches(read_table(spark, data_dir, "telemetry"))
    output = output or new_work_folder(spark, "sketches")
    table = SnapshotTable(spark, f"{output}/daily_vehicle_sketches", sketches.schema)
    table.write(sketches)
    return estimate_vehicles_per_period(table.read())


def estimate_sensor_quantiles(
    telemetry: DataFrame, vehicles: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate sensor quantiles per current make and model, within ``1 / accuracy`` rank error."""
    sensor_aggregates = [
        struct(
            count(sensor).alias("readings"),
            percentile_approx(
                col(sensor).cast("double"), list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        ).alias(sensor)
        for sensor in SENSORS
    ]
    quantiles = [
        col("summary.quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    readings = telemetry.select("vehicle_id", *SENSORS)
    return (
        lookup_join(
            readings, get_current_attributes(vehicles, "make", "model"), ["vehicle_id"]
        )
        .groupBy("make", "model")
        .agg(*sensor_aggregates)
        .unpivot(["make", "model"], list(SENSORS), "sensor", "summary")
        .select("make", "model", "sensor", "summary.readings", *quantiles)
        .filter("readings > 0")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor percentiles to check whether the fixed alert thresholds suit each model."""
    return estimate_sensor_quantiles(
        *read_tables(spark, data_dir, "telemetry", "vehicles")
    )


def find_heavy_hitters(telemetry: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find vehicles that sent at least ``min_share`` of a load week's readings.

    Counts come from a frequent-items sketch sized to keep the error below 10% of ``min_share``.
    The threshold is 75% of ``min_share``, so there are no false negatives and no vehicle below
    half of ``min_share`` is returned.
    """
    threshold = 0.75 * min_share
    top_k = expr(
        f"approx_top_k(vehicle_id, {int(2 / min_share)}, {int(40 / min_share)})"
    )
    vehicle_counts = inline("busiest").alias("vehicle_id", "approx_readings")
    return (
        telemetry.filter("vehicle_id IS NOT NULL")
        .groupBy(week_start(to_date("load_ts")))
        .agg(top_k.alias("busiest"), count("*").alias("week_readings"))
        .select("week_start", vehicle_counts, "week_readings")
        .filter(col("approx_readings") >= threshold * col("week_readings"))
    )


def approx_chatty_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that send a disproportionate share of each week's readings."""
    return find_heavy_hitters(read_table(spark, data_dir, "telemetry"))
