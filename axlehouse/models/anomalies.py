"""Multivariate anomaly detection for sensor readings.

The score is the Mahalanobis distance from the readings of the same make and model in the same
motion state. It detects values that are individually within limits but unusual in combination, such
as high RPM at very low speed. Normal readings score below 4.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    grouping,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    when,
)

from axlehouse.functions.sensors import in_range
from axlehouse.models import moments
from axlehouse.operators.joins import lookup_join
from axlehouse.plans.vehicles import get_vehicle_make_models
from axlehouse.sources.datasets import read_tables
from axlehouse.storage import checkpoint_dataframe

# Minimum standard deviation per sensor. Each sensor is scored conditional on the preceding ones.
MIN_SPREAD = {"speed_kmph": 1.0, "rpm": 25.0, "engine_temp_c": 1.0, "fuel_pct": 2.0}
MOTION = """
    CASE WHEN speed_kmph > 0 THEN 'moving' WHEN rpm = 0 THEN 'parked'
         WHEN speed_kmph <= 0 THEN 'idling' ELSE 'any' END
"""

# Weight, in readings, of the prior that shrinks each vehicle model's baseline towards the fleet's.
FLEET_PRIOR_READINGS = 200

_SENSORS = list(MIN_SPREAD)


def fit_baselines(telemetry: DataFrame, make_models: DataFrame) -> DataFrame:
    """Fit a baseline per ``kind`` and ``motion``; a null kind marks the fleet-wide baseline.

    Only in-range readings are used, so faulty sensors do not inflate the variance. A ``baseline``
    holds the means and the Cholesky factor of the covariance matrix.
    """
    group_stats = checkpoint_dataframe(
        telemetry.filter(in_range(*_SENSORS))
        .groupBy("vehicle_id", expr(MOTION).alias("motion"))
        .agg(*moments.moment_aggregates(_SENSORS))
        .join(make_models, "vehicle_id", "left")
        .cube("kind", "motion")
        .agg(grouping("kind").alias("is_fleet"), *moments.pool_moments(_SENSORS))
        .filter("is_fleet = 1 OR kind IS NOT NULL")
        .fillna("any", ["motion"])
    )
    # Small enough to broadcast: one row per motion state.
    fleet_stats = group_stats.filter("is_fleet = 1").select(
        "motion", struct("*").alias("fleet")
    )
    group_stats = group_stats.join(broadcast(fleet_stats), "motion").select(
        "kind",
        "motion",
        *moments.blend_moments(_SENSORS, "fleet", FLEET_PRIOR_READINGS),
    )
    fields = [
        moments.mean(sensor).alias(f"mean_{i}") for i, sensor in enumerate(_SENSORS)
    ]
    for i, sensor in enumerate(_SENSORS):
        for j in range(i + 1):
            explained = sum(
                col(f"factor_{i}_{k}") * col(f"factor_{j}_{k}") for k in range(j)
            )
            residual = moments.covariance(sensor, _SENSORS[j]) - explained
            if i == j:
                factor = sqrt(greatest(residual, lit(MIN_SPREAD[sensor] ** 2)))
            else:
                factor = residual / col(f"factor_{j}_{j}")
            group_stats = group_stats.withColumn(f"factor_{i}_{j}", factor)
            fields.append(col(f"factor_{i}_{j}"))
    return group_stats.select("kind", "motion", struct(*fields).alias("baseline"))


def score_readings(
    telemetry: DataFrame, make_models: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return each reading with its ``anomaly_score`` and the sensor that contributes most to it.

    Each sensor's z-score is its distance, in standard deviations, from its expected value given
    the preceding sensors. A null sensor value has a z-score of zero.
    """
    readings = _with_baselines(telemetry, make_models, baselines)
    z_scores = [col(f"surprise_{i}") for i in range(len(_SENSORS))]
    for i, sensor in enumerate(_SENSORS):
        mean_shift = sum(
            col(f"baseline.factor_{i}_{j}") * z_scores[j] for j in range(i)
        )
        expected = col(f"baseline.mean_{i}") + mean_shift
        z_score = (col(sensor) - expected) / col(f"baseline.factor_{i}_{i}")
        readings = readings.withColumn(f"surprise_{i}", coalesce(z_score, lit(0.0)))

    score = sqrt(sum(z_score * z_score for z_score in z_scores))
    contributions = [
        struct(F.abs(z_score).alias("size"), lit(sensor).alias("sensor"))
        for z_score, sensor in zip(z_scores, _SENSORS, strict=True)
    ]
    return readings.select(
        "vehicle_id",
        "event_ts",
        "kind.*",
        *_SENSORS,
        score.alias("anomaly_score"),
        when(score > 0, greatest(*contributions)["sensor"]).alias(
            "most_unusual_sensor"
        ),
    )


def _with_baselines(
    telemetry: DataFrame, make_models: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Join each reading to its vehicle model's baseline, falling back to the fleet's if missing."""
    fleet_by_motion = (
        baselines.filter("kind IS NULL")
        .agg(map_from_entries(collect_list(struct("motion", "baseline"))))
        .scalar()
    )
    fallbacks = [
        try_element_at(fleet_by_motion, key) for key in (col("motion"), lit("any"))
    ]
    readings = telemetry.select(
        "vehicle_id", "event_ts", *_SENSORS, expr(MOTION).alias("motion")
    )
    readings = lookup_join(readings, make_models, ["vehicle_id"], "left")
    readings = lookup_join(readings, baselines, ["kind", "motion"], "left")
    return readings.withColumn("baseline", coalesce("baseline", *fallbacks))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading to detect faults that the three fixed thresholds miss."""
    telemetry, vehicles = read_tables(spark, data_dir, "telemetry", "vehicles")
    make_models = get_vehicle_make_models(vehicles)
    return score_readings(
        telemetry,
        make_models,
        checkpoint_dataframe(fit_baselines(telemetry, make_models)),
    )
