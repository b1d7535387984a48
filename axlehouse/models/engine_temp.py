"""Normal engine temperature as a linear function of speed and rpm, per make and model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from axlehouse.functions.sensors import in_range
from axlehouse.models import moments
from axlehouse.models.moments import covariance, mean, mean_product
from axlehouse.operators.joins import lookup_join
from axlehouse.plans.vehicles import get_vehicle_make_models
from axlehouse.sources.datasets import read_tables
from axlehouse.storage import checkpoint_dataframe

RUNNING_NORMALLY = f"rpm > 0 AND {in_range('speed_kmph', 'rpm', 'engine_temp_c')}"

# Variance at or below this fraction of the mean square is treated as floating-point noise.
_VARIANCE_EPSILON = 1e-11
_VARIABLES = ("speed", "rpm", "temp")


def expected_temperatures(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's mean temperature and the expected value for its model and workload.

    Readings are scanned once. Per-vehicle sums are pooled to fit a least-squares regression per
    make and model. The fit is linear, so a vehicle's mean prediction equals the prediction at its
    mean speed and rpm.
    """
    vehicle_moments = checkpoint_dataframe(
        telemetry.filter(RUNNING_NORMALLY)
        .selectExpr("vehicle_id", "speed_kmph AS speed", "rpm", "engine_temp_c AS temp")
        .groupBy("vehicle_id")
        .agg(*moments.moment_aggregates(_VARIABLES))
        .join(get_vehicle_make_models(vehicles), "vehicle_id")
    )
    coefficients = _fit_least_squares(
        vehicle_moments.groupBy("kind").agg(*moments.pool_moments(_VARIABLES))
    )
    return lookup_join(vehicle_moments, coefficients, ["kind"]).select(
        "vehicle_id",
        "kind.*",
        "readings",
        mean("temp").alias("avg_temp"),
        (col("intercept") + _workload_temp_effect()).alias("expected_temp"),
    )


def _fit_least_squares(pooled_moments: DataFrame) -> DataFrame:
    """Regress temperature on speed, then on the component of rpm that is orthogonal to speed."""
    speed_variance = covariance("speed", "speed")
    speed_scale = mean_product("speed", "speed")
    speed_slopes = {
        f"{name}_on_speed": _slope(
            covariance("speed", name), speed_variance, speed_scale
        )
        for name in ("rpm", "temp")
    }
    rpm_on_speed = col("rpm_on_speed")
    rpm_coefficient = _slope(
        covariance("rpm", "temp") - rpm_on_speed * covariance("speed", "temp"),
        covariance("rpm", "rpm") - rpm_on_speed * covariance("speed", "rpm"),
        mean_product("rpm", "rpm") + rpm_on_speed**2 * speed_scale,
    )
    return (
        pooled_moments.withColumns(speed_slopes)
        .withColumn("per_rpm", rpm_coefficient)
        .withColumn("per_kmph", col("temp_on_speed") - col("per_rpm") * rpm_on_speed)
        .select(
            "kind",
            "per_kmph",
            "per_rpm",
            (mean("temp") - _workload_temp_effect()).alias("intercept"),
        )
    )


def _slope(cov: Column, variance: Column, scale: Column) -> Column:
    """Return the least-squares slope, or 0 (an equally good fit) if the variance is negligible."""
    return when(variance > _VARIANCE_EPSILON * scale, cov / variance).otherwise(0.0)


def _workload_temp_effect() -> Column:
    return col("per_kmph") * mean("speed") + col("per_rpm") * mean("rpm")


def engine_temp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected temperatures to show which vehicles run hot for their load."""
    return expected_temperatures(*read_tables(spark, data_dir, "telemetry", "vehicles"))
