"""Cluster vehicles into usage segments by average speed, stationary rate and harsh braking rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from axlehouse.functions.sensors import in_range
from axlehouse.sources.datasets import read_table
from axlehouse.storage import checkpoint_dataframe

USAGE_FEATURES = {
    "avg_speed_kmph": "avg(speed_kmph)",
    "standing_share": "count_if(speed_kmph = 0) / count(*)",
    "braking_share": "count_if(harsh_braking) / count(*)",
}

# Retry with a new seed if the fraction of unexplained variance exceeds this threshold.
ACCEPTABLE_SPREAD_RATIO = 0.5
MAX_STARTS = 5


def usage_profiles(telemetry: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute usage features for vehicles with at least ``min_readings`` valid speed readings."""
    feature_cols = [F.expr(expr).alias(name) for name, expr in USAGE_FEATURES.items()]
    return (
        telemetry.filter(f"vehicle_id IS NOT NULL AND {in_range('speed_kmph')}")
        .groupBy("vehicle_id")
        .agg(*feature_cols, count("*").alias("readings"))
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def segment(profiles: DataFrame, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Add ``segment`` by running k-means on features standardised to mean 0 and variance 1."""
    profiles = checkpoint_dataframe(profiles)
    stat_cols = [struct(avg(name), stddev_pop(name)) for name in USAGE_FEATURES]
    num_vehicles, *feature_stats = profiles.agg(count("*"), *stat_cols).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(USAGE_FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))

    points = profiles.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_best_kmeans(
        points, num_segments, seed, total_spread=num_vehicles * len(scaled)
    )
    return model.transform(points).drop("features")


def _fit_best_kmeans(
    points: DataFrame, k: int, seed: int, total_spread: float
) -> KMeansModel:
    """Return the best k-means fit, restarting after a poor local optimum or an empty cluster."""
    kmeans = KMeans(k=k, maxIter=100, tol=5e-3, predictionCol="segment")
    candidates = []
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_spread
        candidates.append((empty_clusters, unexplained_ratio, attempt, model))
        if not empty_clusters and unexplained_ratio <= ACCEPTABLE_SPREAD_RATIO:
            break
    return min(candidates)[-1]


def vehicle_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four usage segments."""
    return segment(usage_profiles(read_table(spark, data_dir, "telemetry")))
