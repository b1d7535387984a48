"""Predict the probability that each vehicle needs a service in the next week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    size,
    unix_date,
    zip_with,
)

from axlehouse.functions.alert_rules import DEFAULT_RULES
from axlehouse.functions.clock import event_date, week_start
from axlehouse.functions.sensors import in_range
from axlehouse.models.store import ModelStore
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.workshop import get_service_days
from axlehouse.sources.datasets import read_tables
from axlehouse.storage import checkpoint_dataframe, new_work_folder

# The first Monday that is held out of training.
DEFAULT_SPLIT = date(2024, 12, 23)
NORMAL_TEMP_C = 90


def _share_since_service(signal: str, of: str = "readings") -> str:
    """Build SQL for a weekly signal rate since the last service, which resolves earlier signals."""
    return f"try_divide(sum({signal}) FILTER (WHERE is_open), sum({of}) FILTER (WHERE is_open))"


# Each feature aggregates the daily rows of one vehicle-week. Null features default to 0.
FEATURES = {
    "open_faults": f"sqrt({_share_since_service('fault_readings')})",
    "last_day_faults": "sqrt(max_by(fault_readings / readings, day) FILTER (WHERE is_open))",
    "open_overheats": _share_since_service("hot_readings"),
    "open_coolant_faults": _share_since_service("coolant_faults"),
    "open_excess_heat": _share_since_service("excess_heat", of="moving_readings"),
    "harsh_braking": "sum(harsh_brakings) / sum(readings)",
    "activity": "log1p(sum(readings))",
    "time_since_service": "log1p(least(datediff(week_start, max(last_service)) + 6, 365))",
    "recent_services": "log1p(max(recent_services))",
}


def daily_signals(telemetry: DataFrame) -> DataFrame:
    """Aggregate wear indicators per vehicle and ``day``."""
    moving_temp = (
        f"if(speed_kmph > 0 AND {in_range('engine_temp_c')}, engine_temp_c, NULL)"
    )
    return (
        filter_valid_readings(telemetry)
        .groupBy("vehicle_id", event_date().alias("day"))
        .agg(
            count("*").alias("readings"),
            count_if(size("dtc_codes") > 0).alias("fault_readings"),
            count_if(expr(DEFAULT_RULES.is_hot)).alias("hot_readings"),
            count_if(~col("coolant_ok")).alias("coolant_faults"),
            count_if("harsh_braking").alias("harsh_brakings"),
            count(expr(moving_temp)).alias("moving_readings"),
            F.sum(expr(moving_temp) - NORMAL_TEMP_C).alias("excess_heat"),
        )
    )


def weekly_examples(telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Build ``features`` and a label for each vehicle-week that has readings.

    Only the ``serviced_next_week`` label uses data from after the week's Sunday.
    """
    services = get_service_days(maintenance).withColumn("day", col("service_date"))
    week_window = Window.partitionBy("vehicle_id").orderBy(unix_date("week_start"))
    service_cols = {
        "last_service": F.max("service_date").over(week_window),
        "recent_services": count("service_date").over(
            week_window.rangeBetween(-26 * 7, 0)
        ),
        "coming_services": count("service_date").over(week_window.rangeBetween(7, 7)),
    }
    feature_cols = [
        expr(f"coalesce(double({feature}), 0)") for feature in FEATURES.values()
    ]
    return (
        daily_signals(telemetry)
        .unionByName(services, allowMissingColumns=True)
        .withColumn("week_start", week_start("day"))
        .withColumns(service_cols)
        .filter("readings IS NOT NULL")
        .withColumn("is_open", expr("last_service IS NULL OR day > last_service"))
        .groupBy("vehicle_id", "week_start")
        .agg(
            (F.max("coming_services") > 0).alias("serviced_next_week"),
            array_to_vector(array(*feature_cols)).alias("features"),
        )
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None if ``examples`` is empty."""
    if examples.isEmpty():
        return None
    labelled = examples.selectExpr("features", "double(serviced_next_week) AS label")
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(labelled)


def score(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted ``risk``, defaulting to 0.5 if there is no model."""
    passthrough_cols = [name for name in examples.columns if name != "features"]
    if model is None:
        return examples.select(*passthrough_cols, lit(0.5).alias("risk"))
    # Avoid model.transform: it sends the training summary to every task. The summary references the
    # SparkSession, which cannot be serialised once any of its queries has used an Observation.
    weights = lit(model.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array("features"), weights, lambda value, weight: value * weight
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return examples.select(*passthrough_cols, (1 / (1 + exp(-log_odds))).alias("risk"))


def predict_service_need(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = DEFAULT_SPLIT,
    weeks: int = 2,
) -> DataFrame:
    """Train and save a model on weeks before ``split``, then score the next ``weeks`` weeks."""
    telemetry, maintenance = read_tables(spark, data_dir, "telemetry", "maintenance")
    examples = checkpoint_dataframe(weekly_examples(telemetry, maintenance))
    days_after_split = datediff("week_start", lit(split))
    model = train(examples.filter(days_after_split < 0))
    if model is not None:
        ModelStore(
            spark, f"{output or new_work_folder(spark, 'models')}/service_need"
        ).save(model)
    return score(model, examples.filter(days_after_split.between(0, 7 * weeks - 1)))
