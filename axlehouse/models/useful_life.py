"""Estimate remaining useful life: the days until each vehicle component next needs a repair.

Training data consists of weekly point-in-time snapshots of the fleet. A Weibull accelerated failure
time model relates the features known at each snapshot (fault codes, engine temperature, age and
repair history) to the time until the next repair. A component that has not failed by the end of the
log is right-censored: its observed lifetime is a lower bound. Estimates far beyond the observation
period are extrapolations, suitable for ranking rather than scheduling.
"""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    expm1,
    expr,
    floor,
    least,
    lit,
    lower,
    sequence,
    to_date,
    trim,
    try_divide,
)

from axlehouse.functions.clock import event_date
from axlehouse.functions.sensors import HAS_VALID_EVENT_TS
from axlehouse.functions.sql_text import literal
from axlehouse.models.service_need import daily_signals
from axlehouse.models.store import ModelStore
from axlehouse.operators.joins import lookup_join
from axlehouse.plans.faults import compute_code_lift
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.sources.datasets import read_tables
from axlehouse.storage import checkpoint_dataframe, new_work_folder

# Placeholder for work types that do not repair a component.
ROUTINE = "routine"

# For each output column, the probability of a repair within that many days.
QUANTILES = {"earliest_days": 0.1, "remaining_days": 0.5, "latest_days": 0.9}

# Minimum subsequent repair count and lift for a fault code to count as a component warning.
MIN_REPAIRS_AFTER_WARNING = 3
MIN_LIFT = 2

# A warning expires after this many days, or earlier if the component is repaired.
WARNING_TTL_DAYS = 14


def build_observations(
    telemetry: DataFrame,
    maintenance: DataFrame,
    vehicles: DataFrame,
    work_types: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build weekly snapshots of each vehicle component from ``as_of`` back to the first reading.

    ``work_types`` maps each job to the component it repairs. Readings and orders after ``as_of``
    are excluded to support backtesting. The collected arrays hold at most one entry per calendar
    day, regardless of a vehicle's telemetry volume.
    """
    cutoff = lit(as_of)
    telemetry = telemetry.filter(to_date("event_ts") <= cutoff)
    first_day = (
        telemetry.filter(HAS_VALID_EVENT_TS).agg(to_date(F.min("event_ts"))).first()[0]
    )
    num_weeks = (as_of - (first_day or as_of)).days // 7

    job = lower(trim("work_type")).alias("job")
    job_components = work_types.select(job, "component").dropna().distinct()
    # Each component adds several model features, so the number of components must be small.
    components = sorted(
        name for (name,) in job_components.select("component").distinct().collect()
    )
    orders = maintenance.select("vehicle_id", "service_date", job).filter(
        col("service_date") <= cutoff
    )
    services = lookup_join(orders, job_components, ["job"], "left").select(
        "vehicle_id",
        "service_date",
        coalesce("component", lit(ROUTINE)).alias("work_type"),
    )
    histories = (
        services.selectExpr("vehicle_id", "work_type AS component", "service_date")
        .unionByName(
            _find_component_warnings(telemetry, services), allowMissingColumns=True
        )
        .groupBy("vehicle_id", "component")
        .agg(
            collect_set("service_date").alias("repairs"),
            collect_set("day").alias("warnings"),
        )
    )
    snapshots = (
        get_current_attributes(vehicles, "year")
        .withColumn("component", explode(lit(components).cast("array<string>")))
        .join(histories, ["vehicle_id", "component"], "left")
        .withColumn("weeks_back", explode(sequence(lit(0), lit(num_weeks))))
        .join(
            _compute_weekly_temperatures(telemetry, as_of),
            ["vehicle_id", "weeks_back"],
            "left",
        )
        .withColumns(
            {"as_of_date": date_sub(cutoff, 7 * col("weeks_back")), "log_end": cutoff}
        )
    )
    return _build_features_and_labels(snapshots, components)


def _find_component_warnings(telemetry: DataFrame, services: DataFrame) -> DataFrame:
    """Map reported fault codes to the components whose repairs they have historically predicted."""
    warning_codes = (
        compute_code_lift(services, telemetry)
        .filter(
            f"visits_with_code >= {MIN_REPAIRS_AFTER_WARNING} AND lift >= {MIN_LIFT}"
        )
        .selectExpr("code", "work_type AS component")
    )
    reported_codes = telemetry.select(
        "vehicle_id", event_date().alias("day"), explode("dtc_codes").alias("code")
    )
    return lookup_join(reported_codes, warning_codes, ["code"]).drop("code")


def _compute_weekly_temperatures(telemetry: DataFrame, as_of: date) -> DataFrame:
    """Compute each engine's weekly excess temperature and its change from the prior four weeks."""
    baseline_window = (
        Window.partitionBy("vehicle_id").orderBy("weeks_back").rangeBetween(1, 4)
    )
    return (
        daily_signals(telemetry)
        .groupBy(
            "vehicle_id", floor(datediff(lit(as_of), "day") / 7).alias("weeks_back")
        )
        .agg(
            try_divide(F.sum("excess_heat"), F.sum("moving_readings")).alias("heat"),
            F.max("day").alias("last_report"),
        )
        .withColumn("heat_trend", col("heat") - avg("heat").over(baseline_window))
    )


def _build_features_and_labels(
    snapshots: DataFrame, components: list[str]
) -> DataFrame:
    """Build point-in-time ``features``, the time-to-event ``days`` and the ``failed`` indicator."""
    component_flags = [f"int(component = {literal(name)})" for name in components]
    # Treat temperature signals as resolved if the component was repaired that week.
    temp_signals = [
        f"if(days_since_repair < 7, 0, {signal})" for signal in ("heat", "heat_trend")
    ]
    features = [
        *component_flags[1:],
        "int(warning_days > 0)",
        "log1p(warning_days)",
        "int(array_max(open_warnings) = last_report)",
        "int(last_report IS NULL)",
        "int(last_repair IS NULL)",
        "exp(-days_since_repair / 7)",
        "log1p(least(days_since_repair, 365))",
        "log1p(array_size(past_repairs))",
        "if(year(as_of_date) - year BETWEEN 0 AND 50, year(as_of_date) - year, NULL)",
        # Temperature affects only some components, so each gets its own interaction terms.
        *[f"{flag} * {signal}" for flag in component_flags for signal in temp_signals],
    ]
    feature_array = array(
        *[expr(f"coalesce(double({feature}), 0)") for feature in features]
    )
    warning_cutoff = f"greatest(last_repair, as_of_date - {WARNING_TTL_DAYS})"
    return snapshots.selectExpr(
        "*",
        "filter(repairs, day -> day <= as_of_date) AS past_repairs",
        "array_max(past_repairs) AS last_repair",
        "array_min(filter(repairs, day -> day > as_of_date)) AS next_repair",
        "datediff(as_of_date, last_repair) AS days_since_repair",
        f"filter(warnings, day -> day > {warning_cutoff} AND day <= as_of_date) AS open_warnings",
        "coalesce(array_size(open_warnings), 0) AS warning_days",
    ).select(
        "vehicle_id",
        "component",
        "as_of_date",
        "days_since_repair",
        "warning_days",
        array_to_vector(feature_array).alias("features"),
        expr("double(datediff(coalesce(next_repair, log_end), as_of_date)) AS days"),
        expr("double(next_repair IS NOT NULL) AS failed"),
    )


def train(observations: DataFrame) -> AFTSurvivalRegressionModel | None:
    """Fit the model on observations with a positive duration, or return None if none failed."""
    if observations.filter("failed = 1").isEmpty():
        return None
    regression = AFTSurvivalRegression(
        labelCol="days",
        censorCol="failed",
        quantileProbabilities=list(QUANTILES.values()),
        quantilesCol="quantiles",
        tol=1e-4,
    )
    training_data = observations.filter("days > 0")
    model = regression.fit(training_data)
    return model.setQuantileProbabilities(
        _calibrate_quantile_probabilities(model, training_data)
    )


def _calibrate_quantile_probabilities(
    model: AFTSurvivalRegressionModel, training_data: DataFrame
) -> list[float]:
    """Return the quantile probabilities at which observed failure rates match ``QUANTILES``.

    Some warnings are false positives, so lifetimes have a heavier tail than a Weibull distribution.
    To correct for this, invert the Kaplan-Meier curve of the model's CDF at each observed lifetime.
    """
    predicted_cdf = -expm1(-F.pow(try_divide("days", "prediction"), 1 / model.scale))
    # Use bins of width 0.001 to bound the number of rows collected to the driver.
    histogram = (
        model.transform(training_data)
        .groupBy(least(floor(predicted_cdf * 1000), lit(998)))
        .agg(count("*"), F.sum("failed"))
    )
    bins, counts, failures = np.array(sorted(histogram.collect())).T
    at_risk = np.cumsum(counts[::-1])[::-1]
    empirical_cdf = 1 - np.cumprod(1 - failures / at_risk)
    bin_edges = (bins + 1) / 1000
    return np.interp(
        list(QUANTILES.values()), [0, *empirical_cdf, 1], [0, *bin_edges, 0.9999]
    ).tolist()


def estimate(
    model: AFTSurvivalRegressionModel | None, observations: DataFrame
) -> DataFrame:
    """Return median remaining days and an 80% prediction interval, or nulls without a model."""
    passthrough_cols = [
        name
        for name in observations.columns
        if name not in ("features", "days", "failed")
    ]
    if model is None:
        return observations.select(
            *passthrough_cols, *[lit(None).cast("double").alias(n) for n in QUANTILES]
        )
    quantile_days = vector_to_array("quantiles")
    return model.transform(observations).select(
        *passthrough_cols,
        *[quantile_days[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def remaining_useful_life(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Train and save the model, then score every component of every registered vehicle.

    ``as_of`` defaults to the latest service date that is on or before its record's load date.
    """
    telemetry, maintenance, vehicles, work_types = read_tables(
        spark, data_dir, "telemetry", "maintenance", "vehicles", "work_types"
    )
    if as_of is None:
        valid_orders = maintenance.filter("service_date <= to_date(load_ts)")
        as_of = valid_orders.agg(F.max("service_date")).first()[0] or date.today()
    observations = checkpoint_dataframe(
        build_observations(telemetry, maintenance, vehicles, work_types, as_of)
    )
    model = train(observations)
    if model is not None:
        ModelStore(
            spark, f"{output or new_work_folder(spark, 'models')}/useful_life"
        ).save(model)
    return estimate(model, observations.filter(col("as_of_date") == lit(as_of)))
