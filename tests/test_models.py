"""Validate models against held-out data or a reference calculation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from axlehouse import specifications
from axlehouse.models import (
    anomalies,
    demand,
    downtime,
    engine_temp,
    segments,
    service_need,
    useful_life,
)
from axlehouse.models.store import ModelStore
from axlehouse.sources.datasets import read_tables
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import (
    assert_rows,
    at,
    day,
    write_tables,
    make_dataframe,
    make_work_order,
    reading,
    run_sql,
    to_sorted_tuples,
    vehicle,
)

LATEST_WORK_ORDERS_SQL = f"({specifications.statement('latest_work_orders')})"
CURRENT_VEHICLES_SQL = f"({specifications.statement('current_vehicles')})"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root) -> str:
    return str(data_root / request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_service_risk_meets_auc_threshold_on_held_out_weeks(spark, sample, tmp_path):
    result = service_need.predict_service_need(spark, sample, str(tmp_path))
    labels_sql = """
        SELECT *, EXISTS (FROM maintenance WHERE vehicle_id = weeks.vehicle_id
                          AND service_date - week_start BETWEEN 7 AND 13)
        FROM (SELECT DISTINCT vehicle_id, date_trunc('week', event_ts)::DATE AS week_start
              FROM telemetry WHERE vehicle_id IS NOT NULL) weeks
        WHERE week_start IN ('2024-12-23', '2024-12-30')
    """
    assert_rows(result.drop("risk"), to_sorted_tuples(run_sql(sample, labels_sql)))
    scored = to_pandas(result)
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.serviced_next_week, scored.risk) >= 0.7

    saved_model = LogisticRegressionModel.load(
        ModelStore(spark, f"{tmp_path}/service_need").latest()
    )
    examples = service_need.weekly_examples(
        *read_tables(spark, sample, "telemetry", "maintenance")
    )
    held_out = examples.where("week_start IN (DATE '2024-12-23', DATE '2024-12-30')")
    assert_rows(service_need.score(saved_model, held_out), to_sorted_tuples(result))


def test_features_do_not_leak_future_data(spark):
    def get_first_week_example(telemetry, maintenance):
        examples = service_need.weekly_examples(
            make_dataframe(spark, "telemetry", telemetry),
            make_dataframe(spark, "maintenance", maintenance),
        )
        return examples.orderBy("week_start").first()

    past = [reading("A", at(days=6, hours=23), dtc_codes=["K1"])], [
        make_work_order(service_date=day(2))
    ]
    future = [reading("A", at(days=7), engine_temp_c=140.0)], [
        make_work_order(service_date=day(7))
    ]
    past_only = get_first_week_example(*past)
    with_future = get_first_week_example(past[0] + future[0], past[1] + future[1])
    assert past_only.features == with_future.features
    assert (past_only.serviced_next_week, with_future.serviced_next_week) == (
        False,
        True,
    )


@pytest.mark.parametrize("training_weeks", [[], [-14, -21]])
def test_risk_is_valid_probability_with_empty_or_single_class_training_set(
    spark, tmp_path, training_weeks
):
    folder = write_tables(
        tmp_path, telemetry=[reading("A", at(days=n)) for n in [*training_weeks, 0]]
    )
    (row,) = service_need.predict_service_need(spark, folder, split=day(0)).collect()
    assert 0 <= row.risk <= 1


def test_downtime_model_outperforms_median_baseline(spark, sample):
    training_median_sql = f"""
        SELECT median(downtime_hours) FROM {LATEST_WORK_ORDERS_SQL}
        WHERE work_order_id IS NOT NULL AND service_date < '2024-11-01'
    """
    held_out_sql = f"""
        SELECT work_order_id, work_type, downtime_hours FROM {LATEST_WORK_ORDERS_SQL}
        WHERE work_order_id IS NOT NULL AND service_date >= '2024-11-01'
    """
    result = downtime.predict_downtime(spark, sample)
    assert_rows(
        result.drop("predicted_hours"), to_sorted_tuples(run_sql(sample, held_out_sql))
    )
    ((median,),), orders = to_sorted_tuples(
        run_sql(sample, training_median_sql)
    ), to_pandas(result)
    mae = (orders.predicted_hours - orders.downtime_hours).abs().mean()
    assert mae <= 0.8 * (median - orders.downtime_hours).abs().mean()


def test_downtime_falls_back_to_fleet_estimate_for_unseen_work_types(spark, tmp_path):
    history = [("Check", 2.0)] * 3 + [
        ("Rebuild", 50.0),
        ("Rebuild", -1.0),
        ("Rebuild", None),
    ]
    orders = [
        make_work_order(
            f"old{n}", service_date=day(-1), work_type=work_type, downtime_hours=hours
        )
        for n, (work_type, hours) in enumerate(history)
    ] + [
        make_work_order(
            str(work_type),
            "stranger",
            service_date=day(0),
            work_type=work_type,
            downtime_hours=999.0,
        )
        for work_type in (" rebuild", "New", None)
    ]
    folder = write_tables(tmp_path, maintenance=orders)
    predicted = downtime.predict_downtime(spark, folder, split=day(0))
    expected = [(" rebuild", 26.0), ("New", 2.0), (None, 2.0)]
    assert_rows(predicted, expected, "work_type", "predicted_hours")


def fit_least_squares_with_numpy(folder) -> list[tuple]:
    readings = run_sql(
        folder,
        f"""SELECT vehicle_id, json_array(make, model) AS kind, 1.0::DOUBLE AS one, speed_kmph, rpm,
                   engine_temp_c
            FROM telemetry JOIN {CURRENT_VEHICLES_SQL} USING (vehicle_id) WHERE {engine_temp.RUNNING_NORMALLY}""",
    ).to_pandas()
    for _, group in readings.groupby("kind"):
        design_matrix = group[["one", "speed_kmph", "rpm"]].to_numpy(float)
        coefficients = np.linalg.lstsq(design_matrix, group.engine_temp_c, rcond=1e-11)[
            0
        ]
        readings.loc[group.index, "fitted"] = design_matrix @ coefficients
    return [
        (vehicle_id, len(group), group.engine_temp_c.mean(), group.fitted.mean())
        for vehicle_id, group in readings.groupby("vehicle_id")
    ]


def test_engine_temp_model_matches_numpy_least_squares(spark, sample):
    result = engine_temp.engine_temp_model(spark, sample).drop("make", "model")
    assert_rows(result, fit_least_squares_with_numpy(sample))


def test_engine_temp_model_handles_degenerate_inputs(spark, tmp_path):
    points = {
        "single": [(50.1, 1000, 90.0)],
        "constant": [(0.1, 700, 80.0), (0.1, 700, 85.0), (0.1, 700, 96.0)],
        "fixed speed": [(33.3, 700, 80.0), (33.3, 900, 85.0), (33.3, 1900, 86.0)],
        "collinear": [(10.1, 1010, 80.0), (20.2, 2020, 95.0), (30.3, 3030, 86.0)],
        None: [
            (50.0, 1500, 80.0),
            (50.1, 1502, 85.0),
            (50.2, 1501, 83.0),
            (50.1, 1500, 90.0),
        ],
    }
    rows = [
        (make, f"{make}{n}", *point)
        for make in points
        for n, point in enumerate(points[make])
    ]
    folder = write_tables(
        tmp_path,
        vehicles=[vehicle(vehicle_id, make=make) for make, vehicle_id, *_ in rows],
        telemetry=[
            reading(i, speed_kmph=s, rpm=r, engine_temp_c=t) for _, i, s, r, t in rows
        ],
    )
    result = engine_temp.engine_temp_model(spark, folder).drop("make", "model")
    assert_rows(result, fit_least_squares_with_numpy(folder), tolerance=1e-6)


def test_segments_are_converged_kmeans_clusters_with_low_inertia(spark, sample):
    features_sql = """
        SELECT vehicle_id, avg(speed_kmph), avg((speed_kmph = 0)::INT),
               avg((harsh_braking IS TRUE)::INT)
        FROM telemetry WHERE vehicle_id IS NOT NULL AND speed_kmph BETWEEN 0 AND 200
        GROUP BY ALL HAVING count(*) >= 20
    """
    result = segments.vehicle_usage_segments(spark, sample)
    assert_rows(result.drop("segment"), to_sorted_tuples(run_sql(sample, features_sql)))
    vehicles = to_pandas(result)
    features = vehicles[list(segments.USAGE_FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(vehicles.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == vehicles.segment).mean() >= 0.98
    assert (
        squared_distances[vehicles.index, vehicles.segment].sum()
        <= 0.6 * standardized.size
    )


@pytest.mark.parametrize("speeds", [[10] * 3, [10, 10, 20], [10] * 200 + [20, 21, 22]])
def test_assigns_one_segment_per_distinct_usage_profile(spark, speeds):
    profiles = spark.createDataFrame(
        [(float(s), 0.1, 0.0) for s in speeds], list(segments.USAGE_FEATURES)
    )
    assignments = set(
        to_sorted_tuples(segments.segment(profiles), "avg_speed_kmph", "segment")
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(speeds))
    )


def test_forecast_error_is_comparable_to_eight_week_mean_baseline(spark, sample):
    baseline_sql = f"""
        SELECT work_type, count(*) FILTER (service_date >= '2024-10-07') / 8 FROM {LATEST_WORK_ORDERS_SQL}
        WHERE service_date < '2024-12-02' AND work_type IS NOT NULL GROUP BY ALL
    """
    baseline = dict(to_sorted_tuples(run_sql(sample, baseline_sql)))
    actuals_sql = f"""
        SELECT work_type, date_trunc('week', service_date)::DATE, count(*)
        FROM {LATEST_WORK_ORDERS_SQL} SEMI JOIN ({baseline_sql}) USING (work_type)
        WHERE service_date BETWEEN '2024-12-02' AND '2024-12-29' GROUP BY ALL
    """
    result = demand.forecast_workshop_demand(spark, sample)
    weeks_with_orders = result.where("actual_orders > 0").drop("forecast_orders")
    assert_rows(weeks_with_orders, to_sorted_tuples(run_sql(sample, actuals_sql)))
    forecasts = to_pandas(result)
    assert forecasts.work_type.value_counts().to_dict() == dict.fromkeys(baseline, 4)
    assert (forecasts.forecast_orders >= 0).all()
    mae = (forecasts.forecast_orders - forecasts.actual_orders).abs().mean()
    assert (
        mae
        <= 1.1
        * (forecasts.work_type.map(baseline) - forecasts.actual_orders).abs().mean()
    )


def test_forecast_excludes_forecast_period_from_training(spark):
    weekly_orders = [
        make_work_order(service_date=day(-7 * n), work_type="Check")
        for n in range(1, 11)
    ]
    rare_orders = [make_work_order(service_date=day(-70), work_type="Rare")]
    future_orders = [
        make_work_order(service_date=day(8), work_type=work_type)
        for work_type in ["Check"] * 9 + ["New"]
    ]
    forecasts = demand.forecast(
        make_dataframe(
            spark, "maintenance", weekly_orders + rare_orders + future_orders
        ),
        day(0),
        weeks=2,
    )
    assert_rows(
        forecasts.where("work_type <> 'Rare'"),
        [("Check", day(0), 0, 1.0), ("Check", day(7), 9, 1.0)],
    )
    assert 0 <= forecasts.where("work_type = 'Rare'").first().forecast_orders <= 0.1


def test_forecast_uses_history_older_than_one_year(spark):
    def forecast_level(amplitude: int) -> float:
        old = [("Check", -n, 20 + amplitude * (n // 10 % 2)) for n in range(90, 130)]
        recent = [("Check", -n, 20 + n % 3) for n in range(1, 90)]
        history = spark.createDataFrame(
            old + recent, "work_type string, week long, orders long"
        )
        return demand.forecast_weekly_levels(history).first().forecast_orders

    assert forecast_level(0) != pytest.approx(forecast_level(40), abs=1e-3)


def test_past_recall_campaign_does_not_inflate_forecast(spark):
    weeks_ago = [n for n in range(1, 31) for _ in range(8)] + [11] * 1000
    orders = [
        make_work_order(service_date=day(-7 * n), work_type="Check") for n in weeks_ago
    ]
    (forecast,) = demand.forecast(
        make_dataframe(spark, "maintenance", orders), day(0), weeks=1
    ).collect()
    assert forecast.forecast_orders == pytest.approx(8, abs=1)


def test_multivariate_outlier_has_highest_anomaly_score(spark, tmp_path):
    rng = np.random.default_rng(0)

    def make_driving_reading(speed, **overrides):
        sensors = {
            "speed_kmph": speed,
            "rpm": int(800 + 15 * speed + rng.normal(0, 40)),
            "engine_temp_c": 80 + 0.2 * speed + rng.normal(0, 2),
            "fuel_pct": rng.uniform(20, 90),
        }
        return reading(**{**sensors, **overrides})

    telemetry = [make_driving_reading(speed) for speed in rng.uniform(5, 90, 500)] + [
        make_driving_reading(10.0, rpm=2100, vehicle_id="slipping"),
        make_driving_reading(50.0, engine_temp_c=None, vehicle_id="partial"),
        reading(None),
    ]
    folder = write_tables(
        tmp_path, telemetry=telemetry, vehicles=[vehicle("A", make="M")]
    )
    scores = to_pandas(anomalies.reading_anomaly_scores(spark, folder)).set_index(
        "vehicle_id"
    )
    assert scores.anomaly_score.count() == len(telemetry)
    assert scores.anomaly_score.idxmax() == "slipping"
    assert scores.most_unusual_sensor["slipping"] == "rpm"
    assert scores.anomaly_score["partial"] < 4

    # Baseline: the vehicle model's 500 readings plus the fleet's 501 plausible ones as a weighted prior.
    fleet_readings = scores.loc[["A", "slipping"], list(anomalies.MIN_SPREAD)].to_numpy(
        float
    )
    weights = np.append(np.ones(500), 0) + anomalies.FLEET_PRIOR_READINGS / 501
    centred = fleet_readings[:500] - np.average(fleet_readings, axis=0, weights=weights)
    precision_matrix = np.linalg.inv(np.cov(fleet_readings.T, ddof=0, aweights=weights))
    mahalanobis_distances = np.sqrt((centred @ precision_matrix * centred).sum(axis=1))
    assert scores.anomaly_score["A"].to_numpy() == pytest.approx(mahalanobis_distances)


def test_motion_state_without_baseline_falls_back_to_global_baseline(spark, tmp_path):
    normal_values = {
        "speed_kmph": 50.0,
        "rpm": 1500,
        "engine_temp_c": 90.0,
        "fuel_pct": 50.0,
    }
    telemetry = [
        reading(**normal_values),
        reading("parked", speed_kmph=0.0, rpm=0, engine_temp_c=215.0),
    ]
    scores = anomalies.reading_anomaly_scores(
        spark, write_tables(tmp_path, telemetry=telemetry)
    )
    expected = [("A", None), ("parked", "engine_temp_c")]
    assert_rows(scores, expected, "vehicle_id", "most_unusual_sensor")


# The first date was used for feature selection. The second checks that the features generalize.
@pytest.mark.parametrize("as_of", [date(2024, 12, 28), date(2024, 12, 18)])
def test_short_remaining_useful_life_predicts_repair(spark, data_root, as_of):
    folder = str(data_root / "sf0.1")
    predictions = to_pandas(
        useful_life.remaining_useful_life(spark, folder, as_of=as_of)
    )
    assert not predictions.duplicated(["vehicle_id", "component"]).any()
    assert predictions.eval("0 < earliest_days < remaining_days < latest_days").all()

    next_repairs_sql = f"""
        SELECT vehicle_id, component, min(service_date - DATE '{as_of}') AS days
        FROM maintenance JOIN work_types
            ON lower(trim(maintenance.work_type)) = lower(work_types.work_type)
        WHERE service_date > DATE '{as_of}' GROUP BY ALL
    """
    predictions = predictions.merge(
        run_sql(folder, next_repairs_sql).to_pandas(), how="left"
    )
    auc = compute_roc_auc(predictions.days <= 14, -predictions.remaining_days)
    assert auc >= 0.8
    for column in ("earliest_days", "remaining_days"):
        due_soon = predictions[predictions[column] <= 14]
        expected_coverage = useful_life.QUANTILES[column]
        assert (due_soon.days <= due_soon[column]).mean() == pytest.approx(
            expected_coverage, abs=0.05
        ), column
    # Most upper bounds fall after the log ends (right censoring), so only known exceedances are checked.
    ((last_service_date,),) = to_sorted_tuples(
        run_sql(folder, "SELECT max(service_date) FROM maintenance")
    )
    assert (
        due_soon.days.fillna((last_service_date - as_of).days) > due_soon.latest_days
    ).mean() <= 0.1


def test_useful_life_lookback_spans_weeks_with_readings(spark):
    timestamps = [at(days=-200), at(days=0), at(days=-9000)]
    observations = useful_life.build_observations(
        make_dataframe(spark, "telemetry", [reading("A", ts) for ts in timestamps]),
        make_dataframe(spark, "maintenance", []),
        make_dataframe(spark, "vehicles", [vehicle("A")]),
        make_dataframe(
            spark, "work_types", [{"work_type": "Flush", "component": "crew's cab"}]
        ),
        as_of=day(0),
    )
    assert_rows(
        observations.select("as_of_date"), [(day(-7 * week),) for week in range(29)]
    )


def test_models_handle_edge_case_rows(spark, tmp_path):
    tables = generate_edge_case_fleet()
    folder = write_tables(tmp_path, **tables)
    split_date = date(2025, 3, 10)
    outputs = {
        "risk": service_need.predict_service_need(spark, folder, split=split_date),
        "predicted_hours": downtime.predict_downtime(spark, folder, split=split_date),
        "forecast_orders": demand.forecast_workshop_demand(spark, folder, split_date),
        "segment": segments.vehicle_usage_segments(spark, folder),
        "anomaly_score": anomalies.reading_anomaly_scores(spark, folder),
        "remaining_days": useful_life.remaining_useful_life(spark, folder),
    }
    for column, result in outputs.items():
        values = to_pandas(result)[column]
        assert len(values) and np.isfinite(values).all() and (values >= 0).all(), column
    assert outputs["anomaly_score"].count() == len(tables["telemetry"])
