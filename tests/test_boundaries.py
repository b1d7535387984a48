"""Hand-computed edge cases covering boundaries, nulls and ties. All data is synthetic."""

import pytest

from axlehouse.jobs import discover_jobs
from tests.support import (
    MONDAY,
    assert_rows,
    at,
    day,
    write_tables,
    make_work_order,
    reading,
    vehicle,
)

JOBS = discover_jobs()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends rows to the input tables and runs a job on them."""
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def documents(*texts, load_ts=MONDAY) -> list[dict]:
    return [{"data": text, "load_ts": load_ts} for text in texts]


def hot(vehicle_id="A", days=0, temp=105.5) -> dict:
    return reading(vehicle_id, at(days=days), engine_temp_c=temp)


def test_row_counts_include_duplicates_and_empty_tables(run):
    result = run(
        "table_row_counts", telemetry=[reading(None, None)] * 3, vehicles=[vehicle()]
    )
    expected = {"telemetry": 3, "vehicles": 1, "maintenance": 0, "telemetry_raw": 0}
    assert_rows(result, list(expected.items()))


def test_freshness_ignores_nulls_and_includes_future_timestamps(run):
    assert_rows(run("telemetry_freshness", telemetry=[reading("A", None)]), [(None,)])
    future_ts = at(days=900, microseconds=1)
    assert_rows(
        run("telemetry_freshness", telemetry=[reading(), reading(None, future_ts)]),
        [(future_ts,)],
    )


def test_fleet_extremes_groups_null_keys_and_matches_ids_exactly(run):
    assert_rows(run("fleet_extremes", telemetry=[reading()]), [(None, None, 0)])
    rows = [
        reading(vehicle_id, harsh_braking=True, fuel_pct=-1.0)
        for vehicle_id in ("A", "a", "A ")
    ]
    rows += [reading(None, None, harsh_braking=True, engine_temp_c=215.0)] * 2
    assert_rows(run("fleet_extremes", telemetry=rows), [(215.0, -1.0, 2)])


def test_warm_days_preview_returns_first_ten_rows_with_nulls_last(run):
    rows = [hot("B", days, 90.5) for days in range(8)] + [
        hot("A", 0, 90.0),
        hot(None),
        hot("a"),
    ]
    rows += [reading("B", None, engine_temp_c=temp) for temp in (106.0, 80.0, None)]
    expected = [("B", day(n), 90.5, 0) for n in range(8)] + [("B", None, 93.0, 1)]
    assert_rows(
        run("warm_days_preview", telemetry=rows),
        [*expected, ("a", day(0), 105.5, 1)],
        *("vehicle_id", "event_date", "avg_engine_temp_c", "high_temp_events"),
    )


def test_as_of_includes_row_loaded_exactly_one_minute_earlier(run):
    load_times = {
        "A": at(),
        "B": at(microseconds=1),
        "C": at(minutes=1),
        None: at(days=-1),
    }
    rows = [
        vehicle(vehicle_id, load_ts=load_ts)
        for vehicle_id, load_ts in load_times.items()
    ]
    assert_rows(run("vehicles_as_of", vehicles=rows), [("A",), (None,)], "vehicle_id")


def test_key_profile_counts_top_level_keys_by_last_value_type(run):
    rows = documents(
        '{"a": "1", "a": 1, "A": {"b": null}}', "{}", "[1]", "null", "{", None
    )
    rows += documents('{"a": 2.5, "b": "2", "c": null}', load_ts=at(days=1))
    assert_rows(
        run("telemetry_key_profile", telemetry_raw=rows),
        [
            ("a", "number", 2, MONDAY, at(days=1)),
            ("b", "string", 1, at(days=1), at(days=1)),
            ("c", "null", 1, at(days=1), at(days=1)),
            ("A", "object", 1, MONDAY, MONDAY),
            (None, "array", 1, MONDAY, MONDAY),
            (None, "null", 1, MONDAY, MONDAY),
            (None, "invalid", 2, MONDAY, MONDAY),
        ],
    )


def test_failure_rate_is_computed_per_load_date(run):
    rows = documents("{", '{"rpm": "x", "fuel_pct": "y"}', '{"rpm": "x"}', "{}")
    assert_rows(
        run(
            "document_failure_report",
            telemetry_raw=rows + documents("{}", load_ts=at(days=1)),
        ),
        [(day(0), "bad_json", None, 1, 0.25), (day(0), "bad_value", "rpm", 2, 0.5)],
    )


def test_reading_with_multiple_faults_counts_as_faulty_once(run):
    valid_fields = {
        "gps_lat": 0.0,
        "gps_lon": 1.0,
        "speed_kmph": 200.0,
        "engine_temp_c": 0.0,
    }
    valid_fields |= {"rpm": 0, "fuel_pct": 100.0}
    faults = [
        {},
        {"event_ts": None},
        {"event_ts": at(days=61), "gps_lon": 0.0},
        {"rpm": None},
    ]
    faults += [{"rpm": 40, "fuel_pct": 1500.0}, {"vehicle_id": None}]
    result = run(
        "tracker_health",
        telemetry=[reading(**valid_fields | fault) for fault in faults],
    )
    assert_rows(result, [("A", 5, 1, 1, 1, 1, 1, 1, 0.8)])


def test_reconciliation_matches_vehicle_ids_exactly(run):
    result = run(
        "vehicle_id_reconciliation",
        vehicles=[vehicle(vehicle_id) for vehicle_id in ("A", "B", None)],
        telemetry=[
            reading("A", None),
            *map(reading, ["a", "a", None]),
            reading("", None),
        ],
        maintenance=[make_work_order(None, "B"), make_work_order(None, "C")],
    )
    expected = [("a", "unregistered", 2, 0, MONDAY), ("", "unregistered", 1, 0, None)]
    assert_rows(
        result,
        [*expected, ("B", "silent", 0, 1, None), ("C", "unregistered", 0, 1, None)],
    )


def test_late_arrival_one_hour_threshold_is_exclusive(run):
    event_times = [
        None,
        at(microseconds=1),
        at(),
        at(hours=-1),
        at(hours=-1, milliseconds=-500),
    ]
    rows = [reading("A", event_ts, load_ts=MONDAY) for event_ts in event_times]
    rows += [
        reading(None, at(minutes=-1), load_ts=MONDAY),
        reading("A", None, load_ts=at(days=1)),
    ]
    assert_rows(
        run("late_arrival_report", telemetry=rows),
        [(day(0), 6, 1, 1, 1, 1, 3600.5), (day(1), 1, 1, 0, 0, 0, None)],
    )


def test_tied_depots_share_rank_and_previous_week_is_null_after_gap(run):
    depots = [("A", "Old"), ("A", "N"), ("B", None), ("C", "S")]
    vehicles = [vehicle(vehicle_id, depot=depot) for vehicle_id, depot in depots]
    rows = [
        hot("A", 6),
        hot("B"),
        hot("C", 0, 105.0),
        hot("A", 7),
        hot("A", 8, 1.0),
        hot("A", 21),
    ]
    assert_rows(
        run(
            "depot_weekly_alerts", vehicles=vehicles, telemetry=[*rows, hot("unknown")]
        ),
        [
            ("N", day(0), 1, 1, 1, 1.0, None, 1),
            (None, day(0), 1, 1, 1, 1.0, None, 1),
            ("S", day(0), 1, 1, 0, 0.0, None, 3),
            ("N", day(7), 1, 2, 1, 0.5, 1.0, 1),
            ("N", day(21), 1, 1, 1, 1.0, None, 1),
        ],
    )


def test_health_profile_deduplicates_corrected_orders_and_excludes_undated_alerts(run):
    orders = [
        make_work_order("W", "B", 99),
        make_work_order("W", "A", 5, service_date=day(2), downtime_hours=1.5),
    ]
    result = run(
        "vehicle_health_profile",
        vehicles=[vehicle("A"), vehicle("B")],
        telemetry=[
            hot(),
            hot(),
            reading("A", None, fuel_pct=1.0),
            reading("A", at(days=1)),
        ],
        maintenance=[
            *orders,
            make_work_order(None, "A", 1),
            make_work_order(None, "A"),
        ],
    )
    assert_rows(
        result.drop("depot", "make", "model", "status"),
        [
            ("A", 4, at(days=1), 1, day(0), 3, 6, 1.5, day(2)),
            ("B", 0, None, 0, None, 0, 0, 0.0, None),
        ],
    )


def test_service_on_alert_date_counts_as_next_service(run):
    rows = [hot("A", 0), hot("A", 3), reading("A", at(days=3), fuel_pct=1.0)]
    rows += [
        reading("A", at(days=4), fuel_pct=14.9),
        reading("A", at(days=5), fuel_pct=15.0),
    ]
    orders = [make_work_order(service_date=date) for date in (day(3), day(3), None)]
    assert_rows(
        run("alert_to_service_lag", telemetry=rows, maintenance=orders),
        [
            ("A", day(0), "High Temp", None, day(3), 3),
            ("A", day(3), "High Temp", None, day(3), 0),
            ("A", day(4), "Low Fuel", day(3), None, None),
        ],
    )


def test_drift_baseline_is_fourteen_day_rolling_average_of_daily_means(run):
    samples = [(0, 0.0), (14, 150.0), (14, 50.0), (14, 150.5), (15, 80.0), (16, 45.0)]
    assert_rows(
        run(
            "engine_temp_drift", telemetry=[hot("A", *sample) for sample in samples]
        ).drop("vehicle_id"),
        [
            (day(0), 0.0, 0, None, None),
            (day(14), 100.0, 1, 0.0, None),
            (day(15), 80.0, 1, 100.0, 0.8),
            (day(16), 45.0, 2, 90.0, 0.5),
        ],
    )


def test_before_and_after_windows_exclude_service_date(run):
    samples = [
        (-8, 200.0),
        (-7, 106.0),
        (-1, 100.0),
        (0, 200.0),
        (7, 105.0),
        (8, 200.0),
        (2, None),
    ]
    orders = [
        make_work_order(service_date=day(n), work_type="Flush") for n in (0, 0, 15, 16)
    ] + [make_work_order()]
    rows = [hot("A", *sample) for sample in samples]
    result = run("service_before_after", telemetry=rows, maintenance=orders)
    assert_rows(
        result.drop("vehicle_id", "work_type"),
        [(day(0), 2, 1, 103.0, 105.0, 1, 0), (day(15), 1, 0, 200.0, None, 1, 0)],
    )


def test_cost_per_km_excludes_start_date_and_includes_end_date(run):
    odometer_readings = [("A", 0, 0), ("A", 9, 40), ("A", 20, -1), ("B", 0, 7)]
    vehicles = [
        vehicle(vehicle_id, last_updated=day(n), odometer_km=km)
        for vehicle_id, n, km in odometer_readings
    ]
    costs = [
        (None, 0, 500),
        ("W", 1, 500),
        ("W", 1, 14),
        (None, 9, -4),
        (None, 10, 500),
    ]
    orders = [
        make_work_order(order_id, "A", cost, service_date=day(n))
        for order_id, n, cost in costs
    ]
    assert_rows(
        run("cost_per_km", vehicles=vehicles, maintenance=orders),
        [("A", day(0), day(9), 40, 2, 10, 0.25), ("B", day(0), day(0), 0, 0, 0, None)],
    )


def test_repeat_repairs_match_within_thirty_days_excluding_same_day(run):
    costs = [(0, 1), (0, 1), (30, 2), (30, 3), (61, 4), (62, None)]
    orders = [
        make_work_order(None, "A", cost, service_date=day(n), work_type="Axle")
        for n, cost in costs
    ]
    orders += [make_work_order(service_date=day(1), work_type="axle")]
    assert_rows(
        run("repeat_repairs", maintenance=orders),
        [
            ("A", "Axle", day(30), day(0), 30, 2, 5),
            ("A", "Axle", day(62), day(61), 1, 1, None),
        ],
    )


def test_median_downtime_averages_middle_values_for_even_count(run):
    downtimes = [("A", 1.0), ("A", 2.0), ("B", 5.0), (None, 90.0), ("B", None)]
    orders = [
        make_work_order(
            None,
            vehicle_id,
            technician="T",
            service_date=day(0),
            labour_hours=1,
            downtime_hours=hours,
        )
        for vehicle_id, hours in downtimes
    ]
    assert_rows(
        run("technician_workload", maintenance=[*orders, make_work_order(None, None)]),
        [("T", day(-5), 5, 2, 5.0, 3.5), (None, None, 1, 0, None, None)],
    )


def test_hotspots_floor_coordinates_and_require_harsh_braking(run):
    def make_gps_reading(lat, lon, vehicle_id="A", harsh_braking=True):
        return reading(
            vehicle_id, gps_lat=lat, gps_lon=lon, harsh_braking=harsh_braking
        )

    rows = [
        make_gps_reading(-0.001, 0.019, *args)
        for args in [("A",), ("A",), (None,), ("B", None)]
    ]
    rows += [
        make_gps_reading(0.0, 0.0),
        make_gps_reading(90.5, 0.0),
        make_gps_reading(90.0, -180.0),
    ]
    assert_rows(
        run(
            "harsh_braking_hotspots",
            telemetry=[*rows, make_gps_reading(5.0, 5.0, harsh_braking=False)],
        ),
        [(-1, 1, 4, 3, 1, 0.75), (9000, -18000, 1, 1, 1, 1.0)],
    )


def test_braking_burst_window_end_is_exclusive(run):
    minute_offsets = {"A": (-30, -30, 0, 29.99), "B": (0, 0, 0, 60)}
    rows = [
        reading(v, at(minutes=n), harsh_braking=True)
        for v in minute_offsets
        for n in minute_offsets[v]
    ]
    result = run(
        "stream_braking_bursts", telemetry=[*rows, reading("A", speed_kmph=99.0)]
    )
    assert_rows(result, [("A", at(minutes=-30), at(minutes=30), 4, None)])


def test_orders_join_to_all_overheats_in_next_seven_days(run):
    rows = [hot("A", days) for days in (0.9, 1, 7.9, 7.9, 8)] + [
        hot("A", 2, 105.0),
        hot(None, 1),
    ]
    orders = [
        make_work_order(None, vehicle_id, service_date=day(0))
        for vehicle_id in ("A", "A", None)
    ]
    result = run("stream_overheats_after_service", telemetry=rows, maintenance=orders)
    assert_rows(result, [("A", 1)] * 2 + [("A", 7)] * 4, "vehicle_id", "days_after")


def test_deduplication_requires_identical_dtc_codes(run):
    code_lists = [None, [], ["a", "b"], ["b", "a"]]
    rows = [reading(None, None, dtc_codes=codes) for codes in code_lists]
    rows += [{**row, "load_ts": MONDAY} for row in rows]
    assert_rows(
        run("stream_dedupe_readings", telemetry=rows),
        list(zip(code_lists)),
        "dtc_codes",
    )


def test_last_known_state_breaks_ties_by_max_value_and_ignores_far_future_events(run):
    samples = [(1.0, 9.0, 20.0), (2.0, 3.0, 10.0), (2.0, 4.0, None)]
    rows = [
        reading("A", gps_lat=lat, gps_lon=lon, fuel_pct=fuel)
        for lat, lon, fuel in samples
    ]
    rows += [reading("A", at(days=60), gps_lat=0.0, gps_lon=0.0), reading("B")]
    rows += [reading(vehicle_id, at(days=61), fuel_pct=99.0) for vehicle_id in "AC"]
    assert_rows(
        run("stream_last_known_state", telemetry=rows),
        [
            ("A", at(days=60), MONDAY, 2.0, 4.0, MONDAY, 20.0),
            ("B", MONDAY, *[None] * 5),
        ],
    )
