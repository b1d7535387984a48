"""Tests that check reports on small inputs against hand-calculated results."""

import math
from decimal import Decimal

from axlehouse.functions.geo import EARTH_RADIUS_KM
from axlehouse.plans import alerts, driving, engines, faults, places, workshop
from tests.support import (
    assert_rows,
    at,
    day,
    make_dataframe,
    make_work_order,
    reading,
    vehicle,
)

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def test_gap_of_exactly_thirty_minutes_does_not_split_trip(spark):
    timestamps = [
        at(minutes=-15),
        at(minutes=15),
        at(minutes=15),
        at(minutes=45, microseconds=1),
    ]
    trips_df = driving.sessionize_trips(
        make_dataframe(spark, "telemetry", [reading("A", ts) for ts in timestamps])
    )
    expected = [(timestamps[0], timestamps[1], 3), (timestamps[3], timestamps[3], 1)]
    assert_rows(trips_df, expected, "trip_start", "trip_end", "readings")


def test_midnight_crossing_assigns_distance_to_end_date_and_idle_time_to_start_date(
    spark,
):
    rows = [
        reading(
            "A", at(minutes=minute), gps_lat=lat, gps_lon=0.0, speed_kmph=0.0, rpm=rpm
        )
        for minute, lat, rpm in [
            (-5, 10.0, 700),
            (5, 0.0, 0),
            (10, 11.0, 700),
            (41, 12.0, 700),
        ]
    ]
    telemetry_df = make_dataframe(spark, "telemetry", rows * 2)
    assert_rows(
        driving.compute_daily_distances(telemetry_df),
        [("A", day(-1), 1, 0, 0.0), ("A", day(0), 2, 1, KM_PER_DEGREE)],
    )
    assert_rows(
        driving.compute_idle_time(telemetry_df),
        [("A", day(-1), 600.0, 600.0, 1.0), ("A", day(0), 300.0, 0.0, 0.0)],
    )


def test_fuel_jumps_exclude_slow_drops_but_include_slow_refuels(spark):
    fuel_levels = [(0, 60.3), (10, 40.3), (20, 127.5), (100, 10.0), (900, 30.0)]
    rows = [
        reading("A", at(minutes=minute), fuel_pct=level)
        for minute, level in fuel_levels
    ]
    jumps_df = driving.detect_fuel_jumps(make_dataframe(spark, "telemetry", rows))
    assert_rows(
        jumps_df, [("sudden_drop", -20.0), ("refuel", 20.0)], "jump_type", "change_pct"
    )


def test_fuel_consumption_excludes_refuelling(spark):
    rows = [
        reading("A", at(minutes=10 * n), gps_lat=1.0 + n, gps_lon=0.0, fuel_pct=level)
        for n, level in enumerate([50.0, 45.0, 95.0, 92.0])
    ]
    vehicles_df = make_dataframe(spark, "vehicles", [vehicle()])
    consumption_df = driving.compute_fuel_consumption(
        make_dataframe(spark, "telemetry", rows), vehicles_df
    )
    assert_rows(
        consumption_df, [(8.0, 400 / KM_PER_DEGREE)], "fuel_used_pct", "pct_per_100km"
    )


def test_overheat_episode_ends_on_normal_temperature_but_not_on_null(spark):
    temps = [(50, 106.0), (55, None), (65, 120.0), (65, 90.0), (70, 105.0), (75, 107.0)]
    rows = [
        reading("A", at(minutes=minute), engine_temp_c=temp) for minute, temp in temps
    ]
    assert_rows(
        engines.detect_overheat_episodes(make_dataframe(spark, "telemetry", rows)),
        [
            ("A", at(minutes=50), at(minutes=65), 2, 120.0, False),
            ("A", at(minutes=75), at(minutes=75), 1, 107.0, False),
        ],
    )


def test_day_without_readings_ends_alert_streak(spark):
    rows = [reading("A", at(days=n), fuel_pct=1.0) for n in (0, 1, 3)]
    rows.append(reading("A", at(days=1), engine_temp_c=110.0))
    assert_rows(
        alerts.find_alert_streaks(make_dataframe(spark, "telemetry", rows)),
        [("A", day(0), day(1), 2, 1, 2, 0), ("A", day(3), day(3), 1, 0, 1, 0)],
    )


def test_reading_is_attributed_to_depot_as_of_event_time(spark):
    vehicle_rows = [
        vehicle(depot=depot, load_ts=at(hours=hour))
        for hour, depot in [(9, "N"), (15, "S")]
    ]
    telemetry_df = make_dataframe(
        spark,
        "telemetry",
        [reading("A", at(hours=hour)) for hour in (8, 9, 12, 15, 23)],
    )
    activity_df = places.compute_depot_activity(
        telemetry_df, make_dataframe(spark, "vehicles", vehicle_rows)
    )
    assert_rows(activity_df, [(None, 1), ("N", 2), ("S", 2)], "depot", "readings")


def test_sparse_grid_cell_does_not_connect_stop_sites(spark):
    counts_by_cell = {(5, 7): 3, (6, 6): 3, (7, 6): 2, (8, 6): 4}
    rows = [
        reading(gps_lat=(y + 0.5) / 1000, gps_lon=(x + 0.5) / 1000, speed_kmph=0.0)
        for (y, x), reading_count in counts_by_cell.items()
        for _ in range(reading_count)
    ]
    sites_df = places.cluster_stop_sites(make_dataframe(spark, "telemetry", rows))
    assert_rows(
        sites_df, [(5, 7, 2, 6, 1, 0.006, 0.007), (8, 6, 1, 4, 1, 0.0085, 0.0065)]
    )


def test_lift_includes_visits_without_fault_codes(spark):
    work_types = {"A": "Radiator", "B": "Check", "C": "Check", "silent": "Check"}
    orders = [
        make_work_order(None, vehicle_id, service_date=day(7), work_type=work_type)
        for vehicle_id, work_type in work_types.items()
    ]
    rows = [
        reading("A", dtc_codes=["K1", "K1", None]),
        reading("B"),
        reading("C", dtc_codes=[]),
    ]
    lift_df = faults.compute_code_lift(
        make_dataframe(spark, "maintenance", orders),
        make_dataframe(spark, "telemetry", rows),
    )
    assert_rows(lift_df, [("Radiator", "K1", 1, 1, 3.0)])


def test_merges_downtime_intervals_nested_in_longer_order(spark):
    intervals = [(0, 96.0), (1, 1.0), (3, 1.0), (4, 6.0), (5, 0.5)]
    orders = [
        make_work_order(service_date=day(n), downtime_hours=hours)
        for n, hours in intervals
    ]
    merged_df = workshop.merge_downtime_intervals(
        make_dataframe(spark, "maintenance", orders)
    )
    assert_rows(merged_df, [(4, 102.0), (1, 0.5)], "work_orders", "off_road_hours")


def test_corrected_order_is_counted_once_per_rollup_level(spark):
    orders = [
        make_work_order("W1", cost=900),
        make_work_order("W1", cost=100),
        make_work_order(cost=5),
        make_work_order(cost=5),
    ]
    rollup_df = workshop.build_cost_rollup(
        make_dataframe(spark, "maintenance", orders),
        make_dataframe(spark, "vehicles", []),
    )
    expected = [(level, 3, Decimal(110)) for level in range(4)]
    assert_rows(rollup_df, expected, "rollup_level", "work_orders", "parts_cost_inr")


def test_open_service_intervals_are_right_censored(spark):
    service_days = {"A": (0, 10, 30), "B": (0, 10), "C": (25,)}
    orders = [
        make_work_order(None, vehicle_id, service_date=day(n))
        for vehicle_id in service_days
        for n in service_days[vehicle_id]
    ]
    survival_df = workshop.estimate_interval_survival(
        make_dataframe(spark, "maintenance", orders),
        make_dataframe(spark, "vehicles", list(map(vehicle, service_days))),
    )
    assert_rows(survival_df, [(None, 10, 4, 2, 0.5), (None, 20, 2, 1, 0.25)])


def test_estimates_due_dates_only_for_work_with_regular_intervals(spark):
    service_days = {
        "Check": (0, 10, 20, 31, 40),
        "Repair": (0, 1, 3, 20, 60, 65),
        "Rare": (0, 30),
    }
    orders = [
        make_work_order(service_date=day(n), work_type=work_type)
        for work_type in service_days
        for n in service_days[work_type]
    ]
    orders += [
        make_work_order("W", service_date=day(n), work_type=" check") for n in (45, 50)
    ]
    orders += [
        make_work_order(None, vehicle_id, service_date=day(0), work_type="Check")
        for vehicle_id in ("old", "?")
    ]
    vehicle_rows = [vehicle("A"), vehicle("old"), vehicle("old", status=" retired")]
    due_dates_df = workshop.estimate_due_dates(
        make_dataframe(spark, "maintenance", orders),
        make_dataframe(spark, "vehicles", vehicle_rows),
    )
    assert_rows(
        due_dates_df,
        [
            ("A", "check", day(50), 5, 10.0, day(60), 5),
            ("A", "repair", day(65), 5, None, None, None),
            ("A", "rare", day(30), 1, None, None, None),
        ],
    )


def test_availability_uses_fleet_as_of_each_day(spark):
    downtimes = [("A", -1, 60.0), ("A", -1, 5.0), ("late", 0, 6.0), ("B", 2, 6.0)]
    orders = [
        make_work_order(
            None,
            vehicle_id,
            service_date=day(start),
            downtime_hours=hours,
            load_ts=at(days=3),
        )
        for vehicle_id, start, hours in downtimes
    ]
    vehicle_rows = [
        *(vehicle(vehicle_id, depot="North") for vehicle_id in "AB"),
        vehicle("A", depot=None, load_ts=at(days=1, hours=9)),
        vehicle("B", depot="North", status="RETIRED", load_ts=at(days=2)),
        vehicle("late", depot="North", load_ts=at(days=3)),
    ]
    assert_rows(
        workshop.availability(
            make_dataframe(spark, "maintenance", orders),
            make_dataframe(spark, "vehicles", vehicle_rows),
        ),
        [
            *(("North", day(n), 2, 1, 24.0, 0.5) for n in (-1, 0)),
            *(("North", day(n), 1, 0, 0.0, 1.0) for n in (1, 3)),
            ("North", day(2), 0, 0, 0.0, None),
            *((None, day(n), 0, 0, 0.0, None) for n in (-1, 0)),
            (None, day(1), 1, 1, 12.0, 0.5),
            *((None, day(n), 1, 0, 0.0, 1.0) for n in (2, 3)),
        ],
    )


def test_lower_temperature_limit_trades_precision_for_recall(spark):
    peak_temps = {"A": 110.0, "B": 100.5, "C": 100.5}
    rows = [
        reading(vehicle_id, engine_temp_c=temp)
        for vehicle_id, temp in peak_temps.items()
    ]
    orders = [
        make_work_order(None, vehicle_id, service_date=day(7)) for vehicle_id in "AB"
    ]
    backtest_df = engines.backtest_temperature_limits(
        make_dataframe(spark, "telemetry", rows),
        make_dataframe(spark, "maintenance", orders),
        limits_c=[100, 101],
    )
    assert_rows(backtest_df, [(100, 3, 2, 2 / 3, 1.0), (101, 1, 1, 1.0, 0.5)])
