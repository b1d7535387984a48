"""Tests for the reporting layer and column masking. All identifiers are synthetic."""

from datetime import date, datetime

import pytest

from axlehouse.functions.alert_rules import AlertRules
from axlehouse.functions.masking import mask_for_role
from axlehouse.plans import diagnostics, publishing, reporting, sharing
from tests.support import (
    assert_rows,
    at,
    day,
    write_tables,
    make_dataframe,
    make_work_order,
    reading,
    vehicle,
)


def test_values_exactly_at_threshold_are_not_flagged(spark, tmp_path):
    values = [(105.0, 15.0), (None, None), (105.01, 14.99)]
    rows = [reading(engine_temp_c=temp, fuel_pct=fuel) for temp, fuel in values]
    flags = reporting.fct_telemetry(spark, write_tables(tmp_path, telemetry=rows))
    assert_rows(flags, [(0, 0), (0, 0), (1, 1)], "high_temp_flag", "low_fuel_flag")


def test_active_alerts_selects_one_alert_per_vehicle_by_date_and_priority(
    spark, tmp_path
):
    telemetry = [
        *[reading("all", engine_temp_c=110.0, fuel_pct=1.0, harsh_braking=True)] * 4,
        *[reading("four", harsh_braking=True)] * 4,
        *[reading("three", harsh_braking=True)] * 3,
        reading("recovered", at(days=0), engine_temp_c=110.0),
        reading("recovered", at(days=1), fuel_pct=1.0),
        reading("recovered", at(days=2), fuel_pct=90.0),
        reading("undated", at(days=9), engine_temp_c=110.0),
        reading("undated", None, fuel_pct=1.0),
        reading("unknown", engine_temp_c=110.0),
        reading(None, engine_temp_c=110.0),
    ]
    vehicle_ids = ["all", "four", "three", "recovered", "undated", None]
    vehicles = [
        vehicle(vehicle_id, depot=depot)
        for depot in ("Old", "New")
        for vehicle_id in vehicle_ids
    ]
    assert_rows(
        reporting.active_alerts(
            spark, write_tables(tmp_path, telemetry=telemetry, vehicles=vehicles)
        ),
        [
            ("all", "New", "High Temp", day(0)),
            ("four", "New", "Harsh Braking", day(0)),
            ("recovered", "New", "Low Fuel", day(1)),
            ("undated", "New", "Low Fuel", None),
        ],
        *("vehicle_id", "depot", "alert_type", "event_date"),
    )


def test_alert_thresholds_are_configurable(spark):
    rules = AlertRules(max_temp_c=95)
    daily_fact = reporting.build_daily_fact(
        make_dataframe(spark, "telemetry", [reading(engine_temp_c=96.0)]), rules
    )
    alerts = reporting.build_alert_list(
        daily_fact, make_dataframe(spark, "vehicles", [vehicle()]), rules
    )
    assert (daily_fact.first().high_temp_events, alerts.first().alert_type) == (
        1,
        "High Temp",
    )


def test_dim_date_week_can_start_in_previous_year(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        telemetry=[reading("A", datetime(2023, 1, 1, 23, 59)), reading("A", None)],
        maintenance=[make_work_order(service_date=date(2023, 1, 1))],
    )
    expected = [(date(2023, 1, 1), 2023, 1, "Jan", 1, "Sun", date(2022, 12, 26))]
    assert_rows(reporting.dim_date(spark, folder), expected)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (diagnostics.vehicle_summary, "avg_temp"),
        (diagnostics.implausible_readings, "fuel_pct"),
        (diagnostics.anomalous_days, "event_date"),
        (diagnostics.vehicles_per_depot, "vehicle_count"),
        (diagnostics.recent_task_runs, "scheduled_time"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_first(
    spark, data_root, report, column
):
    values = [row[column] for row in report(spark, str(data_root / "sf0.01")).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values == [None] * (len(values) - len(sorted_non_null)) + sorted_non_null


def test_views_reflect_new_rows_without_republishing(spark, tmp_path):
    folder = write_tables(tmp_path, vehicles=[vehicle(depot="Old")])
    publishing.publish_reporting_views(spark, folder, prefix="later")
    assert spark.table("later_analyst.vw_active_alerts").count() == 0
    write_tables(
        tmp_path, vehicles=[vehicle(depot="New")], telemetry=[reading(fuel_pct=2.0)]
    )
    alerts = spark.sql("SELECT depot, alert_type FROM later_analyst.vw_active_alerts")
    assert_rows(alerts, [("New", "Low Fuel")])


def test_published_views_mask_identifiers_for_analysts(spark, tmp_path):
    folder = write_tables(
        tmp_path, vehicles=[vehicle(vin="SECRET", registration_no="SECRET")]
    )
    for role in ("analyst", "AccountAdmin"):
        publishing.publish_reporting_views(spark, folder, prefix="guarded", role=role)
    for namespace, expected_count in (
        ("guarded_analyst", 0),
        ("guarded_accountadmin", 1),
    ):
        views = [
            spark.table(f"{namespace}.{t.name}")
            for t in spark.catalog.listTables(namespace)
        ]
        unmasked_counts = [
            view.filter("vin = 'SECRET' OR registration_no = 'SECRET'").count()
            for view in views
            if "vin" in view.columns
        ]
        assert unmasked_counts == [expected_count] * 3


def test_shared_views_enforce_session_role_even_when_cached(spark, tmp_path):
    tables = publishing.get_table_relations(
        write_tables(tmp_path, vehicles=[vehicle(vin="SECRET")])
    )
    roles = ("AccountAdmin", "analyst", None)
    admin_session, *non_admin_sessions = (
        sharing.open_session(spark, role) for role in roles
    )
    sharing.share_views(admin_session, tables, {"raw_lines": tables["vehicles"]})
    cached_df = admin_session.table("global_temp.dim_vehicle").cache()
    assert_rows(cached_df, [("SECRET",)], "vin")
    for session in non_admin_sessions:
        assert_rows(session.table("global_temp.dim_vehicle"), [("*" * 12,)], "vin")
        assert (
            session.table("global_temp.vehicles").filter("vin = 'SECRET'").count() == 0
        )
        with pytest.raises(Exception, match="only the admin"):
            session.table("global_temp.raw_lines").collect()
    cached_df.unpersist()
    with pytest.raises(Exception, match="reader_role"):
        spark.table("global_temp.dim_vehicle").collect()


@pytest.mark.parametrize("role", ["analyst", "accountadmin ", "", None])
def test_masks_null_and_empty_identifiers(spark, role):
    masked_df = mask_for_role(
        make_dataframe(spark, "vehicles", [vehicle(vin=None, registration_no="")]), role
    )
    assert_rows(
        masked_df, [("A", "*" * 12, "*" * 6)], "vehicle_id", "vin", "registration_no"
    )
