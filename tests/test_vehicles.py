"""Tests for vehicle merges, versioning and identity resolution. All identifiers are synthetic."""

import pytest

from axlehouse.plans import vehicles
from axlehouse.plans.quality import audit_vehicles
from tests.support import (
    assert_rows,
    at,
    day,
    write_tables,
    make_dataframe,
    make_stage_lines,
    vehicle,
)


def snapshot(file_suffix: str, arrived_at, **depots: str) -> list[dict]:
    lines = [f"{vehicle_id},,,,,,{depot},,,," for vehicle_id, depot in depots.items()]
    return make_stage_lines(
        f"vehicles_master_{file_suffix}.csv", ["header", *lines], arrived_at
    )


def test_merge_actions_reflect_only_newly_staged_files(spark, tmp_path, monkeypatch):
    def run_merge(**tables):
        merged_df = vehicles.merge_vehicle_files(
            spark, write_tables(tmp_path, **tables), f"{tmp_path}/out"
        )
        return merged_df.select("vehicle_id", "depot", "merge_action")

    existing_rows = [
        vehicle(vehicle_id, depot="Old", load_ts=at(days=9)) for vehicle_id in "AB"
    ]
    first_merge_df = run_merge(
        vehicles=existing_rows, csv_stage=snapshot("z", at(days=0), A="", C="One")
    )
    expected_first_merge = [
        ("A", None, "updated"),
        ("B", "Old", "kept"),
        ("C", "One", "inserted"),
    ]
    assert_rows(first_merge_df, expected_first_merge)

    def failing_write(*args):
        raise OSError("stopped in the merge")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(vehicles.VehicleTable, "_write_files", failing_write)
        run_merge(csv_stage=snapshot("a", at(days=1), C="Two"))
    table = vehicles.VehicleTable(spark, f"{tmp_path}/out/vehicles_processed")
    assert_rows(table.read(), expected_first_merge, *first_merge_df.columns)
    assert_rows(
        run_merge(),
        [("A", None, "kept"), ("B", "Old", "kept"), ("C", "Two", "updated")],
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    loads = [
        (0, "North"),
        (1, "Hidden"),
        (1, "North"),
        (2, None),
        (3, None),
        (4, "North"),
    ]
    rows = [vehicle(depot=depot, load_ts=at(days=n)) for n, depot in loads]
    assert_rows(
        vehicles.versions(make_dataframe(spark, "vehicles", rows)).select(
            "version_no", "depot", "valid_to"
        ),
        [(1, "North", at(days=2)), (2, None, at(days=4)), (3, "North", None)],
    )


def test_vehicle_missing_from_one_snapshot_is_deleted_then_reinserted(spark):
    rows = [
        vehicle("A", load_ts=at(days=0)),
        vehicle(None, load_ts=at(days=3)),
        vehicle("A", load_ts=at(days=7)),
        vehicle("A", load_ts=at(days=8), status="RETIRED", vin=""),
    ]
    assert_rows(
        vehicles.diff_snapshots(make_dataframe(spark, "vehicles", rows)).drop(
            "vehicle_id"
        ),
        [
            (day(0), "INSERT", None),
            (day(3), "DELETE", None),
            (day(7), "INSERT", None),
            (day(8), "UPDATE", "vin,status"),
        ],
    )


def test_identity_resolution_matches_only_identifiers_of_same_type(spark):
    rows = [
        vehicle("A", vin=" v1 "),
        vehicle("B", vin="V1"),
        vehicle("B", registration_no="R1"),
        vehicle("C", registration_no="r1", vin=""),
        vehicle("D", registration_no="V1", vin=""),
        vehicle("E", vin="é"),
        vehicle("F", vin="É"),
        vehicle(None, vin="é", registration_no="R1"),
    ]
    expected = [(vehicle_id, "A", 3) for vehicle_id in "ABC"] + [
        (vehicle_id, vehicle_id, 1) for vehicle_id in "DEF"
    ]
    assert_rows(
        vehicles.resolve_vehicle_identities(make_dataframe(spark, "vehicles", rows)),
        expected,
    )


def test_audit_compares_with_previous_row_across_line_number_gaps(spark):
    odometer_by_line = {2: 500, 100_001: 400, 100_002: -1, 900_000: 0}
    rows = [
        vehicle(
            registration_no="R",
            odometer_km=km,
            line_no=line,
            last_updated=day(line % 2),
        )
        for line, km in odometer_by_line.items()
    ]
    assert_rows(
        audit_vehicles(make_dataframe(spark, "vehicles", rows)).select(
            "line_no", "issue"
        ),
        [
            (100_001, "odometer_rollback"),
            (100_002, "negative_odometer"),
            (900_000, "undated_change"),
        ],
    )
