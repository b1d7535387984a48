"""End-to-end warehouse tests that load synthetic data from files on disk."""

import json
import re
import time
from datetime import timedelta

import pytest

from axlehouse.cli import main
from axlehouse.plans.faults import count_codes_by_model
from axlehouse.plans.snapshot import with_fault_code_arrays
from axlehouse.sources.stages import FolderStage
from axlehouse.sources.tables import RowCountError
from axlehouse.warehouse.layout import Warehouse
from axlehouse.warehouse.live import LiveWarehouse
from axlehouse.warehouse.refresh import full_refresh
from tests.support import assert_rows, physical_plan, to_sorted_tuples


class StageFolders:
    """CSV and JSON stage folders, with a helper to stage a vehicle and an alert-triggering reading."""

    def __init__(self, spark, base_dir):
        self.folders = {
            file_format: base_dir / file_format for file_format in ("csv", "json")
        }
        for path in self.folders.values():
            path.mkdir()
        self.stages = {
            file_format: FolderStage(spark, str(path))
            for file_format, path in self.folders.items()
        }

    def drop(self, vehicle_id: str) -> None:
        document = {
            "vehicle_id": vehicle_id,
            "timestamp": "2025-01-06 10:00:00",
            "fuel_pct": 3,
        }
        document["dtc_codes"] = ["K1"]
        self._put(
            f"vehicles_master_{vehicle_id}.csv",
            f"header\n{vehicle_id},VIN1,,,,,N,,,,\nbad",
        )
        self._put(
            f"maintenance_log_{vehicle_id}.csv",
            f"header\nW1,{vehicle_id},06-01-2025,,,,,,",
        )
        self._put(
            f"telemetry_batch_{vehicle_id}.json",
            json.dumps(document) + '\n{"rpm": "x"}\n{',
        )

    def _put(self, file_name: str, text: str) -> None:
        stage_dir = self.folders[file_name.rsplit(".", 1)[1]]
        (stage_dir / ".upload").write_text(text + "\n")
        (stage_dir / ".upload").rename(stage_dir / file_name)


@pytest.fixture
def dropbox(spark, tmp_path):
    return StageFolders(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_alerting_vehicle_ids(warehouse) -> list[str]:
    return [
        vehicle_id
        for (vehicle_id,) in to_sorted_tuples(
            warehouse.view("vw_active_alerts"), "vehicle_id"
        )
    ]


def test_full_refresh_is_idempotent(warehouse, dropbox):
    dropbox.drop("A")
    for _ in range(2):
        full_refresh(warehouse, dropbox.stages)
        counts = {
            name: (table.read().count(), table.rejects("accountadmin").count())
            for name, table in warehouse.tables.items()
        }
        assert counts == {
            "vehicles": (1, 1),
            "maintenance": (1, 0),
            "telemetry_raw": (2, 1),
            "vehicles_processed": (1, 0),
            "maintenance_processed": (1, 0),
            "telemetry_processed": (1, 1),
            "telemetry": (0, 0),
        }
        assert get_alerting_vehicle_ids(warehouse) == ["A"]

    warehouse.publish("accountadmin")
    assert_rows(warehouse.view("dim_vehicle", "accountadmin"), [("VIN1",)], "vin")
    assert_rows(warehouse.view("vehicles"), [("*" * 12,)], "vin")

    warehouse.orders.write(warehouse.orders.read())
    with pytest.raises(RowCountError, match="maintenance_processed"):
        warehouse.check_row_counts()


def test_date_filter_on_view_prunes_partitions(warehouse):
    warehouse.publish()
    filtered_df = warehouse.view("fct_telemetry_daily").filter(
        "event_date = DATE '2025-01-06'"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2025-01-06", physical_plan(filtered_df)
    )


def test_reports_run_on_warehouse_tables(warehouse, dropbox):
    dropbox.drop("A")
    full_refresh(warehouse, dropbox.stages)
    warehouse.refresh_snapshot()
    report_df = count_codes_by_model(
        with_fault_code_arrays(warehouse.snapshot.read()), warehouse.vehicles.read()
    )
    assert_rows(report_df, [("K1", 1.0)], "code", "vehicle_share")


def test_live_mode_continues_from_full_refresh_and_resumes_after_suspend(
    warehouse, dropbox
):
    def wait_for_alerts(vehicle_ids: list[str]) -> None:
        deadline = time.monotonic() + 120
        while get_alerting_vehicle_ids(warehouse) != vehicle_ids:
            assert time.monotonic() < deadline
            assert all(live_warehouse.status().values())

    dropbox.drop("A")
    full_refresh(warehouse, dropbox.stages)
    live_warehouse = LiveWarehouse(warehouse, dropbox.stages)
    try:
        live_warehouse.resume("1 second")
        dropbox.drop("B")
        wait_for_alerts(["A", "B"])
        live_warehouse.suspend()
        assert list(live_warehouse.status().values()) == [False] * 6
        dropbox.drop("C")
        assert get_alerting_vehicle_ids(warehouse) == ["A", "B"]
        live_warehouse.resume("1 second")
        wait_for_alerts(["A", "B", "C"])
    finally:
        live_warehouse.suspend()
    live_warehouse.catch_up()
    warehouse.check_row_counts()
    assert warehouse.view("fct_telemetry").count() == 3


def test_batches_interrupted_by_suspend_are_replayed(warehouse, dropbox):
    dropbox.drop("A")
    live_warehouse = LiveWarehouse(warehouse, dropbox.stages)
    live_warehouse.resume("1 second")
    live_warehouse.suspend(patience=timedelta(0))
    live_warehouse.catch_up()
    warehouse.check_row_counts()
    warehouse.publish()
    assert get_alerting_vehicle_ids(warehouse) == ["A"]


def test_cli_runs_warehouse_commands(spark, tmp_path, dropbox, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    root = tmp_path / "warehouse"
    stage_args = ["--csv", dropbox.folders["csv"], "--json", dropbox.folders["json"]]
    dropbox.drop("A")
    assert "telemetry_raw" in run_cli("files", *stage_args)
    assert "PARTIALLY_LOADED" in run_cli("validate", *stage_args)
    assert "Low Fuel" in run_cli("refresh", root, *stage_args)
    dropbox.drop("B")
    run_cli("live", root, *stage_args, "--once")
    assert "|2025-01-06|1 " in run_cli("compact", root)
    run_cli("backfill", root)
    assert '["K1"]' in run_cli("snapshot", root)
    assert "telemetry_processed/generation-000001" in run_cli("superseded", root)
    assert "vehicles_pipe" in run_cli("runs", root)
    assert "bad_shape" in run_cli("rejects", root, "vehicles", "--role", "accountadmin")
    try:
        statement = "SELECT vehicle_id, vin FROM fct_telemetry JOIN dim_vehicle USING (vehicle_id)"
        run_cli("sql", root, statement, "--save", tmp_path / "answer")
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")), [("A", "*" * 12), ("B", "*" * 12)]
    )


def test_cli_runs_job_and_load_commands(spark, tmp_path, data_root, capsys):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "pos.csv").write_text("id\n1\n")
    main(["jobs"])
    sample_dir = str(data_root / "sf0.001")
    main(
        [
            "run",
            "load_vehicle_files",
            sample_dir,
            "--set",
            "load_ts",
            "2031-02-03T04:05",
        ]
    )
    main(
        [
            "load",
            str(tmp_path),
            "sales",
            "--stage",
            str(tmp_path / "stage"),
            "--schema",
            "id int",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("active_alerts", "|2031-02-03 04:05:00|", "|LOADED|")
    )
    with pytest.raises(SystemExit, match="no option 'output'"):
        main(["run", "table_row_counts", sample_dir, "--output", str(tmp_path)])
