"""Streaming job results are independent of batching, arrival order and failures."""

import random
import time
from pathlib import Path

import pytest

from axlehouse.jobs import discover_jobs
from axlehouse.schemas import WORK_ORDER_SCHEMA
from axlehouse.sources.datasets import stream_table
from axlehouse.sources.tables import AppendTable, StoredTable
from axlehouse.streaming.daily import (
    daily_fact_incremental_refresh,
    stream_alert_notifications,
    stream_daily_rollup,
)
from axlehouse.streaming.processing import (
    open_readings_table,
    stream_process_telemetry,
    telemetry_backfill,
)
from axlehouse.streaming.readings import stream_dedupe_readings
from axlehouse.streaming.tasks import RunLog, Task
from tests.support import (
    MONDAY,
    assert_meets_specification,
    assert_rows,
    at,
    bytes_shuffled,
    day,
    write_tables,
    make_work_order,
    physical_plan,
    reading,
    session_settings,
    vehicle,
)

# Maps each job to its streaming source tables.
STREAMING_JOB_STAGES = {
    "stream_ingest_vehicles": ["csv_stage"],
    "stream_ingest_maintenance": ["csv_stage"],
    "stream_ingest_telemetry": ["json_stage"],
    "stream_process_telemetry": ["telemetry_raw"],
    "stream_process_maintenance": ["maintenance"],
    "stream_upsert_vehicles": ["vehicles"],
    "stream_files_to_alerts": ["csv_stage", "json_stage", "vehicles", "telemetry_raw"],
    "stream_daily_rollup": ["telemetry"],
    "stream_alert_notifications": ["telemetry"],
    "stream_dedupe_readings": ["telemetry"],
    "stream_last_known_state": ["telemetry"],
    "stream_braking_bursts": ["telemetry"],
    "stream_overheats_after_service": ["telemetry", "maintenance"],
    "daily_fact_incremental_refresh": ["telemetry_raw"],
}
RUN_COLUMNS = ("batch_id", "run_state", "input_rows", "added_rows")


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash after the sink writes but before Spark commits the batch."""
    commit_dirs = list(output_dir.glob("**/_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def fail_target_table_writes(monkeypatch) -> None:
    """Fail each write to a task's target table, after its other tables have been written."""
    original_write = StoredTable.write

    def failing_write(table, rows, label=None):
        if Path(table.home.removeprefix("file:"), "_checkpoints").exists():
            raise OSError("simulated crash")
        original_write(table, rows, label)

    monkeypatch.setattr(StoredTable, "write", failing_write)


def document(text: str) -> dict:
    return {"data": text, "load_ts": MONDAY}


def test_logs_runs_and_quarantines_invalid_documents(spark, tmp_path):
    output_dir = tmp_path / "output"
    for payloads in (['{"rpm": 1}', '{"rpm": "fast"}'], ['{"rpm": 2}']):
        input_dir = write_tables(tmp_path, telemetry_raw=list(map(document, payloads)))
        stream_process_telemetry(spark, input_dir, str(output_dir))
    assert_rows(
        stream_process_telemetry(spark, input_dir, str(output_dir)), [(1,), (2,)], "rpm"
    )

    runs_df = (
        RunLog(spark, f"{output_dir}/task_runs")
        .read()
        .filter("scheduled_time <= completed_time")
    )
    expected = [(1, "SUCCEEDED", 2, 1), (2, "SUCCEEDED", 1, 1), (3, "SUCCEEDED", 0, 0)]
    assert_rows(runs_df.filter("task_name = 'telemetry_task'"), expected, *RUN_COLUMNS)
    rejects_df = open_readings_table(
        spark, f"{output_dir}/telemetry_processed"
    ).rejects("accountadmin")
    assert_rows(rejects_df, [("bad_value", "rpm", '{"rpm": "fast"}')])


def test_failed_and_replayed_runs_are_numbered_without_double_counting_rows(
    spark, tmp_path
):
    def fail(batch, label):
        raise OSError("disk full")

    def write_and_fail(batch, label):
        table.write(batch, label)
        fail(batch, label)

    source = stream_table(
        spark,
        write_tables(tmp_path, maintenance=[make_work_order(), make_work_order()]),
        "maintenance",
    )
    table = AppendTable(spark, f"{tmp_path}/t", WORK_ORDER_SCHEMA)
    run_log = RunLog(spark, f"{tmp_path}/log")
    for process_batch in (fail, write_and_fail):
        with pytest.raises(Exception, match="disk full"):
            Task("orders", source, table, process_batch, run_log).run()
    Task("orders", source, table, table.write, run_log).run()
    delete_last_checkpoint_commits(tmp_path)
    write_tables(tmp_path, maintenance=[make_work_order()])
    Task("orders", source, table, table.write, run_log).run()
    expected = [(1, "FAILED", None, None), (2, "FAILED", None, None)]
    assert_rows(
        run_log.read(),
        [*expected, (3, "SUCCEEDED", 2, 2), (4, "SUCCEEDED", 1, 1)],
        *RUN_COLUMNS,
    )


def test_logs_scheduled_runs_without_new_data(spark, tmp_path):
    source = stream_table(
        spark, write_tables(tmp_path, maintenance=[make_work_order()]), "maintenance"
    )
    table = AppendTable(spark, f"{tmp_path}/t", WORK_ORDER_SCHEMA)
    run_log = RunLog(spark, f"{tmp_path}/log")
    with session_settings(
        spark, {"spark.sql.streaming.noDataProgressEventInterval": "100"}
    ):
        query = Task("orders", source, table, table.write, run_log).start("1 second")
    try:
        deadline = time.monotonic() + 120
        while run_log.read().count() < 3:
            assert time.monotonic() < deadline
    finally:
        query.stop()
    expected = [(1, "SUCCEEDED", 1, 1), (2, "SUCCEEDED", 0, 0), (3, "SUCCEEDED", 0, 0)]
    assert_rows(run_log.read().filter("batch_id <= 3"), expected, *RUN_COLUMNS)


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedupe_readings",
        "stream_daily_rollup",
        "stream_alert_notifications",
        "stream_braking_bursts",
        "stream_overheats_after_service",
        "stream_last_known_state",
        "stream_upsert_vehicles",
    ],
)
def test_small_batch_does_not_shuffle_unaffected_vehicles(spark, tmp_path, name):
    def measure_shuffle_bytes(vehicle_ids: list[str]) -> int:
        tables = {
            "telemetry": [
                reading(vehicle_id, engine_temp_c=110.0, harsh_braking=True)
                for vehicle_id in vehicle_ids
            ],
            "maintenance": [
                make_work_order(None, vehicle_id, service_date=day(-1))
                for vehicle_id in vehicle_ids
            ],
            "vehicles": [vehicle(vehicle_id) for vehicle_id in vehicle_ids],
        }
        write_tables(
            tmp_path, **{table: tables[table] for table in STREAMING_JOB_STAGES[name]}
        )
        bytes_before = bytes_shuffled(spark)
        discover_jobs()[name](spark, str(tmp_path), str(tmp_path / "output"))
        return bytes_shuffled(spark) - bytes_before

    rng = random.Random(0)
    all_vehicle_ids = [rng.randbytes(16).hex() for _ in range(20_000)]
    # The vehicle IDs alone take 320 kB.
    assert measure_shuffle_bytes(all_vehicle_ids) > 320_000
    assert measure_shuffle_bytes(all_vehicle_ids[:3]) < 20_000


def test_caches_batch_only_when_deduplicating_against_stored_readings(
    spark, tmp_path, monkeypatch
):
    original_write, used_cache = StoredTable.write, []

    def spy_write(table, rows, label=None):
        used_cache.append("InMemoryRelation" in physical_plan(rows))
        original_write(table, rows, label)

    monkeypatch.setattr(StoredTable, "write", spy_write)
    edge_cases = [
        reading(),
        reading(dtc_codes=[]),
        reading(""),
        reading(None),
        reading(None, None),
    ]
    for batch, expected_count in (
        ([], 0),
        (edge_cases * 2, 5),
        ([*edge_cases, reading("B")] * 2, 6),
    ):
        input_dir = write_tables(tmp_path, telemetry=batch)
        deduped_df = stream_dedupe_readings(spark, input_dir, str(tmp_path / "output"))
        assert (
            assert_meets_specification("stream_dedupe_readings", deduped_df, input_dir)
            == expected_count
        )
    assert used_cache == [False, False, True]


def test_streaming_task_resumes_after_backfill(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    task = stream_process_telemetry
    backfill = telemetry_backfill
    for run_index, job in enumerate([task, backfill, backfill, task]):
        input_dir = write_tables(
            tmp_path,
            telemetry_raw=[document(f'{{"fuel_pct": 50, "rpm": {run_index}}}')],
        )
        expected = [(rpm, 50.0) for rpm in range(run_index + 1)]
        assert_rows(job(spark, input_dir, output_dir), expected, "rpm", "fuel_pct")


def test_late_reading_rewrites_only_its_date_partition(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    initial_rows = [reading("A", at(days=n), speed_kmph=10.0) for n in (0, 400)]
    before_df = stream_daily_rollup(
        spark, write_tables(tmp_path, telemetry=initial_rows), output_dir
    )
    late_rows = [reading("A", at(hours=1), speed_kmph=30.0)]
    after_df = stream_daily_rollup(
        spark, write_tables(tmp_path, telemetry=late_rows), output_dir
    )
    assert_rows(
        after_df, [(day(0), 20.0), (day(400), 10.0)], "event_date", "avg_speed_kmph"
    )
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert str(day(400)) in unchanged_file


def test_only_vehicle_days_with_new_readings_are_marked_refreshed(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        telemetry=[reading("A", None), reading("B", None), reading("A")],
        telemetry_raw=[document('{"vehicle_id": "A"}')],
    )
    expected = [("A", None, True), ("B", None, False), ("A", day(0), False)]
    for _ in range(2):
        fact_df = daily_fact_incremental_refresh(
            spark, input_dir, str(tmp_path / "output")
        )
        assert_rows(fact_df, expected, "vehicle_id", "event_date", "refreshed")


def test_alert_is_emitted_once_when_threshold_is_first_met(spark, tmp_path):
    write_tables(tmp_path, vehicles=[vehicle("A", depot="North")])
    alert_counts = []
    for braking_count in (3, 1, 5):
        input_dir = write_tables(
            tmp_path, telemetry=[reading("A", harsh_braking=True)] * braking_count
        )
        alert_counts.append(
            stream_alert_notifications(
                spark, input_dir, str(tmp_path / "output")
            ).count()
        )
    assert alert_counts == [0, 1, 1]
