"""Tests for loading staged files. All input, including malformed lines, is synthetic."""

import gzip
import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import LongType, StringType

from axlehouse.plans.loads import (
    last_load_rejects,
    list_files,
    load_vehicle_files,
    recover_rejected_orders,
)
from axlehouse.schemas import schema_of
from axlehouse.sources.formats import CsvDialect
from axlehouse.sources.landing import (
    MAINTENANCE_FEED,
    TELEMETRY_FEED,
    Feed,
    LandingTable,
)
from axlehouse.sources.stages import FolderStage
from axlehouse.sources.tables import RowCountError
from axlehouse.streaming.pipes import pipe
from tests.support import (
    assert_rows,
    at,
    bytes_read,
    day,
    write_tables,
    session_settings,
    make_stage_lines,
)

SALES_FEED = Feed(
    "sales", "csv", ".*pos.*[.]csv", schema_of(id=LongType(), reason=StringType())
)


@pytest.fixture
def stage_folder(tmp_path):
    folder = tmp_path / "stage 1+é"
    folder.mkdir()
    return folder


@pytest.fixture
def stage(spark, stage_folder):
    return FolderStage(spark, str(stage_folder))


@pytest.fixture
def sales(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "sales"), SALES_FEED)


def make_vehicle_csv_line(vehicle_id: str, year: str = "2020") -> str:
    return f"{vehicle_id},,,,,{year},,,-1,,"


def test_file_pattern_matches_full_path(stage, stage_folder, sales):
    (stage_folder / "pos 100%").mkdir()
    for name in ("pos+1.csv", "pos 100%/x.csv", "pos.csv.bak", "POS.csv", "other.csv"):
        (stage_folder / name).write_bytes(b"id,reason\r\n1,a\r\n")
    sales.load(stage, load_ts=datetime(2025, 3, 9, 2, 30))
    expected = [
        (name, datetime(2025, 3, 9, 2, 30)) for name in ("pos+1.csv", "pos 100%/x.csv")
    ]
    assert_rows(sales.read(), expected, "source_file", "load_ts")


def test_empty_stage_loads_no_rows(stage, sales):
    for _ in range(2):
        sales.load(stage)
        pipe(stage, sales).run()
    sales.expect_rows(0)


def test_invalid_lines_are_quarantined_and_counted(stage, stage_folder, sales):
    (stage_folder / "pos1.csv").write_bytes(b"id,reason\n1,a\nx,b\r\n\n2\n1,a")
    (stage_folder / "pos2.csv").write_text("id,reason\n")
    (stage_folder / "pos3.csv").write_text("id;reason\n1;a\n")
    sales.load(stage)
    assert_rows(sales.read(), [(1, "a", 2), (1, "a", 6)], "id", "reason", "line_no")
    assert_rows(
        sales.rejects("accountadmin"),
        [
            (3, "bad_value", "id", "x,b"),
            (5, "bad_shape", None, "2"),
            (2, "bad_shape", None, "1;a"),
        ],
        *("line_no", "reason", "column_name", "record"),
    )
    assert_rows(
        sales.history().drop("load_id"),
        [
            ("pos1.csv", "PARTIALLY_LOADED", 4, 2, 2),
            ("pos2.csv", "LOADED", 0, 0, 0),
            ("pos3.csv", "LOAD_FAILED", 1, 0, 1),
        ],
    )


def test_row_count_check_without_recount_skips_table_scan(
    stage, stage_folder, sales, monkeypatch
):
    monkeypatch.setattr(
        sales, "read", lambda: pytest.fail("the stored rows were read again")
    )
    sales.load(stage)
    sales.expect_rows(0, recount=False)
    for name in ("pos1.csv", "pos2.csv"):
        (stage_folder / name).write_text("id,reason\n1,a\n1,a\n,\n\nx,b\n")
        sales.load(stage)
    sales.expect_rows(8, recount=False)
    for wrong_count in (7, 9):
        with pytest.raises(RowCountError):
            sales.expect_rows(wrong_count, recount=False)


def test_row_count_includes_recovered_rows_absent_from_load_history(
    stage, stage_folder, sales
):
    (stage_folder / "pos.csv").write_text("id,reason\n1,a\n2;b\nx,c\n")
    sales.load(stage)
    sales.recover(CsvDialect(separators=";"))
    assert sales.read().count() == 2
    sales.expect_rows(3, recount=False)


def test_recount_detects_missing_data_file(tmp_path, stage, stage_folder, sales):
    (stage_folder / "pos.csv").write_text("id,reason\n1,a\n")
    sales.load(stage)
    (parquet_file,) = tmp_path.glob("sales/*/*/*.parquet")
    parquet_file.unlink()
    with pytest.raises(RowCountError):
        sales.expect_rows(1)


@pytest.mark.parametrize("broadcast", [True, False])
def test_line_numbers_are_sequential_across_partitions(
    spark, stage, stage_folder, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    for name in ("pos1.csv", "pos2.csv"):
        (stage_folder / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = stage.read(SALES_FEED.pattern)
        assert spark.read.text(str(stage_folder)).rdd.getNumPartitions() > 20
        assert lines_df.filter("line_no = int(line_text)").count() == 6000


def test_line_numbers_are_stable_when_parallelism_changes(spark, stage, stage_folder):
    (stage_folder / "pos.csv").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        lines_df = stage.read(SALES_FEED.pattern)
        with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "37"}):
            assert lines_df.filter("line_no = int(line_text)").count() == 3000


def test_compressed_files_are_read(stage, stage_folder):
    (stage_folder / "pos.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    assert_rows(stage.read(".*[.]gz"), [(1, "a"), (2, "b")], "line_no", "line_text")


def test_multiline_json_document_loads_as_one_row(spark, tmp_path, stage_folder):
    text = '{\n  "rpm": 1\n}\n'
    (stage_folder / "telemetry_batch.json").write_text(text)
    table = LandingTable(spark, str(tmp_path / "raw"), TELEMETRY_FEED)
    table.load(FolderStage(spark, str(stage_folder), whole_files=True))
    assert_rows(table.read(), [(text, 1)], "data", "line_no")


@pytest.mark.parametrize(
    "ways", ["bulk bulk bulk", "pipe pipe pipe", "bulk pipe bulk", "pipe bulk pipe"]
)
def test_files_load_exactly_once_across_bulk_and_pipe_loads(
    stage, stage_folder, sales, ways
):
    for index, load_method in enumerate(ways.split()):
        file = stage_folder / f"pos{index}.csv"
        file.write_text(f"id,reason\n{index},\n")
        # Backdate each file's modification time to about a month before the previous file's.
        os.utime(file, (1e9 - index * 3e6,) * 2)
        for _ in range(2):
            sales.load(stage) if load_method == "bulk" else pipe(stage, sales).run()
    assert_rows(sales.read(), [(0,), (1,), (2,)], "id")
    assert sales.history().count() == 3


def test_incremental_load_from_stage_table_ingests_only_new_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for name in ("vehicles_master_1.csv", "vehicles_master_1_resend.csv"):
        data_dir = write_tables(
            tmp_path,
            csv_stage=make_stage_lines(name, ["header", make_vehicle_csv_line("A")]),
        )
        load_vehicle_files(spark, data_dir, output_dir)
    loaded_df = load_vehicle_files(spark, data_dir, output_dir)
    assert_rows(loaded_df, [("A", -1)] * 2, "vehicle_id", "odometer_km")


def test_last_load_rejects_is_empty_after_clean_load(spark, tmp_path):
    invalid_lines = make_stage_lines(
        "vehicles_master_1.csv",
        ["header", make_vehicle_csv_line("A", "new")],
        at(days=0),
    )
    data_dir = write_tables(tmp_path, csv_stage=invalid_lines)
    assert_rows(
        last_load_rejects(spark, data_dir),
        [("bad_value", "year")],
        "reason",
        "column_name",
    )
    write_tables(
        tmp_path,
        csv_stage=make_stage_lines("vehicles_master_2.csv", ["header"], at(days=1)),
    )
    assert last_load_rejects(spark, data_dir).count() == 0


@pytest.mark.parametrize("role", ["analyst", None])
def test_reading_rejects_requires_admin_role(sales, role):
    for read_rejects in (sales.rejects, sales.last_rejects):
        with pytest.raises(PermissionError):
            read_rejects(role)


def test_unmatched_quote_rejects_only_affected_line(
    spark, tmp_path, stage, stage_folder
):
    reasons = {n: f"part {n}" for n in range(103)} | {
        50: "two\nlines",
        60: "\n" * 10_000,
    }
    lines = {n: f'{n},"{reason}"' for n, reason in reasons.items()}
    lines |= {1: '1,12" hose', 101: '101,2"'}
    (stage_folder / "pos1.csv").write_text("\n".join(["id,reason", *lines.values()]))
    (stage_folder / "pos2.csv").write_text(
        'id,reason\n200,"cut off\n201,a\n202,"b\nc"\n203,d'
    )
    table = LandingTable(
        spark, str(tmp_path / "t"), replace(SALES_FEED, multiline=True)
    )
    table.load(stage)
    expected = [(n, reason) for n, reason in reasons.items() if n not in (1, 101)]
    assert_rows(
        table.read(), [*expected, (201, "a"), (202, "b\nc"), (203, "d")], "id", "reason"
    )
    assert_rows(table.history(), [(101, 2), (3, 1)], "rows_loaded", "rows_rejected")


def test_files_without_unclosed_quotes_are_scanned_only_twice(
    spark, tmp_path, stage, stage_folder
):
    text = "id,reason\n" + f'1,"a ""b"", {"c" * 1000}"\n,\n2,""\r\n\nx,y\n' * 1000
    (stage_folder / "pos1.csv").write_text(text)
    (stage_folder / "pos2.csv").write_text("")
    table = LandingTable(
        spark, str(tmp_path / "t"), replace(SALES_FEED, multiline=True)
    )
    bytes_before = bytes_read(spark)
    table.load(stage)
    # One scan assigns line numbers and the other parses the lines.
    assert round((bytes_read(spark) - bytes_before) / len(text)) == 2
    expected = [(1, 'a "b", ' + "c" * 1000), (None, None), (2, "")]
    assert_rows(table.read(), expected * 1000, "id", "reason")
    assert_rows(table.history(), [(3000, 1000)], "rows_loaded", "rows_rejected")


@pytest.mark.parametrize("broadcast", [True, False])
def test_multiline_record_can_span_file_splits_without_quotes(
    spark, stage, stage_folder, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    table = LandingTable(
        spark, str(stage_folder.parent / "t"), replace(SALES_FEED, multiline=True)
    )
    table.load(stage)
    reason = "line\n" * 1000
    (stage_folder / "pos1.csv").write_text(f'id,reason\n1,"{reason}"\n2,b')
    (stage_folder / "pos2.csv").write_text("id,reason\n3,c")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        table.load(stage)
    expected = [(1, reason, 2), (2, "b", 1003), (3, "c", 2)]
    assert_rows(table.read(), expected, "id", "reason", "line_no")


def test_rejected_order_recovery_is_idempotent(spark, tmp_path):
    lines = [
        "header",
        "W1,A,2025-01-06,,,1,1,1,",
        'W2;A;06-01-2025;;;1.5;12,480.5;;"a;b"\r\r',
        'W3,A,2025/01/07,,,"1,000",,, x',
        "W4;A;2025/02/30;;;;;;",
        'W5,A,,,,"1,00",,,',
        "W6,A,,,,1,12,480,1,",
        'W7;A;;;;;;;"open',
    ]
    data_dir = write_tables(
        tmp_path, csv_stage=make_stage_lines("maintenance_log.csv", lines)
    )
    expected = [
        (2, True, day(0), 1.5, 12481, "a;b"),
        (4, True, day(1), 1000.0, None, " x"),
    ]
    expected += [
        (line_no, False, None, None, None, None) for line_no in (3, 5, 6, 7, 8)
    ]
    write_tables(
        tmp_path,
        csv_stage=make_stage_lines("maintenance_log2.csv", ["header", lines[2][:-1]]),
    )
    columns = (
        "line_no",
        "recovered",
        "service_date",
        "labour_hours",
        "parts_cost_inr",
        "notes",
    )
    for _ in range(2):
        assert_rows(
            recover_rejected_orders(spark, data_dir, f"{tmp_path}/out"),
            expected,
            *columns,
        )
    table = LandingTable(spark, f"{tmp_path}/out/maintenance", MAINTENANCE_FEED)
    assert_rows(table.read(), [("W1",), ("W2",), ("W3",)], "work_order_id")
    assert table.rejects("accountadmin").filter("reason IS NOT NULL").count() == 5


def test_list_files_returns_folder_stage_metadata(stage, stage_folder):
    (stage_folder / "vehicles_master.csv").write_text("é\n", encoding="utf-8")
    (stage_folder / "notes.txt").write_text("x")
    expected = [("vehicles_master.csv", 3, "vehicles"), ("notes.txt", 1, None)]
    assert_rows(
        list_files({"csv": stage}), expected, "file_path", "size_bytes", "target"
    )


def test_feed_rejects_reserved_metadata_columns():
    with pytest.raises(ValueError, match="line_no"):
        Feed("t", "csv", ".*", schema_of(line_no=LongType()))
