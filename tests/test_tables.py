"""Tests for stored tables: atomic writes, idempotency and file retention."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType

from axlehouse.schemas import schema_of
from axlehouse.sources.tables import AppendTable, RowCountError
from axlehouse.sources.versioned import (
    GRACE_WRITES,
    DatedLog,
    DatedTable,
    PartitionedLog,
    SnapshotTable,
)
from axlehouse.storage import Folders, new_work_folder, shared_folder
from tests.support import assert_rows, day

SCHEMA = schema_of(id=LongType(), day=DateType())


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_columns_are_matched_by_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.write(rows(spark, (1, day(0))).selectExpr("day", "'extra'", "int(id) AS id"))
    assert_rows(table.read(), [(1, day(0))])
    with pytest.raises(AnalysisException):
        table.write(spark.range(1))


def test_writes_are_idempotent_per_label(spark, tmp_path):
    for label in ("task-1", "other-task-1", "task-1"):
        AppendTable(spark, str(tmp_path), SCHEMA).write(rows(spark, (1, None)), label)
    assert ids(AppendTable(spark, str(tmp_path), SCHEMA)) == [1, 1]


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), SCHEMA)
    table.write(rows(spark, (1, None)))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id", "NULL AS day"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "second")
    assert ids(table) == [1]
    table.write(rows(spark, (2, None)), "second")
    assert 2 in ids(table)


def test_rebuild_is_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.write(rows(spark, (1, None)))
    with pytest.raises(RowCountError), table.rebuild() as staging_table:
        staging_table.write(rows(spark, (2, None)))
        staging_table.expect_rows(5)
    with table.rebuild() as staging_table:
        staging_table.write(rows(spark, (3, None)))
        assert ids(table) == [1]
    assert ids(table) == [3]


def test_run_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).write(
        rows(spark, (0, None)), "earlier-run"
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for _ in range(GRACE_WRITES + 3):
        table.write(table.read().withColumn("id", col("id") + 1))
    assert ids(table) == [GRACE_WRITES + 3]
    retained_versions = sorted(
        int(path.name[8:18]) for path in tmp_path.glob("*/parts/*/version=*")
    )
    assert retained_versions == [0, *range(3, GRACE_WRITES + 4)]


def test_versions_from_earlier_runs_are_listed_as_superseded(spark, tmp_path):
    for run in range(10):
        table = SnapshotTable(spark, str(tmp_path), SCHEMA)
        table.write(rows(spark, (run, None)))
        if run == 3:
            table.reset()
    superseded = {Path(folder.removeprefix("file:")) for folder in table.superseded()}
    active_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if superseded.isdisjoint(file.parents)
    ]
    assert {f"file://{file}" for file in active_files} == set(table.read().inputFiles())


@pytest.mark.parametrize("kind", [AppendTable, DatedLog, DatedTable, PartitionedLog])
def test_write_does_not_list_earlier_write_directories(
    spark, tmp_path, monkeypatch, kind
):
    table = kind(spark, str(tmp_path), SCHEMA, *["day"] * (kind is not AppendTable))
    table.write(rows(spark, (0, day(0))), "task-0")
    patterns, original_glob = [], Folders.glob
    monkeypatch.setattr(
        Folders, "glob", lambda *args: patterns.append(args[1]) or original_glob(*args)
    )
    table.write(rows(spark, (1, day(1))), "task-1")
    assert table.count_written("task") == 2
    assert not [
        pattern
        for pattern in patterns
        if "write_label=*" in pattern or "parts/{*}" in pattern
    ]


def fail_last_rename(monkeypatch) -> None:
    original_rename = Folders.rename

    def failing_rename(folders, source, target):
        if "write_label=" in target:
            raise OSError("stopped")
        original_rename(folders, source, target)

    monkeypatch.setattr(Folders, "rename", failing_rename)


@pytest.mark.parametrize(
    ("kind", "expected"), [(DatedLog, [1, 2, 3]), (DatedTable, [2, 3])]
)
def test_moved_partitions_are_visible_only_after_commit(
    spark, tmp_path, monkeypatch, kind, expected
):
    table = kind(spark, str(tmp_path), SCHEMA, day="day")
    table.write(rows(spark, (1, day(0))))
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        fail_last_rename(patcher)
        table.write(rows(spark, (2, day(0)), (3, day(1))), "second")
    assert ids(table) == [1]
    table.write(rows(spark, (2, day(0)), (3, day(1))), "second")
    assert ids(table) == expected


def test_compaction_merges_files_and_preserves_rows(spark, tmp_path, monkeypatch):
    table = DatedLog(spark, str(tmp_path), SCHEMA, day="day")
    table.compact()
    table.write(rows(spark, (0, day(9))))
    (unchanged_file,) = table.read().inputFiles()
    for _ in range(3):
        table.write(rows(spark, (1, day(0)), (2, None)))
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        fail_last_rename(patcher)
        table.compact()
    with monkeypatch.context() as patcher, pytest.raises(RowCountError):
        original_write = table._write_days
        patcher.setattr(
            table,
            "_write_days",
            lambda df, folder: original_write(df.distinct(), folder),
        )
        table.compact()
    small_files = set(table.read().inputFiles()) - {unchanged_file}
    assert len(small_files) == 6

    for _ in range(2):
        table.compact()
        assert ids(table) == [0, 1, 1, 1, 2, 2, 2]
    expected = [(day(9), 1, 1), (day(0), 1, 3), (None, 1, 3)]
    assert_rows(table.file_statistics(), expected, "day", "files", "rows")
    assert unchanged_file in table.read().inputFiles()
    assert not small_files & {f"file://{file}" for file in tmp_path.rglob("*.parquet")}
    table.write(rows(spark, (3, day(0))))
    assert ids(table) == [0, 1, 1, 1, 2, 2, 2, 3]


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    table = DatedLog(spark, str(tmp_path), SCHEMA, day="day")
    for _ in range(6):
        table.write(spark.range(500).withColumn("day", lit(day(0))))
    table.compact(target_bytes=table.file_statistics().first().bytes // 4 + 1)
    file_stats = table.file_statistics().first()
    assert 1 < file_stats.files <= 4
    assert file_stats.rows == 3000


@pytest.mark.parametrize(
    ("kind", "expected"), [(DatedLog, [1, 2, 3, 4, 5]), (DatedTable, [1, 4, 5])]
)
def test_dated_tables_append_to_or_overwrite_partitions(
    spark, tmp_path, kind, expected
):
    table = kind(spark, str(tmp_path), SCHEMA, day="day")
    table.write(rows(spark, (1, day(0)), (2, day(1)), (3, None)))
    table.write(rows(spark, (4, day(1)), (5, None)))
    assert ids(table) == expected
    affected_df = table.same_days_as(rows(spark, (9, day(0)), (9, day(5))))
    assert_rows(affected_df, [(1, day(0))])
    assert len(affected_df.inputFiles()) == 1


def test_catalog_reflects_writes_and_resets(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "it's here"), SCHEMA)
    table.register("followed")
    for value in (1, 2):
        table.write(rows(spark, (value, None)))
        assert_rows(spark.table("followed"), [(value, None)])
    table.reset()
    assert spark.table("followed").count() == 0


def test_date_filter_prunes_partitions(spark, tmp_path):
    table = PartitionedLog(spark, str(tmp_path), SCHEMA, day="day")
    table.write(rows(spark, (1, day(0)), (2, day(1)), (3, None)))
    table.register("by_day")
    table.write(rows(spark, (4, day(0)), (5, day(1)), (6, None)))
    assert_rows(spark.sql("SELECT id FROM by_day WHERE day IS NULL"), [(3,), (6,)])
    # Corrupt the other partitions' files so the query fails if it reads any of them.
    for file in tmp_path.rglob("*.parquet"):
        if str(day(0)) not in str(file):
            file.write_bytes(b"spoiled")
    for df in (spark.table("by_day"), table.read()):
        assert_rows(df.filter(col("day") == day(0)), [(1,), (4,)], "id")


def test_catalog_reflects_compaction_by_later_run(spark, tmp_path):
    def open_table() -> PartitionedLog:
        table = PartitionedLog(spark, str(tmp_path), SCHEMA, day="day")
        table.register("compacted")
        return table

    for _ in range(2):
        open_table().write(rows(spark, (1, day(0)), (2, None)))
    open_table().compact()
    assert_rows(spark.table("compacted"), [(1, day(0)), (2, None)] * 2, "id", "day")
    assert len(open_table().read().inputFiles()) == 2
    assert spark.table("compacted").count() == len(open_table().superseded()) == 4


def test_work_folders_are_under_checkpoint_dir(spark):
    assert Path(new_work_folder(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
