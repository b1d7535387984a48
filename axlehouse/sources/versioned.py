"""Versioned tables that support overwriting the whole table or individual date partitions.

A partition (*part*) holds either the whole table or a single date. Its versions are stored
together, so a write lists only the partitions it affects::

    <generation>/parts/<column>=<part>/version=<number>-<adds or replaces>-<attempt>/*.parquet

A write's folder stays under ``_pending`` while its versions are moved into place, then is committed
by a single rename to its label's path. Readers ignore versions from pending writes.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, spark_partition_id
from pyspark.sql.types import LongType, StringType, StructType

from axlehouse.functions.sql_text import literal
from axlehouse.schemas import REJECT_COLUMN, schema_of
from axlehouse.sources.tables import (
    QUARANTINE_FOLDER,
    CatalogTable,
    RowCountError,
    StoredTable,
    RowCounts,
)

# Retain superseded versions for this many further writes, as running queries may still read them.
GRACE_WRITES = 3

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_COUNTS_SCHEMA = schema_of(**dict.fromkeys(RowCounts._fields, LongType()))
_ROW_COUNTS_FOLDER = "_history/tally"


class VersionedTable(StoredTable):
    """A table of versioned partitions. An instance only deletes expired versions that it wrote."""

    _part_column = "part"

    def read(self) -> DataFrame:
        return self._conformed(self._read_versions(self._current()))

    def tally(self, labels: Sequence[str]) -> RowCounts:
        counts_df = self._scan(
            self._in_batches(_ROW_COUNTS_FOLDER, labels), _ROW_COUNTS_SCHEMA
        )
        return RowCounts(*counts_df.groupBy().sum().first())

    def superseded(self) -> list[str]:
        old_versions = (
            folder
            for versions in self._versions().values()
            for folder in _get_superseded_versions(versions)
        )
        return [*super().superseded(), *old_versions]

    def _commit(
        self,
        label: str,
        write_fn: Callable[[str], None],
        replaces: bool,
        grace: int = GRACE_WRITES,
    ) -> None:
        """Call ``write_fn`` with a temporary folder and commit its ``_part=<part>`` subfolders."""
        generation_dir = self.home
        attempt_id = uuid.uuid4().hex
        pending_dir = f"{generation_dir}/_pending/{attempt_id}"
        with self._folders.publish(pending_dir) as temp_dir:
            write_fn(temp_dir)
        partitions = [
            path.rsplit("=", 1)[1]
            for path in self._folders.glob(f"{pending_dir}/_part=*")
        ]
        prior_versions = self._versions(partitions)
        new_versions = []
        for partition in partitions:
            number = (
                int(_fields(prior_versions[partition][-1])[0]) + 1
                if prior_versions[partition]
                else 0
            )
            version = f"{number:010d}-{'replaces' if replaces else 'adds'}-{attempt_id}"
            new_versions.append(
                f"{generation_dir}/parts/{self._part_column}={partition}/version={version}"
            )
            self._folders.move(f"{pending_dir}/_part={partition}", new_versions[-1])
        self._folders.rename(pending_dir, self._batch(label))
        if not replaces:
            self._after_adding(new_versions)
            return
        self._after_replacing()
        for versions in prior_versions.values():
            for folder in versions[: max(len(versions) - grace, 0)]:
                self._folders.discard(folder)

    def _versions(self, partitions: Sequence[str] = ("*",)) -> dict[str, list[str]]:
        """Return each partition's committed version folders, oldest first."""
        generation_dir = self.home
        versions = defaultdict(list)
        pending_dirs = self._folders.glob(f"{generation_dir}/_pending/*")
        pattern = (
            f"{generation_dir}/parts/{self._part_column}={{{','.join(partitions)}}}/*"
        )
        folders = self._folders.glob(pattern) if partitions else []
        # A write that started or committed during the listing may be only partially listed.
        pending_dirs += self._folders.glob(f"{generation_dir}/_pending/*")
        pending_attempts = {path.rsplit("/", 1)[1] for path in pending_dirs}
        for folder in folders:
            if _fields(folder)[2] not in pending_attempts:
                versions[_parse_partition_values(folder)[0]].append(folder)
        return versions

    def _current(self, partitions: Sequence[str] = ("*",)) -> list[str]:
        versions = self._versions(partitions).values()
        return [
            folder
            for folders in versions
            for folder in folders[len(_get_superseded_versions(folders)) :]
        ]

    def _read_versions(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders, self.schema)

    def _after_adding(self, versions: Sequence[str]) -> None:
        """Hook called with the new version folders after an append is committed."""

    def _keep_tally(self, counts_df: DataFrame, folder: str) -> None:
        """Save a write's row counts under its label, since its rows may be overwritten later."""
        counts_df.toDF(*_ROW_COUNTS_SCHEMA.names).write.parquet(
            f"{folder}/{_ROW_COUNTS_FOLDER}"
        )


class SnapshotTable(VersionedTable, CatalogTable):
    """A table that each write fully overwrites. The new snapshot may be derived from the old."""

    def mark_written(self, label: str) -> None:
        """Mark ``label`` as committed when the snapshot already includes its data."""
        self._folders.make(self._batch(label))

    def _publish(self, df: DataFrame, label: str) -> None:
        self._commit(
            label, lambda temp_dir: self._write_files(df, temp_dir), replaces=True
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        self._conformed(df).write.parquet(f"{folder}/_part=all")

    def _define(self, name: str) -> None:
        location = literal(next(iter(self._current()), self.home))
        columns = self.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


class DatedLog(VersionedTable):
    """An append-only table partitioned by the SQL date expression ``day``.

    Files are sorted by the ``order`` columns, so filters on them can skip most of a partition.
    """

    _REPLACES = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._date = f"coalesce(CAST({day} AS STRING), '{_NULL_PARTITION}')"
        self._day = f"{self._date} AS _part"
        self._order = order

    def has_days(self) -> bool:
        """Return whether any date partition has been written, without opening any files."""
        return self._folders.exists(f"{self.home}/parts")

    def same_days_as(self, df: DataFrame) -> DataFrame:
        """Read the current rows for the dates in ``df``, without listing other partitions."""
        # Safe to collect: there is only one row per date.
        days = df.selectExpr(self._day).distinct().collect() if self.has_days() else []
        return self._scan(self._current([day for (day,) in days]), self.schema)

    def file_statistics(self) -> DataFrame:
        """Return the current ``files``, ``bytes`` and ``rows`` totals for each ``day``."""
        stats_df = self._statistics(self._current())
        return stats_df.selectExpr(
            "try_cast(_part AS DATE) AS day", "files", "bytes", "rows"
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions with more files than their size requires, leaving rows unchanged.

        Partitions are rewritten in parallel, and their row counts are validated before the commit.
        Old files written by this instance are deleted immediately; those from earlier runs are
        reported by :meth:`superseded`. An interrupted compaction leaves the table unchanged.
        """
        # Safe to collect and broadcast: there is only one row per date.
        partition_stats = self._statistics(self._current()).collect()
        target_files = {
            row._part: math.ceil(row.bytes / target_bytes) for row in partition_stats
        }
        expected_counts = {
            row._part: row.rows
            for row in partition_stats
            if row.files > target_files[row._part]
        }
        if not expected_counts:
            return
        target_files_df = self.spark.createDataFrame(
            target_files.items(), "_part string, _files long"
        )
        # Hashing the partition ID spreads duplicate rows and stays deterministic on task retries.
        bucket = pmod(F.hash(spark_partition_id(), *self.schema.names), col("_files"))
        repartitioned_df = (
            self._conformed(
                self._scan(self._current(list(expected_counts)), self.schema), self._day
            )
            .join(broadcast(target_files_df), "_part")
            .repartition(
                sum(target_files[day] for day in expected_counts), "_part", bucket
            )
            .drop("_files")
        )

        def write_and_validate(temp_dir: str) -> None:
            self._write_days(repartitioned_df, temp_dir)
            stats_df = self._statistics(self._folders.glob(f"{temp_dir}/_part=*"))
            if dict(stats_df.select("_part", "rows").collect()) != expected_counts:
                raise RowCountError(
                    f"compacting {self._folders.root} would change its rows"
                )

        self._commit(uuid.uuid4().hex, write_and_validate, replaces=True, grace=0)

    def _publish(self, df: DataFrame, label: str) -> None:
        self._commit(
            label, lambda temp_dir: self._write_files(df, temp_dir), self._REPLACES
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        self._write_days(
            self._conformed(df, self._day).hint("rebalance", "_part"), folder
        )

    def _write_days(self, df: DataFrame, folder: str) -> None:
        writer = df.sortWithinPartitions("_part", *self._order).write
        writer.mode("append").option("maxRecordsPerFile", 0).partitionBy(
            "_part"
        ).parquet(folder)

    def _statistics(self, folders: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return (
            df.selectExpr(self._day, "_metadata.file_path", "_metadata.file_size")
            .groupBy("_part", "file_path", "file_size")
            .count()
            .groupBy("_part")
            .agg(
                count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
                F.sum("count").alias("rows"),
            )
        )


class DatedTable(DatedLog):
    """A date-partitioned table in which each write overwrites only the partitions it has rows for.

    Most rows in a write are carried over from existing files, so they are written without a
    shuffle. The caller should rebalance the new rows by date.
    """

    _REPLACES = True

    def _write_files(self, df: DataFrame, folder: str) -> None:
        self._write_days(self._conformed(df, self._day), folder)


class PartitionedLog(DatedLog, CatalogTable):
    """A :class:`DatedLog` with a quarantine, exposing ``day`` to Spark as a partition column.

    Date filters open only matching partitions' files. Catalog queries also avoid listing the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str):
        super().__init__(spark, path, schema, day)
        self._part_column = day
        data_schema = StructType([field for field in schema if field.name != day])
        self._stored = schema_of(
            data_schema, **{day: schema[day].dataType}, version=StringType()
        )

    def _read_versions(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return super()._read_versions(folders)
        reader = self.spark.read.schema(self._stored).option(
            "basePath", f"{self.home}/parts"
        )
        return reader.parquet(*folders)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        extra_exprs = [self._day]
        if REJECT_COLUMN in df.columns:
            extra_exprs = [
                REJECT_COLUMN,
                f"nvl2({REJECT_COLUMN}, 'rejected', {self._date}) AS _part",
            ]
        self._write_days(
            self._conformed(df, *extra_exprs).hint("rebalance", "_part"), folder
        )
        # No data columns are selected, so only the Parquet footers are read.
        written_df = self.spark.read.schema(
            schema_of(self.schema, _part=StringType())
        ).parquet(folder)
        counts_df = written_df.selectExpr(
            "count(*)", "count_if(_part IS DISTINCT FROM 'rejected')"
        )
        self._keep_tally(counts_df, folder)
        for rejected_dir in self._folders.glob(f"{folder}/_part=rejected"):
            self._folders.move(rejected_dir, f"{folder}/{QUARANTINE_FOLDER}")

    def _after_adding(self, versions: Sequence[str]) -> None:
        self._add_partitions(list(map(self._partition, versions)))

    def _define(self, name: str) -> None:
        partition_cols = f"{self._part_column}, version"
        self._define_partitioned(
            name, self._stored, partition_cols, f"{self.home}/parts"
        )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        catalog_specs = {self._partition(path) for (path,) in partition_rows}
        current_specs = set(map(self._partition, self._current()))
        if stale := ", ".join(
            f"PARTITION ({spec})" for spec in catalog_specs - current_specs
        ):
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {stale}")
        self._add_partitions(sorted(current_specs - catalog_specs))

    def _partition(self, folder: str) -> str:
        day, version = _parse_partition_values(folder)
        value = "NULL" if day in (_NULL_PARTITION, "null") else literal(day)
        return f"{self._part_column} = {value}, version = {literal(version)}"


def _parse_partition_values(folder: str) -> list[str]:
    """Parse the partition value and version from a version folder's path."""
    return [segment.split("=", 1)[1] for segment in folder.split("/")[-2:]]


def _fields(folder: str) -> list[str]:
    """Parse the version number, write mode and attempt ID from a version folder's path."""
    return _parse_partition_values(folder)[1].split("-")


def _get_superseded_versions(versions: list[str]) -> list[str]:
    """Return the ``versions`` that precede the partition's latest overwrite."""
    overwrite_indices = [
        i for i, folder in enumerate(versions) if _fields(folder)[1] == "replaces"
    ]
    return versions[: max(overwrite_indices, default=0)]
