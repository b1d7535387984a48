"""Stages: staging locations for files awaiting ingestion.

Every stage exposes its files as rows of ``file_path``, ``line_no``, ``line_text`` and
``arrived_at``.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    url_decode,
    when,
)

from axlehouse.operators.joins import lookup_join
from axlehouse.sources.datasets import FILE_STREAM_OPTIONS, read_table, stream_table
from axlehouse.sources.formats import MAYBE_ODD_QUOTES_COLUMN, HAS_ODD_QUOTES
from axlehouse.storage import Folders

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class Stage(Protocol):
    """A file source for bulk loads and streaming pipes."""

    def files(self) -> DataFrame:
        """Return the ``file_path``, ``size_bytes`` and ``last_modified`` of every file."""

    def read(
        self,
        pattern: str,
        history_df: DataFrame | None = None,
        check_quotes: bool = False,
    ) -> DataFrame:
        """Read the lines of matching files, excluding files listed in ``history_df``.

        With ``check_quotes``, stages that already pre-scan their files also add
        ``MAYBE_ODD_QUOTES_COLUMN``.
        """

    def stream(self, pattern: str) -> DataFrame:
        """Stream the content of matching files as they arrive, for use with :meth:`lines_of`."""

    def lines_of(
        self, batch_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the lines of a :meth:`stream` micro-batch, excluding files in ``history_df``."""


def path_matches(pattern: str) -> Column:
    """Return a predicate that matches the entire ``file_path``, including folders, to a regex."""
    return col("file_path").rlike(rf"(?d)\A(?:{pattern})\z")


class TableStage:
    """Stage backed by a Parquet table of file lines, pre-split by an upstream collector."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._table = (spark, data_dir, name)

    def files(self) -> DataFrame:
        return (
            read_table(*self._table)
            .groupBy("file_path")
            .agg(
                F.sum(octet_length("line_text") + 1).alias("size_bytes"),
                F.max("arrived_at").alias("last_modified"),
            )
        )

    def read(
        self,
        pattern: str,
        history_df: DataFrame | None = None,
        check_quotes: bool = False,
    ) -> DataFrame:
        return self.lines_of(
            read_table(*self._table).filter(path_matches(pattern)), history_df
        )

    def stream(self, pattern: str) -> DataFrame:
        return stream_table(*self._table).filter(path_matches(pattern))

    def lines_of(
        self, batch_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        return _exclude_files(batch_df, history_df)


class FolderStage:
    """Stage that reads UTF-8 text files recursively. File paths are relative to the root folder.

    Large files are split into blocks and read in parallel, like any other text input. With
    ``whole_files``, each file is read as a single line, which suits files containing one
    pretty-printed JSON document.
    """

    def __init__(self, spark: SparkSession, path: str, whole_files: bool = False):
        self._spark = spark
        self._root = Folders(spark, path).root
        self._options = {
            "wholetext": whole_files,
            "lineSep": "\n",
            "recursiveFileLookup": True,
        }

    def files(self) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self._root).select(
            self._relative_path(),
            col("length").alias("size_bytes"),
            col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        )

    def read(
        self,
        pattern: str,
        history_df: DataFrame | None = None,
        check_quotes: bool = False,
    ) -> DataFrame:
        # Line numbering takes two passes, which must use identical file splits. Pin this setting,
        # or the splits depend on the executor count, which can change between passes.
        if self._spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
            self._spark.conf.set(
                _MIN_PARTITIONS_SETTING, self._spark.sparkContext.defaultParallelism
            )
        text_df = self._spark.read.text(self._root, **self._options)
        content_df = self._content(text_df, pattern)
        if history_df is not None:
            # Prune files older than the oldest new file by metadata, without opening them.
            new_files_df = _exclude_files(
                self.files().filter(path_matches(pattern)), history_df
            )
            cutoff_ts = new_files_df.agg(F.min("last_modified").cast("string")).first()[
                0
            ]
            content_df = content_df.filter(
                col("arrived_at") >= lit(cutoff_ts).cast("timestamp_ntz")
            )
        return self.lines_of(content_df, history_df, check_quotes)

    def stream(self, pattern: str) -> DataFrame:
        reader = self._spark.readStream.options(**FILE_STREAM_OPTIONS)
        return self._content(reader.text(self._root, **self._options), pattern)

    def lines_of(
        self,
        batch_df: DataFrame,
        history_df: DataFrame | None = None,
        check_quotes: bool = False,
    ) -> DataFrame:
        # A task only knows a line's position within its own partition. A first pass counts the
        # lines in each block to compute the offset from those positions to file line numbers.
        block_keys = ["file_path", "block_start"]
        content_df = batch_df.withColumn("position", monotonically_increasing_id())
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("block_start")
        )
        checks = (
            {MAYBE_ODD_QUOTES_COLUMN: bool_or(expr(HAS_ODD_QUOTES))}
            if check_quotes
            else {}
        )
        offsets_df = (
            content_df.groupBy(*block_keys)
            .agg(
                count("*").alias("lines"),
                F.max("position").alias("last_position"),
                *[check.alias(name) for name, check in checks.items()],
            )
            .select(
                *block_keys,
                (cumulative_lines - col("last_position")).alias("shift"),
                *checks,
            )
        )
        return lookup_join(
            content_df, _exclude_files(offsets_df, history_df), block_keys
        ).selectExpr(
            "file_path",
            "position + shift AS line_no",
            "line_text",
            "arrived_at",
            *checks,
        )

    def _content(self, text_df: DataFrame, pattern: str) -> DataFrame:
        return text_df.select(
            self._relative_path(),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
        ).filter(path_matches(pattern))

    def _relative_path(self) -> Column:
        # Spark returns a URI in which "+" is literal. Escape it, or url_decode makes it a space.
        uri = col("_metadata.file_path")
        decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
        path = when(uri.contains("%"), decoded).otherwise(uri)
        return substr(path, lit(len(self._root.rstrip("/")) + 2)).alias("file_path")


def table_stages(spark: SparkSession, data_dir: str) -> dict[str, Stage]:
    """Return the CSV and JSON table stages in ``data_dir``, keyed by file format."""
    return {fmt: TableStage(spark, data_dir, f"{fmt}_stage") for fmt in ("csv", "json")}


def _exclude_files(df: DataFrame, files_df: DataFrame | None) -> DataFrame:
    if files_df is None:
        return df
    return lookup_join(df, files_df.select("file_path"), ["file_path"], "left_anti")
