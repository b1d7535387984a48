"""Bulk loads of staged files, with reports on loaded and rejected records."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from axlehouse.functions.masking import ADMIN
from axlehouse.session import run_concurrently
from axlehouse.sources.formats import CsvDialect
from axlehouse.sources.landing import (
    FEEDS,
    MAINTENANCE_FEED,
    TELEMETRY_FEED,
    VEHICLE_FEED,
    Feed,
    LandingTable,
    build_file_report,
)
from axlehouse.sources.stages import Stage, path_matches, table_stages
from axlehouse.storage import new_work_folder

# Entry points default to a fixed load timestamp so that their results are reproducible.
DEFAULT_LOAD_TS = datetime(2025, 1, 27)

# Known deviations from the agreed CSV format in workshop spreadsheet exports.
SPREADSHEET_DIALECT = CsvDialect(
    separators=",;", slashed_dates=True, grouped_digits=True
)


def load_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output: str | None = None,
    load_ts: datetime | None = None,
) -> LandingTable:
    """Load ``feed`` from the stages of ``data_dir`` into its landing table under ``output``."""
    output = output or new_work_folder(spark, "landing")
    landing = LandingTable(spark, f"{output}/{feed.target}", feed)
    landing.load(table_stages(spark, data_dir)[feed.file_format], load_ts)
    return landing


def _read_landing_table(landing: LandingTable) -> DataFrame:
    return landing.read().select(*landing.feed.schema.names, "load_ts", "source_file")


def load_vehicle_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_ts: datetime | None = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Load the new vehicle master files and return the landing table."""
    return _read_landing_table(
        load_feed(spark, data_dir, VEHICLE_FEED, output, load_ts)
    )


def load_maintenance_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_ts: datetime | None = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Load the new maintenance logs and return the landing table."""
    return _read_landing_table(
        load_feed(spark, data_dir, MAINTENANCE_FEED, output, load_ts)
    )


def load_telemetry_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_ts: datetime | None = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Load the new telemetry files, one document per row, and return the landing table."""
    return _read_landing_table(
        load_feed(spark, data_dir, TELEMETRY_FEED, output, load_ts)
    )


def last_load_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    role: str | None = ADMIN,
) -> DataFrame:
    """Load every feed and return the lines rejected by its latest load, with reject reasons."""
    landing_tables = run_concurrently(
        spark, lambda feed: load_feed(spark, data_dir, feed, output), FEEDS
    )
    rejects = {
        landing.feed.target: landing.last_rejects(role) for landing in landing_tables
    }
    return _union_with_label(rejects, "target").selectExpr(
        "target",
        "source_file AS file_path",
        "line_no",
        "reason",
        "column_name",
        "record",
    )


def recover_rejected_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_ts: datetime | None = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Load the maintenance logs, then reprocess rejected lines with the spreadsheet CSV dialect."""
    landing = load_feed(spark, data_dir, MAINTENANCE_FEED, output, load_ts)
    landing.recover(SPREADSHEET_DIALECT, load_ts)
    landing.expect_rows(landing.history().agg(F.sum("rows_parsed")).first()[0] or 0)
    return landing.recovery_report().withColumnRenamed("source_file", "file_path")


def validate_stages(stages: Mapping[str, Stage]) -> DataFrame:
    """Dry-run the loads and report the result for each staged file without writing any data."""
    reports = {
        feed.target: build_file_report(
            feed.parse(stages[feed.file_format].read(feed.pattern))
        )
        for feed in FEEDS
    }
    return _union_with_label(reports, "target").drop("load_id")


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, loaded and rejected lines of each file that matches a feed."""
    return validate_stages(table_stages(spark, data_dir))


def list_files(stages: Mapping[str, Stage]) -> DataFrame:
    """List every staged file with its target table, which is null if no feed matches."""

    def list_with_target(file_format: str) -> DataFrame:
        targets = [
            when(path_matches(feed.pattern), feed.target)
            for feed in FEEDS
            if feed.file_format == file_format
        ]
        return stages[file_format].files().withColumn("target", coalesce(*targets))

    return _union_with_label(
        {file_format: list_with_target(file_format) for file_format in stages}, "stage"
    )


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their size, arrival time and target table."""
    return list_files(table_stages(spark, data_dir))


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
