"""Pipes: streaming ingestion tasks that load each new file into its landing table exactly once."""

from pyspark.sql import DataFrame, SparkSession

from axlehouse.sources.landing import (
    MAINTENANCE_FEED,
    TELEMETRY_FEED,
    VEHICLE_FEED,
    Feed,
    LandingTable,
)
from axlehouse.sources.stages import Stage, table_stages
from axlehouse.storage import new_work_folder
from axlehouse.streaming.tasks import RunLog, Task


def pipe(stage: Stage, landing: LandingTable, log: RunLog | None = None) -> Task:
    """Build a task that ingests new files using the bulk load rules, skipping bulk-loaded files."""
    feed = landing.feed

    def load_batch(batch_df: DataFrame, label: str) -> None:
        landing.write(
            feed.parse(stage.lines_of(batch_df, landing.bulk_history())), label
        )

    return Task(
        f"{feed.target}_pipe", stage.stream(feed.pattern), landing, load_batch, log
    )


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, output: str | None
) -> DataFrame:
    output = output or new_work_folder(spark, "landing")
    landing = LandingTable(spark, f"{output}/{feed.target}", feed)
    pipe(table_stages(spark, data_dir)[feed.file_format], landing).run()
    return landing.read().select(*feed.schema.names, "source_file")


def stream_ingest_vehicles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the vehicle master files that arrived since the last run; return all landed rows."""
    return _ingest(spark, data_dir, VEHICLE_FEED, output)


def stream_ingest_maintenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the maintenance logs that arrived since the last run; return all landed rows."""
    return _ingest(spark, data_dir, MAINTENANCE_FEED, output)


def stream_ingest_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the telemetry files that arrived since the last run; return all landed documents."""
    return _ingest(spark, data_dir, TELEMETRY_FEED, output)
