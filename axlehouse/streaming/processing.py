"""Incremental tasks that load landed rows into the processed tables, and the telemetry backfill."""

from pyspark.sql import DataFrame, SparkSession

from axlehouse.plans.reporting import with_event_date
from axlehouse.plans.vehicles import VehicleTable
from axlehouse.schemas import (
    DATED_READING_SCHEMA,
    READING_SCHEMA,
    VEHICLE_SCHEMA,
    WORK_ORDER_SCHEMA,
)
from axlehouse.sources.datasets import stream_table
from axlehouse.sources.tables import AppendTable
from axlehouse.sources.telemetry import parse_documents
from axlehouse.sources.versioned import PartitionedLog
from axlehouse.storage import new_work_folder
from axlehouse.streaming.tasks import RunLog, Task


def open_readings_table(spark: SparkSession, path: str) -> PartitionedLog:
    """Open the processed readings table, partitioned by event date."""
    return PartitionedLog(spark, path, DATED_READING_SCHEMA, day="event_date")


def telemetry_task(
    documents: DataFrame,
    readings: PartitionedLog,
    log: RunLog | None = None,
    name: str = "telemetry_task",
) -> Task:
    """Build a task that parses and appends new documents, quarantining any that fail to parse."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        readings.write(with_event_date(parse_documents(batch_df)), label)

    return Task(name, documents.select("data"), readings, append_batch, log)


def maintenance_task(
    landing_df: DataFrame,
    orders: AppendTable,
    log: RunLog | None = None,
    name: str = "maintenance_task",
) -> Task:
    """Build a task that appends new work orders unchanged, including duplicates and corrections."""
    return Task(
        name, landing_df.select(*orders.schema.names), orders, orders.write, log
    )


def vehicles_task(
    landing_df: DataFrame,
    vehicles: VehicleTable,
    log: RunLog | None = None,
    name: str = "vehicles_task",
) -> Task:
    """Build a task that upserts new vehicle rows into the current vehicles table."""
    return Task(name, landing_df, vehicles, vehicles.merge, log)


def backfill(documents: DataFrame, readings: PartitionedLog) -> None:
    """Rebuild ``readings`` by replaying the entire ``documents`` stream.

    Runs the telemetry task from the first document into a new generation of the table. Its
    checkpoint is swapped in with the data, so the scheduled task resumes from that offset without
    reprocessing. If the backfill is interrupted, the previous generation stays current.
    """
    with readings.rebuild() as new_generation:
        telemetry_task(documents, new_generation).run()


def telemetry_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the processed readings from all landed documents, and return them."""
    output = output or new_work_folder(spark, "backfill")
    readings = open_readings_table(spark, f"{output}/telemetry_processed")
    backfill(stream_table(spark, data_dir, "telemetry_raw"), readings)
    return readings.read().select(*READING_SCHEMA.names)


def stream_process_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the documents that landed since the last run; return all processed readings."""
    output = output or new_work_folder(spark, "processing")
    readings = open_readings_table(spark, f"{output}/telemetry_processed")
    log = RunLog(spark, f"{output}/task_runs")
    telemetry_task(stream_table(spark, data_dir, "telemetry_raw"), readings, log).run()
    return readings.read().select(*READING_SCHEMA.names)


def stream_process_maintenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the work orders that landed since the last run; return all processed orders."""
    output = output or new_work_folder(spark, "processing")
    orders = AppendTable(spark, f"{output}/maintenance_processed", WORK_ORDER_SCHEMA)
    log = RunLog(spark, f"{output}/task_runs")
    maintenance_task(stream_table(spark, data_dir, "maintenance"), orders, log).run()
    return orders.read()


def stream_upsert_vehicles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the vehicle rows that landed since the last run; return the current vehicles."""
    output = output or new_work_folder(spark, "processing")
    vehicles = VehicleTable(spark, f"{output}/vehicles_processed")
    log = RunLog(spark, f"{output}/task_runs")
    vehicles_task(stream_table(spark, data_dir, "vehicles"), vehicles, log).run()
    return vehicles.read().select(*VEHICLE_SCHEMA.names)
