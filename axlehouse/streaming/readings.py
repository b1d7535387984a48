"""Streaming tables of deduplicated readings and each vehicle's last known state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from axlehouse.functions.clock import time_bucket
from axlehouse.functions.geo import has_fix
from axlehouse.operators.joins import filter_by_keys, split_by_keys
from axlehouse.schemas import WIDE_READING_SCHEMA, schema_of
from axlehouse.sources.datasets import stream_table
from axlehouse.sources.versioned import DatedLog, SnapshotTable
from axlehouse.storage import cached, checkpoint_dataframe, new_work_folder
from axlehouse.streaming.tasks import RunLog, Task

LAST_KNOWN_STATE_SCHEMA = schema_of(
    vehicle_id=StringType(),
    last_event_ts=TimestampNTZType(),
    position_ts=TimestampNTZType(),
    gps_lat=DoubleType(),
    gps_lon=DoubleType(),
    fuel_ts=TimestampNTZType(),
    fuel_pct=DoubleType(),
)


def unique_readings(spark: SparkSession, path: str) -> DatedLog:
    """Open the distinct readings table, partitioned by day with files sorted by ``event_hour``."""
    schema = schema_of(WIDE_READING_SCHEMA, event_hour=LongType())
    return DatedLog(spark, path, schema, day="to_date(event_ts)", order=["event_hour"])


def deduplicate_new_readings(readings: DataFrame, target: DatedLog) -> DataFrame:
    """Return the distinct ``readings`` that are not already in ``target``.

    Duplicates share a vehicle ID and timestamp, so only the stored hours covered by ``readings``
    are scanned, and only rows matching on those keys are compared.
    """
    stored_df = target.same_days_as(readings)
    if stored_df.isEmpty():
        return readings.distinct()
    # Safe to collect: there is at most one row per calendar hour.
    hours = [
        hour for (hour,) in readings.select("event_hour").dropna().distinct().collect()
    ]
    stored_df = stored_df.filter(col("event_hour").isin(hours) | isnull("event_hour"))
    return readings.distinct().subtract(
        filter_by_keys(stored_df, readings, ["vehicle_id", "event_ts"])
    )


def dedupe_task(
    readings: DataFrame, target: DatedLog, log: RunLog | None = None
) -> Task:
    """Build a task that appends the first occurrence of each reading to :func:`unique_readings`.

    Duplicates can arrive at any time, so ``dropDuplicates`` would need unbounded state.
    """

    def append_new_readings(batch_df: DataFrame, label: str) -> None:
        # The batch is only read more than once when there are stored partitions to compare with.
        with cached(batch_df, reused=target.has_days()):
            target.write(deduplicate_new_readings(batch_df, target), label)

    event_hour = time_bucket("event_ts", timedelta(hours=1)).alias("event_hour")
    source = readings.select(*WIDE_READING_SCHEMA.names, event_hour)
    return Task("dedupe_task", source, target, append_new_readings, log)


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings that arrived since the last run; return all distinct readings."""
    output = output or new_work_folder(spark, "dedupe")
    target = unique_readings(spark, f"{output}/unique_readings")
    dedupe_task(stream_table(spark, data_dir, "telemetry"), target).run()
    return target.read().select(*WIDE_READING_SCHEMA.names)


def last_known_state(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest event time, GPS fix and fuel level, from a table or a stream.

    Readings timestamped after their load time are ignored, so clock skew cannot hide newer values.
    """
    position = when(
        has_fix(), expr("struct(event_ts AS position_ts, gps_lat, gps_lon)")
    )
    fuel = when(isnotnull("fuel_pct"), expr("struct(event_ts AS fuel_ts, fuel_pct)"))
    return (
        readings.filter("vehicle_id IS NOT NULL AND event_ts <= load_ts")
        .groupBy("vehicle_id")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            F.max(position).alias("position"),
            F.max(fuel).alias("fuel"),
        )
        .select("vehicle_id", "last_event_ts", "position.*", "fuel.*")
    )


def state_task(
    readings: DataFrame, state_table: SnapshotTable, log: RunLog | None = None
) -> Task:
    """Build a task that updates ``state_table``. The state store holds one small row per vehicle."""

    def upsert_states(updated_df: DataFrame, label: str) -> None:
        # Spark commits state as the batch is consumed, so evaluate it exactly once, even on replay.
        updated_df = checkpoint_dataframe(updated_df)
        _, unchanged_df = split_by_keys(state_table.read(), updated_df, ["vehicle_id"])
        state_table.write(unchanged_df.unionByName(updated_df), label)

    return Task(
        "state_task", last_known_state(readings), state_table, upsert_states, log
    )


def stream_last_known_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return each vehicle's latest event time, position and fuel level."""
    output = output or new_work_folder(spark, "state")
    state_table = SnapshotTable(
        spark, f"{output}/last_known_state", LAST_KNOWN_STATE_SCHEMA
    )
    state_task(stream_table(spark, data_dir, "telemetry"), state_table).run()
    return state_table.read()
