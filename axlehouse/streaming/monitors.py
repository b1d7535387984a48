"""Monitors that correlate readings over time: braking bursts and overheating after a service.

Like the daily results, they accept arbitrarily late data, so they keep their state in
date-partitioned tables rather than in a state store that would grow without bound.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    window,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.clock import event_date, time_bucket
from axlehouse.operators.joins import join_nearby_days, lookup_join, filter_by_keys
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.schemas import schema_of
from axlehouse.sources.datasets import stream_table
from axlehouse.sources.tables import AppendTable
from axlehouse.sources.versioned import DatedLog
from axlehouse.storage import cached, new_work_folder
from axlehouse.streaming.tasks import RunLog, Task

_VEHICLE_ID_SCHEMA = schema_of(vehicle_id=StringType())
_VEHICLE_DAY_KEY = ["vehicle_id", "day"]
_BRAKING_SCHEMA = schema_of(
    harsh_braking_events=LongType(), max_speed_kmph=DoubleType()
)
_WINDOW_SCHEMA = schema_of(
    window_start=TimestampNTZType(), window_end=TimestampNTZType()
)
_WORK_ORDER_SCHEMA = schema_of(
    work_order_id=StringType(), work_type=StringType(), service_date=DateType()
)
_TEMPERATURE_SCHEMA = schema_of(event_ts=TimestampNTZType(), engine_temp_c=DoubleType())

BURST_SCHEMA = schema_of(_VEHICLE_ID_SCHEMA, _WINDOW_SCHEMA, _BRAKING_SCHEMA)
RELAPSE_SCHEMA = schema_of(
    _VEHICLE_ID_SCHEMA,
    _WORK_ORDER_SCHEMA,
    _TEMPERATURE_SCHEMA,
    days_after=IntegerType(),
)


class BurstMonitor:
    """Detects sliding windows in which a vehicle reaches the daily harsh-braking threshold.

    Events are pre-aggregated per step (the slide interval), then rolled up into windows.
    Each batch appends its new and updated bursts, which makes ``feed`` a change log.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window_minutes: int = 60,
        step_minutes: int = 5,
        rules: AlertRules = DEFAULT_RULES,
    ):
        if window_minutes % step_minutes:
            raise ValueError("the window must be a whole number of steps")
        step_schema = schema_of(
            _VEHICLE_ID_SCHEMA, _BRAKING_SCHEMA, step_start=TimestampNTZType()
        )
        self.feed = AppendTable(spark, f"{output_dir}/braking_bursts", BURST_SCHEMA)
        self._steps = DatedLog(
            spark, f"{output_dir}/braking_steps", step_schema, day="to_date(step_start)"
        )
        self._window = f"{window_minutes} minutes"
        self._band = time_bucket("step_start", timedelta(minutes=window_minutes))
        self._step = f"{step_minutes} minutes"
        self._rules = rules

    def task(self, readings: DataFrame, log: RunLog | None = None) -> Task:
        """Build a task that monitors the ``readings`` stream for braking bursts."""
        braking_events = filter_valid_readings(readings).filter("harsh_braking")
        source = braking_events.select("vehicle_id", "event_ts", "speed_kmph")
        return Task("burst_task", source, self._steps, self._add, log)

    def bursts(self) -> DataFrame:
        """Return each burst's current metrics. They never decrease, so the max is the latest."""
        return (
            self.feed.read()
            .groupBy("vehicle_id", *_WINDOW_SCHEMA.names)
            .agg(*[F.max(name).alias(name) for name in _BRAKING_SCHEMA.names])
        )

    def _add(self, braking_events: DataFrame, label: str) -> None:
        step_start = window("event_ts", self._step)["start"].alias("step_start")
        new_steps = braking_events.groupBy("vehicle_id", step_start).agg(
            count("*").alias("harsh_braking_events"),
            F.max("speed_kmph").alias("max_speed_kmph"),
        )
        with cached(new_steps):
            self.feed.write(self._changed_bursts(new_steps), label)
            self._steps.write(new_steps, label)

    def _changed_bursts(self, new_steps: DataFrame) -> DataFrame:
        date_range_expr = f"""
            explode(sequence(to_date(step_start - INTERVAL {self._window}),
                             to_date(step_start + INTERVAL {self._window}))) AS step_start
        """
        stored_steps = self._steps.same_days_as(new_steps.selectExpr(date_range_expr))
        # Steps that share a window fall in the same or adjacent window-sized time buckets.
        nearby_buckets = explode(sequence(self._band - 1, self._band + 1))
        nearby_steps = filter_by_keys(
            stored_steps.withColumn("band", self._band),
            new_steps.withColumn("band", nearby_buckets),
            ["vehicle_id", "band"],
        )
        return (
            new_steps.withColumn("is_new", lit(True))
            .unionByName(nearby_steps, allowMissingColumns=True)
            .groupBy("vehicle_id", window("step_start", self._window, self._step))
            .agg(
                F.sum("harsh_braking_events").alias("harsh_braking_events"),
                F.max("max_speed_kmph").alias("max_speed_kmph"),
                bool_or("is_new").alias("has_changed"),
            )
            .filter(
                f"has_changed AND harsh_braking_events >= {self._rules.harsh_brakings}"
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )


def stream_braking_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect harsh-braking bursts in one-hour windows, without waiting for the daily count."""
    monitor = BurstMonitor(spark, output or new_work_folder(spark, "bursts"))
    monitor.task(stream_table(spark, data_dir, "telemetry")).run()
    return monitor.bursts()


class RelapseMonitor:
    """Joins each work order to its vehicle's overheating readings in the following days.

    Either side may arrive first. A pair is appended by the batch that completes the match.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        days: int = 7,
        rules: AlertRules = DEFAULT_RULES,
    ):
        self.pairs = AppendTable(
            spark, f"{output_dir}/overheats_after_service", RELAPSE_SCHEMA
        )
        self._seen = DatedLog(
            spark,
            f"{output_dir}/orders_and_overheats",
            schema_of(
                _VEHICLE_ID_SCHEMA,
                _WORK_ORDER_SCHEMA,
                _TEMPERATURE_SCHEMA,
                day=DateType(),
            ),
            day="trunc(day, 'week')",
        )
        self._days = days
        self._rules = rules

    def task(
        self, readings: DataFrame, orders: DataFrame, log: RunLog | None = None
    ) -> Task:
        """Build a task over both streams. They share one checkpoint, so each batch spans both."""
        overheats = readings.filter(self._rules.is_hot).select(
            "vehicle_id", *_TEMPERATURE_SCHEMA.names, event_date().alias("day")
        )
        services = orders.select(
            "vehicle_id", *_WORK_ORDER_SCHEMA.names, col("service_date").alias("day")
        )
        events = overheats.unionByName(services, allowMissingColumns=True).filter(
            "vehicle_id IS NOT NULL AND day IS NOT NULL"
        )
        return Task("relapse_task", events, self._seen, self._add, log)

    def _add(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as new_events:
            self.pairs.write(self._new_pairs(new_events), label)
            self._seen.write(new_events, label)

    def _new_pairs(self, new_events: DataFrame) -> DataFrame:
        date_range = sequence(date_sub("day", self._days), date_add("day", self._days))
        lookup_keys = (
            new_events.select(_VEHICLE_DAY_KEY)
            .distinct()
            .withColumn("day", explode(date_range))
        )
        stored_events = filter_by_keys(
            self._seen.same_days_as(lookup_keys), lookup_keys, _VEHICLE_DAY_KEY
        )
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            stored_events, allowMissingColumns=True
        )
        overheats = events.filter("event_ts IS NOT NULL").drop(
            *_WORK_ORDER_SCHEMA.names
        )
        orders = events.filter("service_date IS NOT NULL").selectExpr(
            "vehicle_id", *_WORK_ORDER_SCHEMA.names, "is_new AS is_new_order"
        )
        # Join at vehicle-day grain first to avoid key skew and reduce the readings joined.
        overheat_days = overheats.groupBy(_VEHICLE_DAY_KEY).agg(
            bool_or("is_new").alias("has_new_heat")
        )
        service_key = ["vehicle_id", "service_date"]
        service_days = orders.groupBy(service_key).agg(
            bool_or("is_new_order").alias("has_new_order")
        )
        matched_days = join_nearby_days(
            service_days,
            overheat_days,
            "vehicle_id",
            "service_date",
            "day",
            range(1, self._days + 1),
        ).filter("has_new_order OR has_new_heat")
        return (
            lookup_join(
                overheats,
                lookup_join(orders, matched_days, service_key),
                _VEHICLE_DAY_KEY,
            )
            .filter("is_new_order OR is_new")
            .withColumnRenamed("offset_days", "days_after")
        )


def stream_overheats_after_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag the engines that overheat within a week of a service; return all pairs so far."""
    monitor = RelapseMonitor(spark, output or new_work_folder(spark, "relapses"))
    readings = stream_table(spark, data_dir, "telemetry")
    monitor.task(readings, stream_table(spark, data_dir, "maintenance")).run()
    return monitor.pairs.read()
