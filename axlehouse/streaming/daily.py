"""Incrementally maintained daily results: the daily fact table and alert notifications.

Late readings must never be dropped, which rules out a watermark, and without one Spark's state
store would grow without bound. Running aggregates are stored in date-partitioned tables
instead. Each batch re-aggregates only the affected vehicle-days. Other rows in those partitions
are copied unchanged, and other partitions are not rewritten.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.clock import event_date
from axlehouse.operators.joins import filter_by_keys, split_by_keys
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.reporting import SENSOR_EXTREMES
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.schemas import READING_SCHEMA, schema_of
from axlehouse.sources.datasets import read_table, stream_table
from axlehouse.sources.tables import AppendTable
from axlehouse.sources.telemetry import parse_documents
from axlehouse.sources.versioned import DatedTable
from axlehouse.storage import cached, checkpoint_dataframe, new_work_folder
from axlehouse.streaming.tasks import RunLog, Task

VEHICLE_DAY_SCHEMA = schema_of(vehicle_id=StringType(), event_date=DateType())
NOTIFICATION_SCHEMA = schema_of(
    VEHICLE_DAY_SCHEMA,
    alert_type=StringType(),
    depot=StringType(),
    make=StringType(),
    model=StringType(),
)

HISTORY_LABEL = "history"


class IncrementalAggregate(NamedTuple):
    """A stored column with its aggregate expression and a function to merge partial results."""

    name: str
    kind: DataType
    of_readings: Column
    combine: Callable[[str], Column]


def _build_daily_aggregates(rules: AlertRules) -> list[IncrementalAggregate]:
    aggregates = [
        IncrementalAggregate(
            "harsh_braking_events", LongType(), count_if("harsh_braking"), F.sum
        ),
        IncrementalAggregate(
            "high_temp_events", LongType(), count_if(expr(rules.is_hot)), F.sum
        ),
    ]
    for sensor, agg_name in SENSOR_EXTREMES.items():
        agg_func = {"max": F.max, "min": F.min}[agg_name]
        aggregates += [
            IncrementalAggregate(f"count_{sensor}", LongType(), count(sensor), F.sum),
            IncrementalAggregate(f"sum_{sensor}", DoubleType(), F.sum(sensor), F.sum),
            IncrementalAggregate(
                f"{agg_name}_{sensor}", DoubleType(), agg_func(sensor), agg_func
            ),
        ]
    return aggregates


class DailyFact(DatedTable):
    """Daily fact table, stored as sums, counts and min/max values to allow incremental updates.

    The ``last_write`` column holds the label of the last batch that updated each row.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: AlertRules = DEFAULT_RULES
    ):
        self._totals = _build_daily_aggregates(rules)
        column_types = {agg.name: agg.kind for agg in self._totals}
        schema = schema_of(VEHICLE_DAY_SCHEMA, **column_types, last_write=StringType())
        super().__init__(spark, path, schema, day="event_date")

    def add(
        self,
        readings: DataFrame,
        label: str,
        on_change: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Merge ``readings`` into the daily aggregates, unless ``label`` was already written.

        Before the write, ``on_change`` receives the old and new rows of the affected vehicle-days.
        """
        if self.has_written(label):
            return
        batch_totals = readings.groupBy("vehicle_id", event_date()).agg(
            *[agg.of_readings.alias(agg.name) for agg in self._totals]
        )
        with cached(batch_totals):
            previous_df, unchanged_df = split_by_keys(
                self.same_days_as(batch_totals), batch_totals, VEHICLE_DAY_SCHEMA.names
            )
            updated_df = (
                previous_df.drop("last_write")
                .unionByName(batch_totals)
                .groupBy(*VEHICLE_DAY_SCHEMA.names)
                .agg(*[agg.combine(agg.name).alias(agg.name) for agg in self._totals])
                .withColumn("last_write", lit(label))
            )
            if on_change:
                on_change(previous_df, updated_df)
            self.write(
                updated_df.hint("rebalance", "event_date").unionByName(unchanged_df),
                label,
            )

    def report(self, *extra_columns: Column) -> DataFrame:
        """Return the rows with the ``fct_telemetry_daily`` view's columns and ``extra_columns``."""
        sensor_columns = []
        for sensor, agg_name in SENSOR_EXTREMES.items():
            mean = try_divide(f"sum_{sensor}", f"count_{sensor}").alias(f"avg_{sensor}")
            sensor_columns += [mean, f"{agg_name}_{sensor}"]
        return self.read().select(
            *VEHICLE_DAY_SCHEMA.names,
            *sensor_columns,
            "harsh_braking_events",
            "high_temp_events",
            *extra_columns,
        )


def rollup_task(
    readings: DataFrame, fact: DailyFact, log: RunLog | None = None
) -> Task:
    """Build a task that updates the daily fact. Late readings count toward their event date."""
    return Task(
        "rollup_task", readings.select(*READING_SCHEMA.names), fact, fact.add, log
    )


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge readings that arrived since the last run into the daily fact, and return it."""
    output = output or new_work_folder(spark, "rollup")
    fact = DailyFact(spark, f"{output}/telemetry_daily")
    rollup_task(stream_table(spark, data_dir, "telemetry"), fact).run()
    return fact.report()


def refresh_task(
    documents: DataFrame,
    readings: AppendTable,
    fact: DailyFact,
    log: RunLog | None = None,
) -> Task:
    """Build a task that parses new documents into ``readings`` and merges them into ``fact``.

    Invalid documents are quarantined.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        readings.write(parse_documents(batch_df), label)
        fact.add(readings.read_batches(label), label)

    return Task("refresh_task", documents.select("data"), fact, process_batch, log)


def daily_fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the daily fact once from typed historical readings, then refresh it from new documents.

    ``refreshed`` flags the vehicle-days with at least one reading parsed from a document.
    """
    output = output or new_work_folder(spark, "refresh")
    fact = DailyFact(spark, f"{output}/refreshed_daily")
    fact.add(read_table(spark, data_dir, "telemetry"), HISTORY_LABEL)
    readings = AppendTable(spark, f"{output}/refreshed_readings", READING_SCHEMA)
    refresh_task(stream_table(spark, data_dir, "telemetry_raw"), readings, fact).run()
    return fact.report((col("last_write") != HISTORY_LABEL).alias("refreshed"))


class AlertNotifier:
    """Emits one notification per vehicle, day and alert type, as soon as the rule is met."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: AlertRules = DEFAULT_RULES
    ):
        self.notifications = AppendTable(
            spark, f"{output_dir}/notifications", NOTIFICATION_SCHEMA
        )
        self._evidence = DailyFact(spark, f"{output_dir}/alert_evidence", rules)
        self._rules = rules

    def task(
        self, readings: DataFrame, vehicles: DataFrame, log: RunLog | None = None
    ) -> Task:
        """Build a task that monitors the ``readings`` stream for alerts.

        ``vehicles`` maps each ID to its depot, make and model. It is checkpointed once, by this call.
        """
        vehicles = checkpoint_dataframe(vehicles)

        def process_batch(batch_df: DataFrame, label: str) -> None:
            def write_new_alerts(previous_df: DataFrame, updated_df: DataFrame) -> None:
                with cached(
                    self._alerts(updated_df).subtract(self._alerts(previous_df))
                ) as new_alerts:
                    alerted_vehicles = filter_by_keys(
                        vehicles, new_alerts, ["vehicle_id"]
                    )
                    self.notifications.write(
                        new_alerts.join(alerted_vehicles, "vehicle_id"), label
                    )

            self._evidence.add(batch_df, label, on_change=write_new_alerts)

        alert_filter = (
            f"{self._rules.is_hot} OR {self._rules.is_low_on_fuel} OR harsh_braking"
        )
        candidates = (
            filter_valid_readings(readings)
            .filter(alert_filter)
            .select(*READING_SCHEMA.names)
        )
        return Task("notification_task", candidates, self._evidence, process_batch, log)

    def _alerts(self, daily_df: DataFrame) -> DataFrame:
        alert_type_expr = f"explode({self._rules.alert_types}) AS alert_type"
        return daily_df.selectExpr(*VEHICLE_DAY_SCHEMA.names, alert_type_expr)


def stream_alert_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the alerts triggered by new readings; return all notifications so far."""
    notifier = AlertNotifier(spark, output or new_work_folder(spark, "notifications"))
    vehicles = get_current_attributes(
        read_table(spark, data_dir, "vehicles"), "depot", "make", "model"
    )
    notifier.task(stream_table(spark, data_dir, "telemetry"), vehicles).run()
    return notifier.notifications.read()
