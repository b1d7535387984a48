"""Continuous warehouse loading: three ingestion pipes and three tasks, managed together."""

import time
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from axlehouse.session import run_concurrently
from axlehouse.sources.stages import Stage, table_stages
from axlehouse.storage import new_work_folder
from axlehouse.streaming.pipes import pipe
from axlehouse.streaming.tasks import DEFAULT_INTERVAL, Task
from axlehouse.warehouse.layout import Warehouse


class LiveWarehouse:
    """Streams new files through the landing and processed tables into the published views."""

    def __init__(self, warehouse: Warehouse, stages: Mapping[str, Stage]):
        self.warehouse = warehouse
        self.queries: dict[str, StreamingQuery] = {}
        self._stages = stages

    def resume(self, trigger_interval: str = DEFAULT_INTERVAL) -> None:
        """Start each inactive pipe and task from its last checkpoint."""
        for task in self._pipes() + self.warehouse.tasks():
            if not self.status().get(task.name):
                self.queries[task.name] = task.start(trigger_interval)

    def suspend(self, patience: timedelta = timedelta(minutes=1)) -> None:
        """Stop all queries, waiting up to ``patience`` for running micro-batches to finish.

        An interrupted batch leaves the tables unchanged and is reprocessed on resume.
        """
        deadline = time.monotonic() + patience.total_seconds()
        for query in self.queries.values():
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.1)
            query.stop()

    def status(self) -> dict[str, bool]:
        """Return whether each started pipe and task is still active, keyed by name."""
        return {name: query.isActive for name, query in self.queries.items()}

    def catch_up(self) -> None:
        """Load all pending files through to the processed tables. Call only while suspended."""
        self.load_new_files()
        self.process_new_rows()

    def load_new_files(self) -> None:
        """Run the three pipes once: load the landing tables and quarantine invalid lines."""
        run_concurrently(self.warehouse.spark, Task.run, self._pipes())

    def process_new_rows(self) -> None:
        """Run the three tasks once: append readings and work orders, and upsert vehicles."""
        run_concurrently(self.warehouse.spark, Task.run, self.warehouse.tasks())

    def _pipes(self) -> list[Task]:
        return [
            pipe(self._stages[landing.feed.file_format], landing, self.warehouse.log)
            for landing in self.warehouse.landing.values()
        ]


def stream_files_to_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = "fleet_live",
) -> DataFrame:
    """Load new files on top of the existing tables in ``data_dir`` and return the active alerts."""
    output = output or new_work_folder(spark, "warehouse")
    warehouse = Warehouse(spark, output, namespace, history=data_dir)
    warehouse.publish()
    LiveWarehouse(warehouse, table_stages(spark, data_dir)).catch_up()
    return warehouse.view("vw_active_alerts")
