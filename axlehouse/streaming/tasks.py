"""Tasks: checkpointed streaming jobs that incrementally write to a stored table."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StringType

from axlehouse.functions.clock import timestamp_ntz_or_now
from axlehouse.schemas import TASK_RUN_SCHEMA, schema_of
from axlehouse.sources.tables import AppendTable, StoredTable, RowCounts
from axlehouse.storage import Folders

DEFAULT_INTERVAL = "5 minutes"

# ``batches`` is the number of batches logged so far for the task's ``checkpoint``.
_RUN_LOG_SCHEMA = schema_of(
    TASK_RUN_SCHEMA, added_rows=LongType(), checkpoint=StringType(), batches=LongType()
)


class RunLog:
    """Records one row per task run, so an idle task can be distinguished from a stopped one.

    ``batch_id`` numbers a task's runs from 1, and a retry is a new run. Row counts come from the
    files a run wrote. Rows that were written but never logged, e.g. after a crash, are attributed
    to the next successful run, so every row is counted exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._locks: dict[str, Lock] = defaultdict(Lock)
        Folders(spark, path).make(path)

    def read(self) -> DataFrame:
        """Return the runs of all tasks. Row counts are 0 for idle runs and null for failed runs."""
        runs = self._spark.read.schema(_RUN_LOG_SCHEMA).parquet(
            self._path, recursiveFileLookup=True
        )
        return runs.select(*TASK_RUN_SCHEMA.names, "added_rows")

    @contextmanager
    def running(
        self, task: "Task", scheduled_at: datetime | None = None
    ) -> Iterator[None]:
        """Log the block as one run of ``task``, whether it succeeds or fails."""
        scheduled_at = scheduled_at or datetime.now(UTC)
        try:
            yield
        except Exception:
            self.record(task, scheduled_at, succeeded=False)
            raise
        self.record(task, scheduled_at, succeeded=True)

    def record(self, task: "Task", scheduled_at: datetime, succeeded: bool) -> None:
        """Log a run that has just ended."""
        with self._locks[task.name]:
            runs = AppendTable(
                self._spark, f"{self._path}/{task.name}", _RUN_LOG_SCHEMA
            )
            run_count = runs.count_written("run")
            last_run = (
                runs.read_batches(f"run-{run_count - 1}").first() if run_count else None
            )
            checkpoint = task.target.checkpoint(task.name)
            logged_batches = (
                last_run.batches
                if last_run and last_run.checkpoint == checkpoint
                else 0
            )

            state, batch_count, row_counts = "FAILED", logged_batches, RowCounts()
            if succeeded:
                state, batch_count = "SUCCEEDED", task.target.count_written(task.name)
                labels = [
                    task.label(batch_id)
                    for batch_id in range(logged_batches, batch_count)
                ]
                row_counts = task.target.tally(labels) if labels else RowCounts(0, 0)
            scheduled_ts = (
                scheduled_at
                if scheduled_at.tzinfo
                else timestamp_ntz_or_now(scheduled_at)
            )
            values = [
                task.name,
                run_count + 1,
                scheduled_ts,
                datetime.now(UTC),
                state,
                *row_counts,
            ]
            run_df = self._spark.range(1, numPartitions=1).select(
                *map(lit, [*values, checkpoint, batch_count])
            )
            runs.write(run_df.toDF(*_RUN_LOG_SCHEMA.names), f"run-{run_count}")


@dataclass(frozen=True)
class Task:
    """Processes each micro-batch of ``source`` through ``step`` with exactly-once semantics.

    ``step`` receives the batch and a label. It must use that label for every write, and write
    ``target`` last. After a crash, Spark replays the unfinished batch with the same label, and
    tables that have already committed it skip the write.
    """

    name: str
    source: DataFrame
    target: StoredTable
    step: Callable[[DataFrame, str], None]
    log: RunLog | None = None

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Run on a processing-time trigger until the returned query is stopped.

        Spark reports idle triggers at most every ten seconds, so faster ones are not all logged.
        """
        query = self._start(self._logged, processingTime=interval)
        if self.log:
            self.source.sparkSession.streams.addListener(
                _IdleTriggerListener(self, query.runId)
            )
        return query

    def run(self, scheduled_at: datetime | None = None) -> None:
        """Process all available new data, then stop. ``scheduled_at`` is only used for logging."""
        with self._logged(scheduled_at):
            self._start(nullcontext, availableNow=True).awaitTermination()

    def label(self, batch_id: int) -> str:
        """Return the label used as the idempotency key for a batch's writes."""
        return f"{self.name}-{batch_id}"

    def _logged(self, scheduled_at: datetime | None = None) -> AbstractContextManager:
        return self.log.running(self, scheduled_at) if self.log else nullcontext()

    def _start(
        self,
        batch_context: Callable[[], AbstractContextManager],
        **trigger_options: str | bool,
    ) -> StreamingQuery:
        checkpoint = self.target.checkpoint(self.name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_context():
                if self.target.checkpoint(self.name) != checkpoint:
                    raise RuntimeError(
                        f"the table of {self.name} was rebuilt; start the task anew"
                    )
                self.step(batch_df, self.label(batch_id))

        return (
            self.source.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


class _IdleTriggerListener(StreamingQueryListener):
    """Logs a query's idle triggers, since Spark runs no batch when there is no new data."""

    def __init__(self, task: Task, run_id: str):
        self._task = task
        self._run_id = run_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._task.log.record(
                self._task, datetime.fromisoformat(event.timestamp), True
            )

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._task.source.sparkSession.streams.removeListener(self)
