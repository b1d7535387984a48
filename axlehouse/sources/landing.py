"""Landing tables and ingestion of staged files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from axlehouse import schemas
from axlehouse.functions.clock import timestamp_ntz_or_now
from axlehouse.operators.joins import lookup_join
from axlehouse.sources.formats import (
    NOT_A_RECORD,
    CsvDialect,
    join_quoted_lines,
    parse_csv_lines,
    parse_json_lines,
)
from axlehouse.sources.stages import Stage
from axlehouse.sources.tables import LABEL_COLUMN, QUARANTINE_FOLDER, AppendTable
from axlehouse.storage import checkpoint_dataframe

PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}

_FILE_HISTORY_FOLDER = "_history/files"
_LINEAGE_COLUMNS = ["source_file", "line_no"]


@dataclass(frozen=True)
class Feed:
    """Source file pattern and parsing options for a target table. Supports any flat schema.

    With ``multiline``, quoted CSV fields may contain line breaks, at the cost of extra passes over
    the files.
    """

    target: str
    file_format: str
    pattern: str
    schema: StructType
    multiline: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in PARSERS:
            raise ValueError(f"unknown file format {self.file_format!r}")
        if self.multiline and self.file_format != "csv":
            raise ValueError(
                "only CSV records can span lines; see FolderStage for whole files"
            )
        reserved = {*schemas.LOAD_METADATA_SCHEMA.names, "file_path", LABEL_COLUMN}
        if conflicts := [
            name for name in self.schema.names if name.lower() in reserved
        ]:
            raise ValueError(f"the load itself fills the columns {conflicts}")

    def parse(self, lines_df: DataFrame, load_ts: datetime | None = None) -> DataFrame:
        """Parse staged lines and add load metadata, with one ``load_id`` per arrival date."""
        records_df = (
            join_quoted_lines(lines_df, len(self.schema))
            if self.multiline
            else lines_df
        )
        return self.stamped(PARSERS[self.file_format](records_df, self.schema), load_ts)

    def stamped(
        self, parsed_df: DataFrame, load_ts: datetime | None = None
    ) -> DataFrame:
        """Add the load metadata columns to parsed records."""
        return (
            parsed_df.withColumnRenamed("file_path", "source_file")
            .withColumn("load_ts", timestamp_ntz_or_now(load_ts))
            .withColumn(
                "load_id", concat(lit(f"{self.target}-"), to_date("arrived_at"))
            )
        )


# The fleet's three feeds, with the file name patterns that the source systems use.
VEHICLE_FEED = Feed(
    "vehicles", "csv", ".*vehicles_master.*[.]csv", schemas.VEHICLE_SCHEMA
)
MAINTENANCE_FEED = Feed(
    "maintenance", "csv", ".*maintenance_log.*[.]csv", schemas.WORK_ORDER_SCHEMA
)
TELEMETRY_FEED = Feed(
    "telemetry_raw", "json", ".*telemetry_batch.*[.]json", schemas.DOCUMENT_SCHEMA
)
FEEDS = (VEHICLE_FEED, MAINTENANCE_FEED, TELEMETRY_FEED)


class LandingTable(AppendTable):
    """Append-only table of a feed's accepted records, stored with its rejects and load history."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(
            spark, path, schemas.schema_of(feed.schema, schemas.LOAD_METADATA_SCHEMA)
        )
        self.feed = feed

    def load(self, stage: Stage, load_ts: datetime | None = None) -> None:
        """Bulk-load the feed's files not yet in the load history, quarantining invalid records."""
        history_df = self.history() if self.labels() else None
        lines_df = stage.read(
            self.feed.pattern, history_df, check_quotes=self.feed.multiline
        )
        self.write(
            self.feed.parse(lines_df, load_ts), f"bulk-{self.count_written('bulk')}"
        )

    def recover(self, dialect: CsvDialect, load_ts: datetime | None = None) -> None:
        """Reparse quarantined CSV records with ``dialect`` and append those that are now valid.

        The same write excludes the records from :meth:`rejects`, so each is loaded only once.
        """
        if self.feed.file_format != "csv":
            raise ValueError("only CSV lines can be read in another dialect")
        # The parser strips one carriage return. Add one back, as these records were parsed before.
        lines_df = self._rejects().selectExpr(
            "source_file AS file_path",
            "line_no",
            "record || chr(13) AS line_text",
            "arrived_at",
        )
        parsed_df = checkpoint_dataframe(
            parse_csv_lines(lines_df, self.feed.schema, dialect)
        )
        valid_df = parsed_df.filter(isnull(schemas.REJECT_COLUMN)).drop(
            schemas.REJECT_COLUMN
        )
        if not valid_df.isEmpty():
            label = f"recovery-{self.count_written('recovery')}"
            self.write(self.feed.stamped(valid_df, load_ts), label)

    def recovery_report(self) -> DataFrame:
        """Return each originally rejected line with a ``recovered`` flag and any recovered values."""
        rejected_df = self._rejects().selectExpr(
            *_LINEAGE_COLUMNS, "false AS recovered"
        )
        recovered_df = self._recovered().select(
            *_LINEAGE_COLUMNS, *self.feed.schema.names
        )
        return rejected_df.unionByName(
            recovered_df.withColumn("recovered", lit(True)), allowMissingColumns=True
        )

    def history(self) -> DataFrame:
        """Return the :func:`build_file_report` row recorded for each file at load time."""
        return self._scan(
            self._in_batches(_FILE_HISTORY_FOLDER), schemas.LOADED_FILE_SCHEMA
        )

    def bulk_history(self) -> DataFrame | None:
        """Return the history of files ingested by :meth:`load`, or None if it has never run."""
        folders = self._in_batches(_FILE_HISTORY_FOLDER, self._series("bulk"))
        return self._scan(folders, schemas.LOADED_FILE_SCHEMA) if folders else None

    def last_rejects(self, role: str | None) -> DataFrame:
        """Return the :meth:`rejects` from the latest load."""
        latest_load_id = self.history().agg(F.max("load_id")).scalar()
        return self.rejects(role).filter(col("load_id") == latest_load_id)

    def _series(self, prefix: str) -> list[str]:
        return [f"{prefix}-{index}" for index in range(self.count_written(prefix))]

    def _recovered(self) -> DataFrame:
        return self.read_batches(*self._series("recovery"))

    def _row_counts(self, recount: bool) -> DataFrame:
        # Writes of already typed rows, such as recovered records, have no load history.
        if recount or len(self._in_batches(_FILE_HISTORY_FOLDER)) < len(self.labels()):
            return super()._row_counts(recount)
        return self.history().selectExpr("rows_loaded AS rows")

    def _rejects(self) -> DataFrame:
        rejected_df = self._quarantined().filter(col("reason") != NOT_A_RECORD)
        if not self.count_written("recovery"):
            return rejected_df
        unrecovered_df = lookup_join(
            rejected_df,
            self._recovered().select(_LINEAGE_COLUMNS),
            _LINEAGE_COLUMNS,
            "left_anti",
        )
        return unrecovered_df.select(rejected_df.columns)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        super()._write_files(df, folder)
        if schemas.REJECT_COLUMN not in df.columns:
            return
        # Count from three narrow columns of the output to avoid parsing the input again.
        written_df = self._scan(
            self._folders.glob(f"{folder}/{{*.parquet,{QUARANTINE_FOLDER}}}"),
            schemas.schema_of(
                schemas.LOAD_METADATA_SCHEMA,
                **{schemas.REJECT_COLUMN: schemas.REJECT_SCHEMA},
            ),
        )
        build_file_report(written_df).write.parquet(f"{folder}/{_FILE_HISTORY_FOLDER}")


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Return each file's load status and its parsed, loaded and rejected record counts."""
    reason = col(f"{schemas.REJECT_COLUMN}.reason")
    status = (
        when(col("rows_rejected") == 0, "LOADED")
        .when(col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return (
        parsed_df.groupBy(col("source_file").alias("file_path"))
        .agg(
            F.max("load_id").alias("load_id"),
            count_if(reason.isNull()).alias("rows_loaded"),
            count_if(reason != NOT_A_RECORD).alias("rows_rejected"),
        )
        .withColumns(
            {"status": status, "rows_parsed": expr("rows_loaded + rows_rejected")}
        )
        .select(*schemas.LOADED_FILE_SCHEMA.names)
    )
