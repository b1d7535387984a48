"""Parquet tables with atomic, idempotent writes, so jobs can be safely interrupted or retried.

Spark's ``overwrite`` deletes the old rows before the new ones exist, and its ``append`` duplicates
rows on retry. Here each write goes to a hidden folder and is committed by a single rename, so
readers never see a partial write. Writing the same label again is a no-op::

    <table>/generation-000000/write_label=<label>/*.parquet
                                                 /_quarantine/...
                             /_checkpoints/<task>/

Spark reads this layout as a partitioned table. Labels are looked up by path, so writes never list
earlier batches. Rebuilding a table starts a new generation and leaves the old one in place.
Concurrent writers are not supported.
"""

import copy
import re
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StringType, StructType

from axlehouse.functions.masking import is_admin
from axlehouse.functions.sql_text import literal, quoted
from axlehouse.schemas import (
    LOAD_METADATA_SCHEMA,
    REJECT_SCHEMA,
    REJECT_COLUMN,
    schema_of,
)
from axlehouse.sources.datasets import FILE_STREAM_OPTIONS
from axlehouse.storage import Folders

LABEL_COLUMN = "write_label"
QUARANTINE_FOLDER = "_quarantine/_rejected=true"


class RowCountError(RuntimeError):
    """Raised when a row count check finds missing or duplicated rows."""


class RowCounts(NamedTuple):
    """Input and net added row counts for a set of writes; None where unknown."""

    input_rows: int | None = None
    added_rows: int | None = None


class StoredTable(ABC):
    """Base class for tables, providing generations, labelled writes and checkpoints."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._folders = Folders(spark, path)
        self._draft: str | None = None
        if not self._generations():
            self._folders.make(self._generation(0))

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Write ``df``, matching columns by name, unless ``label`` is already committed."""
        label = label or uuid.uuid4().hex
        if not self.has_written(label):
            self._publish(df, label)

    def has_written(self, label: str) -> bool:
        """Return whether a write has been committed under ``label``."""
        return self._folders.exists(self._batch(label))

    def count_written(self, prefix: str) -> int:
        """Count the committed labels in the sequence ``<prefix>-0``, ``<prefix>-1`` and so on."""

        def is_unused(index: int) -> bool:
            return not self.has_written(f"{prefix}-{index}")

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_unused)

    def labels(self) -> list[str]:
        """Return all committed labels. This requires listing every batch folder."""
        batch_paths = self._folders.glob(f"{self.home}/{LABEL_COLUMN}=*")
        return [batch_path.rsplit("=", 1)[1] for batch_path in batch_paths]

    def tally(self, labels: Sequence[str]) -> RowCounts:
        """Return row counts for the writes under ``labels``, where available from their files."""
        return RowCounts()

    def superseded(self) -> list[str]:
        """Return folders that no longer hold current rows, for use by retention policies."""
        return self._generations()[:-1]

    @property
    def home(self) -> str:
        """The folder of the current generation."""
        return self._draft or self._generations()[-1]

    def checkpoint(self, task: str) -> str:
        """Return the checkpoint path for ``task``, stored with the data so both reset together."""
        return f"{self.home}/_checkpoints/{task}"

    @contextmanager
    def rebuild(self) -> Iterator[Self]:
        """Yield an empty staging table that replaces this table if the block succeeds."""
        with self._folders.publish(self._next_generation()) as temp_dir:
            staging_table = copy.copy(self)
            staging_table._draft = temp_dir
            yield staging_table
        self._after_replacing()

    def reset(self) -> None:
        """Start a new generation with no rows or checkpoints."""
        self._folders.make(self._next_generation())
        self._after_replacing()

    @abstractmethod
    def _publish(self, df: DataFrame, label: str) -> None:
        """Write ``df``. The rename that creates the label's folder must be the commit point."""

    def _after_replacing(self) -> None:
        """Hook called after the location of the current data changes."""

    def _conformed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(*_build_cast_exprs(self.schema), *extra_exprs)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.sql(
                f"SELECT {', '.join(_build_cast_exprs(schema, 'NULL'))} WHERE false"
            )
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _batch(self, label: str) -> str:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(f"{label!r} cannot be part of a folder name")
        return f"{self.home}/{LABEL_COLUMN}={label}"

    def _in_batches(
        self, subfolder: str, labels: Sequence[str] | None = None
    ) -> list[str]:
        """Return the existing ``subfolder`` paths for ``labels``, or for all batches by default."""
        if labels is None:
            return self._folders.glob(f"{self.home}/{LABEL_COLUMN}=*/{subfolder}")
        paths = (f"{self._batch(label)}/{subfolder}" for label in labels)
        return list(filter(self._folders.exists, paths))

    def _generations(self) -> list[str]:
        return self._folders.glob(f"{self._folders.root}/generation-*")

    def _generation(self, number: int) -> str:
        return f"{self._folders.root}/generation-{number:06d}"

    def _next_generation(self) -> str:
        return self._generation(int(self.home.rsplit("-", 1)[1]) + 1)


class CatalogTable(StoredTable):
    """A table that supports catalog registration and row count reconciliation."""

    _catalog_name: str | None = None

    def rejects(self, role: str | None) -> DataFrame:
        """Return quarantined records with reasons. Admin only, as raw text cannot be masked."""
        if not is_admin(role):
            raise PermissionError(f"the role {role!r} may not read rejected records")
        return self._rejects()

    def expect_rows(self, expected: int, recount: bool = True) -> None:
        """Raise :class:`RowCountError` unless stored and quarantined rows total ``expected``.

        With ``recount=False``, counts recorded at load time are used instead of rescanning the
        data. This suits a check right after the load, but will not detect files lost since then.
        """
        counts_df = self._row_counts(recount).union(
            self._rejects().selectExpr("1 AS rows")
        )
        actual = counts_df.agg(F.sum("rows")).first()[0] or 0
        if actual != expected:
            raise RowCountError(
                f"{self._folders.root} accounts for {actual} rows of {expected}"
            )

    def register(self, name: str) -> None:
        """Register the external catalog table ``name``, kept in sync with this instance's writes."""
        self._catalog_name = name
        self._after_replacing()

    @abstractmethod
    def _define(self, name: str) -> None:
        """Create the catalog table, or point it at the current data."""

    def _after_replacing(self) -> None:
        if self._catalog_name and not self._draft:
            self._define(self._catalog_name)

    def _define_partitioned(
        self, name: str, schema: StructType, partition_cols: str, folder: str
    ) -> None:
        catalog = self.spark.catalog
        existing_table = catalog.getTable(name) if catalog.tableExists(name) else None
        if existing_table and existing_table.description != folder:
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(f"{name} exists, and is not an external table")
            # Relocating would leave stale partitions. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({partition_cols}) LOCATION {literal(folder)} COMMENT {literal(folder)}
        """)

    def _add_partitions(self, partition_specs: Sequence[str]) -> None:
        if self._catalog_name and not self._draft and partition_specs:
            partitions = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
            self.spark.sql(
                f"ALTER TABLE {self._catalog_name} ADD IF NOT EXISTS {partitions}"
            )

    def _row_counts(self, recount: bool) -> DataFrame:
        """Return a DataFrame whose ``rows`` column sums to the stored row count."""
        return self.read().selectExpr("1 AS rows")

    def _rejects(self) -> DataFrame:
        return self._quarantined()

    def _quarantined(self, labels: Sequence[str] | None = None) -> DataFrame:
        metadata_schema = StructType(
            [field for field in self.schema if field.name in LOAD_METADATA_SCHEMA.names]
        )
        schema = schema_of(metadata_schema, **{REJECT_COLUMN: REJECT_SCHEMA})
        quarantined_df = self._scan(self._in_batches(QUARANTINE_FOLDER, labels), schema)
        return quarantined_df.select(*metadata_schema.names, f"{REJECT_COLUMN}.*")


class AppendTable(CatalogTable):
    """An append-only table. Rows with a non-null reject struct are quarantined."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._stored = schema_of(schema, **{LABEL_COLUMN: StringType()})

    def read(self) -> DataFrame:
        return self._conformed(self.spark.read.schema(self._stored).parquet(self.home))

    def read_batches(self, *labels: str) -> DataFrame:
        """Return the rows written under ``labels``."""
        if not (folders := self._in_batches("", labels)):
            return self._scan([], self.schema)
        reader = self.spark.read.schema(self._stored).option("basePath", self.home)
        return self._conformed(reader.parquet(*folders))

    def stream(self) -> DataFrame:
        """Stream the table's appends, starting from the first batch."""
        reader = self.spark.readStream.schema(self._stored).options(
            **FILE_STREAM_OPTIONS
        )
        return self._conformed(reader.parquet(self.home))

    def tally(self, labels: Sequence[str]) -> RowCounts:
        # No data columns are selected, so only the Parquet footers are read.
        added_df = self.read_batches(*labels).selectExpr("true AS is_added")
        rejected_df = self._quarantined(labels).selectExpr("false")
        return RowCounts(
            *added_df.union(rejected_df).agg(count("*"), count_if("is_added")).first()
        )

    def _publish(self, df: DataFrame, label: str) -> None:
        with self._folders.publish(self._batch(label)) as temp_dir:
            self._write_files(df, temp_dir)
        self._add_partitions([f"{LABEL_COLUMN} = {literal(label)}"])

    def _write_files(self, df: DataFrame, folder: str) -> None:
        if REJECT_COLUMN not in df.columns:
            self._conformed(df).write.mode("append").parquet(folder)
            return
        # Write accepted and rejected rows in one pass, then move the accepted partition to the
        # batch root and everything else under _quarantine.
        flagged_df = self._conformed(
            df, REJECT_COLUMN, f"{REJECT_COLUMN} IS NOT NULL AS _rejected"
        )
        flagged_df.write.mode("append").partitionBy("_rejected").parquet(folder)
        self._folders.make(f"{folder}/_rejected=false")
        self._folders.rename(folder, f"{folder}-rest")
        self._folders.rename(f"{folder}-rest/_rejected=false", folder)
        self._folders.rename(f"{folder}-rest", f"{folder}/_quarantine")

    def _define(self, name: str) -> None:
        self._define_partitioned(name, self._stored, LABEL_COLUMN, self.home)
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _build_cast_exprs(schema: StructType, value: str | None = None) -> list[str]:
    """Build SQL expressions that cast each column, or ``value`` if given, to the schema's types."""
    columns = [(quoted(field.name), field.dataType.simpleString()) for field in schema]
    return [
        f"CAST({value or name} AS {data_type}) AS {name}" for name, data_type in columns
    ]
