"""Full refresh of the wide telemetry table from all landed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from axlehouse.schemas import SNAPSHOT_READING_SCHEMA
from axlehouse.sources.datasets import read_table
from axlehouse.sources.tables import AppendTable
from axlehouse.sources.telemetry import parse_documents
from axlehouse.storage import new_work_folder


def replace_snapshot(table: AppendTable, documents: DataFrame) -> None:
    """Reparse all ``documents`` and replace the table's rows only if the row counts reconcile."""
    with table.rebuild() as staging_table:
        staging_table.write(parse_documents(documents, table.schema))
        staging_table.expect_rows(documents.count())


def with_fault_code_arrays(snapshot: DataFrame) -> DataFrame:
    """Parse ``dtc_codes`` into an array for the fault reports. Non-array values become null."""
    return snapshot.withColumn("dtc_codes", from_json("dtc_codes", "array<string>"))


def telemetry_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the table of all sensor values, including position and fault codes."""
    output = output or new_work_folder(spark, "snapshot")
    table = AppendTable(spark, f"{output}/telemetry", SNAPSHOT_READING_SCHEMA)
    replace_snapshot(table, read_table(spark, data_dir, "telemetry_raw"))
    return table.read()
