"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from axlehouse.functions.sql_text import quoted
from axlehouse.schemas import TABLE_SCHEMAS

FILE_STREAM_OPTIONS = {
    # Load late-arriving files. By default Spark ignores files a week older than the newest one.
    "maxFileAge": "36500d",
    # Split a large backlog into several micro-batches to limit reprocessing after a failure.
    "maxBytesPerTrigger": str(1024**4),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_relation(data_dir: str, name: str) -> str:
    """Return the table's path-based SQL identifier. Its files are re-listed on every query."""
    return f"parquet.{quoted(table_path(data_dir, name))}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a stream of its existing files, then any newly added ones."""
    # A file stream cannot be opened on a single file, but a glob matches a file or a directory.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )
