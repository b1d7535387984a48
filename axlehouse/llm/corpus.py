"""Helpers for reading corpus tables and joining operator results back to their source rows.

``doc_id`` may be null or duplicated, so rows are identified by a composite key: the id and a hash
of the text. Duplicate rows share a key and therefore get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from axlehouse.operators.joins import sparse_join
from axlehouse.sources.datasets import table_path

KEY = ["sort_id", "text_hash"]

# Sentinel for null ids, so that they sort last.
MAX_SORT_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_text(col_name: str = "text") -> Column:
    """Return the text column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def key_columns() -> list[Column]:
    """Derive the ``KEY`` columns from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_SORT_ID)).alias("sort_id"),
        xxhash64(clean_text()).alias("text_hash"),
    ]


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text``, the key and ``extra_cols``, to avoid name collisions."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, clean_text().alias("text"), *key_columns(), *extra_cols)


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` (one row per key) to ``docs``, which is nested in a ``document`` struct."""
    keyed_docs = docs.select(struct("*").alias("document"), *key_columns())
    return sparse_join(keyed_docs, results, KEY, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the keys in ``rejected``, leaving the other rows unchanged."""
    return join_results(docs, rejected.select(KEY).distinct(), "left_anti").select(
        "document.*"
    )
