"""Helpers for running NumPy and Arrow code inside Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlehouse.storage import Folders, new_work_folder

# Bytes of text a task processes at a time. Its word and hash arrays use about 20x this much memory.
CHUNK_BYTES = 2 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Arrays are shuffled in slices of this many elements, so no single task sums a whole array.
SLICE_LENGTH = 16_384
SLICE_SCHEMA = "slice int, numbers binary"
_PARTIALS_PER_SUM = 1024

_LIBRARY_ARCHIVE = "axlehouse-library.zip"
_ship_library_lock = Lock()

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of about ``CHUNK_BYTES`` of text.

    ``func`` must yield columns matching ``schema``. Rows are never split, so a long text can
    produce a larger chunk.
    """
    return map_partitions(
        rows,
        lambda chunks: (columns for chunk in chunks for columns in func(chunk)),
        schema,
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` takes an iterator and can keep state across chunks."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(chunk for batch in batches for chunk in split_batch(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[int, pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each value of ``key`` and its rows. The caller must bound group sizes."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def run(key_values, group):
        result = pa.table(list(func(key_values[0].as_py(), group)), schema=arrow_schema)
        _release_memory()
        return result

    return rows.groupBy(key).applyInArrow(run, schema)


def with_computed_columns(
    rows: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``text``.

    ``func`` must return one row per input row. The other columns never leave the JVM, so they may
    have any type.
    """
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(pa.record_batch({"text": batch})):
                yield pa.record_batch(
                    list(func(chunk["text"])), schema=arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark as nondeterministic, or the optimiser may inline the UDF wherever its result is used.
    computed = arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()("text")
    return (
        rows.withColumn("computed", computed).select("*", "computed.*").drop("computed")
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into evenly sized chunks, each with about ``CHUNK_BYTES`` of string data."""
    row_bytes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_bytes = row_bytes.sum() // max(round(row_bytes.sum() / CHUNK_BYTES), 1) + 1
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_bytes) // chunk_bytes, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)


def to_slices(partial_sum: np.ndarray) -> Columns:
    """Serialize a task's partial sum as ``SLICE_SCHEMA`` columns, omitting all-zero slices."""
    flat = partial_sum.ravel()
    slices = np.split(flat, range(SLICE_LENGTH, len(flat), SLICE_LENGTH))
    nonzero_ids = [slice_id for slice_id, values in enumerate(slices) if values.any()]
    return nonzero_ids, [slices[slice_id].tobytes() for slice_id in nonzero_ids]


def sum_slices(
    partial_sums: DataFrame, shape: tuple[int, ...], dtype: type
) -> np.ndarray:
    """Sum all tasks' :func:`to_slices` output into a ``shape`` array, collecting only the total."""

    def sum_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for chunk in chunks:
            for slice_id, data in zip(chunk["slice"].to_pylist(), chunk["numbers"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    data.as_buffer(), dtype
                )
        yield list(totals), [total.tobytes() for total in totals.values()]

    totals = partial_sums.withColumn(
        "team", expr(f"spark_partition_id() DIV {_PARTIALS_PER_SUM}")
    )
    for keys in (["slice", "team"], ["slice"]):
        totals = map_partitions(totals.repartition(*keys), sum_partition, SLICE_SCHEMA)
    flat = np.zeros(int(np.prod(shape)), dtype)
    for slice_id, data in totals.collect():
        flat[slice_id * SLICE_LENGTH :][:SLICE_LENGTH] = np.frombuffer(data, dtype)
    return flat.reshape(shape)


def _release_memory() -> None:
    """Release unused memory, since in reused workers both pools would stay at their peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    # Cap the batch size: each batch is copied several times off-heap, and Spark defaults to 64 MB.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    with _ship_library_lock:
        _ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, so that it need not be installed on them."""
    context = spark.sparkContext
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in context.listFiles):
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folders = Folders(spark, new_work_folder(spark, "library"))
    folders.write_bytes(f"{folders.root}/{_LIBRARY_ARCHIVE}", buffer.getvalue())
    context.addPyFile(f"{folders.root}/{_LIBRARY_ARCHIVE}")
