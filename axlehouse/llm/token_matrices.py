"""Pack token ids into matrices using best-fit-decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it is longer than a row. Each task packs its own partition into shards of bounded size, so no
shuffle is needed.

The output folder contains the Parquet table ``pieces`` and one folder per shard under ``shards``:

- ``ids.npy``: the token matrix, one sequence per row, padded with the end token id;
- ``cu_seqlens.npy``: each row's cumulative piece lengths, starting at 0, concatenated in row order;
- ``cu_offsets.npy``: each row's start offset in ``cu_seqlens``, followed by the final end offset;
- ``resets.npy``: a packed bitmask, one bit per token, set where position ids reset to 0.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from axlehouse.llm.corpus import select_keyed_text
from axlehouse.llm.files import unique_attempt_name, create_file, open_file
from axlehouse.llm.tasks import Columns, map_groups, map_partitions
from axlehouse.llm.token_ids import DocumentTokenizer
from axlehouse.llm.words import Ragged, lengths_to_offsets, concat_ranges, concat_ragged
from axlehouse.storage import Folders

ROW_TOKENS = 2048
SHARD_TOKENS = 4 * 1024**2

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " shard string, row long"
)


def write_token_matrices(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    row_tokens: int = ROW_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack all documents into a new ``folder``, and return its ``pieces`` table.

    Each piece records its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` within that sequence, and the
    ``shard`` and ``row`` where the sequence is stored.

    Null or empty text is encoded as just the end token. Long documents are split into full rows
    plus a remainder, without truncation. Rows with null or duplicate ids are packed too, and pieces
    of equal length are placed in input order. Empty input produces an empty table and no shards.
    Extra columns are ignored.
    """
    spark = docs.sparkSession
    root = Folders(spark, folder).root

    def pack_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _tokenize_into_shards(chunks, tokenizer, shard_tokens):
            piece_counts = -(-tokens.lengths // row_tokens)
            doc_idx = np.repeat(np.arange(len(tokens)), piece_counts)
            start = concat_ranges(0, piece_counts) * row_tokens
            piece_offsets = np.append(
                tokens.offsets[doc_idx] + start, tokens.offsets[-1]
            )
            pieces = Ragged(tokens.values, piece_offsets)
            row, offset = best_fit_decreasing(pieces.lengths.tolist(), row_tokens)
            shard = PackedShard.of(pieces, row, offset, row_tokens, tokenizer.end_id)
            shard_name = unique_attempt_name()
            shard.save(f"{root}/shards/{shard_name}")
            location = base_sequence_id + row, offset, [shard_name] * len(row), row
            yield doc_ids.take(doc_idx), start, pieces.lengths, tokens.lengths[
                doc_idx
            ], *location
            base_sequence_id += len(shard.ids)

    map_partitions(
        select_keyed_text(docs).select("doc_id", "text"), pack_partition, _PIECE_SCHEMA
    ).write.parquet(f"{root}/pieces")
    return spark.read.schema(_PIECE_SCHEMA).parquet(f"{root}/pieces")


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pieces in ``folder``, adding their token ``ids`` as little-endian uint32 bytes."""
    root = Folders(spark, folder).root
    pieces = spark.read.schema(_PIECE_SCHEMA).parquet(f"{root}/pieces")

    def read_shard(shard: str, shard_pieces: pa.Table) -> Columns:
        ids = PackedShard.load(f"{root}/shards/{shard}").ids
        spans = zip(
            *(shard_pieces[name].to_pylist() for name in ("row", "offset", "length"))
        )
        token_bytes = [
            ids[row, offset : offset + length].astype("<u4").tobytes()
            for row, offset, length in spans
        ]
        return *shard_pieces.columns, token_bytes

    # The table is tiny relative to the matrices, so partitioning by its size gives too few tasks.
    num_shards = pieces.select("shard").distinct().count()
    num_partitions = max(num_shards // 8, spark.sparkContext.defaultParallelism)
    return map_groups(
        pieces.repartition(num_partitions, "shard"),
        "shard",
        read_shard,
        f"{_PIECE_SCHEMA}, ids binary",
    )


@dataclass(frozen=True)
class PackedShard:
    """The arrays of one shard, in the format consumed by a training loop."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    cu_offsets: np.ndarray
    resets: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: Ragged,
        row: np.ndarray,
        offset: np.ndarray,
        width: int,
        pad_id: int,
    ) -> "PackedShard":
        """Build a shard with each piece at its ``row`` and ``offset``.

        Padding is treated as a separate segment, so position ids reset where it starts.
        """
        ends = offset + pieces.lengths
        ids = np.full((row.max() + 1, width), pad_id, pieces.values.dtype)
        for piece_idx, (row_idx, start, end) in enumerate(
            zip(row.data, offset.data, ends.data)
        ):
            ids[row_idx, start:end] = pieces[piece_idx]
        resets = np.zeros((len(ids), width + 1), bool)
        resets[:, 0] = resets[row, ends] = True
        row_starts = lengths_to_offsets(np.bincount(row))
        cu_seqlens = np.insert(
            ends[np.lexsort([offset, row])], row_starts[:-1], 0
        ).astype("<i4")
        cu_offsets = row_starts + np.arange(len(row_starts))
        return cls(ids, cu_seqlens, cu_offsets, np.packbits(resets[:, :width], axis=1))

    @classmethod
    def load(cls, folder: str) -> "PackedShard":
        """Load a shard written by :meth:`save`."""
        arrays = []
        for field in fields(cls):
            with open_file(f"{folder}/{field.name}.npy") as file:
                arrays.append(np.load(file))
        return cls(*arrays)

    def save(self, folder: str) -> None:
        """Write each array to a ``.npy`` file that can be memory-mapped."""
        for field in fields(self):
            with create_file(f"{folder}/{field.name}.npy") as file:
                np.save(file, getattr(self, field.name))

    def boundaries(self, row: int) -> np.ndarray:
        """Return a row's cumulative piece lengths, as used by variable-length attention."""
        return Ragged(self.cu_seqlens, self.cu_offsets)[row]

    def position_ids(self, row: int) -> np.ndarray:
        """Return the position of each token in ``row`` relative to the start of its piece."""
        positions = np.arange(self.ids.shape[1])
        is_start = np.unpackbits(self.resets[row], count=len(positions))
        return positions - np.maximum.accumulate(positions * is_start)


def best_fit_decreasing(
    lengths: Sequence[int], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces, longest first, to the tightest-fitting row and return the rows and offsets."""
    rows, offsets = np.empty((2, len(lengths)), np.int64)
    capacity_tree = _CapacityTree(width)
    rows_by_capacity: dict[int, list[int]] = defaultdict(list)
    num_rows = 0
    for piece_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        capacity = capacity_tree.least_from(lengths[piece_idx])
        if capacity is None:
            row = num_rows
            capacity = width
            num_rows = num_rows + 1
        else:
            row = rows_by_capacity[capacity].pop()
            capacity_tree.mark(capacity, bool(rows_by_capacity[capacity]))
        rows[piece_idx], offsets[piece_idx] = row, width - capacity
        rows_by_capacity[capacity - lengths[piece_idx]].append(row)
        capacity_tree.mark(capacity - lengths[piece_idx], True)
    return rows, offsets


class _CapacityTree:
    """A segment tree over remaining row capacities. Each node stores the maximum in its subtree.

    Its size depends on the row width, not on the number of rows.
    """

    def __init__(self, width: int):
        self._leaves = 1 << (width - 1).bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, capacity: int, available: bool) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if available else 0
        while node and self._most[node] != max_capacity:
            self._most[node] = max_capacity
            max_capacity = max(max_capacity, self._most[node ^ 1])
            node //= 2

    def least_from(self, min_capacity: int) -> int | None:
        if self._most[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < min_capacity)
        return node - self._leaves


def _tokenize_into_shards(
    chunks: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Tokenize and buffer chunks, flushing on reaching ``shard_tokens`` tokens or end of input."""
    doc_ids, tokens = [], []
    for chunk in chunks:
        ids = tokenizer.encode(chunk["text"])
        doc_ids += chunk["doc_id"].to_pylist()
        tokens.append(Ragged(ids.values.astype(tokenizer.dtype), ids.offsets))
        if sum(len(part.values) for part in tokens) >= shard_tokens:
            yield pa.array(doc_ids, pa.int64()), concat_ragged(tokens)
            doc_ids, tokens = [], []
    if tokens:
        yield pa.array(doc_ids, pa.int64()), concat_ragged(tokens)
