"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

A corpus has as many windows as words, too many to shuffle as individual rows. They are instead
shuffled in compressed blocks and hash-partitioned into groups of bounded size. At each stage, all
but the earliest of a set of equal windows are flagged as duplicates and rerouted by document key,
so a very common passage does not cause skew.

A window is identified by a 64-bit hash and by its group, which comes from a second hash. The group
count scales with the corpus, so the false positive probability per window stays near 1e-13.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from axlehouse.llm.corpus import KEY, select_keyed_text
from axlehouse.llm.tasks import Columns, map_chunks, map_groups
from axlehouse.llm.words import (
    join_words,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    split_words,
    word_hashes,
)
from axlehouse.operators.joins import sparse_join

WINDOW_WORDS = 20
GROUP_BYTES = 4 * 1024**2
MAX_FAN_OUT = 2048

# Odd multipliers for the two rolling hashes.
_HASH_BASE = 0x9E3779B97F4A7C15
_ROUTE_BASE = 0xD1342543DE82EF95

_POSITION_COLUMNS = [*KEY, "start"]
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("sort_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("route", "<u4"),
        ("repeat", "?"),
    ]
)
_PACKED_WINDOWS_SCHEMA = "group long, windows binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_bytes: int = GROUP_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. The
    result has ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` intervals (word
    positions, end exclusive) and the remaining ``text``, with one space between words.

    Each task compares the windows of about ``group_bytes`` of text and writes to at most
    ``max_fan_out`` groups. Neither setting changes the result.

    Null, empty and short texts have no windows, so no words are removed; long texts are processed
    in full. Duplicate rows are treated as one document and get the same result. Null ids sort last,
    and different texts with the same id are ordered by hash. Empty input yields empty output, and
    other columns are ignored.
    """
    rows = _with_short_keys(select_keyed_text(docs))
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    exchange = _Exchange.reaching(
        math.ceil(text_bytes / group_bytes), max_fan_out, window_words
    )

    blocks = map_chunks(
        rows.select("text", *KEY), exchange.send_windows, _PACKED_WINDOWS_SCHEMA
    )
    for _ in range(exchange.hops - 1):
        blocks = map_groups(blocks, "group", exchange.forward, _PACKED_WINDOWS_SCHEMA)
    schema = "sort_id long, text_hash long, start int, end int"
    intervals = _merge_intervals(map_groups(blocks, "group", exchange.repeats, schema))
    return map_chunks(
        sparse_join(rows, intervals, KEY, "left").select("doc_id", "text", "removed"),
        _remove_intervals,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>,"
        " text string",
    )


def _with_short_keys(rows: DataFrame) -> DataFrame:
    """Set ``text_hash`` to zero for unique ids, so the key stored in every window compresses well."""
    duplicate_ids = rows.groupBy("sort_id").count().filter("count > 1")
    return sparse_join(rows, duplicate_ids, ["sort_id"], "left").withColumn(
        "text_hash", expr("if(count IS NULL, 0, text_hash)")
    )


@dataclass(frozen=True)
class _Exchange:
    """Co-locates equal windows in ``hops`` shuffles, each keyed on one digit of their route.

    A group's id is the last ``hops`` digits consumed by its windows. Limiting the fan-out
    keeps the compressed blocks large, regardless of the number of groups.
    """

    fan_out: int
    hops: int
    window_words: int

    @classmethod
    def reaching(
        cls, min_groups: int, max_fan_out: int, window_words: int
    ) -> "_Exchange":
        min_groups = max(min_groups, 2)
        hops = math.ceil(math.log(min_groups, max_fan_out))
        return cls(math.ceil(min_groups ** (1 / hops)), hops, window_words)

    @property
    def groups(self) -> int:
        return self.fan_out**self.hops

    def send_windows(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = word_hashes(chunk["text"])
        window_counts = np.maximum(words.lengths - self.window_words + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        if not len(starts):
            return
        windows = np.zeros(len(starts), _WINDOW_DTYPE)
        windows["hash"] = rolling_hashes(words.values, self.window_words, _HASH_BASE)[
            starts
        ]
        routes = rolling_hashes(
            words.values.byteswap(), self.window_words, _ROUTE_BASE
        )[starts]
        windows["route"] = (routes >> 32) % self.groups
        windows["start"] = concat_ranges(0, window_counts)
        for name in KEY:
            windows[name] = np.repeat(chunk[name].to_numpy(), window_counts)
        yield self._parcels(int(self._scattered(windows[:1])[0]), self._marked(windows))

    def forward(self, group: int, blocks: pa.Table) -> Columns:
        return self._parcels(group, self._marked(_unpack_windows(blocks)))

    def repeats(self, _: int, blocks: pa.Table) -> Columns:
        """Return a final-stage group's duplicate windows, merging overlapping or adjacent ones."""
        windows = self._marked(_unpack_windows(blocks))
        duplicates = windows.compress(windows["repeat"])
        duplicates = duplicates.take(
            np.lexsort([duplicates[name] for name in reversed(_POSITION_COLUMNS)])
        )
        extends_prev = _same_as_previous(duplicates, KEY)
        extends_prev[1:] &= np.diff(duplicates["start"]) <= self.window_words
        first = duplicates.compress(~extends_prev)
        last = duplicates.compress(~np.roll(extends_prev, -1))
        return (
            *(first[name].copy() for name in _POSITION_COLUMNS),
            last["start"] + self.window_words,
        )

    def _marked(self, windows: np.ndarray) -> np.ndarray:
        """Flag all but the earliest window per hash, and drop windows from duplicate rows."""
        unflagged_idx = np.flatnonzero(~windows["repeat"])
        hashes = windows["hash"][unflagged_idx]
        order = np.argsort(hashes)
        counts = np.diff(np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0, True]))
        match_idx = unflagged_idx[order[np.flatnonzero(np.repeat(counts > 1, counts))]]
        match_idx = match_idx[
            np.lexsort(
                [
                    windows[name][match_idx]
                    for name in (*reversed(_POSITION_COLUMNS), "hash")
                ]
            )
        ]

        sorted_matches = windows.take(match_idx)
        repeat_idx = match_idx[_same_as_previous(sorted_matches, ["hash"])]
        windows["repeat"][repeat_idx] = True
        windows["hash"][repeat_idx] = 0
        windows["route"][repeat_idx] = self._scattered(windows.take(repeat_idx))
        drop_idx = match_idx[_same_as_previous(sorted_matches, _POSITION_COLUMNS)]
        return np.delete(windows, drop_idx) if len(drop_idx) else windows

    def _scattered(self, windows: np.ndarray) -> np.ndarray:
        """Assign each window a group by hashing only its document key."""
        keys = (windows["sort_id"] ^ windows["text_hash"]).view(np.uint64)
        return (keys * np.uint64(_HASH_BASE) >> 32) % self.groups

    def _parcels(self, group: int, windows: np.ndarray) -> Columns:
        windows["route"], digits = np.divmod(windows["route"], self.fan_out)
        windows = windows.take(np.argsort(digits.astype(np.uint16), kind="stable"))
        offsets = lengths_to_offsets(np.bincount(digits))
        used_digits = np.flatnonzero(np.diff(offsets))
        compressor = zstandard.ZstdCompressor(level=1)
        # Transpose into byte planes, where ids and positions compress much better than row-wise.
        planes = windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T
        return (group * self.fan_out + used_digits) % self.groups, [
            compressor.compress(
                planes[:, offsets[digit] : offsets[digit + 1]].tobytes()
            )
            for digit in used_digits
        ]


def _unpack_windows(blocks: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        np.frombuffer(decompress(block.as_buffer()), np.uint8)
        for block in blocks["windows"]
    )
    records = bytearray().join(
        buf.reshape(_WINDOW_DTYPE.itemsize, -1).T.tobytes() for buf in buffers
    )
    return np.frombuffer(records, _WINDOW_DTYPE)


def _same_as_previous(windows: np.ndarray, fields: list[str]) -> np.ndarray:
    is_same = np.zeros(len(windows), bool)
    is_same[1:] = np.all(
        [windows[name][1:] == windows[name][:-1] for name in fields], axis=0
    )
    return is_same


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals into a sorted ``removed`` array."""
    by_start = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    cumulative_window = by_start.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("opening", merged_start)
        .select(*KEY, F.max("opening").over(cumulative_window).alias("start"), "end")
        .groupBy(*KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_intervals(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words, offsets = split_words(chunk["text"])
    starts, ends = (field.to_numpy() for field in chunk["removed"].flatten().flatten())
    doc_offsets = np.repeat(
        offsets[:-1], chunk["removed"].value_lengths().fill_null(0).to_numpy()
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(doc_offsets + starts, ends - starts)] = False
    output_offsets = lengths_to_offsets(keep_mask)[offsets]
    yield (
        chunk["doc_id"],
        np.diff(offsets),
        np.diff(offsets) - np.diff(output_offsets),
        chunk["removed"].fill_null([]),
        join_words(words.filter(keep_mask), output_offsets),
    )
