"""Corpus-wide document frequencies, stored in a fixed-size table using feature hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from axlehouse.llm.tasks import (
    SLICE_SCHEMA,
    Columns,
    map_partitions,
    to_slices,
    sum_slices,
)
from axlehouse.llm.words import Ragged, term_hashes

# Terms are hashed into this many buckets, so the statistics stay small for any vocabulary size.
BUCKET_BITS = 20
BUCKETS = 2**BUCKET_BITS


def term_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each term hash."""
    return (hashes & (BUCKETS - 1)).astype(np.int64)


def term_counts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct term buckets in ascending order, and their term frequencies."""
    return bucket_counts(term_hashes(texts))


def bucket_counts(terms: Ragged) -> tuple[Ragged, np.ndarray]:
    """Like :func:`term_counts`, for terms that are already hashed."""
    packed_keys = terms.rows << BUCKET_BITS | term_buckets(terms.values)
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    offsets = np.searchsorted(packed_keys, np.arange(len(terms) + 1) << BUCKET_BITS)
    return Ragged(packed_keys & (BUCKETS - 1), offsets), counts


class TermAccumulator:
    """Accumulates one task's partial counts for :class:`TermStatistics`."""

    def __init__(self):
        self._numbers = np.zeros(BUCKETS + 2, np.int64)

    def add(self, buckets: Ragged, counts: np.ndarray) -> None:
        """Add the output of :func:`term_counts` to the running totals."""
        np.add.at(self._numbers, buckets.values, 1)
        self._numbers[BUCKETS:] += len(buckets), counts.sum()

    def slices(self) -> Columns:
        """Serialize the partial counts as rows for :meth:`TermStatistics.from_tallies`."""
        return to_slices(self._numbers)


@dataclass(frozen=True)
class TermStatistics:
    """Document frequency per term bucket, plus total document and term counts."""

    document_frequency: np.ndarray
    documents: int
    terms: int

    @classmethod
    def of(cls, rows: DataFrame) -> "TermStatistics":
        """Compute term statistics over the ``text`` column of ``rows``."""

        def count_terms(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            accumulator = TermAccumulator()
            for chunk in chunks:
                accumulator.add(*term_counts(chunk["text"]))
            yield accumulator.slices()

        return cls.from_tallies(
            map_partitions(rows.select("text"), count_terms, SLICE_SCHEMA)
        )

    @classmethod
    def from_tallies(cls, partial_counts: DataFrame) -> "TermStatistics":
        """Sum the partial counts from all tasks."""
        totals = sum_slices(partial_counts, (BUCKETS + 2,), np.int64)
        return cls(totals[:BUCKETS], *totals[BUCKETS:].tolist())

    def rarity(self) -> np.ndarray:
        """Return each bucket's inverse document frequency (IDF), smoothed to always be positive."""
        return np.log((self.documents + 1) / (self.document_frequency + 0.5)).astype(
            np.float32
        )
