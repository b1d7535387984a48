"""Latent semantic analysis: term vectors from a randomised SVD of TF-IDF passages.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with
Randomness" (2011). The passage-term matrix ``A`` stays distributed. Each task multiplies its rows
by a fixed-size tall-and-skinny matrix, and only the summed products are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, spark_partition_id, when

from axlehouse.llm.tasks import (
    SLICE_SCHEMA,
    Columns,
    map_chunks,
    map_partitions,
    to_slices,
    sum_slices,
)
from axlehouse.llm.term_statistics import (
    TermStatistics,
    TermAccumulator,
    bucket_counts,
    term_buckets,
)
from axlehouse.llm.words import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    term_hashes,
    utf8_bytes,
)
from axlehouse.storage import materialize

RANK = 128
PASSAGE_TERMS = 32

# Number of matrix columns that terms are hashed into.
COLUMNS = 2**15
# Zero-weight padding value for passages with too few terms.
NO_TERM = -1

_OVERSAMPLING = 8
# Each task emits a full tall-and-skinny matrix, which should be small relative to its input.
_PASSAGES_PER_TASK = 2**19
# Multiplying a smaller batch would touch nearly as many columns.
_BATCH_PASSAGES = 16_384
# Sized so that one tile's term vectors fit in the CPU cache.
_TILE_TERMS = 1024


@dataclass(frozen=True)
class LatentSpace:
    """TF-IDF ``weights`` for the term buckets and ``NO_TERM``, and one vector per matrix column."""

    weights: np.ndarray
    vectors: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Return the weighted sum of term vectors for each row of term buckets."""
        sums = np.empty((len(passages), 1, self.vectors.shape[1]), np.float32)
        weights = self.weights.take(passages)[:, None, :]
        columns = (passages & (COLUMNS - 1)).astype(np.intp)
        step = max(_TILE_TERMS // passages.shape[1], 1)
        buffer = np.empty(
            (step, passages.shape[1], self.vectors.shape[1]), self.vectors.dtype
        )
        for tile in (
            slice(start, start + step) for start in range(0, len(passages), step)
        ):
            indices = columns[tile]
            # Indices are always in range; "clip" avoids the extra copy made by the default mode.
            gathered = self.vectors.take(
                indices, axis=0, out=buffer[: len(indices)], mode="clip"
            )
            np.matmul(weights[tile], gathered, out=sums[tile])
        return sums[:, 0]


def fit_latent_space(
    docs: DataFrame, extra_docs: DataFrame, rank: int = RANK, iterations: int = 1
) -> LatentSpace:
    """Compute term weights from ``docs`` and fit term vectors on all distinct passages.

    ``extra_docs`` contributes passages but does not affect the weights. Vectors are normalized to
    unit length because rare terms are the most discriminative, yet have near-zero norms after a
    truncated SVD. The space is then whitened so that passages have equal variance along each axis,
    which keeps them from appearing similar just because they share a language.
    """
    profile = materialize(_extract_passages_and_counts(docs, extra_docs), "passages")
    statistics = TermStatistics.from_tallies(
        profile.select("slice", "numbers").dropna()
    )
    weights = np.append(1 + statistics.rarity(), np.float32(0))
    passages = profile.filter("slice IS NULL").select("terms")
    num_tasks = math.ceil(passages.count() / _PASSAGES_PER_TASK)
    passages = passages.coalesce(
        max(num_tasks, docs.sparkSession.sparkContext.defaultParallelism)
    )
    _, vectors = randomised_svd(passages, weights, rank, iterations)
    space = LatentSpace(weights, normalize_rows(vectors))
    variances, axes = np.linalg.eigh(
        _sum_matrix_products(passages, space, _add_gram_matrix, (rank, rank))
    )
    scales = np.sqrt(np.maximum(variances, 1e-4 * variances.max() + 1e-20))
    return LatentSpace(weights, space.vectors @ (axes / scales))


def randomised_svd(
    passages: DataFrame, weights: np.ndarray, rank: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` singular values of ``A`` and their right singular vectors as columns.

    The ``terms`` column of ``passages`` holds ``PASSAGE_TERMS`` buckets packed as 32-bit integers.
    """
    width = rank + _OVERSAMPLING
    basis = np.random.default_rng(0).standard_normal((COLUMNS, width), np.float32)
    for _ in range(iterations):
        product = _sum_matrix_products(
            passages,
            LatentSpace(weights, basis),
            _add_power_iteration_product,
            (COLUMNS, width),
        )
        basis = _orthonormalize(product)
    gram = _sum_matrix_products(
        passages, LatentSpace(weights, basis), _add_gram_matrix, (width, width)
    )
    eigvals, eigvecs = np.linalg.eigh(gram)
    return (
        np.sqrt(np.maximum(eigvals[::-1][:rank], 0)),
        basis @ eigvecs[:, ::-1][:, :rank],
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-20)[:, None]


def split_into_blocks(terms: Ragged, width: int) -> Ragged:
    """Split each text's terms into deduplicated, ``NO_TERM``-padded rows of ``width`` buckets."""
    offsets = lengths_to_offsets(-(-terms.lengths // width))
    padded = np.full(offsets[-1] * width, NO_TERM, np.int32)
    padded[concat_ranges(offsets[:-1] * width, terms.lengths)] = term_buckets(
        terms.values
    )
    return Ragged(mask_duplicate_terms(padded.reshape(-1, width)), offsets)


def mask_duplicate_terms(passages: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicates with ``NO_TERM`` to counter keyword stuffing."""
    ordered = np.sort(passages, axis=1)
    np.copyto(ordered[:, 1:], NO_TERM, where=ordered[:, 1:] == ordered[:, :-1])
    return ordered


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the column space, with fewer copies than QR would make."""
    matrix_f64 = matrix.astype(np.float64)
    eigvals, eigvecs = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    nonzero = eigvals > 1e-12 * eigvals.max()
    return matrix @ (eigvecs * nonzero / np.sqrt(np.where(nonzero, eigvals, 1))).astype(
        np.float32
    )


def _extract_passages_and_counts(docs: DataFrame, extra_docs: DataFrame) -> DataFrame:
    """Return a ``terms`` row per distinct passage and the term counts of ``docs``, in one scan."""

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        accumulator = TermAccumulator()
        for chunk in chunks:
            terms = term_hashes(chunk["text"])
            accumulator.add(*bucket_counts(terms))
            passages = _pack_passages(terms)
            yield passages, pa.nulls(len(passages)), pa.nulls(len(passages))
        slice_ids, slice_values = accumulator.slices()
        yield pa.nulls(len(slice_ids)), slice_ids, slice_values

    extra_passages = map_chunks(
        extra_docs.select("text"),
        lambda chunk: [(_pack_passages(term_hashes(chunk["text"])),)],
        "terms binary",
    )
    return (
        map_partitions(
            docs.select("text"), process_partition, f"terms binary, {SLICE_SCHEMA}"
        )
        # Tag counts by partition so that distinct() keeps identical counts from different tasks.
        .withColumn("task", when(isnotnull("slice"), spark_partition_id()))
        .unionByName(extra_passages, allowMissingColumns=True)
        .distinct()
        .drop("task")
    )


def _pack_passages(terms: Ragged) -> pa.Array:
    passages = split_into_blocks(terms, PASSAGE_TERMS).values
    arrow_type = pa.binary(passages.itemsize * PASSAGE_TERMS)
    return pa.Array.from_buffers(
        arrow_type, len(passages), [None, pa.py_buffer(passages.ravel())]
    )


def _unpack_passages(chunks: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode ``terms`` into matrices. All but the last have at least ``_BATCH_PASSAGES`` rows."""
    parts = []
    for chunk in chunks:
        parts.append(
            utf8_bytes(chunk["terms"]).values.view(np.int32).reshape(-1, PASSAGE_TERMS)
        )
        if sum(map(len, parts)) >= _BATCH_PASSAGES:
            yield np.concatenate(parts)
            parts = []
    if parts:
        yield np.concatenate(parts)


def _sum_matrix_products(
    passages: DataFrame,
    space: LatentSpace,
    add_product: Callable[[np.ndarray, LatentSpace, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    broadcast_space = passages.sparkSession.sparkContext.broadcast(space)

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape, np.float32)
        for batch in _unpack_passages(chunks):
            add_product(total, broadcast_space.value, batch)
        yield to_slices(total)

    total = sum_slices(
        map_partitions(passages, process_partition, SLICE_SCHEMA), shape, np.float32
    )
    broadcast_space.destroy()
    return total


def _add_power_iteration_product(
    total: np.ndarray, space: LatentSpace, passages: np.ndarray
) -> None:
    """Add ``A' A Q`` to ``total``, where ``Q`` is ``space.vectors``.

    Columns of ``A`` with the same number of entries are multiplied together as a dense block.
    """
    projected = space.project(passages)
    buckets = passages.ravel()
    positions = np.flatnonzero(buckets != NO_TERM)
    columns = (buckets[positions] & (COLUMNS - 1)).astype(
        np.min_scalar_type(COLUMNS - 1)
    )
    positions = positions[np.argsort(columns, kind="stable")]
    weights = space.weights.take(buckets[positions])
    rows = positions // passages.shape[1]
    sizes = np.bincount(columns, minlength=COLUMNS)
    starts = lengths_to_offsets(sizes)
    for size in np.unique(sizes[sizes > 0]):
        block_cols = np.flatnonzero(sizes == size)
        step = max(_TILE_TERMS // size, 1)
        for tile in (
            block_cols[start : start + step]
            for start in range(0, len(block_cols), step)
        ):
            entries = starts[tile, None] + np.arange(size)
            sums = weights[entries][:, None, :] @ projected.take(rows[entries], axis=0)
            total[tile] += sums[:, 0]


def _add_gram_matrix(
    total: np.ndarray, space: LatentSpace, passages: np.ndarray
) -> None:
    """Add ``(A Q)' A Q`` to ``total``."""
    projected = space.project(passages)
    total += projected.T @ projected
