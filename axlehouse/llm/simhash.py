"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Unlike bit
sampling, they guarantee that two fingerprints within the radius collide under at least one mask.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct
from xxhash import xxh64_intdigest

from axlehouse.llm.corpus import KEY, select_keyed_text, join_results
from axlehouse.llm.tasks import Columns, map_chunks, map_partitions
from axlehouse.llm.words import (
    Ragged,
    join_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    utf8_bytes,
)
from axlehouse.operators.components import connected_components
from axlehouse.operators.joins import choose_join_strategy, lookup_join
from axlehouse.storage import checkpoint_dataframe

SHINGLE_WORDS = 4
RADIUS = 4
MAX_BUCKET = 2048
SHINGLE_SEED = 42

_BUCKET = ["mask", "bucket"]
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's ``fingerprint``, ``group`` and ``component_id`` (the group's minimum id).

    Fingerprints within Hamming distance ``radius`` share an edge, and each group is a connected
    component. ``max_bucket`` caps the bucket size a task compares; it never changes the result.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Long texts
    are not truncated. Every row is returned, including duplicates; ``component_id`` is null only if
    all ids in the group are null. Empty input yields empty output, and other columns are ignored.
    """
    fingerprints = checkpoint_dataframe(compute_fingerprints(docs, shingle_words))
    # Deduplicate by fingerprint so that later steps process each one only once.
    nodes = checkpoint_dataframe(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("rows")
        )
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), radius, max_bucket)
    components = connected_components(edges).toDF("fingerprint", "group")
    nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    duplicate_groups = (
        nodes.groupBy("group")
        .agg(F.min("id").alias("component_id"), F.sum("rows").alias("members"))
        .filter("members > 1")
    )
    labels = lookup_join(nodes, duplicate_groups, ["group"]).select(
        "fingerprint", "group", "component_id"
    )
    return lookup_join(fingerprints, labels, ["fingerprint"], "left").select(
        "doc_id",
        *KEY,
        "fingerprint",
        coalesce("group", "fingerprint").alias("group"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    members = checkpoint_dataframe(
        near_duplicate_groups(docs, shingle_words, radius)
        .groupBy("group", *KEY)
        .count()
    )
    canonical_keys = (
        members.groupBy("group")
        .agg(F.min(struct(*KEY)).alias("first"), F.sum("count").alias("members"))
        .filter("members > 1")
    )
    duplicates = (
        lookup_join(members, canonical_keys, ["group"])
        .withColumn("is_first", struct(*KEY) == col("first"))
        .filter("NOT is_first OR count > 1")
    )
    flagged = join_results(docs, duplicates.select(*KEY, "is_first"), "left")
    deduped_canonical = flagged.filter("is_first").dropDuplicates(KEY)
    return (
        flagged.filter("is_first IS NULL")
        .unionByName(deduped_canonical)
        .select("document.*")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and shingles are hashed with XXH64. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = _majority_bits(_shingle_hashes(chunk["text"], shingle_words))
        yield *chunk.select(["doc_id", *KEY]).columns, fingerprints

    schema = "doc_id long, sort_id long, text_hash long, fingerprint long"
    return map_chunks(select_keyed_text(docs), fingerprint_chunk, schema)


def _shingle_hashes(chunk: pa.Array, width: int) -> Ragged:
    words, offsets = split_words(pc.ascii_lower(chunk))
    buffer = utf8_bytes(join_words(words, np.array([0, len(words)]))).values.tobytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    widths = np.clip(word_counts, 1, width)
    counts = word_counts - widths + 1
    first_idx = concat_ranges(offsets[:-1], counts)
    starts = word_starts[first_idx]
    ends = word_starts[first_idx + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(buffer[a:b], SHINGLE_SEED)
        for a, b in zip(starts.data, ends.data)
    )
    return Ragged(
        np.fromiter(hashes, np.uint64, len(first_idx)), lengths_to_offsets(counts)
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes, using one histogram per byte position."""
    bin_offsets = hashes.rows * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > hashes.lengths[:, None]).view(
        np.int64
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask``; for any ``radius`` free bits, one excludes all.

    Each free bit gets a non-zero code of ``radius + 1`` bits, and a vector's mask contains the
    bits whose code has an odd dot product with it. ``radius`` codes cannot span the whole space, so
    some vector is orthogonal to them all. Codes of odd Hamming weight are assigned first, so every
    mask covers about half of the free bits even when few are left.
    """
    vectors = range(1, 2 ** (radius + 1))
    codes = sorted(
        vectors, key=lambda code: (code.bit_count() % 2 == 0, code.bit_count())
    )
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    bit_codes = [
        (bit, codes[index % len(codes)]) for index, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        | sum(bit for bit, code in bit_codes if (code & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct. Bucket sizes are counted before repartitioning by bucket. A
    bucket with more than ``max_bucket`` members is split using covering masks over its free bits,
    which halves those bits. This repeats until no bucket is oversized.
    """
    if max_bucket < 2**radius:
        raise ValueError("max_bucket must be at least 2 ** radius")
    masks = lit(covering_masks(radius)).cast("array<long>")
    assignments = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    small_buckets = []
    while True:
        assignments = assignments.withColumn("bucket", expr("fingerprint & mask"))
        sizes = assignments.groupBy(_BUCKET).count()
        oversized = checkpoint_dataframe(
            sizes.filter(col("count") > max_bucket).select(_BUCKET)
        )
        if oversized.isEmpty():
            break
        join = choose_join_strategy(oversized)
        small_buckets.append(join(assignments, oversized, _BUCKET, "left_anti"))
        refined = map_chunks(
            join(assignments, oversized, _BUCKET, "left_semi"),
            partial(_refine_masks, radius),
            "fingerprint long, mask long",
        )
        assignments = checkpoint_dataframe(refined.distinct())
    buckets = reduce(DataFrame.unionByName, small_buckets, assignments)
    sorted_buckets = buckets.repartition(*_BUCKET).sortWithinPartitions(_BUCKET)
    return map_partitions(
        sorted_buckets, partial(_link_buckets, radius), "a long, b long"
    )


def _refine_masks(radius: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    masks, mask_idx = np.unique(chunk["mask"].to_numpy(), return_inverse=True)
    refined = np.array([covering_masks(radius, mask) for mask in masks.tolist()])
    yield np.repeat(chunk["fingerprint"].to_numpy(), refined.shape[1]), refined[
        mask_idx
    ].ravel()


def _link_buckets(radius: int, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield edges within sorted buckets, buffering the last bucket since it may span chunks."""
    pending = np.empty((3, 0), np.int64)
    for chunk in chunks:
        columns = [chunk[name].to_numpy() for name in (*_BUCKET, "fingerprint")]
        rows = np.hstack([pending, columns])
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        pending = rows[:, in_last_bucket]
        yield _spanning_forest(*rows[:, ~in_last_bucket], radius)
    yield _spanning_forest(*pending, radius)


def _spanning_forest(
    masks: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Columns:
    """Return at most one edge per fingerprint, to its component's minimum within these buckets."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    for offset in range(1, len(fingerprints)):
        left = left[left + offset < len(fingerprints)]
        right = left + offset
        left = left[(buckets[left] == buckets[right]) & (masks[left] == masks[right])]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        match_idx = left[np.bitwise_count(diff_bits) <= radius]
        roots = _union_components(
            roots, node_idx[match_idx], node_idx[match_idx + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
