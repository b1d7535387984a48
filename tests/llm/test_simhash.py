"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from axlehouse.llm.queries import simhash_groups
from axlehouse.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    perturb_text,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_groups(fingerprints, radius: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def expected_rows(rows) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)
    ids_by_group = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_group.setdefault(groups[fp], []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (row[0], fp, min(ids_by_group[groups[fp]], default=None))
        for row, fp in zip(rows, fingerprints)
    ]


ROWS = [
    *EDGE_CASE_ROWS,
    *((50 - n, perturb_text(generate_text(1, 1500), n, 0.002)) for n in range(30)),
    (60, generate_text(2, 40).upper().replace("É", "é").replace("Ü", "ü")),
    (61, generate_text(2, 40).replace(" ", " \t ")),
    (62, "ONE"),
]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_guarantee_collision_within_hamming_radius(radius):
    bits = np.array(list(combinations(range(64), radius)), np.uint64)
    differences = (np.uint64(1) << bits).sum(axis=1).view(np.int64)
    masks = covering_masks(radius)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


@pytest.mark.parametrize("max_bucket", [16, 2048])
def test_spanning_edge_components_match_brute_force(spark, max_bucket):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(200)}
    for variable_bits in (range(55, 64), range(0, 64, 4), range(64)):
        centre = rng.getrandbits(64)
        flips = (rng.sample(variable_bits, rng.randrange(9)) for _ in range(250))
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in flips}
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(fp,) for fp in signed], "fingerprint long")
    edges = find_spanning_edges(distinct, 4, max_bucket).distinct().collect()
    assert components(signed, edges) == brute_force_groups(signed)


def test_groups_match_brute_force_on_edge_cases(spark, without_broadcasts):
    actual = near_duplicate_groups(documents(spark, ROWS)).collect()
    expected = expected_rows(ROWS)
    assert len({fp for _, fp, component_id in expected if component_id == 21}) > 5
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs)
    groups = brute_force_groups([fingerprint(text) for _, text in ROWS])
    expected = {
        (component_id, groups[fp]) for _, fp, component_id in expected_rows(ROWS)
    }
    actual = [
        (row.doc_id, groups[fingerprint(row.text)]) for row in deduplicated.collect()
    ]
    assert deduplicated.columns == docs.columns
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_rows(rows)
    ]
    assert to_multiset(simhash_groups(spark, sample)) == Counter(expected)
