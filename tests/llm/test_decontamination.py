"""Test the latent space against an exact SVD, and leak detection against exhaustive alignment."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from axlehouse.llm.corpus import select_keyed_text
from axlehouse.llm.decontamination import (
    LeakRules,
    weighted_lcs,
    find_leaks,
    flag_contaminated,
)
from axlehouse.llm.latent_space import (
    COLUMNS,
    NO_TERM,
    PASSAGE_TERMS,
    split_into_blocks,
    fit_latent_space,
    randomised_svd,
)
from axlehouse.llm.queries import contaminated_documents
from axlehouse.llm.term_statistics import TermStatistics
from axlehouse.llm.words import term_hashes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    perturb_text,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(5000 + n, 12 + 3 * n), generate_text(6000 + n, 4))
    for n in range(30)
]
EDGE_CASE_ITEMS = [
    (50, None, None),
    (51, "", ""),
    (52, "ba", None),
    BENCHMARK_ITEMS[0],
    (None, generate_text(53, 30), ""),
]


def benchmark(spark, rows):
    schema = "item_id long, text string, solution string"
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(1))


def make_contaminated_text(seed: int, passage: str) -> str:
    rng = random.Random(seed)
    return f"{generate_text(seed, rng.randrange(200))} {passage} {generate_text(-seed - 7000, rng.randrange(100))}"


def large_corpus() -> list[tuple[int, str]]:
    """Return a synthetic corpus of short texts plus eight million words of repeated filler."""
    filler = "ba ce " * 50_000
    return [(n, generate_text(n, 60) if n < 200 else filler) for n in range(280)]


def assert_fitted_on(space, rows: list[tuple]) -> None:
    """Assert that every term has a nonzero vector and the projection whitens distinct passages."""
    blocks = split_into_blocks(
        term_hashes(pa.array({row[1] for row in rows})), PASSAGE_TERMS
    )
    passages = np.unique(blocks.values, axis=0)
    assert space.vectors[passages[passages != NO_TERM] % COLUMNS].any(axis=1).all()
    projected = space.project(passages)
    assert projected.T @ projected == pytest.approx(
        np.eye(projected.shape[1]), abs=1e-3
    )


def max_weight_common_subsequence(probe, region, weights) -> float:
    scores = [0.0] * (len(region) + 1)
    for term, weight in zip(probe, weights):
        previous = scores.copy()
        for i, other in enumerate(region, start=1):
            scores[i] = max(
                scores[i - 1], previous[i], previous[i - 1] + weight * (term == other)
            )
    return scores[-1]


@settings(deadline=None, derandomize=True)
@given(*[st.lists(st.integers(1, 4), min_size=1, max_size=9)] * 2)
def test_weighted_lcs_matches_reference(probe, region):
    weights = [term / 8 for term in probe]
    actual = weighted_lcs(np.array([probe]), np.array([weights]), np.array([region]))
    assert actual[0] == max_weight_common_subsequence(probe, region, weights)


def test_randomised_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 400, (6, 25))
    passages = [
        rng.choice(topics[n % 6], PASSAGE_TERMS).astype(np.int32) for n in range(500)
    ]
    weights = rng.uniform(1, 3, 400).astype(np.float32)
    matrix = np.array(
        [np.bincount(terms, minlength=400) * weights for terms in passages]
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)

    passages_df = spark.createDataFrame(
        [(terms.tobytes(),) for terms in passages], "terms binary"
    )
    values, vectors = randomised_svd(
        passages_df.coalesce(3), weights, rank=6, iterations=2
    )
    assert values == pytest.approx(exact_values[:6], rel=0.01)
    assert np.linalg.svd(exact_vectors[:6] @ vectors[:400]).S.min() > 0.99


def test_svd_includes_every_passage_in_large_partition(spark):
    terms = np.arange(PASSAGE_TERMS, dtype=np.int32).tobytes()
    df = spark.range(45_000, numPartitions=1).selectExpr(f"X'{terms.hex()}' AS terms")
    values, _ = randomised_svd(
        df, np.ones(PASSAGE_TERMS, np.float32), rank=1, iterations=1
    )
    assert values[0] ** 2 == pytest.approx(45_000 * PASSAGE_TERMS, rel=1e-3)


def test_latent_space_is_fitted_on_every_passage_of_large_corpus(spark):
    rows = large_corpus()
    space = fit_latent_space(
        select_keyed_text(documents(spark, rows)), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_fitted_on(space, rows + BENCHMARK_ITEMS)


def test_term_weights_include_identical_partitions_and_exclude_benchmark_items(spark):
    docs = select_keyed_text(
        spark.range(4, numPartitions=4).selectExpr("id AS doc_id", "'ba ce di' AS text")
    )
    space = fit_latent_space(docs, benchmark(spark, BENCHMARK_ITEMS), rank=8)
    assert np.array_equal(space.weights[:-1], 1 + TermStatistics.of(docs).rarity())


def test_recall_against_exhaustive_alignment(spark):
    rows = [
        (
            n,
            make_contaminated_text(
                n, perturb_text(BENCHMARK_ITEMS[n % 30][1], n, n % 4 / 10)
            ),
        )
        for n in range(120)
    ]
    rows += [(n, generate_text(n, 200)) for n in range(120, 200)]
    docs = documents(spark, rows)
    items = benchmark(spark, BENCHMARK_ITEMS)
    actual = set(to_multiset(find_leaks(docs, items), "doc_id", "item_id"))
    exhaustive = set(
        to_multiset(
            find_leaks(docs, items, LeakRules(closeness=-100)), "doc_id", "item_id"
        )
    )
    assert actual <= exhaustive <= {(n, n % 30) for n in range(120)}
    assert actual >= {(n, n % 30) for n in range(0, 120, 4)}
    assert len(actual) >= 0.95 * len(exhaustive) >= 100


def test_leak_detection_handles_answers_word_order_and_edge_cases(
    spark, without_broadcasts
):
    _, item, solution = BENCHMARK_ITEMS[9]
    partial_item = " ".join(
        word if i % 2 else "other" for i, word in enumerate(item.split())
    )
    contaminated = [
        (1, make_contaminated_text(1, item.upper().replace(" ", " - "))),
        (2, f"{generate_text(2, 40_000)} {item}"),
        (3, make_contaminated_text(3, f"{partial_item} {solution}")),
        *[(4, item)] * 2,
        (None, make_contaminated_text(5, EDGE_CASE_ITEMS[-1][1])),
    ]
    clean = [
        (4, generate_text(4, 50)),
        (6, make_contaminated_text(3, partial_item)),
        (7, " ".join(item.split()[::-1])),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, contaminated + clean)
    items = benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    leaks = find_leaks(docs, items, answer="solution", block_bytes=8000)
    expected = [(row[0], True) for row in contaminated] + [
        (row[0], False) for row in clean
    ]
    assert to_multiset(
        flag_contaminated(docs, leaks), "doc_id", "contaminated"
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, None), (2, "ba ce")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(documents(spark, rows), benchmark(spark, items), rank=8).count() == 0
    )


def test_detects_contamination_in_sample_corpus(spark, sample):
    items = (
        spark.read.parquet(f"{sample}/benchmark.parquet").orderBy("item_id").collect()
    )
    expected = Counter(
        (
            doc.doc_id,
            ",".join(str(item.item_id) for item in items if item.text in doc.text),
        )
        for doc in spark.read.parquet(f"{sample}/documents.parquet").collect()
    )
    assert (
        to_multiset(contaminated_documents(spark, sample), "doc_id", "item_ids")
        == expected
    )
