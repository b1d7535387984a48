"""Tests for toxicity scoring: segment search against brute force, and held-out accuracy.

The "toxic" words are synthetic nonsense words.
"""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from axlehouse.llm.queries import toxicity_scores
from axlehouse.llm.toxicity import (
    fit_toxicity,
    maximal_segments,
    score_toxicity,
    without_toxic,
)
from axlehouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    perturb_text,
    generate_text,
)
from tests.support import physical_plan, session_settings

INSULTS = [
    "grrk",
    "snarlish",
    *(f"blarg{suffix}" for suffix in "abcdefghijklmnopqrstuvwx"),
]


def generate_toxic_text(seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(5):
        words.insert(
            rng.randrange(n_words), rng.choice(INSULTS[: 2 if seed % 2 else None])
        )
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def best_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest segment with the maximum positive sum, then recurse on both sides."""
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *best_segments(scores[:a], offset),
        best,
        *best_segments(scores[b:], offset + b),
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [index for index, score in enumerate(scores) if score > 0]
    actual = maximal_segments(positions, [scores[index] for index in positions], -2)
    assert actual == best_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n < 40 else generate_text(n, 150))
        for n in range(300)
    ]
    # A third of the training examples are near-duplicates of one toxic document.
    rows += [
        (1000 + n, perturb_text(generate_toxic_text(0), n, 0.01)) for n in range(150)
    ]
    label_rows = [(doc_id, int(doc_id < 40 or doc_id >= 1000)) for doc_id, _ in rows]
    label_rows += [
        (0, 0),
        (None, 1),
        (900, 0),
        (901, None),
        (905, 0),
        (905, 0),
        (7777, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_classifies_unseen_documents(spark, model):
    toxic = [(n, generate_toxic_text(n)) for n in range(2000, 2020)]
    toxic += [
        (1, f"{generate_text(1, 40)} Blargzz, BLARGYY! {generate_text(2, 20)} blargq")
    ]
    clean = (
        [(n, generate_text(n, 300)) for n in range(3000, 3020)]
        + [(2, generate_text(0, 150))]
        + EDGE_CASE_ROWS
    )
    predictions = score_toxicity(documents(spark, toxic + clean), model).collect()
    expected = [(row[0], 1) for row in toxic] + [(row[0], 0) for row in clean]
    assert Counter((row.doc_id, row.predicted) for row in predictions) == Counter(
        expected
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filter_keeps_clean_rows_in_one_pass(spark, model):
    # The longest text forces its batch to be split into multiple chunks.
    clean = [*EDGE_CASE_ROWS, (1, f"{generate_text(1, 1000)} " * 1000)]
    toxic = [
        (None, generate_toxic_text(2001)),
        (905, generate_toxic_text(2003)),
        *[(2, generate_toxic_text(2005))] * 2,
    ]
    docs = documents(spark, toxic + clean + toxic).selectExpr(
        "*", "map('a', 1) AS segments"
    )
    filtered = without_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered, "doc_id", "text") == Counter(clean)
    assert "Exchange" not in physical_plan(filtered)
    assert physical_plan(filtered).count(") ArrowEvalPython") == 1
    assert without_toxic(documents(spark, []), model).count() == 0


def test_reports_each_toxic_passage_in_long_document(spark, model):
    toxic_passage = " grrk ba snarlish ce grrk "
    text = toxic_passage.join(generate_text(seed, 20_000) for seed in range(3))
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (20_000, 20_005),
        (40_005, 40_010),
    ]
    assert row.predicted == 1


def test_same_toxic_word_scores_lower_in_longer_document(spark, model):
    rows = [
        (n_words, f"grrk {generate_text(1, n_words)}")
        for n_words in (10, 1000, 100_000)
    ]
    predictions = (
        score_toxicity(documents(spark, rows), model).orderBy("score").collect()
    )
    assert [row.doc_id for row in predictions] == [100_000, 1000, 10]


@pytest.mark.parametrize(("rows", "known"), [([], [(1, 1)]), (EDGE_CASE_ROWS[:5], [])])
def test_scores_are_zero_without_training_examples(spark, rows, known):
    docs = documents(spark, rows)
    result = score_toxicity(docs, fit_toxicity(docs, labels(spark, known)))
    assert to_multiset(result, "doc_id", "score") == Counter(
        (doc_id, 0.0) for doc_id, _ in rows
    )


def test_base_rate_uses_all_examples_in_large_corpus(spark):
    examples = spark.range(210_000).selectExpr(
        "id AS doc_id", "concat('w', id) AS text", "int(id % 7 = 0) AS toxic"
    )
    assert fit_toxicity(examples, examples).base_rate == pytest.approx(
        30_000 / 210_001, rel=1e-9
    )


def test_model_is_unchanged_when_labels_and_weights_exceed_broadcast_limit(spark):
    rows = [
        (n, generate_toxic_text(n) if n < 40 else generate_text(n, 150))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(1000 + n, generate_toxic_text(0)) for n in range(100)]
    label_rows = [
        (n, int(n < 40 or n >= 1000)) for n in [*range(200), *range(900, 1100)]
    ]
    tables = documents(spark, rows), labels(spark, label_rows)
    expected = fit_toxicity(*tables)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        actual = fit_toxicity(*tables)

    def get_parameters(model) -> list[float]:
        calibration_params = model.base_rate, model.intercept, model.slope
        distribution_params = model.law.rate, model.law.decay
        return [
            *model.lexicon.scores,
            model.lexicon.ordinary,
            *distribution_params,
            *calibration_params,
        ]

    assert actual.lexicon.features.tolist() == expected.lexicon.features.tolist() != []
    assert get_parameters(actual) == pytest.approx(get_parameters(expected), rel=1e-4)


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    true_labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    # Flip the held-out labels so that any leakage into training shows up in the metrics.
    input_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in true_labels.items()
    ]
    labels(spark, input_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    predictions = [
        row
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in predictions if row.held_out} == held_out
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
