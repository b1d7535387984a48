"""Test text statistics against a pure Python reference, and robust estimates against NumPy."""

import re
from collections import Counter

import numpy as np
import pytest

from axlehouse.llm.covariance import chi_square_quantile, with_robust_distances
from axlehouse.llm.quality import COUNTS, score_quality
from axlehouse.llm.queries import quality_outliers
from axlehouse.llm.statements import TEXT_STATISTICS_SQL
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, run_sql
from tests.support import assert_rows, to_sorted_tuples

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), symbols, dup_lines, len(repeated), failed


def test_quality_statistics_and_filter_decisions(spark, without_broadcasts):
    def make_markup_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", "** ")

    inliers = [(n, generate_text(n, 150 + 5 * n), "en", "web") for n in range(40)]
    inliers += [(100 + n, make_markup_text(n), "en", "wiki") for n in range(20)]
    inliers += [(200, make_markup_text(0), None, "web")]
    # An outlier must still be rejected no matter how many times it is duplicated.
    outliers = [(300, make_markup_text(50), "en", "web")] * 60
    outliers += [(301, generate_text(51, 200).replace(" ", "longwinded "), "en", "web")]
    edge_cases = [
        (400, "a\n\n \na\n a\r\n \na"),
        (401, "a b c a b c"),
        (402, "a a a"),
        (403, "a a a a"),
    ]
    edge_cases += [
        (404, generate_text(1, 49)),
        (405, generate_text(1, 50), "alone", None),
    ]
    rows = inliers + outliers + edge_cases + EDGE_CASE_ROWS

    actual = score_quality(documents(spark, rows)).collect()
    assert Counter(tuple(row[: len(COUNTS) + 2]) for row in actual) == Counter(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    kept_ids = {row.doc_id for row in actual if row.kept}
    assert kept_ids >= {row[0] for row in inliers} | {405, 911}
    assert not kept_ids & {300, 301}
    assert all(
        row.kept is False and row.distance is None for row in actual if row.base_failed
    )


def test_outlier_cluster_does_not_bias_robust_distances(spark):
    rng = np.random.default_rng(0)
    rows, expected = [], {}
    for group, mixing_matrix in (("a", [[1, 0], [2, 0.5]]), ("b", [[3, 0], [-1, 1]])):
        samples = rng.standard_normal((3000, 2))
        samples[:600] = samples[:600] * 0.3 + [3, -7]
        points = samples @ np.transpose(mixing_matrix) + [10, -4]
        rows += [
            (f"{group}{n}", group, point) for n, point in enumerate(points.tolist())
        ]
        expected |= {
            f"{group}{n}": norm
            for n, norm in enumerate(np.linalg.norm(samples, axis=1))
        }
    vectors = spark.createDataFrame(
        rows, "name string, group string, vector array<double>"
    )
    actual = with_robust_distances(vectors, [0.01, 0.01], support=0.75).collect()
    assert len(actual) == len(rows)
    assert all(
        row.distance == pytest.approx(expected[row.name], rel=0.08, abs=0.12)
        for row in actual
    )


def test_chi_square_quantiles():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.975, 4), (0.999, 7))
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 11.1433, 24.3219], abs=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql_and_quality_labels(spark, sample):
    expected = run_sql(sample, "documents", TEXT_STATISTICS_SQL)
    result = quality_outliers(spark, sample)
    assert_rows(result, to_sorted_tuples(expected), *expected.column_names)
    labelled_df = result.where("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    retention_rates = labelled_df.toPandas().groupby("quality").kept.mean()
    assert retention_rates[1] > 0.97
    assert retention_rates[0] < 0.4
