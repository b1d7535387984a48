"""Tests for substring deduplication against a brute-force sliding-window reference."""

import re
from collections import Counter
from itertools import groupby

import pytest

from axlehouse.llm.queries import repeated_passages
from axlehouse.llm.statements import REPEATED_PASSAGES_SQL
from axlehouse.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    run_sql,
)
from tests.support import assert_rows, to_sorted_tuples

SHARED_PASSAGE = generate_text(0, 60)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            40 - n,
            f"{generate_text(100 + n, 3 * n)} {SHARED_PASSAGE} {generate_text(200 + n, 25)}",
        )
        for n in range(30)
    ),
    (50, "again " * 100),
    (51, " ".join(SHARED_PASSAGE.split()[:19])),
    (52, " ".join(SHARED_PASSAGE.split()[:20] + SHARED_PASSAGE.split()[30:50])),
    (53, SHARED_PASSAGE.upper()),
    (None, SHARED_PASSAGE),
    *[(54, f"{generate_text(54, 30)} {generate_text(54, 30)} {SHARED_PASSAGE}")] * 4,
]


def expected_rows(rows, width: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = [False] * len(words)
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed[start : start + width] = [True] * width
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        intervals = tuple((run[0], run[-1] + 1) for run in runs)
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(removed),
            intervals,
            deduplicated_text,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(
    ("width", "exchange"),
    [(20, {}), (20, {"group_bytes": 10_000, "max_fan_out": 3}), (7, {})],
)
def test_later_occurrences_are_removed(spark, without_broadcasts, width, exchange):
    actual = remove_repeated_passages(
        documents(spark, ROWS), width, **exchange
    ).collect()
    rows = [(*row[:3], tuple(map(tuple, row.removed)), row.text) for row in actual]
    assert Counter(rows) == expected_rows(ROWS, width)


def test_keeps_one_occurrence_when_documents_share_an_id(spark):
    docs = documents(spark, [(1, f"a {SHARED_PASSAGE}"), (1, f"b {SHARED_PASSAGE}")])
    assert to_multiset(remove_repeated_passages(docs), "n_removed") == Counter(
        [(0,), (60,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")], [(1, generate_text(1, 50))]])
def test_removes_nothing_without_duplicate_passages(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert to_multiset(result, "doc_id", "n_removed") == Counter(
        (doc_id, 0) for doc_id, _ in rows
    )


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "documents", REPEATED_PASSAGES_SQL)
    assert_rows(repeated_passages(spark, sample), to_sorted_tuples(expected))
