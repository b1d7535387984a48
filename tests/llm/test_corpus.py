"""Test that results join back to their documents under every size-dependent join strategy."""

from collections import Counter

import pytest

from axlehouse.llm.corpus import KEY, select_keyed_text, join_results, exclude_documents
from axlehouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents
from tests.support import session_settings


@pytest.mark.parametrize(
    "limit", ["1000000", "100", "-1"], ids=["broadcast", "filter", "shuffle"]
)
def test_join_and_exclude_support_any_column_type(spark, without_broadcasts, limit):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "map('a', 1) AS m", "parse_json('1') AS v"
    )
    results_df = (
        select_keyed_text(docs)
        .filter("doc_id IS NULL OR doc_id > 904")
        .selectExpr(*KEY, "1 AS found")
    )
    expected = [
        (*row, 1 if row[0] is None or row[0] > 904 else None) for row in EDGE_CASE_ROWS
    ]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = join_results(docs, results_df.distinct(), "left")
        filtered_df = exclude_documents(docs, results_df)
    assert to_multiset(
        joined_df, "document.doc_id", "document.text", "found"
    ) == Counter(expected)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        row[:2] for row in expected if not row[2]
    )
