"""Test that results are unchanged when every Python task fails once after producing its output."""

import pytest
from pyspark import TaskContext

from axlehouse.llm import queries
from tests.llm.support import to_multiset


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.packed_token_matrices,
        queries.related_sequences,
        queries.repeated_passages,
    ],
)
def test_task_retries_are_idempotent(spark, data_root, monkeypatch, query):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def fail_first_attempt(df, func, schema):
        def run(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, run, schema)

    data_dir = str(data_root / "sf0.001")
    expected = to_multiset(query(spark, data_dir))
    monkeypatch.setattr(dataframe_cls, "mapInArrow", fail_first_attempt)
    assert to_multiset(query(spark, data_dir)) == expected
