"""Tests for materializing intermediate tables in shared storage."""

import pytest

from axlehouse.storage import materialize_once
from tests.support import assert_rows


def test_materialize_once_reuses_only_successful_writes(spark, tmp_path):
    table_path = str(tmp_path / "table")
    failing_df = spark.range(3, numPartitions=1).filter(
        "assert_true(id < 2, 'cut short') IS NULL"
    )
    with pytest.raises(Exception, match="cut short"):
        materialize_once(spark, table_path, lambda: failing_df)
    assert_rows(
        materialize_once(spark, table_path, lambda: spark.range(5, 7)), [(5,), (6,)]
    )
    assert_rows(materialize_once(spark, table_path, lambda: failing_df), [(5,), (6,)])
