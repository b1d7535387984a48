"""Tests for data skew: partitions stay balanced when all rows share a single hot key."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from axlehouse.functions.clock import time_bucket
from axlehouse.operators.joins import as_of_join
from axlehouse.operators.sequences import (
    SLICE,
    find_flagged_runs,
    with_position,
    with_previous,
)
from axlehouse.plans.diagnostics import implausible_readings
from axlehouse.plans.driving import daily_distance
from tests.support import (
    assert_meets_specification,
    at,
    bytes_shuffled,
    write_tables,
    reading,
    session_settings,
)

ROW_COUNT = 50_000


@pytest.fixture(autouse=True)
def as_on_large_tables(spark, without_broadcasts):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def busy_tracker(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "id DIV 1000000 AS key",
        "TIMESTAMP_NTZ '2025-01-06 00:00:00' + id * INTERVAL 10 SECONDS AS time",
        "id % 2 = 0 AS flag",
    )


def assert_balanced_partitions(df, expected_count: int) -> None:
    with_partition_id = df.withColumn("partition", spark_partition_id())
    partition_sizes = Counter(
        with_partition_id.toArrow()["partition"].to_pylist()
    ).values()
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= expected_count / 4


def test_with_previous_is_balanced_on_hot_key(busy_tracker):
    lagged = with_previous(
        busy_tracker, "key", ["time"], ["id"], time_bucket("time", SLICE)
    )
    assert_balanced_partitions(lagged.filter("previous.id = id - 1"), ROW_COUNT - 1)


def test_with_position_is_balanced_on_hot_key(busy_tracker):
    numbered = with_position(busy_tracker, "key", ["id"], expr("id DIV 300"))
    assert_balanced_partitions(numbered.filter("position = id"), ROW_COUNT)


def test_flagged_runs_are_balanced_with_alternating_flag(busy_tracker):
    runs = find_flagged_runs(
        busy_tracker, "key", "time", "flag", timedelta(minutes=30), {}
    )
    assert_balanced_partitions(runs, ROW_COUNT // 2)


def test_as_of_join_is_balanced_with_both_sides_skewed(busy_tracker):
    changes = busy_tracker.filter("flag").selectExpr(
        "key", "time AS since", "id AS value"
    )
    joined = as_of_join(busy_tracker, changes, "key", "time", "since")
    assert_balanced_partitions(joined.filter("value = id - id % 2"), ROW_COUNT)


def test_sort_is_balanced_with_duplicate_readings(spark, tmp_path):
    for _ in range(16):
        data_dir = write_tables(tmp_path, telemetry=[reading(fuel_pct=127.5)] * 500)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert_balanced_partitions(implausible_readings(spark, data_dir), 8000)


def test_gps_fixes_with_same_timestamp_are_aggregated_before_shuffle(spark, tmp_path):
    same_ts_readings = [
        reading(gps_lat=10 + n / ROW_COUNT, gps_lon=70.0) for n in range(ROW_COUNT)
    ]
    other_readings = [
        reading(vehicle_id, time, gps_lat=latitude, gps_lon=70.5)
        for vehicle_id in ("A", "", None)
        for time in (
            at(minutes=-10),
            at(minutes=20),
            at(minutes=45),
            at(minutes=70),
            None,
        )
        for latitude in (11.0, 11.0, 12.0, None)
    ]
    data_dir = write_tables(tmp_path, telemetry=same_ts_readings + other_readings)
    bytes_before = bytes_shuffled(spark)
    assert (
        assert_meets_specification(
            "daily_distance", daily_distance(spark, data_dir), data_dir
        )
        == 4
    )
    assert bytes_shuffled(spark) - bytes_before < ROW_COUNT
