"""Check that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from axlehouse import specifications
from axlehouse.functions.sensors import SENSORS
from axlehouse.plans import sketches
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import write_tables, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, tmp_path) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(tmp_path, **generate_edge_case_fleet())


def test_vehicle_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), event_ts)::DATE),
               count(*), count(DISTINCT vehicle_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM telemetry)
        WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = to_sorted_tuples(sketches.approx_reporting_vehicles(spark, folder))
    for approx_row, exact_row in zip(
        approx_rows, to_sorted_tuples(run_sql(folder, exact_sql)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    exact_sql = f"""
        SELECT make, model, sensor, list(value ORDER BY value)
        FROM (SELECT vehicle_id, unnest({list(SENSORS)}) AS sensor,
                     unnest([{", ".join(SENSORS)}]) AS value FROM telemetry)
        JOIN ({specifications.statement("current_vehicles")}) USING (vehicle_id)
        WHERE value IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = to_sorted_tuples(sketches.approx_sensor_quantiles(spark, folder))
    for row, (*key, values) in zip(
        approx_rows, to_sorted_tuples(run_sql(folder, exact_sql)), strict=True
    ):
        assert row[:4] == (*key, len(values))
        for quantile, value in zip(sketches.QUANTILES.values(), row[4:], strict=True):
            count_below = bisect_left(values, value)
            count_at_or_below = bisect_right(values, value)
            assert count_below < count_at_or_below
            assert count_below <= (quantile + 0.005) * len(values) + 1
            assert count_at_or_below >= (quantile - 0.005) * len(values) - 1


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, folder):
    exact_sql = """
        SELECT date_trunc('week', load_ts)::DATE AS week, vehicle_id, count(*),
               (sum(count(*)) OVER (PARTITION BY week))::BIGINT
        FROM telemetry WHERE vehicle_id IS NOT NULL GROUP BY 1, 2
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(sketches.approx_chatty_trackers(spark, folder))
    }
    assert heavy_hitters
    for week, vehicle_id, reading_count, weekly_total in to_sorted_tuples(
        run_sql(folder, exact_sql)
    ):
        if (week, vehicle_id) in heavy_hitters:
            assert reading_count >= 0.01 * weekly_total
            expected_count = pytest.approx(reading_count, abs=0.005 * weekly_total)
            assert heavy_hitters.pop((week, vehicle_id)) == (
                expected_count,
                weekly_total,
            )
        else:
            assert reading_count < 0.02 * weekly_total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    telemetry = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 102 = 1 THEN 'light' ELSE string(id) END"
        " AS vehicle_id",
        "TIMESTAMP_NTZ '2025-01-08 00:00:00' AS load_ts",
    )
    (row,) = sketches.find_heavy_hitters(telemetry).collect()
    assert (row.vehicle_id, row.approx_readings) == (
        "heavy",
        pytest.approx(20_000, abs=5000),
    )
