"""Check the physical plan properties that jobs need to scale to large tables."""

import inspect
import re

import pytest

from axlehouse.jobs import discover_jobs
from axlehouse.sources.datasets import read_table
from axlehouse.sources.landing import VEHICLE_FEED
from axlehouse.sources.telemetry import parse_documents
from tests.support import physical_plan

JOBS = discover_jobs()
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_keyless_joins_and_python_udfs(spark, folder, name):
    plan = physical_plan(JOBS[name](spark, folder))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


def test_active_alerts_scans_five_telemetry_columns_once(spark, folder):
    plan = physical_plan(JOBS["active_alerts"](spark, folder))
    (read_schema,) = [
        schema
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        if "event_ts" in schema
    ]
    assert read_schema.count(":") == 5


def test_filters_are_pushed_down_to_scan(spark, folder):
    plan = physical_plan(JOBS["implausible_readings"](spark, folder))
    assert re.search(r"PushedFilters: .*GreaterThan\(fuel_pct,100", plan)


@pytest.mark.parametrize(
    "name", ["daily_distance", "daily_idle_time", "fuel_level_jumps"]
)
def test_windowed_reports_scan_telemetry_once(spark, folder, name):
    result = JOBS[name](spark, folder)
    result.collect()
    final_plan = physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
    # One window runs within each slice, and one over the reduced output of the slices.
    assert len(re.findall(r"Window \(\d+\)", final_plan)) == 2


def test_daily_distance_shuffles_gps_readings_without_helper_columns(spark, folder):
    plan = physical_plan(JOBS["daily_distance"](spark, folder))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", re.sub(r"#\d+L?", "", plan)
    )
    assert len(exchange_inputs) == 3
    assert exchange_inputs[1] == "vehicle_id, event_ts, gps_lat, gps_lon"
    # Slice aggregation reuses the window's sort order, so it needs no extra sort or hash aggregate.
    assert len(re.findall(r"Arguments: \[_cell\S+ ASC", plan)) == 1
    assert not re.search(r"\) HashAggregate\n.*\nKeys .*_cell", plan)


def test_each_line_is_parsed_once(spark, folder):
    documents = parse_documents(read_table(spark, folder, "telemetry_raw"))
    assert physical_plan(documents).count("from_json") == 1
    assert physical_plan(documents).count("parseJson") == 1
    parsed_lines = VEHICLE_FEED.parse(read_table(spark, folder, "csv_stage"))
    assert physical_plan(parsed_lines).count("regexp_extract_all") == 1
