"""Data quality reports on records that loaded successfully but need review."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    struct,
    to_date,
    when,
)

from axlehouse.functions.clock import event_date, interval_seconds
from axlehouse.functions.documents import (
    IS_WELL_FORMED,
    is_too_deep,
    json_type,
    json_value,
    with_parsed_json,
    truncate_to_limits,
)
from axlehouse.functions.geo import has_fix
from axlehouse.functions.sensors import (
    FULL_TANK_PCT,
    HAS_VALID_EVENT_TS,
    SENSORS,
    in_range,
)
from axlehouse.operators.sequences import LINE_SLICE_EXPR, with_previous
from axlehouse.schemas import (
    LANDING_ORDER,
    REJECT_COLUMN,
    SNAPSHOT_READING_SCHEMA,
    VEHICLE_ATTRIBUTES,
)
from axlehouse.sources.datasets import read_table, read_tables
from axlehouse.sources.telemetry import parse_documents

# Row-level checks, followed by checks that compare a row with the same vehicle's previous row.
ROW_ISSUES = {
    "missing_id": "coalesce(trim(vehicle_id), '') = ''",
    "missing_registration": "coalesce(trim(registration_no), '') = ''",
    "negative_odometer": "odometer_km < 0",
    "bad_year": "year NOT BETWEEN 1900 AND year(load_ts) + 1",
}
CHANGE_ISSUES = {
    "odometer_rollback": "odometer_km >= 0 AND odometer_km < previous.odometer_km",
    "undated_change": (
        "last_updated <=> previous.last_updated"
        f" AND struct({', '.join(VEHICLE_ATTRIBUTES)}) <> previous"
    ),
}

# SQL predicates on a reading that indicate a faulty tracker.
TRACKER_FAULTS = {
    "undated": "event_ts IS NULL",
    "wrong_clock": f"NOT {HAS_VALID_EVENT_TS}",
    "no_fix": "has_fix IS NOT TRUE",
    "missing_sensor": " OR ".join(f"{sensor} IS NULL" for sensor in SENSORS),
    "out_of_range": f"NOT ({in_range(*SENSORS)})",
    "rpm_and_fuel_swapped": f"fuel_pct > {FULL_TANK_PCT} AND rpm BETWEEN 1 AND {FULL_TANK_PCT}",
}


def profile_json_keys(documents: DataFrame) -> DataFrame:
    """Count the documents per top-level key and JSON type.

    Non-object documents are counted under a null key with their own JSON type, ``invalid`` if
    malformed, or ``too_deep`` if they exceed the nesting depth that Spark can parse.
    """
    entries_expr = f"""
        inline(coalesce(
            if({IS_WELL_FORMED}, map_entries({json_value(kind="map<string, variant>")}), NULL),
            array(named_struct('key', NULL, 'value', if({IS_WELL_FORMED}, {json_value()}, NULL)))
        ))
    """
    error_type_expr = (
        f"if(NOT {IS_WELL_FORMED} AND {is_too_deep('data')}, 'too_deep', 'invalid')"
    )
    return (
        with_parsed_json(documents, truncate_to_limits("data"))
        .selectExpr("load_ts", "_parsed", "_seal", f"{error_type_expr} AS unreadable")
        .selectExpr("load_ts", "unreadable", entries_expr)
        .groupBy(
            col("key").alias("json_key"),
            coalesce(json_type("value"), "unreadable").alias("json_type"),
        )
        .agg(
            count("*").alias("documents"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
    )


def telemetry_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in raw telemetry, e.g. to find the timestamp key."""
    return profile_json_keys(read_table(spark, data_dir, "telemetry_raw"))


def count_conversion_failures(documents: DataFrame) -> DataFrame:
    """Count documents that fail parsing or type conversion, by load date, reason and column."""
    daily_total = F.sum("documents").over(Window.partitionBy("load_date"))
    return (
        parse_documents(documents, SNAPSHOT_READING_SCHEMA, keep=["load_ts"])
        .select(to_date("load_ts").alias("load_date"), f"{REJECT_COLUMN}.*")
        .groupBy("load_date", "reason", "column_name")
        .agg(count("*").alias("documents"))
        .withColumn("share_of_day", col("documents") / daily_total)
        .filter("reason IS NOT NULL")
    )


def document_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quarantine reasons to help detect bad firmware updates."""
    return count_conversion_failures(read_table(spark, data_dir, "telemetry_raw"))


def count_tracker_faults(telemetry: DataFrame) -> DataFrame:
    """Count each of ``TRACKER_FAULTS`` per vehicle and compute the share of faulty readings."""
    fault_counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in TRACKER_FAULTS.items()
    ]
    has_fault = expr(
        " OR ".join(f"({condition})" for condition in TRACKER_FAULTS.values())
    )
    return (
        telemetry.filter("vehicle_id IS NOT NULL")
        .withColumn("has_fix", has_fix())
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("readings"),
            *fault_counts,
            (count_if(has_fault) / count("*")).alias("faulty_share"),
        )
    )


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fault counts to identify trackers that need replacing or raise unreliable alerts."""
    return count_tracker_faults(read_table(spark, data_dir, "telemetry"))


def audit_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return one row per landed vehicle record and failed data quality check."""

    def find_issues(df: DataFrame, checks: dict[str, str]) -> DataFrame:
        issue_exprs = [
            when(expr(condition), name) for name, condition in checks.items()
        ]
        issue = explode(array_compact(array(*issue_exprs))).alias("issue")
        return df.select("source_file", "line_no", "vehicle_id", issue)

    # A placeholder id may fill much of a file, so sort each id's rows in buckets to limit skew.
    bucket = struct("load_ts", "source_file", expr(LINE_SLICE_EXPR))
    has_id = col("vehicle_id").isNotNull()
    vehicles_with_previous = with_previous(
        vehicles.filter(has_id), "vehicle_id", LANDING_ORDER, VEHICLE_ATTRIBUTES, bucket
    )
    return find_issues(vehicles_with_previous, ROW_ISSUES | CHANGE_ISSUES).unionByName(
        find_issues(vehicles.filter(~has_id), ROW_ISSUES)
    )


def vehicle_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema-valid vehicle rows that fail quality checks. The upsert still applies them."""
    return audit_vehicles(read_table(spark, data_dir, "vehicles"))


def find_unmatched_ids(
    telemetry: DataFrame, maintenance: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find ids missing from the vehicle master (``unregistered``) or telemetry (``silent``)."""
    id_sources = [
        telemetry.selectExpr("vehicle_id", "true AS is_reading", "event_ts"),
        maintenance.selectExpr("vehicle_id", "true AS is_order"),
        vehicles.selectExpr("vehicle_id", "true AS is_master"),
    ]
    reading_count = count("is_reading")
    issue = when(count("is_master") == 0, "unregistered").when(
        reading_count == 0, "silent"
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_sources)
        .filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            issue.alias("issue"),
            reading_count.alias("readings"),
            count("is_order").alias("order_rows"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .filter("issue IS NOT NULL")
    )


def vehicle_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that lack a master record or telemetry and so never reach the alert list."""
    return find_unmatched_ids(
        *read_tables(spark, data_dir, "telemetry", "maintenance", "vehicles")
    )


def summarize_late_arrivals(telemetry: DataFrame) -> DataFrame:
    """Summarize ingestion delay and the number of earlier vehicle-days restated per load date."""
    delay = col("delay")
    restated_date = when(col("event_date") < col("load_date"), col("event_date"))
    return (
        telemetry.select(
            "vehicle_id",
            event_date(),
            to_date("load_ts").alias("load_date"),
            (col("load_ts") - col("event_ts")).alias("delay"),
        )
        .groupBy("load_date")
        .agg(
            count("*").alias("readings"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay < expr("INTERVAL 0 SECONDS")).alias("clock_ahead"),
            count_if(delay > expr("INTERVAL 1 HOUR")).alias("over_one_hour"),
            # Null the id of on-time readings so partial aggregation reduces them to one row a day.
            count_distinct(
                when(restated_date.isNotNull(), col("vehicle_id")), restated_date
            ).alias("restated_days"),
            interval_seconds(F.max(delay)).alias("max_delay_seconds"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving readings by load date."""
    return summarize_late_arrivals(read_table(spark, data_dir, "telemetry"))
