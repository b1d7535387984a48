"""Build a cleaned copy of the telemetry. The warehouse tables retain the original values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    struct,
    to_json,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

from axlehouse.functions.sensors import (
    FULL_TANK_PCT,
    MAX_DELAY_DAYS,
    SENSOR_RANGES,
    in_range,
)
from axlehouse.schemas import READING_SCHEMA, REJECT_COLUMN, schema_of
from axlehouse.sources.datasets import read_table
from axlehouse.sources.tables import AppendTable
from axlehouse.storage import new_work_folder

CLEAN_READING_SCHEMA = schema_of(READING_SCHEMA, changed_columns=StringType())

# Reject reasons and their SQL predicates. The first matching reason is reported.
REJECT_CONDITIONS = {
    "missing_id": "coalesce(trim(vehicle_id), '') = ''",
    "undated": "event_ts IS NULL",
    "clock_ahead": "event_ts > load_ts",
    "clock_behind": f"event_ts < load_ts - INTERVAL {MAX_DELAY_DAYS} DAYS",
}

# Treat rpm and fuel_pct as swapped when each is plausible for the other sensor but not its own.
_IS_SWAPPED = f"""
    rpm BETWEEN 1 AND {FULL_TANK_PCT} AND fuel_pct % 1 = 0
    AND (fuel_pct = 0 OR fuel_pct > {FULL_TANK_PCT} AND fuel_pct <= {SENSOR_RANGES["rpm"][1]})
"""


def clean_telemetry(telemetry_df: DataFrame) -> DataFrame:
    """Normalise vehicle IDs, correct swapped rpm and fuel, and null out-of-range sensor values.

    ``changed_columns`` lists the modified columns. Nulls are not imputed and duplicates are kept.
    Readings matching ``REJECT_CONDITIONS`` get a reject struct with all original values as JSON.
    """
    is_swapped = expr(_IS_SWAPPED)
    reject_reason = coalesce(
        *(when(expr(condition), name) for name, condition in REJECT_CONDITIONS.items())
    )
    original_json = to_json(
        struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    reject_struct = struct(
        reject_reason.alias("reason"),
        expr("string(NULL) AS column_name"),
        original_json.alias("record"),
    )
    range_checked_cols = ("speed_kmph", "engine_temp_c", "fuel_pct")
    changed_cols = (
        expr(f"if({name} <=> sent.{name}, NULL, '{name}')")
        for name in READING_SCHEMA.names
    )
    return (
        telemetry_df.withColumns(
            {
                "sent": struct(*READING_SCHEMA.names),
                REJECT_COLUMN: when(reject_reason.isNotNull(), reject_struct),
                "vehicle_id": translate(
                    trim("vehicle_id"), ascii_lowercase, ascii_uppercase
                ),
                "rpm": when(is_swapped, col("fuel_pct").try_cast("long")).otherwise(
                    col("rpm")
                ),
                "fuel_pct": when(is_swapped, col("rpm")).otherwise(col("fuel_pct")),
            }
        )
        .withColumns(
            {name: when(expr(in_range(name)), col(name)) for name in range_checked_cols}
        )
        .withColumn("changed_columns", nullif(concat_ws(",", *changed_cols), lit("")))
        .select(*CLEAN_READING_SCHEMA.names, REJECT_COLUMN)
    )


def clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the cleaned table, quarantining rows with an invalid ID or timestamp."""
    telemetry_df = read_table(spark, data_dir, "telemetry")
    output = output or new_work_folder(spark, "cleaning")
    table = AppendTable(spark, f"{output}/telemetry_clean", CLEAN_READING_SCHEMA)
    with table.rebuild() as staging_table:
        staging_table.write(clean_telemetry(telemetry_df))
        staging_table.expect_rows(telemetry_df.count())
    return table.read()
