"""The reporting layer: two dimensions, three facts and the alert list.

Each is defined once, as a SQL statement over named inputs. The same statement can be run against
DataFrames or published as a catalog view, which reflects its source tables at query time.
"""

from pyspark.sql import DataFrame, SparkSession

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.clock import event_date
from axlehouse.functions.masking import ANALYST, mask_for_role
from axlehouse.plans.vehicles import get_current_attributes, current_vehicles
from axlehouse.sources.datasets import read_table, read_tables

# The columns of the vehicle dimension, in the order in which reports expect them.
DIM_VEHICLE_COLUMNS = (
    "vehicle_id",
    "vin",
    "registration_no",
    "make",
    "model",
    "year",
    "depot",
    "fuel_type",
    "odometer_km",
    "status",
    "last_updated",
)

# Sensors in the daily fact, mapped to the aggregate (min or max) reported alongside the average.
SENSOR_EXTREMES = {"speed_kmph": "max", "engine_temp_c": "max", "fuel_pct": "min"}


def build_view_statements(rules: AlertRules = DEFAULT_RULES) -> dict[str, str]:
    """Return the six SQL templates by view name. Placeholders refer to tables or earlier views."""
    return {
        "dim_vehicle": f"""
            SELECT {", ".join(DIM_VEHICLE_COLUMNS)}
            FROM {{vehicles_processed}}
        """,
        "fct_telemetry": f"""
            SELECT vehicle_id, event_ts, event_date,
                   speed_kmph, engine_temp_c, fuel_pct, rpm, harsh_braking,
                   if({rules.is_hot}, 1, 0) AS high_temp_flag,
                   if({rules.is_low_on_fuel}, 1, 0) AS low_fuel_flag
            FROM {{telemetry_processed}}
        """,
        "fct_telemetry_daily": f"""
            SELECT vehicle_id, event_date, {_sensor_aggregates_sql()},
                   count_if(harsh_braking) AS harsh_braking_events,
                   count_if({rules.is_hot}) AS high_temp_events
            FROM {{telemetry_processed}}
            GROUP BY ALL
        """,
        "fct_maintenance": """
            SELECT work_order_id, vehicle_id, service_date, work_type, technician,
                   labour_hours, downtime_hours, parts_cost_inr, notes
            FROM {maintenance_processed}
        """,
        "dim_date": """
            SELECT day AS date_key, year(day) AS year, month(day) AS month,
                   date_format(day, 'MMM') AS month_name, quarter(day) AS quarter,
                   date_format(day, 'EEE') AS day_name, trunc(day, 'week') AS week_start
            FROM (SELECT event_date AS day FROM {telemetry_processed}
                  UNION DISTINCT SELECT service_date FROM {maintenance_processed})
            WHERE day IS NOT NULL
        """,
        # Aggregate to one row per vehicle before the join. An alert with a null date ranks first,
        # since it may be the most recent.
        "vw_active_alerts": f"""
            WITH days AS (
                SELECT vehicle_id, event_date, {rules.alert_type} AS alert_type
                FROM {{fct_telemetry_daily}}
            ), alerts AS (
                SELECT vehicle_id, max(struct(event_date IS NULL, event_date, alert_type)) AS latest
                FROM days WHERE alert_type IS NOT NULL GROUP BY vehicle_id
            )
            SELECT vehicle_id, depot, make, model, latest.alert_type, latest.event_date
            FROM alerts JOIN {{dim_vehicle}} USING (vehicle_id)
        """,
    }


def _sensor_aggregates_sql() -> str:
    return ", ".join(
        f"{agg_func}({sensor}) AS {agg_func}_{sensor}"
        for sensor, extreme_func in SENSOR_EXTREMES.items()
        for agg_func in ("avg", extreme_func)
    )


def evaluate_view(
    name: str, rules: AlertRules = DEFAULT_RULES, **inputs: DataFrame
) -> DataFrame:
    """Run the SQL for view ``name`` against DataFrames passed by placeholder name."""
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(build_view_statements(rules)[name], **inputs)


def with_event_date(telemetry: DataFrame) -> DataFrame:
    """Add an ``event_date`` column unless it already exists."""
    return (
        telemetry
        if "event_date" in telemetry.columns
        else telemetry.select("*", event_date())
    )


def build_daily_fact(
    telemetry: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate speed, temperature, fuel and events per vehicle and day, keeping null keys."""
    readings = with_event_date(telemetry)
    return evaluate_view("fct_telemetry_daily", rules, telemetry_processed=readings)


def build_alert_list(
    daily_fact: DataFrame, vehicles: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest alert for each current vehicle. Later alert-free days do not clear it."""
    return evaluate_view(
        "vw_active_alerts", rules, fct_telemetry_daily=daily_fact, dim_vehicle=vehicles
    )


def dim_vehicle(
    spark: SparkSession, data_dir: str, role: str | None = ANALYST
) -> DataFrame:
    """Return current vehicle attributes, with identifiers masked unless ``role`` is admin."""
    vehicles = current_vehicles(read_table(spark, data_dir, "vehicles"))
    return evaluate_view(
        "dim_vehicle", vehicles_processed=mask_for_role(vehicles, role)
    )


def fct_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its event date and its high-temperature and low-fuel flags."""
    telemetry = read_table(spark, data_dir, "telemetry")
    return evaluate_view(
        "fct_telemetry", telemetry_processed=with_event_date(telemetry)
    )


def fct_telemetry_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily telemetry aggregates for each vehicle."""
    return build_daily_fact(read_table(spark, data_dir, "telemetry"))


def fct_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged work order with its labour, downtime and cost."""
    maintenance = read_table(spark, data_dir, "maintenance")
    return evaluate_view("fct_maintenance", maintenance_processed=maintenance)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for every date with a reading or service. Gaps are not filled."""
    telemetry, maintenance = read_tables(spark, data_dir, "telemetry", "maintenance")
    return evaluate_view(
        "dim_date",
        telemetry_processed=with_event_date(telemetry),
        maintenance_processed=maintenance,
    )


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert type and date per vehicle, with its depot, make and model."""
    telemetry, vehicles = read_tables(spark, data_dir, "telemetry", "vehicles")
    return build_alert_list(
        build_daily_fact(telemetry),
        get_current_attributes(vehicles, "depot", "make", "model"),
    )
