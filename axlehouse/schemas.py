"""Explicit schema definitions. Schemas are never inferred, and all columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source system record schemas. CSV fields are mapped to these columns by position.
VEHICLE_SCHEMA = schema_of(
    vehicle_id=_STRING,
    vin=_STRING,
    registration_no=_STRING,
    make=_STRING,
    model=_STRING,
    year=_LONG,
    depot=_STRING,
    status=_STRING,
    odometer_km=_LONG,
    fuel_type=_STRING,
    last_updated=_DATE,
)
WORK_ORDER_SCHEMA = schema_of(
    work_order_id=_STRING,
    vehicle_id=_STRING,
    service_date=_DATE,
    work_type=_STRING,
    technician=_STRING,
    labour_hours=_DOUBLE,
    parts_cost_inr=DecimalType(38, 0),
    downtime_hours=_DOUBLE,
    notes=_STRING,
)
DOCUMENT_SCHEMA = schema_of(data=_STRING)

VEHICLE_ATTRIBUTES = VEHICLE_SCHEMA.names[1:]

# Sensor fields extracted from a telemetry document for reporting.
READING_SCHEMA = schema_of(
    vehicle_id=_STRING,
    event_ts=_TIMESTAMP_NTZ,
    speed_kmph=_DOUBLE,
    engine_temp_c=_DOUBLE,
    rpm=_LONG,
    fuel_pct=_DOUBLE,
    harsh_braking=_BOOLEAN,
)

# Processed readings are partitioned by event date.
DATED_READING_SCHEMA = schema_of(READING_SCHEMA, event_date=_DATE)


def _build_wide_reading_schema(fault_codes_type: DataType) -> StructType:
    return schema_of(
        vehicle_id=_STRING,
        event_ts=_TIMESTAMP_NTZ,
        gps_lat=_DOUBLE,
        gps_lon=_DOUBLE,
        speed_kmph=_DOUBLE,
        engine_temp_c=_DOUBLE,
        rpm=_LONG,
        fuel_pct=_DOUBLE,
        coolant_ok=_BOOLEAN,
        dtc_codes=fault_codes_type,
        harsh_braking=_BOOLEAN,
    )


# The full tracker payload. The snapshot stores fault codes of any structure as a JSON string.
WIDE_READING_SCHEMA = _build_wide_reading_schema(ArrayType(_STRING))
SNAPSHOT_READING_SCHEMA = _build_wide_reading_schema(_STRING)

# Load time and source of each row. Sorting by these columns, in order, puts the oldest rows first.
LANDING_METADATA_SCHEMA = schema_of(
    load_ts=_TIMESTAMP_NTZ, source_file=_STRING, line_no=_LONG
)
LANDING_ORDER = LANDING_METADATA_SCHEMA.names

# Columns that a load adds to each record: landing metadata, file arrival time and load ID.
LOAD_METADATA_SCHEMA = schema_of(
    LANDING_METADATA_SCHEMA, arrived_at=_TIMESTAMP_NTZ, load_id=_STRING
)

STAGE_LINE_SCHEMA = schema_of(
    file_path=_STRING, line_no=_LONG, line_text=_STRING, arrived_at=_TIMESTAMP_NTZ
)

# Optional struct on rows being written to a table. Rows where it is non-null are quarantined.
REJECT_COLUMN = "_reject"
REJECT_SCHEMA = schema_of(reason=_STRING, column_name=_STRING, record=_STRING)

LOADED_FILE_SCHEMA = schema_of(
    file_path=_STRING,
    load_id=_STRING,
    status=_STRING,
    rows_parsed=_LONG,
    rows_loaded=_LONG,
    rows_rejected=_LONG,
)
TASK_RUN_SCHEMA = schema_of(
    task_name=_STRING,
    batch_id=_LONG,
    scheduled_time=_TIMESTAMP_NTZ,
    completed_time=_TIMESTAMP_NTZ,
    run_state=_STRING,
    input_rows=_LONG,
)

# Tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "csv_stage": STAGE_LINE_SCHEMA,
    "json_stage": STAGE_LINE_SCHEMA,
    "vehicles": schema_of(VEHICLE_SCHEMA, LANDING_METADATA_SCHEMA),
    "maintenance": schema_of(WORK_ORDER_SCHEMA, LANDING_METADATA_SCHEMA),
    "telemetry_raw": schema_of(DOCUMENT_SCHEMA, load_ts=_TIMESTAMP_NTZ),
    "telemetry": schema_of(WIDE_READING_SCHEMA, load_ts=_TIMESTAMP_NTZ),
    "task_runs": TASK_RUN_SCHEMA,
    "work_types": schema_of(work_type=_STRING, component=_STRING),
}
