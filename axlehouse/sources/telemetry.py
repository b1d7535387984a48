"""Parse raw telemetry JSON documents into typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StringType, StructType

from axlehouse.functions.documents import (
    IS_WELL_FORMED,
    is_too_deep,
    json_value,
    may_be_truncated,
    with_parsed_json,
    with_plain_object,
    truncate_to_limits,
)
from axlehouse.schemas import READING_SCHEMA
from axlehouse.sources.formats import convert_fields

# Top-level JSON keys and the types that trackers usually send.
EXPECTED_JSON_TYPES = {
    "vehicle_id": "string",
    "event_ts": "string",
    "timestamp": "string",
    "gps": "struct<lat double, lon double>",
    "speed_kmph": "double",
    "engine_temp_c": "double",
    "rpm": "bigint",
    "fuel_pct": "double",
    "coolant_ok": "boolean",
    "dtc_codes": "variant",
    "harsh_braking": "boolean",
}

# JSON paths for columns that do not map directly to a key of the same name. The first non-null
# value is used; legacy firmware sends the event time as "timestamp".
JSON_PATH_OVERRIDES = {
    "event_ts": ("event_ts", "timestamp"),
    "gps_lat": ("gps.lat",),
    "gps_lon": ("gps.lon",),
}


def parse_documents(
    documents_df: DataFrame,
    schema: StructType = READING_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract the columns of ``schema`` from the JSON documents in the ``data`` column.

    Keys are case-sensitive. Missing keys and JSON nulls yield null, as do all keys of a non-object
    document. Numbers and booleans may be sent as strings. Malformed JSON is rejected as
    ``bad_json``, and documents with a requested value that cannot be cast as ``bad_value``.
    Document size is unrestricted, but Spark limits nesting depth (``too_deep``) and the length of
    extracted strings (``too_long``); see ``functions.documents``.

    Nearly all documents match the expected types and are parsed directly. Only the rest are
    reparsed as variants, with their numbers and booleans cast via strings.
    """
    keys = [
        path.split(".")[0] for name in schema.names for path in _get_json_paths(name)
    ]
    df = documents_df.withColumn("_json", expr(truncate_to_limits("data")))
    df = with_plain_object(df, "_json", {key: EXPECTED_JSON_TYPES[key] for key in keys})
    truncation_checks = [
        may_be_truncated(f"get_json_object(_json, '$.{field.name}')")
        for field in schema
        if field.dataType == StringType()
    ]
    reject_reason_sql = f"""
        CASE WHEN _plain IS NULL AND {is_too_deep("data")} THEN 'too_deep'
             WHEN _plain IS NULL AND NOT {IS_WELL_FORMED} THEN 'bad_json'
             WHEN _json <> data AND ({" OR ".join(truncation_checks) or "false"}) THEN 'too_long' END
    """
    df = convert_fields(
        with_parsed_json(df, "if(_plain IS NULL, _json, NULL)"),
        schema,
        texts={name: _extract_text_sql(name) for name in schema.names},
        problem=reject_reason_sql,
        record="data",
        keep=[*keep, "_plain"],
        round_to_whole=True,
    )
    numeric_and_boolean_cols = {
        name: coalesce(f"_plain.{_get_json_paths(name)[0]}", name)
        for name in schema.names
        if EXPECTED_JSON_TYPES.get(name) not in ("string", "variant")
    }
    return df.withColumns(numeric_and_boolean_cols).drop("_plain")


def _get_json_paths(column: str) -> tuple[str, ...]:
    return JSON_PATH_OVERRIDES.get(column, (column,))


def _extract_text_sql(column: str) -> str:
    """Build SQL that extracts the column's value as a string.

    Numeric and boolean columns yield null for documents that match the expected types.
    """
    match EXPECTED_JSON_TYPES.get(column):
        case "string":
            # The two parsers serialize numbers and objects differently, so use only one.
            return f"coalesce({', '.join(f'_partial.{path}' for path in _get_json_paths(column))})"
        case "variant":
            # Variants sort object keys, so extract the rare values with objects from the JSON text.
            value = f"coalesce(_plain.{column}, {json_value(column)})"
            return f"""
                CASE WHEN contains(schema_of_variant({value}), 'OBJECT')
                     THEN get_json_object(_json, '$.{column}')
                     WHEN NOT is_variant_null({value}) THEN to_json({value}) END
            """
        case _:
            return json_value(_get_json_paths(column)[0], "string")
