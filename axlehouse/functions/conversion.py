"""Strict casts from strings to typed values, shared by CSV fields and JSON values.

Spark's built-in casts are too lenient for ingestion: they accept ``12d`` as a number and ``2025``
as a date. Each conversion therefore validates the format first and returns null on a mismatch.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from axlehouse.functions.sql_text import literal

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST_DATE = rf"(\d\d)-(\d\d)-({_YEAR})"
_ISO_TIME = (
    rf"({_ISO_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?"
)


def try_convert_sql(
    expr: str, data_type: DataType, round_to_integer: bool = False
) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, or null if invalid.

    Dates are ``yyyy-MM-dd`` or ``dd-MM-yyyy``. Timestamps are ISO 8601, and ``timestamp_ntz`` drops
    the zone suffix. Decimals round half away from zero; integers only with ``round_to_integer``.
    """
    type_name = data_type.simpleString()
    cast_expr = f"try_cast({expr} AS {type_name})"
    match data_type:
        case StringType():
            return expr
        case BooleanType():
            return _if_matches(expr, "(?i)true|false|yes|no|1|0", cast_expr)
        case IntegralType() if round_to_integer:
            rounded = f"try_cast({expr} AS decimal(38, 0))"
            return _if_matches(expr, _NUMBER, f"try_cast({rounded} AS {type_name})")
        case IntegralType():
            return _if_matches(expr, _INTEGER, cast_expr)
        case FractionalType():
            return _if_matches(expr, _NUMBER, cast_expr)
        case DateType():
            iso_date = f"regexp_replace({expr}, {_anchored_pattern(_DAY_FIRST_DATE)}, '$3-$2-$1')"
            return f"try_cast(regexp_extract({iso_date}, {_anchored_pattern(_ISO_DATE)}, 0) AS date)"
        case TimestampNTZType():
            return f"try_cast(regexp_extract({expr}, {_anchored_pattern(_ISO_TIME)}, 1) AS {type_name})"
        case TimestampType():
            return _if_matches(expr, _ISO_TIME, cast_expr)
    raise TypeError(f"text cannot be loaded into a column of type {type_name}")


def _anchored_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def _if_matches(expr: str, pattern: str, value: str) -> str:
    return f"CASE WHEN {expr} RLIKE {_anchored_pattern(pattern)} THEN {value} END"
