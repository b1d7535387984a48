"""Date and ``timestamp_ntz`` arithmetic that avoids session time zone conversions."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, localtimestamp, to_date, trunc


def event_date() -> Column:
    """Return the date of a reading's ``event_ts``."""
    return to_date("event_ts").alias("event_date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week").alias("week_start")


def timestamp_ntz_or_now(ts: datetime | None = None) -> Column:
    """Return ``ts`` as a ``timestamp_ntz`` literal, defaulting to the query start time."""
    return localtimestamp() if ts is None else lit(ts.isoformat()).cast("timestamp_ntz")


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return interval.cast("decimal(24, 6)").cast("double")


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp_col``."""
    elapsed = f"CAST({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
    return expr(f"{elapsed} DIV {int(width.total_seconds())}")
