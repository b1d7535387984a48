"""Helpers for building small test tables and comparing results. All values are synthetic."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from axlehouse import specifications
from axlehouse.schemas import TABLE_SCHEMAS

MONDAY = datetime(2025, 1, 6)
_line_numbers = count(2)


def at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def day(offset: int) -> date:
    return at(days=offset).date()


def reading(vehicle_id="A", event_ts=MONDAY, **values) -> dict:
    return {
        "vehicle_id": vehicle_id,
        "event_ts": event_ts,
        "load_ts": at(days=60),
        **values,
    }


def _with_landing_metadata(values: dict) -> dict:
    return {
        "load_ts": MONDAY,
        "source_file": "f.csv",
        "line_no": next(_line_numbers),
        **values,
    }


def vehicle(vehicle_id="A", **values) -> dict:
    """Build a vehicle row with landing metadata. On a load time tie, the row built later is newer."""
    return _with_landing_metadata({"vehicle_id": vehicle_id, **values})


def make_work_order(work_order_id=None, vehicle_id="A", cost=None, **values) -> dict:
    cost = None if cost is None else Decimal(cost)
    return _with_landing_metadata(
        {
            "work_order_id": work_order_id,
            "vehicle_id": vehicle_id,
            "parts_cost_inr": cost,
            **values,
        }
    )


def make_stage_lines(file_path: str, lines: list[str], arrived_at=MONDAY) -> list[dict]:
    return [
        {
            "file_path": file_path,
            "line_no": line_no,
            "line_text": text,
            "arrived_at": arrived_at,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` with the schema of ``table_name``; missing columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Append one Parquet file to each given table. Other tables are created empty if missing."""
    for name in TABLE_SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
            temp_path = path / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(table, temp_path)
            temp_path.rename(path / temp_path.name[1:])
    return str(data_dir)


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def bytes_shuffled(spark) -> int:
    """Return the cumulative shuffle write bytes across all stages of the session."""
    return _totals(spark).totalShuffleWrite()


def bytes_read(spark) -> int:
    """Return the cumulative input bytes across all stages of the session."""
    return _totals(spark).totalInputBytes()


def _totals(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head()


def _sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [non_floats, [round(value, 6) for value in row if isinstance(value, float)]]


def to_sorted_tuples(data, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: ([value is None for value in row], _sort_key(row))
    )


def assert_rows(
    actual, expected: list[tuple], *columns: str, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual_rows = to_sorted_tuples(actual, *columns)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows):
        for a, b in zip(left, right, strict=True):
            if isinstance(a, float) and b is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance), (
                    left,
                    right,
                )
            else:
                assert a == b, (left, right)


def assert_meets_specification(job_name: str, result, data_dir) -> int:
    """Assert that columns, types and rows match the job's reference SQL; return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, specifications.statement(job_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_tuples(expected))
    return actual.num_rows
