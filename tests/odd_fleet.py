"""Generate a small, low-cardinality fleet dataset with frequent ties, nulls and boundary values.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from axlehouse.schemas import VEHICLE_SCHEMA, WORK_ORDER_SCHEMA
from tests.support import make_stage_lines

# Daylight saving time starts overnight in the test session's time zone, skipping an hour.
START = datetime(2025, 3, 8, 22)
IDS = ["A"] * 6 + ["B", "B", "C", "D", "a", " A", "", "É", "\U0001f69a", "Ａ", None]
CODES = ["K1", "K1", "K2", "K3", "K4", "K5", "k1", "", None]


def generate_edge_case_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    draw = random.Random(seed)
    telemetry = [_random_reading(draw) for _ in range(2500)]
    return {
        "telemetry": telemetry + draw.choices(telemetry, k=300),
        "telemetry_raw": [
            {
                "data": draw.choice([_random_document(draw)] * 30 + [None]),
                "load_ts": _random_load_time(draw),
            }
            for _ in range(400)
        ],
        "vehicles": _with_landing_metadata(
            draw, [_random_vehicle(draw) for _ in range(120)]
        ),
        "maintenance": _with_landing_metadata(draw, [_order(draw) for _ in range(250)]),
        "csv_stage": _random_csv_stage(draw),
        "json_stage": [
            line
            for name in (
                "telemetry_batch.json",
                "x/telemetry_batch/2.json",
                "telemetry_batch.tmp",
            )
            for line in make_stage_lines(
                name,
                [_random_document(draw) for _ in range(200)],
                _random_load_time(draw),
            )
        ],
        "work_types": [
            {"work_type": "Thermostat swap", "component": "cooling"},
            {"work_type": "Caliper swap", "component": "brakes"},
            {"work_type": "Periodic check", "component": None},
        ],
        "task_runs": [
            {
                "task_name": task,
                "batch_id": n,
                "scheduled_time": _random_load_time(draw),
                "run_state": "X",
            }
            for task in ("b", "a", "B")
            for n in range(15)
        ],
    }


def _random_load_time(draw: random.Random) -> datetime:
    return START + timedelta(
        days=draw.choice([-9, 0, 1, 7]), minutes=draw.choice([0, 1, 30, 270])
    )


def _random_reading(draw: random.Random) -> dict:
    event_ts = START + timedelta(
        days=draw.choice([0] * 8 + [1, 2, 3, 5, 7, 8, 14, 15, 16, -9000]),
        minutes=10 * draw.randrange(36),
        microseconds=draw.choice([0, 0, 0, 0, 1]),
    )
    return {
        "vehicle_id": draw.choice([*IDS, "unregistered"]),
        "event_ts": draw.choice([event_ts] * 60 + [None]),
        "gps_lat": draw.choice(
            [0.0, 0.0015, -0.0005, 0.0045, 12.5, 12.5012, 90.0, 91.0, None]
        ),
        "gps_lon": draw.choice(
            [0.0, 0.0015, -0.0005, 0.0025, 77.0, -180.0, 180.0, None]
        ),
        "speed_kmph": draw.choice([0.0, 0.0, 0.0, 40.5, 80.25, -1.0, None]),
        "engine_temp_c": draw.choice(
            [88.5] * 9 + [0.0, 105.0, 105.25, 150.0, 215.0, None]
        ),
        "rpm": draw.choice([0, 700, 1500, None]),
        "fuel_pct": draw.choice(
            [40.1, 60.1] * 6 + [0.0, 14.75, 15.0, 20.1, 100.0, 127.5, None]
        ),
        "coolant_ok": draw.choice([True, True, True, False, None]),
        "dtc_codes": draw.choice(
            [[], [], None, draw.choices(CODES, k=draw.randrange(1, 6))]
        ),
        "harsh_braking": draw.choice([True, False, None]),
        "load_ts": event_ts + timedelta(hours=draw.choice([0, 0, 1, 30, -1])),
    }


def _random_document(draw: random.Random) -> str:
    reading = _random_reading(draw)
    iso_ts = reading["event_ts"] and reading["event_ts"].isoformat(draw.choice("T "))
    document = {
        **{
            key: value
            for key, value in reading.items()
            if not key.endswith(("_ts", "lat", "lon"))
        },
        draw.choice(["event_ts", "timestamp"]): iso_ts
        and iso_ts + draw.choice(["", "Z", "+05:30"]),
        "gps": draw.choice(
            [{"lat": reading["gps_lat"], "lon": "77.5"}, "none", {"lat": "no fix"}]
        ),
    }
    if draw.random() < 0.3:
        key, values = draw.choice(
            [
                ("rpm", [1200.5, -0.5, "700.49", "", "1,200", True, [1]]),
                ("fuel_pct", ["12.5", "1e1", "NaN", {"raw": 1}]),
                ("harsh_braking", [1, 0, "YES", "no", "True", 2, "on"]),
                ("event_ts", [None, 1741471200, "2025-02-30T10:00:00", "2025", "noon"]),
                ("vehicle_id", [12345, 'say "hi"']),
                ("dtc_codes", ["K1;K2", 7, {"b": 1, "a": [None]}, ["é"]]),
                ("RPM", ["ignored"]),
            ]
        )
        document[key] = draw.choice(values)
    text = json.dumps(document)
    duplicate_key_json = '{"x": 1, "x": [], "rpm": "7"}'
    edge_cases = [
        text[:40],
        f"[{text}]",
        f"{text} x",
        duplicate_key_json,
        "{}",
        "42",
        "",
        " ",
    ]
    return draw.choice([text] * 40 + edge_cases)


def _random_vehicle(draw: random.Random) -> dict:
    return {
        "vehicle_id": draw.choice([*IDS, "silent", "  "]),
        "vin": draw.choice([None] * 30 + ["v1", " V1 ", "V2", "é", "É", ""]),
        "registration_no": draw.choice([None] * 30 + ["R1", "r1", "V1", " ", ""]),
        "make": draw.choice(["M"] * 4 + ["N", None]),
        "model": draw.choice(["007"] * 4 + ['Box 20"', None]),
        "year": draw.choice([2020] * 20 + [1899, 1900, 2026, 2027, None]),
        "depot": draw.choice(["North"] * 3 + ["Yard, 2", "north ", None]),
        "status": draw.choice(["IN_SERVICE"] * 8 + ["RETIRED", None]),
        "odometer_km": draw.choice([1000] * 6 + [0, 2500, -1, None]),
        "fuel_type": "LNG",
        "last_updated": draw.choice([date(2025, 3, 1)] * 4 + [date(2025, 3, 15), None]),
    }


def _order(draw: random.Random) -> dict:
    service_date = START.date() + timedelta(
        days=draw.choice([-68, -37, -7, -1, 0, 1, 2, 7, 8, 15])
    )
    return {
        "work_order_id": draw.choice(
            [f"W{draw.randrange(200)}"] * 8 + ["W0", "", None]
        ),
        "vehicle_id": draw.choice([*IDS, "walk-in"]),
        "service_date": draw.choice([service_date] * 15 + [None]),
        "work_type": draw.choice(
            ["Thermostat swap"] * 3 + ["Periodic check", "check ", None]
        ),
        "technician": draw.choice(["T1", "T1", "t1", None]),
        "labour_hours": draw.choice([0.5, 2.25, None]),
        "parts_cost_inr": draw.choice(
            [Decimal(100), Decimal(-40), Decimal(10**20), None]
        ),
        "downtime_hours": draw.choice(
            [0.0, 1.5, 1.5, 24.0, 23.9999, 200.0, 8761.0, None]
        ),
        "notes": draw.choice(["", None, 'a 3/4" hose, \\ "new"', " façade "]),
    }


def _with_landing_metadata(draw: random.Random, rows: list[dict]) -> list[dict]:
    line_numbers = draw.sample(range(2, 1000), len(rows))
    return [
        {
            **row,
            "load_ts": _random_load_time(draw),
            "source_file": draw.choice("fgF"),
            "line_no": line_no,
        }
        for row, line_no in zip(rows, line_numbers)
    ]


def _random_csv_line(draw: random.Random, record: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, date):
            return value.strftime(
                draw.choice(["%Y-%m-%d"] * 5 + ["%d-%m-%Y"] * 5 + ["%Y/%m/%d"])
            )
        if isinstance(value, Decimal):
            return f"{value}{draw.choice(['', '.5', '.49'])}"
        if isinstance(value, str):
            return value if value.isalnum() else '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else draw.choice([str(value)] * 20 + ["many", '"1,200"', '""'])
        )

    line = ",".join(format_field(value) for value in record.values())
    malformed_lines = [line + ",extra", line[:9], '"' + line, "", "  "]
    return draw.choice([line] * 30 + malformed_lines) + draw.choice(["\r", "\r", ""])


def _random_csv_stage(draw: random.Random) -> list[dict]:
    row_counts = {"_1.csv": 60, "_2.csv": 60, "/x.csv": 20, ".CSV": 5, ".csv": 0}
    lines = []
    for prefix, schema, make_record in (
        ("vehicles_master", VEHICLE_SCHEMA, _random_vehicle),
        ("maintenance_log", WORK_ORDER_SCHEMA, _order),
    ):
        for suffix, row_count in row_counts.items():
            records = [
                _random_csv_line(draw, make_record(draw)) for _ in range(row_count)
            ]
            lines += make_stage_lines(
                prefix + suffix,
                [",".join(schema.names), *records],
                _random_load_time(draw),
            )
    return lines
