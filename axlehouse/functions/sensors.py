"""Valid ranges for tracker sensor values and event timestamps."""

MAX_PLAUSIBLE_TEMP_C = 150
FULL_TANK_PCT = 100

# An event timestamp older than this at load time, or in the future, indicates a bad device clock.
MAX_DELAY_DAYS = 365
HAS_VALID_EVENT_TS = (
    f"(event_ts BETWEEN load_ts - INTERVAL {MAX_DELAY_DAYS} DAYS AND load_ts)"
)

# An out-of-range value indicates a sensor fault rather than a vehicle problem.
SENSOR_RANGES = {
    "speed_kmph": (0, 200),
    "engine_temp_c": (0, MAX_PLAUSIBLE_TEMP_C),
    "rpm": (0, 10_000),
    "fuel_pct": (0, FULL_TANK_PCT),
}
SENSORS = tuple(SENSOR_RANGES)


def in_range(*sensors: str) -> str:
    """Build a SQL predicate that checks that all ``sensors`` are within their valid ranges."""
    return " AND ".join(
        "{} BETWEEN {} AND {}".format(s, *SENSOR_RANGES[s]) for s in sensors
    )
