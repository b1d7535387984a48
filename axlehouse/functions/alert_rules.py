"""Threshold rules for flagging readings and raising daily vehicle alerts.

The rules are SQL strings, so DataFrame jobs and published views share one definition.
"""

from dataclasses import dataclass

# Aggregates per vehicle and day that the alert conditions reference.
DAILY_AGGREGATES = (
    "max(engine_temp_c) AS max_engine_temp_c",
    "min(fuel_pct) AS min_fuel_pct",
    "count_if(harsh_braking) AS harsh_braking_events",
)


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds for engine temperature, fuel level and daily harsh braking events."""

    max_temp_c: float = 105
    min_fuel_pct: float = 15
    harsh_brakings: int = 4

    @property
    def is_hot(self) -> str:
        """SQL predicate that flags a reading with a high engine temperature."""
        return f"engine_temp_c > {self.max_temp_c}"

    @property
    def is_low_on_fuel(self) -> str:
        """SQL predicate that flags a reading with a low fuel level."""
        return f"fuel_pct < {self.min_fuel_pct}"

    @property
    def day_conditions(self) -> dict[str, str]:
        """SQL predicates on the daily aggregates, keyed by alert type, highest priority first."""
        return {
            "High Temp": f"max_engine_temp_c > {self.max_temp_c}",
            "Low Fuel": f"min_fuel_pct < {self.min_fuel_pct}",
            "Harsh Braking": f"harsh_braking_events >= {self.harsh_brakings}",
        }

    @property
    def alert_type(self) -> str:
        """SQL expression for a vehicle-day's highest-priority alert, or null if it has none."""
        return f"coalesce({self._types_met})"

    @property
    def alert_types(self) -> str:
        """SQL expression for the array of all alerts triggered on a vehicle-day."""
        return f"array_compact(array({self._types_met}))"

    @property
    def _types_met(self) -> str:
        return ", ".join(
            f"if({cond}, '{name}', NULL)" for name, cond in self.day_conditions.items()
        )


DEFAULT_RULES = AlertRules()
