"""Thresholds that decide validity, outliers, plausibility and quarantine.

All ranges are inclusive. The defaults are the published trip-quality rules;
pass a different ``Rules`` to any transform to tighten or loosen them.
"""

from __future__ import annotations

from dataclasses import dataclass

SERVICES = ("yellow", "green")

# Accepted season labels, in calendar order of their first month.
SEASONS = ("winter", "spring", "summer", "fall")

# Stages of a month's load, in the order they run.
STAGES = ("ingestion", "bronze", "silver", "gold")

# Quarantine reasons in priority order: a trip gets the first that applies.
QUARANTINE_REASONS = (
    "invalid_trip",
    "unmapped_zone",
    "implausible_fare",
    "outlier_trip_duration",
    "outlier_trip_distance",
    "outlier_total_amount",
    "zero_distance",
)


@dataclass(frozen=True)
class Rules:
    max_duration_seconds: int = 86400
    max_distance: float = 100.0
    max_total_amount: float = 1000.0
    outlier_minutes: float = 240.0
    outlier_distance: float = 60.0
    outlier_total_amount: float = 300.0
    max_plausible_fare: float = 750.0
    max_plausible_total: float = 1000.0


DEFAULT_RULES = Rules()
