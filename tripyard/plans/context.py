"""The parameters of one scheduled run: which services and months are in
scope, the version of the transformation logic, the clock and the lakehouse
root. Every planning and refresh job takes one."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class RunContext:
    services: tuple[str, ...] = ("yellow", "green")
    start_year: int = 2022
    end: tuple[int, int] = (2024, 12)
    audit_months: int = 12
    version: str = "sha-7f0a3b8"
    now: datetime = field(default_factory=lambda: datetime(2025, 1, 6, 6, 0, 0, tzinfo=timezone.utc))
    root: str = "/lakehouse/trips"
    dag_id: str = "trip_lakehouse_refresh"
    run_id: str = "scheduled__2025-01-06T06:00:00+00:00"


DEFAULT_CONTEXT = RunContext()
