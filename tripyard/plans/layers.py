"""Landing -> bronze -> silver -> gold as one lazy plan over the landed tables.

Layers are only written when a caller stores them; otherwise Catalyst sees the
whole chain and prunes columns and pushes filters down to the landing scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators.gold import to_gold, unify
from ..operators.silver import to_silver
from ..operators.zones import sized_for_broadcast, zone_dimension
from ..rules import DEFAULT_RULES, SERVICES, Rules
from ..session import pin_utc
from ..sources.landing import check_service, with_lineage

# The load time used when a caller gives none: the run date of the control
# records shipped with the landed tables.
DEFAULT_NOW = datetime(2025, 1, 6, 6, 0, 0, tzinfo=timezone.utc)

TRIP_TABLES = {"yellow": "yellow_tripdata", "green": "green_tripdata"}


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed or control table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Lakehouse:
    """The layers of one set of landed tables, built lazily on demand."""

    def __init__(self, spark: SparkSession, base: str, now: datetime = DEFAULT_NOW, rules: Rules = DEFAULT_RULES):
        pin_utc(spark)
        self.spark = spark
        self.base = base
        self.now = now
        self.rules = rules
        self._zones: DataFrame | None = None

    def landing(self, service: str) -> DataFrame:
        return table(self.spark, self.base, TRIP_TABLES[check_service(service)])

    def zone_lookup(self) -> DataFrame:
        return table(self.spark, self.base, "taxi_zone_lookup")

    def zones(self) -> DataFrame:
        """The zone dimension, broadcast after its size is checked."""
        if self._zones is None:
            self._zones = sized_for_broadcast(zone_dimension(self.zone_lookup()))
        return self._zones

    def bronze(self, service: str) -> DataFrame:
        return with_lineage(self.landing(service), self.now)

    def silver(self, service: str) -> DataFrame:
        return to_silver(self.bronze(service), service, self.rules)

    def monthly_silver(self, service: str) -> DataFrame:
        """Silver with the trips of each month together, as tables stored by month need them. Landed
        rows are shuffled for it, which have a third of the columns."""
        landing = self.landing(service).hint("rebalance", "source_file")
        return to_silver(with_lineage(landing, self.now), service, self.rules)

    def gold(self, service: str) -> DataFrame:
        return to_gold(self.silver(service), self.zones(), service, self.rules)

    def unified(self, services: tuple[str, ...] = SERVICES) -> DataFrame:
        return unify(*[self.gold(s) for s in services])
