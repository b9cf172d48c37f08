"""The declared data tests of the silver and gold tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ..operators.quality import Suite
from ..rules import SEASONS

ZONES = "dim_taxi_zones_v1"
SILVER_REQUIRED = ["source_year", "source_month", "dataset_month", "pickup_ts", "pickup_date", "is_valid_trip",
                   "dq_warning_count"]
FACT_REQUIRED = ["pickup_ts", "pickup_year", "pickup_month", "pickup_date", "dow", "is_weekend",
                 "is_valid_trip", "dq_warning_count"]
DAILY_REQUIRED = ["pickup_date", "trip_count"]
HOURLY_REQUIRED = ["pickup_date", "pickup_hour", "pu_location_id"]


def _zone_keys(dim: DataFrame) -> dict[str, DataFrame]:
    ids = dim.select("location_id")
    return {"pu_location_id": ids, "do_location_id": ids}


def silver_suites(dim: DataFrame, silver: Mapping[str, DataFrame]) -> list[Suite]:
    """Tests of the zone dimension and of each service's silver table."""
    zones = Suite(ZONES, dim, unique=["location_id"], not_null=[
        "location_id", "borough", "zone_name", "service_zone", "is_airport_zone", "is_mapped_zone"])
    return [zones] + [
        Suite(f"{s}_tripdata_silver", df, not_null=SILVER_REQUIRED, relationships=_zone_keys(dim),
              accepted_values={"service_type": (s,), "season_name": SEASONS})
        for s, df in silver.items()
    ]


def gold_suites(dim: DataFrame, tables: Mapping[str, DataFrame]) -> list[Suite]:
    """Tests of the gold tables, given by name as ``store_gold`` returns them."""
    out = []
    for name, df in tables.items():
        if name.endswith("hourly_zone_metrics_v1"):
            out.append(Suite(name, df, not_null=HOURLY_REQUIRED))
        elif name.endswith("daily_metrics_v1"):
            out.append(Suite(name, df, not_null=DAILY_REQUIRED))
        elif name == "trips_v1":
            out.append(Suite(name, df, not_null=["service_type", "pickup_ts", "pickup_date"]))
        else:
            service = name.removesuffix("_trips_v1")
            out.append(Suite(name, df, not_null=FACT_REQUIRED, accepted_values={"service_type": (service,)},
                             relationships=_zone_keys(dim)))
    return out
