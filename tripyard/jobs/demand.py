"""Demand over time and between zones, and the grain of the trip files."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand as D
from ..operators.gold import to_gold, unify
from ..operators.silver import to_silver
from ..operators.weeks import typical_week as week_by_zone, with_trip_keys
from ..operators.zones import zone_dimension
from ..plans.layers import Lakehouse
from ..plans.stored import store
from ..rules import SERVICES
from ..session import run_dir
from ..sources.landing import with_dataset, with_lineage

PICKUP_KEY = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"],
}
MEASURES = ["service_type", "pickup_date", "pu_location_id", "do_location_id", "total_amount", "trip_distance",
            "trip_duration_minutes", "is_valid_duration"]


def _trips(lake: Lakehouse) -> DataFrame:
    """All trips of both services. Gold keeps these columns as silver has them, so its zone joins are spared."""
    return reduce(DataFrame.unionByName, [lake.silver(s).select(*MEASURES) for s in SERVICES])


def demand_changes(spark: SparkSession, base: str) -> DataFrame:
    """Demand per service and pickup borough, day over day, week over week and month over month."""
    lake = Lakehouse(spark, base)
    return D.demand_changes(_trips(lake), zone_dimension(lake.zone_lookup()))


def zone_flows(spark: SparkSession, base: str) -> DataFrame:
    """Trips of each service from zone to zone, with the flow back."""
    lake = Lakehouse(spark, base)
    return D.zone_flows(_trips(lake), zone_dimension(lake.zone_lookup()))


def trip_grain_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated rows of each landed month, and whether vendor, times and zones identify a trip."""
    lake = Lakehouse(spark, base)
    parts = []
    for s in SERVICES:
        months = with_dataset(lake.landing(s), "dataset_month")
        grain = D.trip_grain(months, "dataset_month", PICKUP_KEY[s])
        parts.append(grain.select(F.lit(s).alias("service_type"), "*"))
    return reduce(DataFrame.unionByName, parts)


def typical_week(spark: SparkSession, base: str, first: date = date(2024, 10, 1), last: date = date(2024, 12, 31)) -> DataFrame:
    """Demand and speed of each pickup zone in every hour of the week, over the latest three months."""
    lake = Lakehouse(spark, base)
    return week_by_zone(lake.unified(), zone_dimension(lake.zone_lookup()), first, last)


def trip_key_publish(spark: SparkSession, base: str) -> DataFrame:
    """Store the unified fact with a key for every trip that stays the same after every reload."""
    lake, keys = Lakehouse(spark, base), ("trip_key", "copy_number", "copies")
    facts = [
        to_gold(to_silver(with_lineage(with_trip_keys(lake.landing(s), s), lake.now), s, lake.rules, keys), lake.zones(), s, lake.rules, keys)
        for s in SERVICES
    ]
    return store(unify(*facts, keep=keys), run_dir(spark, "keyed-trips")).select(
        "trip_key", "service_type", "dataset_month", "pickup_ts", "pu_location_id", "do_location_id", "total_amount", "copy_number", "copies"
    )
