"""The zone dimension and the pickup/dropoff enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag

# The dimension is a fixed lookup of a few hundred zones; it is broadcast only
# after its planned size is checked against this bound.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Rename the lookup and derive the airport and mapped-zone flags.

    Newark (borough EWR) and the unknown boroughs are never airport zones, even
    when the zone name mentions an airport. Text is passed through unchanged.
    """
    borough = F.lower(F.col("Borough"))
    zone = F.lower(F.col("Zone"))
    return lookup.filter(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone_name"),
        F.col("service_zone").cast("string").alias("service_zone"),
        F.when(flag(borough.isin("ewr", "unknown", "n/a")), F.lit(False))
        .otherwise(flag(zone.contains("airport")))
        .alias("is_airport_zone"),
        flag(~borough.isin("unknown", "n/a") & (zone != "n/a")).alias("is_mapped_zone"),
    )


def planned_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (file sizes for a scan); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_for_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for a dimension whose planned size is within the bound; a
    larger one is left to the planner (shuffled sort-merge join)."""
    return F.broadcast(dim) if planned_size_bytes(dim) <= max_bytes else dim


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Two left joins to the dimension (pickup and dropoff). Keeps the row count:
    zone ids are unique in the dimension."""
    pu = zones.select(
        F.col("location_id").alias("_pu_id"),
        F.col("zone_name").alias("pu_zone_name"),
        F.col("borough").alias("pu_borough"),
        F.col("service_zone").alias("pu_service_zone"),
        F.col("is_airport_zone").alias("_pu_airport"),
        F.col("is_mapped_zone").alias("_pu_mapped"),
    )
    do = zones.select(
        F.col("location_id").alias("_do_id"),
        F.col("zone_name").alias("do_zone_name"),
        F.col("borough").alias("do_borough"),
        F.col("service_zone").alias("do_service_zone"),
        F.col("is_airport_zone").alias("_do_airport"),
        F.col("is_mapped_zone").alias("_do_mapped"),
    )
    return trips.join(pu, trips["pu_location_id"] == pu["_pu_id"], "left").join(
        do, trips["do_location_id"] == do["_do_id"], "left"
    )
