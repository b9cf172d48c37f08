"""Trips told apart by a lasting key, and the typical week of each pickup zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .metrics import exact_percentiles, value_counts
from .zones import sized_for_broadcast

ZONE = ["service_type", "pu_location_id"]
HOUR = ["dow", "pickup_hour"]


def with_trip_keys(landing: DataFrame, service: str) -> DataFrame:
    """Landed trips with ``trip_key``, ``copy_number`` and ``copies``.

    The key is made from the service, all values of the trip and the number that it has among its
    exact copies, so it stays the same after every reload. NULL differs from any value; 0.0 equals -0.0.
    """
    plain = lambda c, kind: F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)
    values = F.to_json(F.struct(*(plain(c, kind).cast("string").alias(c) for c, kind in landing.dtypes)))
    named = landing.withColumn("_trip", F.unhex(F.sha2(F.concat(F.lit(f"{service}:"), values), 256)))
    alike = Window.partitionBy("_trip")
    number = F.row_number().over(alike.orderBy("_trip")).cast("long")
    return named.withColumns({"copy_number": number, "copies": F.count("*").over(alike)}).withColumn(
        "trip_key", F.concat_ws("-", F.lower(F.hex("_trip")), "copy_number")
    ).drop("_trip")


def typical_week(fact: DataFrame, zones: DataFrame, first: date, last: date) -> DataFrame:
    """Demand and median speed of each pickup zone in each of the 168 hours of a week.

    Counts pickups from ``first`` to ``last``. ``trips_per_hour`` is per date of that weekday, with trips
    or not; ``speed_ratio`` is the hour's median speed over that of all hours of the zone.
    """
    trips = fact.where(F.col("pickup_date").between(first, last)).select(*ZONE, *HOUR, F.col("avg_speed_mph").alias("speed"))
    counts = value_counts(trips, [*ZONE, *HOUR], ("speed",))
    whole = counts.groupBy(*ZONE, "measure", "value").agg(F.sum("n").alias("n"))
    hourly = exact_percentiles(counts, [*ZONE, *HOUR], ("speed",)).select(*ZONE, *HOUR, F.col("median_speed").alias("median_speed_mph"))
    usual = exact_percentiles(whole, ZONE, ("speed",)).select(*ZONE, F.col("median_speed").alias("usual"))
    totals = counts.groupBy(*ZONE, *HOUR).agg(F.sum("n").alias("trip_count"))
    hours = totals.select(*ZONE).distinct().select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("dow")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    out = hours
    for df, keys in ((totals, [*ZONE, *HOUR]), (hourly, [*ZONE, *HOUR]), (usual, ZONE)):
        renamed = df.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in df.columns if c not in keys))
        out = out.join(renamed, F.expr(" and ".join(f"{k} <=> _{k}" for k in keys)), "left").drop(*(f"_{k}" for k in keys))
    names = sized_for_broadcast(zones.select(F.col("location_id").alias("_id"), F.col("zone_name").alias("pu_zone_name")))
    dates = F.size(F.filter(F.sequence(F.lit(first), F.lit(last)), lambda d: F.dayofweek(d) == F.col("dow")))
    count = F.coalesce("trip_count", F.lit(0)).cast("long")
    return out.join(names, F.col("pu_location_id") == F.col("_id"), "left").select(
        *ZONE, *HOUR, "pu_zone_name", count.alias("trip_count"), (count / dates).alias("trips_per_hour"), "median_speed_mph",
        F.when(F.col("usual") != 0, F.col("median_speed_mph") / F.col("usual")).alias("speed_ratio"),
    )
