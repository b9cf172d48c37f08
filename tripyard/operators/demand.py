"""Trip demand over time and between zones, from silver or gold trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .zones import sized_for_broadcast

#: Each period's truncation unit, and the first date of the period before it.
GRAINS = {
    "day": "date_sub(period_start, 1)",
    "week": "date_sub(period_start, 7)",
    "month": "add_months(period_start, -1)",
}


def demand_changes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean amount per service, pickup borough and day, week or month, next to
    those of the calendar period before. Trips are reduced to days and zones first.
    Trips without a pickup time are left out; unknown zones share the NULL borough."""
    by_zone = trips.filter(F.col("pickup_date").isNotNull()).groupBy("service_type", "pu_location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"), F.count("total_amount").alias("paid"))
    boroughs = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"))
    daily = by_zone.join(sized_for_broadcast(boroughs), "pu_location_id", "left").select(
        "service_type", "pu_borough", "n", "amount", "paid",
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grain"), F.trunc("pickup_date", g).alias("period_start")) if g != "day"
            else F.struct(F.lit(g).alias("grain"), F.col("pickup_date").alias("period_start"))
            for g in GRAINS
        ])).alias("p"),
    )
    periods = daily.groupBy("service_type", "pu_borough", "p.grain", "p.period_start").agg(
        F.sum("n").alias("trip_count"), (F.sum("amount") / F.nullif(F.sum("paid"), F.lit(0))).alias("avg_total_amount"))
    order = Window.partitionBy("service_type", "pu_borough", "grain").orderBy("period_start")
    due = reduce(lambda c, g: c.when(F.col("grain") == g, F.expr(GRAINS[g])), GRAINS, F)
    adjacent = F.lag("period_start").over(order) == due
    before = F.col("previous_trip_count")
    return (
        periods.withColumn("previous_trip_count", F.coalesce(F.when(adjacent, F.lag("trip_count").over(order)), F.lit(0)))
        .withColumn("previous_avg_total_amount", F.when(adjacent, F.lag("avg_total_amount").over(order)))
        .withColumn("trip_count_change", F.when(before > 0, (F.col("trip_count") - before) / before))
        .select("service_type", "pu_borough", "grain", "period_start", "trip_count", "avg_total_amount",
                "previous_trip_count", "previous_avg_total_amount", "trip_count_change")
    )


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from zone to zone with their mean cost, distance and valid duration, their
    share and rank among the pickup zone's destinations, and the trips the other way.
    Trips that lack one of the two zone ids are left out."""
    flows = trips.filter("pu_location_id is not null and do_location_id is not null").groupBy(
        "service_type", "pu_location_id", "do_location_id"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg(F.when(F.col("is_valid_duration"), F.col("trip_duration_minutes"))).alias("avg_trip_duration_minutes"),
    )
    pickup = Window.partitionBy("service_type", "pu_location_id")
    both = Window.partitionBy("service_type", F.least("pu_location_id", "do_location_id"),
                              F.greatest("pu_location_id", "do_location_id"))
    n = F.col("trip_count")
    out = flows.select(
        "*",
        (n / F.sum(n).over(pickup)).alias("pickup_share"),
        F.row_number().over(pickup.orderBy(n.desc(), "do_location_id")).alias("destination_rank"),
        F.when(F.col("pu_location_id") == F.col("do_location_id"), n).otherwise(F.sum(n).over(both) - n).alias("return_trip_count"),
    )
    for end in ("pu", "do"):
        names = zones.select(F.col("location_id").alias(f"{end}_location_id"), F.col("zone_name").alias(f"{end}_zone_name"))
        out = out.join(sized_for_broadcast(names), f"{end}_location_id", "left")
    return out.select(
        "service_type", "pu_location_id", "do_location_id", "pu_zone_name", "do_zone_name", "trip_count",
        "avg_total_amount", "avg_trip_distance", "avg_trip_duration_minutes", "pickup_share", "destination_rank",
        "return_trip_count",
    )


def trip_grain(landing: DataFrame, month: str, key: list[str]) -> DataFrame:
    """Per value of the column ``month``: its rows, its different rows, the amount that surplus
    copies count twice, and how many values of ``key`` belong to several different rows.
    Equal rows are reduced to one before they are compared by key."""
    rows = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_n"))
    surplus = (F.col("_n") - 1) * F.coalesce(F.col("total_amount"), F.lit(0.0))
    keys = rows.groupBy(month, *key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.sum(surplus).alias("_surplus"))
    clashes = F.count_if(F.col("_distinct") > 1)
    return keys.groupBy(month).agg(
        F.sum("_rows").alias("row_count"), F.sum("_distinct").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("surplus_rows"),
        F.round(F.sum("_surplus"), 2).alias("surplus_amount"),
        clashes.alias("key_clashes"), (clashes == 0).alias("is_key"),
    )
