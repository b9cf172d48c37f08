"""Quality gates, data-quality reports and reconciliations over the layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.metrics import daily_metrics, hourly_zone_metrics
from ..operators.quarantine import quarantine
from ..operators.zones import zone_dimension
from ..plans.gates import SILVER_REQUIRED, gold_suites, silver_suites
from ..plans.layers import Lakehouse, table
from ..plans.stored import store, store_facts, store_gold, store_months
from ..rules import SEASONS, SERVICES
from ..session import run_dir

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def silver_quality_gate(spark: SparkSession, base: str, report_only: bool = True) -> DataFrame:
    """The 29 silver checks. Blocking mode raises on any failure; this data set
    carries known defects (NULL pickups, orphan ids), so the job reports."""
    lake = Lakehouse(spark, base)
    suites = silver_suites(zone_dimension(lake.zone_lookup()), {s: lake.silver(s) for s in SERVICES})
    return Q.run_checks(suites, report_only=report_only)


def gold_quality_gate(spark: SparkSession, base: str, report_only: bool = True) -> DataFrame:
    """The 40 gold checks on facts and metric tables, each written once and checked as stored."""
    lake = Lakehouse(spark, base)
    tables = store_gold({s: lake.silver(s) for s in SERVICES}, lake.zones(), run_dir(spark, "gold_gate"))
    return Q.run_checks(gold_suites(zone_dimension(lake.zone_lookup()), tables), report_only=report_only)


def missing_required_values(spark: SparkSession, base: str) -> DataFrame:
    lake = Lakehouse(spark, base)
    parts = [Q.missing_required(lake.silver(s), SILVER_REQUIRED) for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


def duplicate_zone_ids(spark: SparkSession, base: str) -> DataFrame:
    return Q.duplicate_ids(zone_dimension(Lakehouse(spark, base).zone_lookup()))


def unexpected_values(spark: SparkSession, base: str) -> DataFrame:
    lake = Lakehouse(spark, base)
    parts = []
    for s in ("yellow", "green"):
        silver = lake.silver(s)
        parts.append(Q.unexpected(silver, f"{s}_tripdata_silver", "service_type", (s,)))
        parts.append(Q.unexpected(silver, f"{s}_tripdata_silver", "season_name", SEASONS))
        parts.append(Q.unexpected(lake.gold(s), f"{s}_trips_v1", "service_type", (s,)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_zone_ids(spark: SparkSession, base: str) -> DataFrame:
    lake = Lakehouse(spark, base)
    zones = zone_dimension(lake.zone_lookup())
    parts = [Q.orphan_ids(lake.silver(s), zones) for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


def off_month_pickups(spark: SparkSession, base: str) -> DataFrame:
    lake = Lakehouse(spark, base)
    parts = [Q.off_month(lake.landing(s), PICKUP[s], s) for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


def layer_counts(landing: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame,
                 quarantined: DataFrame, service: str) -> DataFrame:
    """Row counts per source month in each layer, joined on the month."""
    from ..functions.columns import path_dataset

    def count(df: DataFrame, month: F.Column, name: str) -> DataFrame:
        return df.groupBy(month.alias("dataset_month")).agg(F.count(F.lit(1)).alias(name))

    out = count(landing, path_dataset(F.col("source_file")), "landing_rows")
    for df, name in ((bronze, "bronze_rows"), (silver, "silver_rows"), (gold, "gold_rows"), (quarantined, "quarantine_rows")):
        rows = count(df, F.col("dataset_month"), name).withColumnRenamed("dataset_month", "_month")
        out = out.join(rows, F.expr("dataset_month <=> _month"), "left").drop("_month")
    cols = ["landing_rows", "bronze_rows", "silver_rows", "gold_rows", "quarantine_rows"]
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in cols}
    return out.select(
        F.lit(service).alias("service_type"), "dataset_month", *[filled[c].alias(c) for c in cols],
        ((filled["landing_rows"] == filled["bronze_rows"]) & (filled["bronze_rows"] == filled["silver_rows"])
         & (filled["silver_rows"] == filled["gold_rows"])).alias("balanced"),
    )


def layer_row_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Build every layer from the one stored before it and count what each holds."""
    lake, root = Lakehouse(spark, base), run_dir(spark, "layer_rows")
    months = {s: store_months(lake, s, root) for s in SERVICES}
    gold = store_facts({s: silver for s, (_, silver) in months.items()}, lake.zones(), f"{root}/gold")
    quarantined = store(quarantine(gold["trips_v1"], lake.now), f"{root}/quarantine")
    parts = [
        layer_counts(lake.landing(s), bronze, silver, gold[f"{s}_trips_v1"],
                     quarantined.filter(F.col("service_type") == s), s)
        for s, (bronze, silver) in months.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_hourly_reconcile(fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Fact rows, daily trip counts and hourly trip counts per service and
    pickup date (a NULL date is its own group)."""
    keys = ["service_type", "pickup_date"]
    f = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_trips"))
    d = daily.groupBy(*keys).agg(F.sum("trip_count").alias("daily_trips"))
    h = hourly.groupBy(*keys).agg(F.sum("trip_count").alias("hourly_trips"))

    d2 = d.withColumnRenamed("service_type", "_ds").withColumnRenamed("pickup_date", "_dd")
    h2 = h.withColumnRenamed("service_type", "_hs").withColumnRenamed("pickup_date", "_hd")
    j = f.join(d2, f["service_type"].eqNullSafe(d2["_ds"]) & f["pickup_date"].eqNullSafe(d2["_dd"]), "left")
    j = j.join(h2, j["service_type"].eqNullSafe(h2["_hs"]) & j["pickup_date"].eqNullSafe(h2["_hd"]), "left")
    ft = F.col("fact_trips").cast("long")
    dt = F.coalesce(F.col("daily_trips"), F.lit(0)).cast("long")
    ht = F.coalesce(F.col("hourly_trips"), F.lit(0)).cast("long")
    return j.select(*keys, ft.alias("fact_trips"), dt.alias("daily_trips"), ht.alias("hourly_trips"),
                    ((ft == dt) & (dt == ht)).alias("matches"))


def daily_hourly_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Compare the stored fact with the daily and hourly tables made from it."""
    lake, root = Lakehouse(spark, base), run_dir(spark, "trip_counts")
    fact = store(lake.unified(), f"{root}/trips_v1")
    return daily_hourly_reconcile(fact, store(daily_metrics(fact), f"{root}/daily_metrics_v1"),
                                  store(hourly_zone_metrics(fact), f"{root}/hourly_zone_metrics_v1"))


def quality_gate_history(spark: SparkSession, base: str) -> DataFrame:
    """Every check of the stored gate reports, with its last result and how long it has failed."""
    return Q.gate_history(table(spark, base, "gate_reports"))
