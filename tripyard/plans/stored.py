"""Layers written to a folder and read back, so that later steps work on what was stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contracts import GOLD_CONTRACTS
from ..operators.gold import to_gold, unify
from ..operators.metrics import daily_metrics, hourly_zone_metrics
from ..operators.silver import to_silver
from ..session import side_by_side
from ..sinks.writers import overwrite_months, replace_table, write_with_contract
from .layers import Lakehouse

METRICS = {"daily_metrics_v1": daily_metrics, "hourly_zone_metrics_v1": hourly_zone_metrics}


def store(df: DataFrame, path: str) -> DataFrame:
    replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def store_facts(silver: Mapping[str, DataFrame], zones: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each service's gold fact and the unified one; return them by table name."""

    def fact(service: str) -> DataFrame:
        path = f"{folder}/{service}_trips_v1"
        write_with_contract(to_gold(silver[service], zones, service), GOLD_CONTRACTS[service], path)
        return silver[service].sparkSession.read.parquet(path)

    tables = dict(zip((f"{s}_trips_v1" for s in silver), side_by_side(fact, silver)))
    tables["trips_v1"] = store(unify(*tables.values()), f"{folder}/trips_v1")
    return tables


def store_gold(silver: Mapping[str, DataFrame], zones: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all gold tables: the facts, then the metrics of all trips and of each service. Tables that
    don't need each other are written at the same time, so that none waits for another's last tasks."""
    tables = store_facts(silver, zones, folder)

    def metrics(name: str) -> dict[str, DataFrame]:
        whole = store(METRICS[name](tables["trips_v1"]), f"{folder}/{name}")
        own = side_by_side(lambda s: store(whole.filter(F.col("service_type") == s), f"{folder}/{s}_{name}"), silver)
        return {name: whole, **dict(zip((f"{s}_{name}" for s in silver), own))}

    for stored in side_by_side(metrics, METRICS):
        tables |= stored
    return tables


def store_months(lake: Lakehouse, service: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a service's bronze table, and its silver table from that; return both."""
    spark, bronze, silver = lake.spark, f"{folder}/bronze/{service}", f"{folder}/silver/{service}"
    overwrite_months(lake.bronze(service), bronze)
    overwrite_months(to_silver(spark.read.parquet(bronze), service, lake.rules), silver, gathered=True)
    return spark.read.parquet(bronze), spark.read.parquet(silver)
