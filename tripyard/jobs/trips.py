"""Trip-layer jobs over a folder of landed tables: each takes ``(spark, base)``
where ``base`` holds ``<table>.parquet`` files, and returns a DataFrame.

Jobs that publish a table write it under the session's shared folder and
return what was written, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import GOLD_CONTRACTS
from ..operators.metrics import daily_metrics as _daily
from ..operators.metrics import daily_percentiles_exact as _pct_exact
from ..operators.metrics import dq_metrics as _dq
from ..operators.metrics import hourly_zone_metrics as _hourly
from ..operators.quarantine import quarantine, reason_counts
from ..operators.zones import zone_dimension
from ..plans.layers import DEFAULT_NOW, Lakehouse, table
from ..session import pin_utc, run_dir
from ..sinks.writers import overwrite_months, replace_table, write_with_contract
from ..sources.landing import with_file


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    replace_table(df, path)
    return spark.read.parquet(path)


def _gold_fact(spark: SparkSession, base: str, service: str) -> DataFrame:
    lake = Lakehouse(spark, base)
    path = f"{run_dir(spark, f'gold_{service}_trips')}/{service}_trips_v1"
    write_with_contract(lake.gold(service), GOLD_CONTRACTS[service], path)
    return spark.read.parquet(path)


def gold_yellow_trips(spark: SparkSession, base: str) -> DataFrame:
    """Yellow gold fact, written only after its columns pass the contract."""
    return _gold_fact(spark, base, "yellow")


def gold_green_trips(spark: SparkSession, base: str) -> DataFrame:
    """Green gold fact, written only after its columns pass the contract."""
    return _gold_fact(spark, base, "green")


def unified_trips(spark: SparkSession, base: str) -> DataFrame:
    """Both services' facts in one column order."""
    return _publish(spark, Lakehouse(spark, base).unified(), "trips_v1")


def daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily metrics of the unified fact; replaces the published table in full."""
    return _publish(spark, _daily(Lakehouse(spark, base).unified()), "daily_metrics_v1")


def yellow_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, _daily(Lakehouse(spark, base).gold("yellow")), "yellow_daily_metrics_v1")


def green_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, _daily(Lakehouse(spark, base).gold("green")), "green_daily_metrics_v1")


def daily_percentiles_exact(spark: SparkSession, base: str) -> DataFrame:
    return _pct_exact(Lakehouse(spark, base).unified())


def hourly_zone_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly pickup-zone metrics of the unified fact; replaces the table in full."""
    return _publish(spark, _hourly(Lakehouse(spark, base).unified()), "hourly_zone_metrics_v1")


def yellow_hourly_zone_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, _hourly(Lakehouse(spark, base).gold("yellow")), "yellow_hourly_zone_metrics_v1")


def green_hourly_zone_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _publish(spark, _hourly(Lakehouse(spark, base).gold("green")), "green_hourly_zone_metrics_v1")


def _silver_build(spark: SparkSession, base: str, service: str) -> DataFrame:
    """Silver for every landed month, written month by month (dynamic overwrite
    replaces only the months present)."""
    lake = Lakehouse(spark, base)
    path = f"{run_dir(spark, f'{service}_silver')}/{service}_tripdata_silver"
    silver = lake.silver(service)
    overwrite_months(silver, path)
    cols = silver.columns
    return spark.read.parquet(path).select(*cols)


def silver_yellow_build(spark: SparkSession, base: str) -> DataFrame:
    return _silver_build(spark, base, "yellow")


def silver_green_build(spark: SparkSession, base: str) -> DataFrame:
    return _silver_build(spark, base, "green")


def dq_metrics(spark: SparkSession, base: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per-month quality metrics of both silver tables. Each service's metrics
    table is written by month partition, so only the months computed are
    replaced. ``months`` limits the run to those source months."""
    lake = Lakehouse(spark, base)
    root = run_dir(spark, "dq_metrics")
    outs = []
    for service in ("yellow", "green"):
        silver = lake.silver(service)
        if months:
            cond = F.lit(False)
            for y, m in months:
                cond = cond | ((F.col("source_year") == y) & (F.col("source_month") == m))
            silver = silver.filter(cond)
        metrics = _dq(silver)
        path = f"{root}/{service}_tripdata_dq_metrics_v1"
        overwrite_months(metrics, path, keys=("metric_year", "metric_month"))
        outs.append(spark.read.parquet(path).select(*metrics.columns))
    return outs[0].unionByName(outs[1])


def trip_quarantine(spark: SparkSession, base: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Anomalous unified trips with their first reason; replaces the table in full."""
    return _publish(spark, quarantine(Lakehouse(spark, base).unified(), now), "trip_anomalies_v1")


def quarantine_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return reason_counts(Lakehouse(spark, base).unified())


def zone_reference_load(spark: SparkSession, base: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Bronze zone lookup (with file and load time), then the zone dimension,
    replaced in full."""
    pin_utc(spark)
    lookup = table(spark, base, "taxi_zone_lookup")
    root = run_dir(spark, "zones")
    replace_table(with_file(lookup, now), f"{root}/taxi_zone_lookup_raw")
    dim = zone_dimension(spark.read.parquet(f"{root}/taxi_zone_lookup_raw"))
    replace_table(dim, f"{root}/dim_taxi_zones_v1")
    return spark.read.parquet(f"{root}/dim_taxi_zones_v1")


def zone_reference_read(spark: SparkSession, base: str) -> DataFrame:
    """The lookup under its own names, id as 64-bit integer, text unchanged."""
    lookup = table(spark, base, "taxi_zone_lookup")
    return lookup.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )

