"""Reading landed trip files and the zone reference.

A landed month lives at a deterministic location:
``<root>/landing/<service>/year=YYYY/month=MM/<service>_tripdata_YYYY-MM.parquet``.
Trip tables that already hold several landed files carry that location in
their ``source_file`` column; the functions below accept either form.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import in_month, month_label, path_dataset, path_month, path_year
from ..rules import SERVICES


class UnknownServiceError(ValueError):
    pass


class MissingMonthError(FileNotFoundError):
    pass


def check_service(service: str) -> str:
    if service not in SERVICES:
        raise UnknownServiceError(f"unknown service {service!r}; expected one of {SERVICES}")
    return service


def landing_path(root: str, service: str, year: int, month: int) -> str:
    check_service(service)
    return (
        f"{root.rstrip('/')}/landing/{service}/year={year:04d}/month={month:02d}/"
        f"{service}_tripdata_{year:04d}-{month:02d}.parquet"
    )


def read_month(spark: SparkSession, root: str, service: str, year: int, month: int) -> DataFrame:
    """Read one landed month from its Parquet file. Unknown services are rejected
    before any I/O; a missing file is an error naming the location."""
    from ..session import exists

    path = landing_path(root, service, year, month)
    if not exists(spark, path):
        raise MissingMonthError(f"no landed file at {path}")
    return spark.read.parquet(path).withColumn("source_file", F.col("_metadata.file_path"))


def select_month(trips: DataFrame, root: str, service: str, year: int, month: int) -> DataFrame:
    """Rows of one landed month from a trip table keyed by ``source_file``, in however many files.

    A month without rows is an error naming the location it looked for.
    """
    rows = trips.filter(in_month(F.col("source_file"), year, month))
    if rows.isEmpty():
        raise MissingMonthError(f"no landed file at {landing_path(root, service, year, month)}")
    return rows


def with_dataset(trips: DataFrame, name: str = "dataset") -> DataFrame:
    """Tag each row with 'YYYY-MM' of the file it was landed in (not its pickup)."""
    return trips.withColumn(name, path_dataset(F.col("source_file")))


def select_months(trips: DataFrame, years: tuple[int, int], months: Iterable[int]) -> DataFrame:
    """Rows whose landed month is in first..last year times the month list, tagged
    with ``dataset``. Months that never landed simply contribute nothing."""
    wanted = [in_month(F.col("source_file"), y, m) for y in range(years[0], years[1] + 1) for m in sorted({int(m) for m in months})]
    picked = trips.filter(reduce(Column.__or__, wanted, F.lit(False)))
    return picked.select(path_dataset(F.col("source_file")).alias("dataset"), *trips.columns)


def with_lineage(trips: DataFrame, now: datetime, year: int | None = None, month: int | None = None) -> DataFrame:
    """Bronze lineage: source_year, source_month, dataset_month, source_file, ingested_at.

    The year and month come from the arguments when given, else from the
    ``year=YYYY/month=MM`` part of each row's ``source_file``.
    """
    src = F.col("source_file")
    y: Column = F.lit(year).cast("int") if year is not None else path_year(src)
    m: Column = F.lit(month).cast("int") if month is not None else path_month(src)
    raw = [c for c in trips.columns if c != "source_file"]
    return trips.select(
        *raw,
        y.alias("source_year"),
        m.alias("source_month"),
        (path_dataset(src) if year is None and month is None else month_label(y, m)).alias("dataset_month"),
        src.cast("string").alias("source_file"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
    )


def with_file(lookup: DataFrame, now: datetime) -> DataFrame:
    """Bronze rows of a zone lookup read from Parquet: its columns, the file and the load time."""
    return lookup.select(
        "LocationID", "Borough", "Zone", "service_zone",
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
    )


ZONE_CSV_SCHEMA = T.StructType(
    [T.StructField(f"_c{i}", T.StringType()) for i in range(4)]
)


def read_zones_csv(spark: SparkSession, path: str, now: datetime) -> DataFrame:
    """Bronze zone lookup from the published CSV, read by position: the header
    row and rows without an id are dropped, the id is cast, and the file and load
    time are recorded."""
    raw = spark.read.schema(ZONE_CSV_SCHEMA).option("header", False).csv(path)
    return raw.filter(F.col("_c0") != "LocationID").select(
        F.col("_c0").try_cast("bigint").alias("LocationID"),
        F.col("_c1").alias("Borough"),
        F.col("_c2").alias("Zone"),
        F.col("_c3").alias("service_zone"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
    ).filter(F.col("LocationID").isNotNull())
