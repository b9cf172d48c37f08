"""Schema and volume profiling jobs over the landed tables and their footer
catalog (``landing_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as P
from ..plans.layers import TRIP_TABLES, table
from ..session import pin_utc, run_dir
from ..sinks.writers import replace_table
from ..sources.landing import check_service, with_dataset


def _footers(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "landing_columns")


def _trips(spark: SparkSession, base: str, service: str) -> DataFrame:
    """Trips with the ``dataset`` they landed in, which is read once from each file's path, not from each row's."""
    pin_utc(spark)
    trips = table(spark, base, TRIP_TABLES[check_service(service)])
    return trips.join(F.broadcast(with_dataset(trips.select("source_file").distinct())), "source_file", "left")


def schema_presence(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.schema_presence(_footers(spark, base), service)


def schema_types(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.schema_types(_footers(spark, base), service)


def schema_drift(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.schema_drift(_footers(spark, base), service)


def schema_signature(spark: SparkSession, base: str) -> DataFrame:
    return P.schema_signature(_footers(spark, base))


def column_profile(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    pin_utc(spark)
    return P.column_profile(table(spark, base, TRIP_TABLES[check_service(service)]))


def column_profile_approx(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    pin_utc(spark)
    return P.column_profile(table(spark, base, TRIP_TABLES[check_service(service)]), approx=True)


def month_column_profile(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.month_column_profile(_trips(spark, base, service), _footers(spark, base), service)


def records_per_month(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.records_per_month(_trips(spark, base, service), P.datasets_of(_footers(spark, base), service))


def records_per_day(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.records_per_day(_trips(spark, base, service), P.datasets_of(_footers(spark, base), service))


def size_by_month_number(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.size_by_month_number(records_per_month(spark, base, service))


def dataset_volume(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.dataset_volume(_trips(spark, base, service), _footers(spark, base), service)


def volume_overview(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return P.volume_overview(dataset_volume(spark, base, service))


def save_volume_report(spark: SparkSession, base: str, out_dir: str, service: str = "yellow") -> DataFrame:
    """Write the five volume tables of a service under its year-range label
    (overwriting an earlier report of that label) and list what was written."""
    per_dataset = dataset_volume(spark, base, service)
    per_dataset_path = f"{out_dir}/_staging_per_dataset"
    replace_table(per_dataset, per_dataset_path)
    per_dataset = spark.read.parquet(per_dataset_path)
    years = [r[0] for r in per_dataset.select("year").distinct().collect() if r[0] is not None]
    label = P.year_label(years)
    reports = {
        "overview": P.volume_overview(per_dataset),
        "per_dataset": per_dataset,
        "avg_by_month": size_by_month_number(spark, base, service),
        "records_per_month": records_per_month(spark, base, service),
        "avg_records_day": records_per_day(spark, base, service),
    }
    written = []
    for name, df in reports.items():
        path = f"{out_dir}/{label}/{name}"
        replace_table(df, path)
        written.append((name, label, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, label string, rows bigint")


def volume_report_export(spark: SparkSession, base: str, service: str = "yellow") -> DataFrame:
    return save_volume_report(spark, base, run_dir(spark, "volume_report"), service)

