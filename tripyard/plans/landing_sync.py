"""Bring bronze up to date from folders of landed files, reading only what changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_label, path_month, path_service, path_year
from ..operators.ledger import stage_marker_rows
from ..operators.profiling import content_fingerprint
from ..rules import SERVICES
from ..session import exists
from ..sinks.writers import append_table, overwrite_months
from ..sources.landing import read_zones_csv, with_lineage
from ..sources.months import read_month_table
from .monthly_gold import matched
from .stored import store

MONTH = ["service", "year", "month"]


class LandingSync:
    """Keeps the bronze tables under ``root`` equal to the files in ``folder``.

    ``folder`` holds ``<service>/year=YYYY/month=MM/*.parquet``. What each month looked like is kept
    in a manifest: its files with their sizes and times, and a fingerprint of its rows.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, now: datetime):
        self.spark, self.folder, self.root, self.now = spark, folder.rstrip("/"), root.rstrip("/"), now

    def bronze(self, service: str) -> str:
        return f"{self.root}/bronze/{service}_tripdata_raw"

    def load_zones(self, csv: str) -> DataFrame:
        """Load the zone lookup from a CSV file into its bronze table."""
        return store(read_zones_csv(self.spark, csv, self.now), f"{self.root}/bronze/taxi_zone_lookup_raw")

    def listed(self) -> DataFrame:
        """Each month's files with size and time, as one value. No file is opened."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(self.folder)
        path = F.col("path")
        return files.where(path_year(path).isNotNull() & path_service(path).isin(*SERVICES)).groupBy(
            path_service(path).alias("service"), path_year(path).alias("year"), path_month(path).alias("month")
        ).agg(F.array_sort(F.collect_list(F.struct("path", "length", "modificationTime"))).cast("string").alias("files"))

    def manifest(self) -> DataFrame:
        """The months as the last run left them."""
        path = f"{self.root}/ops/landing_manifest"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], "service string, year int, month int, files string, fingerprint string, run int")
        runs = self.spark.read.parquet(path)
        return runs.where(F.col("run") == (runs.agg(F.max("run")).first()[0] or 0))

    def rows(self, service: str, months: list[tuple[int, int]]) -> DataFrame:
        """The landed rows of some months, each with the folder it came from as ``source_file``."""
        landed = read_month_table(self.spark, f"{self.folder}/{service}", [(y, f"{m:02d}") for y, m in months], keys=("year", "month"))
        place = F.format_string(f"{self.folder}/{service}/year=%04d/month=%02d/", F.col("year").cast("int"), F.col("month").cast("int"))
        return landed.withColumn("source_file", place).drop("year", "month")

    def update(self) -> DataFrame:
        """Load new and changed months; return ``service``, ``year``, ``month`` and ``change`` of every month.

        Months whose files have the same sizes and times as before aren't read. Of the others the
        rows decide: a month that was only written again is unchanged. Deleted months stay in bronze.
        """
        known = self.manifest()
        last = known.agg(F.max("run")).first()[0] or 0
        before = known.select(*MONTH, F.col("files").alias("old_files"), F.col("fingerprint").alias("old_fingerprint"))
        found = self.listed().join(before, MONTH, "full").collect()  # a row for each month
        prints: dict[tuple, str] = {}
        for service in SERVICES:
            touched = [(m.year, m.month) for m in found if m.service == service and m.files and m.files != m.old_files]
            if touched:
                rows = self.rows(service, touched)
                for r in content_fingerprint(rows, "source_file").select(path_year(F.col("source_file")), path_month(F.col("source_file")), "fingerprint").collect():
                    prints[(service, r[0], r[1])] = r[2]
        state = []
        for m in found:
            key = (m.service, m.year, m.month)
            own = prints.get(key, m.old_fingerprint)
            change = "deleted" if not m.files else "new" if not m.old_fingerprint else "changed" if own != m.old_fingerprint else "unchanged"
            state.append((*key, m.files, own, last + 1, change))
        for service in SERVICES:
            months = [(m[1], m[2]) for m in state if m[0] == service and m[-1] in ("new", "changed")]
            if months:
                overwrite_months(with_lineage(self.rows(service, months), self.now), self.bronze(service), months=months, gathered=True)
                done = self.spark.createDataFrame([(service, *m) for m in months], "service string, year int, month int")
                append_table(stage_marker_rows(done, "bronze", root=self.root, recorded_at=self.now, version=None), f"{self.root}/ops/pipeline_state")
        report = self.spark.createDataFrame(state, "service string, year int, month int, files string, fingerprint string, run int, change string")
        append_table(report.drop("change"), f"{self.root}/ops/landing_manifest")
        return report.select(*MONTH, "change")

    def overview(self, changes: DataFrame) -> DataFrame:
        """Every month in bronze with what became of it, its rows and its fares."""
        out = None
        for service in SERVICES:
            path = self.bronze(service)
            if exists(self.spark, path):
                own = read_month_table(self.spark, path).groupBy(
                    F.lit(service).alias("service"), F.col("source_year").alias("year"), F.col("source_month").alias("month")
                ).agg(F.count("*").alias("row_count"), F.sum("fare_amount").alias("fare_sum"))
                out = own if out is None else out.unionByName(own)
        return matched(out, changes, MONTH).select("service", month_label(F.col("year"), F.col("month")).alias("dataset_month"), "change", "row_count", "fare_sum")
