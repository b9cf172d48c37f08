"""Months that landed in several files, and files that lie in no month's folder."""

from datetime import datetime, timezone

import pytest

from tripyard.functions.columns import path_dataset
from tripyard.jobs.quality import layer_counts
from tripyard.sources.landing import MissingMonthError, read_month, read_zones_csv, with_lineage

NOW = datetime(2025, 1, 6, 6, tzinfo=timezone.utc)
FEBRUARY = "/x/landing/green/year=2024/month=02/"
FILES = [f"{FEBRUARY}green_tripdata_2024-02.parquet", f"{FEBRUARY}part-2.parquet", "/x/landing/green/other.parquet"]


@pytest.fixture()
def trips(spark):
    rows = [(i, f) for i, f in enumerate([*FILES, FILES[1]])]
    return spark.createDataFrame(rows, "VendorID bigint, source_file string")


def test_trips_without_a_month_have_none(trips):
    assert sorted((r.dataset_month or "", r.VendorID) for r in with_lineage(trips, NOW).collect()) == [
        ("", 2), ("2024-02", 0), ("2024-02", 1), ("2024-02", 3)]


def test_trips_without_a_month_are_reconciled(trips):
    whole = trips.select(path_dataset(trips.source_file).alias("dataset_month"))
    found = {r.dataset_month: (r.gold_rows, r.balanced) for r in layer_counts(trips, whole, whole, whole, whole.limit(0), "green").collect()}
    assert found == {"2024-02": (3, True), None: (1, True)}


def test_landed_files_and_the_zone_list_are_read(spark, scratch_dir):
    folder = f"{scratch_dir}/landing/green/year=2024/month=02/green_tripdata_2024-02.parquet"
    spark.range(3).write.parquet(folder)
    assert read_month(spark, scratch_dir, "green", 2024, 2).select("source_file").first()[0].endswith(".parquet")
    with pytest.raises(MissingMonthError):
        read_month(spark, scratch_dir, "green", 2024, 3)
    with open(f"{scratch_dir}/zones.csv", "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,EWR,"Newark, Airport",EWR\n,,,\n')
    assert [(r.LocationID, r.Zone) for r in read_zones_csv(spark, f"{scratch_dir}/zones.csv", NOW).collect()] == [(1, "Newark, Airport")]
