"""Gate reports over time, reconciliations of stored layers, and gates that block."""

from datetime import date, datetime, timezone
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tripyard.functions.columns import path_dataset, path_month, path_year
from tripyard.jobs.quality import daily_hourly_reconcile, layer_counts
from tripyard.operators.profiling import dataset_volume
from tripyard.operators.quality import QualityGateFailed, gate_history
from tripyard.operators.silver import to_silver
from tripyard.operators.zones import zone_dimension
from tripyard.plans import refresh as plan
from tripyard.plans import stored
from tripyard.plans.context import DEFAULT_CONTEXT
from tripyard.plans.refresh import Refresh, Warehouse
from tripyard.rules import SERVICES
from tripyard.sources.landing import with_lineage


def test_gate_history_counts_the_newest_report_of_a_run(spark):
    def report(number, run, results):
        rows = None if results is None else [r and ("m", "not_null", "c", r[0]) for r in results]
        return (number, "gold", "green", "2024-01", run, None, datetime(2024, 1, number), rows)

    rows = [report(1, "a", [(2,)]), report(1, "a", [(2,)]), report(2, "b", [(9,)]), report(3, "b", [(None,)]),
            report(4, "c", [(1,), None, (4,)]), report(5, "d", [(0,)]), report(6, "e", None), report(7, "f", [(3,)])]
    df = spark.createDataFrame(rows, "report_id long, gate string, service string, dataset_month string, run_id string, "
                               "transformation_version string, recorded_at timestamp, "
                               "results array<struct<model string, check_name string, column_name string, failures long>>")
    cols = ["report_id", "failures", "passed", "previous_failures", "failing_reports"]
    assert sorted(tuple(r) for r in gate_history(df).select(*cols).collect()) == [
        (1, 2, False, None, 1), (3, None, None, 2, None), (4, 4, False, 2, 2), (5, 0, True, 4, 0), (7, 3, False, 0, 1)]


@pytest.mark.parametrize("change", ["lost", "doubled"])
@pytest.mark.parametrize("layer", [1, 2, 3])
def test_a_layer_that_lost_or_doubled_rows_is_out_of_balance(spark, layer, change):
    landing = spark.createDataFrame([("/x/landing/green/year=2024/month=01/green_tripdata_2024-01.parquet",)] * 2, "source_file string")
    whole = spark.createDataFrame([("2024-01",)] * 2, "dataset_month string")
    layers = [landing, whole, whole, whole, whole.limit(1)]
    assert layer_counts(*layers, "green").first().balanced
    layers[layer] = whole.limit(1) if change == "lost" else whole.union(whole)
    assert not layer_counts(*layers, "green").first().balanced


def test_counts_that_differ_do_not_match(spark):
    keys = "service_type string, pickup_date date"
    fact = spark.createDataFrame([("green", date(2024, 1, 1))] * 2 + [("green", None)], keys)
    daily = spark.createDataFrame([("green", date(2024, 1, 1), 2), ("green", None, 1)], f"{keys}, trip_count long")
    hourly = daily.withColumn("trip_count", F.lit(1))
    got = {r.pickup_date: r.matches for r in daily_hourly_reconcile(fact, daily, hourly).collect()}
    assert got == {date(2024, 1, 1): False, None: True}


def test_a_month_without_catalogued_footer_keeps_its_volume(spark):
    trips = spark.createDataFrame([("2024-01", 1), ("2024-02", None)], "dataset string, VendorID long")
    footers = spark.createDataFrame([("green", "2024-02", "/x", 0, "VendorID", "int64")],
                                    "service string, dataset_month string, landing_uri string, column_position int, "
                                    "column_name string, physical_type string")
    got = [(r.dataset, r.rows_count, r.columns_count, r.null_cells) for r in dataset_volume(trips, footers, "green").collect()]
    assert got == [("2024-01", 1, 0, 0), ("2024-02", 1, 1, 1)]


def test_a_failing_gold_check_leaves_the_old_tables_published(spark, data_dir, scratch_dir, monkeypatch):
    base, month = f"{data_dir}/sf0.001", ("green", 2024, 1)
    monkeypatch.setattr(plan, "silver_suites", lambda dim, silver: [plan.Q.Suite("zones", dim, not_null=["location_id"])])
    first = Refresh(spark, base, Warehouse(scratch_dir), DEFAULT_CONTEXT)
    first.bronze(*month)
    first.silver(*month)
    first.publish_gold([month])
    before = first.gold("trips_v1").count()
    assert before > 0
    first.bronze("green", 2024, 2)
    first.silver("green", 2024, 2)
    monkeypatch.setattr(plan, "gold_suites", lambda dim, tables: [
        plan.Q.Suite("trips_v1", tables["trips_v1"], accepted_values={"service_type": ("yellow",)})])
    with pytest.raises(QualityGateFailed, match="gold"):
        Refresh(spark, base, Warehouse(scratch_dir), DEFAULT_CONTEXT, block_on_failed_checks=True).publish_gold([month])
    assert first.gold("trips_v1").count() == before
    first.publish_gold([month])
    assert first.gold("trips_v1").count() > before


def test_facts_of_the_services_are_written_at_the_same_time(spark, scratch_dir, monkeypatch):
    zones = zone_dimension(spark.createDataFrame([(1, "Queens", "JFK Airport", "Airports")], "LocationID int, Borough string, Zone string, service_zone string"))
    landed = lambda s: spark.createDataFrame([(f"s3://trips/landing/{s}/year=2024/month=02/a.parquet", 1)], "source_file string, PULocationID long")
    silver = {s: to_silver(with_lineage(landed(s), datetime(2025, 1, 6, tzinfo=timezone.utc)), s) for s in SERVICES}
    both, write = Barrier(2, timeout=30), stored.write_with_contract
    monkeypatch.setattr(stored, "write_with_contract", lambda *args: (both.wait(), write(*args)))
    tables = stored.store_gold(silver, zones, scratch_dir)
    assert list(tables)[:3] == ["yellow_trips_v1", "green_trips_v1", "trips_v1"] and len(tables) == 9
    assert {(r.service_type, r.source_year, r.source_month, r.dataset_month, r.pu_zone_name) for r in tables["trips_v1"].collect()} == {
        (s, 2024, 2, "2024-02", "JFK Airport") for s in SERVICES
    }
    assert tables["green_hourly_zone_metrics_v1"].first().trip_count == 1


def test_the_month_of_a_path_is_that_of_its_first_whole_month_folder(spark):
    paths = {
        "/a/yellow/year=2024/month=03/f.parquet": (2024, 3, "2024-03"), "/B2/year=2023/month=01/green/year=2024/month=12/f": (2024, 12, "2024-12"),
        "/yellow/year=2024/month=3/f": (None, None, None), "year=2024/month=03/f": (None, None, None), None: (None, None, None),
    }
    file = F.col("source_file")
    found = spark.createDataFrame([(p,) for p in paths], "source_file string").select(file, path_year(file), path_month(file), path_dataset(file))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == paths
