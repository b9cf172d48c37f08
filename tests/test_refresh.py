"""Loads that stop and are run again, in one lasting warehouse."""

from __future__ import annotations

import pytest

from tripyard.jobs.refresh import lakehouse_build, manual_month_reload, monthly_refresh
from tripyard.plans.refresh import Refresh

STAGES = ["bronze", "gold", "ingestion", "silver"]


def stages(markers, service, year, month):
    return sorted(r.stage for r in markers.where(f"service = '{service}' and year = {year} and month = {month}").collect())


@pytest.mark.parametrize("step", ["ingest", "bronze", "silver", "publish_gold"])
def test_a_stopped_month_is_finished_by_the_next_run(spark, data_dir, scratch_dir, monkeypatch, step):
    base = f"{data_dir}/sf0.001"

    def stop(self, *args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Refresh, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            monthly_refresh(spark, base, warehouse=scratch_dir)
    published = []
    monkeypatch.setattr(Refresh, "publish_gold", lambda self, months: published.extend(months))
    begun = spark.read.parquet(f"{scratch_dir}/ops/loads_started").select("service", "year", "month").first()
    monkeypatch.setattr(Refresh, "plan", lambda self: [])  # only what had stopped
    assert stages(monthly_refresh(spark, base, warehouse=scratch_dir), *begun) == STAGES
    assert tuple(begun) in published
    landed = spark.read.parquet(f"{scratch_dir}/ops/source_metadata_audit").select("service", "year", "month").collect()
    assert begun in landed  # else a later replacement upstream would go unnoticed
    assert monthly_refresh(spark, base, warehouse=scratch_dir).count() == 0


def test_a_second_manual_reload_loads_again(spark, data_dir, scratch_dir, monkeypatch):
    published = []
    monkeypatch.setattr(Refresh, "publish_gold", lambda self, months: published.extend(months))
    for _ in range(2):
        markers = manual_month_reload(spark, f"{data_dir}/sf0.001", warehouse=scratch_dir)
        assert stages(markers, "yellow", 2023, 1) == STAGES
    assert spark.read.parquet(f"{scratch_dir}/ops/pipeline_state").count() == 8
    assert published == [("yellow", 2023, 1)] * 2


def test_a_build_publishes_every_table_with_all_trips(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    first = {(r.layer, r.table_name): r for r in lakehouse_build(spark, base, warehouse=scratch_dir).collect()}
    assert len(first) == 18
    trips = {s: spark.read.parquet(f"{base}/{s}_tripdata.parquet").count() for s in ("yellow", "green")}
    for (layer, name), row in first.items():
        if name in ("taxi_zone_lookup_raw", "dim_taxi_zones_v1"):
            assert row.n_rows == 265 and row.trips is None
        elif layer == "quarantine":
            assert 0 < row.trips < sum(trips.values())
        else:
            assert row.trips == trips.get(name.split("_")[0], sum(trips.values())), name
    markers = spark.read.parquet(f"{scratch_dir}/ops/pipeline_state")
    assert markers.groupBy("stage").count().select("count").distinct().collect() == [(36 + 33,)]
    again = lakehouse_build(spark, base, warehouse=scratch_dir)
    assert {(r.layer, r.table_name): r for r in again.collect()} == first
