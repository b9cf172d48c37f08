"""Layers kept up month by month, on three months of a few trips each."""

import math
import re
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tripyard.functions.columns import path_dataset
from tripyard.operators.ledger import STAGE_ORDER, current_stage_state, interrupted_months, stage_marker_rows
from tripyard.operators.metrics import daily_metrics, dq_metrics, hourly_zone_metrics, merged_percentiles
from tripyard.plans.context import DEFAULT_CONTEXT
from tripyard.rules import SERVICES
from tripyard.session import matching

MONTHS = ["2024-01", "2024-02", "2024-03"]
NOW = datetime(2025, 1, 6, 6, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def base(spark, data_dir, tmp_path_factory):
    """Landed tables with three months of trips, some of which began in another month."""
    folder = str(tmp_path_factory.mktemp("landed"))
    for s in SERVICES:
        trips = spark.read.parquet(f"{data_dir}/sf0.001/{s}_tripdata.parquet")
        trips.where(path_dataset(F.col("source_file")).isin(MONTHS)).coalesce(1).write.parquet(f"{folder}/{s}_tripdata.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/taxi_zone_lookup.parquet").write.parquet(f"{folder}/taxi_zone_lookup.parquet")
    return folder


def rows(df):
    """All rows in a fixed order, for which sums lose their last digits."""
    rough = lambda v: f"{v:.5g}" if isinstance(v, float) else repr(v)
    return sorted(([r[c] for c in sorted(df.columns)] for r in df.collect()), key=lambda r: [rough(v) for v in r])


def same(a, b):
    a, b = (x if isinstance(x, list) else rows(x) for x in (a, b))
    near = lambda x, y: math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
    return len(a) == len(b) > 0 and all(near(x, y) for r, q in zip(a, b) for x, y in zip(r, q))


def files(spark, folder):
    return {f for f in matching(spark, f"{folder}/source_year=*/source_month=*/*.parquet")}


def test_value_counts_are_shuffled_once_for_percentiles(spark):
    parts = [("a", "total_amount", 1.0, 2), ("a", "total_amount", 1.0, 3), ("a", "total_amount", 9.0, 4), ("a", "total_amount", None, 7),
             ("a", "trip_distance", 5.0, 1), (None, "total_amount", 3.0, 1), (None, "total_amount", 4.0, 1)]
    counts = spark.createDataFrame(parts, "day string, measure string, value double, n long")
    found = merged_percentiles(counts, ["day"], ("total_amount", "trip_distance"))
    assert {(r.day, r.median_total_amount, r.p90_total_amount, r.median_trip_distance) for r in found.collect()} == {("a", 1.0, 9.0, 5.0), (None, 3.0, 4.0, None)}
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange ") == 1


def markers(spark, stages, month=1, version=DEFAULT_CONTEXT.version):
    """Markers written an hour apart, in the order given."""
    made = [
        stage_marker_rows(spark.createDataFrame([("green", 2024, month)], "service string, year int, month int"), s,
                          root="/x", recorded_at=datetime(2024, 12, 1, at, tzinfo=timezone.utc), version=version)
        for at, s in enumerate(stages)
    ]
    out = made[0]
    for m in made[1:]:
        out = out.unionByName(m)
    return out


@pytest.mark.parametrize("done,resumed", [
    (["ingestion"], "bronze"), (["ingestion", "bronze"], "silver"), (["ingestion", "bronze", "silver"], "gold"),
    (["bronze"], "ingestion"), ([*STAGE_ORDER, "ingestion"], "bronze"), ([*STAGE_ORDER, "ingestion", "bronze"], "silver"),
    ([*STAGE_ORDER, "silver"], "gold"), (list(STAGE_ORDER), None),
])
def test_where_an_interrupted_load_goes_on(spark, done, resumed):
    found = interrupted_months(current_stage_state(markers(spark, done)), DEFAULT_CONTEXT.version).collect()
    assert [r.resumed_from for r in found] == ([resumed] if resumed else [])


def test_stages_of_another_version_run_again(spark):
    history = markers(spark, ["ingestion", "bronze", "silver"], version=None)
    assert interrupted_months(current_stage_state(history), "v").first().resumed_from == "bronze"
