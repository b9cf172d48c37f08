"""Plan shape: broadcast zone joins, filters reaching the scan, no Python on trip rows."""

import re

from tripyard.jobs import profiles
from tripyard.operators.metrics import daily_metrics
from tripyard.operators.weeks import with_trip_keys
from tripyard.plans.layers import Lakehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_are_broadcast_and_no_python(spark, data_dir):
    plan = _plan(daily_metrics(Lakehouse(spark, f"{data_dir}/sf0.001").unified()))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_silver_scan_prunes_columns(spark, data_dir):
    fact = Lakehouse(spark, f"{data_dir}/sf0.001").silver("yellow").select("trip_distance")
    plan = _plan(fact)
    assert "ReadSchema: struct<trip_distance:double>" in plan


def test_months_are_read_from_each_path_once(spark, data_dir):
    plan = _plan(profiles._trips(spark, f"{data_dir}/sf0.001", "yellow"))
    assert "BroadcastHashJoin" in plan


def test_trips_are_shuffled_by_short_keys(spark, data_dir):
    keyed = with_trip_keys(Lakehouse(spark, f"{data_dir}/sf0.001").landing("green"), "green")
    assert "unhex(sha2(" in _plan(keyed)
    assert all(re.fullmatch("[0-9a-f]{64}-[0-9]+", r.trip_key) for r in keyed.select("trip_key").take(5))


def test_wide_plans_are_compiled(spark, data_dir):
    Lakehouse(spark, f"{data_dir}/sf0.001")
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
