"""Landing folders, control documents, gold sources, trip keys, trailing profiles and typical weeks, counted by hand."""

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tripyard.operators.ledger import current_stage_state, gold_sources, stage_marker_rows
from tripyard.operators.summaries import month_summaries, trailing_profile
from tripyard.operators.weeks import typical_week, with_trip_keys
from tripyard.plans.landing_sync import LandingSync
from tripyard.sources.control_files import read_ledger

NOW = datetime(2025, 1, 6, 6, tzinfo=timezone.utc)


def test_only_changed_months_are_read_and_loaded(spark, scratch_dir, monkeypatch):
    write = lambda month, rows: spark.createDataFrame(rows, "VendorID bigint, fare_amount double").coalesce(1).write.mode("overwrite").parquet(
        f"{scratch_dir}/landed/green/year=2024/month={month}")
    write("01", [(1, 5.0), (2, None)])
    write("02", [(1, 1.0), (1, 1.0), (3, 2.0)])
    sync = LandingSync(spark, f"{scratch_dir}/landed", f"{scratch_dir}/lake", NOW)
    changes = lambda: {r.month: r.change for r in sync.update().collect()}
    assert changes() == {1: "new", 2: "new"}
    read = []
    monkeypatch.setattr(LandingSync, "rows", lambda self, s, months, rows=LandingSync.rows: read.append(months) or rows(self, s, months))
    assert changes() == {1: "unchanged", 2: "unchanged"} and read == []
    write("01", [(2, None), (1, 5.0)])  # the same rows in another order
    write("02", [(1, 1.0), (3, 2.0)])  # one copy less
    write("03", [(4, 4.0)])
    assert changes() == {1: "unchanged", 2: "changed", 3: "new"}
    assert read == [[(2024, 1), (2024, 2), (2024, 3)], [(2024, 2), (2024, 3)]]
    found = {r.dataset_month: (r.row_count, r.fare_sum) for r in sync.overview(sync.update()).collect()}
    assert found == {"2024-01": (2, 5.0), "2024-02": (2, 3.0), "2024-03": (1, 4.0)}
    assert spark.read.parquet(f"{scratch_dir}/lake/ops/pipeline_state").count() == 4


def test_a_ledger_is_read_from_its_documents(spark, scratch_dir):
    months = spark.createDataFrame([("green", 2024, 1), ("green", 2024, 2)], "service string, year int, month int")
    markers = [stage_marker_rows(months, s, root="/x", recorded_at=NOW, version=v) for s, v in (("bronze", None), ("gold", "v1"))]
    table = markers[0].unionByName(markers[1])
    for r in table.select("state_uri", F.to_json(F.struct(*table.columns)).alias("text")).collect():  # without a version, the field is missing
        os.makedirs(os.path.dirname(f"{scratch_dir}{r.state_uri}"), exist_ok=True)
        with open(f"{scratch_dir}{r.state_uri}", "w") as f:
            f.write(r.text)
    documents = read_ledger(spark, f"{scratch_dir}/x", "pipeline_state", "/x")
    assert sorted(r.document_uri for r in documents.collect()) == sorted(r.state_uri for r in table.collect())
    assert sorted(map(str, current_stage_state(documents).collect())) == sorted(map(str, current_stage_state(table).collect()))
    assert read_ledger(spark, f"{scratch_dir}/x", "reprocess_queue").count() == 0


def test_the_source_of_each_gold_load(spark):
    at = lambda day: f"2024-01-{day:02d}T00:00:00+00:00"
    markers = spark.createDataFrame(
        [("green", 2024, 1, "gold", "success", f"/m{d}", at(d), f"run{d}", None) for d in (2, 5, 5, 9)] + [("green", 2024, 2, "gold", "success", "/n", at(1), "run", "v")],
        "service string, year int, month int, stage string, status string, state_uri string, recorded_at string, run_id string, transformation_version string")
    seen = [(1, at(3), "a"), (1, at(5), "b"), (1, at(5), "b"), (1, at(10), "b"), (2, at(4), "z")]
    observations = spark.createDataFrame([("green", 2024, m, t, e, None, 1) for m, t, e in seen],
                                         "service string, year int, month int, observed_at string, etag string, last_modified string, content_length bigint")
    found = gold_sources(markers, observations).orderBy("month", "gold_recorded_at").collect()
    assert [(r.run_id, r.etag, r.source_changed_since, r.replaced_at and r.replaced_at.day) for r in found] == [
        ("run2", None, None, 5), ("run5", "b", False, 9), ("run9", "b", False, None), ("run", None, None, None)]


def test_trip_keys_last(spark):
    kind = "fare double, note string, source_file string"
    rows = [(0.0, None, "f"), (-0.0, None, "f"), (0.0, "", "f"), (1.5, "x", "f")]
    keys = lambda r: {(k.trip_key, k.copy_number, k.copies) for k in with_trip_keys(spark.createDataFrame(r, kind), "green").collect()}
    first, more = keys(rows), keys([*reversed(rows), (1.5, "x", "f")])
    assert len({k for k, _, _ in first}) == 4 and sorted(c for _, _, c in first) == [1, 1, 2, 2]
    assert {k for k, _, _ in first} < {k for k, _, _ in more} and len(more) == 5


def test_trailing_profiles_merge_months(spark):
    file = lambda y, m: f"/x/landing/green/year={y}/month={m:02d}/f"
    rows = [(file(2023, 1), 1.0, "a"), (file(2023, 12), 1.0, None), (file(2023, 12), 2.0, "b"), (file(2024, 1), -0.0, "a"), (file(2024, 1), 0.0, "c")]
    found = trailing_profile(month_summaries(spark.createDataFrame(rows, "source_file string, n double, t string")))
    assert {(r.dataset_month, r.column_name): (r.months, r.row_count, r.null_count, r.distinct_count) for r in found.collect()} == {
        ("2023-01", "n"): (1, 1, 0, 1), ("2023-01", "t"): (1, 1, 0, 1), ("2023-12", "n"): (2, 3, 0, 2), ("2023-12", "t"): (2, 3, 1, 2),
        ("2024-01", "n"): (2, 4, 0, 3), ("2024-01", "t"): (2, 4, 1, 3)}


def test_typical_week(spark):
    rows = [("green", 7, date(2024, 10, 6), 1, 8, s) for s in (10.0, 20.0, 30.0, None)] + [("green", 7, date(2024, 10, 7), 2, 8, 40.0), ("green", None, date(2024, 10, 6), 1, 0, 5.0),
            ("green", 9, date(2024, 9, 30), 2, 0, 5.0)]
    fact = spark.createDataFrame(rows, "service_type string, pu_location_id bigint, pickup_date date, dow int, pickup_hour int, avg_speed_mph double")
    zones = spark.createDataFrame([(7, "Seven")], "location_id bigint, zone_name string")
    week = typical_week(fact, zones, date(2024, 10, 1), date(2024, 10, 14)).collect()
    assert len(week) == 2 * 168 and sum(r.trip_count for r in week) == 6
    hours = {(r.pu_location_id, r.dow, r.pickup_hour): (r.pu_zone_name, r.trip_count, r.trips_per_hour, r.median_speed_mph, r.speed_ratio) for r in week}
    assert hours[7, 1, 8] == ("Seven", 4, 2.0, 20.0, 1.0) and hours[7, 2, 8] == ("Seven", 1, 0.5, 40.0, 2.0)
    assert hours[None, 1, 0] == (None, 1, 0.5, 5.0, 1.0) and hours[7, 3, 3] == ("Seven", 0, 0.0, None, None)
