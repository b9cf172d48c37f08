"""Ledger rules on small control records built in the test (made-up values)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from tripyard.operators import ledger as L

NOW = datetime(2024, 4, 1, 6, 0, tzinfo=timezone.utc)


def _obs(spark, rows):
    return spark.createDataFrame(
        rows,
        "service string, year int, month int, dataset_month string, source_url string, landing_uri string, "
        "etag string, last_modified string, content_length bigint, observed_at string, audit_reason string, "
        "current_state_uri string, audit_state_uri string",
    )


def _o(service, y, m, etag, length, at, last="Mon, 01 Jan 2024 00:00:00 GMT"):
    return (service, y, m, f"{y:04d}-{m:02d}", "u", "l", etag, last, length, at, "landing_ingest", "c", f"a-{etag}-{at}")


def test_first_observation_is_not_a_change(spark):
    df = L.detect_changes(_obs(spark, [_o("yellow", 2024, 3, "a", 100, "2024-04-01T00:00:00+00:00")]))
    assert [r.source_metadata_changed for r in df.collect()] == [False]


def test_differing_fingerprint_is_a_change_and_repeats_count_once(spark):
    rows = [
        _o("green", 2024, 4, "b", 200, "2024-05-02T00:00:00+00:00"),
        _o("green", 2024, 4, "a", 100, "2024-05-01T00:00:00+00:00"),
        _o("green", 2024, 4, "a", 100, "2024-05-01T00:00:00+00:00"),
    ]
    df = L.detect_changes(_obs(spark, rows)).orderBy("observed_at").collect()
    assert [r.source_metadata_changed for r in df] == [False, True]
    cur = L.current_sources(_obs(spark, rows)).collect()
    assert len(cur) == 1 and cur[0].etag == "b" and cur[0].observations == 2


def test_null_fingerprint_equals_null(spark):
    rows = [_o("yellow", 2024, 1, None, 1, "2024-02-01T00:00:00+00:00", last=None),
            _o("yellow", 2024, 1, None, 1, "2024-02-02T00:00:00+00:00", last=None)]
    df = L.detect_changes(_obs(spark, rows)).orderBy("observed_at").collect()
    assert [r.source_metadata_changed for r in df] == [False, False]


def _markers(spark, rows):
    return spark.createDataFrame(rows, L.MARKER_SCHEMA)


def _m(y, m, stage, version, at):
    return ("yellow", y, m, f"{y:04d}-{m:02d}", stage, "success", f"s/{y}/{m}/{stage}", "/root", at, "d", "r", "t",
            None, None, version)


def test_stage_state_keeps_newest_marker_with_offsets(spark):
    rows = [_m(2024, 1, "gold", "v1", "2024-02-01T10:00:00+00:00"),
            _m(2024, 1, "gold", "v2", "2024-02-01T09:30:00.123456-01:00"),
            _m(2024, 1, "gold", "v2", "2024-02-01T09:30:00.123456-01:00")]
    out = L.current_stage_state(_markers(spark, rows)).collect()
    assert len(out) == 1 and out[0].transformation_version == "v2"
    assert out[0].recorded_at == datetime(2024, 2, 1, 10, 30, 0, 123456)


def test_staleness_scenario(spark):
    """Months 2023-01..2024-03 numbered i = 0..14, run as of 2024-03 with v2.
    Source missing when i%7 == 6; gold absent when i%5 == 4, v1 when i%5 == 3,
    else v2; fingerprint differs from the stored one when i%4 == 1."""
    months = [(2023 + (i // 12), i % 12 + 1) for i in range(15)]
    markers, obs, probes = [], [], []
    for i, (y, m) in enumerate(months):
        if i % 5 != 4:
            markers.append(_m(y, m, "gold", "v1" if i % 5 == 3 else "v2", "2024-03-01T00:00:00+00:00"))
        obs.append(_o("yellow", y, m, "e0", 10, "2024-01-01T00:00:00+00:00"))
        missing = i % 7 == 6
        etag = "e1" if i % 4 == 1 else "e0"
        probes.append(("yellow", y, m, "u", datetime(2024, 3, 5, tzinfo=timezone.utc), 404 if missing else 200,
                       None if missing else etag, None if missing else "Mon, 01 Jan 2024 00:00:00 GMT",
                       None if missing else 10))
    probe_df = spark.createDataFrame(
        probes, "service string, year int, month int, source_url string, probed_at timestamp, http_status int, "
        "etag string, last_modified string, content_length bigint")
    spine = L.month_spine(spark, ("yellow",), 2023, (2024, 3), 12)
    stale = L.stale_partitions(spine, L.current_stage_state(_markers(spark, markers)),
                               L.current_sources(_obs(spark, obs)), probe_df, "v2")
    got = {(r.year - 2023) * 12 + r.month - 1: (r.decision, r.reprocess_reason) for r in stale.collect()}
    assert len(got) == 15
    assert {i for i, d in got.items() if d[0] == "new_month"} == {4, 9, 14}
    assert {i for i, d in got.items() if d[0] == "transformation_version_changed"} == {3, 8}
    assert {i for i, d in got.items() if d[0] == "source_republish"} == {5}
    # Months 0..2 are current and older than the 12-month window: skipped
    # whether or not their fingerprint changed (month 1 changed).
    assert {i for i, d in got.items() if d[0] == "skip_outside_window"} == {0, 1, 2}
    assert {i for i, d in got.items() if d[0] == "skip_missing_source"} == {6, 13}
    assert {i for i, d in got.items() if d[0] == "skip_current"} == {7, 10, 11, 12}
    nxt = L.next_partitions(stale, probe_df).collect()
    assert [(r.year, r.month) for r in nxt] == [(2023, 4)]
    runs = L.backfill_schedule(stale).orderBy("run").collect()
    assert [((r.year - 2023) * 12 + r.month - 1) for r in runs] == [3, 4, 5, 8, 9, 14]


QUEUE = ("service string, year int, month int, dataset_month string, start_stage string, reason string, "
         "status string, requested_at string, requested_by string, lakehouse_root string, request_uri string, "
         "transformation_version string, source_etag string, source_last_modified string, "
         "source_content_length bigint, completed_at string")


def test_request_pending_then_completed(spark):
    empty = spark.createDataFrame([], QUEUE)
    chosen = spark.createDataFrame(
        [("yellow", 2024, 6, "2024-06", "transformation_version_changed", "bronze", "airflow_transformation_version",
          "e", "lm", 5)],
        "service string, year int, month int, dataset_month string, reprocess_reason string, start_stage string, "
        "requested_by string, source_etag string, source_last_modified string, source_content_length bigint")
    q = L.upsert_requests(empty, chosen, NOW, "v2", "/root")
    r = q.collect()[0]
    assert (r.status, r.completed_at, r.start_stage) == ("pending", None, "bronze")
    assert r.request_uri == "/root/ops/reprocess_queue/service=yellow/year=2024/month=06/request.json"
    later = datetime(2024, 4, 1, 7, 0, tzinfo=timezone.utc)
    done = L.complete_requests(q, chosen, later).collect()[0]
    assert (done.status, done.completed_at) == ("completed", "2024-04-01T07:00:00+00:00")
    manual = chosen.withColumn("reprocess_reason", F.lit("manual_override"))
    kept = L.complete_requests(q, manual, later).collect()[0]
    assert kept.status == "pending"


def test_canonical_json(spark):
    # Made-up report metadata.
    df = spark.createDataFrame([(1, '{"b": [2, 1], "a": {"z": 1, "é": "ü"}}')], "audit_id bigint, metadata_json string")
    udf = L.canonical_json_udf()
    out = df.select(udf("metadata_json").alias("j")).collect()[0].j
    assert out == '{"a": {"z": 1, "\\u00e9": "\\u00fc"}, "b": [2, 1]}'


PROBES = ("service string, year int, month int, source_url string, probed_at timestamp, http_status int, "
          "etag string, last_modified string, content_length bigint")


def test_a_fingerprint_that_returns_is_a_new_version(spark):
    def probe(day, etag, status=200):
        return ("yellow", 2024, 1, "u", datetime(2024, 3, day, tzinfo=timezone.utc), status, etag, None, 1)

    probes = spark.createDataFrame([probe(1, "a"), probe(2, None, 503), probe(3, "a"), probe(4, "b"), probe(5, "a"), probe(6, None)], PROBES)
    landed = [_o("yellow", 2024, 1, "b", 1, at, last=None) for at in ("2024-03-09T00:00:00+00:00", "2024-03-08T23:30:00-01:00")]
    got = L.source_versions(probes, _obs(spark, landed * 2)).orderBy("version_number").collect()
    day = lambda t: t and t.day
    assert [(r.version_number, r.etag, day(r.first_seen), day(r.last_seen), r.probes, day(r.replaced_at)) for r in got] == [
        (1, "a", 1, 3, 2, 4), (2, "b", 4, 4, 1, 5), (3, "a", 5, 5, 1, 6), (4, None, 6, 6, 1, None)]
    assert [r.landed_at for r in got] == [None, datetime(2024, 3, 9), None, None]
