"""Load ledgers and change detection, over every dataset-month at once.

Stage markers, upstream observations, the reprocess queue and run reports are
append-only tables; the current state of each is a grouped or windowed view.
A dataset-month is keyed by (service, year, month).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import fingerprint_differs, iso_instant, month_label, same

KEY = ["service", "year", "month"]

#: Stages of a month's load, in order.
STAGE_ORDER = ("ingestion", "bronze", "silver", "gold")

STAGE_STATE_COLUMNS = [
    "service", "year", "month", "dataset_month", "stage", "status", "recorded_at", "dag_id",
    "run_id", "task_id", "data_interval_start", "data_interval_end", "transformation_version",
    "state_uri",
]

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("dataset_month", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("state_uri", T.StringType()),
        T.StructField("lakehouse_root", T.StringType()),
        T.StructField("recorded_at", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("data_interval_start", T.StringType()),
        T.StructField("data_interval_end", T.StringType()),
        T.StructField("transformation_version", T.StringType()),
    ]
)

QUEUE_COLUMNS = [
    "service", "year", "month", "dataset_month", "start_stage", "reason", "status", "requested_at",
    "requested_by", "lakehouse_root", "request_uri", "transformation_version", "source_etag",
    "source_last_modified", "source_content_length", "completed_at",
]

RELOAD_REASONS = ("transformation_version_changed", "source_republish")
MANUAL_REASON = "manual_override"


def iso(ts: datetime) -> str:
    """ISO-8601 text with offset, as the ledgers store times."""
    return ts.isoformat()


def _latest(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one aggregation: a max
    over a struct whose leading fields are the ordering, so partial maxima
    combine map-side and no group is sorted in one task."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(
        *keys, *[F.col(f"_m.{c}").alias(c) for c in columns]
    )


# ---------------------------------------------------------------- stage state


def stage_marker_rows(
    months: DataFrame,
    stage: str,
    *,
    root: str,
    recorded_at: datetime,
    version: str | None,
    dag_id: str = "trip_refresh",
    run_id: str = "manual",
) -> DataFrame:
    """Success markers for the (service, year, month) rows of ``months``."""
    ym = month_label(F.col("year"), F.col("month"))
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    following = F.add_months(first, 1)
    return months.select(
        F.col("service").cast("string"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        ym.alias("dataset_month"),
        F.lit(stage).alias("stage"),
        F.lit("success").alias("status"),
        F.format_string(
            "%s/ops/pipeline_state/service=%s/year=%04d/month=%02d/stage=%s.json",
            F.lit(root), F.col("service"), F.col("year"), F.col("month"), F.lit(stage),
        ).alias("state_uri"),
        F.lit(root).alias("lakehouse_root"),
        F.lit(iso(recorded_at)).alias("recorded_at"),
        F.lit(dag_id).alias("dag_id"),
        F.lit(run_id).alias("run_id"),
        F.concat(F.lit("run_"), F.col("service"), F.lit(f"_{stage}")).alias("task_id"),
        F.date_format(first, "yyyy-MM-dd'T'00:00:00+00:00").alias("data_interval_start"),
        F.date_format(following, "yyyy-MM-dd'T'00:00:00+00:00").alias("data_interval_end"),
        F.lit(version).cast("string").alias("transformation_version"),
    )


def current_stage_state(markers: DataFrame) -> DataFrame:
    """Newest success marker per dataset-month and stage. Markers equal in
    state_uri and recorded_at are the same marker."""
    ok = markers.filter(F.col("status") == "success").withColumn("_ts", iso_instant(F.col("recorded_at")))
    ok = ok.dropDuplicates(["state_uri", "recorded_at"])
    cols = [c for c in STAGE_STATE_COLUMNS if c not in ("service", "year", "month", "stage", "recorded_at")]
    latest = _latest(ok, ["service", "year", "month", "stage"], [F.col("_ts"), F.col("state_uri")], ["_ts", *cols])
    return latest.withColumnRenamed("_ts", "recorded_at").select(*STAGE_STATE_COLUMNS)


def interrupted_months(state: DataFrame, version: str) -> DataFrame:
    """Months whose last load stopped before gold, from the current stage state.

    A load stopped if gold has no marker or an older one than a stage before it. It goes on at
    ``resumed_from``, the first stage without a marker, with an older one than the stage before
    it, or (but for ingestion) with one of another version.
    """
    marks = F.col("stage")
    months = state.groupBy(*KEY).agg(
        *(F.max(F.when(marks == s, F.col("recorded_at"))).alias(f"_{s}_at") for s in STAGE_ORDER),
        *(F.max(F.when(marks == s, F.col("transformation_version"))).alias(f"_{s}_version") for s in STAGE_ORDER),
    )
    at = {s: F.col(f"_{s}_at") for s in STAGE_ORDER}
    first = F.when(at["ingestion"].isNull(), "ingestion")
    for before, stage in zip(STAGE_ORDER, STAGE_ORDER[1:]):
        other = ~same(F.col(f"_{stage}_version"), F.lit(version))
        first = first.when(at[stage].isNull() | (at[stage] < at[before]) | other, stage)
    stopped = at["gold"].isNull() | (F.greatest(*(at[s] for s in STAGE_ORDER[:-1])) > at["gold"])
    return months.where(stopped).select(*KEY, month_label(F.col("year"), F.col("month")).alias("dataset_month"), first.alias("resumed_from"))


# ---------------------------------------------------------------- upstream fingerprints

FINGERPRINT = ["etag", "last_modified", "content_length"]


def detect_changes(observations: DataFrame) -> DataFrame:
    """Flag each observation whose fingerprint differs from the previous one of
    its month. The first is never a change; NULL equals NULL."""
    obs = observations.distinct().withColumn("observed_at", iso_instant(F.col("observed_at")))
    w = Window.partitionBy(*KEY).orderBy("observed_at", "etag", "last_modified", "content_length")
    prev = {c: F.lag(c).over(w) for c in FINGERPRINT}
    first = F.row_number().over(w) == 1
    differs = ~(
        same(F.col("etag"), prev["etag"])
        & same(F.col("last_modified"), prev["last_modified"])
        & same(F.col("content_length"), prev["content_length"])
    )
    return obs.select(
        *KEY, "observed_at", *FINGERPRINT,
        F.when(first, F.lit(False)).otherwise(differs).alias("source_metadata_changed"),
    )


def current_sources(observations: DataFrame) -> DataFrame:
    """Newest observation per month, with the number of distinct observations.
    The history itself is left as it is."""
    obs = observations.distinct().withColumn("_ts", iso_instant(F.col("observed_at")))
    cols = ["dataset_month", "_ts", *FINGERPRINT, "landing_uri", "audit_reason"]
    latest = _latest(obs, KEY, [F.col("_ts"), F.col("audit_state_uri")], cols)
    counts = obs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("observations"))
    return latest.join(counts, KEY).select(
        *KEY, "dataset_month", F.col("_ts").alias("observed_at"), *FINGERPRINT,
        "landing_uri", "audit_reason", F.col("observations").cast("long"),
    )


def source_versions(probes: DataFrame, observations: DataFrame) -> DataFrame:
    """Every version of each upstream file: a run of successful probes with one fingerprint.

    A fingerprint that returns after another one is a new version. ``landed_at`` is the
    first observation of the month with the version's fingerprint, NULL if never landed.
    """
    history = Window.partitionBy(*KEY).orderBy("probed_at", *FINGERPRINT)
    fingerprint = F.struct(*FINGERPRINT)
    starts = ~fingerprint.eqNullSafe(F.lag(fingerprint).over(history))
    versions = (
        probes.filter(F.col("http_status") == 200).withColumn("_starts", starts)
        .withColumn("version_number", F.count_if("_starts").over(history).cast("int"))
        .groupBy(*KEY, "version_number", *FINGERPRINT)
        .agg(F.min("probed_at").alias("first_seen"), F.max("probed_at").alias("last_seen"), F.count("*").alias("probes"))
    )
    landed = observations.groupBy(*KEY, *FINGERPRINT).agg(F.min(iso_instant(F.col("observed_at"))).alias("landed_at"))
    match = reduce(Column.__and__, [F.col(f"v.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*KEY, *FINGERPRINT)])
    following = F.lead("first_seen").over(Window.partitionBy(*KEY).orderBy("version_number"))
    return versions.withColumn("replaced_at", following).alias("v").join(landed.alias("o"), match, "left").select(
        *[F.col(f"v.{c}") for c in (*KEY, "version_number", *FINGERPRINT, "first_seen", "last_seen", "probes", "replaced_at")],
        "landed_at",
    )


def gold_sources(markers: DataFrame, observations: DataFrame) -> DataFrame:
    """Every gold load with the upstream version it was built from.

    That is the month's observation last made by the time of the load; an equal time counts.
    ``replaced_at`` is the time of the month's next gold load. ``source_changed_since`` tells
    whether the newest observation is of another version; without a source it is NULL.
    """
    loads = markers.where("stage = 'gold' and status = 'success'").dropDuplicates(["state_uri", "recorded_at"]).select(
        *KEY, iso_instant(F.col("recorded_at")).alias("at"), F.lit(1).alias("kind"),
        F.struct("run_id", "transformation_version").alias("load"), F.lit(None).alias("source"),
    )
    seen = observations.select(*KEY, iso_instant(F.col("observed_at")).alias("at"), *FINGERPRINT).distinct().select(
        *KEY, "at", F.lit(0).alias("kind"), F.lit(None).alias("load"), F.struct(F.col("at").alias("landed_at"), *FINGERPRINT).alias("source"),
    )
    order = Window.partitionBy(*KEY).orderBy("at", "kind", "source", "load")
    after = order.rowsBetween(1, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = loads.unionByName(seen).select(
        *KEY, "at", "load", F.last("source", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("source"),
        F.last("source", ignorenulls=True).over(whole).alias("newest"),
        F.first(F.when(F.col("load").isNotNull(), F.col("at")), ignorenulls=True).over(after).alias("replaced_at"),
    ).where("load is not null")
    return found.select(
        *KEY, F.col("at").alias("gold_recorded_at"), "load.run_id", "load.transformation_version", "replaced_at", "source.landed_at",
        *(F.col(f"source.{c}") for c in FINGERPRINT), F.when(F.col("source").isNotNull(), fingerprint_differs("source.", "newest.")).alias("source_changed_since"),
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """The newest HEAD probe of each month; fingerprint NULL unless found (200)."""
    latest = _latest(
        probes.distinct(), KEY, [F.col("probed_at")], ["probed_at", "source_url", "http_status", *FINGERPRINT]
    )
    found = F.col("http_status") == 200
    return latest.select(
        *KEY,
        "probed_at",
        "source_url",
        F.col("http_status").cast("int").alias("http_status"),
        *[F.when(found, F.col(c)).alias(c) for c in FINGERPRINT],
    )


# ---------------------------------------------------------------- planning


def month_spine(
    spark: SparkSession,
    services: tuple[str, ...],
    start_year: int,
    end: tuple[int, int],
    audit_months: int = 12,
) -> DataFrame:
    """Every month from January of the start year to the end month per service,
    flagged when inside the republish audit window."""
    end_year, end_month = end
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    months = svc.select(
        "service",
        F.explode(
            F.sequence(
                F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                F.make_date(F.lit(end_year), F.lit(end_month), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_d"),
    )
    y, m = F.year("_d").cast("int"), F.month("_d").cast("int")
    end_index = end_year * 12 + end_month
    return months.select(
        "service",
        y.alias("year"),
        m.alias("month"),
        month_label(y, m).alias("dataset_month"),
        ((F.lit(end_index) - (y * 12 + m)) < audit_months).alias("in_audit_window"),
    )


def with_stages(spine: DataFrame, markers: DataFrame) -> DataFrame:
    """Add to each month the stages with a success marker, and the newest one's time.
    Months without any have an empty list and NULL."""
    reached = markers.where((F.col("status") == "success") & F.col("stage").isin(*STAGE_ORDER)).groupBy("service", "year", "month").agg(
        F.collect_set("stage").alias("reached"), F.max(iso_instant(F.col("recorded_at"))).alias("last_recorded_at")
    )
    order = F.array(*map(F.lit, STAGE_ORDER))
    stages = F.filter(order, lambda s: F.coalesce(F.array_contains("reached", s), F.lit(False)))
    return spine.join(reached, ["service", "year", "month"], "left").select(*spine.columns, stages.alias("stages"), "last_recorded_at")


def stale_partitions(
    spine: DataFrame,
    state: DataFrame,
    current: DataFrame,
    probes: DataFrame,
    version: str,
) -> DataFrame:
    """Classify every spine month: new, built by older logic, republished
    upstream, or skipped. First matching rule wins."""
    gold = state.filter(F.col("stage") == "gold").select(
        *KEY, F.lit(True).alias("_has_gold"), F.col("transformation_version").alias("_gold_version")
    )
    stored = current.select(*KEY, *[F.col(c).alias(f"stored_{c}") for c in FINGERPRINT], F.lit(True).alias("_stored"))
    probe = latest_probes(probes).select(
        *KEY, F.col("http_status").alias("_status"), *[F.col(c).alias(f"probe_{c}") for c in FINGERPRINT]
    )
    df = spine.join(gold, KEY, "left").join(stored, KEY, "left").join(probe, KEY, "left")
    is_current = F.coalesce(F.col("_gold_version") == F.lit(version), F.lit(False))
    missing = ~F.coalesce(F.col("_status") == 200, F.lit(False))
    changed = F.coalesce(F.col("_stored"), F.lit(False)) & fingerprint_differs("stored_", "probe_")
    has_gold = F.coalesce(F.col("_has_gold"), F.lit(False))
    decision = (
        F.when(is_current & ~F.col("in_audit_window"), "skip_outside_window")
        .when(is_current & missing, "skip_missing_source")
        .when(is_current & changed, "source_republish")
        .when(is_current, "skip_current")
        .when(missing, "skip_missing_source")
        .when(has_gold, "transformation_version_changed")
        .otherwise("new_month")
    )
    d = F.col("decision")
    return df.withColumn("decision", decision).select(
        *KEY, "dataset_month", "in_audit_window", "decision",
        F.when(d.isin(*RELOAD_REASONS), d).alias("reprocess_reason"),
        F.when(d == "transformation_version_changed", "bronze")
        .when(d.isin("source_republish", "new_month"), "ingestion")
        .alias("start_stage"),
        F.when(d == "transformation_version_changed", "airflow_transformation_version")
        .when(d == "source_republish", "airflow_source_audit")
        .when(d == "new_month", "airflow_new_partition")
        .alias("requested_by"),
        d.isin(*RELOAD_REASONS).alias("queued"),
    )


ACTIONABLE = ("new_month", "transformation_version_changed", "source_republish")


def actionable_in_order(stale: DataFrame) -> DataFrame:
    """Actionable months numbered 1, 2, ... per service, oldest first."""
    w = Window.partitionBy("service").orderBy("year", "month")
    return stale.filter(F.col("decision").isin(*ACTIONABLE)).withColumn("run", F.row_number().over(w).cast("int"))


def next_partitions(stale: DataFrame, probes: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` oldest actionable months per service, with the fingerprint of
    the month's newest probe."""
    picked = actionable_in_order(stale).filter(F.col("run") <= n)
    probe = latest_probes(probes).select(*KEY, *[F.col(c).alias(f"source_{c}") for c in FINGERPRINT])
    return picked.join(probe, KEY, "left").select(
        *KEY, "dataset_month", "reprocess_reason", "start_stage", "requested_by",
        "source_etag", "source_last_modified", "source_content_length",
    )


def backfill_schedule(stale: DataFrame) -> DataFrame:
    """Successive runs per service until nothing is stale: since a load changes
    only its own month, run r loads the r-th oldest actionable month."""
    return actionable_in_order(stale).select(
        "service", "run", "year", "month", "dataset_month", "reprocess_reason", "start_stage"
    )


# ---------------------------------------------------------------- reprocess queue


def request_uri(root: str) -> Column:
    return F.format_string(
        "%s/ops/reprocess_queue/service=%s/year=%04d/month=%02d/request.json",
        F.lit(root), F.col("service"), F.col("year"), F.col("month"),
    )


def upsert_requests(queue: DataFrame, chosen: DataFrame, now: datetime, version: str, root: str) -> DataFrame:
    """A chosen month with a reload reason replaces its month's request as a
    fresh pending one; other months keep their row unchanged."""
    new = chosen.filter(F.col("reprocess_reason").isNotNull()).select(
        *KEY,
        month_label(F.col("year"), F.col("month")).alias("dataset_month"),
        "start_stage",
        F.col("reprocess_reason").alias("reason"),
        F.lit("pending").alias("status"),
        F.lit(iso(now)).alias("requested_at"),
        "requested_by",
        F.lit(root).alias("lakehouse_root"),
        request_uri(root).alias("request_uri"),
        F.lit(version).alias("transformation_version"),
        "source_etag",
        "source_last_modified",
        F.col("source_content_length").cast("long"),
        F.lit(None).cast("string").alias("completed_at"),
    )
    kept = queue.select(*QUEUE_COLUMNS).distinct().join(new.select(*KEY), KEY, "left_anti")
    return kept.unionByName(new)


def complete_requests(queue: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Complete the request of each run that finished gold for an automatic
    reason; manual reloads and months without a request change nothing."""
    done = (
        runs.filter(F.col("reprocess_reason").isNotNull() & (F.col("reprocess_reason") != MANUAL_REASON))
        .select(*KEY, F.lit(True).alias("_done"))
        .distinct()
    )
    q = queue.join(done, KEY, "left")
    hit = F.coalesce(F.col("_done"), F.lit(False))
    return q.select(
        *[
            F.when(hit, F.lit("completed")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, F.lit(iso(now))).otherwise(F.col(c)).alias(c) if c == "completed_at"
            else F.col(c)
            for c in QUEUE_COLUMNS
        ]
    )


# ---------------------------------------------------------------- republish audit


def republish_audit(spine: DataFrame, current: DataFrame, probes: DataFrame) -> DataFrame:
    """Stored fingerprint against the newest probe for every spine month that
    has a stored observation."""
    stored = current.select(*KEY, *[F.col(c).alias(f"stored_{c}") for c in FINGERPRINT])
    probe = latest_probes(probes).select(
        *KEY, F.col("http_status").alias("probe_status"), *[F.col(c).alias(f"probe_{c}") for c in FINGERPRINT]
    )
    df = spine.join(stored, KEY, "inner").join(probe, KEY, "left")
    changed = F.coalesce(F.col("probe_status") == 200, F.lit(False)) & fingerprint_differs("stored_", "probe_")
    return df.select(
        *KEY, "in_audit_window", "probe_status",
        "stored_etag", "probe_etag", "stored_last_modified", "probe_last_modified",
        "stored_content_length", "probe_content_length",
        changed.alias("changed"),
    )


# ---------------------------------------------------------------- run audit

RUN_AUDIT_COLUMNS = [
    "audit_id", "environment_name", "service_name", "dataset_month", "artifact_digest",
    "transformation_version", "dag_id", "run_id", "verification_status", "report_s3_uri",
    "metadata_json", "recorded_at",
]


def canonical_json_udf():
    """A vectorized UDF rewriting JSON text canonically: keys sorted by code
    point at every level, ', ' and ': ' separators, non-ASCII escaped.

    The function is built here so that it travels to the executors by value and
    needs nothing but the standard library there.
    """

    def canonical(texts: pd.Series) -> pd.Series:
        import json as _json

        def one(text):
            if text is None:
                return None
            return _json.dumps(_json.loads(text), sort_keys=True, ensure_ascii=True)

        return texts.map(one)

    return F.pandas_udf(canonical, "string")


def canonical_reports(reports: DataFrame) -> DataFrame:
    udf = canonical_json_udf()
    return reports.select(
        *[udf(F.col(c)).alias(c) if c == "metadata_json" else F.col(c) for c in RUN_AUDIT_COLUMNS]
    )


def latest_reports(audit: DataFrame) -> DataFrame:
    """Newest report per environment, service and month (ties: greater id), with
    how many reports exist and how many failed."""
    keys = ["environment_name", "service_name", "dataset_month"]
    cols = ["audit_id", "verification_status", "transformation_version", "recorded_at"]
    latest = _latest(audit, keys, [F.col("recorded_at"), F.col("audit_id")], cols)
    counts = audit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("verification_status") == "failed").alias("failed"),
    )
    return latest.join(counts, keys).select(
        *keys, *cols, F.col("reports").cast("long"), F.col("failed").cast("long")
    )
