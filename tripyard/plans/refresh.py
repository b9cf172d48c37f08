"""The monthly refresh: plan which month each service needs, load it from
landing through bronze, silver and gold, publish the metric tables, and keep
the ledgers (stage markers, upstream observations, reprocess queue).

Every layer is written before its stage marker, so a stopped run restarts at
the first stage of a month that has no marker from this run. Month-partitioned
layers are replaced month by month; gold tables are rebuilt in full from
silver (a landed file can hold pickups of other months, so per-month gold
would be wrong, and stored percentiles cannot be merged).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import in_month, month_label
from ..operators import ledger as L
from ..operators import quality as Q
from ..operators.metrics import dq_metrics
from ..operators.quarantine import quarantine
from ..operators.silver import for_month, to_silver
from ..operators.zones import sized_for_broadcast, zone_dimension
from ..session import exists, pin_utc
from ..sinks.writers import append_table, overwrite_months, replace_table
from ..sources.landing import check_service, with_file, with_lineage
from ..sources.months import read_month_table
from .context import RunContext
from .gates import gold_suites, silver_suites
from .layers import TRIP_TABLES, table
from .stored import store, store_gold


@dataclass(frozen=True)
class Warehouse:
    """Locations of the published tables and ledgers under one root."""

    root: str

    def bronze(self, service: str) -> str:
        return f"{self.root}/bronze/{service}_tripdata_raw"

    def silver(self, service: str) -> str:
        return f"{self.root}/silver/{service}_tripdata_silver"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def releases(self) -> str:
        return f"{self.root}/ops/gold_releases"

    def dq(self, service: str) -> str:
        return f"{self.root}/ops/{service}_tripdata_dq_metrics_v1"

    @property
    def bronze_zones(self) -> str:
        return f"{self.root}/bronze/taxi_zone_lookup_raw"

    @property
    def zones(self) -> str:
        return f"{self.root}/silver/dim_taxi_zones_v1"

    @property
    def markers(self) -> str:
        return f"{self.root}/ops/pipeline_state"

    @property
    def started(self) -> str:
        return f"{self.root}/ops/loads_started"

    @property
    def observations(self) -> str:
        return f"{self.root}/ops/source_metadata_audit"

    @property
    def queue(self) -> str:
        return f"{self.root}/ops/reprocess_queue"

    @property
    def quality(self) -> str:
        return f"{self.root}/ops/quality_reports"


class Refresh:
    """One refresh run over landed tables in ``base`` into warehouse ``wh``."""

    def __init__(self, spark: SparkSession, base: str, wh: Warehouse, ctx: RunContext, block_on_failed_checks: bool = False):
        pin_utc(spark)
        self.spark, self.base, self.wh, self.ctx = spark, base, wh, ctx
        self.block = block_on_failed_checks

    # ------------------------------------------------------------ ledgers

    def _t(self, name: str) -> DataFrame:
        return table(self.spark, self.base, name)

    def _written(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if exists(self.spark, path) else None

    def markers(self) -> DataFrame:
        """The marker history: shipped markers plus those this warehouse wrote."""
        shipped = self._t("stage_markers")
        mine = self._written(self.wh.markers)
        return shipped if mine is None else shipped.unionByName(mine.select(*shipped.columns))

    def observations(self) -> DataFrame:
        shipped = self._t("source_observations")
        mine = self._written(self.wh.observations)
        return shipped if mine is None else shipped.unionByName(mine.select(*shipped.columns))

    def queue(self) -> DataFrame:
        """The newest queue snapshot, or the shipped queue before the first one."""
        from ..streaming.ledger_streams import read_version

        latest = read_version(self.spark, self.wh.queue)
        return self._t("reprocess_requests").select(*L.QUEUE_COLUMNS) if latest is None else latest

    def _write_queue(self, df: DataFrame) -> None:
        from ..streaming.ledger_streams import versions

        v = (versions(self.spark, self.wh.queue) or [0])[-1] + 1
        replace_table(df, f"{self.wh.queue}/v={v}")

    def stale(self) -> DataFrame:
        c = self.ctx
        spine = L.month_spine(self.spark, c.services, c.start_year, c.end, c.audit_months)
        return L.stale_partitions(
            spine, L.current_stage_state(self.markers()), L.current_sources(self.observations()),
            self._t("source_probes"), c.version,
        )

    def plan(self) -> list[dict]:
        """Next month per service; at most one row per service reaches the driver."""
        return [r.asDict() for r in L.next_partitions(self.stale(), self._t("source_probes")).collect()]

    # ------------------------------------------------------------ stages

    def _done_stages(self, service: str, year: int, month: int) -> set[str]:
        mine = self._written(self.wh.markers)
        if mine is None:
            return set()
        rows = mine.filter(
            (F.col("service") == service) & (F.col("year") == year) & (F.col("month") == month)
            & (F.col("run_id") == self.ctx.run_id) & (F.col("status") == "success")
        ).select("stage").distinct().collect()
        return {r[0] for r in rows}

    def _start(self, service: str, year: int, month: int) -> None:
        """Record that this run begins to load a month."""
        begun = [(self.ctx.run_id, service, year, month)]
        append_table(self.spark.createDataFrame(begun, "run_id string, service string, year int, month int"), self.wh.started)

    def _mark(self, service: str, year: int, month: int, stage: str) -> None:
        self._mark_all(self.spark.createDataFrame([(service, year, month)], "service string, year int, month int"), stage)

    def _mark_all(self, months: DataFrame, stage: str) -> None:
        c = self.ctx
        append_table(
            L.stage_marker_rows(months, stage, root=c.root, recorded_at=c.now, version=c.version,
                                dag_id=c.dag_id, run_id=c.run_id),
            self.wh.markers,
        )

    def _landing_month(self, service: str, year: int, month: int) -> DataFrame:
        return self._t(TRIP_TABLES[check_service(service)]).filter(in_month(F.col("source_file"), year, month))

    def ingest(self, service: str, year: int, month: int) -> None:
        """Record the upstream fingerprint observed when the month is landed (the
        month's newest probe)."""
        probe = L.latest_probes(self._t("source_probes")).filter(
            (F.col("service") == service) & (F.col("year") == year) & (F.col("month") == month)
        )
        c = self.ctx
        stamp = c.now.isoformat()
        obs = probe.select(
            "service", "year", "month", month_label(F.col("year"), F.col("month")).alias("dataset_month"),
            "source_url",
            F.format_string("%s/landing/%s/year=%04d/month=%02d/%s_tripdata_%04d-%02d.parquet", F.lit(c.root),
                            F.col("service"), F.col("year"), F.col("month"), F.col("service"), F.col("year"),
                            F.col("month")).alias("landing_uri"),
            "etag", "last_modified", "content_length",
            F.lit(stamp).alias("observed_at"), F.lit("landing_ingest").alias("audit_reason"),
            F.format_string("%s/ops/source_metadata/service=%s/year=%04d/month=%02d/current.json", F.lit(c.root),
                            F.col("service"), F.col("year"), F.col("month")).alias("current_state_uri"),
            F.format_string("%s/ops/source_metadata_audit/service=%s/year=%04d/month=%02d/observed_at=%s.json",
                            F.lit(c.root), F.col("service"), F.col("year"), F.col("month"),
                            F.lit(stamp.replace(":", "-"))).alias("audit_state_uri"),
        )
        append_table(obs, self.wh.observations)

    def bronze(self, service: str, year: int, month: int) -> None:
        rows = with_lineage(self._landing_month(service, year, month), self.ctx.now, year, month)
        overwrite_months(rows, self.wh.bronze(service), months=[(year, month)])

    def silver(self, service: str, year: int, month: int) -> None:
        bronze = read_month_table(self.spark, self.wh.bronze(service), months=[(year, month)])
        overwrite_months(to_silver(bronze, service), self.wh.silver(service), months=[(year, month)], gathered=True)

    def _silver_table(self, service: str) -> DataFrame | None:
        path = self.wh.silver(service)
        return read_month_table(self.spark, path) if exists(self.spark, path) else None

    def _gate(self, name: str, suites: list[Q.Suite]) -> None:
        """Run a gate and keep its report; in blocking mode a failure stops the run."""
        report = store(Q.run_checks(suites, report_only=True), f"{self.wh.quality}/gate={name}/run={self.ctx.run_id.replace(':', '-')}")
        if self.block and not report.filter(~F.col("passed")).isEmpty():
            raise Q.QualityGateFailed(f"{name} checks failed; gold not published")

    def gold(self, name: str) -> DataFrame | None:
        """A gold table as last published."""
        releases = self._written(self.wh.releases)
        if releases is None:
            return None
        return self.spark.read.parquet(f"{releases.agg(F.max_by('folder', 'release')).first()[0]}/{name}")

    def _release(self, folder: str) -> None:
        """Make the gold tables in a folder the published ones, all at once."""
        past = self._written(self.wh.releases)
        number = 1 if past is None else past.agg(F.max("release")).first()[0] + 1
        append_table(self.spark.createDataFrame([(number, folder)], "release long, folder string"), self.wh.releases)

    def publish_gold(self, months: list[tuple[str, int, int]] | None = None) -> None:
        """Rebuild all gold tables and the quarantine from silver in a new folder, check them as
        stored and publish them together; then the quality metrics of the loaded months, or of
        all months if none are named.
        A gate that blocks leaves the earlier gold tables published."""
        dim = store(zone_dimension(self._t("taxi_zone_lookup")), self.wh.zones)
        silver = {s: df for s in self.ctx.services if (df := self._silver_table(s)) is not None}
        if not silver:
            return
        self._gate("silver", silver_suites(dim, silver))
        folder = self.wh.gold(f"release-{uuid.uuid4().hex[:12]}")
        tables = store_gold(silver, sized_for_broadcast(dim), folder)
        self._gate("gold", gold_suites(dim, tables))
        store(quarantine(tables["trips_v1"], self.ctx.now), f"{folder}/trip_anomalies_v1")
        self._release(folder)
        if months is None:
            for s, df in silver.items():
                overwrite_months(dq_metrics(df), self.wh.dq(s), keys=("metric_year", "metric_month"))
        for s, y, m in months or ():
            metrics = dq_metrics(for_month(silver[s], y, m))
            overwrite_months(metrics, self.wh.dq(s), keys=("metric_year", "metric_month"), months=[(y, m)])

    # ------------------------------------------------------------ run

    def build(self) -> None:
        """Load every landed month of every service and publish all tables. Each stage is
        one write over all months, and their markers follow it."""
        replace_table(with_file(self._t("taxi_zone_lookup"), self.ctx.now), self.wh.bronze_zones)
        loaded = []
        for s in self.ctx.services:
            overwrite_months(with_lineage(self._t(TRIP_TABLES[s]), self.ctx.now), self.wh.bronze(s))
            bronze = read_month_table(self.spark, self.wh.bronze(s))
            months = bronze.where("dataset_month is not null").select(
                F.lit(s).alias("service"), F.col("source_year").alias("year"), F.col("source_month").alias("month")
            ).distinct()
            self._mark_all(months, "ingestion")
            self._mark_all(months, "bronze")
            overwrite_months(to_silver(bronze, s), self.wh.silver(s), gathered=True)
            self._mark_all(months, "silver")
            loaded.append(months)
        self.publish_gold()
        for months in loaded:
            self._mark_all(months, "gold")

    def published(self) -> dict[tuple[str, str], DataFrame]:
        """Every table that a build writes, as stored, by layer and name."""
        names = ("trips_v1", "daily_metrics_v1", "hourly_zone_metrics_v1")
        gold = [*names, *(f"{s}_{name}" for s in self.ctx.services for name in names)]
        plain = {("bronze", "taxi_zone_lookup_raw"): self.wh.bronze_zones, ("silver", "dim_taxi_zones_v1"): self.wh.zones}
        plain |= {("ops", f"{s}_tripdata_dq_metrics_v1"): self.wh.dq(s) for s in self.ctx.services}
        months = {("bronze", f"{s}_tripdata_raw"): self.wh.bronze(s) for s in self.ctx.services}
        months |= {("silver", f"{s}_tripdata_silver"): self.wh.silver(s) for s in self.ctx.services}
        return (
            {key: read_month_table(self.spark, path) for key, path in months.items()}
            | {key: self.spark.read.parquet(path) for key, path in plain.items()}
            | {("gold", name): self.gold(name) for name in gold}
            | {("quarantine", "trip_anomalies_v1"): self.gold("trip_anomalies_v1")}
        )

    def load(self, months: list[dict], complete_requests: bool) -> DataFrame:
        """Run every stage of each month in order, skipping stages this run has
        already marked (a restart), then publish gold and complete requests."""
        todo: list[tuple[str, int, int]] = []
        for row in months:
            s, y, m = check_service(row["service"]), int(row["year"]), int(row["month"])
            done = self._done_stages(s, y, m)
            if "ingestion" not in done:
                # Once the new fingerprint is stored the month no longer looks republished; then only
                # the record of its start tells a later run to finish it.
                self._start(s, y, m)
                self.ingest(s, y, m)
                self._mark(s, y, m, "ingestion")
            for stage, step in (("bronze", self.bronze), ("silver", self.silver)):
                if stage not in done:
                    step(s, y, m)
                    self._mark(s, y, m, stage)
            todo.append((s, y, m))
        pending_gold = [t for t in todo if "gold" not in self._done_stages(*t)]
        if pending_gold:
            self.publish_gold(pending_gold)
            for s, y, m in pending_gold:
                self._mark(s, y, m, "gold")
        if complete_requests and months:
            runs = self.spark.createDataFrame(
                [(r["service"], int(r["year"]), int(r["month"]), r["reprocess_reason"]) for r in months],
                "service string, year int, month int, reprocess_reason string",
            )
            self._write_queue(L.complete_requests(self.queue(), runs, self.ctx.now))
        return self.written_markers(todo)

    def written_markers(self, months: list[tuple[str, int, int]]) -> DataFrame:
        cols = ["service", "year", "month", "dataset_month", "stage", "status", "transformation_version",
                "data_interval_end"]
        mine = self._written(self.wh.markers)
        if mine is None or not months:
            return self.spark.createDataFrame([], L.MARKER_SCHEMA).select(*cols)
        keys = self.spark.createDataFrame(months, "service string, year int, month int")
        return (
            mine.filter(F.col("run_id") == self.ctx.run_id)
            .join(keys, ["service", "year", "month"], "left_semi")
            .select(*cols)
            .dropDuplicates(["service", "year", "month", "stage"])
        )

    def resume(self) -> list[DataFrame]:
        """Finish every load that began in this warehouse and stopped before its gold marker, from
        its first stage without a marker. Manual loads complete no request."""
        started, mine = self._written(self.wh.started), self._written(self.wh.markers)
        if started is None:
            return []
        load = ["run_id", "service", "year", "month"]
        stopped = started.select(*load).distinct()
        if mine is not None:
            stopped = stopped.join(mine.where("stage = 'gold'").select(*load), load, "left_anti")
        reasons = self.queue().where("status = 'pending'").select("service", "year", "month", F.col("reason").alias("reprocess_reason"))
        months: dict[str, list[dict]] = {}
        for r in stopped.join(reasons, ["service", "year", "month"], "left").orderBy("run_id", "service", "year", "month").collect():
            months.setdefault(r.run_id, []).append(r.asDict())
        return [
            Refresh(self.spark, self.base, self.wh, replace(self.ctx, run_id=run), self.block)
            .load(own, complete_requests=not run.startswith("manual"))
            for run, own in months.items()
        ]

    def scheduled(self) -> DataFrame:
        """Finish stopped loads, then plan, queue the chosen months' requests, load them and
        complete requests. Returns the markers of both."""
        resumed = self.resume()
        chosen = self.plan()
        if chosen:
            chosen_df = self.spark.createDataFrame(chosen, L.next_partitions(self.stale(), self._t("source_probes")).schema)
            self._write_queue(L.upsert_requests(self.queue(), chosen_df, self.ctx.now, self.ctx.version, self.ctx.root))
        return reduce(DataFrame.unionByName, [*resumed, self.load(chosen, complete_requests=True)])

    def manual(self, service: str, year: int, month: int) -> DataFrame:
        """Reload one named month from ingestion whatever its state; the queue is
        left unchanged."""
        row = {"service": check_service(service), "year": year, "month": month,
               "reprocess_reason": L.MANUAL_REASON, "start_stage": "ingestion"}
        return self.load([row], complete_requests=False)

