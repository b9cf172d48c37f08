"""Data tests and quality reports.

A check returns a violation count; a suite runs all checks of a table in one
aggregation pass (not-null counts, accepted-value violations and orphan keys
after a left join to the broadcast parent keys), plus one grouped count per
uniqueness check. A gate fails when any check has violations; in report-only
mode it returns the same rows without failing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .zones import sized_for_broadcast

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateFailed(RuntimeError):
    pass


@dataclass
class Suite:
    """The declared tests of one table."""

    model: str
    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    relationships: dict[str, DataFrame] = field(default_factory=dict)  # column -> parent key frame (one column)


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Violating rows: the column is NULL."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Violating rows: non-NULL values that occur more than once."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


def accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Violating rows: distinct non-NULL values outside the list, with counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationships(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Violating rows: non-NULL child keys without a parent row. The parent keys
    are broadcast if few; child keys are reduced to distinct values
    with counts before the join, so a hot key costs one row."""
    keys = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return keys.join(sized_for_broadcast(parent.select(F.col(key).alias(col)).distinct()), col, "left_anti")


def _suite_counts(s: Suite) -> list[tuple[str, str, Column]]:
    """(check_name, column, aggregate expression) for checks computed in the
    table's single aggregation pass."""
    out = []
    for c in s.not_null:
        out.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in s.accepted_values.items():
        bad = F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))
        out.append(("accepted_values", c, F.count_distinct(bad)))
    for c in s.relationships:
        out.append(("relationships", c, F.count_if(F.col(c).isNotNull() & F.col(f"_orphan_{c}"))))
    return out


def _with_orphan_flags(s: Suite) -> DataFrame:
    df = s.df
    for c, parent in s.relationships.items():
        keys = sized_for_broadcast(parent.select(F.col(parent.columns[0]).alias(f"_parent_{c}")).distinct())
        df = df.join(keys, df[c] == keys[f"_parent_{c}"], "left").withColumn(
            f"_orphan_{c}", F.col(f"_parent_{c}").isNull()
        )
    return df


def suite_report(s: Suite) -> DataFrame:
    """One row per check of the suite: (model, check_name, column_name, failures, passed)."""
    counts = _suite_counts(s)
    parts = []
    if counts:
        row = _with_orphan_flags(s).agg(*[expr.cast("long").alias(f"_c{i}") for i, (_, _, expr) in enumerate(counts)])
        structs = [
            F.struct(F.lit(s.model).alias("model"), F.lit(name).alias("check_name"),
                     F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("failures"))
            for i, (name, col, _) in enumerate(counts)
        ]
        parts.append(row.select(F.inline(F.array(*structs))))
    for c in s.unique:
        n = unique(s.df, c).agg(F.count(F.lit(1)).cast("long").alias("failures"))
        parts.append(
            n.select(F.lit(s.model).alias("model"), F.lit("unique").alias("check_name"),
                     F.lit(c).alias("column_name"), "failures")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def monthly_report(s: Suite, month: list[str]) -> DataFrame:
    """The suite's checks (all but uniqueness) on each group of rows alone, with the group's ``n_rows``.
    ``month`` names the columns that tell groups apart."""
    counts = _suite_counts(s)
    rows = _with_orphan_flags(s).groupBy(*month).agg(
        F.count(F.lit(1)).alias("n_rows"), *(expr.cast("long").alias(f"_c{i}") for i, (_, _, expr) in enumerate(counts))
    )
    results = F.array(*(
        F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("failures"))
        for i, (name, col, _) in enumerate(counts)
    ))
    return rows.select(F.lit(s.model).alias("model"), *month, "n_rows", F.inline(results)).withColumn("passed", F.col("failures") == 0)


def run_checks(suites: list[Suite], report_only: bool = False) -> DataFrame:
    """Run every suite. Unless ``report_only``, raise when any check fails, so
    dependent layers are not built; the report rows are the same either way."""
    report = suite_report(suites[0])
    for s in suites[1:]:
        report = report.unionByName(suite_report(s))
    if not report_only:
        failed = report.filter(~F.col("passed")).select("model", "check_name", "column_name", "failures").collect()
        if failed:
            raise QualityGateFailed(f"{len(failed)} check(s) failed: {[tuple(r) for r in failed]}")
    return report


# ---------------------------------------------------------------- reports


def _melt_counts(agg_row: DataFrame, keys: list[str], names: list[str], prefix: str) -> DataFrame:
    structs = [F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{i}").alias("n")) for i, n in enumerate(names)]
    return agg_row.select(*keys, F.inline(F.array(*structs)))


def missing_required(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Per service, source month and required column: rows where it is NULL,
    with the month's total rows. Months and columns without NULLs are absent."""
    agg = silver.groupBy("service_type", "dataset_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    long = _melt_counts(agg, ["service_type", "dataset_month", "total_rows"], columns, "_n")
    return long.filter(F.col("n") > 0).select(
        "service_type", "dataset_month", "column_name",
        F.col("n").cast("long").alias("null_rows"), F.col("total_rows").cast("long"),
    )


def unexpected(df: DataFrame, model: str, col: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their counts."""
    return accepted_values(df, col, values).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"),
        F.col(col).cast("string").alias("value"), F.col("rows").cast("long"),
    )


def orphan_ids(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip location ids missing from the zone dimension, per service and end.
    Ids are counted first (map-side), then anti-joined to the broadcast dimension."""
    parts = []
    for c in ("pu_location_id", "do_location_id"):
        counted = silver.filter(F.col(c).isNotNull()).groupBy("service_type", F.col(c).alias("location_id")).agg(
            F.count(F.lit(1)).alias("trips")
        )
        orphans = counted.join(sized_for_broadcast(zones.select("location_id").distinct()), "location_id", "left_anti")
        parts.append(orphans.select("service_type", F.lit(c).alias("column_name"), "location_id",
                                    F.col("trips").cast("long")))
    return parts[0].unionByName(parts[1])


def duplicate_ids(zones: DataFrame) -> DataFrame:
    return unique(zones, "location_id").select("location_id", F.col("occurrences").cast("long"))


def off_month(landing: DataFrame, pickup: str, service: str) -> DataFrame:
    """Per landed month: trips whose pickup falls before, after or without a
    time relative to the file's month; earliest and latest pickups. Wall clock."""
    from ..functions.columns import path_dataset, path_month, path_year

    src = F.col("source_file")
    y, m = path_year(src), path_month(src)
    start = F.make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = F.make_timestamp_ntz(
        F.when(m == 12, y + 1).otherwise(y), F.when(m == 12, F.lit(1)).otherwise(m + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    ts = F.col(pickup).cast("timestamp_ntz")
    tagged = landing.select(path_dataset(src).alias("dataset_month"), ts.alias("_ts"), start.alias("_start"), nxt.alias("_next"))
    return tagged.groupBy("dataset_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ts") < F.col("_start")).alias("earlier"),
        F.count_if(F.col("_ts") >= F.col("_next")).alias("later"),
        F.count_if(F.col("_ts").isNull()).alias("missing"),
        F.min("_ts").alias("earliest_pickup"),
        F.max("_ts").alias("latest_pickup"),
    ).select(
        F.lit(service).alias("service_type"), "dataset_month",
        *[F.col(c).cast("long").alias(c) for c in ("rows", "earlier", "later", "missing")],
        F.col("earliest_pickup").cast("timestamp"), F.col("latest_pickup").cast("timestamp"),
    )


def gate_history(reports: DataFrame) -> DataFrame:
    """Results of every check over time, from stored gate reports.

    Of a run's repeated reports on one month only the newest counts, and a check listed
    repeatedly in it counts once, with its most failures. ``previous_failures`` is the last
    result before this one; ``failing_reports`` counts the failed ones in a row up to it.
    Reports in which the check could not run are passed over.
    """
    run, check = ["gate", "service", "dataset_month", "run_id"], ["model", "check_name", "column_name"]
    head = ["report_id", *run, "transformation_version", "recorded_at"]
    newest = (
        reports.dropDuplicates(["report_id"]).groupBy(*run)
        .agg(F.max_by(F.struct("report_id", "transformation_version", "recorded_at", "results"),
                      F.struct("recorded_at", "report_id")).alias("r"))
        .select(*run, "r.*")
    )
    results = (
        newest.select(*head, F.explode("results").alias("r")).filter(F.col("r").isNotNull())
        .select(*head, "r.*").groupBy(*head, *check).agg(F.max("failures").alias("failures"))
    )
    history = Window.partitionBy("gate", "service", *check).orderBy("recorded_at", "report_id")
    passes = F.count_if(F.col("failures") == 0).over(history)
    streak = Window.partitionBy("gate", "service", *check, "_passes").orderBy("recorded_at", "report_id")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    return (
        results.withColumn("passed", F.col("failures") == 0)
        .withColumn("previous_failures", F.last("failures", ignorenulls=True).over(before))
        .withColumn("_passes", passes)
        .withColumn("failing_reports", F.when(F.col("passed").isNotNull(), F.count_if(~F.col("passed")).over(streak)))
        .select(*head, *check, "failures", "passed", "previous_failures", "failing_reports")
    )
