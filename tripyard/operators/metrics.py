"""Gold and ops aggregates: daily metrics, hourly pickup-zone metrics, exact
daily percentiles and per-month data-quality metrics.

Each is one ``groupBy().agg()``: Spark combines partial aggregates map-side, so
a hot key (one busy zone or day) is reduced inside every task before the
shuffle, and the quantile sketches merge the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_if, rate, z

DAILY_KEYS = ["service_type", "pickup_year", "pickup_month", "pickup_date", "season_name"]

HOURLY_KEYS = [
    "service_type", "pickup_year", "pickup_month", "pickup_date", "pickup_hour",
    "pu_location_id", "pu_zone_name", "pu_borough", "pu_service_zone", "pu_is_airport_zone",
]

DQ_KEYS = ["service_type", "metric_year", "metric_month", "dataset_month"]

PERCENTILES = (0.5, 0.9, 0.95)
PERCENTILE_NAMES = ("median", "p90", "p95")

# Relative rank error of the quantile sketch is 1 / accuracy.
SKETCH_ACCURACY = 10000


def _approx(col: str) -> Column:
    return F.percentile_approx(F.col(col), list(PERCENTILES), SKETCH_ACCURACY)


def summary_columns() -> list[Column]:
    """The additive aggregates that the daily and hourly metrics are made from: counts of trips,
    and sums and numbers of values. Sums over parts of a group give those of the group."""
    col = F.col
    counts = {
        "valid_trip_count": col("is_valid_trip"), "weekend_trip_count": col("is_weekend"),
        "peak_commute_trip_count": col("is_peak_commute"), "airport_trip_count": col("is_airport_trip"),
        "inter_borough_trip_count": col("is_inter_borough_trip"), "intra_borough_trip_count": col("is_intra_borough_trip"),
        "unmapped_zone_trip_count": col("has_unmapped_pu_zone") | col("has_unmapped_do_zone"),
        "_invalid": ~col("is_valid_trip"), "_zero_tip": col("is_zero_tip"), "_zero_distance": col("is_zero_distance"),
        "_implausible": col("has_implausible_fare"),
    }
    values = {c: col(c) for c in ("total_amount", "trip_distance", "avg_speed_mph", "tip_pct")}
    values["duration"] = F.when(col("is_valid_duration"), col("trip_duration_minutes"))
    return [
        F.count(F.lit(1)).alias("trip_count"), *(count_if(cond).alias(name) for name, cond in counts.items()),
        *(F.sum(v).alias(f"_sum_{name}") for name, v in values.items()), *(F.count(v).alias(f"_n_{name}") for name, v in values.items()),
        F.sum("dq_warning_count").cast("long").alias("dq_warning_count_sum"),
    ]


def _mean(name: str) -> Column:
    return F.when(F.col(f"_n_{name}") > 0, F.col(f"_sum_{name}") / F.col(f"_n_{name}"))


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Per service and pickup day: counts, sums, means, approximate percentiles,
    flag counts and defect rates. NULL pickups form one group with NULL keys."""
    measures = ("total_amount", "trip_distance", "trip_duration_minutes")
    agg = fact.groupBy(*DAILY_KEYS).agg(*summary_columns(), *(_approx(m).alias(f"_q_{m}") for m in measures))
    return daily_columns(agg.withColumns({
        f"{name}_{m}": F.col(f"_q_{m}")[i].cast("double") for m in measures for i, name in enumerate(PERCENTILE_NAMES)
    }))


def daily_columns(agg: DataFrame) -> DataFrame:
    """The published daily columns from summaries and percentiles."""
    tc = F.col("trip_count")
    return agg.select(
        *DAILY_KEYS,
        "trip_count", "valid_trip_count", "weekend_trip_count", "peak_commute_trip_count",
        "airport_trip_count", "inter_borough_trip_count", "intra_borough_trip_count",
        "unmapped_zone_trip_count", F.col("_sum_total_amount").alias("total_amount_sum"),
        _mean("total_amount").alias("avg_total_amount"),
        "median_total_amount", "p90_total_amount", "p95_total_amount",
        _mean("trip_distance").alias("avg_trip_distance"),
        "median_trip_distance", "p90_trip_distance", "p95_trip_distance",
        _mean("duration").alias("avg_trip_duration_minutes"),
        "median_trip_duration_minutes", "p90_trip_duration_minutes", "p95_trip_duration_minutes",
        _mean("avg_speed_mph").alias("avg_speed_mph"), _mean("tip_pct").alias("avg_tip_pct"), "dq_warning_count_sum",
        rate(F.col("_invalid"), tc).alias("invalid_trip_rate"),
        rate(F.col("_zero_tip"), tc).alias("zero_tip_rate"),
        rate(F.col("_zero_distance"), tc).alias("zero_distance_rate"),
        rate(F.col("_implausible"), tc).alias("implausible_fare_rate"),
        rate(F.col("airport_trip_count"), tc).alias("airport_trip_rate"),
        rate(F.col("inter_borough_trip_count"), tc).alias("inter_borough_trip_rate"),
        rate(F.col("intra_borough_trip_count"), tc).alias("intra_borough_trip_rate"),
        rate(F.col("unmapped_zone_trip_count"), tc).alias("unmapped_zone_rate"),
    )


def hourly_zone_metrics(fact: DataFrame) -> DataFrame:
    """Per service, pickup hour and pickup zone. NULL and unmatched zone ids are
    their own groups with NULL zone text."""
    median = F.percentile_approx("total_amount", 0.5, SKETCH_ACCURACY).cast("double")
    return hourly_columns(fact.groupBy(*HOURLY_KEYS).agg(*summary_columns(), median.alias("median_total_amount")))


def hourly_columns(agg: DataFrame) -> DataFrame:
    """The published hourly columns from summaries and the median."""
    tc = F.col("trip_count")
    return agg.select(
        *HOURLY_KEYS,
        "trip_count", F.col("_sum_total_amount").alias("total_amount_sum"), _mean("total_amount").alias("avg_total_amount"),
        "median_total_amount", _mean("trip_distance").alias("avg_trip_distance"),
        _mean("duration").alias("avg_trip_duration_minutes"), _mean("avg_speed_mph").alias("avg_speed_mph"),
        rate(F.col("_invalid"), tc).alias("invalid_trip_rate"),
        rate(F.col("_zero_tip"), tc).alias("zero_tip_rate"),
        rate(F.col("_implausible"), tc).alias("implausible_fare_rate"),
    )


def daily_percentiles_exact(fact: DataFrame) -> DataFrame:
    """Exact discrete percentiles: the value at rank ceil(p*m) of the m non-NULL
    values, no interpolation. Equal values are counted first; ranks are running
    sums over the distinct values, which can spill, so no day is held in memory."""
    keys = ["service_type", "pickup_date"]
    measures = ("total_amount", "trip_distance", "trip_duration_minutes")
    return exact_percentiles(value_counts(fact, keys, measures), keys, measures)


def value_counts(fact: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    """How often each value of each measure occurs per group. Counts of parts add up to those of the whole."""
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures)))
    return fact.select(*keys, pairs.alias("p")).groupBy(*keys, "p.measure", "p.value").agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(counts: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    """Discrete percentiles of each measure from its counted values (``measure``, ``value``, ``n``)."""
    group = Window.partitionBy(*keys, "measure")
    n = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.withColumn("total", F.sum(n).over(group)).withColumn("rank", F.sum(n).over(group.orderBy("value")))
    aggs = [F.max(F.when(F.col("measure") == "total_amount", F.col("total"))).alias("n_values")]
    for m in measures:
        for p, name in zip(PERCENTILES, PERCENTILE_NAMES):
            reached = (F.col("measure") == m) & (F.col("rank") * 100 >= F.col("total") * round(100 * p))
            aggs.append(F.min(F.when(reached, F.col("value"))).alias(f"{name}_{m}"))
    return ranked.groupBy(*keys).agg(*aggs)


def merged_percentiles(parts: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    """Discrete percentiles from value counts of several parts of the trips. The counts of a group are
    shuffled once, to where they are added up, ranked and picked from."""
    together = parts.where(F.col("measure").isin(*measures)).repartition(*keys)
    return exact_percentiles(together.groupBy(*keys, "measure", "value").agg(F.sum("n").alias("n")), keys, measures)


def dq_metrics(silver: DataFrame) -> DataFrame:
    """Per service and source dataset-month: row count, twelve defect rates and
    the last load time. Grouped by the file's month, not the pickup month."""
    n = F.count(F.lit(1))
    agg = silver.groupBy(
        F.col("service_type"),
        F.col("source_year").alias("metric_year"),
        F.col("source_month").alias("metric_month"),
        F.col("dataset_month"),
    ).agg(
        n.alias("row_count"),
        count_if(F.col("pickup_ts").isNull()).alias("_null_pickup"),
        count_if(F.col("pu_location_id").isNull()).alias("_null_pu"),
        count_if(F.col("do_location_id").isNull()).alias("_null_do"),
        count_if(~F.col("is_valid_duration")).alias("_bad_duration"),
        count_if(~F.col("is_valid_distance")).alias("_bad_distance"),
        count_if(~F.col("is_valid_total_amount")).alias("_bad_total"),
        count_if(F.col("is_outlier_trip_duration")).alias("_out_duration"),
        count_if(F.col("is_outlier_trip_distance")).alias("_out_distance"),
        count_if(F.col("is_outlier_total_amount")).alias("_out_total"),
        count_if(z("trip_distance") == 0).alias("_zero_distance"),
        count_if(z("tip_amount") == 0).alias("_zero_tip"),
        count_if((z("fare_amount") < 0) | (z("total_amount") < 0)).alias("_negative"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    rc = F.col("row_count")
    names = [
        ("_null_pickup", "null_pickup_ts_rate"),
        ("_null_pu", "null_pu_location_rate"),
        ("_null_do", "null_do_location_rate"),
        ("_bad_duration", "invalid_duration_rate"),
        ("_bad_distance", "invalid_distance_rate"),
        ("_bad_total", "invalid_total_amount_rate"),
        ("_out_duration", "outlier_trip_duration_rate"),
        ("_out_distance", "outlier_trip_distance_rate"),
        ("_out_total", "outlier_total_amount_rate"),
        ("_zero_distance", "zero_distance_rate"),
        ("_zero_tip", "zero_tip_rate"),
        ("_negative", "negative_amount_rate"),
    ]
    return agg.select(
        *DQ_KEYS,
        "row_count",
        *[rate(F.col(src), rc).alias(dst) for src, dst in names],
        F.col("last_ingested_at").cast("timestamp").alias("last_ingested_at"),
    )
