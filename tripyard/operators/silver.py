"""Silver: canonical names and types, calendar parts, duration, ratios, fee
flags, validity and outlier flags. Every input row is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag, z
from ..rules import DEFAULT_RULES, Rules
from ..sources.landing import check_service

# Source column -> (canonical name, canonical type), in silver order, per service.
CANONICAL = {
    "yellow": [
        ("VendorID", "vendor_id", "bigint"),
        ("tpep_pickup_datetime", "pickup_ts", "timestamp"),
        ("tpep_dropoff_datetime", "dropoff_ts", "timestamp"),
        ("passenger_count", "passenger_count", "double"),
        ("trip_distance", "trip_distance", "double"),
        ("RatecodeID", "rate_code_id", "double"),
        ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
        ("PULocationID", "pu_location_id", "bigint"),
        ("DOLocationID", "do_location_id", "bigint"),
        ("payment_type", "payment_type", "bigint"),
        ("fare_amount", "fare_amount", "double"),
        ("extra", "extra", "double"),
        ("mta_tax", "mta_tax", "double"),
        ("tip_amount", "tip_amount", "double"),
        ("tolls_amount", "tolls_amount", "double"),
        ("improvement_surcharge", "improvement_surcharge", "double"),
        ("total_amount", "total_amount", "double"),
        ("congestion_surcharge", "congestion_surcharge", "double"),
        ("airport_fee", "airport_fee", "double"),
    ],
    "green": [
        ("VendorID", "vendor_id", "bigint"),
        ("lpep_pickup_datetime", "pickup_ts", "timestamp"),
        ("lpep_dropoff_datetime", "dropoff_ts", "timestamp"),
        ("passenger_count", "passenger_count", "double"),
        ("trip_distance", "trip_distance", "double"),
        ("RatecodeID", "rate_code_id", "double"),
        ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
        ("PULocationID", "pu_location_id", "bigint"),
        ("DOLocationID", "do_location_id", "bigint"),
        ("payment_type", "payment_type", "double"),
        ("fare_amount", "fare_amount", "double"),
        ("extra", "extra", "double"),
        ("mta_tax", "mta_tax", "double"),
        ("tip_amount", "tip_amount", "double"),
        ("tolls_amount", "tolls_amount", "double"),
        ("ehail_fee", "ehail_fee", "double"),
        ("improvement_surcharge", "improvement_surcharge", "double"),
        ("total_amount", "total_amount", "double"),
        ("trip_type", "trip_type", "double"),
        ("congestion_surcharge", "congestion_surcharge", "double"),
        (None, "airport_fee", "double"),
    ],
}

LINEAGE = [
    ("source_year", "int"),
    ("source_month", "int"),
    ("dataset_month", "string"),
    ("source_file", "string"),
    ("ingested_at", "timestamp"),
]

CALENDAR = ["pickup_date", "pickup_hour", "pickup_week", "pickup_quarter", "season_name"]

DERIVED = [
    "trip_duration_minutes",
    "avg_speed_mph",
    "fare_per_mile",
    "tip_pct",
    "has_airport_fee",
    "has_congestion_surcharge",
    "is_valid_duration",
    "is_valid_distance",
    "is_valid_total_amount",
    "is_outlier_trip_duration",
    "is_outlier_trip_distance",
    "is_outlier_total_amount",
    "is_valid_trip",
    "dq_warning_count",
]


def silver_columns(service: str) -> list[str]:
    canon = [name for _, name, _ in CANONICAL[service]]
    head = ["service_type", *[n for n, _ in LINEAGE], *canon[:3], *CALENDAR]
    return head + canon[3:] + DERIVED


def _source_lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def canonical_columns(bronze: DataFrame, service: str) -> dict[str, Column]:
    """Canonical name -> cast expression over the bronze columns."""
    check_service(service)
    have = _source_lookup(bronze)
    cols: dict[str, Column] = {"service_type": F.lit(service)}
    for name, typ in LINEAGE:
        src = have.get(name.lower())
        cols[name] = F.col(src).try_cast(typ) if src else F.lit(None).cast(typ)
    for src_name, name, typ in CANONICAL[service]:
        src = have.get(src_name.lower()) if src_name else None
        cols[name] = F.col(f"`{src}`").try_cast(typ) if src else F.lit(None).cast(typ)
    return cols


def canonicalize(bronze: DataFrame, service: str) -> DataFrame:
    """Rename and cast the service's source columns; a column the file lacks is
    NULL and a value that cannot be cast becomes NULL rather than an error.
    Source names match regardless of case (``Airport_fee`` is ``airport_fee``)."""
    return bronze.select(*[e.alias(n) for n, e in canonical_columns(bronze, service).items()])


def calendar_columns(ts: Column) -> dict[str, Column]:
    m = F.month(ts)
    return {
        "pickup_date": F.to_date(ts),
        "pickup_hour": F.hour(ts).cast("int"),
        "pickup_week": F.weekofyear(ts).cast("int"),
        "pickup_quarter": F.quarter(ts).cast("int"),
        "season_name": F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "fall"),
    }


def whole_seconds(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in whole seconds (fractions dropped from each time)."""
    return F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)


def duration_minutes(secs: Column) -> Column:
    """Minutes rounded half away from zero to 6 decimals (no exact ties arise:
    secs/60 never ends in a 5 at the seventh decimal)."""
    return F.round(secs / F.lit(60.0), 6)


def measure_columns(c: dict[str, Column], rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Duration, validity, outliers, ratios and fee flags from the canonical
    columns ``c`` (expressions, so the whole silver row is one projection)."""
    secs = whole_seconds(c["pickup_ts"], c["dropoff_ts"])
    minutes = duration_minutes(secs)
    dist, total = c["trip_distance"], c["total_amount"]
    valid_duration = flag(secs.between(0, rules.max_duration_seconds))
    valid_distance = flag(dist.between(0, rules.max_distance))
    valid_total = flag(total.between(0, rules.max_total_amount))
    out_duration = flag(minutes > rules.outlier_minutes)
    out_distance = flag(dist > rules.outlier_distance)
    out_total = flag(total > rules.outlier_total_amount)
    return {
        "trip_duration_minutes": minutes,
        "avg_speed_mph": F.when(valid_duration & (minutes > 0) & (dist > 0), dist / (minutes / F.lit(60.0))),
        "fare_per_mile": F.when(dist > 0, total / dist),
        "tip_pct": F.when(c["fare_amount"] > 0, c["tip_amount"] / c["fare_amount"]),
        "has_airport_fee": z(c["airport_fee"]) > 0,
        "has_congestion_surcharge": z(c["congestion_surcharge"]) > 0,
        "is_valid_duration": valid_duration,
        "is_valid_distance": valid_distance,
        "is_valid_total_amount": valid_total,
        "is_outlier_trip_duration": out_duration,
        "is_outlier_trip_distance": out_distance,
        "is_outlier_total_amount": out_total,
        "is_valid_trip": valid_duration & valid_distance & valid_total,
        "dq_warning_count": (out_duration.cast("int") + out_distance.cast("int") + out_total.cast("int")).cast("int"),
    }


def _apply(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)


def _current(df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c) for c in df.columns}


def with_duration(df: DataFrame) -> DataFrame:
    secs = whole_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))
    return df.withColumn("trip_duration_minutes", duration_minutes(secs))


def _measures(df: DataFrame, rules: Rules, names: list[str]) -> DataFrame:
    c = _current(df)
    for n in ("airport_fee", "congestion_surcharge", "fare_amount", "tip_amount"):
        c.setdefault(n, F.lit(None).cast("double"))
    m = measure_columns(c, rules)
    return _apply(df, {n: m[n] for n in names})


def with_validity(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _measures(df, rules, ["is_valid_duration", "is_valid_distance", "is_valid_total_amount", "is_valid_trip"])


def with_outliers(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _measures(df, rules, ["is_outlier_trip_duration", "is_outlier_trip_distance",
                                 "is_outlier_total_amount", "dq_warning_count"])


def with_ratios(df: DataFrame) -> DataFrame:
    return _measures(df, DEFAULT_RULES, ["avg_speed_mph", "fare_per_mile", "tip_pct"])


def with_fee_flags(df: DataFrame) -> DataFrame:
    return _measures(df, DEFAULT_RULES, ["has_airport_fee", "has_congestion_surcharge"])


def for_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Restrict to one source partition; on a partitioned table this prunes files."""
    return df.filter((F.col("source_year") == year) & (F.col("source_month") == month))


def to_silver(bronze: DataFrame, service: str, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of one service to the silver table, one row per input row. Columns named in
    ``keep`` are carried along."""
    c = canonical_columns(bronze, service)
    c.update(calendar_columns(c["pickup_ts"]))
    c.update(measure_columns(c, rules))
    return bronze.select(*[c[n].alias(n) for n in silver_columns(service)], *keep)
