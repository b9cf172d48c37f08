"""Gold trip facts: silver trips with zones, time classes, geography and fare
flags, in the published column order of each fact; and the unified fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag, z
from ..rules import DEFAULT_RULES, Rules
from .zones import with_zones

# Published column order of the yellow gold fact (66 columns).
YELLOW_GOLD = [
    "service_type", "source_year", "source_month", "dataset_month", "source_file", "ingested_at",
    "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pu_location_id", "do_location_id", "pu_zone_name", "do_zone_name",
    "pu_borough", "do_borough", "pu_service_zone", "do_service_zone", "pu_is_airport_zone",
    "do_is_airport_zone", "has_unmapped_pu_zone", "has_unmapped_do_zone", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee", "pickup_year", "pickup_month",
    "pickup_date", "pickup_hour", "pickup_week", "pickup_quarter", "season_name", "dow",
    "is_weekend", "day_part", "is_peak_commute", "trip_duration_minutes", "avg_speed_mph",
    "fare_per_mile", "tip_pct", "has_airport_fee", "has_congestion_surcharge", "is_airport_trip",
    "is_intra_borough_trip", "is_inter_borough_trip", "is_zero_tip", "is_zero_distance",
    "has_implausible_fare", "is_valid_duration", "is_valid_distance", "is_valid_total_amount",
    "is_outlier_trip_duration", "is_outlier_trip_distance", "is_outlier_total_amount",
    "is_valid_trip", "dq_warning_count",
]

# Published column order of the green gold fact (67 columns).
GREEN_GOLD = [
    "service_type", "source_year", "source_month", "dataset_month", "source_file", "ingested_at",
    "vendor_id", "pickup_ts", "dropoff_ts", "store_and_fwd_flag", "rate_code_id", "pu_location_id",
    "do_location_id", "pu_zone_name", "do_zone_name", "pu_borough", "do_borough",
    "pu_service_zone", "do_service_zone", "pu_is_airport_zone", "do_is_airport_zone",
    "has_unmapped_pu_zone", "has_unmapped_do_zone", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
    "pickup_year", "pickup_month", "pickup_date", "pickup_hour", "pickup_week", "pickup_quarter",
    "season_name", "dow", "is_weekend", "day_part", "is_peak_commute", "trip_duration_minutes",
    "avg_speed_mph", "fare_per_mile", "tip_pct", "has_airport_fee", "has_congestion_surcharge",
    "is_airport_trip", "is_intra_borough_trip", "is_inter_borough_trip", "is_zero_tip",
    "is_zero_distance", "has_implausible_fare", "is_valid_duration", "is_valid_distance",
    "is_valid_total_amount", "is_outlier_trip_duration", "is_outlier_trip_distance",
    "is_outlier_total_amount", "is_valid_trip", "dq_warning_count",
]

# Column order of the unified fact: yellow's order with green's extra columns
# placed among the amounts (68 columns).
UNIFIED_GOLD = (
    YELLOW_GOLD[:25]
    + ["payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
       "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge", "airport_fee"]
    + YELLOW_GOLD[35:]
)

GOLD_COLUMNS = {"yellow": YELLOW_GOLD, "green": GREEN_GOLD}


def time_class_columns() -> dict[str, Column]:
    ts = F.col("pickup_ts")
    dow = F.dayofweek(ts)
    hour = F.col("pickup_hour")
    return {
        "pickup_year": F.year(ts).cast("int"),
        "pickup_month": F.month(ts).cast("int"),
        "dow": dow.cast("int"),
        "is_weekend": flag(dow.isin(1, 7)),
        "day_part": F.when(hour.between(5, 11), "morning")
        .when(hour.between(12, 16), "afternoon")
        .when(hour.between(17, 21), "evening")
        .otherwise("night"),
        "is_peak_commute": flag(~dow.isin(1, 7) & hour.isin(7, 8, 9, 16, 17, 18, 19)),
    }


def geo_flag_columns() -> dict[str, Column]:
    """Over the columns added by ``with_zones``. Unmatched or NULL ids count as
    unmapped and never as airport; boroughs compare only when both are known."""
    pu_b, do_b = F.col("pu_borough"), F.col("do_borough")
    both = pu_b.isNotNull() & do_b.isNotNull()
    pu_air = F.coalesce(F.col("_pu_airport"), F.lit(False))
    do_air = F.coalesce(F.col("_do_airport"), F.lit(False))
    return {
        "pu_is_airport_zone": pu_air,
        "do_is_airport_zone": do_air,
        "has_unmapped_pu_zone": F.coalesce(~F.col("_pu_mapped"), F.lit(True)),
        "has_unmapped_do_zone": F.coalesce(~F.col("_do_mapped"), F.lit(True)),
        "is_airport_trip": pu_air | do_air,
        "is_intra_borough_trip": flag(both & (pu_b == do_b)),
        "is_inter_borough_trip": flag(both & (pu_b != do_b)),
    }


def fare_flag_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    fare, total = z("fare_amount"), z("total_amount")
    return {
        "is_zero_tip": z("tip_amount") == 0,
        "is_zero_distance": z("trip_distance") == 0,
        "has_implausible_fare": (fare < 0)
        | (total < 0)
        | (fare > rules.max_plausible_fare)
        | (total > rules.max_plausible_total),
    }


def with_time_classes(df: DataFrame) -> DataFrame:
    """Pickup year and month, weekday (1 = Sunday), weekend, day part, peak commute."""
    return df.withColumns(time_class_columns())


def with_geo_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(geo_flag_columns())


def with_fare_flags(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.withColumns(fare_flag_columns(rules))


def to_gold(
    silver: DataFrame, zones: DataFrame, service: str, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Silver trips of one service to its gold fact (66 or 67 columns): the two
    zone joins, then one projection of every derived column.

    ``zones`` is the zone dimension, already hinted for broadcast by the caller
    when its size allows (see ``zones.sized_for_broadcast``). Columns named in ``keep``
    are carried along.
    """
    joined = with_zones(silver, zones)
    cols = {c: F.col(c) for c in joined.columns}
    cols.update(time_class_columns())
    cols.update(geo_flag_columns())
    cols.update(fare_flag_columns(rules))
    return joined.select(*[cols[c].alias(c) for c in GOLD_COLUMNS[service]], *keep)


def unify(*facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """UNION ALL of service facts in the unified column order, then the columns named in
    ``keep``. Columns a service lacks are NULL; ``payment_type`` becomes double."""
    casts = {"payment_type": "double", "ehail_fee": "double", "trip_type": "double", "airport_fee": "double"}
    aligned = []
    for fact in facts:
        have = set(fact.columns)
        aligned.append(
            fact.select(
                *[
                    (F.col(c).cast(casts[c]) if c in casts else F.col(c)).alias(c)
                    if c in have
                    else F.lit(None).cast(casts.get(c, "string")).alias(c)
                    for c in UNIFIED_GOLD
                ],
                *keep,
            )
        )
    out = aligned[0]
    for other in aligned[1:]:
        out = out.unionByName(other)
    return out
