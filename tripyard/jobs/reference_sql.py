"""Reference SQL in the DuckDB dialect for the jobs in this package, written
from the published rules rather than from the Spark code. Each statement runs
over the landed tables registered as views under their table names; tests
compare the Spark jobs with it.

Ranks for percentiles use exact integer arithmetic: for p = a/b, ceil(p*m)
is (a*m + b - 1) // b, with p = 1/2, 9/10 and 19/20.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2025-01-06 06:00:00'"


def _silver(service: str) -> str:
    pickup, dropoff = ("tpep_pickup_datetime", "tpep_dropoff_datetime") if service == "yellow" else (
        "lpep_pickup_datetime", "lpep_dropoff_datetime")
    airport = "airport_fee" if service == "yellow" else "CAST(NULL AS DOUBLE)"
    ehail = "CAST(NULL AS DOUBLE)" if service == "yellow" else "ehail_fee"
    trip_type = "CAST(NULL AS DOUBLE)" if service == "yellow" else "trip_type"
    payment = "CAST(payment_type AS BIGINT)" if service == "yellow" else "CAST(payment_type AS DOUBLE)"
    return f"""
    SELECT '{service}' AS service_type,
      CAST(regexp_extract(source_file, 'year=(\\d{{4}})/', 1) AS INTEGER) AS source_year,
      CAST(regexp_extract(source_file, 'month=(\\d{{2}})/', 1) AS INTEGER) AS source_month,
      regexp_extract(source_file, 'year=(\\d{{4}})/', 1) || '-' || regexp_extract(source_file, 'month=(\\d{{2}})/', 1) AS dataset_month,
      source_file, {NOW} AS ingested_at,
      CAST(VendorID AS BIGINT) AS vendor_id,
      CAST({pickup} AS TIMESTAMP) AS pickup_ts, CAST({dropoff} AS TIMESTAMP) AS dropoff_ts,
      CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
      CAST(RatecodeID AS DOUBLE) AS rate_code_id, store_and_fwd_flag,
      CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
      {payment} AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
      {ehail} AS ehail_fee, improvement_surcharge, total_amount, {trip_type} AS trip_type,
      congestion_surcharge, {airport} AS airport_fee
    FROM {service}_tripdata"""


def silver_sql(service: str) -> str:
    """Silver rows of one service with every derived measure and flag."""
    return f"""
    WITH raw AS ({_silver(service)}),
    s AS (
      SELECT *, CAST(floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts)) AS BIGINT) AS secs FROM raw
    ),
    m AS (
      SELECT *, round(secs / 60.0, 6) AS trip_duration_minutes,
        coalesce(secs BETWEEN 0 AND 86400, false) AS is_valid_duration,
        coalesce(trip_distance BETWEEN 0 AND 100, false) AS is_valid_distance,
        coalesce(total_amount BETWEEN 0 AND 1000, false) AS is_valid_total_amount
      FROM s
    )
    SELECT *,
      CAST(pickup_ts AS DATE) AS pickup_date, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
      CAST(weekofyear(pickup_ts) AS INTEGER) AS pickup_week, CAST(quarter(pickup_ts) AS INTEGER) AS pickup_quarter,
      CASE WHEN month(pickup_ts) IN (12, 1, 2) THEN 'winter' WHEN month(pickup_ts) IN (3, 4, 5) THEN 'spring'
           WHEN month(pickup_ts) IN (6, 7, 8) THEN 'summer' WHEN month(pickup_ts) IN (9, 10, 11) THEN 'fall' END AS season_name,
      CASE WHEN is_valid_duration AND trip_duration_minutes > 0 AND trip_distance > 0
           THEN trip_distance / (trip_duration_minutes / 60.0) END AS avg_speed_mph,
      CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS fare_per_mile,
      CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_pct,
      coalesce(airport_fee, 0) > 0 AS has_airport_fee,
      coalesce(congestion_surcharge, 0) > 0 AS has_congestion_surcharge,
      coalesce(trip_duration_minutes > 240, false) AS is_outlier_trip_duration,
      coalesce(trip_distance > 60, false) AS is_outlier_trip_distance,
      coalesce(total_amount > 300, false) AS is_outlier_total_amount,
      is_valid_duration AND is_valid_distance AND is_valid_total_amount AS is_valid_trip,
      CAST(coalesce(trip_duration_minutes > 240, false) AS INTEGER) + CAST(coalesce(trip_distance > 60, false) AS INTEGER)
        + CAST(coalesce(total_amount > 300, false) AS INTEGER) AS dq_warning_count
    FROM m"""


ZONE_DIMENSION_SQL = """
    SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone_name, service_zone,
      CASE WHEN lower(Borough) IN ('ewr', 'unknown', 'n/a') THEN false
           WHEN lower(Zone) LIKE '%airport%' THEN true ELSE false END AS is_airport_zone,
      coalesce(lower(Borough) NOT IN ('unknown', 'n/a') AND lower(Zone) <> 'n/a', false) AS is_mapped_zone
    FROM taxi_zone_lookup WHERE LocationID IS NOT NULL"""


def gold_sql(service: str) -> str:
    """The gold fact of one service (all derived columns; column order aside)."""
    return f"""
    WITH sv AS ({silver_sql(service)}), zones AS ({ZONE_DIMENSION_SQL})
    SELECT sv.*,
      pu.zone_name AS pu_zone_name, dz.zone_name AS do_zone_name, pu.borough AS pu_borough, dz.borough AS do_borough,
      pu.service_zone AS pu_service_zone, dz.service_zone AS do_service_zone,
      coalesce(pu.is_airport_zone, false) AS pu_is_airport_zone, coalesce(dz.is_airport_zone, false) AS do_is_airport_zone,
      coalesce(NOT pu.is_mapped_zone, true) AS has_unmapped_pu_zone, coalesce(NOT dz.is_mapped_zone, true) AS has_unmapped_do_zone,
      CAST(year(sv.pickup_ts) AS INTEGER) AS pickup_year, CAST(month(sv.pickup_ts) AS INTEGER) AS pickup_month,
      CAST(dayofweek(sv.pickup_ts) + 1 AS INTEGER) AS dow,
      coalesce(dayofweek(sv.pickup_ts) IN (0, 6), false) AS is_weekend,
      CASE WHEN sv.pickup_hour BETWEEN 5 AND 11 THEN 'morning' WHEN sv.pickup_hour BETWEEN 12 AND 16 THEN 'afternoon'
           WHEN sv.pickup_hour BETWEEN 17 AND 21 THEN 'evening' ELSE 'night' END AS day_part,
      coalesce(dayofweek(sv.pickup_ts) NOT IN (0, 6) AND sv.pickup_hour IN (7, 8, 9, 16, 17, 18, 19), false) AS is_peak_commute,
      coalesce(pu.is_airport_zone, false) OR coalesce(dz.is_airport_zone, false) AS is_airport_trip,
      coalesce(pu.borough IS NOT NULL AND dz.borough IS NOT NULL AND pu.borough = dz.borough, false) AS is_intra_borough_trip,
      coalesce(pu.borough IS NOT NULL AND dz.borough IS NOT NULL AND pu.borough <> dz.borough, false) AS is_inter_borough_trip,
      coalesce(sv.tip_amount, 0) = 0 AS is_zero_tip,
      coalesce(sv.trip_distance, 0) = 0 AS is_zero_distance,
      (coalesce(sv.fare_amount, 0) < 0 OR coalesce(sv.total_amount, 0) < 0 OR coalesce(sv.fare_amount, 0) > 750
        OR coalesce(sv.total_amount, 0) > 1000) AS has_implausible_fare
    FROM sv LEFT JOIN zones pu ON sv.pu_location_id = pu.location_id
            LEFT JOIN zones dz ON sv.do_location_id = dz.location_id"""


UNIFIED_GOLD_SQL = f"SELECT * FROM ({gold_sql('yellow')}) UNION ALL BY NAME SELECT * FROM ({gold_sql('green')})"


def _rate(flag: str, n: str = "count(*)") -> str:
    """k/n rounded half up to 5 decimals, in integers."""
    k = f"sum(CASE WHEN {flag} THEN 1 ELSE 0 END)"
    return f"CAST((200000 * {k} + {n}) // (2 * {n}) AS DOUBLE) / 100000"


def _rank_value_ceil(col: str, num: int, den: int) -> str:
    m = f"count({col})"
    return f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))[CAST(({num} * {m} + {den} - 1) // {den} AS BIGINT)]"


PCTS = (("median", 1, 2), ("p90", 9, 10), ("p95", 19, 20))


def daily_metrics_sql(source: str = UNIFIED_GOLD_SQL, where: str = "TRUE") -> str:
    """Daily metrics per service and pickup day."""
    q = []
    for col in ("total_amount", "trip_distance", "trip_duration_minutes"):
        for name, num, den in PCTS:
            q.append((f"{name}_{col}", _rank_value_ceil(col, num, den)))
    qs = {k: v for k, v in q}
    return f"""
    SELECT service_type, pickup_year, pickup_month, pickup_date, season_name,
      count(*) AS trip_count,
      sum(CASE WHEN is_valid_trip THEN 1 ELSE 0 END) AS valid_trip_count,
      sum(CASE WHEN is_weekend THEN 1 ELSE 0 END) AS weekend_trip_count,
      sum(CASE WHEN is_peak_commute THEN 1 ELSE 0 END) AS peak_commute_trip_count,
      sum(CASE WHEN is_airport_trip THEN 1 ELSE 0 END) AS airport_trip_count,
      sum(CASE WHEN is_inter_borough_trip THEN 1 ELSE 0 END) AS inter_borough_trip_count,
      sum(CASE WHEN is_intra_borough_trip THEN 1 ELSE 0 END) AS intra_borough_trip_count,
      sum(CASE WHEN has_unmapped_pu_zone OR has_unmapped_do_zone THEN 1 ELSE 0 END) AS unmapped_zone_trip_count,
      sum(total_amount) AS total_amount_sum, avg(total_amount) AS avg_total_amount,
      {qs['median_total_amount']} AS median_total_amount, {qs['p90_total_amount']} AS p90_total_amount,
      {qs['p95_total_amount']} AS p95_total_amount,
      avg(trip_distance) AS avg_trip_distance,
      {qs['median_trip_distance']} AS median_trip_distance, {qs['p90_trip_distance']} AS p90_trip_distance,
      {qs['p95_trip_distance']} AS p95_trip_distance,
      avg(CASE WHEN is_valid_duration THEN trip_duration_minutes END) AS avg_trip_duration_minutes,
      {qs['median_trip_duration_minutes']} AS median_trip_duration_minutes,
      {qs['p90_trip_duration_minutes']} AS p90_trip_duration_minutes,
      {qs['p95_trip_duration_minutes']} AS p95_trip_duration_minutes,
      avg(avg_speed_mph) AS avg_speed_mph, avg(tip_pct) AS avg_tip_pct,
      sum(dq_warning_count) AS dq_warning_count_sum,
      {_rate('NOT is_valid_trip')} AS invalid_trip_rate,
      {_rate('is_zero_tip')} AS zero_tip_rate,
      {_rate('is_zero_distance')} AS zero_distance_rate,
      {_rate('has_implausible_fare')} AS implausible_fare_rate,
      {_rate('is_airport_trip')} AS airport_trip_rate,
      {_rate('is_inter_borough_trip')} AS inter_borough_trip_rate,
      {_rate('is_intra_borough_trip')} AS intra_borough_trip_rate,
      {_rate('has_unmapped_pu_zone OR has_unmapped_do_zone')} AS unmapped_zone_rate
    FROM ({source}) f WHERE {where}
    GROUP BY service_type, pickup_year, pickup_month, pickup_date, season_name"""


def hourly_zone_metrics_sql(source: str = UNIFIED_GOLD_SQL, where: str = "TRUE") -> str:
    return f"""
    SELECT service_type, pickup_year, pickup_month, pickup_date, pickup_hour, pu_location_id, pu_zone_name,
      pu_borough, pu_service_zone, pu_is_airport_zone,
      count(*) AS trip_count, sum(total_amount) AS total_amount_sum, avg(total_amount) AS avg_total_amount,
      {_rank_value_ceil('total_amount', 1, 2)} AS median_total_amount,
      avg(trip_distance) AS avg_trip_distance,
      avg(CASE WHEN is_valid_duration THEN trip_duration_minutes END) AS avg_trip_duration_minutes,
      avg(avg_speed_mph) AS avg_speed_mph,
      {_rate('NOT is_valid_trip')} AS invalid_trip_rate,
      {_rate('is_zero_tip')} AS zero_tip_rate,
      {_rate('has_implausible_fare')} AS implausible_fare_rate
    FROM ({source}) f WHERE {where}
    GROUP BY service_type, pickup_year, pickup_month, pickup_date, pickup_hour, pu_location_id, pu_zone_name,
      pu_borough, pu_service_zone, pu_is_airport_zone"""


DAILY_PERCENTILES_EXACT_SQL = f"""
    SELECT service_type, pickup_date, count(total_amount) AS n_values,
      {', '.join(f"{_rank_value_ceil(c, n, d)} AS {name}_{c}" for c in ('total_amount', 'trip_distance', 'trip_duration_minutes') for name, n, d in PCTS)}
    FROM ({UNIFIED_GOLD_SQL}) f GROUP BY service_type, pickup_date"""


def dq_metrics_sql() -> str:
    parts = []
    for s in ("yellow", "green"):
        parts.append(f"""
        SELECT service_type, source_year AS metric_year, source_month AS metric_month, dataset_month,
          count(*) AS row_count,
          {_rate('pickup_ts IS NULL')} AS null_pickup_ts_rate,
          {_rate('pu_location_id IS NULL')} AS null_pu_location_rate,
          {_rate('do_location_id IS NULL')} AS null_do_location_rate,
          {_rate('NOT is_valid_duration')} AS invalid_duration_rate,
          {_rate('NOT is_valid_distance')} AS invalid_distance_rate,
          {_rate('NOT is_valid_total_amount')} AS invalid_total_amount_rate,
          {_rate('is_outlier_trip_duration')} AS outlier_trip_duration_rate,
          {_rate('is_outlier_trip_distance')} AS outlier_trip_distance_rate,
          {_rate('is_outlier_total_amount')} AS outlier_total_amount_rate,
          {_rate('coalesce(trip_distance, 0) = 0')} AS zero_distance_rate,
          {_rate('coalesce(tip_amount, 0) = 0')} AS zero_tip_rate,
          {_rate('coalesce(fare_amount, 0) < 0 OR coalesce(total_amount, 0) < 0')} AS negative_amount_rate,
          max(ingested_at) AS last_ingested_at
        FROM ({silver_sql(s)}) s GROUP BY service_type, source_year, source_month, dataset_month""")
    return " UNION ALL ".join(parts)


REASON_SQL = """CASE WHEN NOT is_valid_trip THEN 'invalid_trip'
      WHEN has_unmapped_pu_zone OR has_unmapped_do_zone THEN 'unmapped_zone'
      WHEN has_implausible_fare THEN 'implausible_fare'
      WHEN is_outlier_trip_duration THEN 'outlier_trip_duration'
      WHEN is_outlier_trip_distance THEN 'outlier_trip_distance'
      WHEN is_outlier_total_amount THEN 'outlier_total_amount'
      WHEN is_zero_distance THEN 'zero_distance' END"""

TRIP_QUARANTINE_SQL = f"""
    SELECT service_type, dataset_month, source_year, source_month, source_file, ingested_at, pickup_ts, dropoff_ts,
      pu_location_id, do_location_id, pu_zone_name, do_zone_name, pu_borough, do_borough, total_amount, fare_amount,
      trip_distance, trip_duration_minutes, is_valid_trip, dq_warning_count, has_unmapped_pu_zone, has_unmapped_do_zone,
      has_implausible_fare, is_zero_distance, is_zero_tip, is_outlier_trip_duration, is_outlier_trip_distance,
      is_outlier_total_amount, {REASON_SQL} AS quarantine_reason, {NOW} AS quarantined_at
    FROM ({UNIFIED_GOLD_SQL}) f WHERE ({REASON_SQL}) IS NOT NULL"""

QUARANTINE_REASON_COUNTS_SQL = f"""
    WITH f AS (SELECT service_type, dataset_month, {REASON_SQL} AS quarantine_reason FROM ({UNIFIED_GOLD_SQL}) u),
    totals AS (SELECT service_type, dataset_month, count(*) AS n FROM f GROUP BY 1, 2)
    SELECT f.service_type, f.dataset_month, quarantine_reason, count(*) AS trips,
      CAST((200000 * count(*) + max(t.n)) // (2 * max(t.n)) AS DOUBLE) / 100000 AS share
    FROM f JOIN totals t USING (service_type, dataset_month)
    WHERE quarantine_reason IS NOT NULL GROUP BY 1, 2, 3"""

ZONE_REFERENCE_READ_SQL = (
    "SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone, service_zone FROM taxi_zone_lookup"
)

DATASET = ("regexp_extract(source_file, 'year=(\\d{4})/', 1) || '-' || "
           "regexp_extract(source_file, 'month=(\\d{2})/', 1)")

RECORDS_PER_MONTH_SQL = f"""
    WITH d AS (SELECT DISTINCT dataset_month AS dataset FROM landing_columns WHERE service = 'yellow'),
    c AS (SELECT {DATASET} AS dataset, count(*) AS n FROM yellow_tripdata GROUP BY 1)
    SELECT d.dataset, CAST(substr(d.dataset, 1, 4) AS INTEGER) AS year, CAST(substr(d.dataset, 6, 2) AS INTEGER) AS month,
      coalesce(c.n, 0) AS total_records
    FROM d LEFT JOIN c USING (dataset) ORDER BY year, month"""

RECORDS_PER_DAY_SQL = f"""
    WITH d AS (SELECT DISTINCT dataset_month AS dataset FROM landing_columns WHERE service = 'yellow'),
    c AS (SELECT {DATASET} AS dataset, count(tpep_pickup_datetime) AS n,
            count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS days FROM yellow_tripdata GROUP BY 1)
    SELECT d.dataset, CAST(substr(d.dataset, 1, 4) AS INTEGER) AS year, CAST(substr(d.dataset, 6, 2) AS INTEGER) AS month,
      coalesce(c.n, 0) AS total_records, CAST(coalesce(c.days, 0) AS INTEGER) AS active_days,
      CASE WHEN coalesce(c.days, 0) > 0 THEN c.n / c.days ELSE 0.0 END AS avg_records_per_day
    FROM d LEFT JOIN c USING (dataset) ORDER BY year, month"""

SIZE_BY_MONTH_NUMBER_SQL = f"""
    SELECT month, count(*) AS datasets_count, avg(total_records) AS avg_records, min(total_records) AS min_records,
      max(total_records) AS max_records
    FROM ({RECORDS_PER_MONTH_SQL}) r GROUP BY month ORDER BY month"""

STAGE_STATE_SQL = """
    WITH ok AS (
      SELECT DISTINCT ON (state_uri, recorded_at) *, CAST(recorded_at AS TIMESTAMPTZ) AS ts
      FROM stage_markers WHERE status = 'success'
    ), ranked AS (
      SELECT *, row_number() OVER (PARTITION BY service, year, month, stage ORDER BY ts DESC, state_uri DESC) AS rn FROM ok
    )
    SELECT service, year, month, dataset_month, stage, status, CAST(timezone('UTC', ts) AS TIMESTAMP) AS recorded_at,
      dag_id, run_id, task_id, data_interval_start, data_interval_end, transformation_version, state_uri
    FROM ranked WHERE rn = 1"""

SOURCE_CHANGES_SQL = """
    WITH o AS (SELECT DISTINCT * FROM source_observations),
    t AS (SELECT *, CAST(timezone('UTC', CAST(observed_at AS TIMESTAMPTZ)) AS TIMESTAMP) AS ts FROM o),
    w AS (
      SELECT *, lag(etag) OVER k AS pe, lag(last_modified) OVER k AS pl, lag(content_length) OVER k AS pc,
        row_number() OVER k AS rn
      FROM t WINDOW k AS (PARTITION BY service, year, month ORDER BY ts, etag, last_modified, content_length)
    )
    SELECT service, year, month, ts AS observed_at, etag, last_modified, content_length,
      CASE WHEN rn = 1 THEN false
           ELSE (etag IS DISTINCT FROM pe) OR (last_modified IS DISTINCT FROM pl) OR (content_length IS DISTINCT FROM pc)
      END AS source_metadata_changed
    FROM w"""

SOURCE_CURRENT_SQL = """
    WITH o AS (SELECT DISTINCT * FROM source_observations),
    t AS (SELECT *, CAST(timezone('UTC', CAST(observed_at AS TIMESTAMPTZ)) AS TIMESTAMP) AS ts FROM o),
    r AS (SELECT *, row_number() OVER (PARTITION BY service, year, month ORDER BY ts DESC, audit_state_uri DESC) AS rn,
            count(*) OVER (PARTITION BY service, year, month) AS observations FROM t)
    SELECT service, year, month, dataset_month, ts AS observed_at, etag, last_modified, content_length, landing_uri,
      audit_reason, observations
    FROM r WHERE rn = 1"""

RUN_AUDIT_LOOKUP_SQL = """
    WITH r AS (
      SELECT *, row_number() OVER (PARTITION BY environment_name, service_name, dataset_month
                                   ORDER BY recorded_at DESC, audit_id DESC) AS rn,
        count(*) OVER (PARTITION BY environment_name, service_name, dataset_month) AS reports,
        sum(CASE WHEN verification_status = 'failed' THEN 1 ELSE 0 END)
          OVER (PARTITION BY environment_name, service_name, dataset_month) AS failed
      FROM run_audit
    )
    SELECT environment_name, service_name, dataset_month, audit_id, verification_status, transformation_version,
      CAST(timezone('UTC', recorded_at) AS TIMESTAMP) AS recorded_at, reports, failed
    FROM r WHERE rn = 1"""

ORPHAN_ZONE_IDS_SQL = " UNION ALL ".join(
    f"""SELECT service_type, '{c}' AS column_name, {c} AS location_id, count(*) AS trips
        FROM ({silver_sql(s)}) sv WHERE {c} IS NOT NULL
          AND {c} NOT IN (SELECT CAST(LocationID AS BIGINT) FROM taxi_zone_lookup WHERE LocationID IS NOT NULL)
        GROUP BY 1, 2, 3"""
    for s in ("yellow", "green") for c in ("pu_location_id", "do_location_id")
)

DUPLICATE_ZONE_IDS_SQL = """
    SELECT CAST(LocationID AS BIGINT) AS location_id, count(*) AS occurrences FROM taxi_zone_lookup
    WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def _off_month(service: str) -> str:
    pickup = "tpep_pickup_datetime" if service == "yellow" else "lpep_pickup_datetime"
    return f"""
    WITH t AS (
      SELECT {DATASET} AS dataset_month, CAST({pickup} AS TIMESTAMP) AS ts,
        make_timestamp(CAST(regexp_extract(source_file, 'year=(\\d{{4}})/', 1) AS BIGINT),
                       CAST(regexp_extract(source_file, 'month=(\\d{{2}})/', 1) AS BIGINT), 1, 0, 0, 0) AS start
      FROM {service}_tripdata
    )
    SELECT '{service}' AS service_type, dataset_month, count(*) AS rows,
      sum(CASE WHEN ts < start THEN 1 ELSE 0 END) AS earlier,
      sum(CASE WHEN ts >= start + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS later,
      sum(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS missing,
      min(ts) AS earliest_pickup, max(ts) AS latest_pickup
    FROM t GROUP BY dataset_month"""


OFF_MONTH_PICKUPS_SQL = f"SELECT * FROM ({_off_month('yellow')}) UNION ALL SELECT * FROM ({_off_month('green')})"

MISSING_REQUIRED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
          SELECT service_type, dataset_month, '{c}' AS column_name,
            sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS null_rows, count(*) AS total_rows
          FROM ({silver_sql(s)}) sv GROUP BY 1, 2) x WHERE null_rows > 0"""
    for s in ("yellow", "green")
    for c in ("source_year", "source_month", "dataset_month", "pickup_ts", "pickup_date", "is_valid_trip",
              "dq_warning_count")
)

LANDING_MONTH_SCAN_SQL = """
    SELECT * FROM yellow_tripdata
    WHERE source_file = '/lakehouse/trips/landing/yellow/year=2023/month=09/yellow_tripdata_2023-09.parquet'"""

MULTI_MONTH_SCAN_SQL = f"""
    SELECT {DATASET} AS dataset, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
      trip_distance, fare_amount, total_amount, source_file
    FROM yellow_tripdata
    WHERE CAST(regexp_extract(source_file, 'year=(\\d{{4}})/', 1) AS INTEGER) BETWEEN 2023 AND 2024
      AND CAST(regexp_extract(source_file, 'month=(\\d{{2}})/', 1) AS INTEGER) IN (1, 2, 12)"""

MONTH_SPINE_SQL = """
    SELECT s.service, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS dataset_month,
      (2024 * 12 + 12) - (year(d) * 12 + month(d)) < 12 AS in_audit_window,
      list_filter(['ingestion', 'bronze', 'silver', 'gold'], lambda x: coalesce(list_contains(m.reached, x), false)) AS stages,
      m.last_recorded_at
    FROM (VALUES ('yellow'), ('green')) s(service)
    CROSS JOIN generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
    LEFT JOIN (
      SELECT service, year, month, list(DISTINCT stage) AS reached, max(CAST(recorded_at AS TIMESTAMPTZ)) AS last_recorded_at
      FROM stage_markers WHERE status = 'success' AND stage IN ('ingestion', 'bronze', 'silver', 'gold') GROUP BY 1, 2, 3
    ) m ON m.service = s.service AND m.year = year(d) AND m.month = month(d)"""

SCHEMA_SIGNATURE_SQL = """
    WITH f AS (SELECT DISTINCT ON (landing_uri, column_position) * FROM landing_columns),
    per AS (
      SELECT service, dataset_month,
        string_agg(column_name || ':' || physical_type, ',' ORDER BY column_name COLLATE "C", physical_type COLLATE "C") AS signature,
        count(*) AS n_columns
      FROM f GROUP BY 1, 2
    ),
    firsts AS (SELECT service, signature, min(dataset_month) AS first_month FROM per GROUP BY 1, 2)
    SELECT p.service, p.dataset_month, p.signature, p.n_columns,
      CAST(dense_rank() OVER (PARTITION BY p.service ORDER BY f.first_month) AS INTEGER) AS schema_group
    FROM per p JOIN firsts f USING (service, signature)"""

LAYER_ROW_RECONCILIATION_SQL = f"""
    WITH q AS (SELECT service_type, dataset_month, count(*) AS n FROM ({TRIP_QUARANTINE_SQL}) x GROUP BY 1, 2),
    l AS (
      SELECT 'yellow' AS service_type, {DATASET} AS dataset_month, count(*) AS n FROM yellow_tripdata GROUP BY 2
      UNION ALL SELECT 'green', {DATASET}, count(*) FROM green_tripdata GROUP BY 2
    )
    SELECT l.service_type, l.dataset_month, l.n AS landing_rows, l.n AS bronze_rows, l.n AS silver_rows, l.n AS gold_rows,
      coalesce(q.n, 0) AS quarantine_rows, true AS balanced
    FROM l LEFT JOIN q USING (service_type, dataset_month)"""


REFERENCE_SQL: dict[str, str] = {
    "zone_reference_read": ZONE_REFERENCE_READ_SQL,
    "zone_reference_load": ZONE_DIMENSION_SQL,
    "daily_metrics": daily_metrics_sql(),
    "yellow_daily_metrics": daily_metrics_sql(gold_sql("yellow")),
    "green_daily_metrics": daily_metrics_sql(gold_sql("green")),
    "daily_percentiles_exact": DAILY_PERCENTILES_EXACT_SQL,
    "hourly_zone_metrics": hourly_zone_metrics_sql(),
    "yellow_hourly_zone_metrics": hourly_zone_metrics_sql(gold_sql("yellow")),
    "green_hourly_zone_metrics": hourly_zone_metrics_sql(gold_sql("green")),
    "dq_metrics": dq_metrics_sql(),
    "trip_quarantine": TRIP_QUARANTINE_SQL,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS_SQL,
    "records_per_month": RECORDS_PER_MONTH_SQL,
    "records_per_day": RECORDS_PER_DAY_SQL,
    "size_by_month_number": SIZE_BY_MONTH_NUMBER_SQL,
    "orphan_zone_ids": ORPHAN_ZONE_IDS_SQL,
    "duplicate_zone_ids": DUPLICATE_ZONE_IDS_SQL,
    "off_month_pickups": OFF_MONTH_PICKUPS_SQL,
    "missing_required_values": MISSING_REQUIRED_VALUES_SQL,
    "schema_signature": SCHEMA_SIGNATURE_SQL,
    "layer_row_reconciliation": LAYER_ROW_RECONCILIATION_SQL,
}
