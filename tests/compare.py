"""Compare a Spark DataFrame with DuckDB rows: same multiset of rows, floats
within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, base: str, names: list[str]) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")


TABLES = ["yellow_tripdata", "green_tripdata", "taxi_zone_lookup", "landing_columns", "source_probes",
          "source_observations", "stage_markers", "reprocess_requests", "run_audit"]


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    register_tables(con, base, TABLES)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return ("n", None)
        return ("f", float(v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 6) if k == "f" and x is not None else x) for k, x in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "f" and kb == "f":
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9):
                    return False, f"value differs: {ra} vs {rb}"
            elif (ka, va) != (kb, vb):
                return False, f"value differs: {ra} vs {rb}"
    return True, ""
