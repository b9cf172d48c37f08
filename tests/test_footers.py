"""Columns found from the footers of files that drift, on rows counted by hand."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripyard.operators.profiling import schema_drift
from tripyard.sources.footers import scan_columns


def write(folder: str, month: str, table: pa.Table, **options) -> str:
    path = f"{folder}/landing/yellow/year=2024/month={month}/trips.parquet"
    os.makedirs(os.path.dirname(path))
    pq.write_table(table, path, **options)
    return path


def test_each_file_tells_its_own_columns(spark, scratch_dir):
    write(scratch_dir, "01", pa.table({
        "VendorID": pa.array([1, None, 3], pa.int32()), "pickup": pa.array([0, 1, None], pa.timestamp("ns")), "ehail_fee": pa.nulls(3),
    }))
    # No statistics and several row groups: the missing values must be counted in the rows.
    write(scratch_dir, "02", pa.table({
        "Fee": pa.array([None, 1.5, None, None], pa.float64()), "VendorID": pa.array([1, 2, 3, None], pa.int64()),
        "stops": pa.array([[1], None, [], [None]], pa.list_(pa.int64())),
    }), write_statistics=False, row_group_size=2)
    write(scratch_dir, "03", pa.table({"VendorID": pa.array([], pa.int64()), "flag": pa.array([], pa.string())}))
    found = scan_columns(spark, scratch_dir, root="/lake")
    rows = {(r.dataset_month, r.column_position): (r.column_name, r.physical_type, r.row_count, r.null_count) for r in found.collect()}
    assert rows.pop(("2024-02", 2))[2:] == (4, 1)
    assert rows == {
        ("2024-01", 0): ("VendorID", "int32", 3, 1), ("2024-01", 1): ("pickup", "timestamp[ns]", 3, 1), ("2024-01", 2): ("ehail_fee", "null", 3, 3),
        ("2024-02", 0): ("Fee", "double", 4, 3), ("2024-02", 1): ("VendorID", "int64", 4, 1),
        ("2024-03", 0): ("VendorID", "int64", 0, 0), ("2024-03", 1): ("flag", "string", 0, 0),
    }
    assert {r.landing_uri for r in found.collect()} == {f"/lake/landing/yellow/year=2024/month=0{m}/trips.parquet" for m in (1, 2, 3)}
    assert [tuple(r) for r in schema_drift(found, "yellow").collect()] == [("VendorID", "int32", "int64", "int64")]


def test_files_outside_month_folders_and_broken_ones(spark, scratch_dir):
    pq.write_table(pa.table({"a": [1]}), f"{scratch_dir}/loose.parquet")
    row = scan_columns(spark, scratch_dir).first()
    assert (row.service, row.dataset_month, row.column_name) == (None, None, "a")
    assert row.landing_uri.endswith(f"{scratch_dir}/loose.parquet")
    with open(f"{scratch_dir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="[Pp]arquet"):
        scan_columns(spark, scratch_dir).collect()
