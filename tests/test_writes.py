"""Month-partition overwrite, contract-checked writes."""

import pyarrow.parquet as pq
import pytest
from tripyard.session import local_path, matching, pin_utc
from tripyard.sinks.writers import  overwrite_months, replace_table, write_with_contract


def _rows(spark, rows):
    return spark.createDataFrame(rows, "source_year int, source_month int, v double")


def test_overwrite_replaces_only_written_months(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    overwrite_months(_rows(spark, [(2024, 1, 1.0), (2024, 2, 2.0), (2024, 3, 3.0)]), path)
    update = _rows(spark, [(2024, 2, 20.0), (2024, 2, 20.0)])
    overwrite_months(update, path, months=[(2024, 2), (2024, 3)])
    overwrite_months(update, path, months=[(2024, 2), (2024, 3)])
    got = sorted((r.source_month, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1.0), (2, 20.0), (2, 20.0)]


def test_rows_that_lie_together_are_written_in_place(spark, scratch_dir):
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "2024 as source_year", "2 as source_month")
    overwrite_months(rows, f"{scratch_dir}/t", gathered=True)
    assert len(matching(spark, f"{scratch_dir}/t/source_year=2024/source_month=2/*.parquet")) == 4
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 40


def test_times_are_stored_in_eight_bytes(spark, scratch_dir):
    pin_utc(spark)
    replace_table(spark.sql("select timestamp'2024-02-01 10:00:00' as t"), f"{scratch_dir}/t")
    file = pq.ParquetFile(local_path(matching(spark, f"{scratch_dir}/t/*.parquet")[0]))
    assert file.schema.column(0).physical_type == "INT64"
