"""Streaming ledger jobs: the control tables read as streams of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.layers import table
from ..session import pin_utc, run_dir
from ..streaming.ledger_streams import run_source_change_stream, run_stage_state_stream


def _source(base: str, name: str) -> str:
    """The table's files as a glob: a file stream source watches a folder or a
    glob of files, and new files matching it arrive as new batches."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def stage_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """Newest success marker per dataset-month and stage, kept while markers
    arrive; the state table is rewritten after each batch."""
    pin_utc(spark)
    schema = table(spark, base, "stage_markers").schema
    return run_stage_state_stream(spark, _source(base, "stage_markers"), schema, run_dir(spark, "stage_state_stream"))


def source_change_stream(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint change flags kept while observations arrive, possibly late."""
    pin_utc(spark)
    schema = table(spark, base, "source_observations").schema
    return run_source_change_stream(
        spark, _source(base, "source_observations"), schema, run_dir(spark, "source_change_stream")
    )
