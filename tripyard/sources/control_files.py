"""Control ledgers kept as JSON documents, one file each, under ``<lakehouse root>/ops``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import iso_instant
from ..operators.ledger import MARKER_SCHEMA
from ..session import exists

OBSERVATION = (
    "service string, year int, month int, dataset_month string, source_url string, landing_uri string, etag string, "
    "last_modified string, content_length bigint, observed_at string, audit_reason string, current_state_uri string, audit_state_uri string"
)
REQUEST = (
    "service string, year int, month int, dataset_month string, start_stage string, reason string, status string, requested_at string, "
    "requested_by string, lakehouse_root string, request_uri string, transformation_version string, source_etag string, "
    "source_last_modified string, source_content_length bigint, completed_at string"
)
#: The folder of each ledger, and the fields of its documents. Older documents lack some of them.
LEDGERS = {"pipeline_state": MARKER_SCHEMA, "source_metadata": OBSERVATION, "source_metadata_audit": OBSERVATION, "reprocess_queue": REQUEST}


def read_ledger(spark: SparkSession, folder: str, ledger: str, root: str | None = None) -> DataFrame:
    """A ledger from its documents: a row for each, with its ``document_uri`` and fields.

    ``folder`` is the lakehouse root. Where that is a copy, ``root`` names the original, from which
    addresses then count. Fields that a document lacks are NULL.
    """
    path, fields = f"{folder.rstrip('/')}/ops/{ledger}", LEDGERS[ledger]
    if not exists(spark, path):
        return spark.createDataFrame([], fields).select(F.lit("").alias("document_uri"), "*")
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(path)
    own = F.url_decode(F.replace(F.regexp_extract("_metadata.file_path", f"/ops/{ledger}/.*", 0), F.lit("+"), F.lit("%2B")))
    return files.select(F.concat(F.lit((root or folder).rstrip("/")), own).alias("document_uri"), F.from_json("value", fields).alias("d")).select("document_uri", "d.*")


def ledger_overview(ledgers: dict[str, DataFrame]) -> DataFrame:
    """The documents of all ledgers in common columns."""
    out = None
    for name, df in ledgers.items():
        has = lambda *names: next((F.col(c) for c in names if c in df.columns), F.lit(None))
        own = df.select(
            "document_uri", F.lit(name).alias("ledger"), "service", "year", "month", "dataset_month",
            has("stage", "start_stage").cast("string").alias("stage"), has("status").cast("string").alias("status"),
            iso_instant(has("recorded_at", "observed_at", "requested_at")).alias("written_at"),
            has("transformation_version").cast("string").alias("transformation_version"), has("etag", "source_etag").cast("string").alias("etag"),
            has("last_modified", "source_last_modified").cast("string").alias("last_modified"),
            has("content_length", "source_content_length").cast("long").alias("content_length"),
        )
        out = own if out is None else out.unionByName(own)
    return out
