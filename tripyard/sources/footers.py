"""Columns of landed Parquet files, read from the files' own footers.

Spark gives a folder one schema. Months drift in names and types, so the executors open each
file's footer and report what that file itself declares.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_label, path_month, path_service, path_year
from ..session import local_path

COLUMNS = "landing_uri string, column_position int, column_name string, physical_type string, row_count bigint, null_count bigint"


def missing_values(file: pq.ParquetFile, position: int) -> int:
    """NULLs in a column of a file, counted by the footer's statistics.

    Row groups whose writer left no count are read, that column alone and in batches."""
    field, footer = file.schema_arrow.field(position), file.metadata
    if pa.types.is_null(field.type):
        return footer.num_rows
    # Nested columns have several leaves, none of which tells whether the whole value is missing.
    leaf = None if pa.types.is_nested(field.type) else next(i for i in range(footer.num_columns) if footer.schema.column(i).path == field.name)
    total = 0
    for group in range(footer.num_row_groups):
        known = None if leaf is None else footer.row_group(group).column(leaf).statistics
        if known is not None and known.has_null_count:
            total += known.null_count
        else:
            total += sum(b.column(0).null_count for b in file.iter_batches(row_groups=[group], columns=[field.name]))
    return total


def file_columns(path: str) -> list[dict]:
    """A row for each column of one file, in file order."""
    path = local_path(path)
    store, place = (None, path) if "://" not in path else FileSystem.from_uri(path)
    with pq.ParquetFile(place, filesystem=store) as file:
        return [
            {"column_position": i, "column_name": field.name, "physical_type": str(field.type),
             "row_count": file.metadata.num_rows, "null_count": missing_values(file, i)}
            for i, field in enumerate(file.schema_arrow)
        ]


def scan_columns(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every column of every Parquet file below ``folder``, whatever the files' schemas.

    Returns ``landing_uri``, ``column_position`` (from 0), ``service`` and ``dataset_month`` (from
    the path; NULL where it names none), ``column_name`` as written, ``physical_type``,
    ``row_count`` and ``null_count``. Where ``folder`` is a copy, ``root`` names the original, from
    which ``landing_uri`` then counts. Files are listed by Spark and opened on the executors, which
    need Arrow's support for the store; a file that isn't Parquet fails the scan.
    """
    folder = folder.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("landing_uri", pa.string()), ("column_position", pa.int32()), ("column_name", pa.string()),
                            ("physical_type", pa.string()), ("row_count", pa.int64()), ("null_count", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist([{"landing_uri": path, **row} for row in file_columns(path)], schema)

    # Only paths are selected, so Spark lists the files without reading them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    found, uri = files.select("path").mapInArrow(run, COLUMNS), F.col("landing_uri")
    if root is not None:
        below = F.substring_index(uri, local_path(folder) + "/", -1)
        found = found.withColumn("landing_uri", F.concat(F.lit(root.rstrip("/") + "/"), below))
    return found.select(
        "landing_uri", "column_position", path_service(uri).alias("service"),
        month_label(path_year(uri), path_month(uri)).alias("dataset_month"), "column_name", "physical_type", "row_count", "null_count",
    )
