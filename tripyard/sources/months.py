"""Read month-partitioned tables whose months were stored with different columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import matching, side_by_side

MONTH_KEYS = ("source_year", "source_month")


def _order(partition: list[str]) -> list[tuple[int, str]]:
    """Values of a partition's folders, comparable as numbers; rows without a month come first."""
    values = [part.split("=", 1)[1] for part in partition]
    return [(int(v), v) if v.isdigit() else (-1, v) for v in values]


def _as(schema: T.StructType, wanted: T.StructType) -> list:
    """Columns of ``schema`` under the names and types of ``wanted``, whatever the case of
    their names; a value that its new type can't hold and a column not there are NULL."""
    have = {f.name.lower(): f for f in schema.fields}
    out = []
    for f in wanted.fields:
        old = have.get(f.name.lower())
        if old is None:
            col = F.lit(None).cast(f.dataType)
        else:
            col = F.col(f"`{old.name}`")
            if old.dataType != f.dataType:
                col = col.try_cast(f.dataType)
        out.append(col.alias(f.name))
    return out


def read_month_table(
    spark: SparkSession, path: str, months: Iterable[tuple[int, int]] | None = None,
    keys: tuple[str, ...] = MONTH_KEYS,
) -> DataFrame:
    """A month-partitioned table with the columns of its newest month.

    Months stored with other columns follow: retyped columns are converted, new ones
    are NULL, dropped ones are left out. Each distinct schema is one scan. Given
    ``months``, only these are read, with the same columns.
    """
    root = path.rstrip("/")
    stored = sorted(matching(spark, "/".join([root, *(f"{k}=*" for k in keys)])),
                    key=lambda folder: _order(folder.split("/")[-len(keys):]))
    if not stored:
        return spark.read.parquet(path)
    newest = spark.read.parquet(stored[-1]).schema
    if months is not None:
        wanted = {"/".join(f"{k}={v}" for k, v in zip(keys, m)) for m in months}
        stored = [f for f in stored if "/".join(f.split("/")[-len(keys):]) in wanted]
    by_schema: dict[str, tuple[T.StructType, list[str]]] = {}
    for folder, schema in zip(stored, side_by_side(lambda f: spark.read.parquet(f).schema, stored)):
        by_schema.setdefault(schema.json(), (schema, []))[1].append(folder)
    parts = [
        spark.read.schema(schema).option("basePath", root).parquet(*same).select(*_as(schema, newest), *keys)
        for schema, same in by_schema.values()
    ]
    if not parts:
        return spark.createDataFrame([], T.StructType([*newest.fields, *(T.StructField(k, T.IntegerType()) for k in keys)]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
