"""Writing layers: month-partition overwrite, full replace, contract-checked
writes and append-only tables. Storage is partitioned Parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import matching, side_by_side
from ..sources.months import MONTH_KEYS

#: Tables are written and read again several times, so their size counts for more than the time to pack them.
CODEC = "zstd"


def _balanced(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Even out output files per partition before a write: rows of one month are
    spread over several tasks instead of one (the rebalance hint lets adaptive
    execution split a large month and merge small ones)."""
    return df.hint("rebalance", *keys)


def overwrite_months(
    df: DataFrame,
    path: str,
    keys: Iterable[str] = MONTH_KEYS,
    months: Iterable[tuple[int, ...]] | None = None,
    gathered: bool = False,
) -> None:
    """Replace the partitions present in ``df`` and keep every other partition.

    Dynamic partition overwrite makes a rerun with the same rows a no-op. A month
    listed in ``months`` that has no rows is overwritten with nothing, so it
    holds zero rows afterwards instead of its old rows.

    Rows are shuffled so that those of a month come together. Set ``gathered`` where they
    already are, as in rows read from a table stored by month: they are then written in place.
    """
    keys = list(keys)
    spark, root = df.sparkSession, path.rstrip("/")
    wanted = sorted({"/".join(f"{k}={int(v)}" for k, v in zip(keys, month)) for month in months or ()})
    before = {sub: matching(spark, f"{root}/{sub}/*") for sub in wanted}
    (
        (df if gathered else _balanced(df, keys))
        .write.mode("overwrite")
        .option("compression", CODEC)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    # A write gives its files new names, so a month that still has its old ones got no rows.
    stale = [sub for sub in wanted if matching(spark, f"{root}/{sub}/*") == before[sub]]
    if stale:
        empty = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name not in keys]))
        side_by_side(lambda sub: empty.write.mode("overwrite").parquet(f"{root}/{sub}"), stale)


def replace_table(df: DataFrame, path: str) -> None:
    """Full rebuild of a table (gold facts and aggregates, quarantine, dimension)."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Append without touching earlier rows."""
    w = df.write.mode("append")
    keys = list(partition_by)
    if keys:
        w = w.partitionBy(*keys)
    w.parquet(path)


class ContractViolation(ValueError):
    def __init__(self, problems: list[tuple[str, str, str | None, str | None]]):
        self.problems = problems
        super().__init__(f"{len(problems)} column(s) break the contract: {problems}")


def contract_problems_list(
    schema: T.StructType, contract: T.StructType
) -> list[tuple[str, str, str | None, str | None]]:
    """Compare a frame's columns with a contract by exact name.

    Returns (column_name, problem, expected_type, actual_type) with problem
    'missing', 'extra' or 'type'. Column order alone is not a problem.
    """
    have = {f.name: f.dataType.simpleString() for f in schema.fields}
    want = {f.name: f.dataType.simpleString() for f in contract.fields}
    out = []
    for name, typ in want.items():
        if name not in have:
            out.append((name, "missing", typ, None))
        elif have[name] != typ:
            out.append((name, "type", typ, have[name]))
    for name, typ in have.items():
        if name not in want:
            out.append((name, "extra", None, typ))
    return out


PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def contract_problems(df: DataFrame, contract: T.StructType) -> DataFrame:
    """The contract check as a DataFrame, one row per problem column."""
    rows = contract_problems_list(df.schema, contract)
    return df.sparkSession.createDataFrame(rows, PROBLEM_SCHEMA)


def write_with_contract(df: DataFrame, contract: T.StructType, path: str) -> DataFrame:
    """Write ``df`` in contract column order only when its columns match the
    contract; otherwise write nothing and raise with the problem list.
    Returns the problems (empty on success)."""
    problems = contract_problems_list(df.schema, contract)
    if problems:
        raise ContractViolation(problems)
    replace_table(df.select(*[F.col(f.name) for f in contract.fields]), path)
    return df.sparkSession.createDataFrame([], PROBLEM_SCHEMA)
