"""Column profiles of any range of months, from summaries stored for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import path_month, path_year

#: Base-two logarithm of the registers in a sketch of distinct values; 12 keeps estimates within some 2%.
REGISTERS = 12


def month_summaries(landing: DataFrame) -> DataFrame:
    """Per landed month and column: rows, NULLs, and a mergeable sketch of the distinct values.
    Numbers compare by value (0.0 equals -0.0). All columns are summarised in one pass."""
    file = F.col("source_file")
    columns = [(c, kind) for c, kind in landing.dtypes if c != "source_file"]
    value = lambda c, kind: F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)
    sketch = lambda c, kind: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(value(c, kind))), REGISTERS)
    months = landing.groupBy(path_year(file).alias("source_year"), path_month(file).alias("source_month")).agg(
        F.count("*").alias("row_count"), *(F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, (c, _) in enumerate(columns)),
        *(sketch(c, kind).alias(f"s_{i}") for i, (c, kind) in enumerate(columns)),
    )
    one = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"), F.col(f"s_{i}").alias("sketch")) for i, (c, _) in enumerate(columns)
    ))
    return months.select("source_year", "source_month", "row_count", F.inline(one))


def trailing_profile(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Profile of every column over the ``months`` up to each month that has trips, from
    summaries alone. A value found in several months counts once in ``distinct_count``."""
    number = F.col("source_year") * 12 + F.col("source_month") - 1
    dated = summaries.where(number.isNotNull()).withColumn("number", number)
    ends = dated.select(F.col("number").alias("end")).distinct()
    windows = dated.select("*", F.explode(F.sequence(F.col("number"), F.col("number") + months - 1)).alias("end")).join(ends, "end")
    return windows.groupBy("end", "column_name").agg(
        F.count("*").cast("int").alias("months"), F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"),
    ).select(
        F.format_string("%04d-%02d", F.floor(F.col("end") / 12), F.col("end") % 12 + 1).alias("dataset_month"),
        "column_name", "months", "row_count", "null_count", "distinct_count",
    )
