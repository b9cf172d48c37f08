"""Jobs on single months of the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.summaries import month_summaries, trailing_profile
from ..plans.layers import Lakehouse
from ..plans.monthly_layers import MonthlyLayers, publish_passing
from ..rules import SERVICES
from ..session import run_dir
from ..sinks.writers import overwrite_months


def gated_month_publish(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Land all months up to silver, and publish to gold those that pass every check.

    Given the lasting folder of a ``warehouse``, months held back keep the gold rows they had there."""
    layers = MonthlyLayers(Lakehouse(spark, base), warehouse or run_dir(spark, "gated-months"))
    for service in SERVICES:
        for stage in ("ingestion", "bronze", "silver"):
            layers.run(stage, service)
    return publish_passing(layers)


def trailing_year_profile(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store a summary of every landed month, and profile each trailing year from these alone."""
    lake, root = Lakehouse(spark, base), warehouse or run_dir(spark, "month-summaries")
    parts = []
    for service in SERVICES:
        overwrite_months(month_summaries(lake.landing(service)), f"{root}/{service}")
        parts.append(trailing_profile(spark.read.parquet(f"{root}/{service}")).select(F.lit(service).alias("service"), "*"))
    return parts[0].unionByName(parts[1])
