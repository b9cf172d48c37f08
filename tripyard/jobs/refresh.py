"""Scheduled and manual refresh jobs."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.context import DEFAULT_CONTEXT, RunContext
from ..plans.refresh import Refresh, Warehouse
from ..session import run_dir


def _refresh(spark: SparkSession, base: str, ctx: RunContext, warehouse: str | None, kind: str) -> Refresh:
    """Every run has an id of its own, so a repeated one does all of its work again."""
    run = replace(ctx, run_id=f"{kind}__{ctx.now.isoformat()}__{uuid.uuid4().hex[:8]}")
    return Refresh(spark, base, Warehouse(warehouse or run_dir(spark, kind)), run)


def monthly_refresh(
    spark: SparkSession, base: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None
) -> DataFrame:
    """Plan the next month per service and load it through every layer; returns
    the stage markers written. Given the lasting folder of a ``warehouse``, it
    first finishes loads that stopped there, and goes on from its ledgers."""
    return _refresh(spark, base, ctx, warehouse, "scheduled").scheduled()


def manual_month_reload(
    spark: SparkSession, base: str, service: str = "yellow", year: int = 2023, month: int = 1,
    ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None,
) -> DataFrame:
    """Reload one named month from ingestion, bypassing staleness checks."""
    return _refresh(spark, base, ctx, warehouse, "manual").manual(service, year, month)


def lakehouse_build(
    spark: SparkSession, base: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None
) -> DataFrame:
    """Build every table of every layer from the landed files. Returns the stored tables with
    their rows and columns, and the trips that each stands for (NULL for zone tables)."""
    run = _refresh(spark, base, ctx, warehouse, "build")
    run.build()
    sizes = []
    for (layer, name), df in run.published().items():
        counted = [c for c in ("trip_count", "row_count") if c in df.columns]
        if counted:
            trips = F.coalesce(F.sum(counted[0]), F.lit(0))
        else:
            trips = F.lit(None) if name in ("taxi_zone_lookup_raw", "dim_taxi_zones_v1") else F.count("*")
        sizes.append(df.agg(F.count("*").alias("n_rows"), trips.cast("long").alias("trips")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"), "trips"
        ))
    return reduce(DataFrame.unionByName, sizes)
