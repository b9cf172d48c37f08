"""Structured Streaming versions of the ledger views.

Markers and observations arrive as appended files. Each micro-batch folds its
rows into a state table written as a new version folder ``v=<batch id>``:

* a replayed batch (after a crash between the write and the checkpoint
  commit) rebuilds the same version from the previous one, so it is
  idempotent;
* the streaming checkpoint records which files were consumed, so a restart
  resumes at the first unprocessed file, with no loss and no double counting;
* a version never overwrites the table it reads.

The states are small (one row per dataset-month and stage, or per
observation), so each batch rewrites its state version in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import KEY, STAGE_STATE_COLUMNS, current_stage_state, detect_changes


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under a state root (folders ``v=<n>`` that hold
    a ``_SUCCESS`` marker)."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The newest committed version (strictly below ``below`` when given)."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    if not vs:
        return None
    return spark.read.parquet(f"{root}/v={vs[-1]}")


def _write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


# ---------------------------------------------------------------- stage state

def fold_stage_markers(spark: SparkSession, state_root: str):
    """foreachBatch function keeping the newest success marker per key."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        incoming = current_stage_state(batch)
        prior = read_version(spark, state_root, below=batch_id)
        if prior is not None:
            incoming = incoming.unionByName(prior.select(*STAGE_STATE_COLUMNS))
        # Re-run the newest-marker rule over already-parsed rows: state rows carry
        # a timestamp, so order by it directly.
        packed = F.struct(F.col("recorded_at").alias("_o0"), F.col("state_uri").alias("_o1"),
                          *[F.col(c) for c in STAGE_STATE_COLUMNS])
        keys = ["service", "year", "month", "stage"]
        merged = incoming.groupBy(*keys).agg(F.max(packed).alias("_m")).select(
            *[F.col(f"_m.{c}").alias(c) for c in STAGE_STATE_COLUMNS]
        )
        _write_version(merged, state_root, batch_id)

    return fold


def run_stage_state_stream(
    spark: SparkSession, source: str, schema: T.StructType, work_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Consume every marker file available under ``source`` and return the state."""
    state_root = f"{work_dir}/state"
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(fold_stage_markers(spark, state_root))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_version(spark, state_root)
    if latest is None:
        return spark.createDataFrame([], current_stage_state(spark.createDataFrame([], schema)).schema)
    return latest.select(*STAGE_STATE_COLUMNS)


# ---------------------------------------------------------------- fingerprint changes


def fold_observations(spark: SparkSession, history_root: str, result_root: str):
    """foreachBatch function: append the batch to the observation history, then
    recompute change flags only for the months the batch touched (a late,
    out-of-order observation can change its successor's flag)."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.distinct()
        distinct.write.mode("overwrite").parquet(f"{history_root}/batch={batch_id}")
        # Keys are dataset-months: bounded by services x calendar months.
        touched = distinct.select(*KEY).distinct()
        history = (
            spark.read.parquet(history_root)
            .filter(F.col("batch") <= batch_id)
            .drop("batch")
            .join(F.broadcast(touched), KEY, "left_semi")
        )
        fresh = detect_changes(history)
        prior = read_version(spark, result_root, below=batch_id)
        merged = fresh if prior is None else prior.join(F.broadcast(touched), KEY, "left_anti").unionByName(fresh)
        _write_version(merged, result_root, batch_id)

    return fold


def run_source_change_stream(
    spark: SparkSession, source: str, schema: T.StructType, work_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    history_root = f"{work_dir}/history"
    result_root = f"{work_dir}/changes"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(fold_observations(spark, history_root, result_root))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_version(spark, result_root)
    if latest is None:
        return detect_changes(spark.createDataFrame([], schema))
    return latest
