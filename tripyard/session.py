"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


#: For rows of some 70 columns. Java interprets generated methods of over 8,000 bytes, which is slow,
#: so such plans run operator by operator. Times take 8 bytes instead of 12.
WIDE_ROWS = {
    "spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def pin_utc(spark: SparkSession) -> None:
    """Trip times are wall clock without a zone; pinning the session to UTC keeps
    them unshifted when they become timestamps. Settings for wide rows are made as well."""
    for name, value in {"spark.sql.session.timeZone": "UTC", **WIDE_ROWS}.items():
        spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one. When a local session names none, a fresh folder is made
    and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tripyard-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python can inspect a local folder."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose paths match a glob pattern, on the session's file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(f.getPath().toString()) for f in fs.globStatus(jpath) or []]


def side_by_side(task: Callable, items: Iterable) -> list:
    """Results of a short task for each item, several at a time: the cluster would idle between
    them if each waited for the one before."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(task, items))
