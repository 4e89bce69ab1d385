"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All times in the data are UTC, so the session zone is pinned to UTC;
    adaptive execution re-plans joins and coalesces small shuffles at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a folder of
    its own, since a machine-local folder is not visible to remote executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running gridcast jobs"
        )
    local = tempfile.mkdtemp(prefix="gridcast-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/gridcast-runs/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on executors (the per-series lasso) need the package
    there. It is zipped on the driver and added with ``addPyFile``, which
    distributes it through Spark's own file server.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="gridcast-lib-"), "gridcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage of a result that later steps scan several times, without
    recomputing it and without relying on executor-local storage.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def counted_write(df: DataFrame, write: Callable[[DataFrame], object], **conditions: Column) -> dict[str, int]:
    """Let ``write`` store ``df``, and count the rows that meet each condition while it does.

    No row is read a second time. ``write`` may change columns but not shuffle the
    rows: tasks of the writing step count once each, also if executors are lost,
    while those of an earlier step could run and count twice.
    """
    seen = Observation()
    write(df.observe(seen, *(F.count_if(c).alias(name) for name, c in conditions.items())))
    return {name: seen.get.get(name, 0) for name in conditions}


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet table that a job may not have written yet: None without its folder, empty without rows.

    Any other failure, such as a damaged table, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
