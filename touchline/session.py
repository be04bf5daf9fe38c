"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: instants in UTC, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion from measured sizes) and ANSI semantics.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "touchline") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the folder every executor can
    reach). Only a local session without the setting gets a fresh folder of
    its own, which is then registered as the checkpoint folder.

    The setting comes before the session's own checkpoint folder, which Spark
    names anew in every session: what a job stores must be found again by the
    next one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="touchline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "touchline", purpose, uuid.uuid4().hex)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str):
    """A new folder below the shared checkpoint folder, removed afterwards."""
    folder = run_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, purpose: str, folder: str | None = None):
    """Write ``df`` once as Parquet and return the stored rows: later branches
    read the files instead of recomputing the plan, and the lineage is cut.
    The files go to ``folder``/``purpose``, or else to a new folder below the
    shared checkpoint folder."""
    spark = df.sparkSession
    path = os.path.join(folder, purpose) if folder else run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
