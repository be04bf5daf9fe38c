"""Warehouse tables stored as versioned Parquet folders.

A table is a folder of versions ``<root>/<name>/v_<nanoseconds>_<id>``. A write
always goes to a new version; readers take the newest version whose job
committed (Spark writes ``_SUCCESS`` last). Replacing a table that the new
rows are computed from is therefore safe: the old version is never touched,
and a failed write leaves it current. Older versions double as snapshots;
``snapshot`` also copies the current version to ``<name>_backup_<stamp>``.
Appended rows are batches beside the version they belong to
(``<root>/<name>/b_<version>_<nanoseconds>_<id>``), committed in the same way, so a
reader sees a batch as a whole or not at all.

Folder listing goes through Hadoop's FileSystem so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _stamp(at: dt.datetime | None = None) -> str:
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.strftime("%Y%m%d_%H%M%S")


class TableStore:
    """Versioned tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- listing -----------------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(self._Path(path))
                      if st.isDirectory())

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions, oldest first."""
        folder = self.table_folder(name)
        return [f"{folder}/{v}" for v in self._children(folder)
                if v.startswith("v_") and self._exists(f"{folder}/{v}/_SUCCESS")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return versions[-1]

    def tables(self) -> list[str]:
        return [t for t in self._children(self.root) if self.versions(t)]

    # -- reading and writing -----------------------------------------------
    def _batches(self, name: str) -> list[str]:
        """Committed batches appended to the current version."""
        folder = self.table_folder(name)
        prefix = "b_" + self.current(name).rsplit("/", 1)[1]
        return [f"{folder}/{b}" for b in self._children(folder)
                if b.startswith(prefix) and self._exists(f"{folder}/{b}/_SUCCESS")]

    def read(self, name: str) -> DataFrame:
        """The current version, with the batches appended to it."""
        return self.spark.read.parquet(self.current(name), *self._batches(name))

    def _next_version(self, name: str) -> str:
        """A version name that sorts after every existing one: nanoseconds
        since the epoch, bumped past the newest version if the clock lags."""
        now = time.time_ns()
        existing = [v for v in self._children(self.table_folder(name)) if v.startswith("v_")]
        if existing:
            newest = int(existing[-1].split("_")[1])
            now = max(now, newest + 1)
        return f"v_{now:020d}_{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name`` (full rebuild)."""
        path = f"{self.table_folder(name)}/{self._next_version(name)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Append rows to the current version as one batch, matching columns
        by name: columns the table has but ``df`` lacks become NULL; a column the
        table does not have is an error. No de-duplication. ``df`` may be
        computed from the table itself."""
        current = self.current(name)
        schema = self.spark.read.parquet(current).schema
        unknown = [c for c in df.columns if c not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"columns not in {name}: {unknown}")
        from pyspark.sql import functions as F
        conformed = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        version = current.rsplit("/", 1)[1]
        path = f"{self.table_folder(name)}/b_{version}_{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        conformed.write.mode("errorifexists").parquet(path)
        return path

    def create(self, name: str, schema: StructType, only_if_absent: bool = False) -> str:
        """Drop-and-recreate: an empty version with the declared schema. With
        ``only_if_absent``, a table that exists stays as it is."""
        if only_if_absent and self.exists(name):
            return self.current(name)
        return self.write(name, self.spark.createDataFrame([], schema))

    def snapshot(self, name: str, at: dt.datetime | None = None) -> str | None:
        """Copy the current version to ``<name>_backup_YYYYMMDD_HHMMSS``.

        Returns the snapshot's name, or None when there is nothing to copy.
        """
        if not self.exists(name):
            return None
        backup = f"{name}_backup_{_stamp(at)}"
        self.write(backup, self.read(name))
        return backup
