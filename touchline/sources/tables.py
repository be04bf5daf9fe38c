"""Landed tables: where they live and how to scan them.

A landing folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Scans are plain ``spark.read.parquet`` so filters and column pruning reach the
files; nothing is read until a query needs it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables landed from the providers and the two fixed lookups.
LANDED_TABLES = (
    "match_rows",      # one row per data line of a landed results CSV
    "landed_files",    # one row per file in the landing folder
    "xg_rows",         # one row per record fetched from the xG provider
    "provider_rows",   # one row per line of a downloaded provider file
    "team_aliases",    # short name -> full name
    "league_codes",    # provider league code -> league name
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Landing:
    """The landed tables of one folder, scanned lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
