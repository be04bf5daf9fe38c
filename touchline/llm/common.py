"""Small helpers that the text jobs share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.session import checkpoint_root
from touchline.sources.tables import table_path


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, scanned lazily."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a
    lost executor costs a re-read and later steps don't repeat the work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, ... that ``df`` does
    not use yet (column names are compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
