"""Small projection and filter helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = ("", "NaT")


def keep_columns(df: DataFrame, cols, strict: bool = True) -> DataFrame:
    """Project ``cols`` in that order. Strict fails on a missing column;
    tolerant keeps those present."""
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[c for c in cols if c in df.columns])


def tag_source(df: DataFrame, **values) -> DataFrame:
    """Add constant provenance columns, e.g. ``league=..., season=...``."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_scope(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values (a conjunction); a value of
    None leaves that column unconstrained."""
    for col, value in equals.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    """Rows whose ``col`` is missing (NULL, or for text ``''`` / ``'NaT'``),
    or, with ``missing=False``, rows where it is present."""
    c = F.col(col)
    is_missing = c.isNull()
    if dict(df.dtypes)[col] == "string":
        is_missing = is_missing | c.isin(*MISSING_TEXT)
    return df.where(is_missing if missing else ~is_missing)


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)
