"""Declarative data checks: not_null, unique, relationships, accepted_values.

Each function returns the offending rows or values of one check; none means that
it passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by two or more rows: value, n_records."""
    return (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1))


def orphan_values(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no equal parent key: value, n_records.

    The child side is reduced to distinct keys with counts (map-side
    combined) before the anti-join, so the join moves keys, not rows.
    """
    keys = (child.where(F.col(col).isNotNull())
                 .groupBy(F.col(col).alias("value"))
                 .agg(F.count(F.lit(1)).alias("n_records")))
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return keys.join(parents, "value", "left_anti")


def unaccepted_values(df: DataFrame, col: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``: value, n_records."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
              .groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")))
