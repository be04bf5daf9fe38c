"""Joins against lookup tables (team aliases, league codes).

No side is forced to be broadcast: Spark broadcasts a lookup when its measured
size allows it, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize_team_names(df: DataFrame, aliases: DataFrame,
                           cols: tuple[str, ...] = ("home_team", "away_team")) -> DataFrame:
    """Replace each name equal to an alias (whole value, case and blanks
    significant) with its full name; one pass, no chains; others unchanged."""
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("team_name").alias("_full"))
    out = df
    for c in cols:
        renamed = lookup.select(F.col("_alias").alias(f"_alias_{c}"), F.col("_full").alias(f"_full_{c}"))
        out = (out.join(renamed, out[c] == renamed[f"_alias_{c}"], "left")
                  .withColumn(c, F.coalesce(F.col(f"_full_{c}"), F.col(c)))
                  .drop(f"_alias_{c}", f"_full_{c}"))
    return out
