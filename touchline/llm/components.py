"""Connected components of a graph given as links, by alternating stars.

Each round links the neighbours of every node to the smallest one it sees,
first among larger neighbours, then among smaller ones. The number of links
never grows, and long chains shrink by about half a round. Only minima are
gathered per node, so a node with a third of all links is no problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    joined = links.join(lowest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return joined.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``u``, ``v`` between integer nodes: every linked ``node`` that
    isn't the smallest of its component, with that smallest node as ``root``.

    Links to itself, repeated links and links with a null end count for
    nothing. No links give no rows.
    """
    def state(df):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before, now = None, state(current)
    while now[0] and now != before:
        current = stored(_small_star(_large_star(current)))
        before, now = now, state(current)
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
