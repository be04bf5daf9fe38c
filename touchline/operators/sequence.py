"""Row numbering within groups that stays parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(group))`` sorts every group in
a single task, so a league-season holding a third of all rows would be one
task. Here rows are cut into blocks of a monotone sequence column (the load
order):

* rows per (group, block) are counted where they lie, so only counts are
  shuffled for it;
* a running sum over those counts, a table with one row per (group, block),
  gives each block's offset;
* the rows are shuffled once by (group, block), and ``row_number`` runs per
  (group, block), so no task sorts more than one block of one group, and the
  offset is added back.

Group keys are carried as non-NULL columns (value or "" plus an is-NULL
flag) so NULL forms its own group and the offset join is a plain equi-join
on the partitioning columns, which needs no second shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20


def number_within_groups(df: DataFrame, group_cols: list[str], seq_col: str,
                         tie_cols: list[str] = (), out_col: str = "rn",
                         block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group (NULL is its own group),
    ordered by ``seq_col`` then ``tie_cols``, all ascending with NULLs last.

    ``seq_col`` must be a non-NULL integer that orders the rows (ties allowed;
    ``tie_cols`` break them). Rows tied on every order column get distinct
    consecutive numbers in an arbitrary order.
    """
    group_keys = {}
    for i, c in enumerate(group_cols):
        group_keys[f"_gk{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        group_keys[f"_gn{i}"] = F.col(c).isNull()
    gks = list(group_keys)
    block = "_seq_block"
    keys = [*gks, block]

    blocked = (df.withColumns(group_keys)
                 .withColumn(block, F.floor(F.col(seq_col) / F.lit(block_size))))

    before = Window.partitionBy(*gks).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_block_rows"))
               .select(*keys, F.coalesce(F.sum("_block_rows").over(before), F.lit(0))
                       .alias("_block_offset")))

    order = [F.col(seq_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_cols]
    within = Window.partitionBy(*keys).orderBy(*order)
    return (blocked.repartition(*keys).join(offsets, keys)
            .withColumn(out_col, F.col("_block_offset") + F.row_number().over(within))
            .drop(*keys, "_block_offset"))


def running_totals_within_groups(df: DataFrame, group_cols: list[str], order: list, block,
                                 value_cols: list[str] = (), count_col: str = "rank",
                                 prefix: str = "running_") -> DataFrame:
    """Running row count (``count_col`` = 1, 2, ...) and running sums of
    ``value_cols`` (``<prefix><col>``, NULL read as 0) within each group by
    the sort ``order``, for any order whose leading part is the non-NULL,
    non-decreasing Column ``block`` (for example a date bucket).

    Same scheme as ``number_within_groups``: a small table of per-block totals
    turned into offsets, one shuffle of the rows by (group, block), and a
    running window per (group, block).
    """
    group_keys = {}
    for i, c in enumerate(group_cols):
        group_keys[f"_gk{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        group_keys[f"_gn{i}"] = F.col(c).isNull()
    gks = list(group_keys)
    keys = [*gks, "_rank_block"]
    blocked = df.withColumns(group_keys).withColumn("_rank_block", block)
    totals = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_s_{v}") for v in value_cols]
    before = Window.partitionBy(*gks).orderBy("_rank_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(*keys).agg(*totals)
               .select(*keys, *[F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"_o{t}")
                                for t in ["_n", *[f"_s_{v}" for v in value_cols]]]))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = blocked.repartition(*keys).join(offsets, keys).withColumn(
        count_col, F.col("_o_n") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_o_s_{v}")
                             + F.sum(F.coalesce(F.col(v), F.lit(0))).over(within))
    return out.drop(*keys, "_o_n", *[f"_o_s_{v}" for v in value_cols])


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list, block,
                       out_col: str = "rank") -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group by the sort ``order``;
    see ``running_totals_within_groups`` for ``block``."""
    return running_totals_within_groups(df, group_cols, order, block, [], out_col)


def previous_rows_aggregate(ranked: DataFrame, group_cols: list[str], rank_col: str, n: int,
                            value_cols, block_rows: int = 1 << 16) -> DataFrame:
    """For each row, the number of the (at most) ``n`` rows ranked just
    before it in its group (``_prev_count``) and the sums of ``value_cols``
    over them (``_prev_sum`` for a single column name, else
    ``_prev_sum_<col>``).

    Rows are cut into blocks of ``block_rows`` consecutive ranks; the last
    ``n`` rows of every block are copied into the next block as context, so
    each row's frame lies inside its own block and the window runs per
    (group, block): no task holds more than one block of one group.
    """
    block_rows = max(block_rows, n)
    single = isinstance(value_cols, str)
    values = [value_cols] if single else list(value_cols)
    r = F.col(rank_col) - 1
    block = F.floor(r / block_rows)
    own, copy = (F.struct((block + i).alias("_rblock"), F.lit(bool(i)).alias("_context")) for i in (0, 1))
    # Each row gets one or two block numbers in place, so the ranking runs once.
    places = F.when((r % block_rows) >= block_rows - n, F.array(own, copy)).otherwise(F.array(own))
    both = ranked.select("*", F.inline(places))
    frame = (Window.partitionBy(*group_cols, "_rblock").orderBy(rank_col)
             .rowsBetween(-n, -1))
    sums = {("_prev_sum" if single else f"_prev_sum_{v}"): F.sum(v).over(frame) for v in values}
    return (both.withColumns({"_prev_count": F.count(F.lit(1)).over(frame), **sums})
            .where(~F.col("_context")).drop("_rblock", "_context"))
