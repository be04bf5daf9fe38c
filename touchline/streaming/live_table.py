"""Standings kept current while result lines arrive.

Result lines are read as a stream, typed as in the batch load, their team
names standardized against the (static) alias table, and aggregated per
(league, season, team) in Spark's state store. Each micro-batch emits the
running totals of the teams it touched (``update`` mode) and they are
upserted into the standings table. Because the emitted rows are totals, not
increments, replaying a micro-batch after a failure rewrites the same rows:
with the checkpoint this gives exactly-once standings across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lookups import standardize_team_names
from touchline.plans.ingest import ingest_matches
from touchline.sources.storage import TableStore

STANDING_KEYS = ["league", "season", "team_name"]
STANDING_COLUMNS = [*STANDING_KEYS, "played", "wins", "draws", "losses", "points",
                    "goals_for", "goals_against"]


def team_sides(matches: DataFrame) -> DataFrame:
    """Two rows per result line: one per team, with its outcome."""
    def side(team, gf, ga, win):
        return F.struct(F.col(team).alias("team_name"), F.col(gf).alias("gf"),
                        F.col(ga).alias("ga"), F.lit(win).alias("win"))
    expanded = matches.select("league", "season", "result", F.inline(F.array(
        side("home_team", "home_goals", "away_goals", "H"),
        side("away_team", "away_goals", "home_goals", "A"))))
    r = F.col("result")
    lose = F.when(F.col("win") == "H", F.lit("A")).otherwise(F.lit("H"))
    return expanded.select(
        "league", "season", "team_name",
        (r == F.col("win")).alias("won"), (r == "D").alias("drew"), (r == lose).alias("lost"),
        F.coalesce(F.col("gf"), F.lit(0)).alias("gf"), F.coalesce(F.col("ga"), F.lit(0)).alias("ga"))


def standings(matches: DataFrame) -> DataFrame:
    """Per (league, season, team name): record, points and goals; works on
    a batch or a streaming DataFrame alike."""
    wins = F.count_if(F.coalesce(F.col("won"), F.lit(False)))
    draws = F.count_if(F.coalesce(F.col("drew"), F.lit(False)))
    return (team_sides(matches).groupBy(*STANDING_KEYS)
            .agg(F.count(F.lit(1)).alias("played"), wins.alias("wins"), draws.alias("draws"),
                 F.count_if(F.coalesce(F.col("lost"), F.lit(False))).alias("losses"),
                 (wins * 3 + draws).alias("points"),
                 F.sum("gf").cast("bigint").alias("goals_for"),
                 F.sum("ga").cast("bigint").alias("goals_against")))


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """A streaming scan of a Parquet folder, or of one Parquet file (its
    folder filtered to that file name). Returns the stream and its schema."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path), schema


def _upsert(store: TableStore, name: str, updates: DataFrame) -> None:
    """Replace the rows of the updated keys (NULL equal to NULL)."""
    updates = updates.select(*STANDING_COLUMNS)
    if store.exists(name):
        current = store.read(name)
        cond = None
        for k in STANDING_KEYS:
            term = current[k].eqNullSafe(updates[k])
            cond = term if cond is None else cond & term
        kept = current.join(updates.select(*STANDING_KEYS), cond, "left_anti")
        updates = kept.unionByName(updates)
    store.write(name, updates)


def run_live_league_table(spark: SparkSession, match_rows_path: str, aliases: DataFrame,
                          folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every result line available under ``match_rows_path`` (a
    Parquet file, folder or glob) and return the standings table.

    Progress is checkpointed in ``folder``; a later call resumes after the
    last committed micro-batch, so lines are never lost or counted twice.
    """
    lines, schema = parquet_stream(spark, match_rows_path, max_files_per_trigger)
    matches = standardize_team_names(ingest_matches(lines), aliases)
    store = TableStore(spark, f"{folder}/tables")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        _upsert(store, "standings", batch)

    query = (standings(matches).writeStream.outputMode("update")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.exists("standings"):
        return spark.createDataFrame([], standings(ingest_matches(spark.createDataFrame([], schema))).schema)
    return store.read("standings").select(*STANDING_COLUMNS)
