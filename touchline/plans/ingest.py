"""Loading landed result lines into the typed raw matches table, and the
reports printed after a load.

The raw lines keep every cell as text; typing happens once here. Nothing is
dropped: repeated lines and files shipped twice stay, so the reports below
can expose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.keys import league_from_path
from touchline.functions.metrics import ratio
from touchline.functions.parsing import (ALL_DATE_FORMATS, STRICT_DATE_FORMATS, parse_date,
                                         parse_double, parse_int)

COUNT_COLUMNS = ("home_goals", "away_goals", "home_shots", "away_shots",
                 "home_shots_on_target", "away_shots_on_target")
ODDS_COLUMNS = ("odds_home", "odds_draw", "odds_away")

# The warehouse's 15 match columns, in file order.
MATCH_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals", "result",
                 "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target",
                 "odds_home", "odds_draw", "odds_away", "league", "season")

RAW_MATCHES_SCHEMA = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ("home_goals", "away_goals")],
    T.StructField("result", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS[2:]],
    *[T.StructField(c, T.DoubleType()) for c in ODDS_COLUMNS],
    T.StructField("league", T.StringType()),
    T.StructField("season", T.StringType()),
])
RAW_MATCH_COLUMNS = tuple(f.name for f in RAW_MATCHES_SCHEMA.fields)


def ingest_matches(match_rows: DataFrame, date_formats=STRICT_DATE_FORMATS, keep=()) -> DataFrame:
    """Typed raw matches: one row per landed line, with the columns ``keep``
    as they are.

    league comes from the file's folder and overrides the line's own cell;
    text columns are kept exactly; dates in no accepted format, and counts or
    odds that are not numbers, become NULL.
    """
    typed = {
        "load_seq": F.col("load_seq").cast("bigint"),
        "src_file": F.col("src_file"),
        "date": parse_date("date", date_formats),
        "home_team": F.col("home_team"),
        "away_team": F.col("away_team"),
        "home_goals": parse_int("home_goals"),
        "away_goals": parse_int("away_goals"),
        "result": F.col("result"),
        **{c: parse_int(c) for c in COUNT_COLUMNS[2:]},
        **{c: parse_double(c) for c in ODDS_COLUMNS},
        "league": league_from_path("src_file"),
        "season": F.col("season"),
    }
    return match_rows.select(*[typed[c].alias(c) for c in RAW_MATCH_COLUMNS], *keep)


def ingest_all_date_formats(match_rows: DataFrame) -> DataFrame:
    return ingest_matches(match_rows, ALL_DATE_FORMATS)


def load_report(landed_files: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Per landed file: league, status (loaded / empty / failed), lines given.

    A file is empty when it has no bytes or no header, failed when its header
    lacks date, home_team or away_team; neither stops other files loading.
    """
    lines = match_rows.groupBy(F.col("src_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    header = F.split(F.col("header"), ",")
    required = [F.array_contains(header, c) for c in ("date", "home_team", "away_team")]
    status = (F.when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty"))
               .when(~(required[0] & required[1] & required[2]), F.lit("failed"))
               .otherwise(F.lit("loaded")))
    return (landed_files.join(lines, "path", "left")
            .select(league_from_path("path").alias("league"),
                    F.col("path").alias("file"),
                    status.alias("status"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))


def date_quality(matches: DataFrame) -> DataFrame:
    """One-row summary of a load: date validity and coverage."""
    summary = matches.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("date").alias("valid"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("league").alias("leagues"),
        F.count_distinct("season").alias("seasons"),
    )
    invalid = F.col("total") - F.col("valid")
    return summary.select(
        "total", "valid", invalid.alias("invalid"),
        ratio("valid", "total", 1, 100).alias("valid_pct"),
        ratio(invalid, "total", 1, 100).alias("invalid_pct"),
        "min_date", "max_date", "leagues", "seasons",
    )


def match_counts(matches: DataFrame) -> DataFrame:
    """Loaded rows per league and season (a NULL season is its own group)."""
    return matches.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n"))


MATCH_KEY = ["league", "season", "date", "home_team", "away_team"]


def repeated_matches(matches: DataFrame) -> DataFrame:
    """Match keys loaded more than once, with copies, files and first load."""
    return (matches.groupBy(*MATCH_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("src_file").alias("n_files"),
                 F.min("load_seq").alias("first_load_seq"))
            .where(F.col("n_rows") > 1))


DEDUPED_COLUMNS = ("load_seq", "src_file", "date", "home_team", "away_team",
                   "home_goals", "away_goals", "result", "league", "season")


def dedupe_matches(matches: DataFrame, columns=DEDUPED_COLUMNS) -> DataFrame:
    """One row per match key: the first loaded copy (smallest load_seq).

    ``min_by`` is a combinable aggregate, so a key repeated many times is
    reduced map-side instead of being gathered into one task.
    """
    first = F.min_by(F.struct(*columns), F.col("load_seq")).alias("first")
    return matches.groupBy(*MATCH_KEY).agg(first).select(*[F.col(f"first.{c}").alias(c) for c in columns])


def result_goal_conflicts(matches: DataFrame) -> DataFrame:
    """Rows whose H/D/A letter contradicts the goals."""
    hg, ag, r = F.col("home_goals"), F.col("away_goals"), F.col("result")
    consistent = (F.when(r == "H", hg > ag).when(r == "D", hg == ag).otherwise(hg < ag))
    return (matches
            .where(hg.isNotNull() & ag.isNotNull() & r.isin("H", "D", "A") & ~consistent)
            .select("load_seq", "league", "season", "date", "home_team", "away_team",
                    "home_goals", "away_goals", "result"))
