"""The results provider's wide downloads: which files were expected, which
were fetched, how scores were revised, and the cleaned 15-column rows.

Each provider file (``<season code>/<league code>.csv``) may be downloaded
many times; the latest download of a path replaces earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import season_label
from touchline.functions.metrics import side_points
from touchline.functions.parsing import parse_date, parse_double, parse_int

# Seasons the provider publishes, as its file-name codes.
SEASON_CODES = ("1718", "1819", "1920", "2021", "2122", "2223", "2324", "2425")

# Provider column -> warehouse column.
PROVIDER_COLUMNS = {
    "Date": "date",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "home_goals",
    "FTAG": "away_goals",
    "FTR": "result",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_shots_on_target",
    "AST": "away_shots_on_target",
    "B365H": "odds_home",
    "B365D": "odds_draw",
    "B365A": "odds_away",
}

# Day-first dates the provider writes: four-digit years, and two-digit
# years (read as 20yy) in older seasons.
PROVIDER_DATE_FORMATS = ("dd/MM/yyyy", "dd/MM/yy")


def source_manifest(league_codes: DataFrame, season_codes=SEASON_CODES) -> DataFrame:
    """Every expected file: each league code with each season code.

    The seasons are a fixed list of the provider's, expanded per code with
    ``explode`` (no join).
    """
    return (league_codes
            .select("code", "league", F.explode(F.array(*[F.lit(s) for s in season_codes])).alias("s"))
            .select("code", "league", season_label("s").alias("season"),
                    F.concat(F.col("s"), F.lit("/"), F.col("code"), F.lit(".csv")).alias("path")))


def missing_provider_files(league_codes: DataFrame, provider_rows: DataFrame) -> DataFrame:
    fetched = provider_rows.select(F.col("src_path").alias("path")).distinct()
    return source_manifest(league_codes).join(fetched, "path", "left_anti").select(
        "code", "league", "season", "path")


def _downloads(provider_rows: DataFrame) -> DataFrame:
    """One row per download: path, id, time, lines."""
    return (provider_rows.groupBy("src_path", "download_id")
            .agg(F.max("downloaded_at").alias("downloaded_at"),
                 F.count_distinct("src_line").alias("n_lines")))


def latest_downloads(provider_rows: DataFrame) -> DataFrame:
    """(src_path, download_id) of each path's latest download."""
    order = F.struct("downloaded_at", "download_id")
    return (provider_rows.groupBy("src_path")
            .agg(F.max_by("download_id", order).alias("download_id")))


def provider_download_log(provider_rows: DataFrame) -> DataFrame:
    order = F.struct("downloaded_at", "download_id")
    return (_downloads(provider_rows).groupBy("src_path")
            .agg(F.count(F.lit(1)).alias("n_downloads"),
                 F.min("downloaded_at").alias("first_downloaded_at"),
                 F.max("downloaded_at").alias("last_downloaded_at"),
                 F.max_by("download_id", order).alias("latest_download_id"),
                 F.max_by("n_lines", order).alias("latest_rows"),
                 F.max("n_lines").alias("max_rows")))


def provider_score_revisions(provider_rows: DataFrame) -> DataFrame:
    """Matches whose full-time score changed between downloads."""
    key = ["src_path", "Date", "HomeTeam", "AwayTeam"]
    keyed = provider_rows.where(F.col("src_path").isNotNull() & F.col("Date").isNotNull()
                                & F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull())
    latest = F.max_by(F.struct("FTHG", "FTAG"), F.struct("downloaded_at", "download_id"))
    return (keyed.groupBy(*key)
            .agg(F.count_distinct("download_id").alias("n_downloads"),
                 F.count_distinct(F.struct("FTHG", "FTAG")).alias("n_versions"),
                 latest.alias("latest"))
            .where(F.col("n_versions") > 1)
            .select(F.col("src_path"), F.col("Date").alias("date_text"),
                    F.col("HomeTeam").alias("home_team"), F.col("AwayTeam").alias("away_team"),
                    "n_downloads", "n_versions",
                    parse_int("latest.FTHG").alias("latest_home_goals"),
                    parse_int("latest.FTAG").alias("latest_away_goals")))


def current_lines(provider_rows: DataFrame, league_codes: DataFrame) -> DataFrame:
    """The lines of each file's latest download, one per file and line, with
    the league looked up from the code and the season labelled from the path."""
    latest = provider_rows.join(latest_downloads(provider_rows), ["src_path", "download_id"], "left_semi")
    codes = league_codes.select(F.col("code").alias("Div"), F.col("league"))
    return (latest.join(codes, "Div", "left").dropDuplicates(["src_path", "src_line"])
            .withColumn("season", season_label(F.substring_index("src_path", "/", 1))))


def clean_provider_feed(provider_rows: DataFrame, league_codes: DataFrame) -> DataFrame:
    """The latest download of each file as typed 15-column match rows with
    warehouse names."""
    rows = current_lines(provider_rows, league_codes)
    typed = {
        "date": parse_date("Date", PROVIDER_DATE_FORMATS),
        "home_team": F.col("HomeTeam"),
        "away_team": F.col("AwayTeam"),
        "home_goals": parse_int("FTHG"),
        "away_goals": parse_int("FTAG"),
        "result": F.col("FTR"),
        "home_shots": parse_int("HS"),
        "away_shots": parse_int("AS"),
        "home_shots_on_target": parse_int("HST"),
        "away_shots_on_target": parse_int("AST"),
        "odds_home": parse_double("B365H"),
        "odds_draw": parse_double("B365D"),
        "odds_away": parse_double("B365A"),
        "league": F.col("league"),
        "season": F.col("season"),
    }
    return rows.select("src_path", F.col("src_line").cast("int").alias("src_line"),
                       *[typed[c].alias(c) for c in typed])


def referee_discipline(provider_rows: DataFrame, league_codes: DataFrame) -> DataFrame:
    """Matches, fouls and cards per referee, league and season. A count that
    is missing or not a number adds 0; lines without a referee are left out."""
    def both(home, away):
        return F.sum(sum(F.coalesce(parse_int(c).cast("bigint"), F.lit(0)) for c in (home, away)))

    return (current_lines(provider_rows, league_codes).where(F.col("Referee").isNotNull())
            .groupBy(F.col("Referee").alias("referee"), "league", "season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 both("HF", "AF").alias("fouls"),
                 both("HY", "AY").alias("yellow_cards"),
                 both("HR", "AR").alias("red_cards")))


def half_time_turnarounds(provider_rows: DataFrame, league_codes: DataFrame) -> DataFrame:
    """How often a team's result changed after half-time, for better or
    worse, per team, league and season."""
    letters = ("H", "D", "A")
    lines = current_lines(provider_rows, league_codes).where(
        F.col("HTR").isin(*letters) & F.col("FTR").isin(*letters))

    def seen_from(team, side):
        return F.struct(F.col(team).alias("team"),
                        (side_points("FTR", side) - side_points("HTR", side)).alias("change"))

    sides = lines.select("league", "season", F.inline(F.array(seen_from("HomeTeam", "home"),
                                                              seen_from("AwayTeam", "away"))))
    return (sides.where(F.col("team").isNotNull()).groupBy("team", "league", "season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("change") != 0).alias("turnarounds"),
                 F.count_if(F.col("change") > 0).alias("gained"),
                 F.count_if(F.col("change") < 0).alias("dropped")))
