"""The star schema: staging view, dimensions and facts.

::

    enriched matches -> stg_matches -+-> dim_teams
                                     +-> dim_competitions
                                     +-> fct_matches -> fct_team_season_stats

Foreign keys are computed from names (no lookup joins), and the team-season
fact is one pass: each match is expanded to a home row and an away row and
aggregated once with side-conditional sums, instead of two aggregates and a
full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import match_id, natural_key
from touchline.functions.metrics import league_country, matchday, product, ratio, round_half_away
from touchline.operators.sequence import DEFAULT_BLOCK_SIZE, number_within_groups, running_totals_within_groups
from touchline.operators.team_log import expand_sides

# Build time stamped into _created_at when a caller gives none, so that two
# builds of the same input give the same tables.
DEFAULT_BUILT_AT = dt.datetime(2025, 1, 1, 0, 0, 0)

STG_COLUMNS = ("season", "league", "matchday", "home_team", "away_team", "home_goals",
               "away_goals", "result", "home_shots", "away_shots", "home_shots_on_target",
               "away_shots_on_target", "odds_home", "odds_draw", "odds_away", "home_xg",
               "away_xg", "date", "_created_at", "match_id")

FCT_MATCH_COLUMNS = ("match_id", "match_date", "season", "matchday", "competition_id",
                     "home_team_id", "away_team_id", "result", "home_goals", "away_goals",
                     "home_xg", "away_xg", "home_shots", "away_shots", "home_shots_on_target",
                     "away_shots_on_target", "odds_home", "odds_draw", "odds_away", "_created_at")


def built_at_literal(built_at: dt.datetime | None):
    return F.lit(built_at or DEFAULT_BUILT_AT).cast("timestamp")


def stg_matches(enriched: DataFrame, built_at: dt.datetime | None = None,
                block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Enriched matches numbered in load order within (league, season).

    rn orders by load_seq, then home_xg, then away_xg (NULLs last); it gives
    the estimated matchday and the readable match id and is not output.
    """
    if "home_xg" not in enriched.columns:
        enriched = enriched.withColumns({"home_xg": F.lit(None).cast("double"),
                                         "away_xg": F.lit(None).cast("double")})
    return _staged(number_within_groups(enriched, ["league", "season"], "load_seq",
                                        ["home_xg", "away_xg"], "rn", block_size), built_at)


def stg_matches_from_lists(matches: DataFrame, built_at: dt.datetime | None = None,
                           block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The same rows from matches that hold their xG as lists
    (``xg.with_xg_lists``) and have distinct load_seq.

    A match takes as many numbers as its list has elements. So matches are
    shuffled for the numbering once each, and multiplied after it.
    """
    weighed = matches.withColumn("_rows", F.coalesce(F.array_size("xg_list"), F.lit(1)))
    placed = running_totals_within_groups(weighed, ["league", "season"], [F.col("load_seq")],
                                          F.floor(F.col("load_seq") / block_size), ["_rows"], "_match", "_last")
    pairs = placed.select("*", F.posexplode_outer("xg_list").alias("_place", "_xg"))
    return _staged(pairs.withColumns({
        "home_xg": F.col("_xg.home_xg"), "away_xg": F.col("_xg.away_xg"),
        "rn": F.col("_last_rows") - F.col("_rows") + F.coalesce("_place", F.lit(0)) + 1}), built_at)


def _staged(numbered: DataFrame, built_at: dt.datetime | None) -> DataFrame:
    md = matchday("rn", "league")
    return numbered.select(
        "season", "league", md.alias("matchday"), "home_team", "away_team", "home_goals",
        "away_goals", "result", "home_shots", "away_shots", "home_shots_on_target",
        "away_shots_on_target", "odds_home", "odds_draw", "odds_away", "home_xg", "away_xg",
        "date", built_at_literal(built_at).alias("_created_at"),
        match_id("season", "league", md, "home_team", "away_team", "rn").alias("match_id"),
    )


def team_appearances(stg: DataFrame) -> DataFrame:
    """Distinct (team_name, league, season) over both sides."""
    return (stg.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team_name"))
            .select("team_name", "league", "season").distinct())


def dim_teams(stg: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """One row per team name: key, (alphabetically) greatest league and
    season, and the number of distinct seasons."""
    return (team_appearances(stg).groupBy("team_name")
            .agg(F.max("league").alias("league"), F.max("season").alias("last_season"),
                 F.count_distinct("season").alias("seasons_played"))
            .select(natural_key("team_name").alias("team_id"), "team_name", "league",
                    "last_season", F.col("seasons_played").cast("bigint").alias("seasons_played"),
                    built_at_literal(built_at).alias("_created_at")))


def dim_competitions(stg: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """One row per league: key, name and country."""
    return (stg.select("league").distinct()
            .select(natural_key("league").alias("competition_id"),
                    F.col("league").alias("competition_name"),
                    league_country("league").alias("country"),
                    built_at_literal(built_at).alias("_created_at")))


def _fact_columns(names) -> list:
    cols = {
        "match_date": F.col("date"),
        "competition_id": natural_key("league"),
        "home_team_id": natural_key("home_team"),
        "away_team_id": natural_key("away_team"),
    }
    return [cols.get(c, F.col(c)).alias(c) for c in names]


def fct_matches(stg: DataFrame) -> DataFrame:
    """One row per staged match with foreign keys computed from names."""
    return stg.select(*_fact_columns(FCT_MATCH_COLUMNS))


def match_results(enriched: DataFrame) -> DataFrame:
    """The match fact without match id, matchday and build time, straight
    from enriched matches: no row has to be numbered."""
    return enriched.select(*_fact_columns(
        c for c in FCT_MATCH_COLUMNS if c not in ("match_id", "matchday", "_created_at")))


STATS_COLUMNS = (
    "team_id", "season", "competition_id", "matches_played", "home_matches", "away_matches",
    "wins", "draws", "losses", "total_points", "home_wins", "home_draws", "home_losses",
    "home_points", "away_wins", "away_draws", "away_losses", "away_points", "goals_for",
    "goals_against", "goal_difference", "home_goals_for", "away_goals_for",
    "goals_for_per_match", "goals_against_per_match", "points_per_match", "xg_for",
    "xg_against", "xg_difference", "xg_for_per_match", "xg_against_per_match",
    "xg_overperformance", "xg_overperformance_per_match", "shots_for", "shots_against",
    "shots_on_target_for", "shots_on_target_against", "shot_accuracy_pct",
    "conversion_rate_pct", "home_advantage_ppg", "_created_at",
)


def fct_team_season_stats(fct: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """Season record and metrics per (team_id, season, competition_id).

    Counts and sums read NULL as 0; xG sums are unrounded, and added as
    decimals so that they don't depend on the order of the rows; ratios are
    rounded half away from zero and NULL on a zero divisor.
    """
    sides = expand_sides(
        fct, ["season", "competition_id", "result"],
        {"xg_for": "home_xg", "xg_against": "away_xg", "shots_for": "home_shots",
         "shots_against": "away_shots", "sot_for": "home_shots_on_target",
         "sot_against": "away_shots_on_target"},
        {"xg_for": "away_xg", "xg_against": "home_xg", "shots_for": "away_shots",
         "shots_against": "home_shots", "sot_for": "away_shots_on_target",
         "sot_against": "home_shots_on_target"},
    )
    home = F.col("side") == "home"
    away = ~home
    r = F.col("result")
    win = (home & (r == "H")) | (away & (r == "A"))
    loss = (home & (r == "A")) | (away & (r == "H"))
    draw = r == "D"

    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    def xg_total(c):
        exact = F.col(c).try_cast("decimal(28,18)")
        return F.coalesce(F.sum(exact), F.lit(0)).cast("double")

    agg = sides.groupBy("team_id", "season", "competition_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(home).alias("home_matches"),
        F.count_if(away).alias("away_matches"),
        F.count_if(home & win).alias("home_wins"),
        F.count_if(home & draw).alias("home_draws"),
        F.count_if(home & loss).alias("home_losses"),
        F.count_if(away & win).alias("away_wins"),
        F.count_if(away & draw).alias("away_draws"),
        F.count_if(away & loss).alias("away_losses"),
        total("goals_for").alias("goals_for"),
        total("goals_against").alias("goals_against"),
        F.sum(F.when(home, F.coalesce(F.col("goals_for"), F.lit(0))).otherwise(0)).cast("bigint").alias("home_goals_for"),
        F.sum(F.when(away, F.coalesce(F.col("goals_for"), F.lit(0))).otherwise(0)).cast("bigint").alias("away_goals_for"),
        xg_total("xg_for").alias("xg_for"),
        xg_total("xg_against").alias("xg_against"),
        total("shots_for").alias("shots_for"),
        total("shots_against").alias("shots_against"),
        total("sot_for").alias("shots_on_target_for"),
        total("sot_against").alias("shots_on_target_against"),
    )
    c = F.col
    mp = c("matches_played")
    hm, am = c("home_matches"), c("away_matches")
    home_points = c("home_wins") * 3 + c("home_draws")
    away_points = c("away_wins") * 3 + c("away_draws")
    # One division per metric: the difference of two per-match rates is
    # folded into a single quotient before rounding.
    ppg_gap = F.when((hm > 0) & (am > 0),
                     ratio(product(home_points, am) - product(away_points, hm), product(hm, am), 2))
    derived = {
        "wins": c("home_wins") + c("away_wins"),
        "draws": c("home_draws") + c("away_draws"),
        "losses": c("home_losses") + c("away_losses"),
        "total_points": home_points + away_points,
        "home_points": home_points,
        "away_points": away_points,
        "goal_difference": c("goals_for") - c("goals_against"),
        "goals_for_per_match": ratio("goals_for", mp, 2),
        "goals_against_per_match": ratio("goals_against", mp, 2),
        "points_per_match": ratio(home_points + away_points, mp, 2),
        "xg_difference": round_half_away(c("xg_for") - c("xg_against"), 2),
        "xg_for_per_match": F.round(F.try_divide(c("xg_for"), mp.cast("double")), 2),
        "xg_against_per_match": F.round(F.try_divide(c("xg_against"), mp.cast("double")), 2),
        "xg_overperformance": round_half_away(c("goals_for") - c("xg_for"), 2),
        "xg_overperformance_per_match": F.round(
            F.try_divide(c("goals_for") - c("xg_for"), mp.cast("double")), 2),
        "shot_accuracy_pct": ratio("shots_on_target_for", "shots_for", 1, 100),
        "conversion_rate_pct": ratio("goals_for", "shots_on_target_for", 1, 100),
        "home_advantage_ppg": ppg_gap,
        "_created_at": built_at_literal(built_at),
    }
    out = agg.select(*[derived.get(name, c(name)).alias(name) for name in STATS_COLUMNS])
    bigints = [f for f in STATS_COLUMNS if f in (
        "matches_played", "home_matches", "away_matches", "wins", "draws", "losses",
        "total_points", "home_wins", "home_draws", "home_losses", "home_points", "away_wins",
        "away_draws", "away_losses", "away_points", "goal_difference")]
    return out.withColumns({b: F.col(b).cast("bigint") for b in bigints})
