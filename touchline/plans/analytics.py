"""Questions asked of the warehouse: standings, form, home advantage,
finishing against xG, head-to-head records and league profiles.

Seasons, leagues and limits are parameters. Every limit sits behind a total
order (the output key columns break ties), so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.metrics import finishing_quality, product, ratio, round_half_away
from touchline.operators.sequence import (previous_rows_aggregate, rank_within_groups,
                                         running_totals_within_groups)
from touchline.operators.team_log import expand_sides

# Days of a season that are ranked together: few enough to split a team-season
# with very many matches, and enough to need far fewer totals than matches.
DAYS_PER_BLOCK = 32


def _with_names(stats: DataFrame, dim_teams: DataFrame, dim_competitions: DataFrame) -> DataFrame:
    """Stats rows with team_name and competition_name (inner joins; a team_id
    held by several names gives one row per name). Both dimensions are
    aggregates of the facts, far smaller than them; adaptive execution
    broadcasts them from their measured size."""
    teams = dim_teams.select("team_id", "team_name")
    comps = dim_competitions.select("competition_id", "competition_name")
    return stats.join(teams, "team_id").join(comps, "competition_id")


def league_table(stats: DataFrame, dim_teams: DataFrame, dim_competitions: DataFrame,
                 season: str = "2023/24", competition: str = "Premier League") -> DataFrame:
    """Standings of one competition in one season, best first."""
    rows = _with_names(stats.where(F.col("season") == season), dim_teams,
                       dim_competitions.where(F.col("competition_name") == competition))
    return (rows.select("team_name", "matches_played", "wins", "draws", "losses",
                        "total_points", "goal_difference")
            .orderBy(F.desc("total_points"), F.desc("goal_difference"), F.asc("team_name")))


def xg_overperformers(stats: DataFrame, dim_teams: DataFrame, dim_competitions: DataFrame,
                      season: str = "2023/24", k: int = 10) -> DataFrame:
    """The k team-seasons furthest above their xG, with a finishing label.

    Teams without xG count it as 0, so they "overperform" by all their goals.
    """
    rows = _with_names(stats.where(F.col("season") == season), dim_teams, dim_competitions)
    return (rows.select("team_name", "competition_name", "season", "goals_for",
                        round_half_away("xg_for", 2).alias("expected_goals"),
                        "xg_overperformance",
                        finishing_quality("xg_overperformance").alias("finishing_quality"))
            .orderBy(F.desc("xg_overperformance"), F.asc("team_name"), F.asc("competition_name"))
            .limit(k))


def home_advantage(fct: DataFrame, dim_competitions: DataFrame, season: str = "2023/24") -> DataFrame:
    """Per competition: mean home and away goals, their gap, home-win share.

    Means are kept as exact sums and counts until the end; the gap of the two
    means is folded into one quotient before rounding.
    """
    named = (fct.where(F.col("season") == season)
             .join(dim_competitions.select("competition_id", "competition_name"), "competition_id"))
    sums = named.groupBy("competition_name").agg(
        F.sum("home_goals").alias("_hs"), F.count("home_goals").alias("_hn"),
        F.sum("away_goals").alias("_as"), F.count("away_goals").alias("_an"),
        F.count_if(F.col("result") == "H").alias("_hw"), F.count(F.lit(1)).alias("_n"))
    c = F.col
    return (sums.select(
                "competition_name",
                ratio("_hs", "_hn", 2).alias("avg_home_goals"),
                ratio("_as", "_an", 2).alias("avg_away_goals"),
                ratio(product("_hs", "_an") - product("_as", "_hn"), product("_hn", "_an"), 2)
                .alias("home_advantage"),
                ratio("_hw", "_n", 1, 100).alias("home_win_pct"))
            .orderBy(F.desc_nulls_last("home_advantage"), F.asc("competition_name")))


def recency_window(partition: list[str], with_side: bool = False) -> Window:
    order = [F.desc_nulls_last("match_date"), F.desc_nulls_last("matchday"),
             F.desc_nulls_last("match_id")]
    if with_side:
        order.append(F.asc("side"))
    return Window.partitionBy(*partition).orderBy(*order)


def last_matches_per_team(log: DataFrame, n: int = 5) -> DataFrame:
    """Each team's n most recent matches, newest first.

    ``row_number() <= n`` is planned as a group limit applied before and
    after the shuffle, so a team with very many matches is cut to n rows
    per map task before it is moved.
    """
    ranked = (log.where(F.col("team_id").isNotNull())
              .withColumn("recency_rank", F.row_number().over(recency_window(["team_id"], True)))
              .where(F.col("recency_rank") <= n))
    return ranked.select("team_id", F.col("recency_rank").cast("int").alias("recency_rank"),
                         "match_id", "match_date", "season", "competition_id", "side", "points")


def team_form(log: DataFrame, dim_teams: DataFrame, season: str = "2023/24", n: int = 5,
              k: int = 10) -> DataFrame:
    """Best recent form: points over each team's latest n matches, top k."""
    latest = (log.where(F.col("season") == season)
              .withColumn("_r", F.row_number().over(recency_window(["team_id"])))
              .where(F.col("_r") <= n))
    return (latest.join(dim_teams.select("team_id", "team_name"), "team_id")
            .groupBy("team_name")
            .agg(F.sum("points").cast("bigint").alias("last_5_points"),
                 round_half_away(F.avg("points"), 2).alias("avg_points_per_match"))
            .orderBy(F.desc("last_5_points"), F.asc("team_name"))
            .limit(k))


def top_home_scorers(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k team-seasons with the most home goals in the matches table."""
    return (enriched.groupBy("league", "season", F.col("home_team").alias("team"))
            .agg(F.sum("home_goals").cast("bigint").alias("goals_scored"))
            .orderBy(F.desc_nulls_last("goals_scored"), "league", "season", "team")
            .limit(k))


def average_shots(enriched: DataFrame) -> DataFrame:
    """Mean total shots per match for each league (both sides known)."""
    total = F.when(F.col("home_shots").isNotNull() & F.col("away_shots").isNotNull(),
                   F.col("home_shots") + F.col("away_shots"))
    return (enriched.groupBy("league")
            .agg(round_half_away(F.avg(total), 1).alias("avg_total_shots"))
            .orderBy(F.desc_nulls_last("avg_total_shots"), "league"))


def xg_samples(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per league the first row in load order that carries xG; first k leagues."""
    cols = ["date", "home_team", "away_team", "home_goals", "away_goals", "home_xg", "away_xg"]
    first = F.min_by(F.struct(*cols), F.struct("load_seq", "home_xg", "away_xg"))
    return (enriched.where(F.col("home_xg").isNotNull())
            .groupBy("league").agg(first.alias("m"))
            .select("league", *[F.col(f"m.{c}").alias(c) for c in cols])
            .orderBy("league").limit(k))


def season_stats(stats: DataFrame, season: str = "2023/24", team_id: str | None = None) -> DataFrame:
    rows = stats.where(F.col("season") == season)
    if team_id is not None:
        rows = rows.where(F.col("team_id") == team_id)
    return rows


def all_standings(stats: DataFrame) -> DataFrame:
    """Final positions of every team in every competition and season.

    Partitioned by (competition_id, season): a league-season has one row per
    team, so the window's groups are bounded by league sizes.
    """
    w = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("total_points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_id"))
    keyed = stats.where(F.col("team_id").isNotNull() & F.col("season").isNotNull()
                        & F.col("competition_id").isNotNull())
    return keyed.select("competition_id", "season", "team_id",
                        F.row_number().over(w).cast("int").alias("position"),
                        "matches_played", "total_points", "goal_difference", "goals_for")


def league_season_summary(stg: DataFrame) -> DataFrame:
    """Profile of each league-season: size, teams, scoring, outcomes, dates.

    Distinct teams are counted from (league, season, team) pairs that are
    de-duplicated map-side, not by gathering names per group.
    """
    r = F.col("result")
    base = stg.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        (F.sum(F.coalesce(F.col("home_goals"), F.lit(0)))
         + F.sum(F.coalesce(F.col("away_goals"), F.lit(0)))).alias("_goals"),
        F.count_if(r == "H").alias("_h"), F.count_if(r == "D").alias("_d"),
        F.count_if(r == "A").alias("_a"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    teams = (stg.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("t"))
             .where(F.col("t").isNotNull()).distinct()
             .groupBy("league", "season").agg(F.count(F.lit(1)).alias("teams")))
    cond = (base["league"] == teams["league"]) & base["season"].eqNullSafe(teams["season"])
    joined = base.join(teams, cond, "left").select(base["*"], teams["teams"])
    return joined.select(
        "league", "season", "matches",
        F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"),
        ratio("_goals", "matches", 2).alias("goals_per_match"),
        ratio("_h", "matches", 1, 100).alias("home_win_pct"),
        ratio("_d", "matches", 1, 100).alias("draw_pct"),
        ratio("_a", "matches", 1, 100).alias("away_win_pct"),
        "first_date", "last_date")


def league_balance_check(stats: DataFrame) -> DataFrame:
    """Per competition-season: wins equal losses, goals for equal against."""
    sums = (stats.where(F.col("competition_id").isNotNull() & F.col("season").isNotNull())
            .groupBy("competition_id", "season")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("wins", "losses", "draws", "goals_for", "goals_against", "total_points")]))
    balanced = ((F.col("wins") == F.col("losses")) & (F.col("goals_for") == F.col("goals_against"))
                & (F.col("draws") % 2 == 0))
    return sums.withColumn("balanced", balanced)


def rolling_form(log: DataFrame, n: int = 5, days_per_block: int = DAYS_PER_BLOCK) -> DataFrame:
    """Each team's points and matches from its previous n matches in the
    same competition and season, going into every match.

    A team-season is ranked in date blocks and the frame is evaluated in
    blocks of ranks (``operators.sequence``), so a team with a huge number
    of matches is still spread over many tasks.
    """
    keyed = log.where(F.col("team_id").isNotNull() & F.col("season").isNotNull()
                      & F.col("competition_id").isNotNull() & F.col("match_date").isNotNull())
    group = ["team_id", "competition_id", "season"]
    order = [F.asc_nulls_last(c) for c in ("match_date", "matchday", "match_id", "side")]
    block = F.floor(F.unix_date("match_date") / days_per_block)
    ranked = rank_within_groups(keyed, group, order, block, "_rank")
    framed = previous_rows_aggregate(ranked, group, "_rank", n, "points")
    return framed.select(
        "team_id", "competition_id", "season", "match_id", "match_date", "side",
        F.col("_prev_count").cast("int").alias("form_matches"),
        F.coalesce(F.col("_prev_sum"), F.lit(0)).cast("bigint").alias("form_points"))


def head_to_head(fct: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met in a competition.

    team_a is the smaller id; each match is oriented to (team_a, team_b)
    before one combinable aggregate.
    """
    h, a = F.col("home_team_id"), F.col("away_team_id")
    home_is_a = h < a
    r = F.col("result")
    a_won = F.when(home_is_a, r == "H").otherwise(r == "A")
    b_won = F.when(home_is_a, r == "A").otherwise(r == "H")
    hg = F.coalesce(F.col("home_goals"), F.lit(0))
    ag = F.coalesce(F.col("away_goals"), F.lit(0))
    return (fct.where(F.col("competition_id").isNotNull() & h.isNotNull() & a.isNotNull() & (h != a))
            .groupBy("competition_id",
                     F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(a_won).alias("team_a_wins"),
                 F.count_if(r == "D").alias("draws"),
                 F.count_if(b_won).alias("team_b_wins"),
                 F.sum(F.when(home_is_a, hg).otherwise(ag)).cast("bigint").alias("team_a_goals"),
                 F.sum(F.when(home_is_a, ag).otherwise(hg)).cast("bigint").alias("team_b_goals")))


def points_progression(log: DataFrame, days_per_block: int = DAYS_PER_BLOCK) -> DataFrame:
    """Each team's running record through a competition-season: after every
    match, matches played, points and goal difference so far (the data
    behind a title-race chart).

    Running totals use block offsets (``operators.sequence``), so a team with
    a huge number of matches is still spread over many tasks.
    """
    keyed = (log.where(F.col("team_id").isNotNull() & F.col("season").isNotNull()
                       & F.col("competition_id").isNotNull() & F.col("match_date").isNotNull())
             .withColumn("_gd", F.coalesce(F.col("goals_for"), F.lit(0))
                         - F.coalesce(F.col("goals_against"), F.lit(0))))
    order = [F.asc_nulls_last(c) for c in ("match_date", "matchday", "match_id", "side")]
    block = F.floor(F.unix_date("match_date") / days_per_block)
    totals = running_totals_within_groups(keyed, ["team_id", "competition_id", "season"], order,
                                          block, ["points", "_gd"], "played")
    return totals.select(
        "team_id", "competition_id", "season", "match_id", "match_date", "side",
        F.col("played").cast("int").alias("played"),
        F.col("running_points").cast("bigint").alias("points"),
        F.col("running__gd").cast("bigint").alias("goal_difference"))


def xg_form(fct: DataFrame, n: int = 5, days_per_block: int = DAYS_PER_BLOCK) -> DataFrame:
    """Each team's expected goals for and against over its previous n
    matches in the same competition and season, going into every match,
    beside the goals actually scored and conceded over the same matches.

    Matches without xG count their xG as 0, as in the team-season fact;
    ``form_xg_matches`` says how many of the n carried xG.
    """
    sides = expand_sides(fct, ["match_id", "match_date", "season", "matchday", "competition_id"],
                         {"xg_for": "home_xg", "xg_against": "away_xg"},
                         {"xg_for": "away_xg", "xg_against": "home_xg"})
    keyed = (sides.where(F.col("team_id").isNotNull() & F.col("season").isNotNull()
                         & F.col("competition_id").isNotNull() & F.col("match_date").isNotNull())
             .withColumns({"_xf": F.coalesce(F.col("xg_for"), F.lit(0.0)),
                           "_xa": F.coalesce(F.col("xg_against"), F.lit(0.0)),
                           "_gf": F.coalesce(F.col("goals_for"), F.lit(0)),
                           "_ga": F.coalesce(F.col("goals_against"), F.lit(0)),
                           "_has_xg": F.col("xg_for").isNotNull().cast("int")}))
    group = ["team_id", "competition_id", "season"]
    order = [F.asc_nulls_last(c) for c in ("match_date", "matchday", "match_id", "side")]
    block = F.floor(F.unix_date("match_date") / days_per_block)
    ranked = rank_within_groups(keyed, group, order, block, "_rank")
    framed = previous_rows_aggregate(ranked, group, "_rank", n, ["_xf", "_xa", "_gf", "_ga", "_has_xg"])
    c = F.col
    return framed.select(
        "team_id", "competition_id", "season", "match_id", "match_date", "side",
        c("_prev_count").cast("int").alias("form_matches"),
        F.coalesce(c("_prev_sum__has_xg"), F.lit(0)).cast("int").alias("form_xg_matches"),
        F.coalesce(c("_prev_sum__xf"), F.lit(0.0)).alias("form_xg_for"),
        F.coalesce(c("_prev_sum__xa"), F.lit(0.0)).alias("form_xg_against"),
        F.coalesce(c("_prev_sum__gf"), F.lit(0)).cast("bigint").alias("form_goals_for"),
        F.coalesce(c("_prev_sum__ga"), F.lit(0)).cast("bigint").alias("form_goals_against"))


def league_tables(team_log: DataFrame) -> DataFrame:
    """The full table of every competition and season after each matchday,
    teams that have not played yet included.

    Matches are added up per team and matchday before the running totals, and
    positions are ranked within one table, so no window holds single matches.
    """
    table = ["competition_id", "season"]
    goals_for, against = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("goals_for", "goals_against"))
    played = (team_log.dropna(subset=[*table, "team_id"]).groupBy(*table, "team_id", "matchday")
              .agg(F.count(F.lit(1)).alias("matches_played"), F.sum("points").alias("total_points"),
                   F.sum(goals_for - against).alias("goal_difference"), F.sum(goals_for).alias("goals_for")))
    totals = ["matches_played", "total_points", "goal_difference", "goals_for"]
    last = played.groupBy(*table).agg(F.max("matchday").alias("last"))
    grid = (played.select(*table, "team_id").distinct().join(last, table)
            .select(*table, "team_id", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("matchday")))
    so_far = (Window.partitionBy(*table, "team_id").orderBy("matchday")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (grid.join(played, [*table, "team_id", "matchday"], "left")
               .select(*table, "matchday", "team_id",
                       *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals]))
    order = Window.partitionBy(*table, "matchday").orderBy(
        F.desc("total_points"), F.desc("goal_difference"), F.desc("goals_for"), "team_id")
    return running.select(*table, "matchday", "team_id", F.row_number().over(order).alias("position"), *totals)
