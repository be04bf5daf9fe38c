"""The expected-goals feed: flattening its printed-dict cells, de-duplicating
fetches, and attaching xG to the results feed.

The xG provider writes each team, score and xG pair as a printed Python dict.
Values are pulled out with regular expressions on the JVM side, so the feed
never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.metrics import ratio, round_half_away
from touchline.functions.parsing import (dict_cell, dict_is_none, int_text, kickoff_date,
                                         kickoff_is_readable, number_text)
from touchline.operators.lookups import standardize_team_names
from touchline.plans.ingest import RAW_MATCH_COLUMNS

XG_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals",
              "home_xg", "away_xg", "league", "season")
ENRICHED_COLUMNS = (*RAW_MATCH_COLUMNS, "home_xg", "away_xg")
JOIN_KEY = ["date", "home_team", "away_team"]
NULL_KEY_SALTS = 4096


def _flat_columns() -> dict:
    goals = dict_cell("goals", ("h", "a"))
    xg_pair = dict_cell("xg", ("h", "a"))
    return {
        "date": kickoff_date("datetime"),
        "home_team": dict_cell("h", ("title",)).getField("title"),
        "away_team": dict_cell("a", ("title",)).getField("title"),
        "home_goals": int_text(goals.getField("h")),
        "away_goals": int_text(goals.getField("a")),
        "home_xg": number_text(xg_pair.getField("h")),
        "away_xg": number_text(xg_pair.getField("a")),
        "league": F.col("league"),
        "season": F.col("season"),
    }


def clean_xg_feed(xg_rows: DataFrame) -> DataFrame:
    """One flat row per xG record (repeats kept): date, teams, goals, xG."""
    flat = _flat_columns()
    return xg_rows.select(*[flat[c].alias(c) for c in XG_COLUMNS])


def latest_records(xg_rows: DataFrame) -> DataFrame:
    """The latest fetch of each provider match id, as landed.

    ``max_by`` keeps one record per id with partial aggregation, so ids
    fetched many times are reduced before the shuffle.
    """
    return (xg_rows.groupBy("xg_id")
            .agg(F.max_by(F.struct(*xg_rows.columns), F.col("fetched_at")).alias("r"))
            .select("r.*"))


def dedupe_xg_feed(xg_rows: DataFrame) -> DataFrame:
    """The latest fetch of each provider match id, flattened."""
    flat = _flat_columns()
    return latest_records(xg_rows).select(F.col("xg_id").cast("bigint").alias("xg_id"), "fetched_at",
                                          *[flat[c].alias(c) for c in XG_COLUMNS])


def expected_points_table(xg_rows: DataFrame) -> DataFrame:
    """Points won against points deserved by the feed's forecasts, per league,
    season and team.

    Played records with readable goals and all three probabilities count, each
    once however often it was fetched. Expected points are added as decimals,
    so they don't depend on the order of the rows.
    """
    flat = _flat_columns()
    forecast = dict_cell("forecast", ("w", "d", "l"))
    chance = {k: number_text(forecast.getField(k)) for k in ("w", "d", "l")}
    played = (latest_records(xg_rows).where(F.col("is_result") == "True")
              .select("league", "season", *[flat[c].alias(c) for c in
                                            ("home_team", "away_team", "home_goals", "away_goals")],
                      *[chance[k].try_cast("decimal(28,18)").alias(k) for k in chance])
              .dropna(subset=["home_goals", "away_goals", "w", "d", "l"]))

    def seen_from(team, own, other, win):
        points = F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
        return F.struct(F.col(team).alias("team"), points.alias("points"),
                        (F.col(win) + F.col(win) + F.col(win) + F.col("d")).alias("deserved"))

    sides = played.select("league", "season", F.inline(F.array(
        seen_from("home_team", "home_goals", "away_goals", "w"),
        seen_from("away_team", "away_goals", "home_goals", "l"))))
    return (sides.where(F.col("team").isNotNull()).groupBy("league", "season", "team")
            .agg(F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"),
                 F.sum("deserved").cast("double").alias("expected_points")))


def xg_parse_report(xg_rows: DataFrame) -> DataFrame:
    """Per dict column: rows, unplayed ``None`` placeholders, unreadable cells."""
    def none_in(c):
        return (F.col(c) == "None") | dict_is_none(c, "h") | dict_is_none(c, "a")

    flat = _flat_columns()

    def unreadable_pair(c, h, a):
        return F.col(c).isNull() | (~F.coalesce(none_in(c), F.lit(False)) & (h.isNull() | a.isNull()))

    counts = xg_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flat["home_team"].isNull()).alias("h_bad"),
        F.count_if(flat["away_team"].isNull()).alias("a_bad"),
        F.count_if(F.coalesce(none_in("goals"), F.lit(False))).alias("goals_none"),
        F.count_if(unreadable_pair("goals", flat["home_goals"], flat["away_goals"])).alias("goals_bad"),
        F.count_if(F.coalesce(none_in("xg"), F.lit(False))).alias("xg_none"),
        F.count_if(unreadable_pair("xg", flat["home_xg"], flat["away_xg"])).alias("xg_bad"),
        F.count_if(~F.coalesce(kickoff_is_readable("datetime"), F.lit(False))).alias("dt_bad"),
    )

    def row(name, n_none, n_bad):
        return F.struct(F.lit(name).alias("column"), F.col(n_none).cast("bigint").alias("n_none"),
                        F.col(n_bad).cast("bigint").alias("n_unreadable"))

    counts = counts.withColumn("_zero", F.lit(0))
    rows = F.array(row("h", "_zero", "h_bad"), row("a", "_zero", "a_bad"),
                   row("goals", "goals_none", "goals_bad"), row("xg", "xg_none", "xg_bad"),
                   row("datetime", "_zero", "dt_bad"))
    return (counts.select("n", F.inline(rows))
            .select("column", F.col("n").alias("n_rows"), "n_none", "n_unreadable"))


def _has_key() -> Column:
    return F.col("date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()


def _salted(matches: DataFrame) -> DataFrame:
    """Result rows with a join salt: those with a NULL key part never match,
    and their salt spreads them over many shuffle partitions."""
    salt = F.when(_has_key(), F.lit(0)).otherwise(F.pmod(F.xxhash64("load_seq"), F.lit(NULL_KEY_SALTS)))
    return matches.withColumn("_salt", salt)


def join_xg(matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """Left join of result rows to xG rows on (date, home_team, away_team).

    Adds home_xg, away_xg, the xG feed's goals (home_goals_us,
    away_goals_us) and ``xg_matched`` (true for a paired row, even when its
    xG is NULL). Repeated right keys multiply the left row. Old xG columns
    are dropped first, so a second run gives the same rows.

    The feed covers a few leagues. Its home teams, some hundred names, are sent
    to the result rows, and only matches of these teams are shuffled for the
    join; all others stay where they are.
    """
    right = (xg_clean.where(_has_key())
             .select(*JOIN_KEY, "home_xg", "away_xg",
                     F.col("home_goals").alias("home_goals_us"),
                     F.col("away_goals").alias("away_goals_us"),
                     F.lit(True).alias("xg_matched")))
    return _attach(matches, xg_clean, right).withColumn("xg_matched", F.coalesce(F.col("xg_matched"), F.lit(False)))


def _attach(matches: DataFrame, xg_clean: DataFrame, right: DataFrame) -> DataFrame:
    """Left join of result rows to ``right``, which is made from the feed's
    rows and holds the join key."""
    left = matches.drop("home_xg", "away_xg")
    covered = F.broadcast(xg_clean.where(_has_key()).select("home_team").distinct())
    return (_salted(left.join(covered, "home_team", "left_semi"))
            .join(right.withColumn("_salt", F.lit(0)), [*JOIN_KEY, "_salt"], "left").drop("_salt")
            .unionByName(left.join(covered, "home_team", "left_anti"), allowMissingColumns=True))


def with_xg_lists(matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """Result rows, each once, with all xG of their key in ``xg_list``: structs
    of home_xg and away_xg in ascending order, NULLs last; NULL without a match.

    One element stands for one row of ``join_xg``, so a step that moves rows
    can come before they are multiplied.
    """
    pair = F.struct(F.col("home_xg").isNull().alias("no_home"), "home_xg", F.col("away_xg").isNull().alias("no_away"), "away_xg")
    lists = (xg_clean.where(_has_key()).groupBy(*JOIN_KEY)
             .agg(F.sort_array(F.collect_list(pair)).alias("_pairs"))
             .select(*JOIN_KEY, F.transform("_pairs", lambda p: F.struct(
                 p["home_xg"].alias("home_xg"), p["away_xg"].alias("away_xg"))).alias("xg_list")))
    return _attach(matches, xg_clean, lists)


def enrich(matches: DataFrame, xg_clean: DataFrame, aliases: DataFrame) -> DataFrame:
    """Standardized names + xG pairing, with the join's helper columns."""
    return join_xg(standardize_team_names(matches, aliases), xg_clean)


def enriched_rows(joined: DataFrame) -> DataFrame:
    """The enriched matches table: raw columns plus home_xg, away_xg."""
    return joined.select(*ENRICHED_COLUMNS)


def enrich_matches_xg(matches: DataFrame, xg_clean: DataFrame, aliases: DataFrame) -> DataFrame:
    return enriched_rows(enrich(matches, xg_clean, aliases))


def join_totals(matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """What ``join_xg`` would hold, per league, without building its pairs:
    rows in all and matched ones, rows with home and away xG, and sums of both.

    The xG side is reduced to one row per key that carries how often the key
    repeats, so a result row weighs as much as the pairs it would make. Sums
    are decimals and don't depend on the order of the rows.
    """
    sides = ("home_xg", "away_xg")
    repeats = xg_clean.where(_has_key()).groupBy(*JOIN_KEY).agg(
        F.count(F.lit(1)).alias("pairs"), *[F.count(c).alias(f"n_{c}") for c in sides],
        *[F.sum(F.col(c).try_cast("decimal(28,18)")).alias(f"sum_{c}") for c in sides]).withColumn("_salt", F.lit(0))
    weighed = _salted(matches).join(repeats, [*JOIN_KEY, "_salt"], "left")

    def total(c, unmatched=0):
        return F.sum(F.coalesce(F.col(c), F.lit(unmatched)))

    return weighed.groupBy("league").agg(
        total("pairs", 1).alias("total"), total("pairs").alias("matched"),
        *[total(f"n_{c}").alias(f"n_{c}") for c in sides], *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in sides])


def pair_totals(joined: DataFrame) -> DataFrame:
    """The same from pairs that are stored anyway."""
    sides = ("home_xg", "away_xg")
    return joined.groupBy("league").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("xg_matched").alias("matched"), *[F.count(c).alias(f"n_{c}") for c in sides],
        *[F.sum(F.col(c).try_cast("decimal(28,18)")).alias(f"sum_{c}") for c in sides])


def merge_stats(totals: DataFrame) -> DataFrame:
    """Join hit rate, counted after any multiplication by repeated keys.
    ``totals`` come from ``join_totals``, here and below."""
    counts = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "matched")])
    unmatched = F.col("total") - F.col("matched")
    return counts.select("total", "matched", unmatched.alias("unmatched"),
                         ratio("matched", "total", 1, 100).alias("matched_pct"),
                         ratio(unmatched, "total", 1, 100).alias("unmatched_pct"))


def goal_mismatches(joined: DataFrame) -> DataFrame:
    """Paired rows whose two feeds disagree on a score (NULL disagrees)."""
    differs = (F.coalesce(F.col("home_goals") != F.col("home_goals_us"), F.lit(True))
               | F.coalesce(F.col("away_goals") != F.col("away_goals_us"), F.lit(True)))
    return (joined.where(F.col("xg_matched") & differs)
            .select("load_seq", "league", "season", "date", "home_team", "away_team",
                    "home_goals", "away_goals", "home_goals_us", "away_goals_us"))


def matches_without_xg(matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """Result rows (with standardized names) that no xG record belongs to,
    NULL dates included. An anti-join: no pairs are built."""
    keys = xg_clean.where(_has_key()).select(*JOIN_KEY, F.lit(0).alias("_salt"))
    return (_salted(matches).join(keys, [*JOIN_KEY, "_salt"], "left_anti")
            .select("load_seq", "league", "season", "date", "home_team", "away_team"))


def xg_coverage(totals: DataFrame) -> DataFrame:
    """Per league: rows, rows with xG, their share and mean xG."""
    def mean(c):
        return round_half_away(F.try_divide(F.col(f"sum_{c}").cast("double"), F.col(f"n_{c}").cast("double")), 2)

    return totals.select("league", F.col("total").alias("total_matches"), F.col("n_home_xg").alias("with_xg"),
                         ratio("n_home_xg", "total", 1, 100).alias("percentage"),
                         mean("home_xg").alias("avg_home_xg"), mean("away_xg").alias("avg_away_xg"))


def missing_xg(totals: DataFrame) -> DataFrame:
    """Per league: rows, and rows without home or away xG."""
    return totals.select("league", F.col("total").alias("total_rows"),
                         (F.col("total") - F.col("n_home_xg")).alias("missing_home_xg"),
                         (F.col("total") - F.col("n_away_xg")).alias("missing_away_xg"))


def xg_rows_without_match(xg_rows: DataFrame, standardized_matches: DataFrame) -> DataFrame:
    """Played xG records whose (date, home, away) matches no result row.

    The result side is reduced to its distinct keys before the anti-join.
    """
    flat = _flat_columns()
    played = xg_rows.where(F.col("is_result") == "True").select(
        F.col("xg_id").cast("bigint").alias("xg_id"), "fetched_at",
        flat["date"].alias("date"), flat["home_team"].alias("home_team"),
        flat["away_team"].alias("away_team"), "league", "season")
    keys = standardized_matches.select(*JOIN_KEY).where(_has_key()).distinct()
    return played.join(keys, JOIN_KEY, "left_anti").select(
        "xg_id", "fetched_at", "date", "home_team", "away_team", "league", "season")


def alias_usage(aliases: DataFrame, matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """Per alias: result rows using it, and whether its target is an xG title.

    Both sides are reduced to per-name counts or distinct names before they
    meet the (small) alias table.
    """
    names = (matches.select(F.array_distinct(F.array("home_team", "away_team")).alias("n"))
             .select(F.explode("n").alias("name"))
             .where(F.col("name").isNotNull())
             .groupBy("name").agg(F.count(F.lit(1)).alias("used_rows")))
    titles = (xg_clean.select(F.explode(F.array("home_team", "away_team")).alias("title"))
              .where(F.col("title").isNotNull()).distinct()
              .withColumn("target_in_xg", F.lit(True)))
    return (aliases
            .join(names, aliases["alias"] == names["name"], "left")
            .join(titles, aliases["team_name"] == titles["title"], "left")
            .select("alias", "team_name",
                    F.coalesce(F.col("used_rows"), F.lit(0)).cast("bigint").alias("used_rows"),
                    F.coalesce(F.col("target_in_xg"), F.lit(False)).alias("target_in_xg")))


def _meetings(matches: DataFrame) -> DataFrame:
    """Distinct (name, date, side, opponent) of both teams of each match."""
    def seen_from(side, name, opponent):
        return F.struct(F.col(name).alias("name"), F.lit(side).alias("side"), F.col(opponent).alias("opponent"))

    return (matches.where(_has_key())
            .select("date", F.inline(F.array(seen_from("home", "home_team", "away_team"),
                                             seen_from("away", "away_team", "home_team"))))
            .distinct())


def suggest_team_aliases(matches: DataFrame, xg_clean: DataFrame) -> DataFrame:
    """For each results-side name that the xG feed doesn't know, the feed's
    names that met the same opponents on the same days most often (ties kept).

    ``matches`` holds standardized names. Only unknown names reach the join
    with the feed, and each side is reduced to distinct meetings before it.
    """
    known = (xg_clean.select(F.explode(F.array("home_team", "away_team")).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    unknown = _meetings(matches).join(known, "name", "left_anti").withColumnRenamed("name", "team_name")
    totals = unknown.groupBy("team_name").agg(F.count(F.lit(1)).alias("meetings"))
    shared = (unknown.join(_meetings(xg_clean), ["date", "side", "opponent"])
              .groupBy("team_name", F.col("name").alias("suggested_name"))
              .agg(F.count(F.lit(1)).alias("shared_meetings")))
    best = F.rank().over(Window.partitionBy("team_name").orderBy(F.desc("shared_meetings")))
    return (shared.withColumn("_rank", best).where(F.col("_rank") == 1).join(totals, "team_name")
            .select("team_name", "suggested_name", "shared_meetings", "meetings"))
