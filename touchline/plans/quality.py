"""Data checks and audits over the warehouse tables.

``run_checks`` evaluates the 36 declared checks in one aggregate that reads
each table once; the other functions are the audits data engineers read after a
build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.metrics import matchday
from touchline.operators.checks import not_null_failures, unaccepted_values

ACCEPTED_RESULTS = ["H", "D", "A"]

# The declared checks, model by model: (model, column, kind, detail).
DECLARED_CHECKS = [
    *[("dim_teams", c, "not_null", None)
      for c in ("team_id", "team_name", "league", "last_season", "seasons_played")],
    ("dim_teams", "team_id", "unique", None),
    *[("dim_competitions", c, "not_null", None) for c in ("competition_id", "competition_name")],
    ("dim_competitions", "competition_id", "unique", None),
    *[("fct_matches", c, "not_null", None)
      for c in ("match_id", "season", "matchday", "competition_id", "home_team_id",
                "away_team_id", "result", "home_goals", "away_goals")],
    ("fct_matches", "match_id", "unique", None),
    ("fct_matches", "competition_id", "relationships", ("dim_competitions", "competition_id")),
    ("fct_matches", "home_team_id", "relationships", ("dim_teams", "team_id")),
    ("fct_matches", "away_team_id", "relationships", ("dim_teams", "team_id")),
    ("fct_matches", "result", "accepted_values", ACCEPTED_RESULTS),
    *[("fct_team_season_stats", c, "not_null", None)
      for c in ("team_id", "season", "competition_id", "matches_played", "wins", "draws",
                "losses", "total_points", "goals_for", "goals_against", "goal_difference")],
    ("fct_team_season_stats", "team_id", "relationships", ("dim_teams", "team_id")),
    ("fct_team_season_stats", "competition_id", "relationships",
     ("dim_competitions", "competition_id")),
]

FACT_REQUIRED = ["match_id", "season", "matchday", "competition_id", "home_team_id",
                 "away_team_id", "result", "home_goals", "away_goals"]


def _checked_values(tables: dict[str, DataFrame], checks: list[tuple]) -> DataFrame:
    """For the numbered ``checks``, the values that matter to each of them:
    check, value, n (rows that hold it) and known (whether the table that a
    relationship points to has it).

    Every table is read once, whatever the number of its checks. Rows are
    turned into (check, value) and counted in one aggregate, in which both sides
    of a relationship meet without a join.
    """
    entries: dict[str, list] = {}

    def add(model, number, condition, value, parent=False):
        entry = F.struct(F.lit(number).alias("check"), value.cast("string").alias("value"), F.lit(parent).alias("parent"))
        entries.setdefault(model, []).append(F.when(condition, entry))

    for number, model, column, kind, detail in checks:
        c = F.col(column)
        if kind == "not_null":
            add(model, number, c.isNull(), F.lit(""))
        elif kind == "accepted_values":
            add(model, number, c.isNotNull() & ~c.isin(*detail), c)
        else:
            add(model, number, c.isNotNull(), c)
        if kind == "relationships":
            add(detail[0], number, F.col(detail[1]).isNotNull(), F.col(detail[1]), parent=True)
    rows = [tables[model].select(F.inline(F.filter(F.array(*found), lambda e: e.isNotNull()))) for model, found in entries.items()]
    return reduce(DataFrame.unionAll, rows).groupBy("check", "value").agg(
        F.count_if(~F.col("parent")).alias("n"), F.max("parent").alias("known"))


def run_checks(tables: dict[str, DataFrame], model: str | None = None,
               kind: str | None = None) -> DataFrame:
    """One row per declared check: model, column, kind, failures, status.

    Failures are rows for not_null and relationships, and values for the others.
    """
    checks = [(i, *c) for i, c in enumerate(DECLARED_CHECKS)
              if (model is None or c[0] == model) and (kind is None or c[2] == kind)]
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame([c[:4] for c in checks], "check int, model string, column string, kind string")
    if not checks:
        return declared.select("model", "column", "kind", F.lit(0).cast("bigint").alias("failures"), F.lit("pass").alias("status"))
    by_kind = {"unique": F.count_if(F.col("n") > 1), "accepted_values": F.count(F.lit(1)), "not_null": F.sum("n"),
               "relationships": F.sum(F.when(F.col("known"), 0).otherwise(F.col("n")))}
    counted = _checked_values(tables, checks).groupBy("check").agg(*[f.alias(f"n_{k}") for k, f in by_kind.items()])
    failures = F.lit(0).cast("bigint")
    for k in by_kind:
        failures = F.when(F.col("kind") == k, F.coalesce(F.col(f"n_{k}"), F.lit(0))).otherwise(failures)
    return declared.join(counted, "check", "left").withColumn("failures", failures).select(
        "model", "column", "kind", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def check_not_null(fct: DataFrame) -> DataFrame:
    return not_null_failures(fct, FACT_REQUIRED).select(*FACT_REQUIRED)


def _failing_values(tables: dict[str, DataFrame], kind: str, failing) -> DataFrame:
    """model, column, value and n_records of values that fail a kind of check."""
    checks = [(i, *c) for i, c in enumerate(DECLARED_CHECKS) if c[2] == kind]
    models, columns = (F.create_map(*[F.lit(x) for c in checks for x in (c[0], c[at])]) for at in (1, 2))
    return _checked_values(tables, checks).where(failing).select(
        models[F.col("check")].alias("model"), columns[F.col("check")].alias("column"), "value", F.col("n").alias("n_records"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _failing_values(tables, "unique", F.col("n") > 1).drop("column")


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    return _failing_values(tables, "relationships", ~F.col("known"))


def check_accepted_values(fct: DataFrame) -> DataFrame:
    return unaccepted_values(fct, "result", ACCEPTED_RESULTS)


def missing_dates(enriched: DataFrame, season: str = "2023/24", league: str | None = None,
                  limit: int | None = None) -> DataFrame:
    """Matches of a season (and league) with no date, first ``limit`` by load."""
    rows = enriched.where(F.col("date").isNull() & (F.col("season") == season))
    if league is not None:
        rows = rows.where(F.col("league") == league)
    rows = rows.select("load_seq", "league", "season", "home_team", "away_team",
                       "home_goals", "away_goals", "result")
    if limit is not None:
        rows = rows.orderBy("load_seq").limit(limit)
    return rows


def dated_match_count(enriched: DataFrame, season: str, league: str) -> DataFrame:
    """Rows with a date for one season and league; exactly one row."""
    return (enriched.where((F.col("season") == season) & (F.col("league") == league))
            .agg(F.count("date").cast("bigint").alias("n")))


def matchday_counts(matches: DataFrame) -> DataFrame:
    """Highest estimated matchday per season and league: that of its last
    row, so rows are counted, not numbered."""
    return (matches.groupBy("season", "league").agg(F.count(F.lit(1)).alias("n"))
            .select("season", "league", matchday("n", "league").alias("total_matchdays")))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of each table with its position and type, and the
    table's row count. Column lists come from the schemas (metadata); counts
    are one aggregate per table."""
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, i + 1, f.name, f.dataType.simpleString().lower())
               for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    layout = spark.createDataFrame(columns, "table string, position int, column string, type string")
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name, df in tables.items()])
    return layout.join(counts, "table").select("table", "position", "column", "type", "n_rows")


def team_key_collisions(dim_teams: DataFrame) -> DataFrame:
    """Team ids shared by two or more distinct names."""
    return (dim_teams.where(F.col("team_name").isNotNull())
            .groupBy("team_id")
            .agg(F.count_distinct("team_name").alias("n_names"),
                 F.array_sort(F.collect_set("team_name")).alias("team_names"))
            .where(F.col("n_names") >= 2))


def teams_in_many_leagues(stg: DataFrame) -> DataFrame:
    """Names seen in two or more leagues, with the league of their latest
    season next to the alphabetical maximum the dimension stores.

    Works on distinct (team, league, season) triples, so each team's group
    is bounded by its leagues and seasons, not its matches.
    """
    triples = (stg.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team_name"))
               .where(F.col("team_name").isNotNull() & F.col("season").isNotNull())
               .select("team_name", "league", "season").distinct())
    return (triples.groupBy("team_name")
            .agg(F.array_sort(F.collect_set("league")).alias("leagues"),
                 F.max_by("league", F.struct("season", "league")).alias("latest_league"),
                 F.max("league").alias("max_league"))
            .where(F.size("leagues") >= 2))
