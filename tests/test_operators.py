"""Operators checked against brute-force versions on rows built here."""

import os
import random

import pytest
from pyspark.sql import types as T

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.checks import duplicate_values, orphan_values, unaccepted_values
from touchline.operators.lookups import standardize_team_names
from touchline.operators.sequence import number_within_groups
from touchline.plans.quality import run_checks
from touchline.sources.storage import TableStore


def test_block_numbering_equals_plain_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(2000):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        season = rnd.choice(["2023/24", None])
        copies = rnd.choice([1, 1, 1, 2, 3])
        for c in range(copies):
            rows.append((group, season, seq, rnd.choice([None, float(c), 0.5])))
    df = spark.createDataFrame(rows, "g string, s string, seq long, x double")
    fast = number_within_groups(df, ["g", "s"], "seq", ["x"], "rn", block_size=37)
    w = Window.partitionBy("g", "s").orderBy(F.asc_nulls_last("seq"), F.asc_nulls_last("x"))
    plain = df.withColumn("rn", F.row_number().over(w))
    key = ["g", "s", "seq", "x", "rn"]
    assert sorted(map(tuple, fast.select(*key).collect()), key=repr) == \
        sorted(map(tuple, plain.select(*key).collect()), key=repr)


def test_aliases_are_whole_value_and_single_pass(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [("Ost W", "Sao "), ("OST W", "Sao"), (None, "A"), ("A", "B")], "home_team string, away_team string")
    aliases = spark.createDataFrame(
        [("Ost W", "Ost Wanderers"), ("Sao ", "Sporting Sao"), ("A", "B"), ("B", "C")],
        "alias string, team_name string")
    got = sorted(map(tuple, standardize_team_names(df, aliases).collect()), key=repr)
    assert got == sorted([("Ost Wanderers", "Sporting Sao"), ("OST W", "Sao"), (None, "B"),
                          ("B", "C")], key=repr)


def test_checks_fail_on_broken_tables(spark):
    teams = spark.createDataFrame([("a_b", "A B"), ("a_b", "a_b"), (None, "X")],
                                  "team_id string, team_name string")
    fct = spark.createDataFrame([("m1", "a_b", "H"), ("m1", "zz", "X"), ("m2", None, None)],
                                "match_id string, home_team_id string, result string")
    assert [tuple(r) for r in duplicate_values(teams, "team_id").collect()] == [("a_b", 2)]
    assert [tuple(r) for r in orphan_values(fct, "home_team_id", teams, "team_id").collect()] == [("zz", 1)]
    assert [tuple(r) for r in unaccepted_values(fct, "result", ["H", "D", "A"]).collect()] == [("X", 1)]


def test_run_checks_reports_every_declared_check(spark):
    dim_teams = spark.createDataFrame(
        [("a", "A", "L", "2023/24", 1), ("a", "a", "L", "2023/24", 1)],
        "team_id string, team_name string, league string, last_season string, seasons_played long")
    dim_comps = spark.createDataFrame([("l", "L")], "competition_id string, competition_name string")
    fct = spark.createDataFrame(
        [("m1", "2023/24", 1, "l", "a", "b", "H", 1, 0), ("m1", "2023/24", 1, "x", "a", "a", "X", None, 0)],
        "match_id string, season string, matchday int, competition_id string, home_team_id string, "
        "away_team_id string, result string, home_goals int, away_goals int")
    stats = spark.createDataFrame(
        [("a", "2023/24", "l", 1, 1, 0, 0, 3, 1, 0, 1)],
        "team_id string, season string, competition_id string, matches_played long, wins long, "
        "draws long, losses long, total_points long, goals_for long, goals_against long, "
        "goal_difference long")
    report = run_checks({"dim_teams": dim_teams, "dim_competitions": dim_comps, "fct_matches": fct,
                         "fct_team_season_stats": stats})
    rows = {(r.model, r.column, r.kind): (r.failures, r.status) for r in report.collect()}
    assert len(rows) == 36
    assert rows[("dim_teams", "team_id", "unique")] == (1, "fail")
    assert rows[("fct_matches", "match_id", "unique")] == (1, "fail")
    assert rows[("fct_matches", "home_goals", "not_null")] == (1, "fail")
    assert rows[("fct_matches", "competition_id", "relationships")] == (1, "fail")
    assert rows[("fct_matches", "away_team_id", "relationships")] == (1, "fail")
    assert rows[("fct_matches", "result", "accepted_values")] == (1, "fail")
    assert rows[("fct_team_season_stats", "team_id", "relationships")] == (0, "pass")
    only = run_checks({"dim_teams": dim_teams, "dim_competitions": dim_comps, "fct_matches": fct,
                       "fct_team_season_stats": stats}, model="fct_matches", kind="not_null")
    assert only.count() == 9


def test_blocked_rank_and_previous_rows_equal_plain_windows(spark):
    from touchline.operators.sequence import previous_rows_aggregate, rank_within_groups
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "b", None]), rnd.randrange(0, 400), rnd.randrange(0, 50),
             f"m{i}", rnd.choice([0, 1, 3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, day int, md int, mid string, pts int")
    order = [F.asc("day"), F.asc("md"), F.asc("mid")]
    ranked = rank_within_groups(df, ["g"], order, F.floor(F.col("day") / 13), "rk")
    framed = previous_rows_aggregate(ranked, ["g"], "rk", 5, "pts", block_rows=7)
    w = Window.partitionBy("g").orderBy(*order)
    plain = (df.withColumn("rk", F.row_number().over(w))
               .withColumn("_prev_count", F.count(F.lit(1)).over(w.rowsBetween(-5, -1)))
               .withColumn("_prev_sum", F.sum("pts").over(w.rowsBetween(-5, -1))))
    cols = ["g", "mid", "rk", "_prev_count", "_prev_sum"]
    assert sorted(map(tuple, framed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, plain.select(*cols).collect()), key=repr)


def test_projection_helpers(spark):
    from touchline.operators.projections import (filter_missing, filter_scope, keep_columns,
                                                 preview, tag_source)
    df = spark.createDataFrame([("2023/24", "A", ""), ("2023/24", "B", None), ("2022/23", "C", "x"),
                                ("2023/24", "D", "NaT")], "season string, team string, note string")
    assert keep_columns(df, ["team", "zzz"], strict=False).columns == ["team"]
    with pytest.raises(ValueError):
        keep_columns(df, ["team", "zzz"])
    assert tag_source(df, league="L").select("league").distinct().first()[0] == "L"
    assert filter_scope(df, season="2023/24", team=None).count() == 3
    assert sorted(r.team for r in filter_missing(df, "note").collect()) == ["A", "B", "D"]
    assert [r.team for r in filter_missing(df, "note", missing=False).collect()] == ["C"]
    assert [r.team for r in preview(df, [F.desc("team")], 2).collect()] == ["D", "C"]


def test_append_matches_columns_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("t", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    store.append("t", spark.createDataFrame([("x", 1)], "b string, a long"))
    store.append("t", spark.createDataFrame([(2,)], "a long"))
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == sorted([(1, "x"), (2, None)], key=repr)
    with pytest.raises(ValueError):
        store.append("t", spark.createDataFrame([(3, 1)], "a long, c int"))


def test_create_only_if_absent_and_whole_batches(spark, scratch):
    store = TableStore(spark, scratch)
    schema = T.StructType([T.StructField("a", T.LongType())])
    store.create("t", schema, only_if_absent=True)
    store.append("t", spark.createDataFrame([(1,)], "a long"))
    store.create("t", schema, only_if_absent=True)
    batch = store.append("t", store.read("t"))             # from the table itself
    assert [r.a for r in store.read("t").collect()] == [1, 1]
    os.rename(f"{batch}/_SUCCESS", f"{batch}/_half")       # as if the append had been stopped
    assert [r.a for r in store.read("t").collect()] == [1]
    store.create("t", schema)
    assert store.read("t").count() == 0


def test_matches_are_numbered_before_repeated_xg_multiplies_them(spark):
    from touchline.plans import warehouse, xg
    matches = spark.range(40).selectExpr(
        "id as load_seq", "if(id % 5 = 0, null, date'2024-01-01') as date", "concat('Team ', id % 4) as home_team", "'Away' as away_team",
        "if(id % 3 = 0, null, '2023/24') as season", "'Serie A' as league",
        *[f"1 as {c}" for c in ("home_goals", "away_goals", "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target")],
        "'D' as result", *[f"2.5D as {c}" for c in ("odds_home", "odds_draw", "odds_away")])
    feed = spark.range(30).selectExpr(
        "date'2024-01-01' as date", "concat('Team ', id % 2) as home_team", "'Away' as away_team", "1 as home_goals", "1 as away_goals",
        "if(id % 7 = 0, null, double(id % 5)) as home_xg", "if(id % 4 = 0, null, double(-id)) as away_xg")
    pairs = warehouse.stg_matches(xg.join_xg(matches, feed), block_size=8)
    staged = warehouse.stg_matches_from_lists(xg.with_xg_lists(matches, feed), block_size=8)
    assert staged.count() > 5 * matches.count()
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, pairs.collect()))
    # Only the last step, after the numbering, makes several rows of a match.
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Window") < plan.index("Join LeftOuter")
