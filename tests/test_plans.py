"""Plan properties: no Python in the plans, pruned scans, partition-count
independence and repeatable builds."""

import os

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.functions.metrics import product
from touchline.pipeline import Pipeline
from touchline.plans import analytics

LAZY_JOBS = ["league_table", "xg_overperformers", "home_advantage", "team_form", "top_home_scorers",
             "average_shots", "xg_coverage", "all_standings", "rolling_form", "head_to_head",
             "points_progression", "merge_stats", "goal_mismatches", "clean_xg_feed",
             "provider_score_revisions", "run_checks"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation_in_plan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.top_home_scorers(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "match_rows.parquet" in line]
    assert scans and all("odds_home" not in s and "home_shots" not in s for s in scans)


@pytest.mark.parametrize("name", ["league_table", "season_stats", "home_advantage"])
def test_season_filter_reaches_the_landed_rows(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"), season="2023/24")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("match_rows.parquet" in s and "EqualTo(season,2023/24)" in s for s in scans)
    assert all("/touchline/" not in s for s in scans)      # nothing was stored on the way


def test_products_of_large_sums_do_not_overflow(spark):
    big = 2 ** 62
    df = spark.range(1).select(product(F.lit(big), F.lit(4)).alias("p"))
    assert int(df.first().p) == 4 * big


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        p3 = Pipeline(spark, root)
        a = rows_of(p3.stats), rows_of(p3.stg), rows_of(analytics.rolling_form(p3.team_log))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        p11 = Pipeline(spark, root)
        b = rows_of(p11.stats), rows_of(p11.stg), rows_of(analytics.rolling_form(p11.team_log))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_second_build_gives_the_same_tables(spark, data_dir, scratch):
    from touchline.sources.storage import TableStore
    root = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    first = rows_of(jobs.build_warehouse(spark, root, store=store))
    tables = {n: rows_of(store.read(n)) for n in ("dim_teams", "fct_matches", "fct_team_season_stats")}
    second = rows_of(jobs.build_warehouse(spark, root, store=store))
    assert first == second
    assert all(r[4] == "pass" or r[2] != "relationships" for r in first)
    for name, rows in tables.items():
        assert rows_of(store.read(name)) == rows
    assert len(store.versions("fct_matches")) == 2


def test_only_matches_of_covered_teams_are_shuffled_for_their_xg(spark):
    from touchline.plans.xg import join_xg
    covered = [("Alpha", 1), ("Beta", 2)]
    matches = spark.range(1000).selectExpr("id as load_seq", "date'2024-01-01' as date", "concat('Team ', id) as home_team", "'Gamma' as away_team")
    known = spark.createDataFrame(covered, "home_team string, load_seq bigint").selectExpr(
        "load_seq", "date'2024-01-01' as date", "home_team", "'Gamma' as away_team")
    feed = known.selectExpr("date", "home_team", "away_team", "1 as home_goals", "0 as away_goals", "1.5D as home_xg", "0.5D as away_xg")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_xg(matches.union(known), feed)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 1002
    assert {r.home_team for r in rows if r.xg_matched} == {"Alpha", "Beta"}
    assert "Join LeftSemi" in plan and "Join LeftAnti" in plan


@pytest.mark.parametrize("name", ["team_match_log", "check_not_null", "last_matches_per_team", "rolling_form", "points_progression", "xg_form"])
def test_reports_that_read_staging_rows_once_store_nothing(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "match_rows.parquet" in plan
    assert "ExistingRDD" not in plan and "/touchline/" not in plan
