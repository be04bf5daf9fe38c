"""A three-match league worked out by hand, through every model."""

import datetime as dt

import pytest

from touchline.plans import analytics, warehouse, xg
from touchline.plans.ingest import ingest_matches

from helpers import match_rows, xg_row, xg_rows

FETCHED = dt.datetime(2023, 9, 1)
BUILT = dt.datetime(2024, 6, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def golden(spark):
    f = "Test_League/Test_League_2324.csv"
    lines = [
        dict(load_seq=1, src_file=f, src_line=2, date="12/08/2023", home_team="Alpha FC",
             away_team="Beta Town", home_goals="2", away_goals="0", result="H", home_shots="10",
             away_shots="5", home_shots_on_target="4", away_shots_on_target="0", season="2023/24"),
        dict(load_seq=2, src_file=f, src_line=3, date="19/08/2023", home_team="Beta Town",
             away_team="Alpha FC", home_goals="1", away_goals="1", result="D", home_shots="8",
             away_shots="12", home_shots_on_target="3", away_shots_on_target="4", season="2023/24"),
        dict(load_seq=3, src_file=f, src_line=4, date=None, home_team="Alpha FC",
             away_team="Gamma", home_goals="1", away_goals="0", result="H", home_shots="8.0",
             away_shots="2", home_shots_on_target="2", away_shots_on_target="0", season="2023/24"),
    ]
    feed = xg_rows(spark, [
        xg_row(10, "Alpha FC", "Beta Town", 2, 0, 1.5, 0.25, "2023-08-12 15:00:00", FETCHED),
        xg_row(11, "Beta Town", "Alpha FC", 1, 1, 0.75, 1.25, "2023-08-19 15:00:00", FETCHED),
    ])
    aliases = spark.createDataFrame([("Alpha", "Alpha FC")], "alias string, team_name string")
    matches = ingest_matches(match_rows(spark, lines))
    enriched = xg.enrich_matches_xg(matches, xg.clean_xg_feed(feed), aliases)
    stg = warehouse.stg_matches(enriched, BUILT)
    fct = warehouse.fct_matches(stg)
    stats = warehouse.fct_team_season_stats(fct, BUILT)
    return {"stg": stg, "fct": fct, "stats": stats,
            "dim_teams": warehouse.dim_teams(stg, BUILT),
            "dim_competitions": warehouse.dim_competitions(stg, BUILT)}


def test_staging_ids_and_matchdays(golden):
    rows = golden["stg"].orderBy("match_id").collect()
    assert [r.matchday for r in rows] == [1, 1, 1]
    ids = sorted(r.match_id for r in rows)
    assert "202324_testleague_1_alphafc_betatown_1" in ids
    assert "202324_testleague_1_betatown_alphafc_2" in ids
    assert "202324_testleague_1_alphafc_gamma_3" in ids
    assert all(r._created_at == BUILT for r in rows)


def test_team_season_stats_by_hand(golden):
    got = {r.team_id: r for r in golden["stats"].collect()}
    a, b, g = got["alpha_fc"], got["beta_town"], got["gamma"]
    assert (a.matches_played, a.wins, a.draws, a.losses, a.total_points) == (3, 2, 1, 0, 7)
    assert (a.goal_difference, a.xg_for, a.xg_overperformance) == (3, 2.75, 1.25)
    assert (a.shot_accuracy_pct, a.conversion_rate_pct, a.home_advantage_ppg) == (33.3, 40.0, 2.0)
    assert (b.matches_played, b.wins, b.draws, b.losses, b.total_points) == (2, 0, 1, 1, 1)
    assert (b.goal_difference, b.xg_for, b.xg_overperformance) == (-2, 1.0, 0.0)
    assert (b.shot_accuracy_pct, b.conversion_rate_pct, b.home_advantage_ppg) == (23.1, 33.3, 1.0)
    assert (g.matches_played, g.wins, g.draws, g.losses, g.total_points) == (1, 0, 0, 1, 0)
    assert (g.goal_difference, g.xg_for, g.xg_overperformance) == (-1, 0.0, 0.0)
    assert g.shot_accuracy_pct == 0.0 and g.conversion_rate_pct is None
    assert g.home_advantage_ppg is None


def test_dimensions(golden):
    comps = golden["dim_competitions"].collect()
    assert [(c.competition_id, c.competition_name, c.country) for c in comps] == [
        ("test_league", "Test League", None)]
    teams = {t.team_name: t for t in golden["dim_teams"].collect()}
    assert set(teams) == {"Alpha FC", "Beta Town", "Gamma"}
    assert teams["Alpha FC"].team_id == "alpha_fc"
    assert teams["Alpha FC"].seasons_played == 1


def test_stats_schema_is_declared(golden):
    assert tuple(golden["stats"].columns) == warehouse.STATS_COLUMNS
    types = dict(golden["stats"].dtypes)
    assert types["matches_played"] == "bigint" and types["xg_for"] == "double"
    assert types["_created_at"] == "timestamp"


def test_no_join_in_team_season_stats(spark, golden):
    fct = spark.createDataFrame(golden["fct"].collect(), golden["fct"].schema)
    stats = warehouse.fct_team_season_stats(fct, BUILT)
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_standings_by_hand(golden):
    rows = analytics.league_table(golden["stats"], golden["dim_teams"], golden["dim_competitions"],
                                  "2023/24", "Test League").collect()
    assert [tuple(r) for r in rows] == [("Alpha FC", 3, 2, 1, 0, 7, 3), ("Beta Town", 2, 0, 1, 1, 1, -2),
                                        ("Gamma", 1, 0, 0, 1, 0, -1)]


def test_overperformers_by_hand(golden):
    rows = analytics.xg_overperformers(golden["stats"], golden["dim_teams"], golden["dim_competitions"],
                                       "2023/24", 1).collect()
    assert [(r.team_name, r.goals_for, r.expected_goals, r.xg_overperformance) for r in rows] == [
        ("Alpha FC", 4, 2.75, 1.25)]
