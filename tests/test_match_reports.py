"""Reports on odds, referees, half-time results, forecasts, aliases and
histories, on small made-up tables worked out by hand."""

import datetime as dt

import pytest

from touchline.plans import analytics, provider, xg

from helpers import match_rows, xg_row, xg_rows

PROVIDER_SCHEMA = ("download_id long, downloaded_at timestamp, src_path string, src_line int, Div string, "
                   "HomeTeam string, AwayTeam string, HTR string, FTR string, Referee string, "
                   "HF string, AF string, HY string, AY string, HR string, AR string")


@pytest.fixture(scope="module")
def downloads(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    path = "2324/E0.csv"
    lines = spark.createDataFrame([
        # The first download is replaced by the second.
        (1, old, path, 2, "E0", "Ada", "Bo", "H", "A", "R One", "90", "9", "9", "9", "9", "9"),
        (2, new, path, 2, "E0", "Ada", "Bo", "H", "D", "R One", "10", "8.0", "1", None, "0", "1"),
        (2, new, path, 3, "E0", "Bo", "Ada", "D", "H", "R One", "x", "4", "2", "2", "0", "0"),
        (2, new, path, 4, "E0", "Bo", None, "A", "A", None, "1", "1", "1", "1", "1", "1"),
        (2, new, path, 5, "E0", "Bo", "Ada", "h", "H", "r one", None, None, None, None, None, None),
        (3, new, "2324/ZZ.csv", 2, "ZZ", "Cy", "Di", "A", "H", "R One", "1", "2", "3", "4", "5", "6"),
    ], PROVIDER_SCHEMA)
    return lines, spark.createDataFrame([("E0", "Premier League")], "code string, league string")


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_referee_discipline(downloads):
    assert rows_of(provider.referee_discipline(*downloads)) == {
        ("R One", "Premier League", "2023/24", 2, 22, 5, 1),
        ("r one", "Premier League", "2023/24", 1, 0, 0, 0),
        ("R One", None, "2023/24", 1, 3, 7, 11)}


def test_half_time_turnarounds(downloads):
    assert rows_of(provider.half_time_turnarounds(*downloads)) == {
        ("Ada", "Premier League", "2023/24", 2, 2, 0, 2),
        ("Bo", "Premier League", "2023/24", 3, 2, 2, 0),
        ("Cy", None, "2023/24", 1, 1, 1, 0),
        ("Di", None, "2023/24", 1, 1, 0, 1)}


def test_expected_points_take_the_latest_fetch(spark):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    day = "2023-08-12 15:00:00"
    feed = xg_rows(spark, [
        xg_row(1, "Ada", "Bo", 0, 3, 1.0, 1.0, day, first),
        xg_row(1, "Ada", "Bo", 2, 0, 1.0, 1.0, day, later),
        xg_row(1, "Ada", "Bo", 2, 0, 1.0, 1.0, day, later),
        xg_row(2, "Bo", "Ada", 1, 1, 1.0, 1.0, day, first),
        xg_row(3, "Bo", "Ada", None, None, None, None, day, first, is_result="False"),
        (*xg_row(4, "Bo", "Ada", 5, 0, 1.0, 1.0, day, first)[:7], "{'w': '0.5', 'd': None, 'l': '0.2'}",
         "EPL", "2023", first),
    ])
    # Forecast of every record: 0.5 home win, 0.3 draw, 0.2 away win.
    assert rows_of(xg.expected_points_table(feed)) == {
        ("EPL", "2023", "Ada", 2, 4, 2.7), ("EPL", "2023", "Bo", 2, 1, 2.7)}


def test_suggested_aliases_share_opponents_and_days(spark):
    schema = "date date, home_team string, away_team string"
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    results = spark.createDataFrame([
        (one, "Man Utd", "Bo"), (one, "Man Utd", "Bo"), (two, "Cy", "Man Utd"), (three, "Man Utd", "Di"),
        (None, "Man Utd", "Bo"), (three, "Lost", "Nobody"), (one, "Tie", "Cy")], schema)
    feed = spark.createDataFrame([
        (one, "Manchester United", "Bo"), (one, "Manchester United", "Bo"), (two, "Cy", "Manchester United"),
        (three, "Other", "Di"), (one, "Tie B", "Cy"), (one, "Tie A", "Cy"), (one, None, "Cy")], schema)
    assert rows_of(xg.suggest_team_aliases(results, feed)) == {
        ("Man Utd", "Manchester United", 2, 3), ("Tie", "Tie A", 1, 1), ("Tie", "Tie B", 1, 1)}


@pytest.fixture(scope="module")
def fact(spark):
    def match(i, day, home, away, result, hg, ag, hxg, axg, matchday=1):
        date = dt.date(2024, 1, day) if day else None
        return (f"m{i}", date, "2023/24", matchday, "l", home, away, result, hg, ag, hxg, axg)

    return spark.createDataFrame([
        match(1, 1, "a", "b", "H", 2, 0, 1.5, 0.5), match(2, 1, "a", "c", "D", None, 1, None, 1.0),
        match(3, 5, "b", "a", "A", 0, 1, 0.25, 2.0, 3), match(4, 9, "a", "b", "H", 1, 0, 1.0, 1.0, 3),
        match(5, None, "a", "b", "H", 9, 0, 9.0, 9.0, 3), match(6, 2, "a", None, "H", 3, 0, 3.0, 0.0, 3)],
        "match_id string, match_date date, season string, matchday int, competition_id string, "
        "home_team_id string, away_team_id string, result string, home_goals int, away_goals int, "
        "home_xg double, away_xg double")


def test_league_tables_after_each_matchday(fact):
    from touchline.operators.team_log import team_match_log
    tables = analytics.league_tables(team_match_log(fact))
    got = [tuple(r)[2:] for r in tables.orderBy("matchday", "position").collect()]
    # matchday, team, position, played, points, goal difference, goals for
    assert got[:3] == [(1, "a", 1, 2, 4, 1, 2), (1, "c", 2, 1, 1, 1, 1), (1, "b", 3, 1, 0, -2, 0)]
    assert [r[1:] for r in got[3:6]] == [r[1:] for r in got[:3]]
    assert got[6:] == [(3, "a", 1, 6, 16, 15, 16), (3, "c", 2, 1, 1, 1, 1), (3, "b", 3, 4, 0, -13, 0)]
