"""Load and parse reports on small made-up tables with bad rows."""

import datetime as dt

from touchline.plans.ingest import load_report
from touchline.plans.xg import clean_xg_feed, xg_parse_report

from helpers import match_rows, xg_row, xg_rows


def test_xg_parse_report_counts_placeholders_and_unreadable_cells(spark):
    at = dt.datetime(2024, 1, 1)
    good = xg_row(1, "Alpha FC", "Beta Town", 2, 0, 1.5, 0.25, "2023-08-12 15:00:00", at)
    unplayed = xg_row(2, "Alpha FC", "Gamma", None, None, None, None, "2024-05-01 15:00:00", at,
                      is_result="False")
    # Made-up damaged cells: no title, text goals, a broken xG pair, a bad kick-off.
    broken = (3, "True", "{'id': '9', 'short_title': 'XXX'}", "{'id': '8', 'title': 'Delta'}",
              "{'h': 'two', 'a': '0'}", "{'h': '0.5'", "12/08/2023 15:00", "{}", "EPL", "2023", at)
    missing = (4, "True", "{'title': 'Eps'}", "{'title': 'Zeta'}", "{'h': 1, 'a': 1}",
               "{'h': 0.1, 'a': 0.2}", None, "{}", "EPL", "2023", at)
    feed = xg_rows(spark, [good, unplayed, broken, missing])
    report = {r.column: (r.n_rows, r.n_none, r.n_unreadable) for r in xg_parse_report(feed).collect()}
    assert report == {"h": (4, 0, 1), "a": (4, 0, 0), "goals": (4, 1, 1), "xg": (4, 1, 1),
                      "datetime": (4, 0, 2)}
    flat = {(r.home_team, r.away_team): r for r in clean_xg_feed(feed).collect()}
    assert flat[(None, "Delta")].home_goals is None and flat[(None, "Delta")].home_xg is None
    assert flat[("Eps", "Zeta")].date is None and flat[("Eps", "Zeta")].home_xg == 0.1
    assert (flat[("Alpha FC", "Beta Town")].home_goals, flat[("Alpha FC", "Beta Town")].away_xg) == (2, 0.25)
    assert flat[("Alpha FC", "Gamma")].home_goals is None


def test_load_report_statuses(spark):
    landed = spark.createDataFrame([
        ("La_Liga/La_Liga_2324.csv", dt.datetime(2024, 1, 1), 100, "date,home_team,away_team,result"),
        ("La_Liga/La_Liga_2425.csv", dt.datetime(2024, 1, 2), 0, None),
        # Made-up failed download: an error page instead of a header.
        ("Serie_A/Serie_A_2324.csv", dt.datetime(2024, 1, 3), 120, "<html><body>Error</body></html>"),
        ("Serie_A/Serie_A_2425.csv", dt.datetime(2024, 1, 4), 50, "away_team,result,date,home_team"),
    ], "path string, landed_at timestamp, size_bytes long, header string")
    lines = match_rows(spark, [dict(load_seq=i, src_file="La_Liga/La_Liga_2324.csv", src_line=i + 1)
                               for i in range(3)])
    got = {r.file: (r.league, r.status, r.n_rows) for r in load_report(landed, lines).collect()}
    assert got == {"La_Liga/La_Liga_2324.csv": ("La Liga", "loaded", 3),
                   "La_Liga/La_Liga_2425.csv": ("La Liga", "empty", 0),
                   "Serie_A/Serie_A_2324.csv": ("Serie A", "failed", 0),
                   "Serie_A/Serie_A_2425.csv": ("Serie A", "loaded", 0)}


def test_key_collisions_and_teams_in_many_leagues(spark):
    from touchline.plans.quality import team_key_collisions, teams_in_many_leagues
    from touchline.plans.warehouse import dim_teams
    # Made-up staging rows: case and spacing variants, and a team in two leagues.
    stg = spark.createDataFrame([
        ("L One", "2022/23", "A B", "Cee"), ("L One", "2023/24", "a_b", "Cee"),
        ("L Two", "2023/24", "Cee", "A b"), ("L Two", "2021/22", "Dee", None),
        ("L One", None, "Dee", "Cee"),
    ], "league string, season string, home_team string, away_team string")
    collisions = {r.team_id: (r.n_names, r.team_names)
                  for r in team_key_collisions(dim_teams(stg)).collect()}
    assert collisions == {"a_b": (3, ["A B", "A b", "a_b"])}
    many = {r.team_name: (r.leagues, r.latest_league, r.max_league)
            for r in teams_in_many_leagues(stg).collect()}
    assert many == {"Cee": (["L One", "L Two"], "L Two", "L Two")}
