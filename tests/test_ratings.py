"""Ratings against a plain loop over made-up matches."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from touchline.plans.ratings import team_elo_ratings

SCHEMA = "competition_id string, match_date date, home_team_id string, away_team_id string, result string"


def plainly(matches):
    ratings, found = defaultdict(lambda: 1500.0), {}
    valid = [m for m in matches if None not in m and m[4] in "HDA"]
    for month in sorted({m[1].replace(day=1) for m in valid}):
        gain, played = defaultdict(float), defaultdict(int)
        for league, day, home, away, result in valid:
            if day.replace(day=1) == month:
                expected = 1 / (1 + 10 ** ((ratings[league, away] - ratings[league, home] - 60) / 400))
                beyond = {"H": 1, "D": 0.5, "A": 0}[result] - expected
                for team, sign in ((home, 1), (away, -1)):
                    gain[league, team] += sign * beyond
                    played[league, team] += 1
        for team, n in played.items():
            ratings[team] += 20 * gain[team] * 10 / (10 + n)
            found[(*team, month)] = (n, ratings[team])
    return found


def test_ratings_equal_a_plain_loop(spark):
    rng = random.Random(8)
    matches = [(rng.choice(["a", "b"]), dt.date(2023, rng.randint(1, 12), rng.randint(1, 28)), *rng.sample("tuvwxyz", 2), rng.choice("HHDAX"))
               for _ in range(600)]
    matches += [("a", None, "t", "u", "H"), ("a", dt.date(2023, 1, 1), None, "u", "H"), ("a", dt.date(2023, 1, 1), "t", "u", None)]
    got = {(r.competition_id, r.team_id, r.month): (r.matches, r.rating) for r in
           team_elo_ratings(spark.createDataFrame(matches, SCHEMA)).collect()}
    expected = plainly(matches)
    assert got.keys() == expected.keys()
    for key, (n, rating) in expected.items():
        assert got[key] == (n, pytest.approx(rating, abs=1e-9))


def test_stronger_teams_rise_however_often_they_play(spark):
    strength = {"best": 3, "good": 2, "weak": 1}
    matches = [("a", dt.date(2023, m, 5), h, g, "H" if strength[h] > strength[g] else "A")
               for m in range(1, 13) for h in strength for g in strength if h != g for _ in range(500)]
    last = {r.team_id: r.rating for r in team_elo_ratings(spark.createDataFrame(matches, SCHEMA)).where("month = '2023-12-01'").collect()}
    assert last["best"] > last["good"] > last["weak"]
    assert all(500 < r < 2500 for r in last.values())
    assert team_elo_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
