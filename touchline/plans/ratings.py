"""Team strength ratings (Elo), updated month by month through all seasons.

A rating depends on those of earlier opponents, so months have to follow one
another. Matches don't: within a month, all are judged by the ratings that
teams had when it began. Each month is therefore reduced to one row per pairing
first, and only those rows, whose number has nothing to do with how often teams
met, are walked through in order. Competitions are rated apart from each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = 1500.0
HOME_BONUS = 60.0      # rating points that playing at home is worth
STEP = 20.0            # rating points for one win against an equal team
FULL_WEIGHT = 10.0     # matches a month from which on more of them hardly add to a change

RATINGS_SCHEMA = ("competition_id string, team_id string, month date, matches bigint, score double, expected_score double, "
                  "rating_before double, rating double")


def monthly_pairings(results: DataFrame) -> DataFrame:
    """Per competition, month and pairing: matches, and the home side's score
    (1 for a win, a half for a draw). Matches without date, teams or a valid
    result don't count."""
    score = F.when(F.col("result") == "H", 1.0).when(F.col("result") == "D", 0.5).when(F.col("result") == "A", 0.0)
    return (results.select("competition_id", F.trunc("match_date", "month").alias("month"), F.col("home_team_id").alias("home"),
                           F.col("away_team_id").alias("away"), score.alias("score")).dropna()
            .groupBy("competition_id", "month", "home", "away")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")))


def _rate(pairings: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one competition after each month."""
    pairings = pairings.sort_values(["month", "home", "away"])
    sides, teams = pd.factorize(pd.concat([pairings["home"], pairings["away"]]))
    home, away = sides[:len(pairings)], sides[len(pairings):]
    rating, months = np.full(len(teams), START), []
    for month, at in pairings.reset_index(drop=True).groupby("month").indices.items():
        h, a = home[at], away[at]
        n, score = pairings["n"].to_numpy()[at], pairings["score"].to_numpy()[at]
        expected = n / (1 + 10 ** ((rating[a] - rating[h] - HOME_BONUS) / 400))

        def per_team(of_home, of_away):
            return np.bincount(h, of_home, len(teams)) + np.bincount(a, of_away, len(teams))

        played, won, due = per_team(n, n), per_team(score, n - score), per_team(expected, n - expected)
        before = rating
        rating = before + STEP * (won - due) * FULL_WEIGHT / (FULL_WEIGHT + played)
        some = np.flatnonzero(played)
        months.append(pd.DataFrame({
            "competition_id": pairings["competition_id"].iloc[0], "team_id": teams[some], "month": month,
            "matches": played[some].astype(np.int64), "score": won[some], "expected_score": due[some],
            "rating_before": before[some], "rating": rating[some]}))
    return pd.concat(months)


def team_elo_ratings(results: DataFrame) -> DataFrame:
    """One row per competition, team and month in which it played: matches,
    score and expected score, and the rating before and after.

    Everyone starts at 1500. A change is ``STEP`` points for each point scored
    beyond what was expected, damped as matches in the month grow in number, so
    that a rating can't overshoot.
    """
    return monthly_pairings(results).groupBy("competition_id").applyInPandas(_rate, RATINGS_SCHEMA)
