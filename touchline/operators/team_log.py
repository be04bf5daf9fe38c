"""Two rows per match, one from each team's side.

``F.inline`` over a two-element array of structs expands each match in place:
one scan, no union of two scans and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.metrics import side_points


def _side(side: str, team: str, gf: str, ga: str, extra: dict[str, str]) -> "F.Column":
    fields = [
        F.col(team).alias("team_id"),
        F.lit(side).alias("side"),
        F.col(gf).alias("goals_for"),
        F.col(ga).alias("goals_against"),
        side_points("result", side).alias("points"),
    ]
    fields += [F.col(src).alias(dst) for dst, src in extra.items()]
    return F.struct(*fields)


def expand_sides(matches: DataFrame, keep: list[str], home_cols: dict[str, str],
                 away_cols: dict[str, str], home_team: str = "home_team_id",
                 away_team: str = "away_team_id") -> DataFrame:
    """One row per (match, side) with team_id, side, goals_for,
    goals_against, points, the ``keep`` columns of the match and per-side
    columns (``{output: home source}`` / ``{output: away source}``)."""
    home = _side("home", home_team, "home_goals", "away_goals", home_cols)
    away = _side("away", away_team, "away_goals", "home_goals", away_cols)
    return matches.select(*keep, F.inline(F.array(home, away)))


def team_match_log(fct_matches: DataFrame) -> DataFrame:
    """Every match seen from each team: two rows per fact row."""
    return expand_sides(
        fct_matches, ["match_id", "match_date", "season", "matchday", "competition_id"], {}, {},
    ).select("team_id", "side", "match_id", "match_date", "season", "matchday",
             "competition_id", "goals_for", "goals_against", "points")
