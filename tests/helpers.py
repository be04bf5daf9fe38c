"""Builders of small landed tables for tests."""

from pyspark.sql import types as T

MATCH_ROW_FIELDS = ["load_seq", "src_file", "src_line", "date", "home_team", "away_team",
                    "home_goals", "away_goals", "result", "home_shots", "away_shots",
                    "home_shots_on_target", "away_shots_on_target", "odds_home", "odds_draw",
                    "odds_away", "league", "season"]

MATCH_ROWS_SCHEMA = T.StructType(
    [T.StructField("load_seq", T.LongType()), T.StructField("src_file", T.StringType()),
     T.StructField("src_line", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in MATCH_ROW_FIELDS[3:]])

XG_ROWS_SCHEMA = T.StructType([
    T.StructField("xg_id", T.LongType()), T.StructField("is_result", T.StringType()),
    T.StructField("h", T.StringType()), T.StructField("a", T.StringType()),
    T.StructField("goals", T.StringType()), T.StructField("xg", T.StringType()),
    T.StructField("datetime", T.StringType()), T.StructField("forecast", T.StringType()),
    T.StructField("league", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ALIASES_SCHEMA = "alias string, team_name string"


def match_rows(spark, rows):
    """rows: dicts with any of the match_rows fields; others are NULL."""
    full = [tuple(r.get(c) for c in MATCH_ROW_FIELDS) for r in rows]
    return spark.createDataFrame(full, MATCH_ROWS_SCHEMA)


def xg_row(xg_id, home, away, hg, ag, hxg, axg, kickoff, fetched_at, league="EPL", season="2023",
           is_result="True"):
    def title(name):
        quoted = f'"{name}"' if "'" in name else f"'{name}'"
        return "{'id': '1', 'title': " + quoted + ", 'short_title': 'XXX'}"
    goals = "{'h': None, 'a': None}" if hg is None else "{'h': '%s', 'a': '%s'}" % (hg, ag)
    xg = "{'h': None, 'a': None}" if hxg is None else "{'h': '%s', 'a': '%s'}" % (hxg, axg)
    return (xg_id, is_result, title(home), title(away), goals, xg, kickoff,
            "{'w': '0.5', 'd': '0.3', 'l': '0.2'}", league, season, fetched_at)


def xg_rows(spark, rows):
    return spark.createDataFrame(rows, XG_ROWS_SCHEMA)
