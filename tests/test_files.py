"""CSV round trips and provider landing."""

import csv
import os

from pyspark.sql import functions as F

from touchline.functions.parsing import parse_date, parse_double, parse_int
from touchline.plans.ingest import MATCH_COLUMNS, ingest_matches
from touchline.plans.provider import clean_provider_feed

from helpers import match_rows


def retype(df):
    ints = ["home_goals", "away_goals", "home_shots", "away_shots", "home_shots_on_target",
            "away_shots_on_target"]
    odds = ["odds_home", "odds_draw", "odds_away"]
    cols = {c: F.col(c) for c in MATCH_COLUMNS}
    cols["date"] = parse_date("date")
    cols.update({c: parse_int(c) for c in ints})
    cols.update({c: parse_double(c) for c in odds})
    return df.select(*[cols[c].alias(c) for c in MATCH_COLUMNS])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_provider_latest_download_wins(spark):
    rows = [
        # download 1 then a later download 2 of the same file, with a corrected score
        (1, "2023-08-20 10:00:00", "2324/E0.csv", 2, "E0", "12/08/2023", "Alpha", "Beta", "1", "0", "H"),
        (2, "2023-08-27 10:00:00", "2324/E0.csv", 2, "E0", "12/08/2023", "Alpha", "Beta", "1", "1", "D"),
        (2, "2023-08-27 10:00:00", "2324/E0.csv", 3, "E0", "19/08/23", "Beta", "Alpha", "2", "0", "H"),
        (3, "2018-01-01 10:00:00", "1718/X9.csv", 2, "X9", "01/01/18", "Gamma", "Delta", "0", "0", "D"),
    ]
    cols = ["download_id", "downloaded_at", "src_path", "src_line", "Div", "Date", "HomeTeam",
            "AwayTeam", "FTHG", "FTAG", "FTR"]
    df = spark.createDataFrame(rows, cols).withColumn("downloaded_at", F.to_timestamp("downloaded_at"))
    for c in ["HS", "AS", "HST", "AST", "B365H", "B365D", "B365A"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    codes = spark.createDataFrame([("E0", "Premier League")], "code string, league string")
    got = {(r.src_path, r.src_line): r for r in clean_provider_feed(df, codes).collect()}
    assert set(got) == {("2324/E0.csv", 2), ("2324/E0.csv", 3), ("1718/X9.csv", 2)}
    first = got[("2324/E0.csv", 2)]
    assert (first.home_goals, first.away_goals, first.result, first.league, first.season) == (
        1, 1, "D", "Premier League", "2023/24")
    assert str(got[("2324/E0.csv", 3)].date) == "2023-08-19"
    assert got[("1718/X9.csv", 2)].league is None and got[("1718/X9.csv", 2)].season == "2017/18"
