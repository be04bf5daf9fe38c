"""Cell typing: dates, counts, odds and printed-dict cells, with odd input."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions.keys import file_stem, league_from_path, match_id, natural_key, season_label
from touchline.functions.metrics import matchday, ratio
from touchline.functions.parsing import (ALL_DATE_FORMATS, dict_double, dict_int, dict_is_none,
                                         dict_text, kickoff_date, parse_date, parse_double,
                                         parse_int)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strict_and_lenient_dates(spark):
    values = ["17/12/2021", "16/05/18", "2021-02-25", "TBC", "", None, "32/01/2021", "12/08/2023\n"]
    df = one_col(spark, values)
    strict = [r[0] for r in df.select(parse_date("v")).collect()]
    assert strict == [dt.date(2021, 12, 17)] + [None] * 7
    lenient = [r[0] for r in df.select(parse_date("v", ALL_DATE_FORMATS)).collect()]
    assert lenient[:3] == [dt.date(2021, 12, 17), dt.date(2018, 5, 16), dt.date(2021, 2, 25)]
    assert lenient[3:] == [None] * 5


def test_counts_and_odds(spark):
    df = one_col(spark, ["2", "2.0", "14.00", "10", "2.5", "x", "", None, " 3", "3\n"])
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [2, 2, None, 10, None, None, None, None, None, None]
    odds = one_col(spark, ["2.35", "11", ".5", "abc", None, "NaN"])
    assert [r[0] for r in odds.select(parse_double("v")).collect()] == [2.35, 11.0, 0.5, None, None, None]


def test_printed_dict_cells(spark):
    # Invented provider cells, in the shapes the feed prints.
    cells = [
        "{'id': '71', 'title': 'Alpha FC', 'short_title': 'ALP'}",
        "{'id': '94', 'title': \"St. Aldric's Real\", 'short_title': 'STA'}",
        "{'id': '1', 'title': 'Nyåolsund Union ', 'short_title': 'NYÅ'}",
        "not a dict",
        None,
    ]
    df = one_col(spark, cells)
    titles = [r[0] for r in df.select(dict_text("v", "title")).collect()]
    assert titles == ["Alpha FC", "St. Aldric's Real", "Nyåolsund Union ", None, None]

    goals = one_col(spark, ["{'h': '2', 'a': '0'}", "{'h': 1, 'a': 3}", "{'h': None, 'a': None}",
                            "{'h': 'x', 'a': '1'}"])
    got = goals.select(dict_int("v", "h"), dict_int("v", "a"), dict_is_none("v", "h")).collect()
    assert [tuple(r) for r in got] == [(2, 0, False), (1, 3, False), (None, None, True), (None, 1, False)]
    mixed = one_col(spark, ["{'h': '2', 'a': None}", "{'title': 'None, Alpha FC', 'short_title': None}"])
    assert [tuple(r) for r in mixed.select(dict_int("v", "h"), dict_text("v", "title")).collect()] == [
        (2, None), (None, "None, Alpha FC")]
    awkward = one_col(spark, [r"{'id': True, 'title': 'FC\xa0Alpha'}", r"""{'id': False, 'title': 'A "B\' C\\D'}"""])
    assert [r[0] for r in awkward.select(dict_text("v", "title")).collect()] == [r"FC\xa0Alpha", 'A "B\' C\\D']
    xgs = one_col(spark, ["{'h': '1.534120', 'a': '0.250000'}", "{'h': 0.7, 'a': 2}"])
    assert [tuple(r) for r in xgs.select(dict_double("v", "h"), dict_double("v", "a")).collect()] == [
        (1.53412, 0.25), (0.7, 2.0)]


def test_kickoff_dates(spark):
    df = one_col(spark, ["2023-08-12 15:00:00", "2023-08-12", None, "2023-13-40 10:00:00"])
    assert [r[0] for r in df.select(kickoff_date("v")).collect()] == [dt.date(2023, 8, 12), None, None, None]


def test_keys_and_labels(spark):
    row = spark.createDataFrame(
        [("2023/24", "Test League", 1, "Alpha FC", "Beta Town", 1, "St. Pauli FC", "La_Liga/x.csv")],
        "season string, league string, md int, h string, a string, rn int, name string, path string",
    ).select(
        match_id("season", "league", "md", "h", "a", "rn"), natural_key("name"),
        league_from_path("path"), season_label(F.lit("1718")), season_label(F.lit("2021")),
        file_stem(F.lit("La Liga"), F.lit("2017/18")), file_stem(F.lit("La Liga"), F.lit(None)),
    ).first()
    assert tuple(row) == ("202324_testleague_1_alphafc_betatown_1", "st._pauli_fc", "La Liga",
                          "2017/18", "2020/21", "La_Liga_1718", "La_Liga_unknown")
    nulls = spark.createDataFrame([(None, "L", 1, "A", "B", 1)],
                                  "s string, l string, m int, h string, a string, r int")
    assert nulls.select(match_id("s", "l", "m", "h", "a", "r")).first()[0] is None


def test_matchday_and_ratio(spark):
    df = spark.createDataFrame([(1, "Bundesliga"), (9, "Bundesliga"), (10, "Bundesliga"),
                                (10, "Serie A"), (11, "Serie A")], "rn int, league string")
    assert [r[0] for r in df.select(matchday("rn", "league")).collect()] == [1, 1, 2, 1, 2]
    r = spark.createDataFrame([(23, 40), (1, 0), (-23, 40), (2, 3)], "n int, d int")
    got = [x[0] for x in r.select(ratio("n", "d", 2)).collect()]
    assert got == [0.58, None, -0.58, 0.67]
