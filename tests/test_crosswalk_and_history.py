"""Match links and match history, on cases worked out by hand."""

import datetime as dt
import os

from touchline.plans.crosswalk import match_crosswalk
from touchline.plans.history import extend_history, match_versions
from touchline.sources.storage import TableStore

DAY = dt.date(2024, 3, 9)
NEXT = dt.date(2024, 3, 10)


def test_each_match_takes_its_best_record_once(spark):
    matches = spark.createDataFrame([
        (1, DAY, "A", "B", 1, 0),        # three records, the same day and score win
        (2, DAY, "A", "B", 1, 0),        # same key in another league: the first loaded match owns the records
        (3, DAY, "C", "D", 2, 2),        # only a record of the next day
        (4, DAY, "E", "F", 0, 0),        # its late record belongs to match 5, played on that date
        (5, NEXT, "E", "F", 0, 0),
        (6, None, "A", "B", 1, 0),
        (7, DAY, "G", None, 1, 0),
        (8, DAY, "H", "I", None, None),  # no score to compare: the lowest id wins
    ], "load_seq bigint, date date, home_team string, away_team string, home_goals int, away_goals int")
    records = spark.createDataFrame([
        (10, DAY, "A", "B", 3, 3, 0.1, 0.1), (11, DAY, "A", "B", 1, 0, 0.2, 0.2), (9, NEXT, "A", "B", 1, 0, 0.3, 0.3),
        (12, NEXT, "C", "D", 2, 2, 0.4, None), (13, NEXT, "E", "F", 0, 0, 0.5, 0.5), (14, None, "A", "B", 1, 0, 0.6, 0.6),
        (15, DAY, "G", None, 1, 0, 0.7, 0.7), (17, DAY, "H", "I", None, None, 0.8, 0.8), (16, DAY, "H", "I", 1, 1, 0.9, 0.9),
    ], "xg_id bigint, date date, home_team string, away_team string, home_goals int, away_goals int, home_xg double, away_xg double")
    found = {r[0]: tuple(r)[1:] for r in match_crosswalk(matches, records).collect()}
    none = (None, None, 0, None, None)
    assert found == {1: (11, 0, 3, 0.2, 0.2), 2: none, 3: (12, 1, 1, 0.4, None), 4: none, 5: (13, 0, 1, 0.5, 0.5),
                     6: none, 7: none, 8: (16, 0, 2, 0.9, 0.9)}


LINES = ("download_id bigint, downloaded_at timestamp, src_path string, src_line int, Date string, HomeTeam string, "
         "AwayTeam string, FTHG string, Referee string")


def at(day):
    return dt.datetime(2024, 1, day)


def download(number, day, *lines, path="p"):
    return [(number, at(day), path, i + 2, *line) for i, line in enumerate(lines)]


def versions(df):
    return sorted((r.src_path, r.HomeTeam, r.version, r.FTHG, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_downloads)
                  for r in df.collect())


def test_versions_of_provider_matches(spark, scratch):
    a1, a2, b = ("d", "A", "X", "1", None), ("d", "A", "X", "2", None), ("d", "B", "X", "0", "Ref")
    nameless = ("d", None, "X", "0", None)
    first = download(1, 1, a1, b) + download(2, 2, a1) + download(3, 3, a2, b, a1) + download(1, 1, b, path="q")
    later = download(4, 4, nameless) + download(5, 5, a1)
    expected = [("p", "A", 1, "1", 1, 3, 2), ("p", "A", 2, "2", 3, None, 1), ("p", "B", 1, "0", 1, 2, 1),
                ("p", "B", 2, "0", 3, None, 1), ("q", "B", 1, "0", 1, None, 1)]
    rows = spark.createDataFrame(first + first[:2], LINES)       # copied rows change nothing
    assert versions(match_versions(rows)) == expected
    store = TableStore(spark, os.path.join(scratch, "history"))
    assert versions(extend_history(store, rows)) == expected
    # Download 4 lists neither match, so both end there; A comes back as a new version.
    longer = spark.createDataFrame(first + later, LINES)
    expected = [("p", "A", 1, "1", 1, 3, 2), ("p", "A", 2, "2", 3, 4, 1), ("p", "A", 3, "1", 5, None, 1),
                ("p", "B", 1, "0", 1, 2, 1), ("p", "B", 2, "0", 3, 4, 1), ("q", "B", 1, "0", 1, None, 1)]
    assert versions(extend_history(store, longer)) == expected == versions(match_versions(longer))
    stored = store.current("match_history")
    assert versions(extend_history(store, longer)) == expected and store.current("match_history") == stored
    assert match_versions(rows.limit(0)).count() == 0
