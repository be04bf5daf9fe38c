"""Loading a folder of results files, and the way from provider downloads to
season statistics. All rows are made up."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import quality
from touchline.plans.provider import PROVIDER_COLUMNS

from helpers import ALIASES_SCHEMA, xg_row, xg_rows


def test_load_results_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "Serie_A"))
    os.makedirs(os.path.join(scratch, "La_Liga"))
    files = {
        "Serie_A/Serie_A_2324.csv": 'away_team,date,home_team,home_goals,league\n"Two\nlines",12/08/2023,Alpha,2.0,stale\n,TBC,"B, C",x,\n',
        "La_Liga/La_Liga_2324.csv": "date,home_team,away_team,season\r\n12/08/2023,Alpha,Beta,2023/24\r\n",
        "La_Liga/empty.csv": "", "La_Liga/failed.csv": "<html>Service unavailable</html>\nmore\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)

    def rows():
        return [(r.src_file, r.file_row, str(r.date), r.home_team, r.away_team, r.home_goals, r.league, r.season)
                for r in loaded.orderBy("src_file", "file_row").collect()]

    loaded = jobs.load_results_folder(spark, scratch)
    serie_a = [("Serie_A/Serie_A_2324.csv", 1, "2023-08-12", "Alpha", "Two\nlines", 2, "Serie A", None),
               ("Serie_A/Serie_A_2324.csv", 2, "None", "B, C", None, None, "Serie A", None)]
    la_liga = [("La_Liga/La_Liga_2324.csv", 1, "2023-08-12", "Alpha", "Beta", None, "La Liga", "2023/24")]
    assert rows() == la_liga + serie_a
    report = jobs.warehouse_store(spark, scratch).read("load_report").collect()
    assert sorted((r.file, r.status, r.n_rows) for r in report) == [
        ("La_Liga/La_Liga_2324.csv", "loaded", 1), ("La_Liga/empty.csv", "empty", 0), ("La_Liga/failed.csv", "failed", 0),
        ("Serie_A/Serie_A_2324.csv", "loaded", 2)]

    loaded = jobs.load_results_folder(spark, scratch)                  # replaces
    assert rows() == la_liga + serie_a
    loaded = jobs.load_results_folder(spark, scratch, ["Serie A"], append=True)
    assert rows() == la_liga + [r for r in serie_a for _ in range(2)]
    numbers = [r.load_seq for r in jobs.warehouse_store(spark, scratch).read("matches_raw").collect()]
    assert sorted(numbers) == [1, 2, 3, 4, 5]


def land(spark, folder, downloads):
    """Provider tables with lines (download, path, line, code, date, home, away, goals, goals, result)."""
    names = ["download_id", "src_path", "src_line", "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
    rows = spark.createDataFrame(downloads, ", ".join(f"{c} {'bigint' if c == 'download_id' else 'int' if c == 'src_line' else 'string'}" for c in names))
    rest = [c for c in PROVIDER_COLUMNS if c not in names]
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in rest}).withColumn(
        "downloaded_at", F.timestamp_seconds(F.col("download_id")))
    tables = {
        "provider_rows": rows,
        "league_codes": spark.createDataFrame([("E0", "Premier League"), ("SP1", "La Liga")], "code string, league string"),
        "team_aliases": spark.createDataFrame([("Alpha", "Alpha FC")], ALIASES_SCHEMA),
        "xg_rows": xg_rows(spark, [xg_row(1, "Alpha FC", "Två, Lines", 2, 0, "1.5", "0.25", "2017-08-12 15:00:00", None)])}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_provider_to_warehouse_goes_on_after_a_stop(spark, scratch, monkeypatch):
    first = [(1, "1718/E0.csv", 2, "E0", "12/08/17", "Alpha", "Två, Lines", "2", "1", "H")]
    lines = [(2, "1718/E0.csv", 2, "E0", "12/08/17", "Alpha", "Två, Lines", "2", "0", "H"),
             (2, "1718/E0.csv", 3, "E0", "19/08/17", "Beta", "Alpha", "1", "1", "D"),
             (3, "2324/SP1.csv", 2, "SP1", "19/08/2023", "Gamma", "", "3", "1", "H"),
             (4, "2324/X9.csv", 2, "X9", "19/08/2023", "Lost", "Found", "3", "1", "H")]
    land(spark, scratch, first + lines)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(quality, "run_checks", stop)
        jobs.provider_to_warehouse(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "load_results_folder", stop)             # finished steps aren't done again
        got = {(r.team_id, r.season): tuple(r)[3:] for r in jobs.provider_to_warehouse(spark, scratch).collect()}
        again = {(r.team_id, r.season): tuple(r)[3:] for r in jobs.provider_to_warehouse(spark, scratch).collect()}
    expected = {("alpha_fc", "2017/18"): (2, 1, 1, 0, 4, 3, 2, 1.5), ("två,_lines", "2017/18"): (1, 0, 0, 1, 0, 0, -2, 0.25),
                ("beta", "2017/18"): (1, 0, 1, 0, 1, 1, 0, 0.0), ("gamma", "2023/24"): (1, 1, 0, 0, 3, 3, 2, 0.0)}
    assert got == again == expected

    land(spark, scratch, [*lines, (5, "2324/SP1.csv", 2, "SP1", "19/08/2023", "Gamma", "", "0", "1", "A")])
    newer = {r.team_id: r.total_points for r in jobs.provider_to_warehouse(spark, scratch).collect()}
    assert newer == {"alpha_fc": 4, "två,_lines": 0, "beta": 1, "gamma": 0}


RESUME = """
import sys
from touchline import jobs
from touchline.session import build_session
from pyspark.sql import SparkSession
SparkSession.builder.config("spark.checkpoint.dir", sys.argv[1]).master("local[2]").getOrCreate()
rows = jobs.resume_ingest(build_session(), sys.argv[2], max_files=int(sys.argv[3]))
print("loaded", rows.select("src_file").distinct().count())
"""


def test_a_new_session_finds_the_progress_of_the_last(data_dir, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tables = os.path.join(data_dir, "sf0.001")
    found = [subprocess.run([sys.executable, "-c", RESUME, scratch, tables, n], cwd=root, capture_output=True, text=True, timeout=300,
                            check=True).stdout.split()[-1] for n in ("5", "0")]
    assert found[0] == found[1] != "0"
