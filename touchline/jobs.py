"""Runnable jobs: each takes a session and the folder of landed tables and
returns the job's result as a DataFrame.

Jobs that publish tables (loads, the warehouse build, exports) write them
under the shared checkpoint folder of the session (``spark.checkpoint.dir``)
and return what they wrote, read back; the others are lazy DataFrames over
the landed tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.keys import league_from_path, natural_key, season_file_stem
from touchline.functions.parsing import parse_int
from touchline.operators.lookups import standardize_team_names
from touchline.operators.team_log import team_match_log as expand_team_log
from touchline.pipeline import Pipeline
from touchline.plans import analytics, crosswalk, history, ingest, prediction, provider, quality, ratings, warehouse, xg
from touchline.plans.warehouse import DEFAULT_BUILT_AT
from touchline.session import checkpoint_root, materialize, run_folder, scratch_folder
from touchline.sources import csv_files
from touchline.sources.csv_files import number_records, read_landing_csv
from touchline.sources.storage import TableStore
from touchline.sources.tables import Landing


def landing_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """The folder, below the shared checkpoint folder, in which a job keeps
    what belongs to the landing folder ``root``; the same for every run, so a
    stopped job finds its progress again."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/touchline/{purpose}/{digest}"


def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    """The warehouse of the landing folder ``root``."""
    return TableStore(spark, landing_folder(spark, root, "warehouse"))


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------
def ingest_matches(spark: SparkSession, root: str, date_formats=None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Full reload of the raw matches table.

    Snapshots the previous table, replaces it by the typed rows (load order
    kept in load_seq), then stores the load report, date quality summary and
    counts by league and season. If the load fails, the previous table stays.
    """
    p = Pipeline(spark, root, date_formats=date_formats or ingest.STRICT_DATE_FORMATS)
    store = warehouse_store(spark, root)
    store.snapshot("matches_raw", at)
    store.write("matches_raw", p.matches)
    loaded = store.read("matches_raw")
    store.write("load_report", ingest.load_report(p.land.landed_files, p.land.match_rows))
    store.write("date_quality", ingest.date_quality(loaded))
    store.write("match_counts", ingest.match_counts(loaded))
    return loaded


def load_results_folder(spark: SparkSession, folder: str, leagues: list[str] | None = None,
                        append: bool = False, store: TableStore | None = None) -> DataFrame:
    """Load every results file below ``folder`` (``<League_Dir>/*.csv``) into
    the raw matches table, or only those of some ``leagues``.

    Columns are bound by header name, and ``file_row`` keeps the order of each
    file's records. Empty and failed files are skipped; the stored load report
    gives each file's status and rows. The table is replaced, and its previous
    state kept as a snapshot. With ``append``, it is created only if absent, and
    the rows are added to it as one batch.
    """
    store = store or warehouse_store(spark, folder)
    with scratch_folder(spark, "load") as scratch:
        lines, report = read_landing_csv(spark, folder, leagues, scratch)
        numbered = number_records(materialize(lines, "lines", scratch))
        loaded = ingest.ingest_matches(numbered, keep=("file_row",))
        if append:
            store.create("matches_raw", loaded.schema, only_if_absent=True)
            last = store.read("matches_raw").agg(F.coalesce(F.max("load_seq"), F.lit(0))).first()[0]
            written = store.append("matches_raw", loaded.withColumn("load_seq", F.col("load_seq") + last))
        else:
            store.snapshot("matches_raw")
            written = store.write("matches_raw", loaded)
        rows = spark.read.parquet(written).groupBy(F.col("src_file").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))
        store.write("load_report", report.join(rows, "file", "left").select(
            league_from_path("file").alias("league"), "file", "status", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
    return store.read("matches_raw").select("src_file", "file_row", *ingest.MATCH_COLUMNS)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return ingest.load_report(land.landed_files, land.match_rows)


def date_quality(spark: SparkSession, root: str) -> DataFrame:
    return ingest.date_quality(Pipeline(spark, root).matches)


def match_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.match_counts(Pipeline(spark, root).matches)


def repeated_matches(spark: SparkSession, root: str) -> DataFrame:
    return ingest.repeated_matches(Pipeline(spark, root).matches_all_formats)


def dedupe_matches(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedupe_matches(Pipeline(spark, root).matches_all_formats)


def result_goal_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.result_goal_conflicts(Pipeline(spark, root).matches)


# ---------------------------------------------------------------------------
# Expected goals
# ---------------------------------------------------------------------------
def clean_xg_feed(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).xg_clean


def dedupe_xg_feed(spark: SparkSession, root: str) -> DataFrame:
    return xg.dedupe_xg_feed(Landing(spark, root).xg_rows)


def xg_parse_report(spark: SparkSession, root: str) -> DataFrame:
    return xg.xg_parse_report(Landing(spark, root).xg_rows)


def enrich_matches_xg(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Enrich the matches table with xG and replace it.

    The previous version is snapshotted and stays current until the new one
    commits; join statistics, the goal-mismatch count and xG coverage are
    stored beside it.
    """
    p = Pipeline(spark, root)
    store = warehouse_store(spark, root)
    store.snapshot("matches", at)
    with scratch_folder(spark, "enrich") as scratch:
        joined = materialize(p.joined, "joined_matches", scratch)
        store.write("matches", xg.enriched_rows(joined))
        store.write("goal_mismatch_count",
                    xg.goal_mismatches(joined).agg(F.count(F.lit(1)).alias("goal_mismatches")))
        totals = xg.pair_totals(joined)
        store.write("merge_stats", xg.merge_stats(totals))
        store.write("xg_coverage", xg.xg_coverage(totals))
    return store.read("matches")


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    return xg.merge_stats(Pipeline(spark, root).xg_totals)


def goal_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return xg.goal_mismatches(Pipeline(spark, root).joined)


def matches_without_xg(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return xg.matches_without_xg(p.standardized, p.xg_clean)


def xg_rows_without_match(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return xg.xg_rows_without_match(p.land.xg_rows, p.standardized)


def xg_coverage(spark: SparkSession, root: str) -> DataFrame:
    return xg.xg_coverage(Pipeline(spark, root).xg_totals)


def alias_usage(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return xg.alias_usage(p.land.team_aliases, p.matches, p.xg_clean)


def suggest_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    matches = ingest.dedupe_matches(p.matches_all_formats)
    return xg.suggest_team_aliases(standardize_team_names(matches, p.land.team_aliases), p.xg_clean)


def match_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every match with the id and xG of at most one expected-goals record."""
    p = Pipeline(spark, root)
    matches = ingest.dedupe_matches(p.matches_all_formats)
    return crosswalk.match_crosswalk(standardize_team_names(matches, p.land.team_aliases), xg.dedupe_xg_feed(p.land.xg_rows))


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    return xg.expected_points_table(Landing(spark, root).xg_rows)


# ---------------------------------------------------------------------------
# Warehouse models
# ---------------------------------------------------------------------------
def stg_matches(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    """The staging rows, published as the temporary view ``stg_matches`` over
    the landed tables: nothing is stored."""
    p = Pipeline(spark, root, built_at)
    p.numbered.createOrReplaceTempView("stg_matches")
    return spark.table("stg_matches")


def _stored(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    store = warehouse_store(spark, root)
    store.write(name, df)
    return store.read(name)


def dim_teams(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    return _stored(spark, root, "dim_teams", Pipeline(spark, root, built_at).dim_teams)


def dim_competitions(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    return _stored(spark, root, "dim_competitions", Pipeline(spark, root, built_at).dim_competitions)


def fct_matches(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    return _stored(spark, root, "fct_matches", warehouse.fct_matches(Pipeline(spark, root, built_at).numbered))


def fct_team_season_stats(spark: SparkSession, root: str,
                          built_at: dt.datetime | None = None) -> DataFrame:
    return _stored(spark, root, "fct_team_season_stats", Pipeline(spark, root, built_at).stats)


def team_match_log(spark: SparkSession, root: str) -> DataFrame:
    return expand_team_log(warehouse.fct_matches(Pipeline(spark, root).numbered))


def build_warehouse(spark: SparkSession, root: str, built_at: dt.datetime | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Build staging, dimensions and facts in dependency order with one
    build time, then run every declared check on the stored tables.

    The marts read staging rows that are written once and removed at the
    end; the published view ``stg_matches`` reads the landed tables. The
    team-season fact is computed from the stored match fact.
    """
    built_at = built_at or DEFAULT_BUILT_AT
    store = store or warehouse_store(spark, root)
    stg_matches(spark, root, built_at)
    with scratch_folder(spark, "build") as folder:
        _write_marts(Pipeline(spark, root, built_at, scratch=folder).stg, store, built_at)
    return store.read("check_report")


def _write_marts(stg: DataFrame, store: TableStore, built_at: dt.datetime) -> None:
    """Dimensions, facts and check report from stored staging rows."""
    store.write("dim_teams", warehouse.dim_teams(stg, built_at))
    store.write("dim_competitions", warehouse.dim_competitions(stg, built_at))
    store.write("fct_matches", warehouse.fct_matches(stg))
    store.write("fct_team_season_stats",
                warehouse.fct_team_season_stats(store.read("fct_matches"), built_at))
    tables = {name: store.read(name) for name in
              ("dim_teams", "dim_competitions", "fct_matches", "fct_team_season_stats")}
    store.write("check_report", quality.run_checks(tables))


# ---------------------------------------------------------------------------
# Checks and audits
# ---------------------------------------------------------------------------
def _from_staging(spark: SparkSession, root: str, report, season: str | None = None) -> DataFrame:
    """What ``report`` makes of a pipeline that stores staging rows. It is
    computed at once and kept in the checkpoint folder, since the staging rows
    are removed. ``season`` restricts the pipeline to one season, which numbers
    its rows in the same way."""
    with scratch_folder(spark, "staging") as folder:
        p = Pipeline(spark, root, scratch=folder)
        if season is not None:
            p.listed = p.listed.where(F.col("season") == season)
        return report(p).checkpoint()


def run_checks(spark: SparkSession, root: str, model: str | None = None,
               kind: str | None = None) -> DataFrame:
    return _from_staging(spark, root, lambda p: quality.run_checks(p.marts(), model, kind))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(warehouse.fct_matches(Pipeline(spark, root).numbered))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return _from_staging(spark, root, lambda p: quality.check_unique(p.marts()))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return _from_staging(spark, root, lambda p: quality.check_relationships(p.marts()))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(Pipeline(spark, root).results)


def missing_dates(spark: SparkSession, root: str, season: str = "2023/24",
                  league: str | None = None, limit: int | None = None) -> DataFrame:
    return quality.missing_dates(Pipeline(spark, root).standardized, season, league, limit)


def dated_match_count(spark: SparkSession, root: str, season: str = "2023/24",
                      league: str = "Serie A") -> DataFrame:
    return quality.dated_match_count(Pipeline(spark, root).enriched, season, league)


def missing_xg(spark: SparkSession, root: str) -> DataFrame:
    return xg.missing_xg(Pipeline(spark, root).xg_totals)


def matchday_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.matchday_counts(Pipeline(spark, root).enriched)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return _from_staging(spark, root, lambda p: quality.table_profile({"matches": p.enriched_stored, **p.marts()}))


def team_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.team_key_collisions(Pipeline(spark, root).dim_teams)


def teams_in_many_leagues(spark: SparkSession, root: str) -> DataFrame:
    return quality.teams_in_many_leagues(Pipeline(spark, root).standardized)


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------
def league_table(spark: SparkSession, root: str, season: str = "2023/24",
                 competition: str = "Premier League") -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.league_table(p.stats, p.dim_teams, p.dim_competitions, season, competition)


def xg_overperformers(spark: SparkSession, root: str, season: str = "2023/24", k: int = 10) -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.xg_overperformers(p.stats, p.dim_teams, p.dim_competitions, season, k)


def home_advantage(spark: SparkSession, root: str, season: str = "2023/24") -> DataFrame:
    p = Pipeline(spark, root)
    return analytics.home_advantage(p.results, p.dim_competitions, season)


def team_form(spark: SparkSession, root: str, season: str = "2023/24", n: int = 5,
              k: int = 10) -> DataFrame:
    return _from_staging(spark, root, lambda p: analytics.team_form(p.team_log, p.dim_teams, season, n, k), season)


def top_home_scorers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_home_scorers(Pipeline(spark, root).enriched, k)


def average_shots(spark: SparkSession, root: str) -> DataFrame:
    return analytics.average_shots(Pipeline(spark, root).enriched)


def xg_samples(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analytics.xg_samples(Pipeline(spark, root).enriched, k)


def season_stats(spark: SparkSession, root: str, season: str = "2023/24",
                 team_id: str | None = None) -> DataFrame:
    return analytics.season_stats(Pipeline(spark, root).stats, season, team_id)


def all_standings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.all_standings(Pipeline(spark, root).stats)


def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.league_season_summary(Pipeline(spark, root).enriched)


def last_matches_per_team(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analytics.last_matches_per_team(team_match_log(spark, root), n)


def league_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return analytics.league_balance_check(Pipeline(spark, root).stats)


def rolling_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analytics.rolling_form(team_match_log(spark, root), n)


def points_progression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.points_progression(team_match_log(spark, root))


def xg_form(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return analytics.xg_form(warehouse.fct_matches(Pipeline(spark, root).numbered), n)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return analytics.head_to_head(Pipeline(spark, root).results)


def fct_league_tables(spark: SparkSession, root: str) -> DataFrame:
    """Standings after each matchday, stored as a fully rebuilt table."""
    with scratch_folder(spark, "league_tables") as folder:
        return _stored(spark, root, "fct_league_tables",
                       analytics.league_tables(Pipeline(spark, root, scratch=folder).team_log))


def match_features(spark: SparkSession, root: str) -> DataFrame:
    """Features for match prediction, stored as a fully rebuilt table."""
    with scratch_folder(spark, "match_features") as folder:
        return _stored(spark, root, "match_features",
                       prediction.match_features(Pipeline(spark, root, scratch=folder).fct_matches))


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings after every month, from each match's first loaded copy."""
    p = Pipeline(spark, root)
    matches = ingest.dedupe_matches(p.matches_all_formats, ("date", "home_team", "away_team", "result", "league"))
    named = standardize_team_names(matches, p.land.team_aliases)
    return ratings.team_elo_ratings(named.select(
        natural_key("league").alias("competition_id"), F.col("date").alias("match_date"),
        natural_key("home_team").alias("home_team_id"), natural_key("away_team").alias("away_team_id"), "result"))


def bookmaker_accuracy(spark: SparkSession, root: str) -> DataFrame:
    matches = Pipeline(spark, root).matches_all_formats
    return prediction.bookmaker_accuracy(
        ingest.dedupe_matches(matches, ("league", "season", "result", *ingest.ODDS_COLUMNS)))


# ---------------------------------------------------------------------------
# Provider downloads
# ---------------------------------------------------------------------------
def referee_discipline(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return provider.referee_discipline(land.provider_rows, land.league_codes)


def half_time_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return provider.half_time_turnarounds(land.provider_rows, land.league_codes)


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return provider.source_manifest(Landing(spark, root).league_codes)


def missing_provider_files(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return provider.missing_provider_files(land.league_codes, land.provider_rows)


def provider_download_log(spark: SparkSession, root: str) -> DataFrame:
    return provider.provider_download_log(Landing(spark, root).provider_rows)


def provider_score_revisions(spark: SparkSession, root: str) -> DataFrame:
    return provider.provider_score_revisions(Landing(spark, root).provider_rows)


def provider_match_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every provider match and when each held. The history is
    stored with all content columns; later runs work out only files with new
    downloads."""
    store = TableStore(spark, landing_folder(spark, root, "match_history"))
    return history.extend_history(store, Landing(spark, root).provider_rows).select(
        "src_path", F.col("Date").alias("date_text"), F.col("HomeTeam").alias("home_team"), F.col("AwayTeam").alias("away_team"),
        "version", parse_int("FTHG").alias("home_goals"), parse_int("FTAG").alias("away_goals"), F.col("FTR").alias("result"),
        "valid_from", "valid_to", "n_downloads")


# ---------------------------------------------------------------------------
# Files
# ---------------------------------------------------------------------------
def export_match_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the loaded matches as landing-style CSVs (one per league and
    season) and report each file with the rows read back from it."""
    out = out or run_folder(spark, "export")
    files = csv_files.export_match_csv(Pipeline(spark, root).matches, out)
    back = csv_files.read_match_csv(spark, [out])
    # Paths of one file may differ in how they name the file system, not below the folder.
    path = F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))
    name = F.substring_index(path, csv_files.folder_prefix(spark, out), -1)
    counts = back.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    return files.withColumn("name", F.substring_index("path", "/", -2)).join(counts, "name").select("league", "season", "file_stem", "n_rows")


def clean_provider_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean each provider file's latest download into 15-column rows and
    land them as one CSV per league and season (``La_Liga_1718.csv``).

    Expected files that were never downloaded, and downloads whose league
    code is unknown, are stored as a skip report; the rest still land.
    """
    land = Landing(spark, root)
    out = out or run_folder(spark, "provider")
    cleaned = provider.clean_provider_feed(land.provider_rows, land.league_codes)
    store = TableStore(spark, f"{out}/tables")
    store.write("provider_matches", cleaned)
    stored = store.read("provider_matches")
    landable = stored.where(F.col("league").isNotNull()).withColumnRenamed("src_line", "load_seq")
    csv_files.export_match_csv(landable, f"{out}/landing")
    skipped = (provider.missing_provider_files(land.league_codes, land.provider_rows)
               .select(F.col("path"), F.lit("missing").alias("reason"))
               .unionByName(stored.where(F.col("league").isNull()).select(
                   F.col("src_path").alias("path"), F.lit("unknown league code").alias("reason"))
                   .distinct()))
    store.write("skipped_files", skipped)
    return stored


def _fingerprint(*tables: DataFrame) -> str:
    """A digest of all rows of the tables, whatever their order."""
    sums = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha1(repr([tuple(map(str, row)) for row in sums]).encode()).hexdigest()[:16]


def provider_to_warehouse(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    """From the provider's downloads to season statistics.

    Cleans the latest download of each file, lands it as CSV files in league
    folders, loads those, attaches expected goals, builds the warehouse and
    checks it. Files whose league or season is unknown are left out.

    Every step ends by storing a table, and a step whose table is there isn't
    done again: a stopped run goes on where it stopped. Tables belong to one
    state of the landed data (and one build time), so new downloads start anew,
    and running twice over the same data changes nothing.
    """
    built_at = built_at or DEFAULT_BUILT_AT
    land = Landing(spark, root)
    state = _fingerprint(land.provider_rows, land.league_codes, land.xg_rows, land.team_aliases)
    store = TableStore(spark, f"{landing_folder(spark, root, 'provider')}/{state}_{built_at:%Y%m%d%H%M%S}")

    if not store.exists("provider_matches"):
        cleaned = provider.clean_provider_feed(land.provider_rows, land.league_codes)
        store.write("provider_matches", cleaned.dropna(subset=["league", "season"]))
    if not store.exists("landed"):
        landing = f"{store.root}/landing/{uuid.uuid4().hex}"
        files = csv_files.export_match_csv(store.read("provider_matches"), landing, ("src_path", "src_line"), season_file_stem)
        store.write("landed", files.withColumn("folder", F.lit(landing)))
    if not store.exists("load_report"):
        landed = store.read("landed").select("folder").first()
        if landed is None:
            return spark.createDataFrame([], PROVIDER_STATS)
        load_results_folder(spark, landed["folder"], store=store)
    if not store.exists("merge_stats"):
        matches = standardize_team_names(store.read("matches_raw"), land.team_aliases)
        xg_clean = xg.clean_xg_feed(land.xg_rows)
        store.write("matches", xg.enriched_rows(xg.join_xg(matches, xg_clean)))
        store.write("merge_stats", xg.merge_stats(xg.join_totals(matches, xg_clean)))
    warehouse.stg_matches(store.read("matches"), built_at).createOrReplaceTempView("stg_matches")
    if not store.exists("check_report"):
        with scratch_folder(spark, "provider") as scratch:
            _write_marts(materialize(spark.table("stg_matches"), "stg_matches", scratch), store, built_at)
    return store.read("fct_team_season_stats").dropna(subset=["team_id", "season", "competition_id"]).select(
        *[field.split()[0] for field in PROVIDER_STATS.split(", ")])


PROVIDER_STATS = ("team_id string, season string, competition_id string, matches_played bigint, wins bigint, draws bigint, "
                  "losses bigint, total_points bigint, goals_for bigint, goal_difference bigint, xg_for double")


# ---------------------------------------------------------------------------
# Incremental loading and refresh
# ---------------------------------------------------------------------------
def resume_ingest(spark: SparkSession, root: str, folder: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Load landed files not loaded before into the raw table: all of them in
    one scan, or the ``max_files`` that landed first. A stopped run resumes
    where it stopped. Returns the raw table (every committed batch)."""
    from touchline.plans.incremental import RawLoader
    land = Landing(spark, root)
    loader = RawLoader(spark, folder or landing_folder(spark, root, "resume"))
    loader.load(land.landed_files, land.match_rows, max_files)
    return loader.rows()


def refresh_warehouse_incremental(spark: SparkSession, root: str, folder: str | None = None,
                                  built_at: dt.datetime | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Load newly landed files and recompute only the league-seasons that new
    lines, xG records or aliases change. What an earlier, stopped run loaded
    but didn't bring into the warehouse is caught up on.

    Returns the stored team-season key and headline columns, which equal a
    full build's."""
    from touchline.plans.incremental import IncrementalWarehouse
    land = Landing(spark, root)
    inc = IncrementalWarehouse(spark, folder or landing_folder(spark, root, "refresh"), built_at)
    inc.loader.load(land.landed_files, land.match_rows, max_files)
    inc.refresh(xg.clean_xg_feed(land.xg_rows), land.team_aliases)
    store = TableStore(spark, f"{inc.folder}/reports")
    store.write("check_report", quality.run_checks(inc.refresher.tables()))
    return inc.refresher.stats().select("team_id", "season", "competition_id", "matches_played",
                                        "total_points", "goal_difference", "xg_for")


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------
# Files a micro-batch takes in at most, so that the first run over a long
# history is split into batches of bounded size.
FILES_PER_TRIGGER = 1000


def live_league_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the result lines into standings per league, season and team."""
    from touchline.sources.tables import table_path
    from touchline.streaming.live_table import run_live_league_table
    return run_live_league_table(spark, table_path(root, "match_rows"),
                                 Landing(spark, root).team_aliases,
                                 folder or landing_folder(spark, root, "live_table"), FILES_PER_TRIGGER)


def stream_xg_enrichment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream result lines and xG records together into enriched rows."""
    from touchline.sources.tables import table_path
    from touchline.streaming.xg_enrichment import run_stream_xg_enrichment
    return run_stream_xg_enrichment(spark, table_path(root, "match_rows"), table_path(root, "xg_rows"),
                                    Landing(spark, root).team_aliases,
                                    folder or landing_folder(spark, root, "xg_stream"), FILES_PER_TRIGGER)


# ---------------------------------------------------------------------------
# Modelling
# ---------------------------------------------------------------------------
def season_outcome_model(spark: SparkSession, root: str, top_n: int = 4) -> DataFrame:
    """Fit a top-finish model on team-season features; score every row."""
    from touchline.plans.outcome_model import season_outcome_model as fit_and_score
    with scratch_folder(spark, "outcome_model") as scratch:
        return fit_and_score(materialize(Pipeline(spark, root).stats, "season_features", scratch), top_n).checkpoint()
