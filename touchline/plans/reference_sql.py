"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is one self-contained query over the landed tables, read as
views under their own names (``match_rows``, ``xg_rows``, ...). The SQL is
written from the rules of each query, independently of the Spark code: the
team-season fact, for instance, is two aggregates and a full outer join
where the Spark job makes one pass. Tests run both and compare.

Rounding half away from zero is done in integers where the inputs are
integers, so the statement is exact: ``sign(n) * ((2*10^p*|n| + d) //
(2*d)) / 10^p``.
"""

from __future__ import annotations


def rounded_ratio(num: str, den: str, places: int, scale: int = 1) -> str:
    """SQL for ``scale * num / den`` rounded half away from zero, NULL on 0."""
    unit = 10 ** places
    n = f"(({num}) * {scale})" if scale != 1 else f"({num})"
    d = f"({den})"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * ((2 * {unit} * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / {unit} END)")


def _int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(split_part({col}, '.', 1) AS INTEGER) END")


def _dbl(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


def _dmy4(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({col}, '%d/%m/%Y') AS DATE) END")


def _dmy2(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME('20' || substr({col}, 7, 2) || '-' || substr({col}, 4, 2) "
            f"|| '-' || substr({col}, 1, 2), '%Y-%m-%d') AS DATE) END")


def _iso(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({col}, '%Y-%m-%d') AS DATE) END")


def _title(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '''title'':\\s*''') "
            f"THEN regexp_extract({col}, '''title'':\\s*''([^'']*)''', 1) "
            f"WHEN regexp_matches({col}, '''title'':\\s*\"') "
            f"THEN regexp_extract({col}, '''title'':\\s*\"([^\"]*)\"', 1) END")


def _dict_num(col: str, key: str, number: str, typ: str) -> str:
    pattern = f"''{key}'':\\s*''?({number})''?\\s*[,}}]"
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{pattern}', 1), '') AS {typ})"


def _raw(date_sql) -> str:
    counts = ", ".join(f"{_int(c)} AS {c}" for c in (
        "home_goals", "away_goals"))
    shots = ", ".join(f"{_int(c)} AS {c}" for c in (
        "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target"))
    odds = ", ".join(f"{_dbl(c)} AS {c}" for c in ("odds_home", "odds_draw", "odds_away"))
    return (f"SELECT load_seq, src_file, {date_sql('date')} AS date, home_team, away_team, "
            f"{counts}, result, {shots}, {odds}, "
            f"replace(split_part(src_file, '/', 1), '_', ' ') AS league, season FROM match_rows")


BUILT_AT = "TIMESTAMP '2025-01-01 00:00:00'"

def _xg_select(extra: str, source: str) -> str:
    return (
        f"SELECT {extra}CASE WHEN regexp_full_match(datetime, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "THEN TRY_CAST(TRY_STRPTIME(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) END AS date, "
        f"{_title('h')} AS home_team, {_title('a')} AS away_team, "
        f"{_dict_num('goals', 'h', '-?[0-9]+', 'INTEGER')} AS home_goals, "
        f"{_dict_num('goals', 'a', '-?[0-9]+', 'INTEGER')} AS away_goals, "
        f"{_dict_num('xg', 'h', '-?[0-9]*\\.?[0-9]+', 'DOUBLE')} AS home_xg, "
        f"{_dict_num('xg', 'a', '-?[0-9]*\\.?[0-9]+', 'DOUBLE')} AS away_xg, "
        f"league, season FROM {source}")


XG_CLEAN = _xg_select("", "xg_rows")

# The chain shared by the warehouse queries, as CTEs.
CHAIN = f"""WITH raw AS ({_raw(_dmy4)}),
xg AS ({XG_CLEAN}),
std AS (
  SELECT r.* REPLACE (coalesce(ah.team_name, r.home_team) AS home_team,
                      coalesce(aa.team_name, r.away_team) AS away_team)
  FROM raw r
  LEFT JOIN team_aliases ah ON r.home_team = ah.alias
  LEFT JOIN team_aliases aa ON r.away_team = aa.alias),
joined AS (
  SELECT s.*, x.home_xg, x.away_xg, x.home_goals AS home_goals_us, x.away_goals AS away_goals_us,
         x.date IS NOT NULL AS xg_matched
  FROM std s LEFT JOIN xg x
    ON s.date = x.date AND s.home_team = x.home_team AND s.away_team = x.away_team),
enriched AS (
  SELECT load_seq, src_file, date, home_team, away_team, home_goals, away_goals, result,
         home_shots, away_shots, home_shots_on_target, away_shots_on_target,
         odds_home, odds_draw, odds_away, league, season, home_xg, away_xg FROM joined),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY league, season
                               ORDER BY load_seq, home_xg NULLS LAST, away_xg NULLS LAST) AS rn
  FROM enriched),
stg AS (
  SELECT season, league, md AS matchday, home_team, away_team, home_goals, away_goals, result,
         home_shots, away_shots, home_shots_on_target, away_shots_on_target,
         odds_home, odds_draw, odds_away, home_xg, away_xg, date, {BUILT_AT} AS _created_at,
         lower(replace(season, '/', '') || '_' || replace(league, ' ', '') || '_' || md || '_'
               || replace(home_team, ' ', '') || '_' || replace(away_team, ' ', '') || '_' || rn)
           AS match_id
  FROM (SELECT *, CAST((rn + CASE WHEN league = 'Bundesliga' THEN 8 ELSE 9 END)
                       // CASE WHEN league = 'Bundesliga' THEN 9 ELSE 10 END AS INTEGER) AS md
        FROM numbered)),
fct AS (
  SELECT match_id, date AS match_date, season, matchday,
         lower(replace(league, ' ', '_')) AS competition_id,
         lower(replace(home_team, ' ', '_')) AS home_team_id,
         lower(replace(away_team, ' ', '_')) AS away_team_id,
         result, home_goals, away_goals, home_xg, away_xg, home_shots, away_shots,
         home_shots_on_target, away_shots_on_target, odds_home, odds_draw, odds_away, _created_at
  FROM stg),
appear AS (
  SELECT DISTINCT team_name, league, season FROM (
    SELECT home_team AS team_name, league, season FROM stg
    UNION ALL SELECT away_team, league, season FROM stg)),
dim_teams AS (
  SELECT lower(replace(team_name, ' ', '_')) AS team_id, team_name, max(league) AS league,
         max(season) AS last_season, CAST(count(DISTINCT season) AS BIGINT) AS seasons_played,
         {BUILT_AT} AS _created_at
  FROM appear GROUP BY team_name),
dim_competitions AS (
  SELECT lower(replace(league, ' ', '_')) AS competition_id, league AS competition_name,
         CASE league WHEN 'Premier League' THEN 'England' WHEN 'La Liga' THEN 'Spain'
                     WHEN 'Bundesliga' THEN 'Germany' WHEN 'Serie A' THEN 'Italy'
                     WHEN 'Ligue 1' THEN 'France' END AS country,
         {BUILT_AT} AS _created_at
  FROM (SELECT DISTINCT league FROM stg)),
team_log AS (
  SELECT home_team_id AS team_id, 'home' AS side, match_id, match_date, season, matchday,
         competition_id, home_goals AS goals_for, away_goals AS goals_against,
         CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points FROM fct
  UNION ALL
  SELECT away_team_id, 'away', match_id, match_date, season, matchday, competition_id,
         away_goals, home_goals, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM fct)
"""

INGEST_MATCHES_SQL = CHAIN + "SELECT * FROM raw"
CLEAN_XG_FEED_SQL = CHAIN + "SELECT * FROM xg"
ENRICH_MATCHES_XG_SQL = CHAIN + "SELECT * FROM enriched"
STG_MATCHES_SQL = CHAIN + "SELECT * FROM stg"
DIM_TEAMS_SQL = CHAIN + "SELECT * FROM dim_teams"
DIM_COMPETITIONS_SQL = CHAIN + "SELECT * FROM dim_competitions"
FCT_MATCHES_SQL = CHAIN + "SELECT * FROM fct"
TEAM_MATCH_LOG_SQL = CHAIN + "SELECT * FROM team_log"


HOME_ADVANTAGE_SQL = CHAIN + f"""
SELECT competition_name,
       {rounded_ratio('hs', 'hn', 2)} AS avg_home_goals,
       {rounded_ratio('as_', 'an', 2)} AS avg_away_goals,
       {rounded_ratio('hs * an - as_ * hn', 'hn * an', 2)} AS home_advantage,
       {rounded_ratio('hw', 'n', 1, 100)} AS home_win_pct
FROM (SELECT c.competition_name, sum(f.home_goals) AS hs, count(f.home_goals) AS hn,
             sum(f.away_goals) AS as_, count(f.away_goals) AS an,
             count_if(f.result = 'H') AS hw, count(*) AS n
      FROM fct f JOIN dim_competitions c USING (competition_id)
      WHERE f.season = '2023/24' GROUP BY c.competition_name)
ORDER BY home_advantage DESC NULLS LAST, competition_name"""

TOP_HOME_SCORERS_SQL = CHAIN + """
SELECT league, season, home_team AS team, CAST(sum(home_goals) AS BIGINT) AS goals_scored
FROM enriched GROUP BY league, season, home_team
ORDER BY goals_scored DESC NULLS LAST, league, season, team LIMIT 10"""

AVERAGE_SHOTS_SQL = CHAIN + f"""
SELECT league, {rounded_ratio('s', 'n', 1)} AS avg_total_shots
FROM (SELECT league, sum(home_shots + away_shots) AS s, count(home_shots + away_shots) AS n
      FROM enriched GROUP BY league)
ORDER BY avg_total_shots DESC NULLS LAST, league"""

XG_COVERAGE_SQL = CHAIN + f"""
SELECT league, count(*) AS total_matches, count(home_xg) AS with_xg,
       {rounded_ratio('count(home_xg)', 'count(*)', 1, 100)} AS percentage,
       round(avg(home_xg), 2) AS avg_home_xg, round(avg(away_xg), 2) AS avg_away_xg
FROM enriched GROUP BY league"""

XG_SAMPLES_SQL = CHAIN + """
SELECT league, date, home_team, away_team, home_goals, away_goals, home_xg, away_xg
FROM (SELECT *, row_number() OVER (PARTITION BY league ORDER BY load_seq, home_xg, away_xg) AS r
      FROM enriched WHERE home_xg IS NOT NULL)
WHERE r = 1 ORDER BY league LIMIT 5"""


LEAGUE_SEASON_SUMMARY_SQL = CHAIN + f"""
SELECT m.league, m.season, m.matches, coalesce(t.teams, 0) AS teams,
       {rounded_ratio('m.goals', 'm.matches', 2)} AS goals_per_match,
       {rounded_ratio('m.h', 'm.matches', 1, 100)} AS home_win_pct,
       {rounded_ratio('m.d', 'm.matches', 1, 100)} AS draw_pct,
       {rounded_ratio('m.a', 'm.matches', 1, 100)} AS away_win_pct,
       m.first_date, m.last_date
FROM (SELECT league, season, count(*) AS matches,
             sum(coalesce(home_goals, 0)) + sum(coalesce(away_goals, 0)) AS goals,
             count_if(result = 'H') AS h, count_if(result = 'D') AS d, count_if(result = 'A') AS a,
             min(date) AS first_date, max(date) AS last_date
      FROM stg GROUP BY league, season) m
LEFT JOIN (SELECT league, season, count(DISTINCT team_name) AS teams FROM appear
           WHERE team_name IS NOT NULL GROUP BY league, season) t
  ON m.league = t.league AND m.season IS NOT DISTINCT FROM t.season"""


HEAD_TO_HEAD_SQL = CHAIN + """
SELECT competition_id, least(home_team_id, away_team_id) AS team_a,
       greatest(home_team_id, away_team_id) AS team_b, count(*) AS matches,
       count_if(coalesce((home_team_id < away_team_id AND result = 'H')
                         OR (home_team_id > away_team_id AND result = 'A'), FALSE)) AS team_a_wins,
       count_if(coalesce(result = 'D', FALSE)) AS draws,
       count_if(coalesce((home_team_id < away_team_id AND result = 'A')
                         OR (home_team_id > away_team_id AND result = 'H'), FALSE)) AS team_b_wins,
       CAST(sum(CASE WHEN home_team_id < away_team_id THEN coalesce(home_goals, 0)
                     ELSE coalesce(away_goals, 0) END) AS BIGINT) AS team_a_goals,
       CAST(sum(CASE WHEN home_team_id < away_team_id THEN coalesce(away_goals, 0)
                     ELSE coalesce(home_goals, 0) END) AS BIGINT) AS team_b_goals
FROM fct
WHERE competition_id IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  AND home_team_id <> away_team_id
GROUP BY ALL"""

LAST_MATCHES_PER_TEAM_SQL = CHAIN + """
SELECT team_id, CAST(r AS INTEGER) AS recency_rank, match_id, match_date, season, competition_id,
       side, points
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC NULLS LAST,
             matchday DESC NULLS LAST, match_id DESC NULLS LAST, side) AS r
      FROM team_log WHERE team_id IS NOT NULL)
WHERE r <= 5"""

ROLLING_FORM_SQL = CHAIN + """
SELECT team_id, competition_id, season, match_id, match_date, side,
       CAST(count(*) OVER w AS INTEGER) AS form_matches,
       CAST(coalesce(sum(points) OVER w, 0) AS BIGINT) AS form_points
FROM team_log
WHERE team_id IS NOT NULL AND season IS NOT NULL AND competition_id IS NOT NULL
  AND match_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, competition_id, season
             ORDER BY match_date, matchday, match_id, side
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

TEAM_FORM_SQL = CHAIN + f"""
SELECT t.team_name, CAST(sum(l.points) AS BIGINT) AS last_5_points,
       {rounded_ratio('sum(l.points)', 'count(*)', 2)} AS avg_points_per_match
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC NULLS LAST,
             matchday DESC NULLS LAST, match_id DESC NULLS LAST) AS r
      FROM team_log WHERE season = '2023/24') l
JOIN dim_teams t USING (team_id)
WHERE l.r <= 5
GROUP BY t.team_name
ORDER BY last_5_points DESC, t.team_name LIMIT 10"""

MISSING_DATES_SQL = CHAIN + """
SELECT load_seq, league, season, home_team, away_team, home_goals, away_goals, result
FROM enriched WHERE date IS NULL AND season = '2023/24'"""

DATED_MATCH_COUNT_SQL = CHAIN + """
SELECT count(date) AS n FROM enriched WHERE season = '2023/24' AND league = 'Serie A'"""

MISSING_XG_SQL = CHAIN + """
SELECT league, count(*) AS total_rows, count_if(home_xg IS NULL) AS missing_home_xg,
       count_if(away_xg IS NULL) AS missing_away_xg
FROM enriched GROUP BY league"""

MATCHDAY_COUNTS_SQL = CHAIN + """
SELECT season, league, max(matchday) AS total_matchdays FROM stg GROUP BY season, league"""

MERGE_STATS_SQL = CHAIN + f"""
SELECT count(*) AS total, count_if(xg_matched) AS matched, count_if(NOT xg_matched) AS unmatched,
       {rounded_ratio('count_if(xg_matched)', 'count(*)', 1, 100)} AS matched_pct,
       {rounded_ratio('count_if(NOT xg_matched)', 'count(*)', 1, 100)} AS unmatched_pct
FROM joined"""

GOAL_MISMATCHES_SQL = CHAIN + """
SELECT load_seq, league, season, date, home_team, away_team, home_goals, away_goals,
       home_goals_us, away_goals_us
FROM joined
WHERE xg_matched AND (coalesce(home_goals <> home_goals_us, TRUE)
                      OR coalesce(away_goals <> away_goals_us, TRUE))"""

MATCHES_WITHOUT_XG_SQL = CHAIN + """
SELECT load_seq, league, season, date, home_team, away_team FROM joined WHERE NOT xg_matched"""

MATCH_COUNTS_SQL = CHAIN + "SELECT league, season, count(*) AS n FROM raw GROUP BY league, season"

DATE_QUALITY_SQL = CHAIN + f"""
SELECT count(*) AS total, count(date) AS valid, count(*) - count(date) AS invalid,
       {rounded_ratio('count(date)', 'count(*)', 1, 100)} AS valid_pct,
       {rounded_ratio('count(*) - count(date)', 'count(*)', 1, 100)} AS invalid_pct,
       min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT league) AS leagues, count(DISTINCT season) AS seasons
FROM raw"""

RESULT_GOAL_CONFLICTS_SQL = CHAIN + """
SELECT load_seq, league, season, date, home_team, away_team, home_goals, away_goals, result
FROM raw
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND result IN ('H', 'D', 'A')
  AND NOT ((result = 'H' AND home_goals > away_goals) OR (result = 'D' AND home_goals = away_goals)
           OR (result = 'A' AND home_goals < away_goals))"""

_RAW_ALL_FORMATS = _raw(lambda c: f"coalesce({_dmy4(c)}, {_dmy2(c)}, {_iso(c)})")

REPEATED_MATCHES_SQL = f"""
SELECT league, season, date, home_team, away_team, count(*) AS n_rows,
       count(DISTINCT src_file) AS n_files, min(load_seq) AS first_load_seq
FROM ({_RAW_ALL_FORMATS})
GROUP BY league, season, date, home_team, away_team HAVING count(*) > 1"""

DEDUPE_MATCHES_SQL = f"""
SELECT load_seq, src_file, date, home_team, away_team, home_goals, away_goals, result, league, season
FROM (SELECT *, row_number() OVER (PARTITION BY league, season, date, home_team, away_team
                                   ORDER BY load_seq) AS r
      FROM ({_RAW_ALL_FORMATS}))
WHERE r = 1"""

LOAD_REPORT_SQL = """
SELECT replace(split_part(f.path, '/', 1), '_', ' ') AS league, f.path AS file,
       CASE WHEN f.size_bytes = 0 OR f.header IS NULL THEN 'empty'
            WHEN NOT (list_contains(string_split(f.header, ','), 'date')
                      AND list_contains(string_split(f.header, ','), 'home_team')
                      AND list_contains(string_split(f.header, ','), 'away_team')) THEN 'failed'
            ELSE 'loaded' END AS status,
       coalesce(n.n, 0) AS n_rows
FROM landed_files f
LEFT JOIN (SELECT src_file, count(*) AS n FROM match_rows GROUP BY src_file) n ON n.src_file = f.path"""

SOURCE_MANIFEST_SQL = """
SELECT code, league, '20' || substr(s, 1, 2) || '/' || substr(s, 3, 2) AS season,
       s || '/' || code || '.csv' AS path
FROM league_codes,
     (SELECT unnest(['1718', '1819', '1920', '2021', '2122', '2223', '2324', '2425']) AS s)"""

MISSING_PROVIDER_FILES_SQL = f"""
SELECT * FROM ({SOURCE_MANIFEST_SQL}) m
WHERE m.path NOT IN (SELECT DISTINCT src_path FROM provider_rows)"""

PROVIDER_DOWNLOAD_LOG_SQL = """
SELECT src_path, count(*) AS n_downloads, min(downloaded_at) AS first_downloaded_at,
       max(downloaded_at) AS last_downloaded_at,
       arg_max(download_id, (downloaded_at, download_id)) AS latest_download_id,
       arg_max(n, (downloaded_at, download_id)) AS latest_rows, max(n) AS max_rows
FROM (SELECT src_path, download_id, max(downloaded_at) AS downloaded_at,
             count(DISTINCT src_line) AS n
      FROM provider_rows GROUP BY src_path, download_id)
GROUP BY src_path"""

DEDUPE_XG_FEED_SQL = _xg_select(
    "xg_id, fetched_at, ",
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY xg_id ORDER BY fetched_at DESC) AS r "
    "FROM xg_rows) WHERE r = 1)")

POINTS_PROGRESSION_SQL = CHAIN + """
SELECT team_id, competition_id, season, match_id, match_date, side,
       CAST(count(*) OVER w AS INTEGER) AS played,
       CAST(sum(points) OVER w AS BIGINT) AS points,
       CAST(sum(coalesce(goals_for, 0) - coalesce(goals_against, 0)) OVER w AS BIGINT) AS goal_difference
FROM team_log
WHERE team_id IS NOT NULL AND season IS NOT NULL AND competition_id IS NOT NULL
  AND match_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, competition_id, season
             ORDER BY match_date, matchday, match_id, side
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

XG_FORM_SQL = CHAIN + """
SELECT team_id, competition_id, season, match_id, match_date, side,
       CAST(count(*) OVER w AS INTEGER) AS form_matches,
       CAST(coalesce(sum(CASE WHEN xg_for IS NOT NULL THEN 1 ELSE 0 END) OVER w, 0) AS INTEGER)
         AS form_xg_matches,
       coalesce(sum(coalesce(xg_for, 0)) OVER w, 0) AS form_xg_for,
       coalesce(sum(coalesce(xg_against, 0)) OVER w, 0) AS form_xg_against,
       CAST(coalesce(sum(coalesce(goals_for, 0)) OVER w, 0) AS BIGINT) AS form_goals_for,
       CAST(coalesce(sum(coalesce(goals_against, 0)) OVER w, 0) AS BIGINT) AS form_goals_against
FROM (SELECT home_team_id AS team_id, 'home' AS side, match_id, match_date, season, matchday,
             competition_id, home_goals AS goals_for, away_goals AS goals_against,
             home_xg AS xg_for, away_xg AS xg_against FROM fct
      UNION ALL
      SELECT away_team_id, 'away', match_id, match_date, season, matchday, competition_id,
             away_goals, home_goals, away_xg, home_xg FROM fct)
WHERE team_id IS NOT NULL AND season IS NOT NULL AND competition_id IS NOT NULL
  AND match_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, competition_id, season
             ORDER BY match_date, matchday, match_id, side
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

ALIAS_USAGE_SQL = CHAIN + """
SELECT a.alias, a.team_name,
       (SELECT count(*) FROM raw r WHERE r.home_team = a.alias OR r.away_team = a.alias) AS used_rows,
       EXISTS (SELECT 1 FROM xg x WHERE x.home_team = a.team_name OR x.away_team = a.team_name)
         AS target_in_xg
FROM team_aliases a"""

XG_ROWS_WITHOUT_MATCH_SQL = CHAIN + f"""
SELECT f.xg_id, f.fetched_at, f.date, f.home_team, f.away_team, f.league, f.season
FROM ({_xg_select("xg_id, fetched_at, is_result, ", "xg_rows")}) f
WHERE f.is_result = 'True'
  AND NOT EXISTS (SELECT 1 FROM std s WHERE s.date = f.date AND s.home_team = f.home_team
                                        AND s.away_team = f.away_team)"""

PROVIDER_SCORE_REVISIONS_SQL = f"""
SELECT src_path, date_text, home_team, away_team, n_downloads, n_versions,
       {_int("latest['h']")} AS latest_home_goals, {_int("latest['a']")} AS latest_away_goals
FROM (SELECT src_path, Date AS date_text, HomeTeam AS home_team, AwayTeam AS away_team,
             count(DISTINCT download_id) AS n_downloads,
             count(DISTINCT {{'h': FTHG, 'a': FTAG}}) AS n_versions,
             arg_max_null({{'h': FTHG, 'a': FTAG}}, (downloaded_at, download_id)) AS latest
      FROM provider_rows
      WHERE src_path IS NOT NULL AND Date IS NOT NULL AND HomeTeam IS NOT NULL
        AND AwayTeam IS NOT NULL
      GROUP BY src_path, Date, HomeTeam, AwayTeam)
WHERE n_versions > 1"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "ingest_matches": INGEST_MATCHES_SQL,
    "clean_xg_feed": CLEAN_XG_FEED_SQL,
    "enrich_matches_xg": ENRICH_MATCHES_XG_SQL,
    "stg_matches": STG_MATCHES_SQL,
    "dim_teams": DIM_TEAMS_SQL,
    "dim_competitions": DIM_COMPETITIONS_SQL,
    "fct_matches": FCT_MATCHES_SQL,
    "team_match_log": TEAM_MATCH_LOG_SQL,
    "home_advantage": HOME_ADVANTAGE_SQL,
    "top_home_scorers": TOP_HOME_SCORERS_SQL,
    "average_shots": AVERAGE_SHOTS_SQL,
    "xg_coverage": XG_COVERAGE_SQL,
    "xg_samples": XG_SAMPLES_SQL,
    "league_season_summary": LEAGUE_SEASON_SUMMARY_SQL,
    "head_to_head": HEAD_TO_HEAD_SQL,
    "last_matches_per_team": LAST_MATCHES_PER_TEAM_SQL,
    "rolling_form": ROLLING_FORM_SQL,
    "team_form": TEAM_FORM_SQL,
    "missing_dates": MISSING_DATES_SQL,
    "dated_match_count": DATED_MATCH_COUNT_SQL,
    "missing_xg": MISSING_XG_SQL,
    "matchday_counts": MATCHDAY_COUNTS_SQL,
    "merge_stats": MERGE_STATS_SQL,
    "goal_mismatches": GOAL_MISMATCHES_SQL,
    "matches_without_xg": MATCHES_WITHOUT_XG_SQL,
    "match_counts": MATCH_COUNTS_SQL,
    "date_quality": DATE_QUALITY_SQL,
    "result_goal_conflicts": RESULT_GOAL_CONFLICTS_SQL,
    "repeated_matches": REPEATED_MATCHES_SQL,
    "dedupe_matches": DEDUPE_MATCHES_SQL,
    "load_report": LOAD_REPORT_SQL,
    "source_manifest": SOURCE_MANIFEST_SQL,
    "missing_provider_files": MISSING_PROVIDER_FILES_SQL,
    "provider_download_log": PROVIDER_DOWNLOAD_LOG_SQL,
    "dedupe_xg_feed": DEDUPE_XG_FEED_SQL,
    "points_progression": POINTS_PROGRESSION_SQL,
    "xg_form": XG_FORM_SQL,
    "alias_usage": ALIAS_USAGE_SQL,
    "xg_rows_without_match": XG_ROWS_WITHOUT_MATCH_SQL,
    "provider_score_revisions": PROVIDER_SCORE_REVISIONS_SQL,
}
