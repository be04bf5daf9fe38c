"""Readable keys computed from names, with no lookup tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def natural_key(name) -> Column:
    """``Premier League`` -> ``premier_league``: spaces to ``_``, lower case.

    No trimming; punctuation stays, so distinct names may share a key.
    """
    return F.lower(F.translate(_col(name), " ", "_"))


def _squeeze(c) -> Column:
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def match_id(season, league, matchday, home_team, away_team, rn) -> Column:
    """``202324_testleague_1_alphafc_betatown_1``.

    Season loses its ``/``; league and team names lose their spaces; the six
    parts are joined with ``_`` and lower-cased. Any NULL part gives NULL
    (``concat``, unlike ``concat_ws``, propagates NULL).
    """
    sep = F.lit("_")
    return F.lower(F.concat(
        F.replace(_col(season), F.lit("/"), F.lit("")), sep,
        _squeeze(league), sep,
        _col(matchday).cast("string"), sep,
        _squeeze(home_team), sep,
        _squeeze(away_team), sep,
        _col(rn).cast("string"),
    ))


def league_from_path(path) -> Column:
    """League of a landed file: its folder (before the first ``/``), with
    every ``_`` read as a space."""
    return F.translate(F.substring_index(_col(path), "/", 1), "_", " ")


def season_label(code) -> Column:
    """Provider season code to label: ``1718`` -> ``2017/18``."""
    code = _col(code)
    return F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("/"), F.substring(code, 3, 2))


def season_code(season) -> Column:
    """Season label to the file-name code: ``2017/18`` -> ``1718``."""
    season = _col(season)
    return F.concat(F.substring(season, 3, 2), F.substring(season, 6, 2))


def season_file_stem(league, season) -> Column:
    """File stem with the season spelled out: ``La_Liga_2017-18``; a NULL
    season gives ``_unknown``."""
    season = F.coalesce(F.translate(_col(season), "/", "-"), F.lit("unknown"))
    return F.concat(F.translate(_col(league), " ", "_"), F.lit("_"), season)


def file_stem(league, season) -> Column:
    """Export file stem: ``La_Liga_1718``; a NULL season gives ``_unknown``."""
    return F.concat(
        F.translate(_col(league), " ", "_"), F.lit("_"),
        F.coalesce(season_code(season), F.lit("unknown")),
    )
