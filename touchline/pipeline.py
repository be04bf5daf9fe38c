"""The warehouse as a lazily composed chain of DataFrames.

``Pipeline`` reads the landed tables of one folder and exposes every stage
(raw matches, enriched matches, staging, dimensions, facts) as a DataFrame
built on first use. Dimensions and team-season statistics need no numbering in
load order and stay lazy down to the landed tables, so a question about one
season filters the first scan. Match ids and matchdays do need it; what uses
them reads staging rows that are written once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.parsing import STRICT_DATE_FORMATS
from touchline.operators.lookups import standardize_team_names
from touchline.operators.team_log import team_match_log
from touchline.plans import ingest, warehouse, xg
from touchline.session import materialize
from touchline.sources.tables import Landing


class Pipeline:
    def __init__(self, spark: SparkSession, root: str, built_at: dt.datetime | None = None,
                 date_formats=STRICT_DATE_FORMATS, scratch: str | None = None):
        """``scratch`` is the folder for staging rows; by default each
        pipeline gets a new one below the shared checkpoint folder."""
        self.scratch = scratch
        self.spark = spark
        self.root = root
        self.land = Landing(spark, root)
        self.built_at = built_at or warehouse.DEFAULT_BUILT_AT
        self.date_formats = tuple(date_formats)

    # -- loading -----------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        """Typed raw matches (ingest_matches)."""
        return ingest.ingest_matches(self.land.match_rows, self.date_formats)

    @cached_property
    def matches_all_formats(self) -> DataFrame:
        return ingest.ingest_all_date_formats(self.land.match_rows)

    @cached_property
    def xg_clean(self) -> DataFrame:
        return xg.clean_xg_feed(self.land.xg_rows)

    @cached_property
    def standardized(self) -> DataFrame:
        return standardize_team_names(self.matches, self.land.team_aliases)

    @cached_property
    def joined(self) -> DataFrame:
        """Enriched rows with the join's helper columns."""
        return xg.join_xg(self.standardized, self.xg_clean)

    @cached_property
    def xg_totals(self) -> DataFrame:
        """Counts over that join, without its pairs."""
        return xg.join_totals(self.standardized, self.xg_clean)

    @cached_property
    def enriched(self) -> DataFrame:
        return xg.enriched_rows(self.joined)

    @cached_property
    def enriched_stored(self) -> DataFrame:
        """The enriched matches written once, for jobs that read them
        several times."""
        return materialize(self.enriched, "enriched_matches", self.scratch)

    # -- modelling -----------------------------------------------------------
    @cached_property
    def listed(self) -> DataFrame:
        """Matches with their xG as lists, each match once."""
        return xg.with_xg_lists(self.standardized, self.xg_clean)

    @cached_property
    def numbered(self) -> DataFrame:
        """Staging rows, not stored, for jobs that read them once."""
        return warehouse.stg_matches_from_lists(self.listed, self.built_at)

    @cached_property
    def stg(self) -> DataFrame:
        """Staging rows, written once: the numbering and everything below it
        run once per job, however many branches read them, and a lost executor
        costs a re-read instead of a recomputation from the raw lines."""
        return materialize(self.numbered, "stg_matches", self.scratch)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return warehouse.dim_teams(self.standardized, self.built_at)

    @cached_property
    def dim_competitions(self) -> DataFrame:
        return warehouse.dim_competitions(self.standardized, self.built_at)

    @cached_property
    def results(self) -> DataFrame:
        """The match fact without what load order decides."""
        return warehouse.match_results(self.enriched)

    @cached_property
    def stats(self) -> DataFrame:
        return warehouse.fct_team_season_stats(self.results, self.built_at)

    @cached_property
    def fct_matches(self) -> DataFrame:
        return warehouse.fct_matches(self.stg)

    @cached_property
    def team_log(self) -> DataFrame:
        return team_match_log(self.fct_matches)

    def marts(self) -> dict[str, DataFrame]:
        """All marts over the stored staging rows, for jobs that read each of
        them several times."""
        return {
            "dim_teams": warehouse.dim_teams(self.stg, self.built_at),
            "dim_competitions": warehouse.dim_competitions(self.stg, self.built_at),
            "fct_matches": self.fct_matches,
            "fct_team_season_stats": warehouse.fct_team_season_stats(self.fct_matches, self.built_at),
        }
