"""touchline: a Spark warehouse for football results.

Raw result lines and an expected-goals (xG) feed are typed, joined and
modelled into a star schema (staging view, team and competition dimensions,
a match fact and a team-season fact), checked for quality and queried for
standings, form, home advantage and finishing against xG.

Every public function maps DataFrames to DataFrames; jobs in
``touchline.jobs`` read the landed tables from a folder and compose them.
"""

__all__ = ["jobs"]
