"""Links between loaded matches and expected-goals records, by id.

The feed has no match id of the results side, and dates some late kick-offs a
day later. A record is therefore looked up under its own date and under the day
before, in one join, and the closer date wins. Matches are first reduced to one
owner per date and teams, so the join never multiplies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["date", "home_team", "away_team"]


def match_crosswalk(matches: DataFrame, records: DataFrame) -> DataFrame:
    """For each match, the record that describes it best, if any.

    ``matches`` are de-duplicated matches under the feed's team names and
    ``records`` one row per ``xg_id``. Of matches with equal date and teams, the
    first loaded one takes the records. Of several records, one of the same
    day comes first, then one with the match's score, then the lowest id. No
    record is linked twice. ``candidates`` counts the records a match had.
    """
    score = F.struct("home_goals", "away_goals")
    owners = matches.dropna(subset=KEY).groupBy(*KEY).agg(
        F.min("load_seq").alias("load_seq"), F.min_by(score, "load_seq").alias("score"))
    places = F.array(*[F.struct(F.date_sub("date", late).alias("date"), F.lit(late).alias("days_late")) for late in (0, 1)])
    placed = records.select("xg_id", "home_team", "away_team", "home_xg", "away_xg", score.alias("told"), F.inline(places))
    found = placed.join(owners, KEY).withColumn("other_score", ~F.coalesce(
        (F.col("told.home_goals") == F.col("score.home_goals")) & (F.col("told.away_goals") == F.col("score.away_goals")), F.lit(False)))
    link = F.struct("days_late", "other_score", "xg_id", "load_seq", "home_xg", "away_xg")
    owned = found.groupBy("xg_id").agg(F.min_by(link, "days_late").alias("link")).select("link.*")
    best = owned.groupBy("load_seq").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min_by(F.struct("xg_id", "days_late", "home_xg", "away_xg"), F.struct("days_late", "other_score", "xg_id")).alias("best"))
    return matches.select("load_seq").join(best, "load_seq", "left").select(
        "load_seq", "best.xg_id", "best.days_late", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "best.home_xg", "best.away_xg")
