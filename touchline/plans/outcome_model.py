"""Learning season outcomes from team-season features.

The label is a top finish (a final position up to ``top_n`` in the
competition-season standings). Features are per-match rates of goals, xG,
shots and accuracy - what a team produced, not the points that decide the
position. Training uses Spark ML's logistic regression, whose gradient is
a distributed aggregate over the partitions of the feature table; the
latest season is held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.analytics import all_standings

FEATURES = ["goals_for_per_match", "goals_against_per_match", "xg_for_per_match",
            "xg_against_per_match", "shots_per_match", "shots_against_per_match",
            "shot_accuracy", "home_share"]


def season_features(stats: DataFrame, top_n: int = 4) -> DataFrame:
    """One row per team-season with features and the top-finish label."""
    positions = all_standings(stats).select("competition_id", "season", "team_id", "position")
    c = F.col
    mp = c("matches_played").cast("double")
    feats = stats.join(positions, ["competition_id", "season", "team_id"]).select(
        "team_id", "season", "competition_id", "position",
        (c("goals_for") / mp).alias("goals_for_per_match"),
        (c("goals_against") / mp).alias("goals_against_per_match"),
        (c("xg_for") / mp).alias("xg_for_per_match"),
        (c("xg_against") / mp).alias("xg_against_per_match"),
        (c("shots_for") / mp).alias("shots_per_match"),
        (c("shots_against") / mp).alias("shots_against_per_match"),
        F.coalesce(c("shot_accuracy_pct") / 100.0, F.lit(0.0)).alias("shot_accuracy"),
        (c("home_matches") / mp).alias("home_share"),
        (c("position") <= top_n).cast("double").alias("top_finish"))
    return feats


def season_outcome_model(stats: DataFrame, top_n: int = 4, holdout_season: str | None = None) -> DataFrame:
    """Fit on every season but the held-out one (the latest by default) and
    score all team-seasons: probability of a top finish, predicted label and
    which split the row belongs to."""
    feats = season_features(stats, top_n)
    if holdout_season is None:
        holdout_season = feats.agg(F.max("season")).first()[0]
    is_test = F.col("season") == F.lit(holdout_season)
    train = feats.where(~is_test)
    model = MLPipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="top_finish", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "team_id", "season", "competition_id", "position",
        F.col("top_finish").cast("int").alias("top_finish"),
        vector_to_array("probability").getItem(1).alias("top_finish_probability"),
        F.col("prediction").cast("int").alias("predicted_top_finish"),
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))
