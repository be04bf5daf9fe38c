"""The season-outcome model beats the majority class on a held-out season."""

import os

from pyspark.sql import functions as F

from touchline.pipeline import Pipeline
from touchline.plans.outcome_model import season_outcome_model
from touchline.session import materialize


def test_held_out_accuracy_beats_majority_class(spark, data_dir):
    stats = materialize(Pipeline(spark, os.path.join(data_dir, "sf0.01")).stats, "test_features")
    scored = season_outcome_model(stats, top_n=4)
    test = scored.where(F.col("split") == "test")
    summary = test.agg(
        F.avg((F.col("top_finish") == F.col("predicted_top_finish")).cast("double")).alias("acc"),
        F.avg("top_finish").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    assert summary.n > 0
    majority = max(summary.rate, 1 - summary.rate)
    assert summary.acc > majority
    assert scored.count() == stats.where(
        F.col("team_id").isNotNull() & F.col("season").isNotNull()
        & F.col("competition_id").isNotNull()).count()
