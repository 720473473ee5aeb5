"""The job that fits, assesses and saves a points scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import evaluate, scorecard, split
from loanlens.session import run_path
from loanlens.sources.tables import read_table

CARD_COLUMNS = ["column_name", "bin", "level", "upper", "good", "bad", "woe", "iv", "points"]


def train_scorecard(spark: SparkSession, app: DataFrame, path: str) -> DataFrame:
    """Save a card of all labelled applicants below ``path``, with the AUC that one of four fifths has on the rest.

    ``card`` and ``cuts`` are what ``score_with_card`` needs; ``holdout`` holds the AUC.
    """
    parts = split.stratified_split(spark, app, test=0.2, seed=42)
    train, rest = (parts.where(F.col("split") == s).select(*app.columns) for s in ("train", "holdout"))
    scored = scorecard.score_with_card(rest, *scorecard.fit_scorecard(train), ["SK_ID_CURR", "TARGET"])
    # the AUC wants higher scores for defaults, and scores from 0 to 1
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("points") / scorecard.POINTS_PER_LOG_ODDS))
    evaluate.roc_auc(scored.select(F.lit("holdout").alias("part"), risk.alias("probability"), "TARGET"), ["part"]).write.parquet(f"{path}/holdout")
    card, cuts = scorecard.fit_scorecard(app)
    card.write.parquet(f"{path}/card")
    cuts.write.parquet(f"{path}/cuts")
    return spark.read.parquet(f"{path}/card")


def scorecard_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins, weights of evidence and points of every application column."""
    app = read_table(spark, data_dir, "application_train").where(F.col("TARGET").isNotNull())
    return train_scorecard(spark, app, run_path(spark, data_dir, "scorecard")).select(*CARD_COLUMNS)
