"""A points scorecard: columns cut into bins, each of which adds points to an applicant's score."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import count_where
from loanlens.operators.drift import cuts_below, decile_cuts
from loanlens.operators.profile import long_values, numeric_columns, text_columns
from loanlens.session import new_path

NOT_INPUTS = ("SK_ID_CURR", "TARGET")
# Columns that tell less than this about the outcome get no points, nor do those that would mostly memorize applicants.
MIN_INFORMATION = 0.02
MAX_BINS = 100
# Twenty points double the odds of repayment.
POINTS_PER_LOG_ODDS = 20 / math.log(2)


def place(app: DataFrame, cuts: DataFrame, ids: list[str]) -> DataFrame:
    """(ids..., column_name, part, level, v): the bin of each value; ``part`` is 'null', '#' and a number, or '=' and a text."""
    numbers, texts = numeric_columns(app, NOT_INPUTS), text_columns(app, NOT_INPUTS)
    binned = long_values(app, numbers, ids).join(F.broadcast(cuts), "column_name", "left").select(
        *ids, "column_name", F.when(F.col("v").isNotNull(), F.concat(F.lit("#"), cuts_below() + 1)).alias("part"),
        F.lit(None).cast("string").alias("level"), "v")
    named = long_values(app, texts, ids, "string").select(
        *ids, "column_name", F.concat(F.lit("="), "v").alias("part"), F.col("v").alias("level"), F.lit(None).cast("double").alias("v"))
    return binned.union(named).withColumn("part", F.coalesce("part", F.lit("null")))


def weigh(app: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per column and bin: outcomes, weight of evidence (higher is safer) and the column's information value."""
    counts = place(app, cuts, ["TARGET"]).groupBy("column_name", "part", "level").agg(
        F.max("v").alias("upper"), count_where(F.col("TARGET") == 0).alias("good"), count_where(F.col("TARGET") == 1).alias("bad"))
    totals = app.agg(count_where(F.col("TARGET") == 0).alias("G"), count_where(F.col("TARGET") == 1).alias("B"))
    woe = F.ln(((F.col("good") + 0.5) / (F.col("G") + 0.5)) / ((F.col("bad") + 0.5) / (F.col("B") + 0.5)))
    gain = (F.try_divide(F.col("good").cast("double"), "G") - F.try_divide(F.col("bad").cast("double"), "B")) * F.col("woe")
    column = Window.partitionBy("column_name")
    number = F.row_number().over(Window.partitionBy("column_name", F.col("part") == "null").orderBy("upper", "level"))
    return counts.crossJoin(F.broadcast(totals)).withColumn("woe", woe).select(
        "column_name", "part", F.when(F.col("part") == "null", 0).otherwise(number).alias("bin"), "level", "upper", "good", "bad", "woe",
        F.sum(gain).over(column).alias("iv"), F.count(F.lit(1)).over(column).alias("_bins"))


def fit_scorecard(app: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The card of labelled applicants, and the cuts of its numeric columns.

    A logistic regression on the weights of evidence shares out the points, so
    that columns which say the same aren't counted twice.  Its coefficients
    may not change sign: a safer bin never has fewer points.  Without a
    telling column, or with one outcome only, no bin has points.
    """
    spark = app.sparkSession
    path = new_path(spark, "scorecard-fit")
    decile_cuts(long_values(app, numeric_columns(app, NOT_INPUTS))).write.parquet(f"{path}/cuts")
    cuts = spark.read.parquet(f"{path}/cuts")
    weigh(app, cuts).write.parquet(f"{path}/bins")
    bins = spark.read.parquet(f"{path}/bins")
    telling = bins.where((F.col("iv") >= MIN_INFORMATION) & (F.col("_bins") <= MAX_BINS))
    names = sorted(r.column_name for r in telling.select("column_name").distinct().collect())
    factors = []
    if names:
        rows = place(app, cuts, ["SK_ID_CURR", "TARGET"]).join(F.broadcast(telling.select("column_name", "part", "woe")), ["column_name", "part"])
        rows.groupBy("SK_ID_CURR", "TARGET").pivot("column_name", names).agg(F.avg("woe")).write.parquet(f"{path}/evidence")
        evidence = VectorAssembler(inputCols=names, outputCol="features").transform(spark.read.parquet(f"{path}/evidence"))
        learner = LogisticRegression(labelCol="TARGET", regParam=0.001, standardization=False,
                                     upperBoundsOnCoefficients=DenseMatrix(1, len(names), [0.0] * len(names)))
        factors = [(n, -float(c) * POINTS_PER_LOG_ODDS) for n, c in zip(names, learner.fit(evidence).coefficients)]
    weights = spark.createDataFrame(factors, "column_name string, _factor double")
    card = bins.join(F.broadcast(weights), "column_name", "left").withColumn("points", F.col("woe") * F.col("_factor"))
    return card.drop("_bins", "_factor"), cuts


def score_with_card(app: DataFrame, card: DataFrame, cuts: DataFrame, ids: list[str]) -> DataFrame:
    """``ids`` and ``points``: the sum over an applicant's bins; a text that the card doesn't know adds nothing."""
    worth = card.where(F.col("points").isNotNull()).select("column_name", "part", "points")
    return place(app, cuts, ids).join(worth, ["column_name", "part"], "left").groupBy(*ids).agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
