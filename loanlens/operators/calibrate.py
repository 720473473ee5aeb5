"""Turn scores into default probabilities that keep the order of applicants (isotonic regression)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import count_where
from loanlens.session import ship_package

SLICES = 4096
# Neighbouring slices are pooled in one run until it has about this many distinct scores.
RUN_SCORES = 100_000


def pool(scored, defaults) -> list[int]:
    """For each entry, in order of score, the position of the first entry of its block.

    Neighbouring blocks are pooled while the default rate doesn't rise from
    one to the next.  Rates are compared as whole numbers, thus exactly.
    """
    blocks: list[list[int]] = []
    for at, (n, d) in enumerate(zip(scored, defaults)):
        first, n, d = at, int(n), int(d)
        while blocks and blocks[-1][2] * n >= d * blocks[-1][1]:
            first, more, bad = blocks.pop()
            n, d = n + more, d + bad
        blocks.append([first, n, d])
    ends = [b[0] for b in blocks[1:]] + [len(scored)]
    return [b[0] for b, end in zip(blocks, ends) for _ in range(b[0], end)]


def _pool_run(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("probability", ignore_index=True)
    rows["block"] = rows["probability"].to_numpy()[pool(rows["scored"], rows["defaults"])]
    return rows.drop(columns="run")


def _pool_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("block", ignore_index=True)
    whole = rows.groupby(pool(rows["n"], rows["d"]))[["n", "d"]].transform("sum")
    return rows[["model_version", "block"]].assign(calibrated=whole["d"] / whole["n"])


def isotonic_calibration(scored: DataFrame, run_scores: int = RUN_SCORES) -> DataFrame:
    """Per model version and distinct probability, the never falling default rate closest to the outcomes.

    ``scored`` holds gradable lines.  Runs of neighbouring scores are pooled
    by themselves, then the blocks of all runs; what is pooled in a run stays
    together in the whole, so the result is exact.  A run of n lines leaves at
    most about n^(2/3) blocks, as their rates rise and are ratios of whole
    numbers that add up to n; that is what one task per version gets.
    """
    ship_package(scored.sparkSession)
    part = F.floor(F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0)) * SLICES)
    points = scored.groupBy("model_version", "probability").agg(
        F.count(F.lit(1)).alias("scored"), count_where(F.col("TARGET") == 1).alias("defaults")).withColumn("slice", part)
    before = Window.partitionBy("model_version").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    scores_before = F.coalesce(F.sum("scores").over(before), F.lit(0))
    runs = (points.groupBy("model_version", "slice").agg(F.count(F.lit(1)).alias("scores"))
            .select("model_version", "slice", F.floor(scores_before / run_scores).alias("run")))
    pooled = (points.join(F.broadcast(runs), ["model_version", "slice"]).drop("slice").groupBy("model_version", "run").applyInPandas(
        _pool_run, "model_version string, probability double, scored long, defaults long, block double"))
    blocks = pooled.groupBy("model_version", "block").agg(F.sum("scored").alias("n"), F.sum("defaults").alias("d"))
    rates = blocks.groupBy("model_version").applyInPandas(_pool_blocks, "model_version string, block double, calibrated double")
    return pooled.join(rates, ["model_version", "block"]).select("model_version", "probability", "scored", "defaults", "calibrated")
