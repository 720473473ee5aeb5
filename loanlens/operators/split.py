"""Seeded, class-stratified holdout splits and cross-validation folds.

Rows are ordered within their class by a seeded hash of the key, so the
assignment depends only on the seed and the keys, never on partitioning or
row order.  A split is a cut in that order.  Rows are counted per class and
top bits of the hash, which tells the bucket that holds a cut; only that
bucket is sorted to find the row.  The rows themselves are then compared with
the few cut points where they are, and never move.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASH_BITS = 16


def _hash(key: str, seed: int) -> Column:
    """The hash with its highest bit turned, so that signed order is the order of the unsigned hash."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseXOR(F.lit(-1 << 63))


def cut_points(df: DataFrame, ranks: dict, label: str, key: str, seed: int) -> dict:
    """The rows at the given ranks of each class: {(class, rank): (hash, key)}."""
    spark, h = df.sparkSession, _hash(key, seed)
    rows = df.select(label, F.col(key).alias("_key"), h.alias("_h"), F.shiftright(h, 64 - HASH_BITS).cast("int").alias("_b"))
    sizes = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wanted = spark.createDataFrame([(c, r) for c, rs in ranks.items() for r in rs],
                                   f"{label} {df.schema[label].dataType.simpleString()}, _rank long")
    held = (sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(F.broadcast(wanted), label)
            .where((F.col("_off") < F.col("_rank")) & (F.col("_rank") <= F.col("_off") + F.col("_n")))
            .select(label, "_b", "_rank", (F.col("_rank") - F.col("_off")).alias("_place")))
    inside = Window.partitionBy(label, "_b").orderBy("_h", "_key")
    found = (rows.join(F.broadcast(held.select(label, "_b").distinct()), [label, "_b"]).withColumn("_place", F.row_number().over(inside))
             .join(F.broadcast(held), [label, "_b", "_place"]))
    return {(r[label], r["_rank"]): (r["_h"], r["_key"]) for r in found.select(label, "_rank", "_h", "_key").collect()}


def cuts_passed(df: DataFrame, ranks: dict, label: str, key: str, seed: int) -> Column:
    """How many of its class's cuts a row lies beyond, a cut at rank 0 included."""
    at = cut_points(df, {c: sorted({r for r in rs if r}) for c, rs in ranks.items()}, label, key, seed)
    h, passed = _hash(key, seed), F.lit(0)
    for c, rs in ranks.items():
        beyond = F.lit(0)
        for r in rs:
            cut_h, cut_key = at[c, r] if r else (None, None)
            beyond += ((h > cut_h) | ((h == cut_h) & (F.col(key) > F.lit(cut_key)))).cast("int") if r else F.lit(1)
        passed = F.when(F.col(label) == F.lit(c), beyond).otherwise(passed)
    return passed


def class_sizes(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_sizes(class_rows: dict, test: float) -> dict:
    """Per class floor(test * c), plus one for the largest remainders until the
    total holdout is ceil(test * n)."""
    share = Fraction(str(test))
    exact = {k: share * c for k, c in class_rows.items()}
    sizes = {k: int(v.numerator // v.denominator) for k, v in exact.items()}
    total = share * sum(class_rows.values())
    target = -(-total.numerator // total.denominator)
    order = sorted(exact, key=lambda k: (-(exact[k] - sizes[k]), str(k)))
    for k in order[: target - sum(sizes.values())]:
        sizes[k] += 1
    return sizes


def stratified_split(spark: SparkSession, df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR",
                     test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' or 'holdout' with a per-class holdout share of ``test``.

    ``df`` is read three times more for its label and key, so it should be a
    stored table.  Rows that repeat a key stay on one side.
    """
    labelled = df.where(F.col(label).isNotNull())
    cuts = {c: [n] for c, n in holdout_sizes(class_sizes(labelled, label), test).items()}
    return labelled.withColumn("split", F.when(cuts_passed(labelled, cuts, label, key, seed) == 0, "holdout").otherwise("train"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "TARGET", key: str = "SK_ID_CURR",
                     seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1; per class, fold sizes differ by at most one.  ``df`` should be a stored table, as above."""
    labelled = df.where(F.col(label).isNotNull())
    cuts = {c: [n * f // k for f in range(1, k)] for c, n in class_sizes(labelled, label).items()}
    return labelled.withColumn("fold", cuts_passed(labelled, cuts, label, key, seed))
