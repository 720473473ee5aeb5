"""Evaluate scored tables: ranking quality, confusion cells, curves, thresholds.

Every operator takes any table of (group columns, label, probability), so
the same code grades a model's holdout scores and a production score log.
A row is predicted positive when its probability is at least the threshold.

Ranking metrics need, for each distinct score, the number of rows scored
below it.  A single global window would put every row in one task, so
``score_cdf`` compacts rows to distinct scores, splits the score range into
buckets, runs the running sum inside each bucket, and adds per-bucket
offsets from a table that has at most ``buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import count_where, safe_div

GRID_POINTS = 100


def usable(scored: DataFrame, score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Lines that can be graded: repeated identical lines once, score and label known."""
    return scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).dropDuplicates()


def score_cdf(scored: DataFrame, groups: list[str], score: str = "probability", label: str = "TARGET",
              buckets: int = 65536) -> DataFrame:
    """Per group and distinct score: positives and negatives at that score, those
    strictly below it, and the group totals P and N.  Scores lie in [0, 1]."""
    per = scored.groupBy(*groups, score).agg(
        count_where(F.col(label) == 1).alias("pos"), count_where(F.col(label) == 0).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per = per.withColumn("_b", bucket)
    totals = per.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, "_b",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_neg_off"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    joined = per.join(offsets, [*groups, "_b"])
    inside = Window.partitionBy(*groups, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *groups, score, "pos", "neg",
        (F.col("_pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "P", "N")


def roc_auc(scored: DataFrame, groups: list[str], score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Exact area under the ROC curve per group; tied pairs count one half."""
    cdf = score_cdf(scored, groups, score, label)
    wins = F.sum(F.col("pos").cast("double") * F.col("neg_below") + F.lit(0.5) * F.col("pos") * F.col("neg"))
    agg = cdf.groupBy(*groups).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                                   wins.alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*groups, "positives", "negatives", auc.alias("auc"))


def confusion(scored: DataFrame, groups: list[str], threshold: float = 0.5, score: str = "probability",
              label: str = "TARGET") -> DataFrame:
    pred = F.col(score) >= threshold
    y = F.col(label)
    return scored.groupBy(*groups).agg(
        count_where(~pred & (y == 0)).alias("tn"), count_where(pred & (y == 0)).alias("fp"),
        count_where(~pred & (y == 1)).alias("fn"), count_where(pred & (y == 1)).alias("tp"))


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def classification_report(scored: DataFrame, groups: list[str], threshold: float = 0.5,
                          score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.
    Undefined ratios are 0."""
    cm = confusion(scored, groups, threshold, score, label)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    base = cm.select(*groups, p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                     (F.col("tp") + F.col("fn")).alias("s1"), (F.col("tn") + F.col("fp")).alias("s0"),
                     (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
                     ratio(tp + tn, tn + fp + fn + tp).alias("acc"))
    f0, f1 = _f1(F.col("p0"), F.col("r0")), _f1(F.col("p1"), F.col("r1"))
    s0, s1, n = F.col("s0").cast("double"), F.col("s1").cast("double"), F.col("n").cast("double")

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def wmean(a, b):
        return ratio(a * s0 + b * s1, n)

    entries = F.array(
        entry("0", F.col("p0"), F.col("r0"), f0, F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), f1, F.col("s1")),
        entry("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (f0 + f1) / 2,
              F.col("n")),
        entry("weighted avg", wmean(F.col("p0"), F.col("p1")), wmean(F.col("r0"), F.col("r1")), wmean(f0, f1),
              F.col("n")))
    return base.select(*groups, F.inline(entries))


def pr_curve(scored: DataFrame, groups: list[str], score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Precision, recall and F1 at every distinct score used as the threshold."""
    cdf = score_cdf(scored, groups, score, label)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    out = cdf.select(*groups, F.col(score).alias("threshold"), tp.alias("tp"), fp.alias("fp"), "P")
    precision = safe_div("tp", F.col("tp") + F.col("fp"))
    recall = safe_div("tp", "P")
    return out.select(*groups, "threshold", "tp", "fp", precision.alias("precision"), recall.alias("recall"),
                      _f1(precision, recall).alias("f1"))


def best_f1(curve: DataFrame, groups: list[str]) -> DataFrame:
    """The threshold with the highest F1 per group; the lowest threshold wins ties."""
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.coalesce(F.col("f1"), F.lit(-1.0)), -F.col("threshold")))
    return curve.groupBy(*groups).agg(best.alias("b")).select(*groups, "b.*")


def grid_threshold(i) -> F.Column:
    """Threshold number i of the evenly spaced grid, i * (1/99)."""
    return F.col(i).cast("double") * F.lit(1.0 / (GRID_POINTS - 1)) if isinstance(i, str) else i


def _grid_index(score: F.Column) -> F.Column:
    """The last grid index whose threshold is <= score (-1 below the grid)."""
    step = F.lit(1.0 / (GRID_POINTS - 1))
    i0 = F.least(F.greatest(F.floor(score * (GRID_POINTS - 1)), F.lit(0)), F.lit(GRID_POINTS - 1)).cast("int")
    up = F.when((i0 < GRID_POINTS - 1) & ((i0 + 1).cast("double") * step <= score), i0 + 1)
    down = F.when(i0.cast("double") * step > score, i0 - 1)
    return F.coalesce(up, down, i0)


def cost_curve(spark: SparkSession, scored: DataFrame, groups: list[str], fn_cost: int = 5, fp_cost: int = 1,
               score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Business cost fn_cost * FN + fp_cost * FP at 100 evenly spaced thresholds.

    Rows are first counted per grid cell (at most 100 cells per group), so
    the sweep over thresholds never touches the scored rows again.
    """
    cells = scored.groupBy(*groups, _grid_index(F.col(score)).alias("cell")).agg(
        count_where(F.col(label) == 1).alias("pos"), count_where(F.col(label) == 0).alias("neg"))
    grid = spark.range(GRID_POINTS).select(F.col("id").cast("int").alias("i"))
    keys = cells.select(*groups).distinct()
    full = keys.crossJoin(F.broadcast(grid)).join(
        cells.withColumnRenamed("cell", "i"), [*groups, "i"], "left").fillna(0, ["pos", "neg"])
    below = Window.partitionBy(*groups).orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    below_neg = F.coalesce(F.sum("neg").over(below), F.lit(0))
    # cells below the grid (index -1) hold scores under every threshold
    under = cells.where(F.col("cell") < 0).groupBy(*groups).agg(F.sum("pos").alias("upos"),
                                                                 F.sum("neg").alias("uneg"))
    out = full.join(under, list(groups), "left").fillna(0, ["upos", "uneg"]).select(
        *groups, "i",
        (F.coalesce(F.sum("pos").over(below), F.lit(0)) + F.col("upos")).alias("fn"),
        (F.sum("neg").over(whole) - below_neg).alias("fp"))
    return out.select(*groups, F.col("i").cast("int").alias("i"), grid_threshold("i").alias("threshold"),
                      F.col("fn").cast("bigint").alias("fn"), F.col("fp").cast("bigint").alias("fp"),
                      (F.col("fn") * fn_cost + F.col("fp") * fp_cost).cast("bigint").alias("cost"))


def best_cost(curve: DataFrame, groups: list[str]) -> DataFrame:
    """The grid threshold of lowest cost per group; the lowest threshold wins ties."""
    best = F.min_by(F.struct("i", "threshold", "fn", "fp", "cost"), F.struct("cost", "i"))
    return curve.groupBy(*groups).agg(best.alias("b")).select(*groups, "b.*")


def threshold_report(spark: SparkSession, scored: DataFrame, fn_cost: int = 5, fp_cost: int = 1,
                     score: str = "probability", label: str = "TARGET") -> DataFrame:
    """Confusion cells, precision, recall, F1 and cost at 0.5 and at the thresholds of best F1 and lowest cost."""
    one = scored.select(F.lit(1).alias("g"), score, label)
    f1 = best_f1(pr_curve(one, ["g"], score, label), ["g"]).first()
    cost = best_cost(cost_curve(spark, one, ["g"], fn_cost, fp_cost, score, label), ["g"]).first()
    rules = [("default", 0.5)] + [(name, best.threshold) for name, best in (("best_f1", f1), ("best_cost", cost)) if best]
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(float(t)).alias("threshold")) for r, t in rules]))
    positive, y = F.col(score) >= F.col("at.threshold"), F.col(label)
    cells = one.withColumn("at", each).groupBy("at.rule", "at.threshold").agg(
        count_where(~positive & (y == 0)).alias("tn"), count_where(positive & (y == 0)).alias("fp"),
        count_where(~positive & (y == 1)).alias("fn"), count_where(positive & (y == 1)).alias("tp"))
    precision = F.coalesce(safe_div("tp", F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(safe_div("tp", F.col("tp") + F.col("fn")), F.lit(0.0))
    return cells.select("rule", "threshold", "tn", "fp", "fn", "tp", precision.alias("precision"), recall.alias("recall"),
                        _f1(precision, recall).alias("f1"), (F.col("fn") * fn_cost + F.col("fp") * fp_cost).alias("cost"))
