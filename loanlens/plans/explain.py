"""Feature attributions of the saved boosted-tree model, reason codes and
recommendations per applicant.

Attributions are exact path-dependent Shapley values of each tree's output
(Lundberg, Erion and Lee, 2018): the value of a coalition S is the tree's
expected output when features in S follow the applicant and the others
split by the training cover of each branch.  For one leaf that value is
v * prod_{j on path} (o_j if j in S else z_j), where o_j says whether the
applicant follows the leaf's branches on feature j and z_j is the product
of the cover shares of those branches, so each leaf's Shapley values
follow from the coefficients of prod_j (z_j + o_j t).  They depend on the
applicant only through the o_j, so each leaf gets a table of its
contributions for every pattern of followed branches.  The tables are
shipped to the executors with the task, where each Arrow batch of
applicants is looked up in them as NumPy arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import risk_band
from loanlens.operators import decide
from loanlens.plans import features as feat
from loanlens.plans import model as mdl
from loanlens.session import run_path, ship_package
from loanlens.sources.tables import read_table


def load_trees(spark: SparkSession, bundle: mdl.ModelBundle, bundle_path: str) -> list[dict]:
    """Tree structures of the saved booster, from MLlib's stored node table.

    Each tree is a dict of arrays indexed by node id (left, right, feature,
    threshold, value, cover) plus its weight.  The node table has one row
    per tree node, so its size is bounded by the model, not the data.
    """
    gbt = bundle.pipeline.stages[-1]
    stage_dir = f"{bundle_path}/pipeline/stages/{len(bundle.pipeline.stages) - 1}_{gbt.uid}"
    nodes = spark.read.parquet(f"{stage_dir}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").toPandas()
    weights = list(gbt.treeWeights)
    trees = []
    for tid in range(len(weights)):
        t = nodes[nodes.treeID == tid].sort_values("id")
        n = int(t.id.max()) + 1
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in t.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            value[i] = float(r.prediction)
            cover[i] = float(r.rawCount) if r.rawCount else float(r.impurityStats[0])
            if left[i] >= 0:
                feature[i] = int(r.featureIndex)
                threshold[i] = float(r.leftCategoriesOrThreshold[0])
        trees.append({"left": left, "right": right, "feature": feature, "threshold": threshold,
                      "value": value, "cover": cover, "weight": float(weights[tid]), "root": int(t.id.min())})
    return trees


def _leaf_paths(tree: dict):
    """(leaf value, [(feature, threshold, goes_left, cover share)]) for every leaf."""
    out = []
    stack = [(tree["root"], [])]
    while stack:
        node, path = stack.pop()
        left, right = tree["left"][node], tree["right"][node]
        if left < 0:
            out.append((tree["value"][node], path))
            continue
        f, thr, cov = tree["feature"][node], tree["threshold"][node], tree["cover"][node]
        for child, goes_left in ((left, True), (right, False)):
            share = tree["cover"][child] / cov if cov > 0 else 0.0
            stack.append((child, path + [(f, thr, goes_left, share)]))
    return out


def _leaf_contributions(share: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf of value 1, one row per feature on its path.

    Column b holds those of an applicant who follows the leaf's branches on just
    the features whose bits are set in b; ``share`` has the features' cover shares.
    """
    d = len(share)
    follows = (np.arange(2 ** d) >> np.arange(d)[:, None]) & 1
    weights = np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])
    out = np.empty((d, 2 ** d))
    for i in range(d):
        coef = np.zeros((d, 2 ** d))
        coef[0] = 1.0
        for j in range(d):
            if j != i:
                coef[1:] = coef[1:] * share[j] + coef[:-1] * follows[j]
                coef[0] *= share[j]
        out[i] = (follows[i] - share[i]) * (weights @ coef)
    return out


def leaf_tables(trees: list[dict], scale: float = 1.0) -> tuple[list[tuple], float]:
    """The leaves of the weighted sum of trees, times ``scale``, and its expected value.

    A leaf is (features, low, high, contributions): an applicant follows it on a
    feature if low < value <= high.  Its table has 2^d columns for d features on
    the path, so trees should stay at a moderate depth.
    """
    leaves, base = [], 0.0
    for tree in trees:
        for value, path in _leaf_paths(tree):
            features = sorted({f for f, _, _, _ in path})
            low, high, share = np.full(len(features), -np.inf), np.full(len(features), np.inf), np.ones(len(features))
            for f, threshold, goes_left, part in path:
                i = features.index(f)
                share[i] *= part
                if goes_left:
                    high[i] = min(high[i], threshold)
                else:
                    low[i] = max(low[i], threshold)
            value *= tree["weight"] * scale
            base += value * float(share.prod())
            if features:
                leaves.append((features, low, high, value * _leaf_contributions(share)))
    return leaves, base


def tree_shap(x: np.ndarray, leaves: list[tuple]) -> np.ndarray:
    """Shapley contributions (rows x features), looked up leaf by leaf."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros(columns.shape)
    for features, low, high, table in leaves:
        pattern = np.zeros(len(x), dtype=np.intp)
        for i, f in enumerate(features):
            follows = columns[f] <= high[i]
            if low[i] > -np.inf:
                follows &= columns[f] > low[i]
            pattern |= follows.astype(np.intp) << i
        for i, f in enumerate(features):
            phi[f] += table[i][pattern]
    return phi.T


def attributions(spark: SparkSession, matrix: DataFrame, bundle: mdl.ModelBundle, bundle_path: str,
                 largest: int | None = None) -> DataFrame:
    """One row per applicant and model feature: aligned input, log-odds
    contribution, and the model's expected log-odds.  With ``largest``, only
    that many features of each applicant, by absolute contribution and name."""
    ship_package(spark)
    leaves, base = leaf_tables(load_trees(spark, bundle, bundle_path), scale=2.0)
    names = list(bundle.prep.features)
    fills = np.array([0.0 if bundle.fill.get(c) is None else float(bundle.fill[c]) for c in names])
    by_name = np.argsort(np.argsort(names))
    key = bundle.prep.key
    aligned = matrix.select(key, *[(F.col(c) if c in matrix.columns else F.lit(None)).cast("double").alias(c)
                                   for c in names])

    def explain(batches):
        for pdf in batches:
            raw = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            x = np.where(np.isnan(raw), fills, raw)
            phi = tree_shap(x, leaves)
            order = np.broadcast_to(np.arange(len(names)), phi.shape)
            if largest is not None:
                order = np.lexsort((np.broadcast_to(by_name, phi.shape), -np.abs(phi)), axis=1)[:, :largest]
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(dtype="int64"), order.shape[1]),
                "feature": np.array(names, dtype=object)[order].reshape(-1),
                "value": np.take_along_axis(raw, order, 1).reshape(-1),
                "contribution": np.take_along_axis(phi, order, 1).reshape(-1),
                "base": base,
            })

    schema = f"{key} bigint, feature string, value double, contribution double, base double"
    out = aligned.mapInPandas(explain, schema)
    return out.withColumn("value", F.when(F.isnan("value"), F.lit(None)).otherwise(F.col("value")))


def feature_attributions(spark: SparkSession, data_dir: str, table: str = "application_train",
                         largest: int | None = None) -> DataFrame:
    """Attributions of the saved model for every applicant of an application table."""
    bundle = mdl.saved_model(spark, data_dir)
    matrix = mdl.scoring_features(spark, data_dir, bundle.prep, app=read_table(spark, data_dir, table))
    return attributions(spark, matrix, bundle, mdl.model_dir(spark, data_dir), largest)


def top_contributions(attr: DataFrame, n: int = 10) -> DataFrame:
    """The n largest absolute contributions per applicant (ties by feature name)."""
    order = Window.partitionBy("SK_ID_CURR").orderBy(F.abs("contribution").desc(), "feature")
    ranked = attr.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("SK_ID_CURR", "rank", "feature", "contribution", "value",
                         F.when(F.col("contribution") > 0, "raises risk").otherwise("lowers risk").alias("impact"))


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contributions(feature_attributions(spark, data_dir, largest=10), 10)


def reason_inputs(spark: SparkSession, app: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The inputs of the reason rules per applicant: ratios, age, outside debt
    and late-payment evidence."""
    from loanlens.operators import application as app_ops

    base = app.select("SK_ID_CURR", *[c.alias(n) for n, c in app_ops.ratio_feature_columns(app).items()
                                      if n in ("CREDIT_BY_INCOME", "ANNUITY_BY_INCOME", "EXT_SOURCE_MEAN")],
                      app_ops.year_columns(app)["AGE"].alias("AGE"))
    joined, _ = feat.join_rollups(base, tables)
    keep = ["SK_ID_CURR", "CREDIT_BY_INCOME", "ANNUITY_BY_INCOME", "EXT_SOURCE_MEAN", "AGE", "BUREAU_TOTAL_DEBT",
            "BUREAU_NUM_ACTIVE", *decide.LATE_PAYMENT_COLUMNS]
    return joined.select(*[F.col(c) if c in joined.columns else F.lit(None).cast("double").alias(c) for c in keep])


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_table(spark, data_dir, "application_train")
    return decide.reason_codes(reason_inputs(spark, app, feat.stored_rollups(spark, data_dir)))


def recommendations(spark: SparkSession, data_dir: str, model_version: str = "gbm-2025.06") -> DataFrame:
    log = read_table(spark, data_dir, "score_log").where(
        (F.col("model_version") == model_version) & F.col("probability").isNotNull()).dropDuplicates()
    return decide.recommendations(log, reason_codes(spark, data_dir))


def applicant_explanation(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Per scored applicant: probability and band, assessment and actions, the
    largest model contributions, and the rule-based reasons."""
    bundle = mdl.saved_model(spark, data_dir)
    app = read_table(spark, data_dir, "application_test")
    tables = feat.stored_rollups(spark, data_dir)
    path = run_path(spark, data_dir, "features", "explained")
    mdl.scoring_features(spark, data_dir, bundle.prep, tables=tables, app=app).write.parquet(path)
    matrix = spark.read.parquet(path)
    scored = bundle.score(matrix).select("SK_ID_CURR", "probability")
    top = top_contributions(attributions(spark, matrix, bundle, mdl.model_dir(spark, data_dir), top_n), top_n)
    drivers = top.groupBy("SK_ID_CURR").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "feature", "contribution", "impact"))).alias("top_features"))
    reasons = decide.reason_codes(reason_inputs(spark, app, tables))
    reason_lists = reasons.groupBy("SK_ID_CURR").agg(
        F.sort_array(F.collect_list(F.when(F.col("direction") == "positive", F.col("code")))).alias("positive_reasons"),
        F.sort_array(F.collect_list(F.when(F.col("direction") == "negative", F.col("code")))).alias("negative_reasons"))
    rec = decide.recommendations(scored.withColumn("scored_at", F.lit(None).cast("timestamp")), reasons)
    return rec.drop("scored_at").join(drivers, "SK_ID_CURR", "left").join(reason_lists, "SK_ID_CURR", "left") \
        .withColumn("risk_band", risk_band("probability"))
