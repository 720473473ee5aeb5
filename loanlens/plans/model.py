"""Default model: feature build, stratified split, class-weighted boosted
trees (MLlib), exact holdout AUC, refit, save and reload.

The saved bundle holds the fitted feature preparation (text levels and the
ordered feature list), the missing-value fills fitted on training rows,
and an MLlib PipelineModel (vector assembly + boosted trees).  Batch
scoring, record scoring, streaming and attributions all load this bundle,
so every path scores a row the same way.
"""

from __future__ import annotations

import json
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanlens.operators import evaluate, split
from loanlens.operators.quantiles import column_quantiles
from loanlens.plans import features as feat
from loanlens.session import ensure_checkpoint_dir, run_path, work_path
from loanlens.sources.tables import HISTORY_TABLES, read_table, tables_version

log = logging.getLogger(__name__)

# Class weight of defaulters, as tuned for the source portfolio.
POSITIVE_WEIGHT = 7.7

# Rows of a training set that one task handles, at least and at most.
TASK_ROWS = 10_000
MOST_TASK_ROWS = 50_000

DEFAULT_PARAMS = {
    "maxIter": 60,
    "stepSize": 0.05,
    "maxDepth": 4,
    "min_leaf_share": 0.02,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "0.54",
    "positive_weight": POSITIVE_WEIGHT,
    "maxBins": 64,
}


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return "".join(r.value for r in rows) if rows else None


@dataclass
class ModelBundle:
    prep: feat.FeaturePrep
    fill: dict
    pipeline: PipelineModel
    params: dict

    def prepared(self, matrix: DataFrame, serving: bool = False) -> DataFrame:
        """Fill missing inputs: fitted fills in batch mode, zero in serving mode."""
        cols = [F.col(c) for c in matrix.columns if c not in self.prep.features]
        for name in self.prep.features:
            c = F.col(name).cast("double") if name in matrix.columns else F.lit(None).cast("double")
            fill = 0.0 if serving else (self.fill.get(name) if self.fill.get(name) is not None else 0.0)
            cols.append(F.coalesce(c, F.lit(float(fill))).alias(name))
        return matrix.select(*cols)

    def score(self, matrix: DataFrame, serving: bool = False) -> DataFrame:
        """Adds ``probability`` (of TARGET = 1) and ``margin`` (raw log-odds) to every row."""
        scored = self.pipeline.transform(self.prepared(matrix, serving))
        return scored.withColumn("probability", vector_to_array("probability")[1]) \
            .withColumn("margin", F.lit(2.0) * vector_to_array("rawPrediction")[1]) \
            .drop("features", "rawPrediction", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"prep": json.loads(self.prep.to_json()), "fill": self.fill, "params": self.params}
        _write_text(spark, f"{path}/bundle.json", json.dumps(meta, sort_keys=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle | None:
        text = _read_text(spark, f"{path}/bundle.json")
        if text is None:
            return None
        meta = json.loads(text)
        prep = feat.FeaturePrep(**meta["prep"])
        return cls(prep=prep, fill=meta["fill"], pipeline=PipelineModel.load(f"{path}/pipeline"),
                   params=meta["params"])


def fit_fill_values(matrix: DataFrame, features: list[str]) -> dict:
    """Exact median of every feature over the given rows, so fills don't depend on partitioning."""
    found = column_quantiles(matrix, features, [0.5])
    return dict.fromkeys(features) | {r.column_name: r.q[0] for r in found.collect()}


def booster(params: dict, n_rows: int) -> GBTClassifier:
    min_leaf = max(1, int(round(params.get("min_leaf_share", 0.004) * n_rows)))
    return GBTClassifier(
        featuresCol="features", labelCol="TARGET", weightCol="weight", maxIter=int(params["maxIter"]),
        stepSize=float(params["stepSize"]), maxDepth=int(params["maxDepth"]), minInstancesPerNode=min_leaf,
        subsamplingRate=float(params["subsamplingRate"]), featureSubsetStrategy=str(params["featureSubsetStrategy"]),
        maxBins=int(params.get("maxBins", 64)), seed=int(params.get("seed", 42)),
        checkpointInterval=int(params.get("checkpointInterval", 10)))


def in_tasks(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """``rows`` in partitions that suit a fit, which runs hundreds of short jobs over them.

    Few rows come in partitions of at least ``TASK_ROWS`` on average.  More are
    dealt out evenly, in as many partitions for each core: the size of a stored
    file says little about its rows, and every job takes as long as the core
    with the most of them.  They are put in order, so that a fit can be repeated.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if n_rows <= cores * TASK_ROWS:
        return rows.coalesce(max(1, -(-n_rows // TASK_ROWS)))
    return rows.repartition(cores * -(-n_rows // (cores * MOST_TASK_ROWS))).sortWithinPartitions(key)


def fit_bundle(matrix: DataFrame, prep: feat.FeaturePrep, params: dict | None = None) -> ModelBundle:
    """Fit fills and boosted trees on a labelled feature matrix."""
    params = {**DEFAULT_PARAMS, **(params or {})}
    fill = fit_fill_values(matrix, prep.features)
    shell = ModelBundle(prep=prep, fill=fill, pipeline=None, params=params)
    train = shell.prepared(matrix).withColumn(
        "weight", F.when(F.col("TARGET") == 1, F.lit(float(params["positive_weight"]))).otherwise(F.lit(1.0))) \
        .withColumn("TARGET", F.col("TARGET").cast("double"))
    n = train.count()
    assembler = VectorAssembler(inputCols=prep.features, outputCol="features", handleInvalid="keep")
    # A fit reads the rows a few times and keeps only their bins in memory, so they are filled and assembled once, on disk.
    rows = assembler.transform(train).select(prep.key, "TARGET", "weight", "features")
    rows = in_tasks(rows, n, prep.key).drop(prep.key).persist(StorageLevel.DISK_ONLY)
    pipeline = PipelineModel([assembler, booster(params, n).fit(rows)])
    rows.unpersist()
    return ModelBundle(prep=prep, fill=fill, pipeline=pipeline, params=params)


def model_dir(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, data_dir, "model")


def joined_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training applicants with their history, texts not yet encoded, written anew from the current tables."""
    ensure_checkpoint_dir(spark)
    app = read_table(spark, data_dir, "application_train").where(F.col("TARGET").isNotNull())
    path = run_path(spark, data_dir, "features", "joined")
    feat.build_joined(app, feat.stored_rollups(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def build_training_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.FeaturePrep]:
    """Fit the preparation on labelled training applicants and write their feature
    rows (with TARGET) to the work folder; returns the written table."""
    version = source_version(spark, data_dir)
    joined = joined_training_rows(spark, data_dir)
    path = run_path(spark, data_dir, "features", "train")
    prep = feat.fit_prep(joined)
    feat.encode(joined, prep, keep_label=True, fitted_on=True).write.parquet(path)
    _write_text(spark, work_path(spark, data_dir, "features", "latest.json"),
                json.dumps({"path": path, "prep": prep.to_json(), "version": version}))
    return spark.read.parquet(path), prep


def source_version(spark: SparkSession, data_dir: str) -> str:
    """What the tables behind the training features look like now."""
    return tables_version(spark, data_dir, ("application_train", *HISTORY_TABLES))


def training_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.FeaturePrep]:
    """The written training feature table and its preparation, built if absent or older than the tables."""
    text = _read_text(spark, work_path(spark, data_dir, "features", "latest.json"))
    if text is not None:
        try:
            latest = json.loads(text)
            if latest["version"] == source_version(spark, data_dir):
                return spark.read.parquet(latest["path"]), feat.FeaturePrep.from_json(latest["prep"])
        except AnalysisException:
            pass
    return build_training_features(spark, data_dir)


def training_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one cleaned, encoded feature row per labelled training applicant."""
    matrix, _ = build_training_features(spark, data_dir)
    return matrix


def scoring_features(spark: SparkSession, data_dir: str, prep: feat.FeaturePrep,
                     tables: dict[str, DataFrame] | None = None, app: DataFrame | None = None) -> DataFrame:
    """Feature rows of the applicants to score, aligned to the frozen list."""
    app = read_table(spark, data_dir, "application_test") if app is None else app
    tables = feat.stored_rollups(spark, data_dir) if tables is None else tables
    return feat.encode(feat.build_joined(app, tables), prep)


def scoring_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one aligned feature row per applicant to score."""
    _, prep = training_features(spark, data_dir)
    path = run_path(spark, data_dir, "features", "score")
    scoring_features(spark, data_dir, prep).write.parquet(path)
    return spark.read.parquet(path)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_table(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET")
    return split.stratified_split(spark, app, test=0.2, seed=42).select("SK_ID_CURR", "TARGET", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_table(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET")
    return split.stratified_folds(app, 5, seed=42).select("SK_ID_CURR", "TARGET", "fold")


def _auc(scored: DataFrame) -> float | None:
    row = evaluate.roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).collect()
    return row[0].auc if row else None


def train_default_model(spark: SparkSession, data_dir: str, params: dict | None = None):
    """Build features from the current tables, split, fit on the training split,
    score both splits, refit on all rows, save.  The model from before the refit
    is kept with its holdout rows (``assessed_model``).

    Returns (summary rows, bundle, holdout scores path)."""
    matrix, prep = build_training_features(spark, data_dir)
    labelled = matrix.where(F.col("TARGET").isNotNull())
    parts = split.stratified_split(spark, labelled, test=0.2, seed=42)
    train = parts.where(F.col("split") == "train").drop("split")
    holdout = parts.where(F.col("split") == "holdout").drop("split")
    # The fits don't need each other, and each leaves cores idle between the short jobs of its trees.
    with ThreadPoolExecutor(1) as pool:
        refit = pool.submit(fit_bundle, labelled, prep, params)
        bundle = fit_bundle(train, prep, params)
        kept = work_path(spark, data_dir, "assessed")
        holdout.write.mode("overwrite").parquet(f"{kept}/holdout")
        holdout = spark.read.parquet(f"{kept}/holdout")
        bundle.save(spark, kept)
        summary = []
        for name, rows in (("train", train), ("holdout", holdout)):
            path = work_path(spark, data_dir, f"{name}_scores")
            bundle.score(rows).select("SK_ID_CURR", "TARGET", "probability").write.mode("overwrite").parquet(path)
            scored = spark.read.parquet(path)
            stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("TARGET").alias("p")).collect()[0]
            summary.append((name, int(stats.n), int(stats.p or 0), _auc(scored)))
        final = refit.result()
    path = model_dir(spark, data_dir)
    final.save(spark, path)
    reloaded = ModelBundle.load(spark, path)
    a = final.score(holdout).select("SK_ID_CURR", F.col("probability").alias("a"))
    b = reloaded.score(holdout).select("SK_ID_CURR", F.col("probability").alias("b"))
    mismatched = a.join(b, "SK_ID_CURR").where(F.col("a") != F.col("b")).count()
    if mismatched:
        raise RuntimeError(f"reloaded model changed {mismatched} holdout scores")
    return summary, reloaded, work_path(spark, data_dir, "holdout_scores")


def default_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, assess on a stratified holdout, refit on all rows and save the default model."""
    summary, _, _ = train_default_model(spark, data_dir)
    return spark.createDataFrame(summary, "split string, rows bigint, positives bigint, auc double")


def saved_model(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The saved default model for this data, trained first if there is none."""
    bundle = ModelBundle.load(spark, model_dir(spark, data_dir))
    if bundle is None:
        _, bundle, _ = train_default_model(spark, data_dir)
    return bundle


def assessed_model(spark: SparkSession, data_dir: str) -> tuple[ModelBundle, DataFrame]:
    """The default model from before its refit on all rows, and the feature rows held out from it."""
    path = work_path(spark, data_dir, "assessed")
    bundle = ModelBundle.load(spark, path)
    if bundle is None:
        train_default_model(spark, data_dir)
        bundle = ModelBundle.load(spark, path)
    return bundle, spark.read.parquet(f"{path}/holdout")


def booster_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's split-gain importances, normalised to sum to 1, ranked."""
    bundle = saved_model(spark, data_dir)
    imp = bundle.pipeline.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(bundle.prep.features, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
