"""Jobs over the production score log: ranking quality, confusion cells,
curves, thresholds, version monitoring, bands, lists and look-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import decide, evaluate
from loanlens.sources.tables import read_table

V = ["model_version"]
DEFAULT_VERSION = "gbm-2025.06"


def _log(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _graded(spark, data_dir) -> DataFrame:
    return evaluate.usable(_log(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(_graded(spark, data_dir), V)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion(_graded(spark, data_dir), V, 0.5)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_report(_graded(spark, data_dir), V, 0.5)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.pr_curve(_graded(spark, data_dir), V)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.best_f1(precision_recall_curve(spark, data_dir), V)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.cost_curve(spark, _graded(spark, data_dir), V)


def best_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.best_cost(cost_curve(spark, data_dir), V)


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1-optimal and cost-optimal thresholds per model version."""
    graded = _graded(spark, data_dir)
    rows = graded.groupBy(*V).agg(F.count(F.lit(1)).alias("scored_rows"))
    f1 = evaluate.best_f1(evaluate.pr_curve(graded, V), V).select(
        *V, F.col("threshold").alias("best_f1_threshold"), F.col("f1").alias("best_f1"))
    cost = evaluate.best_cost(evaluate.cost_curve(spark, graded, V), V).select(
        *V, F.col("threshold").alias("best_cost_threshold"), F.col("cost").alias("best_cost"))
    return rows.join(f1, V, "left").join(cost, V, "left")


def model_version_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and calendar month (UTC): volume, mean score, observed
    default rate and AUC."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    log = _log(spark, data_dir).dropDuplicates().withColumn(
        "month", F.date_format(F.to_utc_timestamp("scored_at", tz), "yyyy-MM"))
    keys = [*V, "month"]
    stats = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("probability").alias("mean_probability"),
        F.count("TARGET").alias("observed"), F.avg(F.col("TARGET").cast("double")).alias("default_rate"))
    graded = log.where(F.col("probability").isNotNull() & F.col("TARGET").isNotNull())
    auc = evaluate.roc_auc(graded, keys).select(*keys, "auc")
    return stats.join(auc, keys, "left")


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide.with_bands(_log(spark, data_dir).dropDuplicates()).select(
        "model_version", "SK_ID_CURR", "scored_at", "probability", "risk_band", "api_band")


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide.risk_summary(_log(spark, data_dir).dropDuplicates(), V)


def risk_list(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_VERSION,
              band: str | None = None, limit: int = 50) -> DataFrame:
    log = _log(spark, data_dir).where(F.col("model_version") == model_version).dropDuplicates()
    return decide.risk_list(log, band=band, limit=limit)


def applicant_detail(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Latest score and key amounts for the given applicants (a list of keys or a
    DataFrame with SK_ID_CURR); by default every training applicant is looked up."""
    app = read_table(spark, data_dir, "application_train")
    if ids is None:
        ids_df = app.select("SK_ID_CURR")
    elif isinstance(ids, DataFrame):
        ids_df = ids
    else:
        ids_df = spark.createDataFrame([(int(i),) for i in ids], "SK_ID_CURR long")
    return decide.applicant_detail(_log(spark, data_dir), app, ids_df)


# Reference SQL (DuckDB dialect) over the raw score log.

_GRADED = """graded AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND TARGET IS NOT NULL)"""

ROC_AUC_SQL = f"""
WITH {_GRADED},
pairs AS (
  SELECT p.model_version, sum(CASE WHEN p.probability > n.probability THEN 1.0
                                   WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM graded p JOIN graded n ON p.model_version = n.model_version AND p.TARGET = 1 AND n.TARGET = 0
  GROUP BY p.model_version),
cls AS (SELECT model_version, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
               sum(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END)::BIGINT AS negatives FROM graded GROUP BY 1)
SELECT c.model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(wins, 0) / (positives::DOUBLE * negatives) END AS auc
FROM cls c LEFT JOIN pairs USING (model_version)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_GRADED}
SELECT model_version,
       sum(CASE WHEN probability < 0.5 AND TARGET = 0 THEN 1 ELSE 0 END)::BIGINT AS tn,
       sum(CASE WHEN probability >= 0.5 AND TARGET = 0 THEN 1 ELSE 0 END)::BIGINT AS fp,
       sum(CASE WHEN probability < 0.5 AND TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS fn,
       sum(CASE WHEN probability >= 0.5 AND TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS tp
FROM graded GROUP BY model_version"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT model_version, tn::DOUBLE tn, fp::DOUBLE fp, fn::DOUBLE fn, tp::DOUBLE tp, tn + fp + fn + tp AS n,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
      FROM cm),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             tp + fn AS s1, tn + fp AS s0, coalesce((tp + tn) / nullif(n, 0), 0) AS acc FROM r)
SELECT model_version, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_version, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n::BIGINT
FROM f"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_GRADED},
t AS (SELECT DISTINCT model_version, probability AS threshold FROM graded),
c AS (SELECT t.model_version, t.threshold,
             (SELECT count(*) FROM graded g WHERE g.model_version = t.model_version AND g.TARGET = 1
                AND g.probability >= t.threshold)::BIGINT AS tp,
             (SELECT count(*) FROM graded g WHERE g.model_version = t.model_version AND g.TARGET = 0
                AND g.probability >= t.threshold)::BIGINT AS fp,
             (SELECT count(*) FROM graded g WHERE g.model_version = t.model_version AND g.TARGET = 1) AS pos
      FROM t),
m AS (SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(pos, 0) AS recall FROM c)
SELECT model_version, threshold, tp, fp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

BEST_F1_THRESHOLD_SQL = f"""
WITH curve AS ({PRECISION_RECALL_CURVE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC NULLS LAST, threshold) AS k
      FROM curve)
SELECT model_version, threshold, precision, recall, f1 FROM r WHERE k = 1"""

COST_CURVE_SQL = f"""
WITH {_GRADED},
grid AS (SELECT i::INT AS i, i * (1.0::DOUBLE / 99) AS threshold FROM range(100) t(i)),
v AS (SELECT DISTINCT model_version FROM graded),
c AS (SELECT v.model_version, g.i, g.threshold,
             (SELECT count(*) FROM graded s WHERE s.model_version = v.model_version AND s.TARGET = 1
                AND s.probability < g.threshold)::BIGINT AS fn,
             (SELECT count(*) FROM graded s WHERE s.model_version = v.model_version AND s.TARGET = 0
                AND s.probability >= g.threshold)::BIGINT AS fp
      FROM v, grid g)
SELECT model_version, i, threshold, fn, fp, (5 * fn + fp)::BIGINT AS cost FROM c"""

BEST_COST_THRESHOLD_SQL = f"""
WITH curve AS ({COST_CURVE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY cost, i) AS k FROM curve)
SELECT model_version, i, threshold, fn, fp, cost FROM r WHERE k = 1"""

THRESHOLD_TUNING_SQL = f"""
WITH {_GRADED},
n AS (SELECT model_version, count(*)::BIGINT AS scored_rows FROM graded GROUP BY 1),
f AS ({BEST_F1_THRESHOLD_SQL}),
c AS ({BEST_COST_THRESHOLD_SQL})
SELECT n.model_version, n.scored_rows, f.threshold AS best_f1_threshold, f.f1 AS best_f1,
       c.threshold AS best_cost_threshold, c.cost AS best_cost
FROM n LEFT JOIN f USING (model_version) LEFT JOIN c USING (model_version)"""

MODEL_VERSION_MONITORING_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
m AS (SELECT *, strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM d),
s AS (SELECT model_version, month, count(*)::BIGINT AS scored, avg(probability) AS mean_probability,
             count(TARGET)::BIGINT AS observed, avg(TARGET::DOUBLE) AS default_rate FROM m GROUP BY 1, 2),
g AS (SELECT * FROM m WHERE probability IS NOT NULL AND TARGET IS NOT NULL),
pairs AS (
  SELECT p.model_version, p.month, sum(CASE WHEN p.probability > n.probability THEN 1.0
                                            WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS npairs
  FROM g p JOIN g n ON p.model_version = n.model_version AND p.month = n.month AND p.TARGET = 1 AND n.TARGET = 0
  GROUP BY 1, 2)
SELECT s.model_version, s.month, scored, mean_probability, observed, default_rate, wins / npairs AS auc
FROM s LEFT JOIN pairs USING (model_version, month)"""

_BAND = "CASE WHEN {p} IS NULL THEN NULL WHEN {p} < {lo} THEN 'LOW' WHEN {p} < {hi} THEN 'MEDIUM' ELSE 'HIGH' END"

RISK_BANDS_SQL = f"""
SELECT model_version, SK_ID_CURR, scored_at, probability,
       {_BAND.format(p='probability', lo=0.2, hi=0.5)} AS risk_band,
       {_BAND.format(p='probability', lo=0.35, hi=0.65)} AS api_band
FROM (SELECT DISTINCT * FROM score_log)"""

RISK_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL),
b AS (SELECT *, {_BAND.format(p='probability', lo=0.2, hi=0.5)} AS band FROM d),
g AS (SELECT model_version, count(*)::BIGINT AS total,
             sum(CASE WHEN band = 'LOW' THEN 1 ELSE 0 END)::BIGINT AS low,
             sum(CASE WHEN band = 'MEDIUM' THEN 1 ELSE 0 END)::BIGINT AS medium,
             sum(CASE WHEN band = 'HIGH' THEN 1 ELSE 0 END)::BIGINT AS high,
             avg(probability) AS mean_probability, max(probability) AS max_probability,
             min(probability) AS min_probability FROM b GROUP BY 1)
SELECT model_version, total, low, medium, high, low::DOUBLE / total AS low_share, medium::DOUBLE / total AS medium_share,
       high::DOUBLE / total AS high_share, mean_probability, max_probability, min_probability FROM g"""

RISK_LIST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND model_version = '{DEFAULT_VERSION}'),
r AS (SELECT *, row_number() OVER (ORDER BY probability DESC, SK_ID_CURR, scored_at)::INT AS position,
             count(*) OVER ()::BIGINT AS matches FROM d)
SELECT position, SK_ID_CURR, probability, printf('%.2f', round_even(probability * 100.0, 2)) || '%' AS probability_pct,
       {_BAND.format(p='probability', lo=0.2, hi=0.5)} AS risk_band, matches
FROM r WHERE position <= 50"""

APPLICANT_DETAIL_SQL = f"""
WITH d AS (SELECT * FROM score_log WHERE probability IS NOT NULL
             AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train)),
r AS (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY scored_at DESC, model_version DESC) AS k FROM d)
SELECT r.SK_ID_CURR, model_version, probability, (probability - 0.45) * 100.0 AS margin_points,
       greatest(probability, 1 - probability) AS confidence,
       {_BAND.format(p='probability', lo=0.2, hi=0.5)} AS risk_band,
       CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
       CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END AS AMT_CREDIT
FROM r LEFT JOIN application_train a USING (SK_ID_CURR) WHERE k = 1"""
