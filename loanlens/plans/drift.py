"""Jobs that watch production: shifting attributions, releases, segments, served features and applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import application as app_ops
from loanlens.operators import drift, evaluate
from loanlens.operators import history as hist
from loanlens.plans.scoring import json_object
from loanlens.sources.tables import read_table, table_path

# Features that front ends send, by where they are rebuilt.  Those of the first group are 0
# for applicants without such history, all others are missing.
COUNTED_FEATURES = ("BUREAU_NUM_ACTIVE", "BUREAU_TOTAL_DEBT", "INST_IS_LATE_SUM")
SERVED_FEATURES = ("EXT_SOURCE_MEAN", "CREDIT_BY_INCOME", "ANNUITY_BY_INCOME", "LOG_AMT_CREDIT", "AGE", "YEARS_EMPLOYED",
                   "INST_DPD_ONLY_MAX", "PREV_PREV_STATUS_Refused_MEAN", *COUNTED_FEATURES)


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions per feature, model version and calendar month (UTC), and the shift against the release before."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("scored_at", zone), "yyyy-MM")
    return drift.attribution_drift(spark.read.parquet(table_path(data_dir, "score_explanations")), month)


def release_swap_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants who change risk band between two model versions, with their default rates."""
    return drift.release_swaps(read_table(spark, data_dir, "score_log"))


def segment_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and calibration of each model version by age band and income quintile."""
    return drift.segment_performance(evaluate.usable(read_table(spark, data_dir, "score_log")),
                                     read_table(spark, data_dir, "application_train"))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the applicants to score from the training applicants, per column."""
    return drift.population_stability(read_table(spark, data_dir, "application_train"),
                                      read_table(spark, data_dir, "application_test"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly moves of outside loans between delinquency states, per credit type."""
    return drift.roll_rates(read_table(spark, data_dir, "bureau_balance"), read_table(spark, data_dir, "bureau"))


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as sent by front ends against the same features rebuilt from the tables."""
    app = read_table(spark, data_dir, "application_test").dropDuplicates(["SK_ID_CURR"])
    features = app.select("SK_ID_CURR", *[c.alias(n) for n, c in {
        **app_ops.ratio_feature_columns(app), **app_ops.year_columns(app)}.items() if n in SERVED_FEATURES])
    rollups = (hist.bureau_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance")),
               hist.installment_rollup(read_table(spark, data_dir, "installments_payments")),
               hist.previous_rollup(read_table(spark, data_dir, "previous_application")))
    for rollup in rollups:
        own = [c for c in rollup.columns if c in SERVED_FEATURES]
        joined = features.join(rollup.select("SK_ID_CURR", *own, F.lit(True).alias("_known")), "SK_ID_CURR", "left")
        features = joined.withColumns({c: F.when(F.col("_known").isNull(), 0).otherwise(F.col(c))
                                       for c in own if c in COUNTED_FEATURES}).drop("_known")
    return drift.serving_skew(read_table(spark, data_dir, "score_requests"), json_object(F.col("payload")), features,
                              list(SERVED_FEATURES))


# Reference SQL (DuckDB dialect).

ATTRIBUTION_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_explanations),
u AS (SELECT model_version, strftime(timezone('UTC', scored_at), '%Y-%m') AS month, unnest(attributions) AS a FROM d),
e AS (SELECT model_version, month, a.feature AS feature, a.contribution AS c FROM u
      WHERE a.feature IS NOT NULL AND a.contribution IS NOT NULL AND NOT isnan(a.contribution)),
m AS (SELECT model_version, month, feature, count(*) AS entries, avg(abs(c)) AS ma, avg(c) AS me FROM e GROUP BY ALL),
w AS (SELECT model_version, feature, avg(abs(c)) AS ma FROM e GROUP BY ALL),
r AS (SELECT model_version, row_number() OVER (ORDER BY min(scored_at), model_version) AS n FROM d GROUP BY 1),
p AS (SELECT r.n + 1 AS n, feature, ma / nullif(sum(ma) OVER (PARTITION BY model_version), 0) AS s FROM w JOIN r USING (model_version)),
s AS (SELECT *, ma / nullif(sum(ma) OVER (PARTITION BY model_version, month), 0) AS share FROM m)
SELECT model_version, month, s.feature, entries, ma AS mean_abs_attribution, me AS mean_attribution, share,
       p.s AS previous_share, share - p.s AS shift
FROM s JOIN r USING (model_version) LEFT JOIN p ON p.n = r.n AND p.feature = s.feature"""

RELEASE_SWAP_ANALYSIS_SQL = """
WITH l AS (SELECT * FROM score_log WHERE probability IS NOT NULL AND NOT isnan(probability)),
v AS (SELECT model_version, row_number() OVER (ORDER BY min(scored_at), model_version) AS n FROM l GROUP BY 1),
b AS (SELECT DISTINCT n, model_version, SK_ID_CURR, TARGET,
             CASE WHEN probability < 0.2 THEN 'LOW' WHEN probability < 0.5 THEN 'MEDIUM' ELSE 'HIGH' END AS band
      FROM l JOIN v USING (model_version)
      WHERE scored_at = (SELECT max(scored_at) FROM l k WHERE k.model_version = l.model_version AND k.SK_ID_CURR = l.SK_ID_CURR)),
p AS (SELECT o.model_version AS old_version, n.model_version AS new_version, o.band AS old_band, n.band AS new_band,
             coalesce(n.TARGET, o.TARGET) AS y FROM b o JOIN b n ON o.SK_ID_CURR = n.SK_ID_CURR AND o.n < n.n)
SELECT old_version, new_version, old_band, new_band, count(*) AS applicants,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY old_version, new_version) AS share_pct,
       count(y) AS observed, count(*) FILTER (y = 1) AS defaults, count(*) FILTER (y = 1) / nullif(count(y), 0) AS default_rate
FROM p GROUP BY old_version, new_version, old_band, new_band"""

SEGMENT_MODEL_MONITORING_SQL = """
WITH a AS (SELECT SK_ID_CURR, -DAYS_BIRTH / 365.25 AS age, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc
           FROM application_train),
q AS (SELECT quantile_cont(inc, [0.2, 0.4, 0.6, 0.8]) AS e FROM a),
g AS (SELECT SK_ID_CURR, CASE WHEN age < 30 THEN '<30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
                              WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_band,
             CASE WHEN inc IS NULL THEN 'none' WHEN inc <= e[1] THEN '1' WHEN inc <= e[2] THEN '2' WHEN inc <= e[3] THEN '3'
                  WHEN inc <= e[4] THEN '4' ELSE '5' END AS income_quintile FROM a, q),
s AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND NOT isnan(probability) AND TARGET IS NOT NULL),
x AS (SELECT model_version, unnest([age_band, 'all']) AS age_band, income_quintile, probability AS p, TARGET AS y FROM s JOIN g USING (SK_ID_CURR)),
l AS (SELECT model_version, age_band, unnest([income_quintile, 'all']) AS income_quintile, p, y FROM x),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, age_band, income_quintile, p) - 1) / 2.0 AS k
      FROM l WINDOW w AS (PARTITION BY model_version, age_band, income_quintile ORDER BY p))
SELECT model_version, age_band, income_quintile, count(*) AS scored, count(*) FILTER (y = 1) AS defaults,
       count(*) FILTER (y = 1) / count(*) AS default_rate, avg(p) AS mean_probability,
       avg(p) - count(*) FILTER (y = 1) / count(*) AS calibration_gap,
       (sum(k) FILTER (y = 1) - count(*) FILTER (y = 1) * (count(*) FILTER (y = 1) + 1) / 2.0)
       / nullif(count(*) FILTER (y = 1) * count(*) FILTER (y = 0), 0) AS auc
FROM r GROUP BY ALL"""

DELINQUENCY_ROLL_RATES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bureau_balance),
t AS (SELECT SK_ID_BUREAU, min(CREDIT_TYPE) AS ct FROM bureau GROUP BY 1),
s AS (SELECT coalesce(ct, 'unknown') AS credit_type, a.STATUS AS from_status, n.STATUS AS to_status
      FROM b a JOIN b n ON a.SK_ID_BUREAU = n.SK_ID_BUREAU AND n.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
      LEFT JOIN t ON t.SK_ID_BUREAU = a.SK_ID_BUREAU)
SELECT *, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY credit_type, from_status) AS roll_rate
FROM s GROUP BY credit_type, from_status, to_status"""
