"""Jobs answering portfolio questions about who defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import application as app_ops
from loanlens.operators import history as hist
from loanlens.operators import segments as seg
from loanlens.sources.tables import read_table


def _app(spark, data_dir):
    return read_table(spark, data_dir, "application_train")


def _prev(spark, data_dir):
    return read_table(spark, data_dir, "previous_application").select("SK_ID_CURR", "NAME_CONTRACT_STATUS")


def approval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training applicant: earlier applications, refusals, approvals, approval rate."""
    return hist.approval_history(_app(spark, data_dir), _prev(spark, data_dir))


def refusal_default_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do applicants with an earlier refused application default more often?"""
    return seg.refusal_gap(approval_history(spark, data_dir))


def default_rate_by_application_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.rate_by_application_count(approval_history(spark, data_dir))


def default_rate_by_approval_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.rate_by_approval_bucket(spark, approval_history(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.history_coverage(_app(spark, data_dir), _prev(spark, data_dir))


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.rate_by_age_band(_app(spark, data_dir).select("DAYS_BIRTH", "TARGET"))


def default_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of labelled applicants by years employed."""
    return seg.rate_by_tenure_band(_app(spark, data_dir).select("DAYS_EMPLOYED", "TARGET"))


def default_rate_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.rate_by_income_quintile(_app(spark, data_dir).select("AMT_INCOME_TOTAL", "TARGET"))


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.rate_by_category(_app(spark, data_dir))


def contract_status_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.contract_outcomes(_prev(spark, data_dir))


def client_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.client_tenure(_prev(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.portfolio_kpis(_app(spark, data_dir))


def smoothed_income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_ops.smoothed_income_ratios(_app(spark, data_dir))


def ratio_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.ratio_stats_by_label(smoothed_income_ratios(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
# NaN is read as missing; percentages are 100 * (a / b).

_PREV_COUNTS = """
prev AS (
  SELECT SK_ID_CURR, count(*) AS n,
         sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS refused,
         sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS approved
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
hist AS (
  SELECT a.SK_ID_CURR, a.TARGET, coalesce(p.n, 0)::BIGINT AS PREV_APP_COUNT,
         coalesce(p.refused, 0)::BIGINT AS PREV_REFUSED_COUNT,
         coalesce(p.approved, 0)::BIGINT AS PREV_APPROVED_COUNT,
         coalesce(p.approved::DOUBLE / p.n, 0.0) AS APPROVAL_RATE
  FROM application_train a LEFT JOIN prev p USING (SK_ID_CURR))"""

APPROVAL_HISTORY_SQL = f"WITH {_PREV_COUNTS} SELECT * FROM hist"

REFUSAL_DEFAULT_GAP_SQL = f"""
WITH {_PREV_COUNTS},
g AS (
  SELECT PREV_REFUSED_COUNT > 0 AS refused_before, count(*)::BIGINT AS applicants,
         sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS defaults
  FROM hist WHERE TARGET IS NOT NULL GROUP BY 1),
p AS (SELECT *, 100.0::DOUBLE * (defaults::DOUBLE / applicants) AS default_pct FROM g)
SELECT refused_before, applicants, defaults, default_pct,
       (SELECT max(default_pct) FROM p WHERE refused_before)
       - (SELECT max(default_pct) FROM p WHERE NOT refused_before) AS gap_points
FROM p"""

DEFAULT_RATE_BY_APPLICATION_COUNT_SQL = f"""
WITH {_PREV_COUNTS}
SELECT PREV_APP_COUNT, count(*)::BIGINT AS applicants,
       round_even(avg(TARGET::DOUBLE), 4) * 100.0::DOUBLE AS default_pct
FROM hist WHERE TARGET IS NOT NULL GROUP BY PREV_APP_COUNT ORDER BY PREV_APP_COUNT LIMIT 10"""

DEFAULT_RATE_BY_APPROVAL_BUCKET_SQL = f"""
WITH {_PREV_COUNTS},
labels(bucket, pos) AS (VALUES ('No History', 0), ('Low (0-50%)', 1), ('High (50-100%)', 2)),
b AS (
  SELECT CASE WHEN APPROVAL_RATE > -0.1 AND APPROVAL_RATE <= 0 THEN 'No History'
              WHEN APPROVAL_RATE > 0 AND APPROVAL_RATE <= 0.5 THEN 'Low (0-50%)'
              WHEN APPROVAL_RATE > 0.5 AND APPROVAL_RATE <= 1 THEN 'High (50-100%)' END AS bucket,
         TARGET
  FROM hist WHERE TARGET IS NOT NULL),
g AS (SELECT bucket, count(*) AS applicants, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS defaults
      FROM b GROUP BY bucket)
SELECT l.bucket, coalesce(g.applicants, 0)::BIGINT AS applicants, coalesce(g.defaults, 0)::BIGINT AS defaults,
       100.0::DOUBLE * (g.defaults::DOUBLE / nullif(g.applicants, 0)) AS default_pct
FROM labels l LEFT JOIN g USING (bucket) ORDER BY l.pos"""

HISTORY_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL),
f AS (SELECT k.SK_ID_CURR, EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_CURR = k.SK_ID_CURR) AS h
      FROM k)
SELECT count(*)::BIGINT AS applicants, sum(CASE WHEN h THEN 1 ELSE 0 END)::BIGINT AS with_history,
       sum(CASE WHEN h THEN 0 ELSE 1 END)::BIGINT AS without_history,
       sum(CASE WHEN h THEN 0 ELSE 1 END)::DOUBLE / count(*) AS share_without
FROM f"""

DEFAULT_RATE_BY_AGE_BAND_SQL = """
WITH a AS (SELECT -DAYS_BIRTH::DOUBLE / 365.25 AS age, TARGET FROM application_train WHERE TARGET IS NOT NULL),
b AS (SELECT CASE WHEN age < 30 THEN '<30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
                  WHEN age < 60 THEN '50-59' WHEN age >= 60 THEN '60+' END AS age_band, TARGET FROM a)
SELECT age_band, count(*)::BIGINT AS applicants, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS defaults,
       100.0::DOUBLE * (sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)) AS default_pct
FROM b WHERE age_band IS NOT NULL GROUP BY age_band"""

DEFAULT_RATE_BY_TENURE_BAND_SQL = """
WITH a AS (SELECT -(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)::DOUBLE / 365.25 AS y, TARGET
           FROM application_train WHERE TARGET IS NOT NULL),
b AS (SELECT CASE WHEN y IS NULL THEN 'not employed' WHEN y < 2 THEN '<2' WHEN y < 5 THEN '2-5'
                  WHEN y < 10 THEN '5-10' ELSE '10+' END AS tenure_band, TARGET FROM a)
SELECT tenure_band, count(*)::BIGINT AS applicants, sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::BIGINT AS defaults,
       100.0::DOUBLE * (sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)) AS default_pct
FROM b GROUP BY tenure_band"""

DEFAULT_RATE_BY_INCOME_QUINTILE_SQL = """
WITH r AS (SELECT (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS income, TARGET FROM application_train),
r2 AS (SELECT * FROM r WHERE income IS NOT NULL),
e AS (SELECT quantile_cont(income, [0.2, 0.4, 0.6, 0.8]) AS q FROM r2),
t AS (SELECT CASE WHEN income <= q[1] THEN 1 WHEN income <= q[2] THEN 2 WHEN income <= q[3] THEN 3
                  WHEN income <= q[4] THEN 4 ELSE 5 END AS quintile, income, TARGET FROM r2, e)
SELECT quintile, min(income) AS lower, max(income) AS upper, count(TARGET)::BIGINT AS applicants,
       100.0::DOUBLE * avg(TARGET::DOUBLE) AS default_pct
FROM t GROUP BY quintile"""

CONTRACT_STATUS_OUTCOMES_SQL = """
SELECT NAME_CONTRACT_STATUS, count(*)::BIGINT AS applications,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM previous_application) AS pct
FROM previous_application GROUP BY NAME_CONTRACT_STATUS"""

CLIENT_TENURE_SQL = """
WITH c AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS clients, sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)::BIGINT AS new_clients,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS returning_clients,
       sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS new_share,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS returning_share,
       max(CASE WHEN n > 1 THEN n END)::BIGINT AS max_apps_returning,
       avg(CASE WHEN n > 1 THEN n END)::DOUBLE AS mean_apps_returning
FROM c"""

PORTFOLIO_KPIS_SQL = """
SELECT count(*)::BIGINT AS applicants, avg(TARGET::DOUBLE) AS default_rate,
       median((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) AS median_income,
       median((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS median_credit,
       avg(-DAYS_BIRTH::DOUBLE / 365.25) AS mean_age_years
FROM application_train"""

SMOOTHED_INCOME_RATIOS_SQL = """
SELECT SK_ID_CURR, TARGET,
       (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) / nullif((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1.0, 0) AS CREDIT_INCOME_RATIO,
       (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) / nullif((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1.0, 0) AS ANNUITY_INCOME_RATIO
FROM application_train"""

RATIO_STATS_BY_LABEL_SQL = f"""
WITH r AS ({SMOOTHED_INCOME_RATIOS_SQL}),
l AS (SELECT 'CREDIT_INCOME_RATIO' AS ratio, TARGET, CREDIT_INCOME_RATIO AS v FROM r
      UNION ALL SELECT 'ANNUITY_INCOME_RATIO', TARGET, ANNUITY_INCOME_RATIO FROM r)
SELECT ratio, TARGET, count(*)::BIGINT AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS sd
FROM l WHERE v IS NOT NULL AND TARGET IN (0, 1) GROUP BY ratio, TARGET"""
