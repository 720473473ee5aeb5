"""Jobs that review logged scores before they are used for decisions: calibration and equal treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import calibrate, evaluate, fairness
from loanlens.sources.tables import read_table


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores as probabilities that match the observed defaults, per model version."""
    return calibrate.isotonic_calibration(evaluate.usable(read_table(spark, data_dir, "score_log")))


def fair_lending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model version approves applicants, and turns away good payers, by group."""
    return fairness.group_outcomes(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "application_train"))


# Reference SQL (DuckDB dialect).

# The calibrated value is the largest, over all starts up to a score, of the smallest mean from there to any end past it.
SCORE_CALIBRATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND NOT isnan(probability) AND TARGET IS NOT NULL),
p AS (SELECT model_version, probability, count(*) AS scored, count(*) FILTER (TARGET = 1) AS defaults FROM l GROUP BY ALL),
c AS (SELECT *, sum(scored) OVER w AS n, sum(defaults) OVER w AS d FROM p
      WINDOW w AS (PARTITION BY model_version ORDER BY probability)),
m AS (SELECT b.model_version, b.probability, min((b.d - a.d + a.defaults) / (b.n - a.n + a.scored)) OVER (
          PARTITION BY a.model_version, a.probability ORDER BY b.probability DESC) AS low
      FROM c a JOIN c b ON a.model_version = b.model_version AND a.probability <= b.probability)
SELECT model_version, probability, scored, defaults, max(low) AS calibrated
FROM p JOIN m USING (model_version, probability) GROUP BY ALL"""

FAIR_LENDING_AUDIT_SQL = """
WITH a AS (SELECT SK_ID_CURR, min({'g': CODE_GENDER, 'a': CASE
             WHEN -DAYS_BIRTH / 365.25 < 30 THEN '<30' WHEN -DAYS_BIRTH / 365.25 < 40 THEN '30-39' WHEN -DAYS_BIRTH / 365.25 < 50 THEN '40-49'
             WHEN -DAYS_BIRTH / 365.25 < 60 THEN '50-59' WHEN DAYS_BIRTH IS NOT NULL THEN '60+' END, 'f': NAME_FAMILY_STATUS}) AS p
           FROM application_train GROUP BY 1),
l AS (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL AND NOT isnan(probability)),
x AS (SELECT model_version, 'gender' AS attribute, p.g AS group_name, probability AS s, TARGET AS y FROM l JOIN a USING (SK_ID_CURR)
      UNION ALL SELECT model_version, 'age_band', p.a, probability, TARGET FROM l JOIN a USING (SK_ID_CURR)
      UNION ALL SELECT model_version, 'family_status', p.f, probability, TARGET FROM l JOIN a USING (SK_ID_CURR)),
c AS (SELECT model_version, attribute, group_name, count(*) AS scored, count(*) FILTER (s < 0.2) AS approved,
             count(*) FILTER (s >= 0.5) AS declined, count(*) FILTER (s < 0.2) / count(*) AS approval_rate,
             count(*) FILTER (y = 0) AS good_payers, count(*) FILTER (y = 0 AND s >= 0.5) AS away FROM x GROUP BY ALL)
SELECT model_version, attribute, group_name, scored, approved, declined, approval_rate,
       approval_rate / nullif(first_value(approval_rate) OVER (
           PARTITION BY model_version, attribute ORDER BY scored DESC, group_name NULLS LAST), 0) AS approval_ratio,
       good_payers, away / nullif(good_payers, 0) AS good_declined_rate FROM c"""
