"""Jobs over repayment records and over what was known when earlier applications were decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import repayment
from loanlens.sources.tables import read_table


def instalment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was paid on each instalment, what is still owed, and when it was paid in full."""
    return repayment.settle_instalments(read_table(spark, data_dir, "installments_payments"))


def time_to_arrears_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of earlier loans not yet 30 days late after each instalment."""
    return repayment.arrears_curves(read_table(spark, data_dir, "installments_payments"),
                                    read_table(spark, data_dir, "previous_application"))


def decision_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each earlier application's applicant before its decision day, for training without later knowledge."""
    return repayment.history_at_decision(*[read_table(spark, data_dir, t) for t in (
        "previous_application", "bureau", "installments_payments")])


# Reference SQL (DuckDB dialect).

_INSTALMENTS = """i AS (SELECT DISTINCT * REPLACE (
    CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
    CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT,
    CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT) FROM installments_payments)"""

INSTALMENT_SETTLEMENT_SQL = f"""
WITH {_INSTALMENTS},
r AS (SELECT *, DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL AS is_paid,
             sum(CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL THEN AMT_PAYMENT END) OVER (
                 PARTITION BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
                 ORDER BY DAYS_ENTRY_PAYMENT RANGE UNBOUNDED PRECEDING) AS so_far FROM i),
s AS (SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
             count(*) FILTER (is_paid) AS payments, coalesce(sum(AMT_PAYMENT) FILTER (is_paid), 0) AS paid,
             min(DAYS_ENTRY_PAYMENT) FILTER (is_paid AND AMT_INSTALMENT - so_far < 0.0005) AS settled_day FROM r GROUP BY ALL)
SELECT * EXCLUDE (settled_day), CASE WHEN AMT_INSTALMENT - paid < 0.0005 THEN 0 ELSE AMT_INSTALMENT - paid END AS owed,
       settled_day, settled_day - DAYS_INSTALMENT AS days_late FROM s"""

TIME_TO_ARREARS_CURVES_SQL = f"""
WITH {_INSTALMENTS},
l AS (SELECT SK_ID_PREV, max(NUM_INSTALMENT_NUMBER) AS last,
             min(NUM_INSTALMENT_NUMBER) FILTER (coalesce(DAYS_ENTRY_PAYMENT, 0) - DAYS_INSTALMENT > 30) AS fell
      FROM i WHERE SK_ID_PREV IS NOT NULL GROUP BY 1 HAVING last IS NOT NULL),
p AS (SELECT SK_ID_PREV, min(PRODUCT_COMBINATION) AS product FROM previous_application GROUP BY 1),
o AS (SELECT coalesce(product, 'unknown') AS product, coalesce(fell, last) AS instalment, fell FROM l LEFT JOIN p USING (SK_ID_PREV)),
n AS (SELECT product, instalment, count(fell) AS fallen, count(*) - count(fell) AS ended FROM o GROUP BY ALL),
k AS (SELECT a.product, a.instalment, (SELECT count(*) FROM o WHERE o.product = a.product AND o.instalment >= a.instalment) AS at_risk,
             fallen, ended FROM n a)
SELECT k.product, k.instalment, k.at_risk, k.fallen, k.ended,
       (SELECT product(1 - b.fallen / b.at_risk) FROM k b WHERE b.product = k.product AND b.instalment <= k.instalment) AS survival FROM k"""

DECISION_TIME_HISTORY_SQL = f"""
WITH {_INSTALMENTS},
d AS (SELECT DISTINCT SK_ID_CURR AS c, DAYS_DECISION AS d FROM previous_application),
e AS (SELECT c, d, count(*) AS n, count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS refused,
             d - max(DAYS_DECISION) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS since
      FROM d JOIN previous_application ON SK_ID_CURR = c AND DAYS_DECISION < d GROUP BY c, d),
b AS (SELECT c, d, count(*) AS n, count(*) FILTER (DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT) OR DAYS_ENDDATE_FACT >= d) AS still
      FROM d JOIN bureau ON SK_ID_CURR = c AND DAYS_CREDIT < d GROUP BY ALL),
y AS (SELECT c, d, count(*) FILTER (DAYS_ENTRY_PAYMENT < d) AS n,
             count(*) FILTER (DAYS_ENTRY_PAYMENT < d AND DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late,
             count(*) FILTER (DAYS_INSTALMENT < d AND (DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT >= d)) AS due
      FROM d JOIN i ON SK_ID_CURR = c GROUP BY ALL)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, coalesce(e.n, 0) AS earlier_applications, coalesce(refused, 0) AS earlier_refusals,
       since AS days_since_refusal, coalesce(b.n, 0) AS outside_loans, coalesce(still, 0) AS outside_open,
       coalesce(y.n, 0) AS payments, coalesce(late, 0) AS late_payments, coalesce(due, 0) AS overdue
FROM previous_application p LEFT JOIN e ON e.c = SK_ID_CURR AND e.d = DAYS_DECISION
LEFT JOIN b ON b.c = SK_ID_CURR AND b.d = DAYS_DECISION LEFT JOIN y ON y.c = SK_ID_CURR AND y.d = DAYS_DECISION"""
