"""Jobs that roll each history table up to one row per loan or applicant,
and the row-level application features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import application as app_ops
from loanlens.operators import history as hist
from loanlens.sources.tables import read_table


def loan_delinquency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.loan_delinquency(read_table(spark, data_dir, "bureau_balance"))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.bureau_rollup(read_table(spark, data_dir, "bureau"),
                              read_table(spark, data_dir, "bureau_balance"))


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.previous_rollup(read_table(spark, data_dir, "previous_application"))


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.payment_lateness(read_table(spark, data_dir, "installments_payments")).drop(
        "NUM_INSTALMENT_VERSION")


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.installment_rollup(read_table(spark, data_dir, "installments_payments"))


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.card_rollup(read_table(spark, data_dir, "credit_card_balance"))


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.pos_rollup(read_table(spark, data_dir, "pos_cash_balance"))


def history_rollups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The five applicant-level rollups, in join order: bureau, earlier
    applications, instalments, point-of-sale and cash loans, cards."""
    return [bureau_rollup(spark, data_dir), previous_application_rollup(spark, data_dir),
            installment_rollup(spark, data_dir), pos_cash_rollup(spark, data_dir),
            card_rollup(spark, data_dir)]


def application_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_ops.ratio_features(read_table(spark, data_dir, "application_train"))


def days_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_ops.days_to_years(read_table(spark, data_dir, "application_train"))


def organization_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_ops.organization_grouping(read_table(spark, data_dir, "application_train"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

LOAN_DELINQUENCY_SCORES_SQL = """
WITH b AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
s AS (SELECT *, CASE WHEN STATUS = 'C' THEN 0 WHEN STATUS IN ('0','1','2','3','4','5') THEN STATUS::INT END AS sev
      FROM b)
SELECT SK_ID_BUREAU,
       coalesce(sum(sev::DOUBLE / (abs(MONTHS_BALANCE) + 1)), 0.0) AS LOAN_SCORE,
       count(sev)::BIGINT AS MONTH_COUNT,
       avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_C,
       avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_X,
       avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_0,
       avg(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_1,
       avg(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_2,
       avg(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_3,
       avg(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_4,
       avg(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0.0 END)::DOUBLE AS STATUS_5
FROM s GROUP BY SK_ID_BUREAU"""

BUREAU_ROLLUP_SQL = f"""
WITH loans AS ({LOAN_DELINQUENCY_SCORES_SQL}),
b AS (SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CNT_CREDIT_PROLONG, CREDIT_DAY_OVERDUE,
             (CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS debt, (CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS lim,
             (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS ann, (CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS ovd,
             (CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS maxovd
      FROM bureau WHERE SK_ID_CURR IS NOT NULL),
j AS (SELECT * FROM b LEFT JOIN loans USING (SK_ID_BUREAU)),
g AS (
  SELECT SK_ID_CURR,
         sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_NUM_ACTIVE,
         sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_NUM_CLOSED,
         sum(CASE WHEN CREDIT_ACTIVE = 'Bad debt' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_NUM_BAD_DEBT,
         sum(CASE WHEN CREDIT_ACTIVE = 'Sold' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_STATUS_Sold,
         coalesce(sum(debt), 0.0) AS BUREAU_TOTAL_DEBT, coalesce(sum(lim), 0.0) AS BUREAU_TOTAL_LIMIT,
         coalesce(sum(ann), 0.0) AS BUREAU_TOTAL_ANNUITY, coalesce(sum(ovd), 0.0) AS BUREAU_CURRENT_OVERDUE_AMT,
         coalesce(sum(CNT_CREDIT_PROLONG), 0)::DOUBLE AS BUREAU_TOTAL_PROLONG_CNT,
         max(maxovd) AS BUREAU_MAX_OVERDUE_AMT, max(CREDIT_DAY_OVERDUE)::DOUBLE AS BUREAU_MAX_DAYS_OVERDUE,
         avg(LOAN_SCORE) AS LOAN_SCORE, avg(MONTH_COUNT)::DOUBLE AS MONTH_COUNT,
         avg(STATUS_C) AS STATUS_C, avg(STATUS_X) AS STATUS_X, avg(STATUS_0) AS STATUS_0, avg(STATUS_1) AS STATUS_1,
         avg(STATUS_2) AS STATUS_2, avg(STATUS_3) AS STATUS_3, avg(STATUS_4) AS STATUS_4, avg(STATUS_5) AS STATUS_5
  FROM j GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, BUREAU_NUM_ACTIVE, BUREAU_NUM_CLOSED, BUREAU_NUM_BAD_DEBT, BUREAU_STATUS_Sold,
       BUREAU_TOTAL_DEBT, BUREAU_TOTAL_LIMIT, BUREAU_TOTAL_ANNUITY, BUREAU_CURRENT_OVERDUE_AMT,
       BUREAU_TOTAL_PROLONG_CNT, BUREAU_MAX_OVERDUE_AMT, BUREAU_MAX_DAYS_OVERDUE,
       CASE WHEN BUREAU_TOTAL_LIMIT = 0 AND BUREAU_TOTAL_DEBT <> 0 THEN 0.0
            ELSE BUREAU_TOTAL_DEBT / nullif(BUREAU_TOTAL_LIMIT, 0) END AS BUREAU_CREDIT_UTILIZATION,
       LOAN_SCORE, MONTH_COUNT, STATUS_C, STATUS_X, STATUS_0, STATUS_1, STATUS_2, STATUS_3, STATUS_4, STATUS_5
FROM g"""

PREVIOUS_APPLICATION_ROLLUP_SQL = """
WITH p AS (SELECT SK_ID_CURR, NAME_CONTRACT_STATUS, DAYS_DECISION,
                  (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) / nullif((CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END), 0) AS gap,
                  (CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) AS rdp
           FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR, count(*)::BIGINT AS PREV_SK_ID_PREV_COUNT,
       avg(gap) AS PREV_PREV_CREDIT_GAP_RATIO_MEAN, min(gap) AS PREV_PREV_CREDIT_GAP_RATIO_MIN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1.0 ELSE 0.0 END)::DOUBLE AS PREV_PREV_STATUS_Refused_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Canceled' THEN 1.0 ELSE 0.0 END)::DOUBLE AS PREV_PREV_STATUS_Canceled_MEAN,
       max(DAYS_DECISION)::INT AS PREV_DAYS_DECISION_MAX,
       avg(rdp) AS PREV_RATE_DOWN_PAYMENT_MEAN, max(rdp) AS PREV_RATE_DOWN_PAYMENT_MAX
FROM p GROUP BY SK_ID_CURR"""

_LATENESS = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, NUM_INSTALMENT_VERSION,
       (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS DPD,
       (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS pay, (CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS due
FROM {src}"""

PAYMENT_LATENESS_SQL = f"""
WITH r AS ({_LATENESS.format(src='installments_payments')})
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DPD,
       CASE WHEN DPD > 0 THEN 1 ELSE 0 END AS IS_LATE, CASE WHEN DPD <= 0 THEN 1 ELSE 0 END AS IS_EARLY,
       CASE WHEN DPD > 0 THEN DPD ELSE 0.0 END AS DPD_ONLY,
       CASE WHEN due = 0 AND pay <> 0 THEN 1.0 ELSE pay / nullif(due, 0) END AS PAYMENT_DEFICIT_RATIO
FROM r"""

INSTALLMENT_ROLLUP_SQL = f"""
WITH r AS ({_LATENESS.format(src='(SELECT DISTINCT * FROM installments_payments)')}),
f AS (SELECT *, CASE WHEN DPD > 0 THEN 1 ELSE 0 END AS IS_LATE, CASE WHEN DPD <= 0 THEN 1 ELSE 0 END AS IS_EARLY,
             CASE WHEN DPD > 0 THEN DPD ELSE 0.0 END AS DPD_ONLY,
             CASE WHEN due = 0 AND pay <> 0 THEN 1.0 ELSE pay / nullif(due, 0) END AS ratio
      FROM r WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR, count(*)::BIGINT AS INST_SK_ID_PREV_COUNT, max(DPD_ONLY) AS INST_DPD_ONLY_MAX,
       avg(DPD_ONLY) AS INST_DPD_ONLY_MEAN, sum(DPD_ONLY) AS INST_DPD_ONLY_SUM,
       sum(IS_LATE)::BIGINT AS INST_IS_LATE_SUM, sum(IS_EARLY)::BIGINT AS INST_IS_EARLY_SUM,
       avg(ratio) AS INST_PAYMENT_DEFICIT_RATIO_MEAN,
       count(DISTINCT (CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END))::BIGINT AS INST_NUM_INSTALMENT_VERSION_NUNIQUE
FROM f GROUP BY SK_ID_CURR"""

CARD_ROLLUP_SQL = """
WITH c AS (
  SELECT SK_ID_CURR, SK_DPD,
         (CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) / nullif(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE, 0) AS util,
         (CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) / nullif((CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END), 0) AS cash,
         (CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) / nullif((CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END), 0) AS stress
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR, count(*)::BIGINT AS CC_MONTHS_BALANCE_COUNT, max(util) AS CC_CC_UTILIZATION_MAX,
       avg(util) AS CC_CC_UTILIZATION_MEAN, max(cash) AS CC_CC_CASH_OUT_RATIO_MAX, avg(cash) AS CC_CC_CASH_OUT_RATIO_MEAN,
       avg(stress) AS CC_CC_MIN_PAY_STRESS_MEAN, max(SK_DPD)::INT AS CC_SK_DPD_MAX
FROM c GROUP BY SK_ID_CURR"""

POS_CASH_ROLLUP_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, SK_DPD, SK_DPD_DEF, NAME_CONTRACT_STATUS AS st,
         (CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS fut, (CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS tot
  FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL)
SELECT SK_ID_CURR, count(*)::BIGINT AS POS_MONTHS_BALANCE,
       avg(CASE WHEN tot = 0 AND fut <> 0 THEN 0.0 ELSE fut / nullif(tot, 0) END) AS POS_LOAN_PROGRESS,
       max(SK_DPD)::INT AS SK_DPD, max(SK_DPD_DEF)::INT AS SK_DPD_DEF,
       avg(CASE WHEN st = 'Active' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Active,
       avg(CASE WHEN st = 'Completed' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Completed,
       avg(CASE WHEN st = 'Signed' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Signed,
       avg(CASE WHEN st = 'Returned to the store' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Returned_to_the_store,
       avg(CASE WHEN st = 'Demand' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Demand,
       avg(CASE WHEN st = 'Approved' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Approved,
       avg(CASE WHEN st = 'Amortized debt' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Amortized_debt,
       avg(CASE WHEN st = 'Canceled' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_Canceled,
       avg(CASE WHEN st = 'XNA' THEN 1.0 ELSE 0.0 END)::DOUBLE AS POS_STATUS_XNA
FROM p GROUP BY SK_ID_CURR"""

_DOCS = " + ".join(f"coalesce(FLAG_DOCUMENT_{i}, 0)" for i in range(2, 22))
_CONTACTS = " + ".join(f"coalesce({c}, 0)" for c in app_ops.CONTACT_FLAGS)

APPLICATION_RATIO_FEATURES_SQL = f"""
WITH a AS (
  SELECT SK_ID_CURR, CNT_CHILDREN, DAYS_BIRTH, OWN_CAR_AGE, CNT_FAM_MEMBERS,
         (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS inc, (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS cred,
         (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS ann, (CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS goods,
         (CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS e1, (CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS e2,
         (CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS e3,
         CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS emp,
         ({_DOCS})::INT AS NUM_DOCUMENTS, ({_CONTACTS})::INT AS NUM_CONTACT_METHODS
  FROM application_train)
SELECT SK_ID_CURR, cred / nullif(inc, 0) AS CREDIT_BY_INCOME, ann / nullif(inc, 0) AS ANNUITY_BY_INCOME,
       goods / nullif(inc, 0) AS GOODS_PRICE_BY_INCOME, inc / nullif(CNT_FAM_MEMBERS, 0) AS INCOME_PER_PERSON,
       cred / nullif(goods, 0) AS CREDIT_TO_GOODS_RATIO, cred / nullif(ann, 0) AS ANNUITY_LENGTH,
       (CNT_FAM_MEMBERS - CNT_CHILDREN)::DOUBLE AS CNT_ADULTS,
       CNT_CHILDREN::DOUBLE / nullif(CNT_FAM_MEMBERS, 0) AS CHILDREN_RATIO,
       emp::DOUBLE / nullif(DAYS_BIRTH, 0) AS EMPLOYED_TO_BIRTH_RATIO,
       NUM_DOCUMENTS, NUM_CONTACT_METHODS,
       (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0))
         / nullif((e1 IS NOT NULL)::INT + (e2 IS NOT NULL)::INT + (e3 IS NOT NULL)::INT, 0) AS EXT_SOURCE_MEAN,
       OWN_CAR_AGE / nullif(-DAYS_BIRTH::DOUBLE / 365.25, 0) AS CAR_AGE_TO_BIRTH_RATIO,
       ln(abs(cred) + 1) AS LOG_AMT_CREDIT, ln(abs(inc) + 1) AS LOG_AMT_INCOME_TOTAL,
       ln(abs(goods) + 1) AS LOG_AMT_GOODS_PRICE, ln(abs(ann) + 1) AS LOG_AMT_ANNUITY
FROM a"""

_YEARS = "CASE WHEN round_even({x}::DOUBLE / -365.0, 0) < 0 THEN NULL ELSE round_even({x}::DOUBLE / -365.0, 0) + 0.0 END"

DAYS_TO_YEARS_SQL = f"""
SELECT SK_ID_CURR,
       {_YEARS.format(x='DAYS_BIRTH')} AS AGE,
       {_YEARS.format(x='(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END)')} AS YEARS_EMPLOYED,
       {_YEARS.format(x="(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)")} AS YEARS_REGISTRATION,
       {_YEARS.format(x='DAYS_ID_PUBLISH')} AS YEARS_ID_PUBLISH,
       {_YEARS.format(x="(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)")} AS YEARS_LAST_PHONE_CHANGE
FROM application_train"""

ORGANIZATION_GROUPING_SQL = """
SELECT SK_ID_CURR,
       CASE WHEN ORGANIZATION_TYPE IS NULL THEN 'XNA'
            WHEN contains(ORGANIZATION_TYPE, 'Business Entity') THEN 'Business_Entity'
            WHEN contains(ORGANIZATION_TYPE, 'Industry') THEN 'Industry'
            WHEN contains(ORGANIZATION_TYPE, 'Trade') THEN 'Trade'
            WHEN contains(ORGANIZATION_TYPE, 'Transport') THEN 'Transport'
            WHEN ORGANIZATION_TYPE IN ('XNA', 'Self-employed', 'Medicine', 'Government', 'School',
                                       'Construction', 'Kindergarten') THEN ORGANIZATION_TYPE
            ELSE 'Other' END AS ORGANIZATION_TYPE_GROUPED
FROM application_train"""
