"""Roll borrowing and repayment histories up to one row per loan or applicant.

Every rollup is a single hash aggregation: Spark splits it into a map-side
partial aggregate and a final one, so a portfolio account with a large share
of the rows never lands whole on one task.  Where the input can carry
re-delivered copies, they are removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import count_where, div_fill, safe_div, share, sum0
from loanlens.operators.spread import spread

# Monthly status codes of outside loans: C closed, X unknown, 0..5 months past due.
BUREAU_STATUSES = ("C", "X", "0", "1", "2", "3", "4", "5")

# Outside-loan states counted per applicant, with their output names.
CREDIT_ACTIVE_COUNTS = (
    ("Active", "BUREAU_NUM_ACTIVE"),
    ("Closed", "BUREAU_NUM_CLOSED"),
    ("Bad debt", "BUREAU_NUM_BAD_DEBT"),
    ("Sold", "BUREAU_STATUS_Sold"),
)

# Contract states of point-of-sale and cash loans that get a share column.
POS_STATUSES = ("Active", "Completed", "Signed", "Returned to the store", "Demand",
                "Approved", "Amortized debt", "Canceled", "XNA")

# Earlier-application states whose share is kept per applicant.
PREV_STATUS_SHARES = ("Refused", "Canceled")


def loan_delinquency(balance: DataFrame) -> DataFrame:
    """Per outside loan: recency-weighted delinquency score and status shares.

    Severity is 0 for 'C' and 0..5 for the digit codes; anything else is
    missing.  LOAN_SCORE sums severity / (|month| + 1) (0 when nothing is
    summed), MONTH_COUNT counts months with a severity, STATUS_<s> is the
    share of the loan's rows with that exact status.  Re-delivered months
    are dropped first; the shuffle on SK_ID_BUREAU serves both the de-dup
    and the aggregation.
    """
    months = (spread(balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").where(F.col("SK_ID_BUREAU").isNotNull()), "SK_ID_BUREAU")
              .dropDuplicates(["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"]))
    status = F.col("STATUS")
    severity = (F.when(status == "C", F.lit(0))
                .when(status.isin("0", "1", "2", "3", "4", "5"), status.cast("int")))
    weighted = severity / (F.abs(F.col("MONTHS_BALANCE")) + F.lit(1)).cast("double")
    aggs = [sum0(weighted).cast("double").alias("LOAN_SCORE"),
            F.count(severity).alias("MONTH_COUNT")]
    aggs += [share(status == s).alias(f"STATUS_{s}") for s in BUREAU_STATUSES]
    return months.groupBy("SK_ID_BUREAU").agg(*aggs)


def attach_loan_history(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Each outside loan with its monthly delinquency summary (NULL without months)."""
    return bureau.join(loans, on="SK_ID_BUREAU", how="left")


def bureau_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per applicant: outside-loan counts by state, sums, maxima, utilization,
    and the unweighted mean of each loan's delinquency summary."""
    loans = attach_loan_history(
        bureau.where(F.col("SK_ID_CURR").isNotNull()).select(
            "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM",
            "AMT_ANNUITY", "AMT_CREDIT_SUM_OVERDUE", "CNT_CREDIT_PROLONG", "AMT_CREDIT_MAX_OVERDUE",
            "CREDIT_DAY_OVERDUE"),
        loan_delinquency(balance))
    aggs = [count_where(F.col("CREDIT_ACTIVE") == v).alias(name) for v, name in CREDIT_ACTIVE_COUNTS]
    aggs += [
        sum0("AMT_CREDIT_SUM_DEBT").cast("double").alias("BUREAU_TOTAL_DEBT"),
        sum0("AMT_CREDIT_SUM").cast("double").alias("BUREAU_TOTAL_LIMIT"),
        sum0("AMT_ANNUITY").cast("double").alias("BUREAU_TOTAL_ANNUITY"),
        sum0("AMT_CREDIT_SUM_OVERDUE").cast("double").alias("BUREAU_CURRENT_OVERDUE_AMT"),
        sum0("CNT_CREDIT_PROLONG").cast("double").alias("BUREAU_TOTAL_PROLONG_CNT"),
        F.max("AMT_CREDIT_MAX_OVERDUE").cast("double").alias("BUREAU_MAX_OVERDUE_AMT"),
        F.max("CREDIT_DAY_OVERDUE").cast("double").alias("BUREAU_MAX_DAYS_OVERDUE"),
    ]
    loan_cols = ["LOAN_SCORE", "MONTH_COUNT"] + [f"STATUS_{s}" for s in BUREAU_STATUSES]
    aggs += [F.avg(c).alias(c) for c in loan_cols]
    out = loans.groupBy("SK_ID_CURR").agg(*aggs)
    util = div_fill("BUREAU_TOTAL_DEBT", "BUREAU_TOTAL_LIMIT", 0.0).alias("BUREAU_CREDIT_UTILIZATION")
    head = ["SK_ID_CURR"] + [n for _, n in CREDIT_ACTIVE_COUNTS] + [
        "BUREAU_TOTAL_DEBT", "BUREAU_TOTAL_LIMIT", "BUREAU_TOTAL_ANNUITY", "BUREAU_CURRENT_OVERDUE_AMT",
        "BUREAU_TOTAL_PROLONG_CNT", "BUREAU_MAX_OVERDUE_AMT", "BUREAU_MAX_DAYS_OVERDUE"]
    return out.select(*head, util, *loan_cols)


def previous_rollup(prev: DataFrame, statuses=PREV_STATUS_SHARES) -> DataFrame:
    """Per applicant: earlier-application count, credit-to-application gap ratio,
    shares of the given contract states, latest decision and down-payment rates."""
    gap = safe_div("AMT_CREDIT", "AMT_APPLICATION")
    aggs = [F.count(F.lit(1)).alias("PREV_SK_ID_PREV_COUNT"),
            F.avg(gap).alias("PREV_PREV_CREDIT_GAP_RATIO_MEAN"),
            F.min(gap).alias("PREV_PREV_CREDIT_GAP_RATIO_MIN")]
    aggs += [share(F.col("NAME_CONTRACT_STATUS") == s).alias(f"PREV_PREV_STATUS_{s}_MEAN") for s in statuses]
    aggs += [F.max("DAYS_DECISION").alias("PREV_DAYS_DECISION_MAX"),
             F.avg("RATE_DOWN_PAYMENT").alias("PREV_RATE_DOWN_PAYMENT_MEAN"),
             F.max("RATE_DOWN_PAYMENT").alias("PREV_RATE_DOWN_PAYMENT_MAX")]
    return prev.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(*aggs)


def payment_lateness(inst: DataFrame) -> DataFrame:
    """Per payment row: days past due, late and early flags, and paid over due.

    DPD = paid day - due day.  IS_LATE, IS_EARLY and DPD_ONLY are 0 when DPD
    is missing.  A nonzero payment against nothing due gives ratio 1.
    """
    dpd = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return inst.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
        dpd.cast("double").alias("DPD"),
        F.when(dpd > 0, 1).otherwise(0).alias("IS_LATE"),
        F.when(dpd <= 0, 1).otherwise(0).alias("IS_EARLY"),
        F.when(dpd > 0, dpd).otherwise(F.lit(0.0)).cast("double").alias("DPD_ONLY"),
        div_fill("AMT_PAYMENT", "AMT_INSTALMENT", 1.0).alias("PAYMENT_DEFICIT_RATIO"),
        "NUM_INSTALMENT_VERSION",
    )


def installment_rollup(inst: DataFrame) -> DataFrame:
    """Per applicant: payment rows, lateness statistics, late and early counts,
    mean paid-to-due ratio and distinct instalment versions.

    Identical re-delivered rows count once.  The de-dup shuffles by loan, so a
    hot applicant key is spread over many tasks; the rollup then shuffles only
    partial aggregates, of which there are few per loan.
    """
    once = spread(inst.where(F.col("SK_ID_CURR").isNotNull()), "SK_ID_PREV", "SK_ID_CURR").dropDuplicates()
    rows = payment_lateness(once)
    return rows.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("INST_SK_ID_PREV_COUNT"),
        F.max("DPD_ONLY").alias("INST_DPD_ONLY_MAX"),
        F.avg("DPD_ONLY").alias("INST_DPD_ONLY_MEAN"),
        F.sum("DPD_ONLY").alias("INST_DPD_ONLY_SUM"),
        F.sum("IS_LATE").cast("bigint").alias("INST_IS_LATE_SUM"),
        F.sum("IS_EARLY").cast("bigint").alias("INST_IS_EARLY_SUM"),
        F.avg("PAYMENT_DEFICIT_RATIO").alias("INST_PAYMENT_DEFICIT_RATIO_MEAN"),
        F.count_distinct("NUM_INSTALMENT_VERSION").alias("INST_NUM_INSTALMENT_VERSION_NUNIQUE"),
    )


def card_rollup(cc: DataFrame) -> DataFrame:
    """Per applicant: card months, utilization, cash-out share, minimum-payment
    stress and worst days past due; each ratio is missing on a zero divisor."""
    util = safe_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")
    cash = safe_div("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT")
    stress = safe_div("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY")
    return cc.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("CC_MONTHS_BALANCE_COUNT"),
        F.max(util).alias("CC_CC_UTILIZATION_MAX"),
        F.avg(util).alias("CC_CC_UTILIZATION_MEAN"),
        F.max(cash).alias("CC_CC_CASH_OUT_RATIO_MAX"),
        F.avg(cash).alias("CC_CC_CASH_OUT_RATIO_MEAN"),
        F.avg(stress).alias("CC_CC_MIN_PAY_STRESS_MEAN"),
        F.max("SK_DPD").alias("CC_SK_DPD_MAX"),
    )


def pos_rollup(pos: DataFrame, statuses=POS_STATUSES) -> DataFrame:
    """Per applicant: point-of-sale and cash months, mean remaining share of
    instalments (nonzero over zero gives 0), worst days past due, status shares."""
    progress = div_fill("CNT_INSTALMENT_FUTURE", "CNT_INSTALMENT", 0.0)
    aggs = [F.count(F.lit(1)).alias("POS_MONTHS_BALANCE"),
            F.avg(progress).alias("POS_LOAN_PROGRESS"),
            F.max("SK_DPD").alias("SK_DPD"),
            F.max("SK_DPD_DEF").alias("SK_DPD_DEF")]
    aggs += [share(F.col("NAME_CONTRACT_STATUS") == s).alias("POS_STATUS_" + s.replace(" ", "_"))
             for s in statuses]
    return pos.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(*aggs)


def approval_history(app: DataFrame, prev: DataFrame) -> DataFrame:
    """Per applicant: earlier applications, refusals, approvals and approval
    rate, all 0 without history.  The earlier applications are aggregated to
    one row per applicant before the join, so the join never fans out."""
    counts = prev.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("PREV_APP_COUNT"),
        count_where(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("PREV_REFUSED_COUNT"),
        count_where(F.col("NAME_CONTRACT_STATUS") == "Approved").alias("PREV_APPROVED_COUNT"),
    )
    joined = app.select("SK_ID_CURR", "TARGET").join(counts, "SK_ID_CURR", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "SK_ID_CURR", "TARGET",
        F.coalesce("PREV_APP_COUNT", zero).alias("PREV_APP_COUNT"),
        F.coalesce("PREV_REFUSED_COUNT", zero).alias("PREV_REFUSED_COUNT"),
        F.coalesce("PREV_APPROVED_COUNT", zero).alias("PREV_APPROVED_COUNT"),
        F.coalesce(safe_div("PREV_APPROVED_COUNT", "PREV_APP_COUNT"), F.lit(0.0)).alias("APPROVAL_RATE"),
    )
