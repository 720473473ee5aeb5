"""Repayment records: settled instalments, arrears over a loan's life, and history as known on a past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.spread import spread

INSTALMENT_KEY = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
# Amounts are doubles, so sums of payments can miss the amount due by rounding.
ROUNDING_GAP = 0.0005
ARREARS_DAYS = 30

DECISION_COUNTS = ["earlier_applications", "earlier_refusals", "outside_loans", "outside_open", "payments", "late_payments", "overdue"]


def settle_instalments(inst: DataFrame) -> DataFrame:
    """Per instalment: its payments, what is still owed, and the day on which it was paid in full.

    Rows identical in all columns count once; a row without a paid day or
    amount is no payment.  The rows move once, by loan and instalment number,
    which also spreads an account with many loans.
    """
    paid = F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("AMT_PAYMENT").isNotNull()
    amount = F.when(paid, F.col("AMT_PAYMENT"))
    # whole-number columns only: grouping normalizes doubles, so a partitioning by them isn't recognized
    days = (spread(inst, "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER").dropDuplicates()
            .groupBy(*INSTALMENT_KEY, F.when(paid, F.col("DAYS_ENTRY_PAYMENT")).alias("_day"))
            .agg(F.count(amount).alias("_payments"), F.sum(amount).alias("_paid")))
    upto = Window.partitionBy(*INSTALMENT_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("AMT_INSTALMENT") - F.sum("_paid").over(upto) < ROUNDING_GAP
    out = days.withColumn("_reached", reached).groupBy(*INSTALMENT_KEY).agg(
        F.sum("_payments").alias("payments"), F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("paid"),
        F.min(F.when(F.col("_reached"), F.col("_day"))).alias("settled_day"))
    owed = F.col("AMT_INSTALMENT") - F.col("paid")
    return out.select(*INSTALMENT_KEY, "payments", "paid", F.when(owed < ROUNDING_GAP, 0.0).otherwise(owed).alias("owed"),
                      "settled_day", (F.col("settled_day") - F.col("DAYS_INSTALMENT")).alias("days_late"))


def arrears_curves(inst: DataFrame, prev: DataFrame) -> DataFrame:
    """Per product and instalment number, the share of loans not yet in arrears (Kaplan-Meier).

    A loan falls at its first instalment paid more than 30 days late; unpaid
    ones are counted up to the application day.  Other loans leave after their
    last instalment.  Loans without any instalment number are left out.
    """
    late = F.coalesce("DAYS_ENTRY_PAYMENT", F.lit(0.0)) - F.col("DAYS_INSTALMENT") > ARREARS_DAYS
    number = F.col("NUM_INSTALMENT_NUMBER")
    loans = inst.where(F.col("SK_ID_PREV").isNotNull()).groupBy("SK_ID_PREV").agg(
        F.min(F.when(late, number)).alias("_fell"), F.max(number).alias("_last"))
    products = prev.groupBy("SK_ID_PREV").agg(F.min("PRODUCT_COMBINATION").alias("product"))
    fell = F.col("_fell").isNotNull()
    steps = (loans.where(F.col("_last").isNotNull()).join(products, "SK_ID_PREV", "left")
             .groupBy(F.coalesce("product", F.lit("unknown")).alias("product"), F.coalesce("_fell", "_last").alias("instalment"))
             .agg(F.count_if(fell).alias("fallen"), F.count_if(~fell).alias("ended")))
    # from here on there is one row per product and instalment number
    by_number = Window.partitionBy("product").orderBy("instalment")
    at_risk = F.sum(F.col("fallen") + F.col("ended")).over(by_number.rowsBetween(0, Window.unboundedFollowing))
    stays = F.lit(1.0) - F.col("fallen") / F.col("at_risk")
    return steps.withColumn("at_risk", at_risk).select(
        "product", "instalment", "at_risk", "fallen", "ended",
        F.product(stays).over(by_number.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def _change(day: Column, **counts: Column | int) -> Column:
    """On ``day``, each named count changes by the given number."""
    return F.struct(day.cast("double").alias("day"), *[
        F.coalesce(F.lit(counts.get(c, 0)).cast("long"), F.lit(0).cast("long")).alias(c) for c in DECISION_COUNTS])


def history_at_decision(prev: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """Per earlier application, the applicant's history before its decision day, as a lender knew it then.

    Every record becomes changes of counts on certain days: a loan opens and
    later closes, an instalment falls due and is later paid.  The changes are
    summed per applicant and day before they are put in order, so even an
    account with a large part of all records has only as many rows there as days.
    """
    def changes(rows: DataFrame, *steps: Column) -> DataFrame:
        return rows.select("SK_ID_CURR", F.inline(F.array(*steps)))

    def later(start: str, end: str) -> Column:
        return F.when(F.col(start).isNotNull() & F.col(end).isNotNull(), F.greatest(F.col(start).cast("double"), F.col(end)))

    refused = (F.col("NAME_CONTRACT_STATUS") == "Refused").cast("int")
    late = (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).cast("int")
    events = (changes(prev, _change(F.col("DAYS_DECISION"), earlier_applications=1, earlier_refusals=refused))
              .union(changes(bureau, _change(F.col("DAYS_CREDIT"), outside_loans=1, outside_open=1),
                             _change(later("DAYS_CREDIT", "DAYS_ENDDATE_FACT"), outside_open=-1)))
              .union(changes(inst.dropDuplicates(), _change(F.col("DAYS_ENTRY_PAYMENT"), payments=1, late_payments=late),
                             _change(F.col("DAYS_INSTALMENT"), overdue=1),
                             _change(later("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"), overdue=-1))))
    days = (events.where(F.col("SK_ID_CURR").isNotNull() & F.col("day").isNotNull()).groupBy("SK_ID_CURR", "day")
            .agg(*[F.sum(c).alias(c) for c in DECISION_COUNTS]))
    before = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "SK_ID_CURR", F.col("day").cast("int").alias("DAYS_DECISION"), (F.col("earlier_applications") > 0).alias("_decided"),
        F.max(F.when(F.col("earlier_refusals") > 0, F.col("day"))).over(before).cast("int").alias("_refused_on"),
        *[F.sum(c).over(before).alias(c) for c in DECISION_COUNTS]).where("_decided")
    zero = F.lit(0).cast("long")
    count = {c: F.coalesce(c, zero).alias(c) for c in DECISION_COUNTS}
    return prev.select("SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION").join(known, ["SK_ID_CURR", "DAYS_DECISION"], "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", count["earlier_applications"], count["earlier_refusals"],
        (F.col("DAYS_DECISION") - F.col("_refused_on")).alias("days_since_refusal"), *[count[c] for c in DECISION_COUNTS[2:]])
