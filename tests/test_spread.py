import pytest
from pyspark.sql import functions as F

from loanlens.operators import drift, history, repayment, spread


@pytest.fixture
def rows_by_task(spark, monkeypatch):
    """Runs a job with tasks of 100 rows and returns the largest number of rows that one task got to hold."""
    seen = []

    def dealt(df, *keys):
        out = spread.spread(df, *keys, task_rows=100)
        seen.append(max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()))
        return out

    for module in (drift, history, repayment):
        monkeypatch.setattr(module, "spread", dealt)
    return seen


def test_no_task_holds_a_large_part_of_the_records(spark, rows_by_task):
    months = spark.range(10_000).select(
        F.floor(F.col("id") / 10).alias("SK_ID_BUREAU"), (-F.col("id") % 10).cast("int").alias("MONTHS_BALANCE"), F.lit("0").alias("STATUS"))
    loans = months.select("SK_ID_BUREAU", F.lit("Car loan").alias("CREDIT_TYPE")).distinct()
    assert history.loan_delinquency(months.union(months)).where("MONTH_COUNT = 10").count() == 1_000
    assert drift.roll_rates(months.union(months), loans).first().steps == 9_000

    # one applicant has all loans
    paid = spark.range(10_000).select(
        F.floor(F.col("id") / 10).alias("SK_ID_PREV"), F.lit(1).cast("long").alias("SK_ID_CURR"), F.lit(1.0).alias("NUM_INSTALMENT_VERSION"),
        (F.col("id") % 10).cast("int").alias("NUM_INSTALMENT_NUMBER"), F.lit(-5.0).alias("DAYS_INSTALMENT"),
        F.lit(-6.0).alias("DAYS_ENTRY_PAYMENT"), F.lit(10.0).alias("AMT_INSTALMENT"), F.lit(10.0).alias("AMT_PAYMENT"))
    assert history.installment_rollup(paid.union(paid)).first().INST_SK_ID_PREV_COUNT == 10_000
    assert repayment.settle_instalments(paid.union(paid)).where("owed = 0").count() == 10_000
    assert len(rows_by_task) == 4 and max(rows_by_task) < 500
