import pytest

from loanlens.plans import quality as Q

CASES = [
    ("table_overview", Q.TABLE_OVERVIEW_SQL),
    ("missing_value_profile", Q.MISSING_VALUE_PROFILE_SQL),
    ("duplicate_report", Q.DUPLICATE_REPORT_SQL),
    ("referential_integrity_report", Q.REFERENTIAL_INTEGRITY_REPORT_SQL),
    ("raw_table_ingest", Q.RAW_TABLE_INGEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(Q, name)(spark, data_dir), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.helpers import assert_same, duck

    assert_same(getattr(Q, name)(spark, odd_dir), duck(odd_dir), sql)


def test_ingest_writes_typed_tables(spark, data_dir, tmp_path):
    out = str(tmp_path / "typed")
    Q.raw_table_ingest(spark, data_dir, out)
    test = spark.read.parquet(f"{out}/application_test")
    assert "SK_ID_CURR" in test.columns and "tSK_ID_CURR" not in test.columns
    bb = spark.read.parquet(f"{out}/bureau_balance")
    assert dict(bb.dtypes)["STATUS"] == "string"
    from pyspark.sql import functions as F

    inst = spark.read.parquet(f"{out}/installments_payments")
    assert inst.where(F.isnan("AMT_PAYMENT")).count() == 0
