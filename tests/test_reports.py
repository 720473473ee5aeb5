from loanlens.plans import reports as R


def test_feature_cleaning_matches_reference_sql(spark, data_dir, con):
    from tests.helpers import assert_same

    assert_same(R.feature_cleaning(spark, data_dir), con, R.FEATURE_CLEANING_SQL)


def test_feature_cleaning_odd_rows(spark, odd_dir):
    from tests.helpers import assert_same, duck

    assert_same(R.feature_cleaning(spark, odd_dir), duck(odd_dir), R.FEATURE_CLEANING_SQL)


def test_no_history_example(spark):
    from loanlens.plans import features as feat

    app = spark.createDataFrame([(1,)], "SK_ID_CURR long")
    empty = {
        "bureau": spark.createDataFrame([], "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, "
                                            "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM double, AMT_ANNUITY double, "
                                            "AMT_CREDIT_SUM_OVERDUE double, CNT_CREDIT_PROLONG int, "
                                            "AMT_CREDIT_MAX_OVERDUE double, CREDIT_DAY_OVERDUE int"),
        "bureau_balance": spark.createDataFrame([], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"),
        "installments_payments": spark.createDataFrame(
            [], "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
                "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"),
        "pos_cash_balance": spark.createDataFrame(
            [], "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, CNT_INSTALMENT double, "
                "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"),
    }
    row = feat.feature_cleaning(app, empty).collect()[0]
    assert row.BUREAU_TOTAL_DEBT == 0 and row.LOAN_SCORE == 0
    assert row.INST_IS_LATE_SUM == 0 and row.INST_SK_ID_PREV_COUNT == 0
    assert row.INST_DPD_ONLY_MAX is None and row.POS_MONTHS_BALANCE is None


def _values(report):
    rows = report.collect()
    found = {(r.section, r.subject, r.item, r.metric): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_report_against_counts_by_sql(spark, data_dir, con):
    found = _values(R.raw_data_quality_report(spark, data_dir))

    def one(sql):
        return con.sql(sql).fetchall()[0][0]

    assert found["requests", "score_requests", None, "requests"] == one("SELECT count(*) FROM score_requests")
    assert found["requests", "score_requests", None, "empty_payloads"] == one("SELECT count(*) FROM score_requests WHERE trim(payload) = ''")
    assert found["requests", "score_requests", None, "malformed"] == one(
        "SELECT count(*) FROM score_requests WHERE NOT json_valid(payload) OR json_type(CASE WHEN json_valid(payload) THEN payload ELSE '0' END) <> 'OBJECT'")
    assert found["requests", "score_requests", None, "arrived_over_an_hour_late"] == one(
        "SELECT count(*) FROM score_requests WHERE received_at > event_time + INTERVAL 1 HOUR")
    assert found["sentinels", "application_train", "DAYS_EMPLOYED", "sentinel_rows"] == one(
        "SELECT count(*) FROM application_train WHERE DAYS_EMPLOYED = 365243")
    missing = one("SELECT count(*) FROM application_train WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)")
    assert found["missing", "application_train", "OWN_CAR_AGE", "missing"] == missing > 0
    repeated = one("SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) FROM installments_payments")
    assert [v for (s, t, _, m), v in found.items() if (s, t, m) == ("duplicates", "installments_payments", "repeated_rows")] == [repeated]


def test_profile_report_against_counts_by_sql(spark, data_dir, con):
    found = _values(R.eda_profile_report(spark, data_dir))
    rows, defaults = con.sql("SELECT count(*), sum(TARGET) FROM application_train").fetchall()[0]
    assert found["overview", "application_train", None, "rows"] == rows
    assert found["class_balance", "application_train", "1", "applicants"] == defaults
    mean, median = con.sql("SELECT avg(AMT_CREDIT), quantile_cont(AMT_CREDIT, 0.5) FROM application_train").fetchall()[0]
    assert abs(found["numeric_summary", "application_train", "AMT_CREDIT", "mean"] / mean - 1) < 1e-9
    assert found["numeric_summary", "application_train", "AMT_CREDIT", "median"] == median
    for level, n, pct in con.sql("SELECT CODE_GENDER, count(*), 100 * avg(TARGET) FROM application_train GROUP BY 1").fetchall():
        assert found["category_levels", "application_train", f"CODE_GENDER={level}", "count"] == n
        assert abs(found["default_rate_by_category", "application_train", f"CODE_GENDER={level}", "default_pct"] - pct) < 1e-9
    r = con.sql("SELECT corr(DAYS_BIRTH, TARGET) FROM application_train").fetchall()[0][0]
    assert abs(found["label_correlation", "application_train", "DAYS_BIRTH", "r"] - r) < 1e-9
