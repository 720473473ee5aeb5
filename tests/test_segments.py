import pytest

from loanlens.plans import segments as S

CASES = [
    ("approval_history", S.APPROVAL_HISTORY_SQL),
    ("refusal_default_gap", S.REFUSAL_DEFAULT_GAP_SQL),
    ("default_rate_by_application_count", S.DEFAULT_RATE_BY_APPLICATION_COUNT_SQL),
    ("default_rate_by_approval_bucket", S.DEFAULT_RATE_BY_APPROVAL_BUCKET_SQL),
    ("history_coverage", S.HISTORY_COVERAGE_SQL),
    ("default_rate_by_age_band", S.DEFAULT_RATE_BY_AGE_BAND_SQL),
    ("default_rate_by_income_quintile", S.DEFAULT_RATE_BY_INCOME_QUINTILE_SQL),
    ("default_rate_by_tenure_band", S.DEFAULT_RATE_BY_TENURE_BAND_SQL),
    ("contract_status_outcomes", S.CONTRACT_STATUS_OUTCOMES_SQL),
    ("client_tenure", S.CLIENT_TENURE_SQL),
    ("portfolio_kpis", S.PORTFOLIO_KPIS_SQL),
    ("smoothed_income_ratios", S.SMOOTHED_INCOME_RATIOS_SQL),
    ("ratio_stats_by_label", S.RATIO_STATS_BY_LABEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(S, name)(spark, data_dir), con, sql)


def test_refusal_gap_hand_worked(spark):
    from loanlens.operators.segments import refusal_gap

    hist = spark.createDataFrame(
        [(1, 1, 1), (2, 0, 2), (3, 1, 0), (4, 0, 0), (5, 0, 0), (6, None, 3)],
        "SK_ID_CURR long, TARGET int, PREV_REFUSED_COUNT long")
    rows = {r.refused_before: r for r in refusal_gap(hist).collect()}
    assert rows[True].applicants == 2 and rows[True].defaults == 1
    assert rows[False].applicants == 3 and rows[False].defaults == 1
    assert rows[True].gap_points == pytest.approx(50.0 - 100.0 / 3)


def test_approval_bucket_edges(spark):
    from loanlens.operators.segments import rate_by_approval_bucket

    hist = spark.createDataFrame([(1, 0, 0.0), (2, 1, 0.5), (3, 0, 0.51)],
                                 "SK_ID_CURR long, TARGET int, APPROVAL_RATE double")
    rows = {r.bucket: r for r in rate_by_approval_bucket(spark, hist).collect()}
    assert [rows[b].applicants for b in ("No History", "Low (0-50%)", "High (50-100%)")] == [1, 1, 1]
    assert rows["Low (0-50%)"].default_pct == 100.0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.helpers import assert_same, duck

    assert_same(getattr(S, name)(spark, odd_dir), duck(odd_dir), sql)


def test_rates_by_category_by_hand(spark):
    from loanlens.operators.segments import rate_by_category

    app = spark.createDataFrame([(1, 1, "a", "x"), (2, 0, "a", None), (3, 0, "a", "x "), (4, 0, "b", "x"), (5, None, "b", "x"), (6, 1, None, "x")],
                                "SK_ID_CURR long, TARGET int, KIND string, SIDE string")
    got = {(r.column_name, r.level): (r.applicants, round(r.default_pct, 6), round(r.repaid_pct, 6)) for r in rate_by_category(app).collect()}
    assert got == {("KIND", "a"): (3, 33.333333, 66.666667), ("KIND", "b"): (1, 0.0, 100.0),
                   ("SIDE", "x"): (3, 66.666667, 33.333333), ("SIDE", "x "): (1, 0.0, 100.0)}
