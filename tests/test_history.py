import pytest

from loanlens.plans import history as H

CASES = [
    ("loan_delinquency_scores", H.LOAN_DELINQUENCY_SCORES_SQL),
    ("bureau_rollup", H.BUREAU_ROLLUP_SQL),
    ("previous_application_rollup", H.PREVIOUS_APPLICATION_ROLLUP_SQL),
    ("payment_lateness", H.PAYMENT_LATENESS_SQL),
    ("installment_rollup", H.INSTALLMENT_ROLLUP_SQL),
    ("card_rollup", H.CARD_ROLLUP_SQL),
    ("pos_cash_rollup", H.POS_CASH_ROLLUP_SQL),
    ("application_ratio_features", H.APPLICATION_RATIO_FEATURES_SQL),
    ("days_to_years", H.DAYS_TO_YEARS_SQL),
    ("organization_grouping", H.ORGANIZATION_GROUPING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(H, name)(spark, data_dir), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.helpers import assert_same, duck

    assert_same(getattr(H, name)(spark, odd_dir), duck(odd_dir), sql)
