import pytest

from loanlens.operators import repayment as R
from loanlens.plans import repayment as P

CASES = [
    ("instalment_settlement", P.INSTALMENT_SETTLEMENT_SQL),
    ("time_to_arrears_curves", P.TIME_TO_ARREARS_CURVES_SQL),
    ("decision_time_history", P.DECISION_TIME_HISTORY_SQL),
]
INSTALMENTS = ("SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
               "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
APPLICATIONS = "SK_ID_PREV long, SK_ID_CURR long, DAYS_DECISION int, NAME_CONTRACT_STATUS string, PRODUCT_COMBINATION string"
LOANS = "SK_ID_CURR long, DAYS_CREDIT int, DAYS_ENDDATE_FACT double"


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, sql, odd):
    from tests.helpers import assert_same, duck

    folder = odd_dir if odd else data_dir
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


def test_partial_payments_settle_an_instalment(spark):
    rows = [(1, 1, 1.0, 1, -50.0, -52.0, 100.0, 60.0), (1, 1, 1.0, 1, -50.0, -45.0, 100.0, 40.0),
            (1, 1, 1.0, 1, -50.0, -45.0, 100.0, 40.0),  # delivered twice
            (1, 1, 1.0, 2, -20.0, -20.0, 100.0, 30.0), (1, 1, 1.0, 2, -20.0, None, 100.0, 70.0),
            (1, 1, 1.0, 3, -10.0, None, 80.0, None),
            (1, 1, 1.0, 4, -5.0, -9.0, 0.3, 0.1), (1, 1, 1.0, 4, -5.0, -8.0, 0.3, 0.2), (1, 1, 1.0, 4, -5.0, -1.0, 0.3, 5.0),
            (None, None, None, None, None, None, None, None)]
    got = {r.NUM_INSTALMENT_NUMBER: (r.payments, round(r.paid, 6), r.owed, r.settled_day, r.days_late)
           for r in R.settle_instalments(spark.createDataFrame(rows, INSTALMENTS)).collect()}
    assert got == {1: (2, 100.0, 0.0, -45.0, 5.0), 2: (1, 30.0, 70.0, None, None), 3: (0, 0.0, 80.0, None, None),
                   4: (3, 5.3, 0.0, -8.0, -3.0), None: (0, 0.0, None, None, None)}


def test_unfinished_loans_leave_the_arrears_curve(spark):
    def row(loan, number, late):
        return (loan, 1, 1.0, number, -100.0, -100.0 + late, 10.0, 10.0)

    inst = spark.createDataFrame([row(1, 1, 0), row(1, 2, 31), row(1, 3, 40), row(2, 2, 30), row(2, 3, 99), row(3, 1, -5), row(3, 2, 0)], INSTALMENTS)
    prev = spark.createDataFrame([(1, 1, -200, "Approved", "card"), (2, 1, -200, "Approved", "card"), (3, 1, -200, "Approved", "card")], APPLICATIONS)
    got = sorted(tuple(r) for r in R.arrears_curves(inst, prev).collect())
    assert got == [("card", 2, 3, 1, 1, pytest.approx(2 / 3)), ("card", 3, 1, 1, 0, 0.0)]
    assert {r.product for r in R.arrears_curves(inst, prev.limit(0)).collect()} == {"unknown"}


def test_history_holds_only_what_was_known_on_the_day(spark):
    prev = [(1, 7, -300, "Refused", None), (2, 7, -200, "Approved", None), (3, 7, -200, "Refused", None), (4, 7, -100, "Approved", None),
            (5, 8, -100, "Approved", None), (6, None, -100, "Refused", None), (7, 7, None, "Refused", None)]
    loans = [(7, -250, -150.0), (7, -250, None), (7, -200, None), (7, -120, -130.0), (None, -900, None)]
    paid = [(1, 7, 1.0, 1, -210.0, -205.0, 10.0, 10.0), (1, 7, 1.0, 2, -201.0, -200.0, 10.0, 10.0), (1, 7, 1.0, 3, -150.0, None, 10.0, None),
            (1, 7, 1.0, 4, -90.0, -101.0, 10.0, 10.0)]

    def history(prev, loans, paid):
        rows = R.history_at_decision(spark.createDataFrame(prev, APPLICATIONS), spark.createDataFrame(loans, LOANS),
                                     spark.createDataFrame(paid, INSTALMENTS)).collect()
        return {r.SK_ID_PREV: tuple(r)[3:] for r in rows}

    none = (0, 0, None, 0, 0, 0, 0, 0)
    got = history(prev, loans, paid)
    assert got == {1: none, 2: (1, 1, 100, 2, 2, 1, 1, 1), 3: (1, 1, 100, 2, 2, 1, 1, 1), 4: (3, 2, 100, 4, 2, 3, 2, 1),
                   5: none, 6: none, 7: none}
    later = history(prev + [(8, 7, -200, "Refused", None)], loans + [(7, -200, -199.0)], paid + [(1, 7, 1.0, 5, -200.0, -200.0, 9.0, 9.0)])
    assert {k: later[k] for k in (1, 2, 3)} == {k: got[k] for k in (1, 2, 3)}
