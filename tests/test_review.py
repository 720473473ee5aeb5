import random

import pytest

from loanlens.operators import calibrate, fairness
from loanlens.plans import review as P

CASES = [("score_calibration", P.SCORE_CALIBRATION_SQL), ("fair_lending_audit", P.FAIR_LENDING_AUDIT_SQL)]
LINES = "model_version string, SK_ID_CURR long, probability double, TARGET int"


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, sql, odd):
    from tests.helpers import assert_same, duck

    folder = odd_dir if odd else data_dir
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


def test_calibration_by_hand(spark):
    lines = [("m", i, p, y) for i, (p, y) in enumerate([(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.4, 1)])] + [("one", 9, 0.7, 1)]
    got = {(r.model_version, r.probability): r.calibrated for r in calibrate.isotonic_calibration(spark.createDataFrame(lines, LINES)).collect()}
    assert got == {("m", 0.1): 0, ("m", 0.2): pytest.approx(1 / 3), ("m", 0.3): pytest.approx(1 / 3), ("m", 0.4): 1, ("one", 0.7): 1}


@pytest.mark.parametrize("run_scores", [50, 100_000])
def test_calibration_rises_keeps_defaults_and_is_closest(spark, run_scores):
    rnd = random.Random(4)
    lines = []
    for i in range(4_000):
        p = round(rnd.random() ** 3, 4)
        lines.append(("m", i, p, int(rnd.random() < 0.5 * p + 0.1)))
    rows = sorted(calibrate.isotonic_calibration(spark.createDataFrame(lines, LINES), run_scores).collect(), key=lambda r: r.probability)
    rates = [r.calibrated for r in rows]
    assert rates == sorted(rates) and 0 <= rates[0] and rates[-1] <= 1
    assert sum(r.scored * r.calibrated for r in rows) == pytest.approx(sum(r.defaults for r in rows))
    # up to any score there are at least as many defaults as the curve says, or a lower start would fit better
    gap = 0.0
    for r in rows:
        gap += r.defaults - r.scored * r.calibrated
        assert gap > -1e-6
    assert len(set(rates)) > 10


def test_groups_are_compared_with_the_largest(spark):
    app = spark.createDataFrame([(1, "F", -9000, "Married"), (2, "F", -9000, "Married"), (3, "M", -20000, "Single"), (3, "M", -20000, "Single"),
                                 (4, None, None, "Single")],
                                "SK_ID_CURR long, CODE_GENDER string, DAYS_BIRTH int, NAME_FAMILY_STATUS string")
    log = spark.createDataFrame([("m", 1, 0.1, 0), ("m", 1, 0.1, 0), ("m", 2, 0.5, 0), ("m", 3, 0.19, 1), ("m", 4, 0.2, None),
                                 ("m", 5, 0.1, 0), ("m", 1, None, 0)], LINES)
    got = {(r.attribute, r.group_name): tuple(r)[3:] for r in fairness.group_outcomes(log, app).collect()}
    assert got == {
        ("gender", "F"): (2, 1, 1, 0.5, 1.0, 2, 0.5), ("gender", "M"): (1, 1, 0, 1.0, 2.0, 0, None), ("gender", None): (1, 0, 0, 0.0, 0.0, 0, None),
        ("age_band", "<30"): (2, 1, 1, 0.5, 1.0, 2, 0.5), ("age_band", "50-59"): (1, 1, 0, 1.0, 2.0, 0, None),
        ("age_band", None): (1, 0, 0, 0.0, 0.0, 0, None),
        ("family_status", "Married"): (2, 1, 1, 0.5, 1.0, 2, 0.5), ("family_status", "Single"): (2, 1, 0, 0.5, 1.0, 0, None)}
