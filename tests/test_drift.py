import math

import pytest

from loanlens.operators import drift as D
from loanlens.plans import drift as P

CASES = [
    ("attribution_drift", P.ATTRIBUTION_DRIFT_SQL),
    ("release_swap_analysis", P.RELEASE_SWAP_ANALYSIS_SQL),
    ("segment_model_monitoring", P.SEGMENT_MODEL_MONITORING_SQL),
    ("delinquency_roll_rates", P.DELINQUENCY_ROLL_RATES_SQL),
]


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, sql, odd):
    from tests.helpers import assert_same, duck

    folder = odd_dir if odd else data_dir
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


def test_roll_rates_skip_gaps(spark):
    months = spark.createDataFrame([(1, -4, "0"), (1, -3, "1"), (1, -3, "1"), (1, -1, "0"), (1, 0, "0")],
                                   "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    loans = spark.createDataFrame([], "SK_ID_BUREAU long, CREDIT_TYPE string")
    got = {tuple(r) for r in D.roll_rates(months, loans).collect()}
    assert got == {("unknown", "0", "1", 1, 0.5), ("unknown", "0", "0", 1, 0.5)}


def test_population_stability_by_hand(spark):
    schema = "SK_ID_CURR long, x double, t string"
    train = spark.createDataFrame([(i, float(i), "a") for i in range(1, 11)], schema)
    score = spark.createDataFrame([(20, 1.0, "a"), (21, None, "b"), (22, 99.0, "b"), (23, 10.0, None)], schema)
    got = {r.column_name: r for r in D.population_stability(train, score).collect()}

    def psi(pairs):
        return sum((a - e) * math.log(a / e) for e, a in pairs)

    # ten bins of one training value each, and one for missing values
    assert got["x"].bins == 11 and got["x"].unseen_rows == 0 and got["x"].score_missing_pct == 25.0
    assert got["x"].psi == pytest.approx(psi([(0.1, 0.25), (0.1, 0.5), (1e-4, 0.25)] + [(0.1, 1e-4)] * 8))
    assert got["t"].bins == 3 and got["t"].unseen_rows == 2
    assert got["t"].psi == pytest.approx(psi([(1.0, 0.25), (1e-4, 0.5), (1e-4, 0.25)]))
    assert all(r.psi == 0 for r in D.population_stability(train, train).collect())


def test_population_stability_covers_shared_columns(spark, odd_dir):
    rows = P.population_stability(spark, odd_dir).collect()
    assert len(rows) == 120 and all(r.psi >= 0 for r in rows)


def test_serving_skew_by_hand(spark):
    from pyspark.sql import functions as F

    from loanlens.plans.scoring import json_object

    # made-up requests for the test
    requests = spark.createDataFrame(
        [("a", 1, '{"AGE": 40}'), ("a", 1, '{"AGE": 40}'), ("b", 1, '{"AGE": "40"}'), ("c", 2, '{"AGE": 31.5}'),
         ("d", 2, '{"AGE": 31'), ("e", 9, '{"AGE": 50}'), ("f", 3, '{"age": 50}')],
        "request_id string, SK_ID_CURR long, payload string")
    rebuilt = spark.createDataFrame([(1, 40.0), (2, 30.0), (3, None)], "SK_ID_CURR long, AGE double")
    got = D.serving_skew(requests, json_object(F.col("payload")), rebuilt, ["AGE"]).collect()
    assert [tuple(r) for r in got] == [("AGE", 4, 2, 1, 2, 1, 0.75)]


def test_serving_feature_skew_has_all_features(spark, odd_dir):
    rows = P.serving_feature_skew(spark, odd_dir).collect()
    assert len(rows) == 11 and len({r.requests for r in rows}) == 1 and any(r.compared for r in rows)
