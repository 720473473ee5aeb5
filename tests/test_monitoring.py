import pytest

from loanlens.plans import monitoring as M

CASES = [
    ("roc_auc", M.ROC_AUC_SQL),
    ("confusion_matrix", M.CONFUSION_MATRIX_SQL),
    ("classification_report", M.CLASSIFICATION_REPORT_SQL),
    ("precision_recall_curve", M.PRECISION_RECALL_CURVE_SQL),
    ("best_f1_threshold", M.BEST_F1_THRESHOLD_SQL),
    ("cost_curve", M.COST_CURVE_SQL),
    ("best_cost_threshold", M.BEST_COST_THRESHOLD_SQL),
    ("threshold_tuning", M.THRESHOLD_TUNING_SQL),
    ("model_version_monitoring", M.MODEL_VERSION_MONITORING_SQL),
    ("risk_bands", M.RISK_BANDS_SQL),
    ("risk_summary", M.RISK_SUMMARY_SQL),
    ("risk_list", M.RISK_LIST_SQL),
    ("applicant_detail", M.APPLICANT_DETAIL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(M, name)(spark, data_dir), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.helpers import assert_same, duck

    assert_same(getattr(M, name)(spark, odd_dir), duck(odd_dir), sql)


@pytest.fixture
def example(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.2, 1), (0.1, 0)]
    return spark.createDataFrame([("v", p, y) for p, y in rows], "model_version string, probability double, TARGET int")


def test_auc_example(example):
    from loanlens.operators.evaluate import roc_auc

    r = roc_auc(example, ["model_version"]).collect()[0]
    assert (r.positives, r.negatives) == (3, 3)
    assert r.auc == pytest.approx(6.5 / 9)


def test_best_thresholds_example(spark, example):
    from loanlens.operators import evaluate as E

    f1 = E.best_f1(E.pr_curve(example, ["model_version"]), ["model_version"]).collect()[0]
    assert f1.threshold == 0.2 and f1.f1 == pytest.approx(0.75)
    cost = E.best_cost(E.cost_curve(spark, example, ["model_version"]), ["model_version"]).collect()[0]
    assert (cost.i, cost.cost) == (10, 2)


def test_score_cdf_is_exact_across_buckets(spark):
    import random

    from loanlens.operators.evaluate import score_cdf

    rnd = random.Random(7)
    rows = [("g", round(rnd.random(), 3), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, probability double, TARGET int")
    got = {r.probability: (r.pos_below, r.neg_below) for r in score_cdf(df, ["g"], buckets=16).collect()}
    for p, (pb, nb) in got.items():
        assert pb == sum(1 for _, q, y in rows if q < p and y == 1)
        assert nb == sum(1 for _, q, y in rows if q < p and y == 0)
