"""Reasons, recommendations and level indicators on rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from loanlens.operators import decide
from loanlens.plans import features

INPUTS = ["CREDIT_BY_INCOME", "ANNUITY_BY_INCOME", "EXT_SOURCE_MEAN", "AGE", "BUREAU_TOTAL_DEBT"]


def codes(spark, *values, late=()):
    row = spark.createDataFrame([(1, *values)], "SK_ID_CURR long, " + ", ".join(f"{c} double" for c in INPUTS))
    row = row.withColumns({c: F.lit(3.0 if c in late else 0.0) for c in decide.LATE_PAYMENT_COLUMNS})
    return {(r.code, r.direction, r.value) for r in decide.reason_codes(row).collect()}


def test_reasons_at_the_edges(spark):
    assert codes(spark, 5.0, 0.15, 0.4, 25.0, 10.0) == {
        ("CREDIT_INCOME_HIGH", "negative", 5.0), ("EXT_SCORE_MIDDLING", "negative", 0.4), ("OUTSIDE_DEBT", "negative", 10.0)}
    assert codes(spark, 8.0, 0.35, 0.6, 30.0, 0.0) == {
        ("CREDIT_INCOME_HIGH", "negative", 8.0), ("EXT_SCORE_STRONG", "positive", 0.6), ("AGE_PRIME", "positive", 30.0),
        ("NO_OUTSIDE_DEBT", "positive", 0.0)}
    assert codes(spark, 8.5, 0.1, 0.39, 61.0, -1.0, late=decide.LATE_PAYMENT_COLUMNS[:2]) == {
        ("CREDIT_INCOME_VERY_HIGH", "negative", 8.5), ("ANNUITY_LOW", "positive", 0.1), ("EXT_SCORE_WEAK", "negative", 0.39),
        ("AGE_SENIOR", "negative", 61.0), ("NO_OUTSIDE_DEBT", "positive", 0.0), ("LATE_PAYMENTS", "negative", 2.0)}


def test_missing_inputs_give_no_reason_but_debt(spark):
    assert codes(spark, None, None, None, None, None) == {("NO_OUTSIDE_DEBT", "positive", 0.0)}


def test_recommendations_follow_probability_alone(spark):
    when = dt.datetime(2025, 1, 1)
    scored = spark.createDataFrame([(1, when, 0.199), (1, when + dt.timedelta(1), 0.2), (2, when, 0.5)],
                                   "SK_ID_CURR long, scored_at timestamp, probability double")
    reasons = spark.createDataFrame([(1, "A", "positive", 1.0), (1, "B", "negative", 1.0), (1, "C", "negative", 1.0)],
                                    "SK_ID_CURR long, code string, direction string, value double")
    got = {(r.SK_ID_CURR, r.probability): r for r in decide.recommendations(scored, reasons).collect()}
    assert {k: (r.assessment, r.positive_factors, r.negative_factors) for k, r in got.items()} == {
        (1, 0.199): ("APPROVE", 1, 2), (1, 0.2): ("CONDITIONAL", 1, 2), (2, 0.5): ("DECLINE", 0, 0)}
    assert got[1, 0.199].actions == "preferred rate; limit fitted to income; review for raise later"


def test_indicators_of_text_levels(spark):
    train = spark.createDataFrame([(1, "b", "x1"), (2, "a", "x2"), (3, None, "x3"), (4, "c d", "x4")],
                                  "SK_ID_CURR long, kind string, name string")
    other = spark.createDataFrame([(9, "c d", "x9"), (10, "new", "x1")], "SK_ID_CURR long, kind string, name string")
    out = features.one_hot(train, other, few_levels=4)
    assert out.columns == ["SK_ID_CURR", "source", "kind_b", "kind_c_d"]
    assert {tuple(r) for r in out.collect()} == {
        (1, "train", 1, 0), (2, "train", 0, 0), (3, "train", 0, 0), (4, "train", 0, 1), (9, "test", 0, 1), (10, "test", 0, 0)}


def test_exports_by_hand(spark, tmp_path):
    from loanlens.plans.scoring import write_exports

    scored = spark.createDataFrame([(1, 0.1, "LOW"), (2, 0.3, "MEDIUM"), (3, 0.8, "HIGH"), (4, 0.6, "HIGH")],
                                   "SK_ID_CURR long, probability double, risk_band string")
    paths = write_exports(scored, str(tmp_path), "20260102")
    read = {k: spark.read.option("header", True).option("inferSchema", True).csv(p) for k, p in paths.items()}
    assert read["predictions"].columns == ["SK_ID_CURR", "TARGET"]
    assert sorted(map(tuple, read["predictions"].collect())) == [(1, 0.1), (2, 0.3), (3, 0.8), (4, 0.6)]
    assert paths["dated"].endswith("_20260102") and sorted(map(tuple, read["dated"].collect())) == sorted(map(tuple, scored.collect()))
    summary = dict(map(tuple, read["summary"].collect()))
    assert len(summary) == 7 and summary["total"] == 4 and summary["low_count"] == 1
    write_exports(scored.limit(0), str(tmp_path), "20260102")
    assert spark.read.option("header", True).csv(paths["predictions"]).count() == 0
