import pytest
from pyspark.sql import functions as F

from loanlens.plans import features, model, scoring, whatif


@pytest.fixture(scope="module")
def leverage_model(spark):
    """Made-up applicants who default when they borrow over three times their income, and two unlike them."""
    rows = spark.range(2_000).select(
        F.col("id").alias("SK_ID_CURR"), (F.lit(1000.0) * (1 + F.col("id") % 90)).alias("AMT_CREDIT"), F.lit(10_000.0).alias("AMT_INCOME_TOTAL"),
        (F.lit(50.0) * (1 + F.col("id") % 90)).alias("AMT_ANNUITY"), F.when(F.col("id") % 7 < 6, "a").otherwise("b").alias("KIND"))
    app = rows.withColumn("TARGET", ((F.col("AMT_CREDIT") > 30_000) | (F.col("KIND") == "b")).cast("int"))
    joined = features.build_joined(app, {})
    prep = features.fit_prep(joined)
    return app.drop("TARGET"), model.fit_bundle(features.encode(joined, prep, keep_label=True, fitted_on=True), prep, {"maxIter": 25, "maxDepth": 3, "stepSize": 0.3, "positive_weight": 1.0, "featureSubsetStrategy": "all"})


def test_offers_equal_scoring_each_loan_size_alone(spark, leverage_model):
    app, bundle = leverage_model
    app = app.where("SK_ID_CURR < 180")
    expected = {r.SK_ID_CURR: [r.AMT_CREDIT, None, None, None] for r in app.collect()}
    for share in (0.25, 0.5, 0.75, 1.0):
        smaller = app.withColumns({c: F.col(c) * share for c in ("AMT_CREDIT", "AMT_ANNUITY")})
        for r in scoring.score_applications(spark, bundle, smaller, {}).collect():
            if r.probability < 0.2:
                expected[r.SK_ID_CURR][2:] = [share, r.probability]
            expected[r.SK_ID_CURR][1] = r.probability
    got = whatif.limit_offers(bundle, app.unionByName(app.limit(3)), {}, steps=4).collect()
    assert len(got) == 180
    assert {r.SK_ID_CURR: [r.requested_credit, r.requested_probability, r.offered_share, r.offered_probability] for r in got} == expected
    assert {r.offered_share for r in got} >= {None, 0.5, 1.0}
    assert all(r.offered_credit == (r.offered_share and r.offered_share * r.requested_credit) for r in got)


def test_offers_of_no_applicants(leverage_model):
    app, bundle = leverage_model
    assert whatif.limit_offers(bundle, app.limit(0), {}).count() == 0


def test_withheld_features_are_missing_in_their_group_only(spark):
    rows = spark.createDataFrame([(1, 0.5, 7), (2, None, 8)], "SK_ID_CURR long, a double, b int")
    got = {(r.SK_ID_CURR, r.withheld): (r.a, r.b) for r in whatif.withhold(rows, {"none": [], "x": ["a"], "all": ["a", "b"]}).collect()}
    assert got == {(1, "none"): (0.5, 7), (1, "x"): (None, 7), (1, "all"): (None, None),
                   (2, "none"): (None, 8), (2, "x"): (None, 8), (2, "all"): (None, None)}


def test_history_impact_by_hand(spark):
    scored = spark.createDataFrame([(1, 0, "none", 0.1), (2, 1, "none", 0.6), (3, 0, "none", 0.3),
                                    (1, 0, "x", 0.2), (2, 1, "x", 0.25), (3, 0, "x", 0.3)],
                                   "SK_ID_CURR long, TARGET int, withheld string, probability double")
    got = {r.withheld: r for r in whatif.history_impact(scored).collect()}
    assert tuple(got["none"]) == ("none", 3, 1.0, 0.0, pytest.approx(1 / 3), 0)
    assert tuple(got["x"]) == ("x", 3, 0.5, 0.5, pytest.approx(0.25), 2)


def test_withheld_history_scores_as_if_not_uploaded(spark, data_dir, quick_model):
    """Missing features inside stored rows give the same scores as features built without the table."""
    app = spark.read.parquet(f"{data_dir}/application_test.parquet").withColumnRenamed("tSK_ID_CURR", "SK_ID_CURR")
    tables = features.history_tables(spark, data_dir)
    rollup = dict(features.rollups(tables))["installments_payments"]
    lost = features.drawn_from(quick_model.prep, rollup)
    assert len(lost) == len(rollup.columns) - 1
    full = features.encode(features.build_joined(app, tables), quick_model.prep)
    a = quick_model.score(whatif.withhold(full, {"x": lost}))
    b = scoring.score_applications(spark, quick_model, app, {n: t for n, t in tables.items() if n != "installments_payments"})
    assert {r.SK_ID_CURR: r.probability for r in a.collect()} == {r.SK_ID_CURR: r.probability for r in b.collect()}


def test_rows_are_dealt_out_before_histories_are_withheld(spark):
    """Copies are scored in the task that holds the row, so a small table in one part would keep all but one core idle."""
    rows = spark.range(0, 1_000, 1, 1).select(F.col("id").alias("SK_ID_CURR"), F.lit(1.0).alias("a"))
    tasks = whatif.withhold(rows, {"none": [], "all": ["a"]}).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in tasks) == 2_000


def test_applications_are_dealt_out_before_loan_sizes_are_tried(spark):
    rows = spark.range(0, 1_000, 1, 1).select(F.col("id").alias("SK_ID_CURR"), F.lit(100.0).alias("AMT_CREDIT"))
    sizes = whatif.loan_sizes(rows, 4, n_rows=200_000)
    tasks = sizes.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 16 and sum(r["count"] for r in tasks) == 4_000
    assert {r.AMT_CREDIT for r in sizes.select("AMT_CREDIT").distinct().collect()} == {25.0, 50.0, 75.0, 100.0}
