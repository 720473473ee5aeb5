import math
import threading

import pytest
from pyspark.sql import functions as F

from loanlens.operators import evaluate, split
from loanlens.plans import explain, features, model, scoring


def test_holdout_sizes_balance_classes():
    sizes = split.holdout_sizes({0: 604, 1: 60}, 0.2)
    assert sum(sizes.values()) == math.ceil(0.2 * 664)
    assert sizes[0] in (120, 121) and sizes[1] == 12


def test_split_laws_and_partition_independence(spark, data_dir):
    out = model.stratified_holdout_split(spark, data_dir)
    rows = {r.SK_ID_CURR: (r.TARGET, r.split) for r in out.collect()}
    n = len(rows)
    hold = [k for k, (_, s) in rows.items() if s == "holdout"]
    assert len(hold) == math.ceil(0.2 * n)
    for cls in (0, 1):
        c = sum(1 for t, _ in rows.values() if t == cls)
        h = sum(1 for k in hold if rows[k][0] == cls)
        assert math.floor(0.2 * c) <= h <= math.ceil(0.2 * c)
    app = spark.read.parquet(f"{data_dir}/application_train.parquet").select("SK_ID_CURR", "TARGET")
    shuffled = split.stratified_split(spark, app.repartition(7).orderBy(F.rand(5)), test=0.2, seed=42)
    assert {r.SK_ID_CURR: r.split for r in shuffled.collect()} == {k: s for k, (_, s) in rows.items()}
    other_seed = split.stratified_split(spark, app, test=0.2, seed=7)
    assert {r.SK_ID_CURR for r in other_seed.collect() if r.split == "holdout"} != set(hold)


def test_fold_laws(spark, data_dir):
    rows = model.stratified_folds(spark, data_dir).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in rows if r.TARGET == cls and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert len({r.SK_ID_CURR for r in rows}) == len(rows)


def test_split_by_cut_points_matches_ranks(spark):
    rows = spark.range(3_000).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 7 == 0).cast("int").alias("TARGET"))
    ranked = sorted((h % 2**64, i, t) for i, t, h in rows.select("*", F.xxhash64(F.lit(42), "SK_ID_CURR")).collect())
    held = {i for t, n in ((0, 514), (1, 86)) for _, i, _ in [r for r in ranked if r[2] == t][:n]}
    parts = split.stratified_split(spark, rows, test=0.2, seed=42)
    assert {r.SK_ID_CURR for r in parts.where("split = 'holdout'").collect()} == held
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    few = split.stratified_folds(rows.where("SK_ID_CURR < 9"), 5)
    assert few.count() == 9 and few.where("TARGET = 1").select("fold").distinct().count() == 2


def test_column_of_many_levels_trains_a_model(spark):
    """Each of 100,000 levels has its own default rate, three rows, and no column of its own."""
    levels, rows = 100_000, 300_000
    level = F.col("id") % levels
    joined = spark.range(rows).select(F.col("id").alias("SK_ID_CURR"), (F.xxhash64(level) % 2 == 0).cast("int").alias("TARGET"),
                                      F.concat(F.lit("employer "), level).alias("EMPLOYER"), F.lit(1.0).alias("AMT"))
    prep = features.FeaturePrep.from_json(features.fit_prep(joined).to_json())
    assert prep.features == ["EMPLOYER_DEFAULT_RATE", "AMT"]
    assert spark.read.parquet(prep.rates["EMPLOYER"]["path"]).count() == levels
    bundle = model.fit_bundle(features.encode(joined, prep, keep_label=True, fitted_on=True), prep, {"maxIter": 2, "maxDepth": 2})
    fresh = joined.where("SK_ID_CURR < 2000").withColumn("SK_ID_CURR", F.col("SK_ID_CURR") + rows)
    fresh = fresh.unionByName(fresh.limit(1).withColumn("EMPLOYER", F.lit("unseen"))).unionByName(fresh.limit(1).withColumn("EMPLOYER", F.lit(None)))
    scored = bundle.score(features.encode(fresh, prep, keep_label=True)).withColumn("g", F.lit(1))
    assert scored.count() == 2002 and evaluate.roc_auc(scored, ["g"]).first().auc > 0.95


def test_rates_of_rare_levels_do_not_tell_their_own_label(spark):
    joined = spark.range(4_000).select(F.col("id").alias("SK_ID_CURR"), (F.xxhash64("id") % 2 == 0).cast("int").alias("TARGET"),
                                       F.col("id").cast("string").alias("NAME"))
    prep = features.fit_prep(joined)
    coded = features.encode(joined, prep, keep_label=True, fitted_on=True)
    assert coded.select("NAME_DEFAULT_RATE").distinct().count() == 1


def test_rows_of_a_fit_are_dealt_out_evenly(spark):
    """All rows come from one partition, as they do from a single large file."""
    n = 900_000
    rows = spark.range(0, n, 1, 1).withColumnRenamed("id", "SK_ID_CURR")
    sizes = [r["count"] for r in model.in_tasks(rows, n, "SK_ID_CURR").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) <= model.MOST_TASK_ROWS and len(sizes) % spark.sparkContext.defaultParallelism == 0


def test_both_fits_of_a_training_run_at_the_same_time(spark, data_dir, monkeypatch, tmp_path):
    """Each fit waits for the other to begin, which never happens when they take turns."""
    built, fit, both = model.training_features(spark, data_dir), model.fit_bundle, threading.Barrier(2, timeout=60)

    def fit_together(matrix, prep, params):
        both.wait()
        return fit(matrix, prep, params)

    monkeypatch.setattr(model, "build_training_features", lambda *_: built)
    monkeypatch.setattr(model, "work_path", lambda spark, data_dir, *parts: str(tmp_path.joinpath(*parts)))
    monkeypatch.setattr(model, "fit_bundle", fit_together)
    summary, _, _ = model.train_default_model(spark, data_dir, {"maxIter": 2, "maxDepth": 2})
    assert sum(rows for _, rows, _, _ in summary) == built[0].count()


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    summary, bundle, _ = model.train_default_model(spark, data_dir)
    return {r[0]: r for r in summary}, bundle


def test_training_summary(trained):
    summary, _ = trained
    n = summary["train"][1] + summary["holdout"][1]
    assert summary["holdout"][1] == math.ceil(0.2 * n)
    assert summary["holdout"][3] > 0.6


def test_scores_do_not_depend_on_the_batch(spark, data_dir, trained):
    _, bundle = trained
    matrix = model.scoring_features(spark, data_dir, bundle.prep).persist()
    full = {r.SK_ID_CURR: r.probability for r in bundle.score(matrix).collect()}
    one_key = next(iter(full))
    alone = bundle.score(matrix.where(F.col("SK_ID_CURR") == one_key)).collect()[0].probability
    assert alone == full[one_key]
    reordered = {r.SK_ID_CURR: r.probability for r in bundle.score(matrix.repartition(5)).collect()}
    assert reordered == full


def test_importance_sums_to_one(spark, data_dir, trained):
    imp = model.booster_importance(spark, data_dir).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert min(r.importance for r in imp) >= 0
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))


def test_attributions_add_up_to_the_log_odds(spark, data_dir, trained):
    _, bundle = trained
    attr = explain.feature_attributions(spark, data_dir, "application_test")
    margin = model.saved_model(spark, data_dir).score(
        model.scoring_features(spark, data_dir, bundle.prep)).select("SK_ID_CURR", "margin")
    total = attr.groupBy("SK_ID_CURR").agg((F.first("base") + F.sum("contribution")).alias("s"))
    worst = total.join(margin, "SK_ID_CURR").select(
        F.max(F.abs(F.col("s") - F.col("margin")) / F.greatest(F.lit(1.0), F.abs("margin")))).collect()[0][0]
    assert worst < 1e-6
    top = explain.top_contributions(attr, 10)
    per = top.groupBy("SK_ID_CURR").agg(F.count("*").alias("n"), F.min("rank").alias("lo")).collect()
    assert all(r.n == 10 and r.lo == 1 for r in per)


def test_record_statuses(spark, trained):
    _, bundle = trained
    # made-up request payloads for the test
    rows = [
        ("a", '{"EXT_SOURCE_MEAN": 0.5, "CODE_GENDER_M": true, "extra_key": "ignored"}'),
        ("b", '{"EXT_SOURCE_MEAN": 0.5, "CREDIT_BY_INCOME": "n/a"}'),
        ("c", '{"EXT_SOURCE_MEAN": 0.5, "CREDIT_BY_INCOME":'),
        ("d", ""),
        ("e", "[1, 2]"),
        ("f", '{"EXT_SOURCE_MEAN": null, "AMT_CREDIT": "1,250,000"}'),
        ("g", '{"CREDIT_BY_INCOME": "1,250,000"}'),
    ]
    df = spark.createDataFrame(rows, "request_id string, payload string")
    out = {r.request_id: r for r in scoring.score_records(bundle, df).collect()}
    assert out["a"].status == "ok" and 0 <= out["a"].probability <= 1
    assert out["b"].status == "bad_value" and out["b"].probability is None
    assert out["c"].status == "malformed" and out["d"].status == "malformed" and out["e"].status == "malformed"
    assert out["f"].status == "ok"
    assert out["g"].status == "bad_value"
    assert out["a"].probability_pct.endswith("%")


def test_stream_restart_equals_batch(spark, data_dir, trained, tmp_path):
    from loanlens.streaming import requests

    _, bundle = trained
    src = tmp_path / "incoming"
    reqs = spark.read.parquet(f"{data_dir}/score_requests.parquet")
    parts = reqs.withColumn("p", F.abs(F.hash("request_id")) % 3)
    parts.where("p = 0").drop("p").write.parquet(str(src / "part0"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for f in (src / "part0").glob("*.parquet"):
        f.rename(inbox / ("a-" + f.name))
    out = str(tmp_path / "out")
    first = requests.run_request_scoring(spark, bundle, str(inbox), out).count()
    for k in (1, 2):
        parts.where(f"p = {k}").drop("p").write.parquet(str(src / f"part{k}"))
        for f in (src / f"part{k}").glob("*.parquet"):
            f.rename(inbox / (f"b{k}-" + f.name))
    final = requests.run_request_scoring(spark, bundle, str(inbox), out)
    again = requests.run_request_scoring(spark, bundle, str(inbox), out)
    ids = [r.request_id for r in final.collect()]
    assert len(ids) == len(set(ids)) == reqs.select("request_id").distinct().count() > first
    assert again.count() == len(ids)
    batch = scoring.score_records(bundle, reqs.dropDuplicates(["request_id"]))
    diff = final.join(batch.select("request_id", F.col("probability").alias("b"), F.col("status").alias("s")),
                      "request_id").where(~F.col("probability").eqNullSafe(F.col("b"))
                                          | (F.col("status") != F.col("s"))).count()
    assert diff == 0


def test_requests_of_a_replaced_file_are_scored_once(spark, data_dir, trained, tmp_path):
    from loanlens.streaming import requests

    _, bundle = trained
    inbox, out = tmp_path / "in box", str(tmp_path / "out")
    inbox.mkdir()
    reqs = spark.read.parquet(f"{data_dir}/score_requests.parquet").dropDuplicates(["request_id"]).orderBy("request_id").limit(20).toPandas().astype({"SK_ID_CURR": "Int64"})
    for name, part in (("a", reqs[:5]), ("b", reqs[5:8])):
        part.to_parquet(inbox / f"{name}.parquet", coerce_timestamps="us")

    def scored():
        return sorted(r.request_id for r in requests.run_request_scoring(spark, bundle, str(inbox), out).collect())

    assert scored() == list(reqs.request_id[:8])
    reqs[8:].to_parquet(inbox / "a.parquet", coerce_timestamps="us")
    assert scored() == list(reqs.request_id)
    assert scored() == list(reqs.request_id)
    summary = requests.run_channel_summary(spark, bundle, str(inbox), str(tmp_path / "channels")).agg(F.sum("requests")).first()
    assert summary[0] == 15


def test_stored_rollups_are_shared_and_not_shuffled(spark, data_dir):
    stored, fresh = features.stored_rollups(spark, data_dir), dict(features.rollups(features.history_tables(spark, data_dir)))
    assert list(stored) == list(fresh)
    for name, rollup in stored.items():
        assert rollup.columns == fresh[name].columns and rollup.count() == fresh[name].count()
    again = features.stored_rollups(spark, data_dir)
    assert all(sorted(again[n].inputFiles()) == sorted(stored[n].inputFiles()) for n in stored)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        app = spark.read.parquet(f"{data_dir}/application_train.parquet").select("SK_ID_CURR")
        plan = features.join_rollups(app, stored)[0]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 5 and plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
