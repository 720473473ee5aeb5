import pytest

from loanlens.plans import profiling as P

CASES = [
    ("numeric_summary", P.NUMERIC_SUMMARY_SQL),
    ("iqr_outlier_counts", P.IQR_OUTLIER_COUNTS_SQL),
    ("box_plot_summary", P.BOX_PLOT_SUMMARY_SQL),
    ("equal_width_histograms", P.EQUAL_WIDTH_HISTOGRAMS_SQL),
    ("density_curve", P.DENSITY_CURVE_SQL),
    ("label_correlation", P.LABEL_CORRELATION_SQL),
    ("correlated_feature_pairs", P.CORRELATED_FEATURE_PAIRS_SQL),
    ("skewness_profile", P.SKEWNESS_PROFILE_SQL),
    ("class_balance", P.CLASS_BALANCE_SQL),
    ("median_imputation_values", P.MEDIAN_IMPUTATION_VALUES_SQL),
    ("missing_indicators", P.MISSING_INDICATORS_SQL),
    ("model_input_selection", P.MODEL_INPUT_SELECTION_SQL),
    ("winsorize_amounts", P.WINSORIZE_AMOUNTS_SQL),
    ("score_normalization", P.SCORE_NORMALIZATION_SQL),
    ("category_profile", P.CATEGORY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(P, name)(spark, data_dir), con, sql, digits=8)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.helpers import assert_same, duck

    assert_same(getattr(P, name)(spark, odd_dir), duck(odd_dir), sql, digits=8)


def test_exact_quantiles_equal_percentile(spark):
    import random

    from pyspark.sql import functions as F

    from loanlens.operators.quantiles import exact_quantiles

    rnd = random.Random(1)
    values = [-1e6, -3.5, 0.0, 1e-9, 7.0, 8.0, 8.000001, 1e6]
    rows = [("a", rnd.choice(values) if rnd.random() < 0.3 else rnd.gauss(0, 100)) for _ in range(3000)]
    rows += [("b", float(i % 5)) for i in range(11)] + [("c", 42.0), ("d", None)]
    df = spark.createDataFrame(rows, "column_name string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.column_name: r.q for r in exact_quantiles(df, ["column_name"], probs).collect()}
    ref = {r.column_name: r.q for r in df.groupBy("column_name").agg(F.percentile("v", probs).alias("q")).collect()}
    assert set(got) == {k for k, v in ref.items() if v is not None}
    for k, q in got.items():
        assert q == pytest.approx(ref[k], rel=1e-12, abs=1e-12)


def test_order_statistics_of_values_that_lie_close_together(spark):
    from pyspark.sql import functions as F

    from loanlens.operators.quantiles import order_statistics

    n = 20_000
    close = [("close", 1000.0 + (i * 7919 % n) * 1e-9) for i in range(n)]
    # one far value keeps all others in the first part when the span is cut
    skewed = [("skewed", v) for v in [1000.03] + [1000.0 + i * 1e-12 for i in range(0, 5_000 * 200, 200)]]
    same = [("same", 3.0)] * 2_000 + [("negative", -1000.0 - i * 1e-9) for i in range(3_000)]
    df = spark.createDataFrame(close + skewed + same, "g string, v double")
    wanted = {}
    for g, v in close + skewed + same:
        wanted.setdefault(g, []).append(v)
    got = order_statistics(df, ["g"], lambda n: F.array(F.lit(0).cast("long"), F.floor(n / 2), n - 1), full_span=100).collect()
    assert {r.g for r in got} == set(wanted)
    for r in got:
        ordered = sorted(wanted[r.g])
        assert r.n == len(ordered) and r.found == {k: ordered[k] for k in (0, r.n // 2, r.n - 1)}


@pytest.mark.parametrize("full_span", [1_000_000, 50])
def test_column_quantiles_equal_percentile(spark, full_span):
    from pyspark.sql import functions as F

    from loanlens.operators.quantiles import column_quantiles

    df = spark.range(5_000).select(
        (F.randn(1) * 100).alias("wide"), (F.rand(2) * 0.001 + 5).alias("close"), (F.col("id") % 3 == 0).cast("int").alias("flag"),
        F.when(F.rand(3) < 0.5, F.rand(4) - 1).alias("gaps"), F.when(F.rand(5) < 0.5, -0.0).otherwise(0.0).alias("zeros"),
        F.lit(None).cast("double").alias("empty")).persist()
    probs = [0.0, 0.25, 0.5, 0.77, 1.0]
    wanted = df.agg(*[F.percentile(c, probs).alias(c) for c in df.columns], *[F.count(c).alias(f"n_{c}") for c in df.columns]).first()
    got = {r.column_name: (r.n, r.q) for r in column_quantiles(df, df.columns, probs, full_span).collect()}
    df.unpersist()
    assert set(got) == set(df.columns) - {"empty"}
    for c, (n, q) in got.items():
        assert n == wanted[f"n_{c}"] and q == pytest.approx(wanted[c], rel=1e-12, abs=1e-12)


def test_values_of_all_columns_are_counted_in_one_batch():
    """A batch for each column of a wide table takes longer than counting its values."""
    import pyarrow as pa

    from loanlens.operators.quantiles import _batch_sizes

    rows = pa.RecordBatch.from_pydict({"a": [2.0, None, 1.0, 2.0], "empty": pa.array([None] * 4, pa.float64()), "b": [-1.0, 0.0, -0.0, -1.0]})
    sizes, = _batch_sizes(iter([rows, rows.slice(0, 0)]))
    assert [(r["column_name"], r["_c"], r["_low"], r["_high"]) for r in sizes.to_pylist()] == [
        ("a", 1, 1.0, 1.0), ("a", 2, 2.0, 2.0), ("b", 2, -1.0, -1.0), ("b", 2, 0.0, 0.0)]


def test_buckets_are_merged_over_the_batches_of_a_task():
    """Passed on batch by batch, the buckets would be nearly as many as the values."""
    import pyarrow as pa

    from loanlens.operators.quantiles import _batch_sizes

    batches = [pa.RecordBatch.from_pydict({"a": a}) for a in ([2.0, 1.0], [2.0001, -3.0], [1.0])]
    sizes, = _batch_sizes(iter(batches))
    assert [(r["_c"], r["_low"], r["_high"]) for r in sizes.to_pylist()] == [(1, -3.0, -3.0), (2, 1.0, 1.0), (2, 2.0, 2.0001)]
    assert [b.num_rows for b in _batch_sizes(iter(batches), most=2)] == [3, 1]


def test_levels_are_ranked_over_many_tasks(spark):
    from pyspark.sql import functions as F

    from loanlens.operators.profile import category_profile

    df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, F.concat(F.lit("rare "), "id")).when(F.col("id") % 3 == 1, "common").alias("a"),
                                    (F.col("id") % 7).cast("string").alias("b"))
    rows = category_profile(df, "t", ["a", "b"]).collect()
    counts = {(r.column_name, r.level): r["count"] for r in rows}
    for column, levels in (("a", 20_001), ("b", 7)):
        own = sorted((r for r in rows if r.column_name == column), key=lambda r: r["rank"])
        assert own == sorted(own, key=lambda r: (-counts[column, r.level], r.level is None, r.level or ""))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and {r.distinct_levels for r in own} == {levels}


def test_density_matches_the_sum_over_all_values(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from loanlens.operators.profile import density_curve

    x = np.concatenate([np.random.default_rng(1).normal(size=4_000), [60.0]])
    got = sorted(density_curve(spark, spark.createDataFrame([(float(v),) for v in x], "v double"), "v").collect())
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in got:
        full = np.exp(-0.5 * ((r.x - x) / h) ** 2).sum() / np.sqrt(2 * np.pi) / h / len(x)
        assert (r.density or 0) == pytest.approx(full, rel=1e-9)
    assert len(got) == 200
    assert [r.density for r in density_curve(spark, spark.range(0).select(F.col("id").cast("double").alias("v")), "v").collect()] == [None] * 200
