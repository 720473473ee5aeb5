"""Hand-worked cases: missing and infinite values, bin edges, many text levels, strict records, repeated runs."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import prep, profile, quantiles
from loanlens.plans import features, model, scoring


def test_winsorize_keeps_missing_values(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(101)] + [(200, None)], "id int, x double")
    got = dict(prep.winsorize(df, ["x"]).collect())
    assert (got[200], got[0], got[50], got[100]) == (None, 5.0, 50.0, 95.0)


def test_quantiles_with_infinite_values(spark):
    df = spark.createDataFrame([("a", x) for x in (float("-inf"), 1.0, 2.0, 3.0, float("inf"))], "g string, v double")
    assert quantiles.exact_quantiles(df, ["g"], [0.0, 0.5, 1.0]).first().q == [float("-inf"), 2.0, float("inf")]


def test_histogram_counts_agree_with_printed_edges(spark):
    values = [i * 0.1 for i in range(31)] + [0.7, 0.3, 2.3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in profile.histograms(spark, df, ["x"]).collect():
        assert r["count"] == sum(r.lower <= v < r.upper or (r.bin == 30 and v >= r.upper) for v in values), r


def test_columns_without_values_have_a_row(spark):
    df = spark.createDataFrame([(1, 1.0, None), (0, 2.0, None)], "TARGET int, x double, gone double")
    assert {(r.column_name, r.pairs, r["rank"]) for r in profile.label_correlation(df, ["x", "gone"]).collect()} == \
        {("x", 2, 1), ("gone", 0, 2)}
    assert {(r.column_name, r.n, r["median"]) for r in profile.approx_summary(df, "t", ["x", "gone"]).collect()} == \
        {("x", 2, 1.0), ("gone", 0, None)}


def test_every_text_level_becomes_a_feature(spark):
    df = spark.range(150).select(F.col("id").alias("SK_ID_CURR"), F.format_string("level %03d", "id").alias("c"))
    assert len(features.fit_prep(df).features) == 149
    assert features.one_hot(df).columns == ["SK_ID_CURR", "source"]


def test_medians_for_fills_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    assert model.fit_fill_values(df.repartition(1), ["x", "y"]) == model.fit_fill_values(df.repartition(7), ["x", "y"]) == \
        {"x": 499.5, "y": None}


@pytest.mark.parametrize("payload, status, a", [
    ('{"a": 1.5, "other": "text"}', "ok", 1.5), ('{"a": true}', "ok", 1.0), ('{"a": " 2.5e1 "}', "ok", 25.0), ('{"a": null}', "ok", 0.0),
    ('{"a": 1} {"a": 2}', "malformed", 0.0), ('{"a": 1} tail', "malformed", 0.0), ("{'a': 1}", "malformed", 0.0), ("[1]", "malformed", 0.0),
    ("", "malformed", 0.0), (None, "malformed", 0.0), ('{"a": 1}, {"a": 2}', "malformed", 0.0), ('{"a": 1}], [{', "malformed", 0.0),
    ('{"a": "true"}', "bad_value", None), ('{"a": "NaN"}', "bad_value", None), ('{"a": "Infinity"}', "bad_value", None),
    ('{"a": "1d"}', "bad_value", None), ('{"a": {"b": 1}}', "bad_value", None)])
def test_records_are_parsed_strictly(spark, payload, status, a):
    got = scoring.parse_records(spark.createDataFrame([(payload,)], "payload string"), ["a"]).first()
    assert got.status == status and (a is None or got.a == a)


def test_first_result_stays_readable_after_a_second_run(spark, data_dir):
    first = model.scoring_feature_build(spark, data_dir)
    model.scoring_feature_build(spark, data_dir)
    assert first.count() > 0
