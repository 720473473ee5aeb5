import math

import pytest

from loanlens.operators import scorecard as S
from loanlens.plans.scorecard import train_scorecard
from loanlens.sources.tables import read_table

SCHEMA = "SK_ID_CURR long, TARGET int, x double, t string"


def test_card_by_hand(spark):
    rows = [(i, int(i % 4 == 0 or i > 90), float(i) if i % 10 else None, "b" if i > 50 else "a") for i in range(1, 101)]
    card, cuts = S.fit_scorecard(spark.createDataFrame(rows, SCHEMA))
    got = {(r.column_name, r.bin): r for r in card.collect()}
    assert {k for k in got if k[0] == "t"} == {("t", 1), ("t", 2)} and {k[1] for k in got if k[0] == "x"} == set(range(11))
    bad = {t: sum(r[1] for r in rows if r[3] == t) for t in "ab"}
    for number, level in ((1, "a"), (2, "b")):
        r = got["t", number]
        assert (r.level, r.upper, r.good, r.bad) == (level, None, 50 - bad[level], bad[level])
        good_all, bad_all = 100 - sum(bad.values()), sum(bad.values())
        assert r.woe == pytest.approx(math.log((r.good + 0.5) / (good_all + 0.5) / ((r.bad + 0.5) / (bad_all + 0.5))))
    assert got["x", 0].upper is None and got["x", 10].upper == 99.0 and got["x", 1].upper == 9.0
    assert all(r.points * r.woe >= 0 for r in got.values() if r.points is not None)
    new = spark.createDataFrame([(1, None, 99.0, "never seen"), (2, None, 5.0, "a")], SCHEMA)
    points = {r.SK_ID_CURR: r.points for r in S.score_with_card(new, card, cuts, ["SK_ID_CURR"]).collect()}
    assert points[1] == pytest.approx(got["x", 10].points) and points[2] == pytest.approx(got["x", 1].points + (got["t", 1].points or 0))


def test_one_outcome_gives_no_points(spark):
    card, _ = S.fit_scorecard(spark.createDataFrame([(i, 0, float(i), "a") for i in range(20)], SCHEMA))
    assert {r.points for r in card.collect()} == {None}


def test_card_ranks_applicants_it_has_not_seen(spark, tmp_path):
    from tests.helpers import sf_dir

    app = read_table(spark, sf_dir("0.1"), "application_train").where("TARGET is not null")
    card = train_scorecard(spark, app, str(tmp_path))
    assert {r.rows for r in card.groupBy("column_name").agg({"good": "sum", "bad": "sum"}).selectExpr("`sum(good)` + `sum(bad)` as rows").collect()} == {app.count()}
    assert spark.read.parquet(f"{tmp_path}/holdout").first().auc > 0.6
