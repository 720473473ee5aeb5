import pytest
from pyspark.sql import functions as F

from loanlens.plans import features, scoring
from loanlens.plans.deliveries import REPAYMENT_TABLES, ScoreStore
from loanlens.sources.tables import read_table


def by_applicant(rows):
    return {r.SK_ID_CURR: r for r in rows.collect()}


@pytest.fixture
def parts(spark, data_dir):
    """Applicants, their other histories, and repayment records in three parts by age."""
    app = read_table(spark, data_dir, "application_test")
    others = features.Rollups({n: r for n, r in features.stored_rollups(spark, data_dir).items() if n not in REPAYMENT_TABLES})
    cuts = {"installments_payments": ("DAYS_INSTALMENT", 900, 300), "pos_cash_balance": ("MONTHS_BALANCE", 30, 10),
            "credit_card_balance": ("MONTHS_BALANCE", 30, 10)}
    lots = [{}, {}, {}]
    for name, (column, old, new) in cuts.items():
        table, age = read_table(spark, data_dir, name), -F.col(column)
        for lot, wanted in zip(lots, (age > old, (age <= old) & (age > new), age <= new)):
            lot[name] = table.where(wanted)
    return app, others, lots


def test_deliveries_lead_to_the_scores_of_the_whole_history(spark, data_dir, quick_model, parts, tmp_path):
    app, others, (old, newer, newest) = parts
    store = ScoreStore(spark, quick_model, str(tmp_path / "store"))
    store.start(app, old, others)
    start = by_applicant(store.scores())
    before = scoring.score_applications(spark, quick_model, app, features.Rollups(features.rollups(others) + features.rollups(old)))
    assert {k: r.probability for k, r in start.items()} == {r.SK_ID_CURR: r.probability for r in before.collect()}

    report = by_applicant(store.deliver(newer))
    counts = by_applicant(newer["installments_payments"].select("SK_ID_CURR").union(newer["pos_cash_balance"].select("SK_ID_CURR"))
                          .union(newer["credit_card_balance"].select("SK_ID_CURR")).groupBy("SK_ID_CURR").agg(F.count("*").alias("n")))
    assert {k: r.delivered_rows for k, r in report.items()} == {k: r.n for k, r in counts.items() if k in start}
    assert all(r.probability_before == start[k].probability for k, r in report.items())
    now = by_applicant(store.scores())
    assert all(now[k] == start[k] for k in start if k not in report)

    # One table of the last lot comes first, then the whole lot with records that are known by then.
    store.deliver({"pos_cash_balance": newest["pos_cash_balance"]})
    store.deliver({n: t.unionByName(newer[n]) for n, t in newest.items()})
    whole = scoring.score_applications(spark, quick_model, app, features.stored_rollups(spark, data_dir))
    final = by_applicant(store.scores())
    assert final.keys() == start.keys()
    assert {k: r.probability for k, r in final.items()} == pytest.approx({r.SK_ID_CURR: r.probability for r in whole.collect()})
    assert any(final[k] != start[k] for k in start)


def test_repeated_and_unfinished_deliveries_change_nothing(spark, quick_model, parts, tmp_path):
    app, others, (old, newer, _) = parts
    store = ScoreStore(spark, quick_model, str(tmp_path / "store"))
    store.start(app, old, others)
    store.deliver(newer)
    rows, folders = by_applicant(store.features()), store.folders()
    again = store.deliver({n: t.unionByName(t) for n, t in newer.items()})
    assert again.where("probability_before != probability_after").isEmpty() and not again.isEmpty()
    # What a job leaves that ended before its delivery was applied.
    store.features().withColumn("delivery", F.lit(9)).write.parquet(str(tmp_path / "store" / "unfinished" / "features"))
    assert by_applicant(store.features()) == rows and store.folders() == folders
    strangers = {n: t.withColumn("SK_ID_CURR", F.lit(-1).cast("long")) for n, t in newer.items()}
    assert store.deliver(strangers).isEmpty() and store.folders() == folders
