from pyspark.sql import functions as F

from loanlens.plans import scoring
from loanlens.streaming import requests


def test_channel_counts_equal_a_batch_over_all_requests(spark, data_dir, quick_model, tmp_path):
    """Requests arrive in two lots, the second with all of the first again."""
    sent = spark.read.parquet(f"{data_dir}/score_requests.parquet")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    sent.where(F.xxhash64("request_id") % 2 == 0).write.parquet(inbox)
    first = requests.run_channel_summary(spark, quick_model, inbox, out).agg(F.sum("requests")).first()[0]
    sent.write.mode("append").parquet(inbox)
    got = {r.channel: r for r in requests.run_channel_summary(spark, quick_model, inbox, out).collect()}
    expected = {}
    for r in scoring.score_records(quick_model, sent.dropDuplicates(["request_id"])).collect():
        counts = expected.setdefault(r.channel, dict.fromkeys(("requests", "ok", "malformed", "bad_value", "low", "medium", "high"), 0))
        for name in ("requests", r.status, *([r.risk_band.lower()] if r.risk_band else [])):
            counts[name] += 1
    assert {c: {n: r[n] for n in expected[c]} for c, r in got.items()} == expected
    assert 0 < first < sum(r.requests for r in got.values())
