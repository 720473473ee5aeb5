import datetime as dt

import pytest

from loanlens.sources.tables import table_schema
from loanlens.streaming import resubmissions as S


@pytest.mark.parametrize("odd", [False, True])
def test_matches_reference_sql(spark, data_dir, odd_dir, odd):
    from tests.helpers import assert_same, duck

    folder = odd_dir if odd else data_dir
    assert_same(S.stream_resubmissions(spark, folder), duck(folder), S.STREAM_RESUBMISSIONS_SQL)


def test_late_requests_correct_earlier_results(spark, tmp_path):
    # made-up requests for the test
    def request(name, day, payload, applicant=1, channel="web"):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
        return (name, at, at, channel, applicant, payload)

    first = request("a", 0, '{"AGE": 40, "CREDIT": 100, "OWN": true, "NOTE": "x"}')
    last = request("c", 20, '{"AGE": 40.0, "CREDIT": 80, "OWN": 0, "NOTE": 1}', channel="branch")
    late = request("b", 10, '{"CREDIT": 80}')
    ignored = [request("x", 15, '{"CREDIT": 1'), request("y", 15, "[1]"), request("z", 15, '{"CREDIT": 1}', applicant=None)]
    far = request("d", 51, '{"CREDIT": 80}')

    def deliver(folder, *rows):
        spark.createDataFrame(rows, table_schema("score_requests")).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    def run(folder):
        rows = S.run_resubmissions(spark, str(tmp_path / folder), str(tmp_path / f"{folder}-out")).collect()
        return {r.request_id: (r.previous_request_id, r.hours_between, r.channel_changed, r.compared, r.changed) for r in rows}

    deliver("steps", last, first, *ignored)
    assert run("steps") == {"c": ("a", 480.0, True, 3, 2)}
    deliver("steps", late, far, first)
    whole = {"b": ("a", 240.0, False, 1, 1), "c": ("b", 240.0, True, 1, 0)}
    assert run("steps") == whole
    assert run("steps") == whole  # a restart without new requests
    deliver("once", far, late, last, *ignored, first)
    assert run("once") == whole
    deliver("none")
    assert run("none") == {}
