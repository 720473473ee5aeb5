"""Applicants who ask again within 30 days with changed figures, watched on the request stream.

A late request can come between two that were already compared.  So the stream
keeps what each request said, reduced to its numbers, and the comparison is
derived from the kept requests whenever it is asked for: it depends neither on
the order of arrival nor on where a run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.plans.scoring import json_object
from loanlens.session import ensure_checkpoint_dir, work_path
from loanlens.sources.tables import table_path
from loanlens.streaming.requests import request_stream, start_available, write_batch

KEPT = "request_id string, SK_ID_CURR long, event_time timestamp, channel string, numbers map<string,double>"
WITHIN_HOURS = 720


def payload_numbers(payload: Column) -> Column:
    """The keys of a JSON object that hold a number or a boolean (as 1 or 0); NULL if it isn't one JSON object."""
    def number(_: Column, v: Column) -> Column:
        kind = F.schema_of_variant(v)
        return (F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
                .when(~kind.isin("STRING", "VOID"), F.try_variant_get(v, "$", "double")))

    return F.map_filter(F.transform_values(json_object(payload), number), lambda _, v: v.isNotNull())


def compare_with_previous(requests: DataFrame, within_hours: int = WITHIN_HOURS) -> DataFrame:
    """Each request whose applicant's request before it is at most ``within_hours`` older, and how many numbers changed."""
    order = Window.partitionBy("SK_ID_CURR").orderBy("event_time", "request_id")
    before = F.lag(F.struct("request_id", "event_time", "channel", "numbers")).over(order)
    hours = (F.unix_micros("event_time") - F.unix_micros("before.event_time")) / F.lit(3_600_000_000.0)
    shared = F.array_intersect(F.map_keys("numbers"), F.map_keys("before.numbers"))
    changed = F.filter("_shared", lambda k: F.col("numbers")[k] != F.col("before.numbers")[k])
    return (requests.withColumn("before", before).where(F.col("before").isNotNull())
            .withColumns({"hours_between": hours, "_shared": shared}).where(F.col("hours_between") <= within_hours)
            .select("request_id", "SK_ID_CURR", "event_time", F.col("before.request_id").alias("previous_request_id"), "hours_between",
                    (~F.col("channel").eqNullSafe(F.col("before.channel"))).alias("channel_changed"),
                    F.size("_shared").alias("compared"), F.size(changed).alias("changed")))


def run_resubmissions(spark: SparkSession, source: str, out_dir: str, **stream_options) -> DataFrame:
    """Take in the requests that are new at ``source``, then compare all requests seen so far.

    Requests without an applicant or event time, or whose payload isn't one
    JSON object, are ignored.
    """
    rows = request_stream(spark, source, out_dir, **stream_options).select(
        "request_id", "SK_ID_CURR", "event_time", "channel", payload_numbers(F.col("payload")).alias("numbers"))
    usable = rows.where("SK_ID_CURR is not null and event_time is not null and numbers is not null")
    kept = f"{out_dir}/kept"
    spark.createDataFrame([], KEPT).write.mode("append").parquet(kept)  # a stream without requests writes nothing

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, kept, batch_id)

    start_available(spark, usable.writeStream.foreachBatch(sink), out_dir).awaitTermination()
    return compare_with_previous(spark.read.schema(KEPT).parquet(kept))


def stream_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that follow another of the same applicant within 30 days, with what changed."""
    ensure_checkpoint_dir(spark)
    return run_resubmissions(spark, table_path(data_dir, "score_requests"), work_path(spark, data_dir, "stream", "resubmissions"))


# Reference SQL (DuckDB dialect).
STREAM_RESUBMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
r AS (SELECT request_id, SK_ID_CURR, event_time, channel, payload, lag(request_id) OVER w AS before FROM d
      WHERE SK_ID_CURR IS NOT NULL AND event_time IS NOT NULL AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
      WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY event_time, request_id)),
k AS (SELECT request_id, payload, unnest(json_keys(payload)) AS k FROM r),
x AS (SELECT request_id, k, json_extract(payload, '$."' || k || '"') AS x FROM k),
n AS (SELECT request_id, k, CASE WHEN json_type(x) = 'BOOLEAN' THEN (x::VARCHAR = 'true')::INT::DOUBLE ELSE x::VARCHAR::DOUBLE END AS v
      FROM x WHERE json_type(x) IN ('BOOLEAN', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
p AS (SELECT a.*, b.channel AS old_channel, epoch_us(a.event_time) - epoch_us(b.event_time) AS us
      FROM r a JOIN r b ON a.before = b.request_id),
c AS (SELECT p.request_id, count(*) AS compared, count(*) FILTER (a.v <> b.v) AS changed
      FROM p JOIN n a ON a.request_id = p.request_id JOIN n b ON b.request_id = p.before AND a.k = b.k GROUP BY 1)
SELECT request_id, SK_ID_CURR, event_time, before AS previous_request_id, us / 3600000000.0 AS hours_between,
       channel IS DISTINCT FROM old_channel AS channel_changed, coalesce(compared, 0) AS compared, coalesce(changed, 0) AS changed
FROM p LEFT JOIN c USING (request_id) WHERE us <= 720 * 3600000000"""
