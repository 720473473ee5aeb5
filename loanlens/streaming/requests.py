"""Structured Streaming over the scoring request feed.

Requests are read as a file stream with a declared schema, re-deliveries
are dropped by request_id with streaming state, payloads are parsed and
scored with the saved model, and results land in tables.  Progress and
state live in a checkpoint, and every micro-batch writes its own
partition with overwrite, so a retried or restarted batch replaces its
output instead of adding to it: a restart neither loses nor repeats a
request.

Deduplication keeps every request_id seen in state by default (exact); the
state lives on the executors' disks, not in their memory.  Given ``dedupe_horizon`` (for example "7 days"), state is bounded with a
watermark on ``received_at`` and re-deliveries later than that are no
longer recognised.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanlens.functions import SERVICE_BANDS
from loanlens.plans import model as mdl
from loanlens.plans import scoring
from loanlens.session import ensure_checkpoint_dir, work_path
from loanlens.sources.tables import file_versions, table_path, table_schema

# Files read in one micro-batch, so that a long backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1_000
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
SCORED_COLUMNS = ["request_id", "SK_ID_CURR", "received_at", "status", "probability", "probability_pct", "risk_band"]


def file_stream_path(path: str) -> str:
    """A directory is streamed as is; a single file through a glob matching only it."""
    if os.path.isdir(path) or "://" in path and not path.endswith(".parquet"):
        return path
    return path[:-1] + f"[{path[-1]}]"


def keep_replaced_files(spark: SparkSession, source: str, out_dir: str) -> str:
    """Copy files that were replaced since an earlier run to a folder of their own, and return it.

    A file stream remembers names, so it never looks at a file again.  The
    versions of all files seen are listed in ``out_dir``; a known name with a
    new version is copied, under a new name.  If a run stops in between, the
    next one copies the file again, and its requests are told apart by id.
    """
    listed, copies = f"{out_dir}/files", f"{out_dir}/replaced"
    ensure_checkpoint_dir(spark)
    schema = table_schema("score_requests")
    files = file_versions(spark, source).checkpoint()
    try:
        known = spark.read.parquet(listed)
        changed = files.join(known, files.columns, "left_anti")
        replaced = [unquote(r.path) for r in changed.join(known, "path", "left_semi").select("path").collect()]
    except AnalysisException:  # the first run
        changed, replaced = files, []
    rows = spark.read.schema(schema).parquet(*replaced) if replaced else spark.createDataFrame([], schema)
    rows.write.mode("append").parquet(copies)
    changed.write.mode("append").parquet(listed)
    return copies


def request_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                   dedupe_horizon: str | None = None) -> DataFrame:
    """Requests not yet seen, from new and from replaced files, each once."""
    def files(path: str) -> DataFrame:
        # However old a file is beside the others, it is read.
        return (spark.readStream.schema(table_schema("score_requests")).option("maxFilesPerTrigger", max_files_per_trigger)
                .option("maxFileAge", "36500d").parquet(path))

    stream = files(file_stream_path(source)).union(files(keep_replaced_files(spark, source, out_dir)))
    if dedupe_horizon:
        return stream.withWatermark("received_at", dedupe_horizon).dropDuplicatesWithinWatermark(["request_id"])
    return stream.dropDuplicates(["request_id"])


def start_available(spark: SparkSession, writer: DataStreamWriter, out_dir: str) -> StreamingQuery:
    """Start a query over the input that is there now, with its state in RocksDB.

    A query copies the session's settings when it starts, so the setting is put back at once.
    """
    name, provider = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        return writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(name, before)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_request_scoring(spark: SparkSession, bundle: mdl.ModelBundle, source: str, out_dir: str,
                        max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, dedupe_horizon: str | None = None) -> DataFrame:
    """Score every new request once; quarantine malformed and bad-value requests
    with their reason.  Runs until the available input is processed."""
    scored = scoring.score_records(bundle, request_stream(spark, source, out_dir, max_files_per_trigger, dedupe_horizon),
                                   SERVICE_BANDS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*SCORED_COLUMNS, "channel", "event_time", "payload").persist()
        write_batch(batch.select(*SCORED_COLUMNS, "channel"), f"{out_dir}/scored", batch_id)
        write_batch(batch.where(F.col("status") != "ok").select(
            "request_id", "SK_ID_CURR", "received_at", "channel", F.col("status").alias("reason"), "payload"),
            f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    start_available(spark, scored.writeStream.foreachBatch(sink), out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_COLUMNS)


def request_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request table through the saved model; the final scored table."""
    ensure_checkpoint_dir(spark)
    bundle = mdl.saved_model(spark, data_dir)
    return run_request_scoring(spark, bundle, table_path(data_dir, "score_requests"),
                               work_path(spark, data_dir, "stream", "requests", bundle.pipeline.uid))


SUMMARY_COLUMNS = ["channel", "requests", "ok", "malformed", "bad_value", "low", "medium", "high"]


def run_channel_summary(spark: SparkSession, bundle: mdl.ModelBundle, source: str, out_dir: str,
                        max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, dedupe_horizon: str | None = None) -> DataFrame:
    """Running per-channel counts of distinct requests by status and service band.

    A streaming aggregation in complete mode: its state is one row per
    channel (plus the de-dup state), and each micro-batch overwrites the
    summary table with the full current counts.
    """
    scored = scoring.score_records(bundle, request_stream(spark, source, out_dir, max_files_per_trigger, dedupe_horizon),
                                   SERVICE_BANDS)
    st, band = F.col("status"), F.col("risk_band")
    counts = scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(st == "ok").alias("ok"),
        F.count_if(st == "malformed").alias("malformed"), F.count_if(st == "bad_value").alias("bad_value"),
        F.count_if((st == "ok") & (band == "LOW")).alias("low"),
        F.count_if((st == "ok") & (band == "MEDIUM")).alias("medium"),
        F.count_if((st == "ok") & (band == "HIGH")).alias("high"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/summary")

    start_available(spark, counts.writeStream.outputMode("complete").foreachBatch(sink), out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/summary")


def stream_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    bundle = mdl.saved_model(spark, data_dir)
    return run_channel_summary(spark, bundle, table_path(data_dir, "score_requests"),
                               work_path(spark, data_dir, "stream", "channels", bundle.pipeline.uid))
