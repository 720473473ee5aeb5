"""Scoring with the saved model: batch exports, uploaded portfolios and
JSON feature records.

Scoring is a narrow transformation once features exist: every row is
scored alone, so a probability never depends on its batch, and nothing
after the feature joins shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, SERVICE_BANDS, pct_text, risk_band
from loanlens.operators import decide
from loanlens.plans import features as feat
from loanlens.plans import model as mdl
from loanlens.session import ensure_checkpoint_dir, run_path, work_path
from loanlens.sources.csv import read_upload
from loanlens.sources.tables import HISTORY_TABLES, read_table


def score_applications(spark: SparkSession, bundle: mdl.ModelBundle, app: DataFrame,
                       tables: dict[str, DataFrame]) -> DataFrame:
    """SK_ID_CURR, probability and dashboard band per distinct applicant."""
    app = app.where(F.col("SK_ID_CURR").isNotNull()).dropDuplicates(["SK_ID_CURR"])
    matrix = feat.encode(feat.build_joined(app, tables), bundle.prep)
    scored = bundle.score(matrix).select("SK_ID_CURR", "probability")
    return scored.withColumn("risk_band", risk_band("probability", *DASHBOARD_BANDS))


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def write_exports(scored: DataFrame, out_dir: str, stamp: str | None = None) -> dict[str, str]:
    """Predictions CSV (SK_ID_CURR, TARGET = probability), a dated export with
    key, probability and band, and the seven-row summary CSV."""
    stamp = stamp or _stamp()
    paths = {"predictions": f"{out_dir}/predictions", "dated": f"{out_dir}/predictions_{stamp}",
             "summary": f"{out_dir}/summary_{stamp}"}
    scored.select("SK_ID_CURR", F.col("probability").alias("TARGET")).write.mode("overwrite") \
        .option("header", True).csv(paths["predictions"])
    scored.select("SK_ID_CURR", "probability", "risk_band").write.mode("overwrite") \
        .option("header", True).csv(paths["dated"])
    summary = decide.summary_metrics(decide.risk_summary(scored, []))
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(paths["summary"])
    return paths


def batch_scoring_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant of the scoring table, band them, and write the exports."""
    ensure_checkpoint_dir(spark)
    bundle = mdl.saved_model(spark, data_dir)
    app = read_table(spark, data_dir, "application_test")
    scored = score_applications(spark, bundle, app, feat.stored_rollups(spark, data_dir))
    path = run_path(spark, data_dir, "scores", "batch")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    write_exports(scored, work_path(spark, data_dir, "exports", "batch"))
    return scored


def risk_report(spark: SparkSession, bundle: mdl.ModelBundle, app: DataFrame, tables: dict[str, DataFrame],
                out_dir: str) -> DataFrame:
    """Score an uploaded portfolio and return its seven summary metrics; the
    dated predictions and the summary are written to ``out_dir``."""
    if app.isEmpty():
        raise ValueError("the application table is empty")
    scored = score_applications(spark, bundle, app, tables)
    path = f"{out_dir}/scores"
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    write_exports(scored, out_dir)
    return decide.summary_metrics(decide.risk_summary(scored, []))


def upload_risk_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Dashboard batch over an uploaded folder of CSV or Parquet files: application_test
    is required, each history table is optional.  The model is the one saved for
    ``model_dir``, by default the same folder."""
    ensure_checkpoint_dir(spark)
    bundle = mdl.saved_model(spark, model_dir or data_dir)
    app = read_upload(spark, data_dir, "application_test")
    if app is None:
        raise ValueError("the application table is absent or empty")
    tables = {n: df for n in HISTORY_TABLES if (df := read_upload(spark, data_dir, n)) is not None}
    return risk_report(spark, bundle, app, tables, run_path(spark, data_dir, "exports", "upload"))


def json_object(payload: Column) -> Column:
    """The fields of a text that is one JSON object, as map<string,variant>; NULL for any other text.

    A parser may stop after the first value.  Only one complete value parses
    both inside an array and inside an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"x":'), payload, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "map<string,variant>"))


def parse_records(records: DataFrame, features: list[str], payload: str = "payload") -> DataFrame:
    """Parse JSON feature records into the model's features plus a status.

    status is 'malformed' when the payload is empty or not one JSON object,
    'bad_value' when a model feature holds text that is not a number
    (JSON booleans count as 1/0, JSON null as missing), otherwise 'ok'.
    Absent features are 0 and extra keys are ignored.
    """
    known = F.array(*[F.lit(f) for f in features])
    parsed = records.withColumn("_m", json_object(F.col(payload)))
    given = F.map_filter("_m", lambda k, v: F.array_contains(known, k) & (F.schema_of_variant(v) != "VOID"))
    with_numbers = parsed.withColumn("_n", F.transform_values(given, lambda _, v: _number(v)))
    bad = F.exists(F.map_values("_n"), lambda n: n.isNull() | (F.abs(n) == float("inf")))
    status = F.when(F.col("_m").isNull(), "malformed").when(bad, "bad_value").otherwise("ok")
    values = [F.coalesce(F.col("_n").getItem(f), F.lit(0.0)).alias(f) for f in features]
    return with_numbers.withColumn("status", status).select(*records.columns, "status", *values)


def _number(v):
    """A JSON value as a double: numbers, booleans as 1 and 0, and texts that spell a plain decimal number."""
    text = F.trim(F.try_variant_get(v, "$", "string"))
    plain = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    kind = F.schema_of_variant(v)
    return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double")).when(plain, text.try_cast("double"))


def score_records(bundle: mdl.ModelBundle, records: DataFrame, bands=SERVICE_BANDS) -> DataFrame:
    """Probability, percentage text and service band for 'ok' records; NULL otherwise."""
    parsed = parse_records(records, bundle.prep.features)
    scored = bundle.score(parsed, serving=True)
    ok = F.col("status") == "ok"
    p = F.when(ok, F.col("probability"))
    return scored.select(*records.columns, "status", p.alias("probability"),
                         F.when(ok, pct_text(F.col("probability"), 1)).alias("probability_pct"),
                         F.when(ok, risk_band(F.col("probability"), *bands)).alias("risk_band"))


def record_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table as one batch; every input row gives one output row."""
    bundle = mdl.saved_model(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return score_records(bundle, requests).select("request_id", "SK_ID_CURR", "status", "probability", "risk_band")
