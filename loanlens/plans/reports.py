"""Combined reports: exploratory profile, data quality, and the cleaned
history rollups and encoded applications they rest on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import profile as prof
from loanlens.plans import features as feat
from loanlens.plans import profiling, quality, segments
from loanlens.plans.scoring import parse_records
from loanlens.sources.tables import HISTORY_TABLES, read_raw, read_table

REPORT_SCHEMA = "section string, subject string, item string, metric string, value double, text string"


def _long(df: DataFrame, section: str, subject, item, metrics: list[str], text=None) -> DataFrame:
    """A result reshaped to (section, subject, item, metric, value, text) rows."""
    subj = F.lit(subject) if isinstance(subject, str) and subject not in df.columns else F.col(subject).cast("string")
    it = F.lit(None).cast("string") if item is None else F.col(item).cast("string")
    txt = F.lit(None).cast("string") if text is None else F.col(text).cast("string")
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), subj.alias("subject"), it.alias("item"), txt.alias("text"),
                     F.explode(arr).alias("m")).select("section", "subject", "item", "m.metric", "m.value", "text")


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, missing values, class balance, numeric summaries, outliers,
    category levels, default rates by category and label correlations, as
    one long table."""
    parts = []
    for name in ("application_train",) + HISTORY_TABLES:
        ov = quality.qual.table_overview(read_raw(spark, data_dir, name), name)
        parts.append(_long(ov, "overview", "table", None, ["rows", "columns", "numeric_columns", "text_columns"],
                           text="label_column"))
        parts.append(_long(prof.missing_profile(read_raw(spark, data_dir, name), name), "missing", "table",
                           "column_name", ["missing", "missing_pct", "rank"]))
    parts.append(_long(profiling.class_balance(spark, data_dir), "class_balance", "application_train", "TARGET",
                       ["applicants", "share"]))
    parts.append(_long(profiling.numeric_summary(spark, data_dir), "numeric_summary", "application_train",
                       "column_name", ["n", "mean", "sd", "min", "q1", "median", "q3", "max"]))
    parts.append(_long(profiling.iqr_outlier_counts(spark, data_dir), "outliers", "application_train", "column_name",
                       ["low_fence", "high_fence", "outliers", "outlier_pct"]))
    cats = profiling.category_profile(spark, data_dir)
    parts.append(_long(cats.withColumn("item", F.concat_ws("=", "column_name", F.coalesce("level", F.lit("<missing>")))),
                       "category_levels", "table", "item", ["count", "share", "rank"]))
    rates = segments.default_rate_by_category(spark, data_dir).withColumn(
        "item", F.concat_ws("=", "column_name", "level"))
    parts.append(_long(rates, "default_rate_by_category", "application_train", "item",
                       ["applicants", "default_pct"]))
    parts.append(_long(profiling.label_correlation(spark, data_dir), "label_correlation", "application_train",
                       "column_name", ["r", "pairs", "rank"]))
    return reduce(DataFrame.unionByName, parts)


# Sentinel values that stand for "not applicable" in day-offset columns.
DAY_SENTINEL = 365243
SENTINEL_COLUMNS = {
    "application_train": ["DAYS_EMPLOYED"],
    "application_test": ["DAYS_EMPLOYED"],
    "previous_application": ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
                             "DAYS_TERMINATION"],
}


def raw_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, repeated rows and keys, orphan references, sentinel
    values and malformed request payloads of the ten raw tables."""
    parts = [
        _long(quality.missing_value_profile(spark, data_dir), "missing", "table", "column_name",
              ["missing", "missing_pct"]),
        _long(quality.duplicate_report(spark, data_dir), "duplicates", "table", "key_columns",
              ["rows", "repeated_rows", "repeated_keys", "rows_on_repeated_keys"]),
        _long(quality.referential_integrity_report(spark, data_dir).withColumn(
            "same_type", F.col("same_type").cast("int")), "orphans", "link", None,
            ["child_rows", "null_keys", "orphan_rows", "orphan_keys", "same_type"]),
    ]
    for name, cols in SENTINEL_COLUMNS.items():
        df = read_raw(spark, data_dir, name)
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(c) == DAY_SENTINEL).alias(c) for c in cols])
        long = counts.unpivot("rows", cols, "column_name", "sentinel_rows").withColumn(
            "sentinel_pct", F.lit(100.0) * F.col("sentinel_rows") / F.col("rows"))
        parts.append(_long(long, "sentinels", name, "column_name", ["sentinel_rows", "sentinel_pct"]))
    requests = read_table(spark, data_dir, "score_requests")
    parsed = parse_records(requests, []).withColumn(
        "late_hours", (F.col("received_at").cast("double") - F.col("event_time").cast("double")) / 3600.0)
    payload = parsed.agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.trim("payload") == "").alias("empty_payloads"),
        F.count_if(F.col("late_hours") > 1).alias("arrived_over_an_hour_late"),
        F.count_if(F.col("SK_ID_CURR").isNull()).alias("missing_applicant_key"))
    parts.append(_long(payload, "requests", "score_requests", None,
                       ["requests", "malformed", "empty_payloads", "arrived_over_an_hour_late",
                        "missing_applicant_key"]))
    return reduce(DataFrame.unionByName, parts)


def feature_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants' keys with the five history rollups, cleaned."""
    app = read_table(spark, data_dir, "application_train")
    return feat.feature_cleaning(app, feat.history_tables(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the application text levels, fitted on training rows,
    for training and scoring applicants."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    return feat.one_hot(train.drop("TARGET"), test)


def _feature_cleaning_sql() -> str:
    from loanlens.plans import history as H

    parts = [("b", H.BUREAU_ROLLUP_SQL, True), ("p", H.PREVIOUS_APPLICATION_ROLLUP_SQL, False),
             ("i", H.INSTALLMENT_ROLLUP_SQL, False), ("c", H.CARD_ROLLUP_SQL, False),
             ("s", H.POS_CASH_ROLLUP_SQL, False)]
    columns = {
        "b": ["BUREAU_NUM_ACTIVE", "BUREAU_NUM_CLOSED", "BUREAU_NUM_BAD_DEBT", "BUREAU_STATUS_Sold",
              "BUREAU_TOTAL_DEBT", "BUREAU_TOTAL_LIMIT", "BUREAU_TOTAL_ANNUITY", "BUREAU_CURRENT_OVERDUE_AMT",
              "BUREAU_TOTAL_PROLONG_CNT", "BUREAU_MAX_OVERDUE_AMT", "BUREAU_MAX_DAYS_OVERDUE",
              "BUREAU_CREDIT_UTILIZATION", "LOAN_SCORE", "MONTH_COUNT", "STATUS_C", "STATUS_X", "STATUS_0",
              "STATUS_1", "STATUS_2", "STATUS_3", "STATUS_4", "STATUS_5"],
        "p": ["PREV_SK_ID_PREV_COUNT", "PREV_PREV_CREDIT_GAP_RATIO_MEAN", "PREV_PREV_CREDIT_GAP_RATIO_MIN",
              "PREV_PREV_STATUS_Refused_MEAN", "PREV_PREV_STATUS_Canceled_MEAN", "PREV_DAYS_DECISION_MAX",
              "PREV_RATE_DOWN_PAYMENT_MEAN", "PREV_RATE_DOWN_PAYMENT_MAX"],
        "i": ["INST_SK_ID_PREV_COUNT", "INST_DPD_ONLY_MAX", "INST_DPD_ONLY_MEAN", "INST_DPD_ONLY_SUM",
              "INST_IS_LATE_SUM", "INST_IS_EARLY_SUM", "INST_PAYMENT_DEFICIT_RATIO_MEAN",
              "INST_NUM_INSTALMENT_VERSION_NUNIQUE"],
        "c": ["CC_MONTHS_BALANCE_COUNT", "CC_CC_UTILIZATION_MAX", "CC_CC_UTILIZATION_MEAN",
              "CC_CC_CASH_OUT_RATIO_MAX", "CC_CC_CASH_OUT_RATIO_MEAN", "CC_CC_MIN_PAY_STRESS_MEAN", "CC_SK_DPD_MAX"],
        "s": ["POS_MONTHS_BALANCE", "POS_LOAN_PROGRESS", "SK_DPD", "SK_DPD_DEF", "POS_STATUS_Active",
              "POS_STATUS_Completed", "POS_STATUS_Signed", "POS_STATUS_Returned_to_the_store", "POS_STATUS_Demand",
              "POS_STATUS_Approved", "POS_STATUS_Amortized_debt", "POS_STATUS_Canceled", "POS_STATUS_XNA"],
    }
    ctes = ",\n".join(f"{a} AS ({sql})" for a, sql, _ in parts)
    sel = ["a.SK_ID_CURR"]
    for a, _, always in parts:
        for c in columns[a]:
            zero = always or any(m in c for m in feat.ZERO_FILL_MARKERS)
            sel.append(f"coalesce({a}.{c}, 0) AS {c}" if zero else f"{a}.{c}")
    joins = " ".join(f"LEFT JOIN {a} ON {a}.SK_ID_CURR = a.SK_ID_CURR" for a, _, _ in parts)
    return f"WITH {ctes}\nSELECT {', '.join(sel)}\nFROM application_train a {joins}"


FEATURE_CLEANING_SQL = _feature_cleaning_sql()
