"""Data-quality jobs over the ten raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators import profile as prof
from loanlens.operators import quality as qual
from loanlens.session import work_path
from loanlens.sources.tables import RAW_TABLES, read_raw, table_schema


def _union(parts):
    return reduce(DataFrame.unionByName, parts)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([qual.table_overview(read_raw(spark, data_dir, t), t) for t in RAW_TABLES])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([prof.missing_profile(read_raw(spark, data_dir, t), t) for t in RAW_TABLES])


# Natural key of each raw table.
NATURAL_KEYS = {
    "application_train": ["SK_ID_CURR"],
    "application_test": ["tSK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE"],
    "previous_application": ["SK_ID_PREV"],
    "installments_payments": ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER"],
    "pos_cash_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "credit_card_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "score_requests": ["request_id"],
    "score_log": ["model_version", "SK_ID_CURR"],
}


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([qual.duplicate_report(read_raw(spark, data_dir, t), t, k) for t, k in NATURAL_KEYS.items()])


# Parent-child key links: (child table, child key, [(parent table, parent key), ...]).
KEY_LINKS = [
    (child, "SK_ID_CURR", [("application_train", "SK_ID_CURR"), ("application_test", "tSK_ID_CURR")])
    for child in ("bureau", "previous_application", "installments_payments", "pos_cash_balance",
                  "credit_card_balance", "score_requests")
] + [
    ("score_log", "SK_ID_CURR", [("application_train", "SK_ID_CURR")]),
    ("bureau_balance", "SK_ID_BUREAU", [("bureau", "SK_ID_BUREAU")]),
] + [
    (child, "SK_ID_PREV", [("previous_application", "SK_ID_PREV")])
    for child in ("installments_payments", "pos_cash_balance", "credit_card_balance")
]


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for child, key, parents in KEY_LINKS:
        pdfs = [read_raw(spark, data_dir, t).select(k) for t, k in parents]
        parts.append(qual.orphan_report(read_raw(spark, data_dir, child).select(key), key, pdfs, f"{child}.{key}"))
    return _union(parts)


def raw_table_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw table with its declared schema, repair the scoring key
    header, turn NaN into NULL and write typed Parquet tables.

    The counts of rows, NaN cells and NULL cells are observed while the
    table is written, so each table is scanned once.
    """
    out_dir = out_dir or work_path(spark, data_dir, "typed")
    if read_raw(spark, data_dir, "application_train").isEmpty():
        raise ValueError("the application table is empty")
    results = []
    for name in RAW_TABLES:
        raw = read_raw(spark, data_dir, name)
        doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
        renamed = ["SK_ID_CURR" if c == "tSK_ID_CURR" else c for c in raw.columns]
        nan_cells = sum((F.when(F.isnan(F.col(c)), 1).otherwise(0) for c in doubles), F.lit(0))
        obs = Observation(f"ingest_{name}")
        raw_nan = raw.select(*raw.columns, nan_cells.alias("__nan"))
        conv = raw_nan.select(*[(F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) if c in doubles else F.col(c))
                                .alias("SK_ID_CURR" if c == "tSK_ID_CURR" else c) for c in raw.columns], "__nan")
        null_cells = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in renamed), F.lit(0))
        observed = conv.observe(obs, F.count(F.lit(1)).alias("rows"),
                                F.coalesce(F.sum("__nan"), F.lit(0)).cast("bigint").alias("nan_values"),
                                F.coalesce(F.sum(null_cells), F.lit(0)).cast("bigint").alias("null_values"))
        observed.drop("__nan").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        m = obs.get
        results.append((name, int(m["rows"]), int(m["nan_values"]), int(m["null_values"])))
    return spark.createDataFrame(results, "table string, rows bigint, nan_values bigint, null_values bigint")


def _raw_sql_overview(t: str) -> str:
    fields = table_schema(t).fields
    num = sum(f.dataType.typeName() in ("integer", "long", "double") for f in fields)
    txt = sum(f.dataType.typeName() == "string" for f in fields)
    label = next((f"'{f.name}'" for f in fields if f.name.lower().endswith("target")), "NULL")
    return (f"SELECT '{t}' AS \"table\", count(*)::BIGINT AS rows, {len(fields)} AS columns, {num} AS numeric_columns, "
            f"{txt} AS text_columns, {len(fields) - num - txt} AS other_columns, {label}::VARCHAR AS label_column "
            f"FROM {t}")


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(_raw_sql_overview(t) for t in RAW_TABLES)


def _miss(f) -> str:
    if f.dataType.typeName() == "double":
        return f"({f.name} IS NULL OR isnan({f.name}))"
    return f"({f.name} IS NULL)"


def _missing_sql(t: str) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, sum(CASE WHEN {_miss(f)} THEN 1 ELSE 0 END) AS missing, count(*) AS rows "
        f"FROM {t}" for f in table_schema(t).fields)
    return (f"SELECT '{t}' AS \"table\", column_name, missing::BIGINT AS missing, 100.0 * missing / rows AS missing_pct, "
            f"row_number() OVER (ORDER BY missing DESC, column_name)::INT AS rank FROM ({parts}) WHERE missing > 0")


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_missing_sql(t)})" for t in RAW_TABLES)


def _dup_sql(t: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{t}' AS \"table\", '{','.join(keys)}' AS key_columns, (SELECT count(*) FROM {t})::BIGINT AS rows, "
            f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows, "
            f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1))::BIGINT AS repeated_keys, "
            f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t} GROUP BY {k} HAVING count(*) > 1))::BIGINT "
            f"AS rows_on_repeated_keys")


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t, k) for t, k in NATURAL_KEYS.items())


def _link_sql(child: str, key: str, parents) -> str:
    pset = " UNION ".join(f"SELECT {k} AS k FROM {t}" for t, k in parents)
    ctype = table_schema(child)[key].dataType
    same = all(table_schema(t)[k].dataType == ctype for t, k in parents)
    return (f"SELECT '{child}.{key}' AS link, count(*)::BIGINT AS child_rows, "
            f"sum(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_keys, "
            f"sum(CASE WHEN {key} IS NOT NULL AND {key} NOT IN (SELECT k FROM ({pset}) WHERE k IS NOT NULL) THEN 1 ELSE 0 END)::BIGINT AS orphan_rows, "
            f"count(DISTINCT CASE WHEN {key} IS NOT NULL AND {key} NOT IN (SELECT k FROM ({pset}) WHERE k IS NOT NULL) THEN {key} END)::BIGINT AS orphan_keys, "
            f"{str(same).upper()} AS same_type FROM {child}")


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_link_sql(c, k, p) for c, k, p in KEY_LINKS)


def _ingest_sql(t: str) -> str:
    fields = table_schema(t).fields
    nan = " + ".join(f"(CASE WHEN isnan({f.name}) THEN 1 ELSE 0 END)" for f in fields
                     if f.dataType.typeName() == "double") or "0"
    null = " + ".join(f"(CASE WHEN {_miss(f)} THEN 1 ELSE 0 END)" for f in fields)
    return (f"SELECT '{t}' AS \"table\", count(*)::BIGINT AS rows, coalesce(sum({nan}), 0)::BIGINT AS nan_values, "
            f"coalesce(sum({null}), 0)::BIGINT AS null_values FROM {t}")


RAW_TABLE_INGEST_SQL = "\nUNION ALL\n".join(_ingest_sql(t) for t in RAW_TABLES)
