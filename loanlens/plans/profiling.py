"""Exploratory profiling jobs over the applications and history tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import application as app_ops
from loanlens.operators import profile as prof
from loanlens.sources.tables import HISTORY_TABLES, read_table, table_schema

KEY_AND_LABEL = ("SK_ID_CURR", "TARGET")


def _app(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _num(df):
    return prof.numeric_columns(df, KEY_AND_LABEL)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.numeric_summary(spark, app, _num(app))


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.iqr_outliers(app, _num(app))


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.box_summary(app, _num(app))


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.histograms(spark, app, _num(app), 30)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    ratios = app_ops.smoothed_income_ratios(_app(spark, data_dir))
    return prof.density_curve(spark, ratios, "CREDIT_INCOME_RATIO", 200)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.label_correlation(app, prof.numeric_columns(app, ("TARGET",)))


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.correlated_pairs(app, _num(app), 0.8)


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.skew_profile(app, _num(app), 2.0)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in ("application_train", "previous_application"):
        df = read_table(spark, data_dir, name)
        parts.append(prof.category_profile(df, name, prof.text_columns(df)))
    return reduce(DataFrame.unionByName, parts)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_balance(_app(spark, data_dir))


def median_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.median_values(spark, app, _num(app))


def mixed_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    return prof.fill_values(spark, app, _num(app), prof.text_columns(app, KEY_AND_LABEL))


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _app(spark, data_dir)
    cols = [c for c in app.columns if c not in KEY_AND_LABEL]
    return prof.missing_indicators(app, cols, 0.3)


def model_input_selection(spark: SparkSession, data_dir: str, max_levels: int = 50) -> DataFrame:
    """Numeric columns other than key and label, plus text columns with fewer
    than ``max_levels`` distinct values, among labelled applicants."""
    app = _app(spark, data_dir).where(F.col("TARGET").isNotNull())
    num = prof.distinct_counts(app, _num(app), "double").select(
        "column_name", F.lit("numeric").alias("kind"), "distinct_values")
    text_cols = prof.text_columns(app, KEY_AND_LABEL)
    txt = prof.column_list(spark, text_cols).join(prof.distinct_counts(app, text_cols, "string"), "column_name",
                                                  "left")
    txt = txt.select("column_name", F.lit("text").alias("kind"),
                     F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))
    num = prof.column_list(spark, _num(app)).join(num, "column_name", "left").select(
        "column_name", F.lit("numeric").alias("kind"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))
    return num.unionByName(txt.where(F.col("distinct_values") < max_levels))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in HISTORY_TABLES:
        df = read_table(spark, data_dir, name)
        cols = prof.numeric_columns(df, ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV"))
        parts.append(prof.approx_summary(df, name, cols))
    return reduce(DataFrame.unionByName, parts)


CARDINALITY_TABLES = HISTORY_TABLES + ("score_requests",)


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name in CARDINALITY_TABLES:
        df = read_table(spark, data_dir, name)
        cols = [c for c in df.columns if c.startswith("SK_ID_")] + prof.text_columns(df)
        parts.append(prof.approx_cardinality(df, name, cols))
    return reduce(DataFrame.unionByName, parts)


def winsorize_amounts(spark: SparkSession, data_dir: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Cap the four applicant amounts at their exact lo and hi percentiles."""
    from loanlens.operators.prep import winsorize

    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
    return winsorize(_app(spark, data_dir).select("SK_ID_CURR", *cols), cols, lo, hi)


def score_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    from loanlens.operators.prep import normalize

    cols = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    return normalize(_app(spark, data_dir).select("SK_ID_CURR", *cols), cols)


# Reference SQL (DuckDB dialect), generated from the declared application schema.

_APP_NUMERIC = [f.name for f in table_schema("application_train").fields
                if f.dataType.typeName() in ("integer", "long", "double") and f.name not in KEY_AND_LABEL]


def _clean(c: str) -> str:
    return f"(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"


def _long(cols, source="application_train", extra=""):
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {_clean(c)} AS v{extra} FROM {source}" for c in cols)


NUMERIC_SUMMARY_SQL = f"""
WITH l AS ({_long(_APP_NUMERIC)}),
c AS (SELECT DISTINCT column_name FROM l)
SELECT c.column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM c LEFT JOIN l ON c.column_name = l.column_name AND l.v IS NOT NULL GROUP BY c.column_name"""

_FENCES = f"""
l AS (SELECT * FROM ({_long(_APP_NUMERIC)}) WHERE v IS NOT NULL),
q AS (SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q),
o AS (SELECT f.column_name, sum(CASE WHEN v < low_fence OR v > high_fence THEN 1 ELSE 0 END)::BIGINT AS outliers,
             min(CASE WHEN v >= low_fence THEN v END) AS lower_whisker,
             max(CASE WHEN v <= high_fence THEN v END) AS upper_whisker
      FROM l JOIN f USING (column_name) GROUP BY 1)"""

IQR_OUTLIER_COUNTS_SQL = f"""
WITH {_FENCES}
SELECT column_name, q1, q3, low_fence, high_fence, outliers, 100.0 * outliers / n AS outlier_pct
FROM f JOIN o USING (column_name)"""

BOX_PLOT_SUMMARY_SQL = f"""
WITH {_FENCES}
SELECT column_name, q1, median, q3, lower_whisker, upper_whisker, outliers FROM f JOIN o USING (column_name)"""

EQUAL_WIDTH_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT * FROM ({_long(_APP_NUMERIC)}) WHERE v IS NOT NULL),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM l GROUP BY 1),
n AS (SELECT *, CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w)::INT + 1, 30) END AS near FROM l JOIN r USING (column_name)),
b AS (SELECT column_name, CASE WHEN w > 0 AND near < 30 AND v >= lo + near * w THEN near + 1
                               WHEN w > 0 AND near > 1 AND v < lo + (near - 1) * w THEN near - 1 ELSE near END AS bin FROM n),
cnt AS (SELECT column_name, bin, count(*) AS c FROM b GROUP BY 1, 2),
g AS (SELECT r.*, i::INT AS bin FROM r, range(1, 31) t(i) WHERE w > 0 OR i = 1)
SELECT g.column_name, g.bin,
       CASE WHEN w = 0 THEN lo ELSE lo + (g.bin - 1) * w END AS lower,
       CASE WHEN w = 0 THEN hi ELSE lo + g.bin * w END AS upper, coalesce(c, 0)::BIGINT AS count
FROM g LEFT JOIN cnt USING (column_name, bin)"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)
                  / nullif((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1.0, 0) AS v
           FROM application_train),
vals AS (SELECT v FROM v WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)),
s AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals),
g AS (SELECT i::INT AS point, lo + i * (hi - lo) / 199.0 AS x, n, s * pow(n::DOUBLE, -0.2) AS h FROM s, range(200) t(i))
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g, vals GROUP BY point, x, n, h"""

_CORR_NUMERIC = [f.name for f in table_schema("application_train").fields
                 if f.dataType.typeName() in ("integer", "long", "double") and f.name != "TARGET"]

LABEL_CORRELATION_SQL = f"""
WITH l AS ({_long(_CORR_NUMERIC, extra=", TARGET::DOUBLE AS y")}),
p AS (SELECT column_name, count(*)::BIGINT AS pairs, regr_sxx(y, v) AS sxx, regr_syy(y, v) AS syy,
             regr_sxy(y, v) AS sxy FROM l WHERE v IS NOT NULL AND y IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT column_name FROM l),
r AS (SELECT c.column_name, CASE WHEN pairs >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
             coalesce(pairs, 0)::BIGINT AS pairs FROM c LEFT JOIN p USING (column_name))
SELECT column_name, r, pairs, row_number() OVER (ORDER BY round_even(r, 12) DESC NULLS LAST, column_name)::INT AS rank FROM r"""

_SORTED_NUMERIC = sorted(_APP_NUMERIC)

CORRELATED_FEATURE_PAIRS_SQL = f"""
WITH w AS (SELECT row_number() OVER () AS rid, * FROM application_train),
l AS ({_long(_SORTED_NUMERIC, source='w', extra=', rid')}),
k AS (SELECT * FROM l WHERE v IS NOT NULL),
p AS (SELECT a.column_name AS column_a, b.column_name AS column_b, count(*)::BIGINT AS pairs,
             var_pop(a.v) AS va, var_pop(b.v) AS vb, covar_pop(a.v, b.v) AS cab
      FROM k a JOIN k b ON a.rid = b.rid AND a.column_name < b.column_name GROUP BY 1, 2),
r AS (SELECT column_a, column_b, CASE WHEN pairs >= 2 AND va > 0 AND vb > 0 THEN cab / sqrt(va * vb) END AS r, pairs
      FROM p)
SELECT column_a, column_b, r, pairs FROM r WHERE abs(r) >= 0.8"""

SKEWNESS_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM ({_long(_APP_NUMERIC)}) WHERE v IS NOT NULL),
m AS (SELECT column_name, count(*)::BIGINT AS n, avg(v) AS mu FROM l GROUP BY 1),
c AS (SELECT column_name, n, avg((v - mu) * (v - mu)) AS m2, avg((v - mu) * (v - mu) * (v - mu)) AS m3
      FROM l JOIN m USING (column_name) GROUP BY column_name, n),
s AS (SELECT column_name, n, CASE WHEN n >= 3 AND m2 > 0
                                  THEN m3 / pow(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness FROM c)
SELECT * FROM s WHERE abs(skewness) > 2"""

CLASS_BALANCE_SQL = """
SELECT TARGET, count(*)::BIGINT AS applicants, count(*)::DOUBLE / (SELECT count(*) FROM application_train) AS share
FROM application_train GROUP BY TARGET"""

MEDIAN_IMPUTATION_VALUES_SQL = f"""
WITH l AS ({_long(_APP_NUMERIC)})
SELECT column_name, median(v) AS median, sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing
FROM l GROUP BY column_name"""

_APP_COLS = [f.name for f in table_schema("application_train").fields if f.name not in KEY_AND_LABEL]


def _is_missing(f) -> str:
    if f.dataType.typeName() == "double":
        return f"({f.name} IS NULL OR isnan({f.name}))"
    return f"({f.name} IS NULL)"


MISSING_INDICATORS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{f.name}' AS column_name, avg(CASE WHEN {_is_missing(f)} THEN 1.0 ELSE 0.0 END)::DOUBLE "
    f"AS missing_share, '{f.name}_MISSING' AS flag_column, sum(CASE WHEN {_is_missing(f)} THEN 1 ELSE 0 END)::BIGINT "
    f"AS flagged_rows FROM application_train) WHERE missing_share >= 0.3"
    for f in table_schema("application_train").fields if f.name not in KEY_AND_LABEL)

_APP_TEXT = [f.name for f in table_schema("application_train").fields if f.dataType.typeName() == "string"]

MODEL_INPUT_SELECTION_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS kind, count(DISTINCT {_clean(c)})::BIGINT AS distinct_values "
     f"FROM application_train WHERE TARGET IS NOT NULL" for c in _APP_NUMERIC]
    + [f"SELECT * FROM (SELECT '{c}' AS column_name, 'text' AS kind, count(DISTINCT {c})::BIGINT AS distinct_values "
       f"FROM application_train WHERE TARGET IS NOT NULL) WHERE distinct_values < 50" for c in _APP_TEXT])

WINSORIZE_AMOUNTS_SQL = """
WITH a AS (SELECT SK_ID_CURR,
             CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
             CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS cred,
             CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS ann,
             CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS goods FROM application_train),
q AS (SELECT quantile_cont(inc, [0.05, 0.95]) qi, quantile_cont(cred, [0.05, 0.95]) qc,
             quantile_cont(ann, [0.05, 0.95]) qa, quantile_cont(goods, [0.05, 0.95]) qg FROM a)
SELECT SK_ID_CURR, CASE WHEN inc IS NOT NULL THEN least(greatest(inc, qi[1]), qi[2]) END AS AMT_INCOME_TOTAL, CASE WHEN cred IS NOT NULL THEN least(greatest(cred, qc[1]), qc[2]) END AS AMT_CREDIT,
       CASE WHEN ann IS NOT NULL THEN least(greatest(ann, qa[1]), qa[2]) END AS AMT_ANNUITY, CASE WHEN goods IS NOT NULL THEN least(greatest(goods, qg[1]), qg[2]) END AS AMT_GOODS_PRICE
FROM a, q"""

SCORE_NORMALIZATION_SQL = """
WITH a AS (SELECT SK_ID_CURR,
             CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
             CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
             CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3 FROM application_train),
s AS (SELECT min(e1) n1, max(e1) x1, avg(e1) m1, stddev_samp(e1) s1, min(e2) n2, max(e2) x2, avg(e2) m2,
             stddev_samp(e2) s2, min(e3) n3, max(e3) x3, avg(e3) m3, stddev_samp(e3) s3 FROM a)
SELECT SK_ID_CURR, (e1 - n1) / nullif(x1 - n1, 0) AS EXT_SOURCE_1_MINMAX, (e2 - n2) / nullif(x2 - n2, 0) AS EXT_SOURCE_2_MINMAX,
       (e3 - n3) / nullif(x3 - n3, 0) AS EXT_SOURCE_3_MINMAX, (e1 - m1) / nullif(s1, 0) AS EXT_SOURCE_1_Z,
       (e2 - m2) / nullif(s2, 0) AS EXT_SOURCE_2_Z, (e3 - m3) / nullif(s3, 0) AS EXT_SOURCE_3_Z
FROM a, s"""


def _category_sql(table: str) -> str:
    text = [f.name for f in table_schema(table).fields if f.dataType.typeName() == "string"]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS \"table\", '{c}' AS column_name, {c} AS level, count(*) AS cnt, "
        f"(SELECT count(*) FROM {table}) AS total FROM {table} GROUP BY {c}" for c in text)


CATEGORY_PROFILE_SQL = f"""
WITH g AS ({_category_sql('application_train')}
UNION ALL
{_category_sql('previous_application')})
SELECT "table", column_name, level, cnt::BIGINT AS count, cnt::DOUBLE / total AS share,
       count(level) OVER (PARTITION BY "table", column_name)::BIGINT AS distinct_levels,
       row_number() OVER (PARTITION BY "table", column_name ORDER BY cnt DESC, level ASC NULLS LAST)::INT AS rank
FROM g"""
