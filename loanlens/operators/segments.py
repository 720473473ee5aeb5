"""Default rates by applicant segment.

Each question is one grouped aggregation over the applicants (with their
earlier-application counts where needed); results are a handful of rows, so
the totals and gaps computed over them never touch applicant-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import count_where, safe_div
from loanlens.operators.quantiles import exact_quantiles


def _labelled(df: DataFrame, label: str = "TARGET") -> DataFrame:
    return df.where(F.col(label).isNotNull())


def _rate_columns(label: str = "TARGET"):
    return [F.count(F.lit(1)).alias("applicants"),
            count_where(F.col(label) == 1).alias("defaults")]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("default_pct", F.lit(100.0) * safe_div("defaults", "applicants"))


def refusal_gap(history: DataFrame) -> DataFrame:
    """Default rate with and without an earlier refusal, and the gap in points."""
    grouped = (_labelled(history)
               .groupBy((F.col("PREV_REFUSED_COUNT") > 0).alias("refused_before"))
               .agg(*_rate_columns()))
    grouped = _with_pct(grouped)
    everything = Window.partitionBy()
    gap = (F.max(F.when(F.col("refused_before"), F.col("default_pct"))).over(everything)
           - F.max(F.when(~F.col("refused_before"), F.col("default_pct"))).over(everything))
    return grouped.select("refused_before", "applicants", "defaults", "default_pct", gap.alias("gap_points"))


def rate_by_application_count(history: DataFrame, smallest: int = 10) -> DataFrame:
    """Default rate and size for the smallest earlier-application counts."""
    grouped = _labelled(history).groupBy("PREV_APP_COUNT").agg(
        F.count(F.lit(1)).alias("applicants"),
        (F.bround(F.avg(F.col("TARGET").cast("double")), 4) * F.lit(100.0)).alias("default_pct"))
    return grouped.orderBy("PREV_APP_COUNT").limit(smallest)


# Right-closed approval-rate buckets: (label, lower bound exclusive, upper bound inclusive).
APPROVAL_BUCKETS = (
    ("No History", -0.1, 0.0),
    ("Low (0-50%)", 0.0, 0.5),
    ("High (50-100%)", 0.5, 1.0),
)


def rate_by_approval_bucket(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Default rate per past-approval bucket; every bucket is present."""
    rate = F.col("APPROVAL_RATE")
    bucket = None
    for label, lo, hi in APPROVAL_BUCKETS:
        cond = (rate > lo) & (rate <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    grouped = _labelled(history).groupBy(bucket.alias("bucket")).agg(*_rate_columns())
    labels = spark.createDataFrame([(b[0], i) for i, b in enumerate(APPROVAL_BUCKETS)],
                                   "bucket string, pos int")
    joined = labels.join(F.broadcast(grouped), "bucket", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select("bucket", "pos", F.coalesce("applicants", zero).alias("applicants"),
                        F.coalesce("defaults", zero).alias("defaults"))
    return _with_pct(out).orderBy("pos").drop("pos")


def history_coverage(app: DataFrame, prev: DataFrame) -> DataFrame:
    """Share of applicants with no earlier application."""
    keys = app.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()
    seen = prev.select("SK_ID_CURR").distinct().withColumn("has_history", F.lit(True))
    joined = keys.join(seen, "SK_ID_CURR", "left")
    out = joined.agg(F.count(F.lit(1)).alias("applicants"),
                     count_where(F.col("has_history").isNull()).alias("without_history"))
    return out.select("applicants", (F.col("applicants") - F.col("without_history")).alias("with_history"),
                      "without_history", safe_div("without_history", "applicants").alias("share_without"))


# Ten-year age bands: (label, lower bound inclusive); the last band is open.
AGE_BANDS = (("<30", None), ("30-39", 30.0), ("40-49", 40.0), ("50-59", 50.0), ("60+", 60.0))


def age_years() -> F.Column:
    return -F.col("DAYS_BIRTH").cast("double") / F.lit(365.25)


def age_band() -> F.Column:
    age = age_years()
    return (F.when(age < 30, "<30").when(age < 40, "30-39").when(age < 50, "40-49")
            .when(age < 60, "50-59").when(age >= 60, "60+"))


def rate_by_age_band(app: DataFrame) -> DataFrame:
    band = age_band()
    grouped = _labelled(app).where(band.isNotNull()).groupBy(band.alias("age_band")).agg(*_rate_columns())
    return _with_pct(grouped)


# Employment tenure bands in years: (label, upper bound exclusive); open above 10.
TENURE_BANDS = (("<2", 2.0), ("2-5", 5.0), ("5-10", 10.0), ("10+", None))


def rate_by_tenure_band(app: DataFrame) -> DataFrame:
    """Default rate by years employed; the 'not employed' sentinel and missing
    days form their own band."""
    days = F.nullif(F.col("DAYS_EMPLOYED"), F.lit(365243))
    years = -days.cast("double") / F.lit(365.25)
    band = F.when(years.isNull(), F.lit("not employed"))
    for label, hi in TENURE_BANDS:
        band = band.when(years < hi, F.lit(label)) if hi is not None else band.otherwise(F.lit(label))
    grouped = _labelled(app).groupBy(band.alias("tenure_band")).agg(*_rate_columns())
    return _with_pct(grouped)


def with_income_quintile(app: DataFrame) -> DataFrame:
    """``app`` plus ``quintile`` (1 to 5, NULL without income) with exact interpolated edges.

    The edges are one global aggregate (four numbers), joined as a broadcast
    of that single row.
    """
    income = F.col("AMT_INCOME_TOTAL")
    edges = exact_quantiles(app.select(F.lit("income").alias("g"), income.alias("v")), ["g"], [0.2, 0.4, 0.6, 0.8])
    e = [F.col("_edges")[i] for i in range(4)]
    quintile = (F.when(income <= e[0], 1).when(income <= e[1], 2).when(income <= e[2], 3)
                .when(income <= e[3], 4).when(income.isNotNull(), 5))
    return (app.join(F.broadcast(edges.select(F.col("q").alias("_edges"))), how="left")
            .withColumn("quintile", quintile).drop("_edges"))


def rate_by_income_quintile(app: DataFrame) -> DataFrame:
    """Default rate by income quintile."""
    tagged = with_income_quintile(app.where("AMT_INCOME_TOTAL is not null")).select(
        "quintile", F.col("AMT_INCOME_TOTAL").alias("income"), "TARGET")
    return tagged.groupBy("quintile").agg(
        F.min("income").alias("lower"), F.max("income").alias("upper"),
        F.count("TARGET").alias("applicants"),
        (F.lit(100.0) * F.avg(F.col("TARGET").cast("double"))).alias("default_pct"))


def rate_by_category(app: DataFrame, columns=None, label: str = "TARGET") -> DataFrame:
    """Default and repaid percentages per non-missing level of every text column.

    The text columns are unpivoted into (column, level) pairs so a single
    aggregation covers all of them.
    """
    if columns is None:
        columns = [f.name for f in app.schema.fields if isinstance(f.dataType, T.StringType)]
    long = app.where(F.col(label).isNotNull()).unpivot(label, list(columns), "column_name", "level")
    grouped = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("applicants"),
        (F.lit(100.0) * F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0))).alias("default_pct"))
    return grouped.withColumn("repaid_pct", F.lit(100.0) - F.col("default_pct"))


def contract_outcomes(prev: DataFrame) -> DataFrame:
    """Earlier applications per contract status, as counts and percentages of all."""
    grouped = prev.groupBy("NAME_CONTRACT_STATUS").agg(F.count(F.lit(1)).alias("applications"))
    total = F.sum("applications").over(Window.partitionBy())
    return grouped.withColumn("pct", F.lit(100.0) * F.col("applications") / total)


def client_tenure(prev: DataFrame) -> DataFrame:
    """New (one earlier application) against returning (more) clients."""
    per_client = prev.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    out = per_client.agg(
        F.count(F.lit(1)).alias("clients"),
        count_where(n == 1).alias("new_clients"),
        count_where(n > 1).alias("returning_clients"),
        F.max(F.when(n > 1, n)).alias("max_apps_returning"),
        F.avg(F.when(n > 1, n)).alias("mean_apps_returning"))
    return out.select("clients", "new_clients", "returning_clients",
                      safe_div("new_clients", "clients").alias("new_share"),
                      safe_div("returning_clients", "clients").alias("returning_share"),
                      "max_apps_returning", "mean_apps_returning")


def portfolio_kpis(app: DataFrame) -> DataFrame:
    head = app.agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
        F.avg(age_years()).alias("mean_age_years"))
    long = app.select(F.lit(None).cast("int").alias("_"), "AMT_INCOME_TOTAL", "AMT_CREDIT").unpivot(
        "_", ["AMT_INCOME_TOTAL", "AMT_CREDIT"], "column_name", "v")
    med = exact_quantiles(long, ["column_name"], [0.5]).agg(
        F.max(F.when(F.col("column_name") == "AMT_INCOME_TOTAL", F.col("q")[0])).alias("median_income"),
        F.max(F.when(F.col("column_name") == "AMT_CREDIT", F.col("q")[0])).alias("median_credit"))
    return head.crossJoin(med).select("applicants", "default_rate", "median_income", "median_credit",
                                      "mean_age_years")


def ratio_stats_by_label(ratios: DataFrame) -> DataFrame:
    """Mean, exact median and sample deviation of the smoothed ratios per class."""
    long = ratios.where(F.col("TARGET").isin(0, 1)).unpivot(
        "TARGET", ["CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO"], "ratio", "v").where(F.col("v").isNotNull())
    stats = long.groupBy("ratio", "TARGET").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"))
    med = exact_quantiles(long, ["ratio", "TARGET"], [0.5]).select("ratio", "TARGET", F.col("q")[0].alias("median"))
    return stats.join(med, ["ratio", "TARGET"]).select("ratio", "TARGET", "n", "mean", "median", "sd")
