"""Turn probabilities into decisions: bands, portfolio summaries, ranked lists,
applicant look-ups, rule-based reason codes and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, SERVICE_BANDS, count_where, pct_text, risk_band, safe_div


def with_bands(scored: DataFrame, p: str = "probability") -> DataFrame:
    """Dashboard band (0.2 / 0.5) and service band (0.35 / 0.65) per line."""
    return scored.withColumns({"risk_band": risk_band(p, *DASHBOARD_BANDS),
                               "api_band": risk_band(p, *SERVICE_BANDS)})


def risk_summary(scored: DataFrame, groups: list[str], p: str = "probability",
                 bands=DASHBOARD_BANDS) -> DataFrame:
    """Per group: total, count and share per band, mean, max and min probability."""
    band = risk_band(p, *bands)
    agg = scored.where(F.col(p).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total"), count_where(band == "LOW").alias("low"),
        count_where(band == "MEDIUM").alias("medium"), count_where(band == "HIGH").alias("high"),
        F.avg(p).alias("mean_probability"), F.max(p).alias("max_probability"),
        F.min(p).alias("min_probability"))
    return agg.select(*groups, "total", "low", "medium", "high",
                      safe_div("low", "total").alias("low_share"), safe_div("medium", "total").alias("medium_share"),
                      safe_div("high", "total").alias("high_share"),
                      "mean_probability", "max_probability", "min_probability")


def summary_metrics(summary: DataFrame) -> DataFrame:
    """A one-group risk summary as seven (metric, value) rows."""
    pairs = [("total", "total"), ("low_count", "low"), ("medium_count", "medium"), ("high_count", "high"),
             ("mean_probability", "mean_probability"), ("max_probability", "max_probability"),
             ("min_probability", "min_probability")]
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in pairs])
    return summary.select(F.inline(arr))


def risk_list(scored: DataFrame, band: str | None = None, limit: int = 50, p: str = "probability",
              key: str = "SK_ID_CURR", tiebreak: str = "scored_at") -> DataFrame:
    """The riskiest lines, optionally within one band, with a percentage text and
    the number of lines that passed the filter.  The top-k runs as a
    distributed take-ordered; only the kept rows are numbered."""
    rows = scored.where(F.col(p).isNotNull()).withColumn("risk_band", risk_band(p, *DASHBOARD_BANDS))
    if band is not None:
        rows = rows.where(F.col("risk_band") == band)
    matches = rows.agg(F.count(F.lit(1)).alias("matches"))
    order = [F.col(p).desc(), F.col(key).asc(), F.col(tiebreak).asc()]
    top = rows.orderBy(*order).limit(limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.crossJoin(matches).select(
        "position", key, p, pct_text(p, 2).alias("probability_pct"), "risk_band", "matches")


def latest_scores(scored: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Each key's latest line with a probability (later scored_at, then larger model_version)."""
    latest = F.max_by(F.struct("model_version", "probability"), F.struct("scored_at", "model_version"))
    return (scored.where(F.col("probability").isNotNull()).groupBy(key).agg(latest.alias("s"))
            .select(key, "s.*"))


def applicant_detail(scored: DataFrame, app: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up applicants' latest score with margin to 0.45, confidence, band and amounts."""
    wanted = scored.join(ids.select("SK_ID_CURR").distinct(), "SK_ID_CURR", "left_semi")
    latest = latest_scores(wanted)
    amounts = app.select("SK_ID_CURR", "AMT_INCOME_TOTAL", "AMT_CREDIT")
    p = F.col("probability")
    return latest.join(amounts, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", "model_version", "probability",
        ((p - F.lit(0.45)) * F.lit(100.0)).alias("margin_points"),
        F.greatest(p, F.lit(1.0) - p).alias("confidence"),
        risk_band(p, *DASHBOARD_BANDS).alias("risk_band"), "AMT_INCOME_TOTAL", "AMT_CREDIT")


# Columns whose positive values count as late-payment evidence.
LATE_PAYMENT_COLUMNS = ("INST_DPD_ONLY_MAX", "INST_DPD_ONLY_MEAN", "INST_DPD_ONLY_SUM", "INST_IS_LATE_SUM",
                        "SK_DPD", "SK_DPD_DEF", "CC_SK_DPD_MAX")


def _code(cond, code, direction, value):
    return F.when(cond, F.struct(F.lit(code).alias("code"), F.lit(direction).alias("direction"),
                                 value.cast("double").alias("value")))


def reason_codes(features: DataFrame) -> DataFrame:
    """Rule-based reasons per applicant, as one row per triggered code.

    ``features`` carries SK_ID_CURR, CREDIT_BY_INCOME, ANNUITY_BY_INCOME,
    EXT_SOURCE_MEAN, AGE, BUREAU_TOTAL_DEBT, BUREAU_NUM_ACTIVE and the
    late-payment columns.  A missing input gives no code, except outside
    debt, where missing reads as none.
    """
    ci, ai = F.col("CREDIT_BY_INCOME"), F.col("ANNUITY_BY_INCOME")
    ext, age = F.col("EXT_SOURCE_MEAN"), F.col("AGE")
    debt = F.coalesce(F.col("BUREAU_TOTAL_DEBT"), F.lit(0.0))
    late = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in LATE_PAYMENT_COLUMNS), F.lit(0))
    codes = F.array(
        _code(ci < 5, "CREDIT_INCOME_OK", "positive", ci),
        _code((ci >= 5) & (ci <= 8), "CREDIT_INCOME_HIGH", "negative", ci),
        _code(ci > 8, "CREDIT_INCOME_VERY_HIGH", "negative", ci),
        _code(ai < 0.15, "ANNUITY_LOW", "positive", ai),
        _code(ai > 0.35, "ANNUITY_HIGH", "negative", ai),
        _code(ext >= 0.6, "EXT_SCORE_STRONG", "positive", ext),
        _code((ext >= 0.4) & (ext < 0.6), "EXT_SCORE_MIDDLING", "negative", ext),
        _code(ext < 0.4, "EXT_SCORE_WEAK", "negative", ext),
        _code(debt > 0, "OUTSIDE_DEBT", "negative", debt),
        _code(debt <= 0, "NO_OUTSIDE_DEBT", "positive", F.lit(0.0)),
        _code((age >= 30) & (age <= 55), "AGE_PRIME", "positive", age),
        _code(age < 25, "AGE_YOUNG", "negative", age),
        _code(age > 60, "AGE_SENIOR", "negative", age),
        _code(late >= 1, "LATE_PAYMENTS", "negative", late),
    )
    return features.select("SK_ID_CURR", F.explode(F.array_compact(codes)).alias("r")).select(
        "SK_ID_CURR", "r.code", "r.direction", "r.value")


# Fixed follow-up actions per assessment.
ASSESSMENT_ACTIONS = {
    "APPROVE": ("preferred rate", "limit fitted to income", "review for raise later"),
    "CONDITIONAL": ("verify income", "check credit history", "request collateral", "lower limit"),
    "DECLINE": ("decline", "advise applicant", "request more documents", "review in 6-12 months"),
}


def assessment(p) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p < 0.2, "APPROVE").when(p < 0.5, "CONDITIONAL").otherwise("DECLINE")


def recommendations(scored: DataFrame, reasons: DataFrame) -> DataFrame:
    """Assessment from probability, with counts of positive and negative reasons
    (aggregated to one row per applicant before the join)."""
    counts = reasons.groupBy("SK_ID_CURR").agg(
        count_where(F.col("direction") == "positive").cast("int").alias("positive_factors"),
        count_where(F.col("direction") == "negative").cast("int").alias("negative_factors"))
    a = assessment("probability")
    actions = F.when(a == "APPROVE", "; ".join(ASSESSMENT_ACTIONS["APPROVE"])) \
        .when(a == "CONDITIONAL", "; ".join(ASSESSMENT_ACTIONS["CONDITIONAL"])) \
        .otherwise("; ".join(ASSESSMENT_ACTIONS["DECLINE"]))
    zero = F.lit(0)
    return scored.join(counts, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", "scored_at", "probability", a.alias("assessment"),
        F.coalesce("positive_factors", zero).alias("positive_factors"),
        F.coalesce("negative_factors", zero).alias("negative_factors"), actions.alias("actions"))
