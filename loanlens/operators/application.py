"""Row-level features of an application: ratios, counts, years, groups.

Each feature is one column expression, and a whole stage is a single
``select``, so a 120-column application table is projected once rather than
rebuilt column by column.  A feature whose inputs are absent from the
table is skipped, so the same code serves partial uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import safe_div

UNEMPLOYED_SENTINEL = 365243

DOCUMENT_FLAGS = tuple(f"FLAG_DOCUMENT_{i}" for i in range(2, 22))
CONTACT_FLAGS = ("FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE",
                 "FLAG_EMAIL")
EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
LOG_AMOUNTS = ("AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE", "AMT_ANNUITY")

# Day offsets and the whole-year features made from them.
YEAR_FEATURES = (
    ("DAYS_BIRTH", "AGE"),
    ("DAYS_EMPLOYED", "YEARS_EMPLOYED"),
    ("DAYS_REGISTRATION", "YEARS_REGISTRATION"),
    ("DAYS_ID_PUBLISH", "YEARS_ID_PUBLISH"),
    ("DAYS_LAST_PHONE_CHANGE", "YEARS_LAST_PHONE_CHANGE"),
)

# Building descriptors dropped as redundant with their _AVG versions (a fixed list).
REDUNDANT_HOUSING = (
    "APARTMENTS_MEDI", "BASEMENTAREA_MEDI", "COMMONAREA_MEDI", "ELEVATORS_MEDI", "ENTRANCES_MEDI",
    "FLOORSMAX_MEDI", "FLOORSMIN_MEDI", "LANDAREA_MEDI", "LIVINGAPARTMENTS_MEDI", "LIVINGAREA_MEDI",
    "NONLIVINGAPARTMENTS_MEDI", "NONLIVINGAREA_MEDI", "YEARS_BEGINEXPLUATATION_MEDI", "YEARS_BUILD_MEDI",
    "APARTMENTS_MODE", "BASEMENTAREA_MODE", "COMMONAREA_MODE", "ELEVATORS_MODE", "ENTRANCES_MODE",
    "FLOORSMAX_MODE", "FLOORSMIN_MODE", "LANDAREA_MODE", "LIVINGAPARTMENTS_MODE", "LIVINGAREA_MODE",
    "NONLIVINGAPARTMENTS_MODE", "NONLIVINGAREA_MODE", "TOTALAREA_MODE", "YEARS_BEGINEXPLUATATION_MODE",
    "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE", "FONDKAPREMONT_MODE",
)

# Organization types: substrings that name a group (first match wins), and
# types that stay themselves; everything else is 'Other'.
ORGANIZATION_SUBSTRING_GROUPS = (
    ("Business Entity", "Business_Entity"),
    ("Industry", "Industry"),
    ("Trade", "Trade"),
    ("Transport", "Transport"),
)
ORGANIZATION_KEPT = ("XNA", "Self-employed", "Medicine", "Government", "School", "Construction",
                     "Kindergarten")


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def employed_days(df: DataFrame) -> Column:
    """DAYS_EMPLOYED with the 'not employed' sentinel as NULL."""
    return F.nullif(F.col("DAYS_EMPLOYED"), F.lit(UNEMPLOYED_SENTINEL))


def ratio_feature_columns(df: DataFrame) -> dict[str, Column]:
    """Income, loan, household, employment, flag-count, outside-score, car-age
    and log-amount features, for the inputs present in ``df``."""
    out: dict[str, Column] = {}
    if _has(df, "AMT_CREDIT", "AMT_INCOME_TOTAL"):
        out["CREDIT_BY_INCOME"] = safe_div("AMT_CREDIT", "AMT_INCOME_TOTAL")
    if _has(df, "AMT_ANNUITY", "AMT_INCOME_TOTAL"):
        out["ANNUITY_BY_INCOME"] = safe_div("AMT_ANNUITY", "AMT_INCOME_TOTAL")
    if _has(df, "AMT_GOODS_PRICE", "AMT_INCOME_TOTAL"):
        out["GOODS_PRICE_BY_INCOME"] = safe_div("AMT_GOODS_PRICE", "AMT_INCOME_TOTAL")
    if _has(df, "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"):
        out["INCOME_PER_PERSON"] = safe_div("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS")
    if _has(df, "AMT_CREDIT", "AMT_GOODS_PRICE"):
        out["CREDIT_TO_GOODS_RATIO"] = safe_div("AMT_CREDIT", "AMT_GOODS_PRICE")
    if _has(df, "AMT_CREDIT", "AMT_ANNUITY"):
        out["ANNUITY_LENGTH"] = safe_div("AMT_CREDIT", "AMT_ANNUITY")
    if _has(df, "CNT_FAM_MEMBERS", "CNT_CHILDREN"):
        out["CNT_ADULTS"] = (F.col("CNT_FAM_MEMBERS") - F.col("CNT_CHILDREN")).cast("double")
        out["CHILDREN_RATIO"] = safe_div("CNT_CHILDREN", "CNT_FAM_MEMBERS")
    if _has(df, "DAYS_EMPLOYED", "DAYS_BIRTH"):
        out["EMPLOYED_TO_BIRTH_RATIO"] = safe_div(employed_days(df), "DAYS_BIRTH")
    docs = [c for c in DOCUMENT_FLAGS if c in df.columns]
    if docs:
        out["NUM_DOCUMENTS"] = sum((F.coalesce(F.col(c), F.lit(0)) for c in docs), F.lit(0)).cast("int")
    contacts = [c for c in CONTACT_FLAGS if c in df.columns]
    if contacts:
        out["NUM_CONTACT_METHODS"] = sum((F.coalesce(F.col(c), F.lit(0)) for c in contacts),
                                         F.lit(0)).cast("int")
    if _has(df, *EXT_SOURCES):
        total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in EXT_SOURCES), F.lit(0.0))
        known = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in EXT_SOURCES), F.lit(0))
        out["EXT_SOURCE_MEAN"] = safe_div(total, known)
    if _has(df, "OWN_CAR_AGE", "DAYS_BIRTH"):
        out["CAR_AGE_TO_BIRTH_RATIO"] = safe_div("OWN_CAR_AGE", -F.col("DAYS_BIRTH") / F.lit(365.25))
    for c in LOG_AMOUNTS:
        if c in df.columns:
            out[f"LOG_{c}"] = F.log(F.abs(F.col(c).cast("double")) + F.lit(1.0))
    return out


def ratio_features(app: DataFrame) -> DataFrame:
    """SK_ID_CURR with the row-level ratio features."""
    return app.select("SK_ID_CURR", *[c.alias(n) for n, c in ratio_feature_columns(app).items()])


def year_columns(df: DataFrame) -> dict[str, Column]:
    """Day offsets over -365, rounded half to even; negative results are NULL."""
    out = {}
    for day_col, name in YEAR_FEATURES:
        if day_col not in df.columns:
            continue
        days = employed_days(df) if day_col == "DAYS_EMPLOYED" else F.col(day_col)
        years = F.bround(days.cast("double") / F.lit(-365.0), 0)
        out[name] = F.when(years < 0, F.lit(None).cast("double")).otherwise(years + F.lit(0.0))
    return out


def days_to_years(app: DataFrame) -> DataFrame:
    return app.select("SK_ID_CURR", *[c.alias(n) for n, c in year_columns(app).items()])


def organization_group(c="ORGANIZATION_TYPE") -> Column:
    """First-match grouping of employer organization types, on the text as stored."""
    org = F.col(c) if isinstance(c, str) else c
    expr = F.when(org.isNull(), F.lit("XNA"))
    for needle, group in ORGANIZATION_SUBSTRING_GROUPS:
        expr = expr.when(org.contains(needle), F.lit(group))
    return expr.when(org.isin(*ORGANIZATION_KEPT), org).otherwise(F.lit("Other"))


def organization_grouping(app: DataFrame) -> DataFrame:
    return app.select("SK_ID_CURR", organization_group().alias("ORGANIZATION_TYPE_GROUPED"))


def smoothed_ratio_columns() -> dict[str, Column]:
    """Leverage ratios over income plus one (exploration, not model inputs)."""
    income = F.col("AMT_INCOME_TOTAL") + F.lit(1.0)
    return {
        "CREDIT_INCOME_RATIO": F.try_divide(F.col("AMT_CREDIT").cast("double"), income),
        "ANNUITY_INCOME_RATIO": F.try_divide(F.col("AMT_ANNUITY").cast("double"), income),
    }


def smoothed_income_ratios(app: DataFrame) -> DataFrame:
    return app.select("SK_ID_CURR", "TARGET", *[c.alias(n) for n, c in smoothed_ratio_columns().items()])


def application_features(app: DataFrame) -> DataFrame:
    """The applicant part of the model features, in one projection.

    Adds the ratio and year features, replaces the four amounts by their
    logs, drops the day offsets, document and contact flags and redundant
    building columns, and replaces ORGANIZATION_TYPE by its group.
    """
    new = ratio_feature_columns(app)
    new.update(year_columns(app))
    dropped = set(DOCUMENT_FLAGS) | set(CONTACT_FLAGS) | set(LOG_AMOUNTS) | set(REDUNDANT_HOUSING)
    dropped |= {d for d, _ in YEAR_FEATURES}
    keep = [c for c in app.columns if c not in dropped and c != "ORGANIZATION_TYPE"]
    cols = [F.col(c) for c in keep] + [c.alias(n) for n, c in new.items()]
    if "ORGANIZATION_TYPE" in app.columns:
        cols.append(organization_group().alias("ORGANIZATION_TYPE_GROUPED"))
    return app.select(*cols)
