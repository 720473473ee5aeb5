"""Declared schemas of the raw lending tables, and readers that apply them.

Every table is read with an explicit schema (no inference), so a column that
holds only digits (for example ``bureau_balance.STATUS``) keeps its declared
text type.  Floating columns can carry NaN as delivered; Spark treats NaN as
a number (it poisons ``sum`` and sorts above every value), so readers turn
NaN into NULL unless asked not to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_CODES = {
    "L": T.LongType(),
    "I": T.IntegerType(),
    "D": T.DoubleType(),
    "S": T.StringType(),
    "T": T.TimestampType(),
}

# Column names and storage types of the delivered tables, in stored order.
# Codes: L bigint, I int, D double, S string, T timestamp.
TABLE_SPECS = {
    "application_train": (
        "SK_ID_CURR:L TARGET:I NAME_CONTRACT_TYPE:S CODE_GENDER:S FLAG_OWN_CAR:S FLAG_OWN_REALTY:S "
        "CNT_CHILDREN:I AMT_INCOME_TOTAL:D AMT_CREDIT:D AMT_ANNUITY:D AMT_GOODS_PRICE:D NAME_TYPE_SUITE:S "
        "NAME_INCOME_TYPE:S NAME_EDUCATION_TYPE:S NAME_FAMILY_STATUS:S NAME_HOUSING_TYPE:S "
        "REGION_POPULATION_RELATIVE:D DAYS_BIRTH:I DAYS_EMPLOYED:I DAYS_REGISTRATION:D DAYS_ID_PUBLISH:I "
        "OWN_CAR_AGE:D FLAG_MOBIL:I FLAG_EMP_PHONE:I FLAG_WORK_PHONE:I FLAG_CONT_MOBILE:I FLAG_PHONE:I "
        "FLAG_EMAIL:I OCCUPATION_TYPE:S CNT_FAM_MEMBERS:D REGION_RATING_CLIENT:I "
        "REGION_RATING_CLIENT_W_CITY:I WEEKDAY_APPR_PROCESS_START:S HOUR_APPR_PROCESS_START:I "
        "REG_REGION_NOT_LIVE_REGION:I REG_REGION_NOT_WORK_REGION:I LIVE_REGION_NOT_WORK_REGION:I "
        "REG_CITY_NOT_LIVE_CITY:I REG_CITY_NOT_WORK_CITY:I LIVE_CITY_NOT_WORK_CITY:I ORGANIZATION_TYPE:S "
        "EXT_SOURCE_1:D EXT_SOURCE_2:D EXT_SOURCE_3:D APARTMENTS_AVG:D APARTMENTS_MODE:D "
        "APARTMENTS_MEDI:D BASEMENTAREA_AVG:D BASEMENTAREA_MODE:D BASEMENTAREA_MEDI:D "
        "YEARS_BEGINEXPLUATATION_AVG:D YEARS_BEGINEXPLUATATION_MODE:D YEARS_BEGINEXPLUATATION_MEDI:D "
        "YEARS_BUILD_AVG:D YEARS_BUILD_MODE:D YEARS_BUILD_MEDI:D COMMONAREA_AVG:D COMMONAREA_MODE:D "
        "COMMONAREA_MEDI:D ELEVATORS_AVG:D ELEVATORS_MODE:D ELEVATORS_MEDI:D ENTRANCES_AVG:D "
        "ENTRANCES_MODE:D ENTRANCES_MEDI:D FLOORSMAX_AVG:D FLOORSMAX_MODE:D FLOORSMAX_MEDI:D "
        "FLOORSMIN_AVG:D FLOORSMIN_MODE:D FLOORSMIN_MEDI:D LANDAREA_AVG:D LANDAREA_MODE:D LANDAREA_MEDI:D "
        "LIVINGAPARTMENTS_AVG:D LIVINGAPARTMENTS_MODE:D LIVINGAPARTMENTS_MEDI:D LIVINGAREA_AVG:D "
        "LIVINGAREA_MODE:D LIVINGAREA_MEDI:D NONLIVINGAPARTMENTS_AVG:D NONLIVINGAPARTMENTS_MODE:D "
        "NONLIVINGAPARTMENTS_MEDI:D NONLIVINGAREA_AVG:D NONLIVINGAREA_MODE:D NONLIVINGAREA_MEDI:D "
        "FONDKAPREMONT_MODE:S HOUSETYPE_MODE:S TOTALAREA_MODE:D WALLSMATERIAL_MODE:S "
        "EMERGENCYSTATE_MODE:S OBS_30_CNT_SOCIAL_CIRCLE:D DEF_30_CNT_SOCIAL_CIRCLE:D "
        "OBS_60_CNT_SOCIAL_CIRCLE:D DEF_60_CNT_SOCIAL_CIRCLE:D DAYS_LAST_PHONE_CHANGE:D FLAG_DOCUMENT_2:I "
        "FLAG_DOCUMENT_3:I FLAG_DOCUMENT_4:I FLAG_DOCUMENT_5:I FLAG_DOCUMENT_6:I FLAG_DOCUMENT_7:I "
        "FLAG_DOCUMENT_8:I FLAG_DOCUMENT_9:I FLAG_DOCUMENT_10:I FLAG_DOCUMENT_11:I FLAG_DOCUMENT_12:I "
        "FLAG_DOCUMENT_13:I FLAG_DOCUMENT_14:I FLAG_DOCUMENT_15:I FLAG_DOCUMENT_16:I FLAG_DOCUMENT_17:I "
        "FLAG_DOCUMENT_18:I FLAG_DOCUMENT_19:I FLAG_DOCUMENT_20:I FLAG_DOCUMENT_21:I "
        "AMT_REQ_CREDIT_BUREAU_HOUR:D AMT_REQ_CREDIT_BUREAU_DAY:D AMT_REQ_CREDIT_BUREAU_WEEK:D "
        "AMT_REQ_CREDIT_BUREAU_MON:D AMT_REQ_CREDIT_BUREAU_QRT:D AMT_REQ_CREDIT_BUREAU_YEAR:D "
    ),
    "application_test": (
        "tSK_ID_CURR:L NAME_CONTRACT_TYPE:S CODE_GENDER:S FLAG_OWN_CAR:S FLAG_OWN_REALTY:S CNT_CHILDREN:I "
        "AMT_INCOME_TOTAL:D AMT_CREDIT:D AMT_ANNUITY:D AMT_GOODS_PRICE:D NAME_TYPE_SUITE:S "
        "NAME_INCOME_TYPE:S NAME_EDUCATION_TYPE:S NAME_FAMILY_STATUS:S NAME_HOUSING_TYPE:S "
        "REGION_POPULATION_RELATIVE:D DAYS_BIRTH:I DAYS_EMPLOYED:I DAYS_REGISTRATION:D DAYS_ID_PUBLISH:I "
        "OWN_CAR_AGE:D FLAG_MOBIL:I FLAG_EMP_PHONE:I FLAG_WORK_PHONE:I FLAG_CONT_MOBILE:I FLAG_PHONE:I "
        "FLAG_EMAIL:I OCCUPATION_TYPE:S CNT_FAM_MEMBERS:D REGION_RATING_CLIENT:I "
        "REGION_RATING_CLIENT_W_CITY:I WEEKDAY_APPR_PROCESS_START:S HOUR_APPR_PROCESS_START:I "
        "REG_REGION_NOT_LIVE_REGION:I REG_REGION_NOT_WORK_REGION:I LIVE_REGION_NOT_WORK_REGION:I "
        "REG_CITY_NOT_LIVE_CITY:I REG_CITY_NOT_WORK_CITY:I LIVE_CITY_NOT_WORK_CITY:I ORGANIZATION_TYPE:S "
        "EXT_SOURCE_1:D EXT_SOURCE_2:D EXT_SOURCE_3:D APARTMENTS_AVG:D APARTMENTS_MODE:D "
        "APARTMENTS_MEDI:D BASEMENTAREA_AVG:D BASEMENTAREA_MODE:D BASEMENTAREA_MEDI:D "
        "YEARS_BEGINEXPLUATATION_AVG:D YEARS_BEGINEXPLUATATION_MODE:D YEARS_BEGINEXPLUATATION_MEDI:D "
        "YEARS_BUILD_AVG:D YEARS_BUILD_MODE:D YEARS_BUILD_MEDI:D COMMONAREA_AVG:D COMMONAREA_MODE:D "
        "COMMONAREA_MEDI:D ELEVATORS_AVG:D ELEVATORS_MODE:D ELEVATORS_MEDI:D ENTRANCES_AVG:D "
        "ENTRANCES_MODE:D ENTRANCES_MEDI:D FLOORSMAX_AVG:D FLOORSMAX_MODE:D FLOORSMAX_MEDI:D "
        "FLOORSMIN_AVG:D FLOORSMIN_MODE:D FLOORSMIN_MEDI:D LANDAREA_AVG:D LANDAREA_MODE:D LANDAREA_MEDI:D "
        "LIVINGAPARTMENTS_AVG:D LIVINGAPARTMENTS_MODE:D LIVINGAPARTMENTS_MEDI:D LIVINGAREA_AVG:D "
        "LIVINGAREA_MODE:D LIVINGAREA_MEDI:D NONLIVINGAPARTMENTS_AVG:D NONLIVINGAPARTMENTS_MODE:D "
        "NONLIVINGAPARTMENTS_MEDI:D NONLIVINGAREA_AVG:D NONLIVINGAREA_MODE:D NONLIVINGAREA_MEDI:D "
        "FONDKAPREMONT_MODE:S HOUSETYPE_MODE:S TOTALAREA_MODE:D WALLSMATERIAL_MODE:S "
        "EMERGENCYSTATE_MODE:S OBS_30_CNT_SOCIAL_CIRCLE:D DEF_30_CNT_SOCIAL_CIRCLE:D "
        "OBS_60_CNT_SOCIAL_CIRCLE:D DEF_60_CNT_SOCIAL_CIRCLE:D DAYS_LAST_PHONE_CHANGE:D FLAG_DOCUMENT_2:I "
        "FLAG_DOCUMENT_3:I FLAG_DOCUMENT_4:I FLAG_DOCUMENT_5:I FLAG_DOCUMENT_6:I FLAG_DOCUMENT_7:I "
        "FLAG_DOCUMENT_8:I FLAG_DOCUMENT_9:I FLAG_DOCUMENT_10:I FLAG_DOCUMENT_11:I FLAG_DOCUMENT_12:I "
        "FLAG_DOCUMENT_13:I FLAG_DOCUMENT_14:I FLAG_DOCUMENT_15:I FLAG_DOCUMENT_16:I FLAG_DOCUMENT_17:I "
        "FLAG_DOCUMENT_18:I FLAG_DOCUMENT_19:I FLAG_DOCUMENT_20:I FLAG_DOCUMENT_21:I "
        "AMT_REQ_CREDIT_BUREAU_HOUR:D AMT_REQ_CREDIT_BUREAU_DAY:D AMT_REQ_CREDIT_BUREAU_WEEK:D "
        "AMT_REQ_CREDIT_BUREAU_MON:D AMT_REQ_CREDIT_BUREAU_QRT:D AMT_REQ_CREDIT_BUREAU_YEAR:D "
    ),
    "bureau": (
        "SK_ID_CURR:L SK_ID_BUREAU:L CREDIT_ACTIVE:S CREDIT_CURRENCY:S DAYS_CREDIT:I CREDIT_DAY_OVERDUE:I "
        "DAYS_CREDIT_ENDDATE:D DAYS_ENDDATE_FACT:D AMT_CREDIT_MAX_OVERDUE:D CNT_CREDIT_PROLONG:I "
        "AMT_CREDIT_SUM:D AMT_CREDIT_SUM_DEBT:D AMT_CREDIT_SUM_LIMIT:D AMT_CREDIT_SUM_OVERDUE:D "
        "CREDIT_TYPE:S DAYS_CREDIT_UPDATE:I AMT_ANNUITY:D "
    ),
    "bureau_balance": (
        "SK_ID_BUREAU:L MONTHS_BALANCE:I STATUS:S "
    ),
    "previous_application": (
        "SK_ID_PREV:L SK_ID_CURR:L NAME_CONTRACT_TYPE:S AMT_ANNUITY:D AMT_APPLICATION:D AMT_CREDIT:D "
        "AMT_DOWN_PAYMENT:D AMT_GOODS_PRICE:D WEEKDAY_APPR_PROCESS_START:S HOUR_APPR_PROCESS_START:I "
        "FLAG_LAST_APPL_PER_CONTRACT:S NFLAG_LAST_APPL_IN_DAY:I RATE_DOWN_PAYMENT:D "
        "RATE_INTEREST_PRIMARY:D RATE_INTEREST_PRIVILEGED:D NAME_CASH_LOAN_PURPOSE:S "
        "NAME_CONTRACT_STATUS:S DAYS_DECISION:I NAME_PAYMENT_TYPE:S CODE_REJECT_REASON:S "
        "NAME_TYPE_SUITE:S NAME_CLIENT_TYPE:S NAME_GOODS_CATEGORY:S NAME_PORTFOLIO:S NAME_PRODUCT_TYPE:S "
        "CHANNEL_TYPE:S SELLERPLACE_AREA:L NAME_SELLER_INDUSTRY:S CNT_PAYMENT:D NAME_YIELD_GROUP:S "
        "PRODUCT_COMBINATION:S DAYS_FIRST_DRAWING:D DAYS_FIRST_DUE:D DAYS_LAST_DUE_1ST_VERSION:D "
        "DAYS_LAST_DUE:D DAYS_TERMINATION:D NFLAG_INSURED_ON_APPROVAL:D "
    ),
    "installments_payments": (
        "SK_ID_PREV:L SK_ID_CURR:L NUM_INSTALMENT_VERSION:D NUM_INSTALMENT_NUMBER:I DAYS_INSTALMENT:D "
        "DAYS_ENTRY_PAYMENT:D AMT_INSTALMENT:D AMT_PAYMENT:D "
    ),
    "pos_cash_balance": (
        "SK_ID_PREV:L SK_ID_CURR:L MONTHS_BALANCE:I CNT_INSTALMENT:D CNT_INSTALMENT_FUTURE:D "
        "NAME_CONTRACT_STATUS:S SK_DPD:I SK_DPD_DEF:I "
    ),
    "credit_card_balance": (
        "SK_ID_PREV:L SK_ID_CURR:L MONTHS_BALANCE:I AMT_BALANCE:D AMT_CREDIT_LIMIT_ACTUAL:L "
        "AMT_DRAWINGS_ATM_CURRENT:D AMT_DRAWINGS_CURRENT:D AMT_DRAWINGS_OTHER_CURRENT:D "
        "AMT_DRAWINGS_POS_CURRENT:D AMT_INST_MIN_REGULARITY:D AMT_PAYMENT_CURRENT:D "
        "AMT_PAYMENT_TOTAL_CURRENT:D AMT_RECEIVABLE_PRINCIPAL:D AMT_RECIVABLE:D AMT_TOTAL_RECEIVABLE:D "
        "CNT_DRAWINGS_ATM_CURRENT:D CNT_DRAWINGS_CURRENT:I CNT_DRAWINGS_OTHER_CURRENT:D "
        "CNT_DRAWINGS_POS_CURRENT:D CNT_INSTALMENT_MATURE_CUM:D NAME_CONTRACT_STATUS:S SK_DPD:I "
        "SK_DPD_DEF:I "
    ),
    "score_requests": (
        "request_id:S received_at:T event_time:T channel:S SK_ID_CURR:L payload:S "
    ),
    "score_log": (
        "model_version:S SK_ID_CURR:L scored_at:T probability:D TARGET:I "
    ),}

RAW_TABLES = tuple(TABLE_SPECS)

# The history tables that hang off an applicant.
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def table_schema(name: str) -> T.StructType:
    """The declared schema of a raw table."""
    fields = []
    for token in TABLE_SPECS[name].split():
        col, code = token.rsplit(":", 1)
        fields.append(T.StructField(col, _TYPE_CODES[code], True))
    return T.StructType(fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_versions(spark: SparkSession, *paths: str) -> DataFrame:
    """path, length and modificationTime of every file below ``paths``; contents aren't read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
            .select("path", "length", "modificationTime"))


def tables_version(spark: SparkSession, data_dir: str, names) -> str:
    """A text that changes whenever a file of these tables is added, replaced or removed."""
    files = file_versions(spark, *[table_path(data_dir, n) for n in names])
    one = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count("*"), F.sum("length"), F.bit_xor(one), F.bit_xor(F.xxhash64(one, F.lit(1)))).first()
    return "-".join(map(str, row))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table exactly as delivered, read with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, *, keep_nan: bool = False,
               repair_key: bool = True) -> DataFrame:
    """A raw table with its declared schema, NaN turned into NULL.

    ``application_test`` delivers its key as ``tSK_ID_CURR``; with
    ``repair_key`` it is renamed to ``SK_ID_CURR``.
    """
    df = read_raw(spark, data_dir, name)
    if repair_key and "tSK_ID_CURR" in df.columns:
        df = df.withColumnRenamed("tSK_ID_CURR", "SK_ID_CURR")
    return df if keep_nan else nan_to_null(df)


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES, **kw) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n, **kw) for n in names}
