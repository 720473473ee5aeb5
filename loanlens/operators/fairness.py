"""Compare how scoring treats groups of applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, count_where
from loanlens.operators.segments import age_band


def group_outcomes(log: DataFrame, app: DataFrame) -> DataFrame:
    """Approvals, and good payers turned away, per model version and gender, age band and family status.

    A score in the lowest risk band is an approval, one in the highest a
    refusal.  The approval ratio is against the attribute's largest group.
    Repeated lines count once; lines without a score or of applicants outside
    ``app`` are left out.  Of an applicant listed twice, one record counts.
    """
    low, high = DASHBOARD_BANDS
    groups = {"gender": F.col("CODE_GENDER"), "age_band": age_band(), "family_status": F.col("NAME_FAMILY_STATUS")}
    people = (app.select("SK_ID_CURR", F.struct(*[c.alias(a) for a, c in groups.items()]).alias("of"))
              .groupBy("SK_ID_CURR").agg(F.min("of").alias("of")))
    lines = (log.where(F.col("probability").isNotNull()).dropDuplicates().join(people, "SK_ID_CURR")
             .select("model_version", "probability", "TARGET", F.inline(F.array(*[
                 F.struct(F.lit(a).alias("attribute"), F.col("of")[a].alias("group_name")) for a in groups]))))
    keys = ["model_version", "attribute", "group_name"]
    declined, good = F.col("probability") >= high, F.col("TARGET") == 0
    counts = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"), count_where(F.col("probability") < low).alias("approved"),
        count_where(declined).alias("declined"), count_where(good).alias("good_payers"), count_where(good & declined).alias("_turned_away"))
    largest = Window.partitionBy("model_version", "attribute").orderBy(F.desc("scored"), F.asc_nulls_last("group_name"))
    rated = counts.withColumn("approval_rate", F.col("approved") / F.col("scored"))
    return rated.select(
        *keys, "scored", "approved", "declined", "approval_rate",
        F.try_divide("approval_rate", F.first("approval_rate").over(largest)).alias("approval_ratio"), "good_payers",
        F.try_divide(F.col("_turned_away").cast("double"), "good_payers").alias("good_declined_rate"))
