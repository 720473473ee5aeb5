"""Compare models and applicants over time: attributions, risk bands, segments, column distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, count_where, risk_band
from loanlens.operators import evaluate
from loanlens.operators.profile import long_values, numeric_columns, text_columns
from loanlens.operators.quantiles import order_statistics
from loanlens.operators.segments import age_band, with_income_quintile
from loanlens.operators.spread import spread

# Stands for the share of an empty bin, so that its logarithm exists.
EMPTY_SHARE = 0.0001
BINS = 10


def release_order(log: DataFrame) -> DataFrame:
    """``model_version`` and ``release``: 1 for the version that scored first, ties by name."""
    first = log.groupBy("model_version").agg(F.min("scored_at").alias("_first"))
    return first.select("model_version", F.row_number().over(Window.orderBy("_first", "model_version")).alias("release"))


def attribution_drift(explanations: DataFrame, month: Column) -> DataFrame:
    """Mean attributions per model version, ``month`` and feature, with each feature's share and its shift.

    A share is a feature's mean absolute attribution over the sum across
    features; the shift is against the same share over the whole release
    before.  The entries are aggregated once, all else works on that small table.
    """
    c = F.col("e.contribution")
    entries = (explanations.dropDuplicates().select("model_version", month.alias("month"), F.explode("attributions").alias("e"))
               .where(F.col("e.feature").isNotNull() & c.isNotNull() & ~F.isnan(c)))
    monthly = entries.groupBy("model_version", "month", F.col("e.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(F.abs(c)).alias("_size"), F.sum(c).alias("_sum"))
    mean_abs = F.col("_size") / F.col("entries")

    def with_share(rows: DataFrame, *groups: str) -> DataFrame:
        return rows.withColumn("mean_abs_attribution", mean_abs).withColumn("share", F.try_divide(
            F.col("mean_abs_attribution"), F.sum("mean_abs_attribution").over(Window.partitionBy(*groups))))

    releases = release_order(explanations)
    whole = with_share(monthly.groupBy("model_version", "feature").agg(
        F.sum("entries").alias("entries"), F.sum("_size").alias("_size")), "model_version")
    before = whole.join(releases, "model_version").select(
        (F.col("release") + 1).alias("release"), "feature", F.col("share").alias("previous_share"))
    return (with_share(monthly, "model_version", "month").join(releases, "model_version")
            .join(before, ["release", "feature"], "left")
            .select("model_version", "month", "feature", "entries", "mean_abs_attribution",
                    (F.col("_sum") / F.col("entries")).alias("mean_attribution"), "share", "previous_share",
                    (F.col("share") - F.col("previous_share")).alias("shift")))


def release_swaps(log: DataFrame) -> DataFrame:
    """How applicants scored by two model versions move between risk bands, and how often each group defaulted.

    The latest score of a version counts.  An applicant's scores are brought
    together in one shuffle; there is one per version, so the pairs are few.
    """
    usable = log.where("probability is not null")
    latest = usable.groupBy("SK_ID_CURR", "model_version").agg(
        F.max(F.struct("scored_at", "probability", "TARGET")).alias("s"))
    scores = latest.join(release_order(usable), "model_version").groupBy("SK_ID_CURR").agg(F.sort_array(F.collect_list(F.struct(
        "release", "model_version", risk_band(F.col("s.probability"), *DASHBOARD_BANDS).alias("band"),
        F.col("s.TARGET").alias("TARGET")))).alias("old"))
    pairs = (scores.withColumn("new", F.col("old")).withColumn("old", F.explode("old")).withColumn("new", F.explode("new"))
             .where("old.release < new.release"))
    outcome = F.coalesce("new.TARGET", "old.TARGET")
    keys = ["old_version", "new_version", "old_band", "new_band"]
    moved = pairs.groupBy(*[F.col(c).alias(k) for k, c in zip(
        keys, ("old.model_version", "new.model_version", "old.band", "new.band"))]).agg(
        F.count(F.lit(1)).alias("applicants"), F.count(outcome).alias("observed"), count_where(outcome == 1).alias("defaults"))
    pair = Window.partitionBy("old_version", "new_version")
    return moved.select(*keys, "applicants", (F.lit(100.0) * F.col("applicants") / F.sum("applicants").over(pair)).alias("share_pct"),
                        "observed", "defaults", F.try_divide(F.col("defaults").cast("double"), F.col("observed")).alias("default_rate"))


def segment_performance(scored: DataFrame, app: DataFrame) -> DataFrame:
    """AUC and calibration per model version, age band and income quintile, with 'all' for either or both.

    ``scored`` holds gradable lines; those of applicants outside ``app`` are left out.
    """
    segments = with_income_quintile(app.select("SK_ID_CURR", "DAYS_BIRTH", "AMT_INCOME_TOTAL")).select(
        "SK_ID_CURR", age_band().alias("age"), F.coalesce(F.col("quintile").cast("string"), F.lit("none")).alias("income"))
    keys = ["model_version", "age_band", "income_quintile"]
    lines = (scored.select("model_version", "SK_ID_CURR", "probability", "TARGET").join(segments, "SK_ID_CURR")
             .withColumn("age_band", F.explode(F.array("age", F.lit("all"))))
             .withColumn("income_quintile", F.explode(F.array("income", F.lit("all")))).select(*keys, "probability", "TARGET"))
    stats = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("scored"), count_where(F.col("TARGET") == 1).alias("defaults"),
                                     F.avg("probability").alias("mean_probability"))
    rate = F.col("defaults") / F.col("scored")
    return stats.join(evaluate.roc_auc(lines, keys), keys).select(
        *keys, "scored", "defaults", rate.alias("default_rate"), "mean_probability",
        (F.col("mean_probability") - rate).alias("calibration_gap"), "auc")


def decile_cuts(long: DataFrame) -> DataFrame:
    """``column_name`` and ``cuts``: the distinct values below which each tenth of a column's values ends."""
    deciles = F.sequence(F.lit(1), F.lit(BINS - 1))
    return order_statistics(long, ["column_name"], lambda n: F.array_distinct(
        F.transform(deciles, lambda k: F.ceil(k * n / BINS).cast("long") - 1))).select(
        "column_name", F.array_distinct(F.map_values("found")).alias("cuts"))


def cuts_below() -> Column:
    """The number of ``cuts`` below ``v``, which tells its bin."""
    return F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("v")))


def population_stability(train: DataFrame, score: DataFrame, exclude=("SK_ID_CURR",)) -> DataFrame:
    """Population stability index of every column that both tables have.

    Texts are bins of their own; numbers are cut at the training deciles.
    Missing values form a bin.  Only counts per column and bin are shuffled.
    """
    shared = [c for c in train.columns if c in score.columns]
    numbers = [c for c in numeric_columns(train, exclude) if c in shared]
    texts = [c for c in text_columns(train, exclude) if c in shared]

    def both(cols: list[str], kind: str) -> DataFrame:
        return long_values(train, cols, kind=kind).withColumn("is_train", F.lit(True)).union(
            long_values(score, cols, kind=kind).withColumn("is_train", F.lit(False)))

    cuts = decile_cuts(long_values(train, numbers))
    binned = both(numbers, "double").join(F.broadcast(cuts), "column_name", "left").select(
        "column_name", F.when(F.col("v").isNotNull(), cuts_below()).cast("string").alias("bin"), "is_train", F.lit(False).alias("is_text"))
    named = both(texts, "string").select("column_name", F.col("v").alias("bin"), "is_train", F.lit(True).alias("is_text"))
    counts = binned.union(named).groupBy("column_name", "is_text", "bin").agg(
        count_where(F.col("is_train")).alias("t"), count_where(~F.col("is_train")).alias("s"))
    column = Window.partitionBy("column_name")

    def of_all(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c).cast("double"), F.sum(c).over(column)), F.lit(0.0))

    shares = counts.withColumns({"e": of_all("t"), "a": of_all("s")})
    e, a = (F.when(F.col(c) == 0, F.lit(EMPTY_SHARE)).otherwise(F.col(c)) for c in ("e", "a"))

    def missing(c: str) -> Column:
        return F.lit(100.0) * F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(c))), F.lit(0.0))

    unseen = F.when(F.col("is_text") & F.col("bin").isNotNull() & (F.col("t") == 0), F.col("s")).otherwise(0)
    return shares.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("bins"), F.sum((a - e) * F.ln(a / e)).alias("psi"),
        missing("e").alias("train_missing_pct"), missing("a").alias("score_missing_pct"), F.sum(unseen).alias("unseen_rows"))


def roll_rates(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """How outside loans move between monthly delinquency states, per credit type ('unknown' without a loan record).

    One shuffle by loan removes repeated months and pairs each month with the
    next; a loan's steps are counted there, before its credit type is looked up.
    """
    months = spread(balance.where("SK_ID_BUREAU is not null and MONTHS_BALANCE is not null")
                    .select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"), "SK_ID_BUREAU").dropDuplicates()
    following = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE").rangeBetween(1, 1)
    steps = months.withColumn("_next", F.collect_list(F.struct("STATUS")).over(following)).select(
        "SK_ID_BUREAU", F.col("STATUS").alias("from_status"), F.inline("_next").alias("to_status"))
    steps = steps.groupBy("SK_ID_BUREAU", "from_status", "to_status").agg(F.count(F.lit(1)).alias("steps"))
    types = bureau.groupBy("SK_ID_BUREAU").agg(F.min("CREDIT_TYPE").alias("credit_type"))
    rolled = (steps.join(types, "SK_ID_BUREAU", "left")
              .groupBy(F.coalesce("credit_type", F.lit("unknown")).alias("credit_type"), "from_status", "to_status")
              .agg(F.sum("steps").alias("steps")))
    return rolled.withColumn("roll_rate", F.col("steps") / F.sum("steps").over(Window.partitionBy("credit_type", "from_status")))


def serving_skew(requests: DataFrame, fields: Column, rebuilt: DataFrame, features: list[str], tolerance: float = 1e-5) -> DataFrame:
    """Per feature, how the numbers that scoring requests carried differ from those in ``rebuilt``.

    ``fields`` is the request's payload as map<string,variant>, NULL if it is
    not one JSON object; such requests and those of other applicants are left out.
    """
    sent = requests.dropDuplicates(["request_id"]).select("SK_ID_CURR", fields.alias("_sent")).where("_sent is not null")
    rows = sent.join(rebuilt, "SK_ID_CURR")

    def number(name: str) -> Column:
        v = F.col("_sent")[name]
        return F.when(~F.schema_of_variant(v).isin("BOOLEAN", "STRING", "VOID"), F.try_variant_get(v, "$", "double"))

    rows = rows.select(*[F.struct(number(n).alias("served"), F.col(n).cast("double").alias("rebuilt")).alias(n) for n in features])
    stats = []
    for n in features:
        served, own = F.col(n).served, F.col(n).rebuilt
        gap = F.abs(served - own)
        stats.append(F.struct(
            F.lit(n).alias("feature"), F.count(F.lit(1)).alias("requests"), count_where(served.isNull()).alias("served_missing"),
            count_where(own.isNull()).alias("rebuilt_missing"), F.count(gap).alias("compared"),
            count_where(gap > tolerance).alias("different"), F.avg(gap).alias("mean_abs_difference")))
    return rows.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))
