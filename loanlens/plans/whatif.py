"""Questions put to the fitted model: what if the loan were smaller, or a history weren't there?

Both jobs build each applicant's features once and vary them inside the rows, so
the histories are joined once however many cases are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, risk_band
from loanlens.operators import application as app_ops
from loanlens.operators import evaluate
from loanlens.operators.spread import spread
from loanlens.plans import features as feat
from loanlens.plans import model as mdl
from loanlens.session import ensure_checkpoint_dir, run_path
from loanlens.sources.tables import read_table

# Loan sizes that are tried, in equal steps up to the requested one.
OFFER_STEPS = 20
# Amounts of an application that shrink with the loan.
LOAN_AMOUNTS = ("AMT_CREDIT", "AMT_ANNUITY")


def in_cases(rows: DataFrame, column: str, cases: list, n_rows: int | None = None) -> DataFrame:
    """Every applicant's row once per case, named in ``column``.

    Copies are made and scored in the task that holds the row, so the rows are
    dealt out by their number after copying and not by their size before it.
    """
    dealt = spread(rows, "SK_ID_CURR", task_rows=max(1, mdl.MOST_TASK_ROWS // len(cases)), n_rows=n_rows)
    return dealt.withColumn(column, F.explode(F.array(*map(F.lit, cases))))


def loan_sizes(joined: DataFrame, steps: int, n_rows: int | None = None) -> DataFrame:
    """Every application at each share of the requested loan."""
    sizes = in_cases(joined, "share", [k / steps for k in range(1, steps + 1)], n_rows)
    return sizes.withColumns({c: F.col(c) * F.col("share") for c in LOAN_AMOUNTS if c in joined.columns})


def limit_offers(bundle: mdl.ModelBundle, app: DataFrame, tables: dict[str, DataFrame], steps: int = OFFER_STEPS,
                 low_risk: float = DASHBOARD_BANDS[0]) -> DataFrame:
    """Per applicant, the largest share of the requested loan with a probability below ``low_risk``.

    Credit and annuity shrink together and all features made from them follow.
    Risk needn't fall with the loan, so every size is scored.  The offer is
    NULL where no size is low risk.
    """
    n_rows = app.count()
    app = app.where(F.col("SK_ID_CURR").isNotNull()).dropDuplicates(["SK_ID_CURR"])
    joined, bureau_cols = feat.join_rollups(app.withColumn("requested_credit", F.col("AMT_CREDIT").cast("double")), tables)
    rows = feat.clean_features(app_ops.application_features(loan_sizes(joined, steps, n_rows)), bureau_cols)
    scored = bundle.score(feat.encode(rows, bundle.prep, keep=("requested_credit", "share")))
    low = F.when(F.col("probability") < low_risk, F.col("share"))
    offers = scored.groupBy("SK_ID_CURR").agg(
        F.first("requested_credit").alias("requested_credit"),
        F.max(F.when(F.col("share") == 1, F.col("probability"))).alias("requested_probability"),
        F.max(low).alias("offered_share"), F.max_by("probability", low).alias("offered_probability"))
    return offers.select("SK_ID_CURR", "requested_credit", "requested_probability", "offered_share",
                         (F.col("requested_credit") * F.col("offered_share")).alias("offered_credit"), "offered_probability")


def credit_limit_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest loan, up to the requested one, that the saved model rates low risk, for every applicant to score."""
    ensure_checkpoint_dir(spark)
    bundle = mdl.saved_model(spark, data_dir)
    return limit_offers(bundle, read_table(spark, data_dir, "application_test"), feat.stored_rollups(spark, data_dir))


def withhold(matrix: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """Every feature row once per group, named in ``withheld``, with the features of that group missing."""
    rows = in_cases(matrix, "withheld", list(groups))
    lost: dict[str, list[str]] = {}
    for group, features in groups.items():
        for name in features:
            lost.setdefault(name, []).append(group)
    return rows.withColumns({name: F.when(~F.col("withheld").isin(where), F.col(name)) for name, where in lost.items()})


def history_impact(scored: DataFrame) -> DataFrame:
    """Ranking power and changed risk bands per ``withheld`` group, against the group 'none'."""
    band = risk_band("probability", *DASHBOARD_BANDS)
    usual = F.max(F.when(F.col("withheld") == "none", band)).over(Window.partitionBy("SK_ID_CURR"))
    figures = scored.withColumn("changed", band != usual).groupBy("withheld").agg(
        F.count("*").alias("applicants"), F.avg("probability").alias("mean_probability"), F.count_if("changed").alias("band_changes"))
    auc = evaluate.roc_auc(scored, ["withheld"]).select("withheld", "auc")
    full = auc.where("withheld = 'none'").select(F.col("auc").alias("full_auc"))
    return (figures.join(auc, "withheld").join(F.broadcast(full))
            .select("withheld", "applicants", "auc", (F.col("full_auc") - F.col("auc")).alias("auc_loss"), "mean_probability", "band_changes"))


def missing_history_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the model loses on its holdout when an optional history table isn't uploaded with the applications."""
    ensure_checkpoint_dir(spark)
    bundle, holdout = mdl.assessed_model(spark, data_dir)
    groups = {name: feat.drawn_from(bundle.prep, rollup)
              for name, rollup in feat.rollups(feat.history_tables(spark, data_dir))}
    groups |= {"none": [], "all": [f for features in groups.values() for f in features]}
    path = run_path(spark, data_dir, "scores", "withheld")
    bundle.score(withhold(holdout, groups)).select("SK_ID_CURR", "TARGET", "withheld", "probability").write.parquet(path)
    return history_impact(spark.read.parquet(path))
