"""Stored features and scores that are kept up to date as repayment records arrive.

A ``ScoreStore`` holds, for a set of applicants, their repayment records, their
feature rows and their scores.  A delivery recomputes only the applicants for
whom it brings something new, and of their features only those made from
repayment records.  Each delivery writes a folder of its own that counts once
the list of applied deliveries names it: a job that fails half-way changes
nothing, and can be run again.  One job at a time may write to a store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import DASHBOARD_BANDS, risk_band
from loanlens.plans import features as feat
from loanlens.plans.model import ModelBundle

REPAYMENT_TABLES = ("installments_payments", "pos_cash_balance", "credit_card_balance")
KEY = "SK_ID_CURR"


@dataclass
class ScoreStore:
    spark: SparkSession
    bundle: ModelBundle
    path: str

    def folders(self) -> list[str]:
        """Folders of the start and the applied deliveries, oldest first."""
        applied = self.spark.read.schema("delivery int, folder string").parquet(f"{self.path}/applied")
        return [r.folder for r in applied.orderBy("delivery").collect()]

    def records(self, name: str) -> DataFrame:
        """All repayment records of the stored applicants in one table."""
        return self.spark.read.parquet(*[f"{f}/{name}" for f in self.folders()])

    def _latest(self, name: str) -> DataFrame:
        """The newest row of each applicant; only applicants that a delivery changed are compared."""
        rows = self.spark.read.parquet(*[f"{f}/{name}" for f in self.folders()])
        changed = rows.where("delivery > 0").groupBy(KEY).agg(F.max("delivery").alias("newest"))
        return (rows.join(changed, KEY, "left").where(F.col("delivery") == F.coalesce("newest", F.lit(0)))
                .drop("delivery", "newest"))

    def features(self) -> DataFrame:
        """The current feature row of every applicant."""
        return self._latest("features")

    def scores(self) -> DataFrame:
        """The current probability of every applicant."""
        return self._latest("scores")

    def _write_scores(self, folder: str, features: DataFrame, delivery: int) -> None:
        """Write feature rows and their scores, then let the folder count."""
        features.withColumn("delivery", F.lit(delivery)).write.parquet(f"{folder}/features")
        scored = self.bundle.score(self.spark.read.parquet(f"{folder}/features"))
        scored.select(KEY, "probability", "delivery").write.parquet(f"{folder}/scores")
        self.spark.createDataFrame([(delivery, folder)], "delivery int, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/applied")

    def start(self, app: DataFrame, repayments: dict[str, DataFrame], others: dict[str, DataFrame]) -> None:
        """Store the features and scores of the applicants in ``app``.

        ``repayments`` holds all ``REPAYMENT_TABLES``, ``others`` the remaining
        history tables or their rollups.
        """
        app = app.where(F.col(KEY).isNotNull()).dropDuplicates([KEY])
        folder = f"{self.path}/{uuid.uuid4().hex}"
        for name in REPAYMENT_TABLES:
            repayments[name].join(app.select(KEY), KEY, "left_semi").write.parquet(f"{folder}/{name}")
        rollups = feat.Rollups(feat.rollups(others) + feat.rollups(repayments))
        self._write_scores(folder, feat.encode(feat.build_joined(app, rollups), self.bundle.prep), 0)

    def deliver(self, delivery: dict[str, DataFrame]) -> DataFrame:
        """Add repayment records and bring the applicants they concern up to date.

        Records that the store already has, or that come twice, count once, so a
        repeated delivery changes nothing.  Returns a row per stored applicant
        with a delivered record, repeats included, and the scores before and after.
        """
        before, applied = self.scores(), self.folders()
        folder = f"{self.path}/{uuid.uuid4().hex}"
        histories, touched = {}, []
        for name in REPAYMENT_TABLES:
            known = self.records(name)
            if name in delivery:
                new = delivery[name].select(known.columns).join(before.select(KEY), KEY, "left_semi")
                # Whole records are compared, which spreads an applicant with very many of them.
                new = new.subtract(known.join(new.select(KEY).distinct(), KEY, "left_semi"))
            else:
                new = known.limit(0)
            new.write.parquet(f"{folder}/{name}")
            new = self.spark.read.parquet(f"{folder}/{name}")
            histories[name] = known.unionByName(new)
            touched.append(new.select(KEY))
        keys = reduce(DataFrame.union, touched).distinct()
        if not keys.isEmpty():
            self._write_scores(folder, self._refreshed(keys, histories), len(applied))
        counts = reduce(DataFrame.union, [d.select(KEY) for d in delivery.values()]).groupBy(KEY).agg(F.count("*").alias("delivered_rows"))
        after = self.scores().withColumnRenamed("probability", "probability_after")
        report = counts.join(before.withColumnRenamed("probability", "probability_before"), KEY).join(after, KEY)
        return report.select(KEY, "delivered_rows", "probability_before", "probability_after",
                             risk_band("probability_before", *DASHBOARD_BANDS).alias("band_before"),
                             risk_band("probability_after", *DASHBOARD_BANDS).alias("band_after"))

    def _refreshed(self, keys: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
        """Stored feature rows of these applicants, with the features from repayment records made anew."""
        prep = self.bundle.prep
        rollups = feat.Rollups(feat.rollups({n: t.join(keys, KEY, "left_semi") for n, t in histories.items()}))
        renewed = [f for r in rollups.values() for f in feat.drawn_from(prep, r)]
        fresh = feat.encode(feat.feature_cleaning(keys, rollups), replace(prep, features=renewed, rates={}))
        return self.features().drop(*renewed).join(fresh, KEY).select(KEY, *prep.features)
