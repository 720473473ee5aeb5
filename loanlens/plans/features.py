"""The model feature matrix: one cleaned, encoded row per applicant.

``build_joined`` derives the applicant features and left-joins the five
history rollups.  Every rollup is grouped by SK_ID_CURR and stored in buckets
by it: the applicant side is shuffled once and the joins run as co-partitioned
merges without re-shuffling the rollups.

``FeaturePrep`` is the fitted state: the text levels that become 0/1
columns, the tables of those that are too many for that, and the ordered feature list.  It is fitted once on training rows
and stored, so a scoring batch never depends on which applicants it holds.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators import application as app_ops
from loanlens.operators import history as hist
from loanlens.session import data_tag, new_path
from loanlens.sources.tables import HISTORY_TABLES, read_table, tables_version

log = logging.getLogger(__name__)

# Name fragments of columns whose missing values mean zero.
ZERO_FILL_MARKERS = ("AMT_", "NUM_", "_COUNT", "_TOTAL", "_SUM")
ROLLUP_NAMES = ("bureau", "previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance")
# Text columns with fewer levels than this become indicators in ``one_hot``.
FEW_LEVELS = 50
# Text columns with more levels than about this are coded by default rate instead of by a column for each level.
MANY_LEVELS = 1_000
# A level's default rate counts as if so many average applicants had it too.
RATE_ROWS = 20
# Parts of the training rows, by hash of the key; a row's rates come from the other parts.
RATE_PARTS = 5


class Rollups(dict):
    """Rollups by name, to be used where history tables are."""


def stored_rollups(spark: SparkSession, data_dir: str) -> Rollups:
    """The rollups of all history tables, computed once and kept as tables in buckets by applicant.

    Features, reasons and attributions share them, and joins by applicant
    needn't shuffle them again.  They are built anew when a history table has
    changed, or when the session's catalog doesn't know them.
    """
    version = hashlib.sha1(f"{data_tag(data_dir)} {tables_version(spark, data_dir, HISTORY_TABLES)}".encode()).hexdigest()[:16]
    out, raw = Rollups(), None
    for name in ROLLUP_NAMES:
        table = f"loanlens_{name}_{version}"
        if not spark.catalog.tableExists(table):
            raw = raw or dict(rollups(history_tables(spark, data_dir)))
            (raw[name].write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "SK_ID_CURR")
             .option("path", new_path(spark, f"rollups/{name}")).saveAsTable(table))
        out[name] = spark.table(table)
    return out


def rollups(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """Applicant-level rollups of the history tables that are present.

    Outside loans are used only when their monthly balances are present too.
    """
    if isinstance(tables, Rollups):
        return list(tables.items())
    out = []
    if "bureau" in tables and "bureau_balance" in tables:
        out.append(("bureau", hist.bureau_rollup(tables["bureau"], tables["bureau_balance"])))
    elif "bureau" in tables or "bureau_balance" in tables:
        log.warning("bureau and bureau_balance are used together; only one was given, so both are skipped")
    if "previous_application" in tables:
        out.append(("previous_application", hist.previous_rollup(tables["previous_application"])))
    if "installments_payments" in tables:
        out.append(("installments_payments", hist.installment_rollup(tables["installments_payments"])))
    if "credit_card_balance" in tables:
        out.append(("credit_card_balance", hist.card_rollup(tables["credit_card_balance"])))
    if "pos_cash_balance" in tables:
        out.append(("pos_cash_balance", hist.pos_rollup(tables["pos_cash_balance"])))
    return out


def clean_features(df: DataFrame, always_zero=()) -> DataFrame:
    """Infinities become missing; then missing becomes 0 in amount, count,
    total and sum columns (by name) and in ``always_zero``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.abs(c) == F.lit(float("inf")), F.lit(None)).otherwise(c)
        numeric = isinstance(f.dataType, T.NumericType)
        if numeric and (f.name in always_zero or any(m in f.name for m in ZERO_FILL_MARKERS)):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def join_rollups(base: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Left-join the rollups to ``base`` on SK_ID_CURR; returns the frame and
    the outside-loan columns (always zero-filled)."""
    bureau_cols: list[str] = []
    out = base
    for name, r in rollups(tables):
        if name == "bureau":
            bureau_cols = [c for c in r.columns if c != "SK_ID_CURR"]
        out = out.join(r, "SK_ID_CURR", "left")
    return out, bureau_cols


def feature_cleaning(app: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    joined, bureau_cols = join_rollups(app.select("SK_ID_CURR"), tables)
    return clean_features(joined, bureau_cols)


def build_joined(app: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Applicant features plus history rollups, cleaned; text columns still text."""
    joined, bureau_cols = join_rollups(app_ops.application_features(app), tables)
    return clean_features(joined, bureau_cols)


def sanitize(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", name)


@dataclass
class FeaturePrep:
    """Fitted encoding: kept text levels per column and the ordered features."""

    vocab: dict[str, list[str]] = field(default_factory=dict)
    features: list[str] = field(default_factory=list)
    sources: dict[str, list] = field(default_factory=dict)
    # Columns coded by default rate: the feature's name, the table of levels, and the overall rate.
    rates: dict[str, dict] = field(default_factory=dict)
    label: str = "TARGET"
    key: str = "SK_ID_CURR"

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> FeaturePrep:
        return cls(**json.loads(text))


def _rate_part(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("rates"), F.col(key)), F.lit(RATE_PARTS))


def fit_level_rates(joined: DataFrame, column: str, label: str, key: str) -> dict:
    """Write every level of a text column with its rows and defaults in each part of the training rows."""
    part, bad = _rate_part(key), F.col(label).cast("double")
    path = new_path(joined.sparkSession, "levels")
    (joined.where(F.col(column).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(column).alias("level")).agg(
        F.array(*[F.count_if(part == p) for p in range(RATE_PARTS)]).alias("rows"),
        F.array(*[F.coalesce(F.sum(F.when(part == p, bad)), F.lit(0.0)) for p in range(RATE_PARTS)]).alias("defaults"))
     .write.parquet(path))
    overall = joined.where(F.col(column).isNotNull()).agg(F.avg(bad)).first()[0]
    return {"name": sanitize(f"{column}_DEFAULT_RATE"), "path": path, "overall": overall or 0.0}


def add_level_rates(rows: DataFrame, prep: FeaturePrep, fitted_on: bool) -> DataFrame:
    """``rows`` with the default rate of their level for each column with many levels.

    Rates lean to the overall one the fewer rows a level has; unseen levels
    have it exactly, missing ones none.  Rows that the rates were fitted on get
    those of the other parts, or a rare level would tell their own label.
    """
    for column, fitted in prep.rates.items():
        if column not in rows.columns:
            rows = rows.withColumn(fitted["name"], F.lit(None).cast("double"))
            continue
        levels = rows.sparkSession.read.parquet(fitted["path"]).withColumnsRenamed({"level": "_level", "rows": "_rows", "defaults": "_defaults"})
        own = _rate_part(prep.key).cast("int")

        def total(counts: str) -> Column:
            every = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
            return F.coalesce(every - F.get(counts, own) if fitted_on else every, F.lit(0.0))

        rate = (total("_defaults") + RATE_ROWS * fitted["overall"]) / (total("_rows") + RATE_ROWS)
        rows = (rows.join(levels, rows[column] == levels["_level"], "left")
                .withColumn(fitted["name"], F.when(F.col(column).isNotNull(), rate)).drop("_level", "_rows", "_defaults"))
    return rows


def fit_prep(joined: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR", many_levels: int = MANY_LEVELS) -> FeaturePrep:
    """Fit the text vocabularies (one pass over all text columns) and freeze
    the feature order.  Levels sort by code point and the first is dropped;
    all others are kept.

    A labelled column with more than about ``many_levels`` levels becomes one
    feature, the default rate of its level; its levels stay in a table."""
    text = [f.name for f in joined.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
    rates = {}
    if text and label in joined.columns:
        sizes = joined.agg(*[F.approx_count_distinct(c).alias(c) for c in text]).first()
        rates = {c: fit_level_rates(joined, c, label, key) for c in text if sizes[c] > many_levels}
        text = [c for c in text if c not in rates]
    vocab: dict[str, list[str]] = {c: [] for c in text}
    if text:
        long = joined.select(*text).unpivot([], text, "column_name", "level").where(F.col("level").isNotNull())
        for row in long.distinct().collect():
            vocab[row.column_name].append(row.level)
    vocab = {c: sorted(levels)[1:] for c, levels in vocab.items()}
    features, sources, seen = [], {}, set()
    for f in joined.schema.fields:
        if f.name in (key, label):
            continue
        if f.name in rates:
            candidates = [(rates[f.name]["name"], [f.name, None])]
        elif f.name in vocab:
            candidates = [(f"{f.name}_{lv}", [f.name, lv]) for lv in vocab[f.name]]
        else:
            candidates = [(f.name, [f.name, None])]
        for raw, src in candidates:
            name = sanitize(raw)
            while name.lower() in seen:
                name += "_"
            seen.add(name.lower())
            features.append(name)
            sources[name] = src
            if f.name in rates:
                rates[f.name]["name"] = name
    return FeaturePrep(vocab=vocab, features=features, sources=sources, rates=rates, label=label, key=key)


def encode(joined: DataFrame, prep: FeaturePrep, keep_label: bool = False, fitted_on: bool = False, keep=()) -> DataFrame:
    """Key first, then the fitted features in order; absent inputs are missing,
    unseen or missing text levels give all-zero indicators.  ``fitted_on`` says
    that ``prep`` was fitted on these very rows; ``keep`` names further columns to return."""
    joined = add_level_rates(joined, prep, fitted_on)
    coded = {r["name"] for r in prep.rates.values()}
    present = set(joined.columns)
    cols = [F.col(prep.key), *map(F.col, keep)]
    if keep_label and prep.label in present:
        cols.append(F.col(prep.label))
    for name in prep.features:
        src, level = prep.sources[name]
        if name in coded:
            cols.append(F.col(name))
        elif src not in present:
            cols.append(F.lit(None).cast("double").alias(name))
        elif level is None:
            cols.append(F.col(src).alias(name))
        else:
            cols.append(F.when(F.col(src) == level, 1).otherwise(0).alias(name))
    return joined.select(*cols)


def drawn_from(prep: FeaturePrep, rollup: DataFrame) -> list[str]:
    """The features made from the columns of a history rollup."""
    own = set(rollup.columns) - {prep.key}
    return [name for name in prep.features if prep.sources[name][0] in own]


def history_tables(spark: SparkSession, data_dir: str, names=HISTORY_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def one_hot(train: DataFrame, other: DataFrame | None = None, key: str = "SK_ID_CURR",
            few_levels: int = FEW_LEVELS) -> DataFrame:
    """0/1 indicators for the text columns of applications that have fewer than
    ``few_levels`` levels in ``train`` (first level in code-point order
    dropped); ``other`` rows are encoded with the same levels."""
    text = [f.name for f in train.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
    if text:
        levels = train.agg(*[F.count_distinct(c).alias(c) for c in text]).first()
        text = [c for c in text if levels[c] < few_levels]
    prep = fit_prep(train.select(key, *text), label="__none__", key=key)
    out = encode(train.select(key, *text), prep).withColumn("source", F.lit("train"))
    if other is not None:
        out = out.unionByName(encode(other.select(key, *[c for c in text if c in other.columns]), prep)
                              .withColumn("source", F.lit("test")))
    return out.select(key, "source", *prep.features)
