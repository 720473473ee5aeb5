"""From raw documents to training tokens: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns the documents that stay,
with the columns it was given; the last returns token ids instead.  Documents
may lack a doc_id or share one: stages that drop documents number the rows.
For that, ``docs`` must give its rows in the same order each time, as written
tables do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import benchmark_leaks, bpe, lines, quality, simhash
from loanlens.llm.common import free_name, read
from loanlens.session import checkpoint_root


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.monotonically_increasing_id()), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.train(docs, read(spark, data_dir, "labels"))
    name = free_name(docs, "quality")
    return quality.score(docs, model, name=name).where(F.col(name) >= quality.THRESHOLD).drop(name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id has; ``n_chars`` follows the text.

    Documents that share an id are told apart, and those without one come last.
    """
    rows, key = number_rows(docs)
    owner, n_lines, n_dropped = (free_name(rows, n) for n in ("line_owner", "n_lines", "n_dropped"))
    rows = rows.withColumn(owner, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    cleaned = lines.drop_repeated_lines(spark, rows, id_col=owner, n_lines=n_lines, n_dropped=n_dropped)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest id, or one without an id if none has any."""
    rows, key = number_rows(docs)
    groups = simhash.near_copies(spark, rows, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    first = (groups.join(rows.select(key, "doc_id"), key).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first"))
             .select(F.col("first").getField(key).alias(key)))
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, key = number_rows(docs)
    leaks = benchmark_leaks.find_leaks(rows, read(spark, data_dir, "benchmark"), id_col=key)
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, with its doc_id, lang and source as far as ``docs`` has them."""
    return bpe.encode(docs).select(*[c for c in ("doc_id", "lang", "source") if c in docs.columns], "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to a folder of this run and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
