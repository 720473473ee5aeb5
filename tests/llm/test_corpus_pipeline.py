"""Stages of the corpus pipeline on documents without an id and with a repeated one."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose


def test_documents_without_or_with_repeated_ids(spark, tmp_path):
    rng = random.Random(6)
    copied, alone, unnamed, item = (prose(rng, 80) for _ in range(4))
    rows = [(5, copied), (5, copied), (3, copied), (None, copied), (7, alone), (7, alone), (None, unnamed), (None, unnamed), (None, item)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    assert left(corpus_pipeline.keep_one_of_near_copies) == sorted([(3, copied), (7, alone), (None, unnamed), (None, item)], key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted(rows[:-1], key=str)


def test_lines_of_documents_that_share_an_id(spark):
    common, alone = "a line that several documents have", "the only copy of this sentence"
    rows = [(5, f"first text\n{common}", 1), (5, f"{common}\n{alone}", 2), (None, f"{common}\nnameless text", 3), (3, f"x\n{common}", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long")
    got = {r.n_lines: (r.doc_id, r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: (5, "first text"), 2: (5, alone), 3: (None, "nameless text"), 4: (3, f"x\n{common}"), 5: (None, "")}


def test_odd_rows_pass_the_other_stages(spark, tmp_path):
    rng = random.Random(2)
    rows = [(None, None), (1, ""), (1, ""), (2, "word " * 50_000), *((i, prose(rng, 60) if i % 2 else "#!? " * 60) for i in range(3, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    spark.createDataFrame([(i, i % 2) for i in range(3, 60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {i for i in range(3, 60) if i % 2} <= {r.doc_id for r in kept.collect()} <= {None, 1, 2, *range(3, 60, 2)}
    tokens = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == len(rows)
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for stage in
               (corpus_pipeline.keep_good_quality, corpus_pipeline.drop_repeated_lines, corpus_pipeline.encode_tokens))
