"""Every corpus operator on empty tables, missing values, repeated rows, long texts and clashing column names."""

import pytest
from pyspark.sql import functions as F

from loanlens.llm import benchmark_leaks, bpe, chat, lines, quality, secret_scan, simhash, toxicity, url_rules, vectors

LONG = "many words in one text " * 20_000
# A repeated row, rows without an id, without a text, and with neither.
ROWS = [(1, "one two three four\na line of text"), (1, "one two three four\na line of text"), (None, "one two three four"),
        (2, None), (None, None), (3, ""), (4, LONG), (5, LONG)]
# Names that the operators give to columns of their own.
TAKEN = ["_text", "_ids", "_scored", "_id", "_lines_of", "_lines_gone", "_quality", "label", "bits", "key", "first", "score", "ids", "n_lines"]


def odd_docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit(None).cast("string") for c in TAKEN})


def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1), (4, 0, 1), (9, 1, 1)],
                                 "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash"))


def items(spark):
    return spark.createDataFrame([(1, "a line of text"), (1, "a line of text"), (None, "x y"), (2, None)], "item_id long, text string")


PER_DOCUMENT = {
    "near_copies": lambda spark, docs: simhash.near_copies(spark, docs),
    "lines": lambda spark, docs: lines.drop_repeated_lines(spark, docs),
    "quality": lambda spark, docs: quality.score(docs, quality.train(docs, labels(spark))),
    "toxicity": lambda spark, docs: toxicity.score(docs, toxicity.train(docs, labels(spark))),
    "secrets": lambda spark, docs: secret_scan.find_secrets(docs),
    "tokens": lambda spark, docs: bpe.decode(bpe.encode(docs)),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_result_per_row(spark, name):
    docs = odd_docs(spark)
    got = PER_DOCUMENT[name](spark, docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ROWS)
    assert len({str(r) for r in got if r.doc_id == 1}) == 1
    assert PER_DOCUMENT[name](spark, docs.limit(0)).collect() == []


def test_lines_and_tokens_of_odd_rows(spark):
    docs = odd_docs(spark)
    kept = lines.drop_repeated_lines(spark, docs).where("doc_id is not null")
    assert {(r.doc_id, r.text, r.n_dropped) for r in kept.collect()} == \
        {(1, ROWS[0][1], 0), (2, "", 0), (3, "", 0), (4, LONG, 0), (5, "", 1)}
    assert all(r.decoded == (r.text or "") for r in bpe.decode(bpe.encode(docs)).collect())


def test_leaks_of_odd_rows(spark):
    docs = odd_docs(spark)
    assert {tuple(r)[:2] for r in benchmark_leaks.find_leaks(docs, items(spark)).collect()} == {(1, 1)}
    assert benchmark_leaks.find_leaks(docs.limit(0), items(spark)).count() == 0
    assert benchmark_leaks.find_leaks(docs, items(spark).limit(0)).count() == 0


def test_leaks_match_whole_words(spark):
    texts = spark.createDataFrame([(1, "she saw the red barnacle, saw the red boat"), (2, "he saw the red barn")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "saw the red barn")], "item_id long, text string")
    assert [r.doc_id for r in benchmark_leaks.find_leaks(texts, item).collect()] == [2]


def test_urls_of_odd_rows(spark):
    rules = spark.createDataFrame([("block", "a.org", "/"), ("block", "a.org", "/"), (None, "b.org", "/"), ("allow", None, None)],
                                  "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/"), (None, "http://b.org/"), (2, None), (None, None)],
                                  "page_id long, url string").withColumns({c: F.lit("x") for c in ("key", "path", "slot", "tie", "verdict")})
    got = url_rules.judge_urls(pages, rules)
    assert sorted((r.page_id or 0, r.host, r.verdict) for r in got.collect()) == \
        [(0, "", "allow"), (0, "b.org", "allow"), (1, "a.org", "block"), (1, "a.org", "block"), (2, "", "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_conversations_of_odd_rows(spark):
    # made-up turns
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "q"), (2, None, None, None),
                                  (3, 0, "assistant", LONG)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows.withColumn("segment", F.lit("x"))).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 0), None: (1, 0), 2: (1, 0), 3: (1, len(LONG))}
    assert got[1].turns_sha256 == chat.conversation_digests(rows.where("conv_id = 1").orderBy("text")).first().turns_sha256
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_vectors_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (None, [1.0, 0.0], 0), (3, None, None), (4, [], 1)],
                                 "vec_id long, embedding array<double>, label int").withColumns({c: F.lit(0) for c in ("node", "n", "vector")})
    got = vectors.near_vectors(spark, rows).collect()
    assert sorted((r.vec_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 3), (4, 4)]
    assert vectors.near_vectors(spark, rows.limit(0)).count() == 0
