"""Phrases whose words stand together far more often than chance would have it.

Counts of frequent phrases are kept as two sorted streams: by their beginnings
and by their endings.  A phrase, cut after each of its words, merges with the
first stream for the count of its beginning and with the second for that of its
end; one word longer, it tells both parts how often they go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches, read, row_slices
from loanlens.session import run_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Text handled at a time in a task, in bytes.
BLOCK_BYTES = 4 << 20
# Size of the table that tells which pairs of words may be frequent, as a power of two of bits.
FILTER_BITS = 26
# Groups in which each language is ranked before its best phrases meet.
RANK_GROUPS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), [ord(" "), ord("\t")])


class Words:
    """The words of some texts in order, as numbers of distinct (language, word) pairs.

    ``same_piece[i]`` tells that word i + 1 follows word i with no break between.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array):
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        inside = np.append(_IN_WORD[raw], False)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = ends[:-1][ends[:-1] < ends[1:]]
        first[rows] = inside[rows]
        start = np.flatnonzero(first)
        breaks = np.append(_BREAK[raw], False).astype(np.int32)
        breaks[rows] += 1
        piece = np.cumsum(breaks, dtype=np.int32)[start]
        self.same_piece = piece[1:] == piece[:-1]
        kept = np.cumsum(inside, dtype=np.int32)[start] - 1
        kept = np.append(kept, np.count_nonzero(inside)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(start), pa.py_buffer(kept), pa.py_buffer(_LOWER[raw[inside[:-1]]]))
        coded, lang = words.dictionary_encode(), langs.dictionary_encode()
        row = np.searchsorted(ends[1:], start, "right")
        both = pa.array(lang.indices.to_numpy()[row].astype(np.int64) << 32 | coded.indices.to_numpy()).dictionary_encode()
        pairs = both.dictionary.to_numpy()
        self.ids = both.indices.to_numpy().astype(np.int64)
        self.lang, self.word = lang.dictionary.take(pa.array(pairs >> 32)), coded.dictionary.take(pa.array(pairs & 0xFFFFFFFF))
        self._hash = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)[pairs & 0xFFFFFFFF] \
            ^ pd.util.hash_array(np.array(lang.dictionary.to_pylist(), object), categorize=False)[pairs >> 32]

    def pair_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """A number for each pair of words, the same in every task."""
        mixed = self._hash[left] * np.uint64(0x9E3779B97F4A7C15) + self._hash[right]
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) ^ mixed >> np.uint64(32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in chain.from_iterable(row_slices(b, BLOCK_BYTES) for b in batches):
        words = Words(batch.column(0), batch.column(1))
        if len(words.ids):
            yield words


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each hash of two adjacent words: never 0 if they stand together ``min_count`` times.

    The table's size is fixed.  More frequent pairs than it can tell apart only
    let more phrases through to be counted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            at = np.flatnonzero(words.same_piece)
            pairs, n = np.unique(words.ids[at] << 32 | words.ids[at + 1], return_counts=True)
            hashes = words.pair_hash(pairs >> 32, pairs & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["pair", "n"])

    bit = F.col("pair").bitwiseAND((1 << FILTER_BITS) - 1)
    found = (map_batches(texts, run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
             .groupBy(F.shiftright(bit, 3).cast("int").alias("byte"))
             .agg(F.bit_or(F.expr(f"shiftleft(1, cast(pair & 7 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    table[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return table


def phrase_counts(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """How often each word and each frequent phrase occurs: lang, phrase, words, n.

    Phrases have up to ``max_words`` words and ``min_count`` occurrences or
    more; words are all there.  A phrase can only be frequent if all pairs of
    words in it are, so a first pass over the texts counts pairs by hash, and
    the second counts the phrases that this leaves.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(lang: pa.Array, phrase: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(n), size, np.int32)), pa.array(n)],
                                              ["lang", "phrase", "words", "n"])

        for words in _blocks(batches):
            yield counted(words.lang, words.word, 1, np.bincount(words.ids))
            at = np.flatnonzero(words.same_piece)
            bits = words.pair_hash(words.ids[at], words.ids[at + 1]) & np.uint64((1 << FILTER_BITS) - 1)
            hit = table.value[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
            goes_on = np.zeros(len(words.ids) + 1, bool)
            goes_on[at[hit == 1]] = True
            # ``at``: where phrases of this size begin; ``number``: which phrase it is; ``phrase``: their texts.
            at, number, lang, phrase = np.arange(len(words.ids)), words.ids, words.lang, words.word
            for size in range(2, max_words + 1):
                longer = goes_on[at + size - 2]
                at, number = at[longer], number[longer]
                if not at.size:
                    break
                coded = pa.array(number << 32 | words.ids[at + size - 1]).dictionary_encode()
                parts, number = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)
                lang = lang.take(pa.array(parts >> 32))
                phrase = pc.binary_join_element_wise(phrase.take(pa.array(parts >> 32)), words.word.take(pa.array(parts & 0xFFFFFFFF)), " ")
                yield counted(lang, phrase, size, np.bincount(number))

    return (map_batches(texts, run, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 1)))


def phrase_scores(spark: SparkSession, docs: DataFrame, counts_path: str, *, min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at punctuation and line breaks, and words at blanks.  ``a``,
    ``l`` and ``r`` count the phrase, its beginning and its end, ``n`` all words
    of the language.  The score is 1000 * a * n / (l * r) without its fraction,
    at the cut where it is lowest.  Phrases that always stand inside the same
    longer phrase are left out.  A null language is ``und``, a null text empty;
    equal scores go by count, then by the phrase.  Counts are written to the
    new folder ``counts_path``, from which the result is read.
    """
    phrase_counts(docs, text_col=text_col, lang_col=lang_col, min_count=min_count, max_words=max_words).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    counts = counts.where(F.col("n") >= min_count).select("lang", "phrase", "words", F.col("n").alias("a"))

    words = F.split("phrase", " ")
    cuts = (counts.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"begin": F.array_join(F.slice(words, 1, F.col("k")), " "),
                          "end": F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ")}))
    by_begin = counts.select("lang", F.col("phrase").alias("begin"), F.col("a").alias("l"))
    by_end = counts.select("lang", F.col("phrase").alias("end"), F.col("a").alias("r"))
    longest = (cuts.where("k = words - 1").select("lang", F.col("begin").alias("phrase"), "a")
               .union(cuts.where("k = 1").select("lang", F.col("end").alias("phrase"), "a"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("extended")))

    def exact(column: str) -> F.Column:
        return F.col(column).cast("decimal(19,0)")

    merged = cuts.join(by_begin.hint("merge"), ["lang", "begin"]).join(by_end.hint("merge"), ["lang", "end"])
    scored = (merged.join(totals, "lang")
              .select("lang", "phrase", "a", "k", "l", "r", F.col("total").alias("n"))
              .withColumns({"above": exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"), "below": exact("l") * exact("r")})
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(longest.hint("merge"), ["lang", "phrase"], "left").where("extended is null or extended < a")
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))
    return (scored.withColumn("place", F.row_number().over(W.partitionBy("lang", group).orderBy(*best))).where(F.col("place") <= top)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return phrase_scores(spark, read(spark, data_dir, "documents"), run_path(spark, data_dir, "phrase-counts"))
