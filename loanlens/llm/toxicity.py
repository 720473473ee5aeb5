"""Toxicity by a factorization machine over hashed terms.

Besides a weight per term it learns a short vector per term, whose inner
products weigh pairs of terms: two words can be harmless alone and not
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import held_out, map_batches, read, training_rows
from loanlens.llm.quality import pieces

HASH_BITS = 18
FACTORS = 4
# Word beginnings of these lengths are terms too, so that inflected forms share evidence.
STEM_CHARS = (4, 5, 6)
# The model is fitted on at most this many labelled documents.
MAX_TRAINING_ROWS = 5_000
# The most frequent terms among which pairs are looked for that tell more than their terms do.
PAIR_TERMS = 4_000
THRESHOLD = 0.5
_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def term_ids(text: str) -> np.ndarray:
    """Distinct hashed ids of the words and word beginnings of a text, lower-cased, without punctuation."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    word = ((points >= 97) & (points <= 122)) | ((points >= 48) & (points <= 57)) \
        | ((points > 0xBF) & ((points < 0x2000) | (points > 0x206F)))
    start = np.flatnonzero(~word[:-1] & word[1:]) + 1
    if not start.size:
        return np.zeros(0, np.int32)
    length = np.flatnonzero(word[:-1] & ~word[1:]) + 1 - start
    at = np.arange(len(points)) - np.repeat(np.append(0, start), np.diff(np.append(np.append(0, start), len(points))))
    mixed = np.where(word, (points + np.uint32(11)) * _POWERS[at & 63], np.uint32(0))
    total = np.append(np.uint32(0), np.cumsum(mixed, dtype=np.uint32))
    found = [total[start + length] - total[start] + np.uint32(1)]
    for size in STEM_CHARS:
        long = length >= size
        found.append((total[start[long] + size] - total[start[long]]) * np.uint32(31) + np.uint32(size))
    ids = np.concatenate(found)
    ids = (ids ^ (ids >> np.uint32(16))) * np.uint32(0x7FEB352D)
    ids = (ids ^ (ids >> np.uint32(15))) * np.uint32(0x846CA68B)
    return np.unique(ids >> np.uint32(32 - HASH_BITS)).astype(np.int32)


def text_terms(text: str) -> np.ndarray:
    """The distinct terms of a whole text, read in bounded pieces."""
    found = np.zeros(0, np.int32)
    for piece in pieces(text):
        found = np.union1d(found, term_ids(piece))
    return found


@dataclass
class FactorizationMachine:
    """Bias, a weight per term and a vector per term for pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, ids: np.ndarray) -> float:
        """Sum of the terms' weights and of all pairwise inner products, in time linear in the terms."""
        v = self.factors[ids]
        both = v.sum(0)
        return float(self.bias + self.weights[ids].sum() + 0.5 * (both @ both - (v * v).sum()))


def telling_terms(rows: list[tuple[np.ndarray, int]], least: float) -> np.ndarray:
    """Ids of terms whose count in toxic rows is ``least`` standard deviations from what chance gives."""
    every = np.bincount(np.concatenate([ids for ids, _ in rows]), minlength=1 << HASH_BITS)
    toxic = np.bincount(np.concatenate([np.zeros(0, np.int64), *[ids for ids, label in rows if label]]),
                        minlength=1 << HASH_BITS)
    chance = every * np.mean([label for _, label in rows])
    return np.flatnonzero(np.abs(toxic - chance) >= least * np.sqrt(chance + 0.5))


def telling_pairs(rows: list[tuple[np.ndarray, int]], known: np.ndarray, least: float) -> np.ndarray:
    """Ids of terms that say nothing alone (aren't ``known``) but do in some pair with another such term.

    With millions of pairs to choose from, chance gives large deviations too,
    so ``least`` has to be higher than for single terms.
    """
    every = np.bincount(np.concatenate([ids for ids, _ in rows]), minlength=1 << HASH_BITS)
    every[known] = 0
    terms = np.argsort(-every, kind="stable")[:PAIR_TERMS]
    terms = terms[every[terms] >= 5]
    place = np.full(1 << HASH_BITS, -1)
    place[terms] = np.arange(len(terms))
    held = np.zeros((len(rows), len(terms)), np.float32)
    for i, (ids, _) in enumerate(rows):
        at = place[ids]
        held[i, at[at >= 0]] = 1
    label = np.array([label for _, label in rows], np.float32)
    apart = held.T @ (held * (label - label.mean())[:, None])
    both = held.T @ held
    np.fill_diagonal(apart, 0)
    share = float(label.mean())
    return terms[(np.abs(apart) >= least * np.sqrt(both * share * (1 - share) + 1)).any(1)]


def fit(rows: list[tuple[np.ndarray, int]], *, epochs: int = 20, rate: float = 0.2, least: float = 3.0, least_pair: float = 6.0,
        seed: int = 9) -> FactorizationMachine:
    """Adaptive gradient descent on the log loss over the terms that tell the classes apart, alone or in pairs.

    All other terms stay at zero, so the many neutral terms of long clean texts
    don't add up noise.  Copies among the rows count once.  Without rows the
    score is 0.5, without telling terms the share of toxic rows.
    """
    rng = np.random.default_rng(seed)
    size = 1 << HASH_BITS
    model = FactorizationMachine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    rows = [(ids, label) for _, (ids, label) in sorted({(ids.tobytes(), label): (ids, label) for ids, label in rows}.items())]
    if not rows:
        return model
    share = np.clip(np.mean([label for _, label in rows]), 1e-3, 1 - 1e-3)
    model.bias = float(np.log(share / (1 - share)))
    used = telling_terms(rows, least)
    used = np.union1d(used, telling_pairs(rows, used, least_pair))
    model.factors[used] = rng.normal(0, 0.01, (len(used), FACTORS))
    told = np.zeros(size, bool)
    told[used] = True
    rows = [(ids[told[ids]], label) for ids, label in rows]
    power, power_v = np.full(size, 0.1), np.ones((size, FACTORS))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, label = rows[i]
            error = 1 / (1 + np.exp(-np.clip(model.log_odds(ids), -30, 30))) - label
            model.bias -= 0.02 * error
            if abs(error) < 1e-3 or not ids.size:
                continue
            power[ids] += error * error
            model.weights[ids] -= rate * error / np.sqrt(power[ids])
            v = model.factors[ids]
            slope = error * (v.sum(0) - v)
            power_v[ids] += slope * slope
            model.factors[ids] = v * 0.999 - 0.1 * slope / np.sqrt(power_v[ids])
    return model


def train(docs: DataFrame, labels: DataFrame, *, label: str = "toxic",
          max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fifth; only term ids reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([text_terms(t.as_py()) for t in batch.column(0)],
                                                       pa.list_(pa.int32())), batch.column(1)], ["ids", "label"])

    table = map_batches(training_rows(docs, labels, label, max_rows), run, "ids array<int>, label int").toArrow()
    return fit([(i.values.to_numpy(), y.as_py()) for i, y in zip(table.column("ids"), table.column("label"))])


def score(docs: DataFrame, model: FactorizationMachine, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, score: probability that each whole text is toxic; null and empty texts get the prior."""
    shared = docs.sparkSession.sparkContext.broadcast(  # ten megabytes at most, whatever the corpus
        FactorizationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([shared.value.log_odds(text_terms(t.as_py())) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -60, 60))))],
                                             ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    scored = score(docs, train(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
