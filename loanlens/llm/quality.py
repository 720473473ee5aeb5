"""Document quality by supervised subword embeddings.

A text is the average of learned vectors for its words and character n-grams;
a softmax layer turns that average into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import free_name, held_out, map_batches, read, training_rows

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAM_SIZES = (2, 3, 4)
# The model is fitted on at most this many labelled documents.
MAX_TRAINING_ROWS = 2_000
THRESHOLD = 0.3
# Longer texts are read in pieces of about this many characters, cut between words.
PIECE_CHARS = 1 << 18
# Stands for a word that repeats the one before it.
REPEATED = 1
_WORD_POWERS = np.cumprod(np.full(64, 0x9E3779B1, np.uint32), dtype=np.uint32)


def pieces(text: str) -> Iterator[str]:
    """A text in bounded pieces, cut at white space (a longer word is cut inside)."""
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text) and (cut := text.rfind(" ", start, end)) > start:
            end = cut
        yield text[start:end]
        start = end


def subword_ids(text: str) -> np.ndarray:
    """Hashed ids of every word and every character n-gram inside or at the edge of a word, repeats included.

    A word equal to the one before it adds the id of ``REPEATED``, which stands
    for any such pair.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ids = []
    gram = points
    for size in range(2, max(GRAM_SIZES) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + points[size - 1:] + np.uint32(size)
        if size in GRAM_SIZES:
            inner = np.zeros(len(gram), bool)
            for i in range(1, size - 1):
                inner |= space[i:i + len(gram)]
            if size == 2:
                inner = space[:-1] & space[1:]
            ids.append(gram[~inner])
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if start.size:
        at = np.arange(len(points)) - np.repeat(np.append(0, start), np.diff(np.append(np.append(0, start), len(points))))
        mixed = np.where(space, np.uint32(0), (points + np.uint32(7)) * _WORD_POWERS[at & 63])
        words = np.add.reduceat(mixed, start, dtype=np.uint32)
        ids += [words, np.full(np.count_nonzero(words[1:] == words[:-1]), REPEATED, np.uint32)]
    found = np.concatenate(ids)
    found = (found ^ (found >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (found >> np.uint32(32 - 17)).astype(np.int32)


@dataclass
class SubwordModel:
    """Embeddings (buckets x dimensions), output layer (dimensions x 2) and its bias."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What one occurrence of each bucket adds to the log-odds, before averaging: the layers are linear."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)

    def prior(self) -> float:
        return float(self.bias[1] - self.bias[0])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], *, epochs: int = 8, rate: float = 2.0,
        seed: int = 5) -> SubwordModel:
    """Stochastic gradient descent over (bucket ids, their shares of the text, label) rows.

    Without rows every text scores 0.5; with one class, near that class.
    """
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS, np.zeros((DIMENSIONS, 2)), np.zeros(2))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, share, label = rows[i]
            pace = rate * (1 - step / steps)
            step += 1
            hidden = share @ model.vectors[ids] if ids.size else np.zeros(DIMENSIONS)
            scores = hidden @ model.output + model.bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = model.output @ error
            model.output -= pace * np.outer(hidden, error)
            model.bias -= 0.05 * pace * error
            if ids.size:
                model.vectors[ids] -= pace * share[:, None] * back * 10
    return model


def train(docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> SubwordModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fifth.

    Texts are turned into bucket counts where they lie; only those reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = [], []
            for text in batch.column(0):
                found, n = np.unique(np.concatenate([np.zeros(0, np.int32), *map(subword_ids, pieces(text.as_py()))]),
                                     return_counts=True)
                ids.append(found)
                shares.append((n / max(1, n.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())),
                                              batch.column(1)], ["ids", "shares", "label"])

    table = map_batches(training_rows(docs, labels, label, max_rows), run,
                        "ids array<int>, shares array<float>, label int").toArrow().combine_chunks()
    rows = [(i.values.to_numpy().astype(np.int64), s.values.to_numpy(), y.as_py())
            for i, s, y in zip(*(table.column(k) for k in ("ids", "shares", "label")))]
    rows.sort(key=lambda r: (len(r[0]), r[0].sum(), r[2]))  # so that the fit doesn't depend on task order
    return fit(rows)


def score(docs: DataFrame, model: SubwordModel, *, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text; null and empty texts get the prior."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.margins(), model.prior()))  # half a megabyte whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins, prior = shared.value
        for batch in batches:
            out = []
            for text in batch.column(batch.num_columns - 1):
                total, n = 0.0, 0
                for piece in pieces(text.as_py() or ""):
                    found = margins[subword_ids(piece)]
                    total, n = total + float(found.sum(dtype=np.float64)), n + len(found)
                out.append(1 / (1 + np.exp(-np.clip(total / max(n, 1) + prior, -60, 60))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.float64())],
                                             [*batch.schema.names[:-1], name])

    columns = [c for c in docs.columns if c != name]
    rows = docs.select(*columns, F.col(text_col).alias(free_name(docs, "_scored")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_batches(rows, run, f"{fields}, `{name}` double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
