"""Finding test items of benchmarks inside training documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches, read

# Retrieval: the share of an item's own best possible score that a passage must reach.
MIN_SCORE = 0.6
# Verification: share of the item's word sequences found in the document, overall and in question and answer each.
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_PART_OVERLAP = 0.5
K1, B = 1.2, 0.75
# Items per posting block, and characters of item text indexed in one pass over the documents.
BLOCK_ITEMS = 16
INDEX_CHARS = 2_000_000
# Shorter items are ordinary phrases: they count only as a whole text, not inside one.
MIN_ITEM_WORDS = 4
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def words_of(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().encode().translate(_PUNCTUATION).split()


@dataclass
class Item:
    """A test item: its id, words, and how many of them are the question; the rest is the answer."""

    item_id: int
    words: list[bytes]
    question_words: int

    def shingles(self) -> list[tuple[bytes, bool]]:
        """Word sequences, each with whether it ends in the answer."""
        size = min(SHINGLE_WORDS, len(self.words))
        return [(b" ".join(self.words[i:i + size]), i + size > self.question_words)
                for i in range(len(self.words) - size + 1)]


def make_item(item_id: int, text: str) -> Item:
    """The answer is the last sentence or line; an item of one sentence has only a question."""
    cut = max([m.end() for m in re.finditer(r"[.!?:]\s+|\n+", text.rstrip())], default=len(text))
    return Item(item_id, words_of(text), len(words_of(text[:cut])))


def _spans(start: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of all entries of these rows, row i having those from start[i] to start[i + 1]."""
    size = start[rows + 1] - start[rows]
    ends = np.cumsum(size)
    return np.repeat(start[rows] - ends + size, size) + np.arange(size.sum())


class ItemIndex:
    """A BM25 inverted index of test items with block maxima; its terms are pairs of adjacent words.

    Single words of an item are common in ordinary text, pairs are not.  An
    item's weights are divided by its own best score, so every item has the
    same threshold.  ``best`` bounds a term's weight anywhere, ``block_best``
    within each block of items that has the term, so the index grows with the
    text of the items.
    """

    def __init__(self, items: list[Item]):
        self.items = items = sorted(items, key=lambda i: len(i.words))  # blocks of like lengths have tight bounds
        self.longest = max(len(i.words) for i in items)
        self.words = {w: n for n, w in enumerate(dict.fromkeys(w for i in items for w in i.words))}
        counts = [Counter(self._pairs(self.numbers(i.words))[1].tolist()) for i in items]
        held = Counter(t for c in counts for t in c)
        self.terms = np.array(sorted(held), np.int64)
        mean = np.mean([len(i.words) for i in items])
        rows: dict[int, list[tuple[int, float]]] = {t: [] for t in self.terms.tolist()}
        for n, (item, count) in enumerate(zip(items, counts)):
            weight = {t: np.log1p((len(items) - held[t] + 0.5) / (held[t] + 0.5)) * c * (K1 + 1)
                      / (c + K1 * (1 - B + B * len(item.words) / mean)) for t, c in count.items()}
            own = sum(weight.values())
            for t, x in weight.items():
                rows[t].append((n, x / own))
        self.start = np.cumsum([0, *map(len, rows.values())])
        self.item = np.array([n for r in rows.values() for n, _ in r], np.int64)
        self.weight = np.array([x for r in rows.values() for _, x in r])
        self.best = np.array([max(x for _, x in r) for r in rows.values()])
        term, block = np.repeat(np.arange(len(rows)), np.diff(self.start)), self.item // BLOCK_ITEMS
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))  # items of a term are in order
        self.block, self.block_start = block[first], np.searchsorted(term[first], np.arange(len(rows) + 1))
        self.block_best = np.maximum.reduceat(self.weight, first) if first.size else self.weight

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Word numbers; words that no item has share the highest number."""
        return np.fromiter(map(self.words.get, words, repeat(len(self.words))), np.int64, len(words))

    def _pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of adjacent words that items have."""
        known = numbers < len(self.words)
        at = np.flatnonzero(known[:-1] & known[1:])
        return at, numbers[at] * len(self.words) + numbers[at + 1]

    def retrieve(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of all items that a passage with these distinct terms scores at least ``MIN_SCORE`` for."""
        at = _spans(self.block_start, terms)
        blocks = np.bincount(self.block[at], self.block_best[at], len(self.items) // BLOCK_ITEMS + 1) >= MIN_SCORE - 1e-9
        if not blocks.any():
            return np.zeros(0, np.int64)
        at = _spans(self.start, terms)
        at = at[blocks[self.item[at] // BLOCK_ITEMS]]
        return np.flatnonzero(np.bincount(self.item[at], self.weight[at], len(self.items)) >= MIN_SCORE - 1e-9)

    def candidates(self, words: list[bytes]) -> set[int]:
        """Items retrieved by any passage of a text.

        Passages are twice as long as the longest item and start every such
        length, so an item copied into the text lies whole within one.  Those
        whose terms' summed bounds stay below the threshold are skipped.
        """
        found: set[int] = set()
        at, codes = self._pairs(self.numbers(words))
        if not at.size or not self.terms.size:
            return found
        terms = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        held = self.terms[terms] == codes
        at, terms = at[held], terms[held]
        total = np.append(0.0, np.cumsum(self.best[terms]))
        if total[-1] < MIN_SCORE - 1e-9:
            return found
        starts = np.arange(0, max(1, len(words) - self.longest + 1), self.longest)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, starts + 2 * self.longest - 1)
        for i in np.flatnonzero(total[last] - total[first] >= MIN_SCORE - 1e-9):
            found.update(self.retrieve(np.unique(terms[first[i]:last[i]])).tolist())
        return found


def verified(item: Item, text: bytes) -> tuple[float, float] | None:
    """Overlap of question and answer with a text of words between single spaces, or None if it is too small."""
    if len(item.words) < MIN_ITEM_WORDS and text != b" %b " % b" ".join(item.words):
        return None
    hits = [(b" %b " % shingle in text, answer) for shingle, answer in item.shingles()]
    parts = [[hit for hit, answer in hits if answer == a] for a in (False, True)]
    question, answer = (float(np.mean(p)) if p else 1.0 for p in parts)
    enough = np.mean([hit for hit, _ in hits]) >= MIN_OVERLAP and min(question, answer) >= MIN_PART_OVERLAP
    return (question, answer) if enough else None


def find_leaks(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id, question_overlap, answer_overlap.

    Every passage of every document queries the index of items.  Items are
    indexed in blocks of bounded text size, one pass over the documents each,
    so the index that is sent to the executors is bounded however many items
    there are: about 200 megabytes.  An item of two or three words matches only
    a text that has no other words, one of fewer matches nothing; null texts are
    empty; a repeated item gives repeated rows only if its ids differ.
    """
    texts = (items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
             .where(F.length("text") > 0).distinct())
    blocks = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return reduce(DataFrame.union, [
        _leaks_of(rows, texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)) for b in range(blocks)])


def _leaks_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    items = [i for r in texts.orderBy("item_id", "text").collect() if (i := make_item(r.item_id, r.text)).words[1:]]
    shared = rows.sparkSession.sparkContext.broadcast(ItemIndex(items) if items else None)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()),
                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches if index else ():
            out = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                found = index.candidates(words)
                joined = b" %b " % b" ".join(words) if found else b""
                for n in sorted(found):
                    if overlap := verified(index.items[n], joined):
                        out.append((doc_id.as_py(), index.items[n].item_id, *overlap))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * 4, schema)],
                                             schema=schema)

    return map_batches(rows, run, "doc_id long, item_id long, question_overlap double, answer_overlap double")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
