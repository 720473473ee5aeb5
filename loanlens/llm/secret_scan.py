"""Finding credentials in texts with a trigram index in front of the patterns."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches, read


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
# Formats with a published prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 0, 30),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
RULES = BASE_RULES + PREFIX_RULES
# Alternatives followed through a pattern before its trigrams are noted and the trail starts anew.
MAX_VARIANTS = 16
# Bytes of text indexed at a time.
INDEX_BYTES = 1 << 22


def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """What any match of a pattern must contain, lower-cased: for each item, all trigrams of one of its sets.

    An empty list means that no trigram is mandatory.
    """
    needs: list[frozenset[frozenset[str]]] = []

    def note(texts: set[str]) -> None:
        sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
        if frozenset() not in sets:
            needs.append(frozenset(sets))

    def variants(parts) -> set[str] | None:
        """All texts that the parts match, if they are few."""
        texts = {""}
        for kind, value in parts:
            if kind is op.LITERAL:
                more = {chr(value)}
            elif kind is op.SUBPATTERN:
                more = variants(value[3])
            elif kind is op.BRANCH:
                each = [variants(x) for x in value[1]]
                more = None if None in each else set().union(*each)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                more = variants(value[2])
                more = more and more | ({""} if value[0] == 0 else set())
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v) for _, v in value}
            else:
                more = None
            if more is None or len(texts) * len(more) > MAX_VARIANTS:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    trail = {""}
    for part in _parser.parse(pattern):
        more = variants([part])
        if more is not None and len(trail) * len(more) <= MAX_VARIANTS:
            trail = {a + b for a, b in product(trail, more)}
        else:
            note(trail)
            trail = more if more is not None else {""}
    note(trail)
    return [frozenset(frozenset(t.lower() for t in s) for s in need) for need in needs]


class TrigramIndex:
    """Which texts of a block hold each wanted trigram."""

    def __init__(self, texts: list[bytes], wanted: list[str]):
        codes = np.array([int.from_bytes(t.encode(), "big") for t in wanted], np.int64)
        place = np.full(1 << 24, -1, np.int16)
        place[codes] = np.arange(len(codes))
        self.row = {t: i for i, t in enumerate(wanted)}
        self.postings = np.zeros((len(wanted), len(texts)), bool)
        ends = np.cumsum([len(t) + 1 for t in texts])
        joined = np.frombuffer(b"\n".join(texts), np.uint8)
        for start in range(0, max(0, len(joined) - 2), INDEX_BYTES):
            b = joined[start:start + INDEX_BYTES + 2].astype(np.int32)
            found = place[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
            at = np.flatnonzero(found >= 0)
            self.postings[found[at], np.searchsorted(ends, at + start, "right")] = True

    def candidates(self, query: list[frozenset[frozenset[str]]]) -> np.ndarray:
        """Numbers of the texts that may match: postings intersected within a set, united over the sets of an item."""
        held = np.ones(self.postings.shape[1], bool)
        for need in query:
            held &= np.any([self.postings[[self.row[t] for t in trigrams]].all(0) for trigrams in need], axis=0)
        return np.flatnonzero(held)


def find_secrets(docs: DataFrame, *, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end).

    Positions are code points, end exclusive; spans are ordered by start, then
    by the order of ``rules``.  Matches of one rule don't overlap, those of
    different rules may.  Each block of texts gets an index of the trigrams
    that the rules can't do without; a rule is run only on texts that hold
    them, and rules without such trigrams are run on every text.  Null and
    empty texts have no spans.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({t for q in queries for need in q for s in need for t in s})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [r.compiled() for r in rules]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            index = TrigramIndex([t.encode().lower() for t in texts], wanted)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in index.candidates(query):
                    spans[i] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.min_chars]
            rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kinds)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents"))
    base = [r.kind for r in BASE_RULES]

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(text(of(*base)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
