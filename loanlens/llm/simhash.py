"""Near-copies of documents: 64-bit similarity fingerprints linked at a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches, read
from loanlens.llm.components import connected_components
from loanlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
# Reference fingerprints whose distances describe every fingerprint.
N_PIVOTS = 24
# A block of fingerprints compared within one task.
BLOCK_ROWS = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The 64-bit fingerprint of a whole text: each bit is set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z lower-cased.  Shorter texts
    are one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, 65536):
        block = words[start:min(start + 65536, total) + size - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed)
                              for s in zip(*(block[i:] for i in range(size)))), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, bits (the fingerprint as a signed 64-bit number); null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id long, bits long")


def _join_groups(bits: np.ndarray, end: np.ndarray, pivots: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group (``end``: where each row's group ends), the first row of each row's linked set.

    Pairs are taken by their distance in the order.  Those already joined are
    skipped, those whose distances to any pivot differ by more than the limit
    can't be near by the triangle inequality, and the rest are verified.
    """
    table = np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)
    root, left, lag = np.arange(len(bits)), np.arange(len(bits)), 0
    while True:
        lag += 1
        left = left[left + lag < end[left]]
        if not left.size:
            return root
        a = left[root[left] != root[left + lag]]
        a = a[np.abs(table[a] - table[a + lag]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + lag]) <= max_bits]
        b = a + lag
        while a.size:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, up := root[root]):
                root = up
            still = root[a] != root[b]
            a, b = a[still], b[still]


def fingerprint_links(prints: DataFrame, *, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges a, b that connect all distinct fingerprints (rep, bits) at most ``max_bits`` apart.

    The 64 bits form ``max_bits`` + 2 bands; two near fingerprints agree in at
    least two of them, so every near pair meets under some pair of bands, none
    is missed, and chance meetings stay rare.  A meeting place with many
    fingerprints is dealt out in pairs of blocks.  Pivot distances decide
    which pairs are worth verifying, and only edges that join sets leave a task.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    bands = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(bands, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    met = prints.select("rep", "bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("band", "part"))
    blocks = (met.groupBy("band", "part").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", "part", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (met.join(blocks, ["band", "part"]).withColumn("own", own)
             .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                 F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")))))
             .select("band", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "bits", "rep"))
    keys = ["band", "part", "low", "high"]
    pivots = np.random.default_rng(64).integers(0, 2**64, N_PIVOTS, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            part = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            kept = part if kept is None else [np.concatenate(x) for x in zip(kept, part)]
            yield from joined(last := [c[: _last_group(kept)] for c in kept])
            kept = [c[len(last[0]):] for c in kept]
        if kept is not None:
            yield from joined(kept)

    def joined(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(rows[0]):
            starts = np.append(_group_starts(rows), len(rows[0]))
            end = np.repeat(starts[1:], np.diff(starts))
            root, rep = _join_groups(rows[4].view(np.uint64), end, pivots, max_bits), rows[5]
            own = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(rep[own]), pa.array(rep[root[own]])], ["a", "b"])

    return map_batches(dealt.repartition(*keys).sortWithinPartitions(*keys), run, "a long, b long")


def _group_starts(rows: list[np.ndarray]) -> np.ndarray:
    new = np.zeros(len(rows[0]), bool)
    new[:1] = True
    for key in rows[:4]:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _last_group(rows: list[np.ndarray]) -> int:
    return int(_group_starts(rows)[-1]) if len(rows[0]) else 0


def near_copies(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links,
    itself included.  Equal fingerprints are collapsed before any comparison,
    so groups of exact copies cost nothing.  Null and empty texts share
    fingerprint zero.  A row without a doc_id gets the component of its
    fingerprint.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(spark)
    prints = fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("rep"))
    found = connected_components(spark, fingerprint_links(distinct.where("rep is not null"), max_bits=max_bits))
    named = (distinct.join(found, distinct.rep == found.node, "left")
             .select("bits", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(spark, read(spark, data_dir, "documents"))
