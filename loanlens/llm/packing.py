"""Packing tokenized documents into training sequences of fixed length with little padding.

Only the number of pieces of each length decides where they go, so the plan is
made from a histogram, however large the corpus, and every piece then looks up
its place by its length and its rank among equal pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loanlens.llm.common import map_batches, read, row_slices, ship_file
from loanlens.session import run_path, ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are placed in about this many blocks at most, which bounds the plan.
BLOCKS_PER_LENGTH = 256
# Text handled at a time in a task, in bytes, and words whose ids a worker remembers.
BLOCK_BYTES = 4 << 20
REMEMBERED_WORDS = 600_000
# Letters that normalization leaves as they are: words of these alone go straight to the merges.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def plan_sequences(counts: np.ndarray, *, blocks: int = BLOCKS_PER_LENGTH) -> np.ndarray:
    """Where pieces go, given how many there are of each length: sorted rows (length, rank, sequence, offset).

    ``counts[n]`` is the number of pieces of n tokens; a full sequence has
    ``len(counts) - 1``.  A row places the pieces of that length from that
    rank on, up to the next row's, into consecutive sequences at one offset.
    The longest go first.  A piece goes where the squared counts of open
    sequences per gap then sum up to the least, which keeps gaps of all sizes at
    hand for what follows; only if it fits nowhere does it open a sequence.
    Sequences with equal gaps are handled together, in runs.
    """
    full = len(counts) - 1
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(full)]
    number = np.zeros(full, np.int64)
    placed, used = [], 0
    for length in range(full, 0, -1):
        total = left = int(counts[length])
        most = max(1, total // blocks)
        while left:
            # Moving a sequence from gap g to g - length changes the sum by 2 (N[g - length] - N[g] + 1); a filled one leaves it.
            here, there = number[length:], number[:full - length]
            change = 2.0 * (there - here) + 2
            change[:1] = 1 - 2.0 * here[:1]
            change[here == 0] = np.inf
            gap = length + int(np.argmin(change)) if change.size else full
            if gap == full or change[gap - length] == np.inf:
                first, n, gap = used, left if length == full else min(left, most), full
                used += n
            else:
                first, n = open_runs[gap].pop()
                if n > min(left, most):
                    open_runs[gap].append((first + min(left, most), n - min(left, most)))
                    n = min(left, most)
                number[gap] -= n
            if gap > length:
                open_runs[gap - length].append((first, n))
                number[gap - length] += n
            placed.append((length, total - left, first, full - gap))
            left -= n
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


class WordEncoder:
    """A tokenizer that encodes each word once, as long as it remembers it."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in PLAIN_LETTERS})
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Token ids of distinct words."""
        plain = pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$")
        merge = self.tokenizer.model.tokenize
        simple = [[t.id for t in merge(w.translate(self.letters))] for w in words.filter(plain).to_pylist()]
        rest = self.tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        ids = pa.array(simple + [e.ids for e in rest], self.ids.type)
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return ids.take(pa.array(order))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Places of the words in ``ids``, after encoding those that are new."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        names = words.to_pylist()
        new = [i for i, w in enumerate(names) if w not in self.number]
        self.number.update(zip([names[i] for i in new], range(len(self.number), len(self.number) + len(new))))
        self.ids = pa.concat_arrays([self.ids, self._encode_new(words.take(pa.array(new, pa.int64())))])
        return np.fromiter(map(self.number.__getitem__, names), np.int32, len(names))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the number of each text's.

        The vocabulary ignores blanks and case and never joins a letter with
        punctuation, so words are parted there and lower-cased to have fewer
        of them; case matters only where special tokens may be written out.
        """
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        number = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        found = self.ids.take(pa.array(number))
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens in pieces of at most ``tokens``: id, piece, start, length, part, nth, ids.

    ``ids`` holds little-endian unsigned 32-bit token ids; a document ends with
    ``END_OF_DOCUMENT``.  ``nth`` counts pieces of equal length within the task
    ``part``.
    """
    def copy(target: str) -> None:
        with open(vocabulary_path, "rb") as source, open(target, "wb") as file:
            file.write(source.read())

    vocabulary = ship_file(docs.sparkSession, "words.json", copy)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(vocabulary))
        part, seen = TaskContext.get().partitionId(), [0] * (tokens + 1)
        for batch in chain.from_iterable(row_slices(b, BLOCK_BYTES) for b in batches):
            flat, sizes = encoder.encode(batch.column(1))
            ends = np.cumsum(sizes)
            flat = np.insert(flat, ends, END_OF_DOCUMENT).astype("<u4")
            sizes = sizes + 1
            per_row = -(-sizes // tokens)
            row = np.repeat(np.arange(len(sizes)), per_row)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
            start = piece * tokens
            length = np.minimum(sizes[row] - start, tokens)
            nth = np.zeros(len(row), np.int64)
            for i, n in enumerate(length.tolist()):
                nth[i] = seen[n]
                seen[n] += 1
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(np.append(0, np.cumsum(length * 4))), pa.py_buffer(flat)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(np.full(len(row), part, np.int32)), pa.array(nth), ids],
                ["id", "piece", "start", "length", "part", "nth", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, run, f"id {kind}, piece int, start long, length long, part int, nth long, ids binary")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, pieces_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents: id, piece, start, length, ids, checksum, sequence_id, offset.

    Documents longer than ``tokens`` are cut into full pieces and a rest; all
    others stay whole.  Each piece has its place in one sequence, and the
    pieces of a sequence follow each other without gaps from offset 0.
    ``checksum`` is the CRC-32 of ``ids``, for readers to verify.  A null
    or empty text is its end token alone; rows without an id and rows that
    repeat one are packed like any other.  Pieces are written to the new folder
    ``pieces_path``, from which the result is read.
    """
    spark = docs.sparkSession
    token_pieces(docs, vocabulary_path or default_vocabulary(), id_col=id_col, text_col=text_col,
                 tokens=tokens).write.parquet(pieces_path)
    pieces = spark.read.parquet(pieces_path).withColumn("checksum", F.crc32("ids"))
    groups = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(tokens + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length
        counts[row.length] = row.n
    plan = plan_sequences(counts)
    key = plan[:, 0] << 48 | plan[:, 1]
    shared = spark.sparkContext.broadcast((key, plan))
    ship_package(spark)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key, plan = shared.value
        at = np.searchsorted(key, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 3]})

    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    ranks = groups.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(ranks, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "checksum", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of the corpus in its training sequence, with a checksum of its tokens."""
    packed = pack_documents(read(spark, data_dir, "documents"), run_path(spark, data_dir, "token-pieces"))
    return packed.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
