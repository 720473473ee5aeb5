"""Byte-pair encoding of whole corpora with a published vocabulary, and back."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import free_name, map_batches, read, row_slices, ship_file
from loanlens.llm.lexicon import Lexicon, compile_words

# How byte-level vocabularies cut text into words before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Letters and numbers newer than Unicode 16.  Tokenizer libraries take them for symbols; the pattern above may know them.
NEWER = regex.compile("["
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "]")
# Words in the lexicon, and the share of a task's words that makes one frequent there.
LEXICON_WORDS = 100_000
FREQUENT_SHARE = 2e-6
# Characters handled at a time.
BLOCK_CHARS = 1 << 20
# Longer words are merged one by one with a heap.
LONG_WORD = 64
NO_PAIR = np.int64(1) << 62


def split_words(text: str) -> list[str]:
    """The words of a text, which together make up the whole text."""
    if text.isascii() or not NEWER.search(text):
        return PATTERN.findall(text)
    return [text[slice(*m.span())] for m in PATTERN.finditer(NEWER.sub("\u2022", text))]


def _byte_characters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a byte-level tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_byte = _byte_characters()
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.bytes[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.first[byte] = ids[character]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        rows = sorted((ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs))
        self.pair, self.rank, self.merged = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        self._tables = self._hash_tables()
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def _hash_tables(self) -> list[tuple[np.uint64, np.ndarray]]:
        """Tables that give a pair's place by its hash; each next one holds the pairs that collided before."""
        tables, left = [], np.arange(len(self.pair))
        multiplier = 0x9E3779B97F4A7C15
        while left.size:
            table = np.zeros(1 << 20, np.int32)
            slot = self._slot(self.pair[left], np.uint64(multiplier))
            table[slot] = left
            tables.append((np.uint64(multiplier), table))
            left = left[table[slot] != left]
            multiplier = multiplier * 0xD1342543DE82EF95 + 2 & 2**64 - 1 | 1
        return tables

    @staticmethod
    def _slot(code: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return (code.view(np.uint64) * multiplier >> np.uint64(44)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order of merging of each pair (rank << 32 | place in ``pair``), ``NO_PAIR`` for those never merged."""
        code = left << 32 | right
        found = np.full(len(code), NO_PAIR)
        rest = np.arange(len(code))
        for multiplier, table in self._tables:
            at = table[self._slot(code[rest], multiplier)]
            hit = self.pair[at] == code[rest]
            found[rest[hit]] = self.rank[at[hit]] << 32 | at[hit]
            rest = rest[~hit]
        return found

    def merge_all(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words (slices of a byte array), joined, and the number of tokens of each.

        In each round every unfinished word merges its best pair, leftmost first.
        """
        word = np.repeat(np.arange(len(start)), length)
        ids = self.first[text[np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(len(word))]]
        best, stale = np.full(len(ids), NO_PAIR), np.arange(len(ids) - 1)
        out_word, out_ids = [], []
        while len(ids):
            best[stale] = np.where(word[stale] == word[stale + 1], self.ranks(ids[stale], ids[stale + 1]), NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(best, first)
            size = np.diff(np.append(first, len(ids)))
            kept = np.repeat(lowest < NO_PAIR, size)
            out_word.append(word[~kept])
            out_ids.append(ids[~kept])
            hits = np.flatnonzero(kept & (best == np.repeat(lowest, size)))
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])] if hits.size else hits
            ids[hits] = self.merged[best[hits] & 0xFFFFFFFF]
            best[hits] = NO_PAIR
            changed = np.zeros(len(ids), bool)
            changed[hits] = changed[np.maximum(hits - 1, 0)] = True
            kept[hits + 1] = False
            word, ids, best = word[kept], ids[kept], best[kept]
            stale = np.flatnonzero(changed[kept][:-1])
        if not out_word:
            return np.zeros(0, np.int64), np.zeros(len(start), np.int64)
        word, ids = np.concatenate(out_word), np.concatenate(out_ids)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(start))

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word, with a heap of pairs, so that time grows little faster than length."""
        ids = self.first[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        known = {p: (r, m) for p, r, m in zip(self.pair.tolist(), self.rank.tolist(), self.merged.tolist())} \
            if not hasattr(self, "_known") else self._known
        self._known = known
        heap = [(known[p][0], i, p) for i, p in enumerate(a << 32 | b for a, b in zip(ids, ids[1:])) if p in known]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ids[i] << 32 | ids[j] != pair:
                continue
            ids[i], ids[j] = known[pair][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (p := ids[left] << 32 | ids[after[left]]) in known:
                    heapq.heappush(heap, (known[p][0], left, p))
        return np.array([i for i in ids if i >= 0], np.int64)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct chunks, joined, and the number of tokens of each."""
        words = [[c] if c in self.special else split_words(c) for c in chunks.to_pylist()]
        per_chunk = np.array([len(w) for w in words], np.int64)
        coded = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
        text, start, length = _slices(coded.dictionary)
        alone = length > LONG_WORD
        for token in self.special:
            alone |= np.asarray(pc.equal(coded.dictionary, token))
        ids, n = self.merge_all(text, start, np.where(alone, 0, length))
        begin = np.cumsum(n) - n
        for i in np.flatnonzero(alone):
            word = text[start[i]:start[i] + length[i]].tobytes()
            own = [self.special[word.decode()]] if word.decode() in self.special else self.merge_long(word)
            begin[i], n[i] = len(ids), len(own)
            ids = np.append(ids, own)
        at = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(n[at]))[np.append(0, np.cumsum(per_chunk))]
        return _gather(ids, begin[at], n[at]), np.diff(ends)


def _slices(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a string array with start and length of each value."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends)


def cut_chunks(text: str, special: re.Pattern) -> Iterator[list[str]]:
    """A whole text in chunks that merge independently, in bounded lists; special tokens stand alone.

    A space before a visible character always begins a word, so chunks are cut
    there without running the pattern over the text.  Texts with other uses of
    the space are cut into words.
    """
    at = 0
    for mark in [*special.finditer(text), None]:
        end = mark.start() if mark else len(text)
        while at < end:
            cut = _GAP.search(text, at + BLOCK_CHARS, end) if end - at > BLOCK_CHARS else None
            stop = cut.start() if cut else end
            part = text[at:stop]
            plain = "\0" not in part and not _LOOSE_SPACE.search(part)
            yield part.replace(" ", "\0 ").lstrip("\0").split("\0") if plain else split_words(part)
            at = stop
        if mark:
            yield [mark[0]]
            at = mark.end()


_GAP = re.compile(r"(?<=\S) (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")


def _blocks(texts: pa.Array, special: re.Pattern) -> Iterator[tuple[list[str], list[tuple[int, int]]]]:
    """Chunks of many texts in bounded lists, with (row, number of chunks) for each stretch."""
    chunks: list[str] = []
    owners: list[tuple[int, int]] = []
    size = 0
    for row, text in enumerate(texts):
        text = text.as_py()
        for part in cut_chunks(text, special):
            chunks += part
            owners.append((row, len(part)))
            size += min(len(text), BLOCK_CHARS)
            if size >= BLOCK_CHARS:
                yield chunks, owners
                chunks, owners, size = [], [], 0
    if chunks:
        yield chunks, owners


def frequent_words(texts: DataFrame, special: re.Pattern, *, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent short words (with the space before them) over all texts, at most ``most``.

    A word with at least ``FREQUENT_SHARE`` of all words has that share in
    some task, so tasks report only such words, which bounds what moves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            for words, _ in _blocks(batch.column(0), special):
                total += len(words)
                found = pa.array(words).value_counts()
                floor = FREQUENT_SHARE * len(words)
                found = found.filter(pc.greater_equal(found.field("counts"), max(2, int(floor))))
                for word, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                    counts[word] = counts.get(word, 0) + n
        kept = [(w, n) for w, n in counts.items() if n >= FREQUENT_SHARE * total and len(w.encode()) <= LONG_WORD]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                          pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    rows = (map_batches(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(most).collect())
    return [r.word for r in rows]


class Encoder:
    """A vocabulary with a lexicon of frequent words and their token ids."""

    def __init__(self, vocabulary_path: str, lexicon_path: str, ids_path: str):
        self.vocabulary, self.lexicon = Vocabulary(vocabulary_path), Lexicon(lexicon_path)
        data = np.load(ids_path, mmap_mode="r")
        self.start, self.ids = data[1:int(data[0]) + 2], data[int(data[0]) + 2:]

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct chunks: from the lexicon if it has them, else by merging."""
        number = self.lexicon.find(*_slices(chunks))
        new = np.flatnonzero(number < 0)
        ids, n = self.vocabulary.encode_chunks(chunks.take(pa.array(new)))
        length = np.where(number >= 0, self.start[number + 1] - self.start[number], 0)
        length[new] = n
        begin = np.where(number >= 0, self.start[number], 0)
        begin[new] = len(self.ids) + np.cumsum(n) - n
        return _gather(np.concatenate([self.ids, ids]), begin, length), length


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices of ``values`` one after the other."""
    ends = np.cumsum(length)
    return values[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def _encoder(vocabulary_path: str, lexicon_path: str, ids_path: str) -> Encoder:
    return Encoder(vocabulary_path, lexicon_path, ids_path)


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shipped(spark: SparkSession, path: str) -> str:
    """Name under which the executors have a copy of the vocabulary file."""
    def write(target: str) -> None:
        with open(path, "rb") as source, open(target, "wb") as file:
            file.write(source.read())

    return ship_file(spark, "vocabulary.json", write)


def encode(docs: DataFrame, *, text_col: str = "text", name: str = "ids", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text as an array column; null texts are empty.

    Words are the same as in the common tokenizer libraries, and special tokens
    written out in a text become their ids.  The corpus's frequent words are
    compiled with their ids into an automaton that all workers map into
    memory; every other word is merged exactly.
    """
    spark, path = docs.sparkSession, vocabulary_path or default_vocabulary()
    vocabulary = _vocabulary(path)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    words = sorted(w.encode() for w in {*frequent_words(texts, vocabulary.special_pattern), *vocabulary.special})
    ids, n = vocabulary.encode_chunks(pa.array([w.decode() for w in words], pa.string()))
    files = [_shipped(spark, path), ship_file(spark, "lexicon.npy", lambda p: compile_words(words, p)),
             ship_file(spark, "ids.npy", lambda p: np.save(p, np.concatenate([[len(words), 0], np.cumsum(n), ids]).astype(np.int64)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*map(SparkFiles.get, files))
        for batch in chain.from_iterable(row_slices(b, BLOCK_CHARS) for b in batches):
            parts, sizes = [np.zeros(0, np.int32)], np.zeros(batch.num_rows, np.int64)
            for block, owners in _blocks(batch.column(batch.num_columns - 1), encoder.vocabulary.special_pattern):
                coded = pa.array(block).dictionary_encode()
                ids, n = encoder.encode(coded.dictionary)
                at = coded.indices.to_numpy()
                parts.append(_gather(ids.astype(np.int32), (np.cumsum(n) - n)[at], n[at]))
                ends = np.append(0, np.cumsum(n[at]))[np.append(0, np.cumsum([k for _, k in owners]))]
                np.add.at(sizes, [row for row, _ in owners], np.diff(ends))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(parts)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], name])

    columns = [c for c in docs.columns if c != name]
    rows = docs.select(*columns, F.coalesce(F.col(text_col), F.lit("")).alias(free_name(docs, "_text")))
    return map_batches(rows, run, _fields(rows, f"`{name}` array<int>"))


def _fields(rows: DataFrame, last: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), last])


def decode(tokens: DataFrame, *, ids_col: str = "ids", name: str = "decoded", vocabulary_path: str | None = None) -> DataFrame:
    """``tokens`` with the text of each array of token ids; null arrays and ids outside the vocabulary give nothing.

    Bytes that aren't UTF-8 become replacement characters.
    """
    file = _shipped(tokens.sparkSession, vocabulary_path or default_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _vocabulary(SparkFiles.get(file)).bytes
        known = pa.array([*table, b""], pa.large_binary())
        for batch in chain.from_iterable(row_slices(b, BLOCK_CHARS) for b in batches):
            column = batch.column(batch.num_columns - 1)
            ids = column.flatten().fill_null(len(table)).to_numpy(zero_copy_only=False)
            ids = np.where((ids >= 0) & (ids < len(table)), ids, len(table))
            _, offsets, data = known.take(pa.array(ids)).buffers()
            ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()))]
            text = memoryview(data or b"")
            out = [bytes(text[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.string())], [*batch.schema.names[:-1], name])

    rows = tokens.select(*[c for c in tokens.columns if c != name], F.col(ids_col).alias(free_name(tokens, "_ids")))
    return map_batches(rows, run, _fields(rows, f"`{name}` string"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    both = decode(encode(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "ids"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
