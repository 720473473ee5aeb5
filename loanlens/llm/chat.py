"""Turning chat data of many layouts into one marked-up training format."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches, read

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How one shape of record yields turns.

    ``turns`` lists (role, field path) pairs in order; a role written as
    ``@path`` is read from the record.  With ``each`` set, the paths are those
    of every element of that array.  ``optional`` turns are left out if empty.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> frozenset[str]:
        inner = {p.removeprefix("@") for role, path in self.turns for p in (role, path) if p is path or p[0] == "@"}
        return frozenset(f"{self.each}[].{p}" if self.each else p for p in inner)


# Where a record fits several equally well, the first counts: whole conversations, then pairs, then single messages.
LAYOUTS = (
    Layout((("@role", "content"),), each="messages"),
    Layout((("@from", "value"),), each="conversations"),
    Layout((("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "question"), ("assistant", "answer"))),
    Layout((("@role", "text"),)),
    Layout((("@role", "content"),)),
)
# What ``from`` fields call the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


KNOWN_PATHS = frozenset().union(*(layout.paths() | {layout.each} for layout in LAYOUTS))
# How much a field holds.
NULL, EMPTY, FILLED = range(3)
# Layouts chosen so far, by the fingerprint of a record's known fields and how much they hold.
BY_FINGERPRINT: dict[int, Layout | None] = {}


def field_paths(value, prefix: str = "") -> dict[str, int]:
    """Paths of all leaves of a nested record, with the most that each holds; array elements share the path ``name[]``."""
    if not value or not isinstance(value, (dict, list)):
        return {prefix: NULL if value is None else EMPTY if value in ("", [], {}) else FILLED}
    inner = ([(f"{prefix}.{k}" if prefix else k, v) for k, v in value.items()] if isinstance(value, dict)
             else [(f"{prefix}[]", v) for v in value])
    paths: dict[str, int] = {}
    for name, v in inner:
        for path, held in field_paths(v, name).items():
            paths[path] = max(held, paths.get(path, NULL))
    return paths


def best_layout(held: dict[str, int]) -> Layout | None:
    """The layout whose fields are all there: one that holds text before others, then the one with the fewest nulls.

    One whose fields are all null fits only if the record has no fields of other layouts.
    """
    fits = [layout for layout in LAYOUTS if layout.paths() <= held.keys()
            and (layout.paths() == held.keys() or any(held[p] != NULL for p in layout.paths()))]
    return max(fits, default=None, key=lambda layout: (
        any(held[p] == FILLED for p in layout.paths()), -sum(held[p] == NULL for p in layout.paths())))


def turns_of(record: dict) -> list[tuple[str, str]]:
    """Canonical (role, text) turns of a record; none if no layout fits.

    Fields that no layout names don't count, nor do fields of other layouts
    that are null, as in a table of several layouts.  Null texts are empty.
    """
    held = {path: n for path, n in field_paths(record).items() if path in KNOWN_PATHS}
    key = fingerprint(f"{path} {n}" for path, n in held.items())
    if key not in BY_FINGERPRINT:
        BY_FINGERPRINT[key] = best_layout(held)
    layout = BY_FINGERPRINT[key]
    if layout is None:
        return []
    turns = []
    for item in filter(None, record[layout.each]) if layout.each else [record]:
        for role, path in layout.turns:
            text = item.get(path)
            if text or path not in layout.optional:
                name = item.get(role[1:]) if role[0] == "@" else role
                if role == "@from":
                    name = ROLE_NAMES.get(name, name)
                turns.append((str(name or ""), "" if text is None else str(text)))
    return turns


def escape(text: str) -> str:
    """Break every ``<|`` by a backslash, and lengthen what already looks broken, so that it can be undone."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, with start and end of its loss span (equal if nothing is learned from it)."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{OPEN}{name}\n", escape(text)
    return f"{head}{body}{CLOSE}\n", len(head), len(head) + (len(body) if role == LEARNED_ROLE else 0)


def parse(segment: str) -> tuple[str, str]:
    """Role and text back from a rendered turn."""
    head, body = segment[len(OPEN):-len(CLOSE) - 1].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(body)


def format_turns(records: DataFrame, *, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Rendered turns: conv_id, turn, part, segment, loss_start, loss_end.

    Each row of ``records`` is a message, a prompt pair, an instruction or a
    whole conversation; a fingerprint of its nested fields selects the mapping
    to turns, so one table may hold several layouts side by side.  A conversation is its segments joined in the order of
    turn and part (null turns first); loss spans are code points within the segment.  Rows
    are rendered where they lie, so a very long conversation is spread over
    tasks.  A row without turns, because no layout fits or its conversation is
    empty, gives one row with null part, segment and loss span.
    """
    body = F.to_json(F.struct(*[c for c in records.columns if c not in (id_col, order_col)]), {"ignoreNullFields": "false"})
    rows = records.select(F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).cast("long").alias("turn"),
                          body.alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "part", "segment", "loss_start", "loss_end"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
        for batch in batches:
            out = []
            for conv, turn, record in zip(*(c.to_pylist() for c in batch.columns)):
                turns = turns_of(json.loads(record))
                out += [(conv, turn, part, *render(*said)) for part, said in enumerate(turns)] or [(conv, turn, *[None] * 4)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)

    return map_batches(rows, run, "conv_id long, turn long, part int, segment string, loss_start int, loss_end int")


def read_back(segments: DataFrame) -> DataFrame:
    """Per conversation, what the formatted output says when parsed again.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped),
    formatted_chars.  Null segments count as no turn.  Sorted segments stream through, so memory doesn't grow
    with the length of a conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, began = None, False
        for batch in batches:
            done = []
            for conv, segment, start, end in zip(*(batch.column(n).to_pylist() for n in
                                                   ("conv_id", "segment", "loss_start", "loss_end"))):
                if not began or now[0] != conv:
                    if began:
                        done.append(now)
                    now, began = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                if segment is None:
                    continue
                role, text = parse(segment)
                learned = unescape(segment[start:end])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(segment)
            yield digests(done)
        if began:
            yield digests([now])

    def digests(rows: list[list]) -> pa.RecordBatch:
        values = [[c.hexdigest() if i in (2, 4) else c for c in column] for i, column in enumerate(zip(*rows))] or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(v, pa.string() if i in (2, 4) else pa.int64())
                                           for i, v in enumerate(values)], names)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "segment")
    return map_batches(ordered, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn and digest what reads back."""
    return read_back(format_turns(conversations.select("conv_id", "turn", "role", "text")))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every conversation after formatting and reading back."""
    return conversation_digests(read(spark, data_dir, "conversations"))
