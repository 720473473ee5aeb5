"""Which beginnings conversations share: a prefix tree over whole turns.

Conversations are sorted, so the members of a node are neighbours.  How many
turns each shares with the one before it then says everything: a node reaches
as far to both sides as that number stays at its depth or above.  A table of
minima over all stretches of 1, 2, 4, ... neighbours finds both ends by binary
search, for every node independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import map_batches
from loanlens.session import ensure_checkpoint_dir

# Hexadecimal digits by which a turn is known.
TURN_DIGITS = 32
# Turns sorted in one task, about.
TASK_TURNS = 1_000_000
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Minima:
    """Minima of all stretches of a row of numbers whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included, for many stretches."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, row in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k) + 1])
        return out

    def last_at_least(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The last position that ``at`` reaches to the right over values of ``floor`` or more."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            row = self.levels[k]
            inside = at + 1 < len(row)
            at += ((row[np.where(inside, at + 1, 0)] >= floor) & inside) << k
        return at

    def first_at_least(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The same to the left, where the value at a position parts it from the one before."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            row, start = self.levels[k], at - (1 << k) + 1
            inside = start > 0
            at -= ((row[np.where(inside, start, 0)] >= floor) & inside) << k
        return at


def shared_turns(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the one before; 0 for the first."""
    common = np.minimum(length[1:], length[:-1])
    row = np.repeat(np.arange(len(common)), common)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differ = np.flatnonzero((turns[start[:-1][row] + depth] != turns[start[1:][row] + depth]).any(1))
    first = differ[np.diff(row[differ], prepend=-1) > 0]
    common[row[first]] = depth[first]
    return np.append(0, common)


def common_turns(a: str, b: str) -> int:
    """The number of first turns that two conversations, written as digests, share."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:size].encode(), np.uint8) != np.frombuffer(b[:size].encode(), np.uint8))
    return (int(differ[0]) if differ.size else size) // TURN_DIGITS


def find_nodes(conv_id: np.ndarray, keys: pa.Array, sizes: pa.Array, before: int, after: int,
               part: int, owners: np.ndarray) -> pd.DataFrame:
    """All nodes among sorted conversations, of which other tasks hold the neighbours.

    ``before`` and ``after`` are the numbers of turns shared with the neighbour
    on each side, -1 without one.  Nodes that neighbours share come with
    ``owner``, the task that has their first member (``owners`` by depth for
    those that began earlier); their figures add up over the tasks.
    """
    n = len(conv_id)
    length = sizes.value_lengths().to_numpy().astype(np.int64)
    turns = np.frombuffer("".join(keys.to_pylist()).encode(), np.uint64).reshape(-1, TURN_DIGITS // 8)
    start = np.cumsum(length) - length
    common = shared_turns(turns, start, length)
    common[0] = before
    minima = Minima(common)

    new = length - common
    new[0] = length[0] + 1
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(new) - new, new) + np.where(row > 0, common[row] + 1, 0)
    last = minima.last_at_least(row, depth)

    text = np.append(0, np.cumsum(sizes.flatten().to_numpy().astype(np.int64)))
    whole = np.append(0, np.cumsum(text[start + length] - text[start]))
    own = np.append(0, np.cumsum(text[start + length] - text[start + np.maximum(common, 0)]))
    above = text[start[row] + np.maximum(depth - 1, 0)] - text[start[row]]
    members = last - row + 1
    with_copies = whole[last + 1] - whole[row] - members * above
    once = own[last + 1] - own[row + 1] + np.where(depth > common[row], whole[row + 1] - whole[row] - above, own[row + 1] - own[row])

    branches = np.flatnonzero(length > common)
    code = np.sort(common[branches] * (n + 1) + branches)[np.count_nonzero(branches == 0) * (before < 0):]
    children = (np.searchsorted(code, depth * (n + 1) + last, "right") - np.searchsorted(code, depth * (n + 1) + row, "right")
                + ((length[row] > depth) & (depth >= common[row])))
    leaves = np.append(0, np.cumsum(np.append(common[1:], after) < length))

    smallest = Minima(conv_id)
    up = depth - 1
    up_first, up_last = minima.first_at_least(row, up), minima.last_at_least(row, up)
    nodes = pd.DataFrame({
        "conv_id": smallest.least(row, last), "depth": depth,
        "parent_conv_id": pd.array(smallest.least(up_first, up_last), "Int64"), "n_convs": members, "n_children": children,
        "n_leaves": leaves[last + 1] - leaves[row], "saved_tokens": with_copies - once})

    def owner(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> pd.array:
        earlier = (first == 0) & (depth <= before) & (depth >= 0)
        shared = earlier | (last == n - 1) & (depth <= after) & (depth >= 0)
        return pd.array(np.where(earlier, owners[np.where(earlier, depth, 0)], part), "Int64"), shared

    nodes["owner"], shared = owner(row, last, depth)
    nodes["parent_owner"], parent_shared = owner(up_first, up_last, up)
    nodes.loc[~shared, "owner"] = pd.NA
    nodes.loc[~parent_shared, "parent_owner"] = pd.NA
    nodes.loc[parent_shared | (depth == 0), "parent_conv_id"] = pd.NA

    ends = np.full(len(row), "", object)
    ending = np.flatnonzero(length[row] == depth)
    stop = np.append(np.flatnonzero((common[1:] < length[1:]) | (length[1:] != length[:-1])) + 1, n)
    stop = stop[np.searchsorted(stop, row[ending], "right")]
    for node, a, b in zip(ending.tolist(), row[ending].tolist(), stop.tolist()):
        ends[node] = ",".join(map(str, conv_id[a:b].tolist()))
    nodes["ends"] = ends
    nodes["ends_sha256"] = [hashlib.sha256(e.encode()).hexdigest() for e in ends]
    nodes.loc[~shared, "ends"] = ""
    nodes["part"] = part
    return nodes


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of nodes, which arrive together and in order; the digest takes in one part after the other."""
    names = ["owner", "depth", "parent_owner", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    node, digest, empty = None, None, True

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, [*node, digest.hexdigest()]))], pa.schema(
            [(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in names]))

    for batch in batches:
        for *values, ends in zip(*(c.to_pylist() for c in batch.select([*names[:-1], "ends"]).columns)):
            if node is None or node[:2] != values[:2]:
                if node:
                    yield done()
                node, digest, empty = values, hashlib.sha256(), True
            else:
                node = [*node[:3], min(node[3], values[3]), *(a + b for a, b in zip(node[4:], values[4:]))]
            if ends:
                digest.update(("" if empty else ",").encode() + ends.encode())
                empty = False
    if node:
        yield done()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations: one row per node.

    ``turns`` has conv_id, turn, role and text; other columns don't matter.
    Turns go by ``turn``, null first, then by content; null roles and texts are
    empty, and rows without a conv_id are left out.  ``conversations`` may name
    conversations (conv_id) without turns, which are members of the root only.

    A node of depth d stands for a sequence of d turns: ``conv_id`` is the
    smallest member, ``parent_conv_id`` that of the node one turn shorter,
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes below,
    ``saved_tokens`` the characters of text that the subtree needs to hold only
    once, and ``ends_sha256`` is the digest of the members that end there.
    Without any conversation there is no node.

    Only digests of turns are sorted, by range over all tasks, so conversations
    that thousands of others repeat spread as well; nodes that reach over the
    edge of a task are added up at the end.  One conversation's turns have to
    fit in a task's memory as digests.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", digest.alias("digest"), F.char_length(text).alias("size")).alias("one"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all")))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.join(named, "conv_id", "full")
    rows = rows.select("conv_id", F.coalesce(F.array_join("all.digest", ""), F.lit("")).alias("key"),
                       F.coalesce("all.size", F.array().cast("array<int>")).alias("sizes")).checkpoint()
    total = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_TURNS))
    ordered = rows.repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()
    edges = _shared_over_edges(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        part = TaskContext.get().partitionId()
        at = [p for p, _, _ in edges].index(part)
        before, after = edges[at][1], edges[at + 1][1] if at + 1 < len(edges) else -1
        owners, depth = np.full(before + 2, part), before
        while depth >= 0:  # what all rows of the task before share with those before them began earlier still
            at -= 1
            through = min(edges[at][1:])
            owners[through + 1:depth + 1] = edges[at][0]
            depth = min(depth, through)
        table = table.combine_chunks()
        nodes = find_nodes(table["conv_id"].to_numpy(), table["key"].combine_chunks(), table["sizes"].combine_chunks(),
                           before, after, part, owners)
        yield from pa.Table.from_pandas(nodes, preserve_index=False).to_batches(100_000)

    fields = ", ".join(f"{c} {'string' if c.startswith('ends') else 'long'}" for c in [
        *NODE_COLUMNS[:-1], "owner", "parent_owner", "ends", "ends_sha256", "part"])
    found = map_batches(ordered, run, fields).checkpoint()
    parts = found.where("owner is not null").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part")
    shared = map_batches(parts, _merge_shared, "owner long, depth long, parent_owner long, conv_id long, n_convs long, "
                         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string").checkpoint()
    parents = shared.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    below = (found.where("owner is null and parent_owner is not null").select("parent_owner", *NODE_COLUMNS)
             .unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_owner", *NODE_COLUMNS)))
    return (below.join(parents, ["parent_owner", "depth"], "left").withColumn("parent_conv_id", F.col("parent")).select(*NODE_COLUMNS)
            .unionByName(found.where("owner is null and parent_owner is null").select(*NODE_COLUMNS)))


def _shared_over_edges(ordered: DataFrame) -> list[tuple[int, int, int]]:
    """For each task with rows, in order: its number, and the turns its first row shares with the row before and with its last row."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last = batch.column(0)[-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "within": common_turns(first, last),
                                               "first": first, "last": last}])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [common_turns(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(common, pa.int64())], ["part", "common"])

    found = map_batches(ordered.select("key"), ends, "part long, within long, first string, last string").checkpoint()
    within = {r.part: r.within for r in found.select("part", "within").collect()}
    parts = sorted(within)
    if len(parts) < 2:
        return [(p, -1, within[p]) for p in parts]
    follows = ordered.sparkSession.createDataFrame(list(zip(parts, parts[1:])), "before long, part long")
    pairs = (found.select("part", "first").join(follows, "part")
             .join(found.select(F.col("part").alias("before"), "last"), "before").select("part", "first", "last"))
    common = {r.part: r.common for r in map_batches(pairs, compare, "part long, common long").collect()}
    return [(p, common.get(p, -1), within[p]) for p in parts]
