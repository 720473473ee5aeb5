"""The prefix tree against one built from all beginnings in plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.llm.prefix_trie import conversation_trie


def build_tree(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    children.update(p[:-1] for p in members if p)
    for p, who in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(who) - 1) * len(p[-1][1]) if p else 0
    ends = {p: ",".join(str(i) for i in sorted(who) if conversations[i] == p) for p, who in members.items()}
    return {(min(who), len(p), min(members[p[:-1]]) if p else None, len(who), children[p], leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, who in members.items()}


@pytest.mark.parametrize("shape", ["branches", "copies", "chain"])
def test_tree_matches_all_beginnings(spark, shape):
    # made-up turns
    rng = random.Random(shape)
    made = {"branches": lambda i: tuple((rng.choice("ua"), rng.choice("xyz") * rng.randrange(3)) for _ in range(rng.randrange(6))),
            "copies": lambda i: (("user", "hi"), ("assistant", "yes"))[:2 + i % 50 // 49] + ((("user", "é"),) if i % 90 == 7 else ()),
            "chain": lambda i: tuple(("user", str(n)) for n in range(i % 40))}[shape]
    conversations = {i * 3 - 50: made(i) for i in range(300)}
    rows = [(i, None if n == 0 else n, r, t or None) for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    got = conversation_trie(turns.withColumns({c: F.lit(1) for c in ("depth", "key", "part")}), ids).collect()
    assert {tuple(r) for r in got} == build_tree(conversations) and len(got) == len(set(got))


def test_tree_of_few_rows(spark):
    turns = spark.createDataFrame([(4, None, None, None), (4, None, None, None)], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns.limit(0)).count() == 0
    assert sorted((r.depth, r.conv_id, r.n_leaves) for r in conversation_trie(turns).collect()) == [(0, 4, 1), (1, 4, 1), (2, 4, 1)]
    root = conversation_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [tuple(r)[:7] for r in root] == [(4, 0, None, 1, 0, 1, 0)]
