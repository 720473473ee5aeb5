"""Packed sequences: no token lost or moved, no gaps, and hardly more sequences than the tokens need."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.packing import pack_documents, plan_sequences
from tests.llm.test_operators import prose


def test_every_token_has_its_place(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(7)
    texts = [None, "", " \n\t", "It's ΣΑΣ é ́x <|endoftext|>a b\u0085c", "漢字 😀" * 30, "a" * 5000, prose(rng, 900)]
    texts += [prose(rng, rng.randrange(120)) for _ in range(200)] + ["the same text"] * 50
    rows = [(None if i == 9 else i // 2 if i < 4 else i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("ids", "length", "part", "id")})
    got = pack_documents(docs.repartition(4), f"{tmp_path}/pieces", tokens=128).collect()

    expected = defaultdict(list)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected[i] += [(p, p * 128, tuple(ids[p * 128:p * 128 + 128])) for p in range(-(-len(ids) // 128))]
    found, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        found[r.doc_id].append((r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 128 + 1
    assert pack_documents(docs.limit(0), f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("most", [3, 5_000_000])
def test_plan_places_each_piece_once_whatever_the_numbers(most):
    counts = np.append(0, np.random.default_rng(3).integers(0, most, 64))
    plan = plan_sequences(counts, blocks=8)
    filled = 0
    for length in range(1, 65):
        ranks = plan[plan[:, 0] == length][:, 1]
        assert (ranks[:1] == 0).all() and (np.diff(ranks) > 0).all() and (ranks < counts[length]).all()
    ends = [*plan[1:, 1], 0]
    spans = []
    for (length, rank, sequence, offset), stop, following in zip(plan, ends, [*plan[1:, 0], 0]):
        n = (stop if following == length else counts[length]) - rank
        filled += n * length
        spans.append((sequence, sequence + n, offset, offset + length))
    used = max(s[1] for s in spans)
    for at in {0, used // 2, used - 1, *(s[0] for s in spans[::7])}:
        inside = sorted((a, b) for first, last, a, b in spans if first <= at < last)
        assert inside[0][0] == 0 and all(a[1] == b[0] for a, b in zip(inside, inside[1:])) and inside[-1][1] <= 64
    assert filled == (counts * np.arange(65)).sum() and used <= 1.05 * filled / 64 + 1
    assert len(plan) < 64 * 64
