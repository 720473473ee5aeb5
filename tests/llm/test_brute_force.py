"""Corpus operators against plain loops over all rows, on small texts made here."""

import hashlib
import random
import re
import string

import numpy as np

from loanlens.llm import benchmark_leaks, chat, lines, secret_scan, vectors
from tests.llm.test_operators import docs_frame, prose


def test_lines_match_a_loop_over_all_documents(spark):
    rng = random.Random(5)
    common = [prose(rng, 4) for _ in range(25)] + ["short", "", "ÉTÉ à la plage", "\x0bodd blanks \t"]
    texts = ["\n".join(rng.choice([str.upper, str.lower, lambda s: f" {s}\r"])(rng.choice(common)) if rng.random() < 0.6 else prose(rng, 6)
                       for _ in range(rng.randrange(90))) for _ in range(120)]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    first = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(key(line), i)
    expected = {i: "\n".join(line for line in t.split("\n") if len(key(line)) < 10 or first[key(line)] == i) for i, t in enumerate(texts)}
    got = lines.drop_repeated_lines(spark, docs_frame(spark, texts).repartition(5)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert all(r.n_lines == texts[r.doc_id].count("\n") + 1 and r.n_lines - r.n_dropped == (r.text.count("\n") + 1 if r.n_lines > r.n_dropped else 0)
               for r in got)


def test_secrets_match_every_pattern_on_every_text(spark):
    # made-up credentials and pieces of them
    rng = random.Random(6)
    parts = ["password", "API_key", "apikey", "Token", "secret", '"', "'", " ", ":", "=", "AKIA", "Z" * 17, "deadbeef" * 3, "f" * 23, "é", "\n", "x_1", "+/="]
    texts = ["".join(rng.choices([*parts, *string.hexdigits], k=rng.randrange(60))) for _ in range(400)]
    patterns = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    got = {r.doc_id: {tuple(s) for s in r.spans} for r in secret_scan.find_secrets(docs_frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = {(kind, *m.span()) for kind, (p, group, least) in patterns.items() for m in re.finditer(p, text) if len(m[group]) >= least}
        assert {s for s in got[i] if s[0] in patterns} == expected, text


def test_leaks_match_every_item_in_every_text(spark):
    rng = random.Random(7)
    items = [prose(rng, rng.randrange(6, 40)) + ". " + prose(rng, rng.randrange(1, 12)) for _ in range(60)]
    texts = []
    for _ in range(150):
        words = rng.choice(items).split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = prose(rng, 1)
        cut = words[:rng.choice([len(words), len(words), len(words) * 2 // 3])]
        texts.append(f"{prose(rng, rng.randrange(80))} {' '.join(cut)} {prose(rng, rng.randrange(80))}")
    expected = set()
    for i, text in enumerate(texts):
        joined = b" %b " % b" ".join(benchmark_leaks.words_of(text))
        expected |= {(i, n) for n, item in enumerate(items) if benchmark_leaks.verified(benchmark_leaks.make_item(n, item), joined)}
    got = benchmark_leaks.find_leaks(docs_frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 50


def test_conversations_read_back_as_written(spark):
    # made-up turns of control strings and their parts
    rng = random.Random(8)
    parts = ["<|im_start|>", "<|im_end|>", "<|", "|>", "\\", "\n", "assistant", "a", " ", "é"]
    rows = [(c, n, rng.choice(["user", "assistant", "system", None]), "".join(rng.choices(parts, k=rng.randrange(9))))
            for c in range(60) for n in range(rng.randrange(1, 7))]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()}
    for c in range(60):
        turns = [(role or "", text) for i, _, role, text in rows if i == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(turns), len(learned))
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_components_of_vectors_match_all_links(spark):
    rng = np.random.default_rng(9)
    chain = np.cumsum(rng.normal(scale=0.09, size=(150, 12)), axis=0) + rng.normal(size=12)
    x = vectors.unit_rows(chain)
    linked = x @ x.T >= 0.93
    root = np.arange(len(x))
    for _ in x:
        root = np.where(linked, root, len(x)).min(1)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(chain)], "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.component_id, r.n_links) for r in vectors.near_vectors(spark, frame).collect())
    assert got == [(i, int(root[i]), int(linked[i].sum()) - 1) for i in range(len(x))]
