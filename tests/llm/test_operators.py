"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made here."""

import hashlib
import os
import random

import numpy as np
import pytest

from loanlens.llm import benchmark_leaks, bpe, chat, components, lines, quality, secret_scan, simhash, toxicity, url_rules, vectors
from loanlens.llm.common import held_out

DOCS = "doc_id long, text string, h long, pos string"
WORDS = [a + b for a in "ba de ki lo mu ra se ti vo zu".split() for b in "n r s t l".split()]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def docs_frame(spark, texts):
    """Documents with extra columns whose names the operators use inside; ids are positions."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def test_components_of_chain_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = components.connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}
    assert len(found) == 71


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_near_copies_match_brute_force(spark, block_rows):
    rng = random.Random(2)
    base = prose(rng, 300)
    texts = [None, "", " \n", "one", "One", "two words"] + [prose(rng, 30) for _ in range(20)]
    texts += [base.replace(" ", "  ", 1)] + [base.rsplit(" ", k)[0] for k in range(8)] * 2
    prints = {i: simhash.fingerprint(t or "") for i, t in enumerate(texts)}
    root = dict(zip(prints, prints))
    for _ in texts:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    expected = {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert {tuple(r) for r in simhash.near_copies(spark, docs_frame(spark, texts)).collect()} == expected
    distinct = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in
                                      {p: (i, p) for i, p in reversed(prints.items())}.values()], "rep long, bits long")
    links = simhash.fingerprint_links(distinct, block_rows=block_rows)
    found = dict(components.connected_components(spark, links).collect())
    assert all(found.get(i, i) == root[i] for i, _ in distinct.collect())


def test_near_copies_of_empty_table(spark):
    assert simhash.near_copies(spark, docs_frame(spark, []).limit(0)).count() == 0


def test_repeated_lines(spark):
    long_line = "this line is in many documents"
    texts = [f"{long_line}\nshort\nonly here in one", f"short\n  {long_line.upper()} \n{long_line}\nÉTÉ unique line", None, "",
             "\n".join([long_line, *(f"line number {i} of a long text" for i in range(200)), ""])]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark, docs_frame(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_dropped == 0
    assert (got[1].text, got[1].n_lines, got[1].n_dropped) == ("short\nÉTÉ unique line", 4, 2)
    assert [(got[i].text, got[i].n_lines) for i in (2, 3)] == [("", 1), ("", 1)]
    assert got[4].text == texts[4].split("\n", 1)[1] and got[4].h == 7


def labelled(spark, make, n=700):
    rng = random.Random(4)
    rows = [(i, *make(rng, i)) for i in range(n)]
    return (spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string"),
            spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(None, 1, 1)], "doc_id long, quality int, toxic int"), rows)


def test_quality_on_held_out_documents(spark):
    docs, labels, rows = labelled(spark, lambda r, i: (prose(r, 60) if i % 4 else prose(r, 60).upper() + "!!!", int(i % 4 > 0)))
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    truth = {i: y for i, _, y in rows}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scored]) > 0.95


def test_quality_without_labels_or_text(spark):
    docs = docs_frame(spark, [None, "", "some text"])
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5] * 3


def test_toxicity_on_held_out_documents(spark):
    # "glorp" and "snark" are made-up insults
    docs, labels, rows = labelled(spark, lambda r, i: (prose(r, 40) + (" glorp, Snark" if i % 5 == 0 else ""), int(i % 5 == 0)))
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    truth = {i: y for i, _, y in rows}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scored]) > 0.97
    empty = toxicity.fit([])
    assert [r.score for r in toxicity.score(docs_frame(spark, [None, "x"]), empty).collect()] == [0.5, 0.5]


def test_toxicity_that_only_pairs_tell(spark):
    """Each word alone is as common in toxic as in clean texts."""
    # made-up insults and groups
    def make(rng, i):
        insult, group = rng.choice(["glorp", "snark"]), rng.choice(["zorbians", "quellers"])
        return f"{prose(rng, 20)} {insult} {prose(rng, 3)} {group} {prose(rng, 20)}", int((insult == "glorp") == (group == "zorbians"))

    docs, labels, rows = labelled(spark, make, 1_200)
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    fresh = {r.doc_id for r in docs.where(held_out(docs.doc_id)).collect()}
    toxic, clean = ([score[i] for i, _, y in rows if i in fresh and y == label] for label in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    rng = random.Random(12)
    long = docs_frame(spark, [prose(rng, 5_000) for _ in range(10)])
    assert max(r.score for r in toxicity.score(long, toxicity.train(docs, labels)).collect()) < 0.9


def test_factorization_machine_weighs_pairs():
    machine = toxicity.FactorizationMachine(0.5, np.array([1.0, -1.0, 0.0]), np.array([[1.0, 0], [2.0, 1], [0, 3.0]]))
    assert machine.log_odds(np.array([0, 1, 2])) == pytest.approx(0.5 + 2 + 0 + 3)


def test_secrets(spark):
    # made-up credentials
    texts = [None, "", "été PassWord = 'abc123' x", "token: abc", "AKIA" + "Z9" * 8, "AKIA12", "id " + "0f" * 12 + "g" + "a" * 23,
             'api_key="' + "d" * 24 + '"', "ghp_" + "A1" * 18]
    got = [[tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs_frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[], [], [("assign", 4, 22)], [], [("access", 0, 20)], [], [("hex", 3, 27)],
                   [("assign", 0, 33), ("hex", 9, 33)], [("code_host", 0, 40)]]


def test_secret_scan_takes_time_in_proportion(spark):
    # made-up beginnings of tokens that never end
    text = "eyJ" * 300_000 + ".eyJ"
    assert secret_scan.find_secrets(docs_frame(spark, [text, "eyJhb.eyJ" + "c" * 20 + ".x-1"])).orderBy("doc_id").collect()[1].spans[0].kind == "web_token"


def test_trigram_queries_hold_for_all_matches():
    assert secret_scan.trigram_query(r"[0-9a-f]+") == []
    assert secret_scan.trigram_query(r"ab?cde") == [frozenset({frozenset({"abc", "bcd", "cde"}), frozenset({"acd", "cde"})})]


def test_url_rules_match_brute_force(spark):
    rules = [("block", "a.org", "/"), ("allow", "a.org", "/x/"), ("block", "b.a.org", "/x"), ("allow", "org", "/x/y/z"),
             ("block", "ab.org", "/"), ("allow", "com", "")] + [("block", "many.net", f"/{i}") for i in range(20)]
    urls = [None, "", "no scheme", "http://", "http://A.org/x/1", "http://b.a.org/x/y/z?q", "https://ab.org", "http://ab.org/#/x/",
            "http://c.ab.org/x/y/zz", "http://xa.org/", "http://com", "http://many.net/17/2", "http://u.many.net/9"]
    urls += ["http://b.a.org/x/hot"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumnRenamed("url", "key")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), url_col="key")
    for r in got.collect():
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert (r.rule, r.verdict) == (best[3], best[2]), r
    assert got.count() == len(urls)


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    items = [prose(rng, 25) + ". " + prose(rng, 8) for _ in range(30)] + ["", None, "word"]
    near = items[3].replace(items[3].split()[5], "changed", 1)
    texts = [prose(rng, 400) + f" {items[0].upper()}! " + prose(rng, 100), near, items[1].split(". ")[0], prose(rng, 3000), None, ""]
    got = benchmark_leaks.find_leaks(docs_frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (1, 3)}


def test_short_items_match_only_whole_texts(spark):
    texts = docs_frame(spark, ["We walked to the end of the road.", "The end.", "the  END", "end"])
    items = spark.createDataFrame([(1, "The end."), (2, "end")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(texts, items).collect()} == {(1, 1), (2, 1)}


def test_item_index_grows_with_the_text_of_the_items():
    rng = random.Random(4)

    def size(n):
        items = [benchmark_leaks.make_item(i, " ".join(f"w{rng.randrange(3_000)}" for _ in range(30))) for i in range(n)]
        index = benchmark_leaks.ItemIndex(items)
        assert all(n in index.candidates(item.words) for n, item in enumerate(index.items[:50]))
        return sum(a.nbytes for a in vars(index).values() if isinstance(a, np.ndarray))

    assert size(4_000) < 5 * size(1_000)


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = [None, "", " ", "a  b ", "\n\n a\t\tb", "it's '<|endoftext|> x<|endoftext|>", "a" * 500, "x" * 64 + "é" * 90, "\0 漢字 😀",
             "".join(rng.choices("ab c\n.'1é-", k=4000)), prose(rng, 500),
             # letters and numbers that only the newest Unicode tables know
             "a\u0558b 1\U00011de01 \ua7cex \U0003d000é\u0558!"]
    for r in bpe.decode(bpe.encode(docs_frame(spark, texts))).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_chat_layouts_and_round_trip(spark):
    # made-up turns, some with the template's own marks
    tricky = "a <|im_end|> <\\| <\\\\| b\\n"
    assert chat.turns_of({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": None}], "score": 3}) == \
        [("user", "q"), ("assistant", "")]
    assert chat.turns_of({"instruction": "i", "input": "", "output": "o"}) == [("system", "i"), ("assistant", "o")]
    assert chat.turns_of({"conversations": [{"from": "human", "value": "q"}]}) == [("user", "q")]
    assert chat.turns_of({"unknown": 1}) == []
    assert chat.parse(chat.render("odd\nrole\\", tricky)[0]) == ("odd\nrole\\", tricky)
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, 0, None, "x")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, len(tricky))
    assert got[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256(f"user\nhi\nassistant\n{tricky}\nassistant\n\n".encode()).hexdigest()
    assert got[2].loss_chars == 0


def test_chat_layouts_side_by_side(spark):
    # made-up turns
    rows = [(1, "p", "c", None, None, None, None), (2, None, None, [("user", "q"), ("assistant", "a")], None, None, None),
            (3, None, None, None, "q", "a", None), (4, "q", None, [("user", "q"), ("assistant", "a")], None, None, "note"),
            (5, None, None, [], None, None, "note"), (6, "", "", None, "q", "a", None), (7, "p", None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, prompt string, completion string, messages array<struct<role string, content string>>, "
                                        "question string, answer string, text string").selectExpr("*", "0 AS turn")
    segments = chat.format_turns(frame)
    got = {}
    for r in segments.orderBy("conv_id", "part").collect():
        got.setdefault(r.conv_id, []).append(r.segment and chat.parse(r.segment))
    asked = [("user", "q"), ("assistant", "a")]
    assert got == {1: [("user", "p"), ("assistant", "c")], 2: asked, 3: asked, 4: asked, 5: [None], 6: asked,
                   7: [("user", "p"), ("assistant", "")]}
    assert {r.conv_id: r.n_turns for r in chat.read_back(segments).collect()} == {1: 2, 2: 2, 3: 2, 4: 2, 5: 0, 6: 2, 7: 2}
    assert chat.turns_of({"instruction": "i", "input": "x", "output": "o", "text": "i x o"}) == \
        [("system", "i"), ("user", "x"), ("assistant", "o")]


@pytest.mark.parametrize("region_rows", [8000, 60])
def test_vectors_match_brute_force(spark, region_rows):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(120, 16))
    near = base[:60] + 0.05 * rng.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:20]]))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 1), (904, base[0].tolist(), None),
           (905, [1.0], 0), (906, [2.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(spark, frame, region_rows=region_rows, shard_rows=30).collect()}
    x = vectors.unit_rows([v for _, v, _ in rows])
    linked = (x @ x.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    true = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(200)])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 905))
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (905, 906)] == [(1, 905, True), (1, 905, False)]


def test_vectors_meet_across_many_regions(spark):
    """Pairs at just over the least cosine, in one label of 100 regions."""
    rng = np.random.default_rng(5)
    x = vectors.unit_rows(rng.normal(size=(1_500, 64)))
    aside = rng.normal(size=x.shape)
    aside = vectors.unit_rows(aside - (aside * x).sum(1)[:, None] * x)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(np.concatenate([x, 0.935 * x + np.sqrt(1 - 0.935 ** 2) * aside]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    links = [r.n_links for r in vectors.near_vectors(spark, frame, region_rows=30, shard_rows=30).collect()]
    assert max(links) == 1 and sum(links) >= 0.98 * len(rows)
