"""Phrase scores against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loanlens.llm.phrases import phrase_scores
from tests.llm.test_operators import WORDS


def count_everything(rows, least, top):
    counts, totals, out = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 1, len(w) + 1)
              if j - i < len(w) and a == counts[lang, w[i:j]]}
    for (lang, w), a in frequent.items():
        if (lang, w) not in inside:
            n = totals[lang]
            score, k = min((1000 * a * n // (counts[lang, w[:k]] * counts[lang, w[k:]]), k) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]], n))
    return sorted((lang, rank, p.decode(), -a, le, r, n, -s) for lang, found in out.items()
                  for rank, (s, a, p, le, r, n) in enumerate(sorted(found)[:top], 1))


def test_phrases_match_full_counts(spark, tmp_path):
    rng = random.Random(1)
    common = WORDS[:12] + ["Été", "x" * 70]
    texts = [rng.choice([" ", "\t", "  ", ", ", ".\n", " ! "]).join(rng.choices(common, k=rng.randrange(60))) for _ in range(150)]
    texts += ["new york city hall, again and again and again and again"] * 9 + [None, "", " \n.", "one", "new york " * 400]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({c: F.lit("x") for c in ("phrase", "words", "n")})
    got = phrase_scores(spark, docs.repartition(5), f"{tmp_path}/counts", min_count=6, top=40)
    assert sorted(map(tuple, got.collect())) == count_everything(rows, 6, 40)


def test_phrases_of_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrase_scores(spark, docs, f"{tmp_path}/counts").count() == 0
