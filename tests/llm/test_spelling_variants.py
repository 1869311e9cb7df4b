"""Spelling variants against comparing all words, on texts made up for the tests."""

import collections
import random
import re

import pytest

from coursepulse.llm import spelling_variants as variants


def _is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[p + 1:] == b[p + 1:] or a[p + 1:] == b[p:] or a[p:] == b[p + 1:]


def _expected(texts):
    words = collections.Counter(w for t in texts for w in re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in words.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _is_near(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


@pytest.mark.parametrize("block_words", [100_000, 7])
def test_equals_comparing_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(variants, "BLOCK_WORDS", block_words)
    rng = random.Random(4)
    texts = ["ababab " * 9 + "ÀÉ×ab " * 3 + "Straße straße STRAße strasse strasse strasse", "", None, " .,\n",
             "x" * 3000 + " " + "x" * 3001, "x" * 3000 + "-" + "x" * 3001, "X" * 3000 + "1" + "x" * 3001, "same same",
             "chain " * 3 + "chains " * 6 + "chaines " * 12 + "chainées " * 24]
    words = ["".join(rng.choices("abcé", k=rng.randint(3, 8))) for _ in range(400)]
    texts += [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=200)) for _ in range(60)]
    texts += texts[-2:]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(docs).collect()}
    expected = _expected(texts)
    assert got == expected
    assert got["chain"] == ("chains", "chainées", 3, 1, 6) and len(got) > 100


def test_no_documents(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
