"""Collocations against counting all phrases, on texts made up for the tests."""

import collections
import random
import re

import pandas as pd
import pytest

from coursepulse.llm import phrase_mining
from coursepulse.llm.count_transducer import CountTransducer


def expected(rows, at_least, top):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= at_least}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]}
    by_lang = collections.defaultdict(list)
    for p in candidates.keys() - inside:
        lang, words, a = p[0], p[1:], f[p]
        cuts = [(2_000_000 * a // (f[(lang, *words[:k])] + f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        by_lang[lang].append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -score) for lang, found in by_lang.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "the", "A", "é", "日本", "x-y", "city", "of", "and"]
    texts = [(rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\v"]) for w in
                                                       rng.choices(words, [9, 1, 9, 8, 3, 2, 1, 4, 5, 5], k=rng.randint(1, 90))))
             for _ in range(60)]
    return [*texts, *texts[:5], ("en", "new york city " * 40), ("en", None), ("en", ""), (None, " .\n"), ("de", "word")]


@pytest.mark.parametrize("slots", [1 << 24, 16])
def test_equals_counting_all_phrases(spark, monkeypatch, rows, slots):
    """With 16 slots the table is full and rules nothing out."""
    monkeypatch.setattr(phrase_mining, "SLOTS", slots)
    monkeypatch.setattr(phrase_mining, "SLICES", 2)
    monkeypatch.setattr(phrase_mining, "PHRASES_PER_PART", 20)
    monkeypatch.setattr(phrase_mining, "CHUNK_BYTES", 100)
    docs = spark.createDataFrame([(*row, 7, 8) for row in rows], "lang string, text string, n int, phrase int")
    got = sorted(map(tuple, phrase_mining.collocations(docs, at_least=5, top=40).collect()))
    assert got == expected(rows, 5, 40) and len(got) > 80


def test_texts_send_only_the_slots_that_they_meet():
    """So there can be far more slots than a task could hold, and large corpora do not fill them."""
    docs = pd.DataFrame({"lang": ["en"] * 3, "text": ["new york city", "new york", ""]})
    sent = pd.concat(phrase_mining._slot_counts(30)(iter([docs])))
    assert sum(len(counts) for counts in sent["counts"]) == 6
    assert sent[["blocks", "slots", "counts"]].map(len).to_numpy().sum() < 10_000 and phrase_mining.SLOTS >= 1 << 32


def test_no_documents(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_transducer_shares_equal_endings():
    phrases = [("a b", 3), ("a b x", 2), ("a b x y", 1), ("b", 9), ("c b", 3), ("c b x", 2), ("c b x y", 1)]
    counts = CountTransducer((phrase.split(), n) for phrase, n in phrases)
    assert [counts[phrase.split()] for phrase, _ in phrases] == [n for _, n in phrases]
    assert [counts[words] for words in (["a"], ["x"], ["a", "b", "x", "y", "z"])] == [0, 0, 0]
    assert counts.root.arcs["a"][1] is counts.root.arcs["c"][1]
