"""Document operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest

from coursepulse.llm import near_duplicates, packing, quality_rules, repeated_passages, sharding, toxicity
from coursepulse.llm.run_length_index import repeated_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, score string"


def made_up_words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeats inside a text, and odd rows."""
    base, passage = made_up_words(1, 300), " ".join(made_up_words(2, 90))
    edited = [base[:k] + ["edit"] + base[k + 1:] for k in (20, 150, 280)]
    texts = [" ".join(base), " ".join(base), *map(" ".join, edited), f"{' '.join(made_up_words(3, 50))} {passage} end",
             f"start {passage}\n{' '.join(made_up_words(4, 80))}", "same line here\n" * 60, "A b C d E", "a B c D e",
             "a b c", "", None, " \n\t ", "x" * 2000, "#$% " * 30, " a  b"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, rows):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    ledger = quality_rules.quality_ledger(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {i: expected(t) for i, t in rows}
    alone = {r.rule: r.n_only_by_this_rule for r in quality_rules.policy_ablation(ledger, "v1").collect()}
    assert set(alone) == set(quality_rules.POLICIES["v1"]) and alone["too_few_words"] >= 6


def test_near_duplicates(docs, rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in
           near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_edited_copies_that_only_resemble_their_original_form_one_group(spark):
    """Made-up copies, each with ten edited words of its own: two of them are less than 75 % alike."""
    base, rng = made_up_words(5, 400), random.Random(6)
    copies = []
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(10, 390), 10):
            words[place] = f"edit{i}at{place}"
        copies.append((i, " ".join(words)))
    docs = spark.createDataFrame([*copies, (300, " ".join(base)), (301, " ".join(made_up_words(7, 400)))],
                                 "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict.fromkeys(range(301), 0) | {301: 301}


@pytest.mark.parametrize("block_shingles", [1 << 18, 5000])
def test_copies_of_edited_copies_join_the_group_of_their_original(spark, monkeypatch, block_shingles):
    """Made-up texts: each second copy is 75 % alike with one first copy only, not with the original."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    base, rng, texts = made_up_words(8, 400), random.Random(9), []
    for i in range(100):
        words, places = list(base), rng.sample(range(5, 395, 6), 16)
        for part in places[:8], places[8:]:
            for place in part:
                words[place] = f"edit{i}at{place}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate([" ".join(base), *texts])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict.fromkeys(range(201), 0)


@pytest.mark.parametrize("max_indexed, size", [(300, 400), (1, 400), (3, 61)])
def test_repeated_passages(spark, rows, monkeypatch, max_indexed, size):
    monkeypatch.setattr(repeated_passages, "MAX_INDEXED", max_indexed)
    passage = " ".join(made_up_words(10, 90))
    rows = rows + [(100 + i, f"{' '.join(made_up_words(20 + i, 30))} {passage[i % 7:]} {' '.join(made_up_words(50 + i, 30))}")
                   for i in range(20)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, spans string, row_key string")
    data = {i: (t or "").encode() for i, t in rows}
    seen = collections.Counter(d[i:i + size] for d in data.values() for i in range(len(d) - size + 1))
    expected = {}
    for doc, d in data.items():
        gone = {j for i in range(len(d) - size + 1) if seen[d[i:i + size]] > 1 for j in range(i, i + size)}
        expected[doc] = (bytes(b for j, b in enumerate(d) if j not in gone), len(gone),
                         sum(j - 1 not in gone for j in gone))
    got = {r.doc_id: (bytes(r.passages.kept), r.passages.n_removed, r.passages.n_spans)
           for r in repeated_passages.remove_repeated_passages(docs, size).collect()}
    assert got == expected and sum(n > 0 for _, n, _ in got.values()) >= 6


def test_repeated_starts():
    rng = np.random.default_rng(3)
    for _ in range(100):
        symbols = np.append(rng.integers(0, 3, rng.integers(1, 50)), 7)
        for length in (1, 3, 6):
            parts = [tuple(symbols[i:i + length]) for i in range(len(symbols))]
            count = collections.Counter(p for p in parts if len(p) == length)
            assert list(repeated_starts(symbols, length)) == [count[p] > 1 for p in parts]


def test_packing(spark, rows):
    from tokenizers import Tokenizer
    import os
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = rows + [(90, "a <|endoftext|><|endoftext|> b<|endoftext|"), (91, "<|endoftext|>")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=256).collect()
    for i, text in rows:
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own, at = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start), 0
        for p in own:
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 256


def test_packing_balances_cost():
    pieces = packing.pack_lengths([500, 500] + [10] * 100, capacity=1000)
    assert len({p[3] for p in pieces if p[2] == 500}) == 2


def test_shards_fit_and_share_no_key(docs, rows):
    shards = sharding.assign_shards(docs, 3000).collect()
    assert sorted(r.doc_id for r in shards) == [i for i, _ in rows]
    sizes = collections.Counter()
    for r in shards:
        assert r.n_bytes == len((rows[r.doc_id][1] or "").encode())
        sizes[r.shard] += r.n_bytes
    assert all(r.shard_bytes == sizes[r.shard] <= 3000 for r in shards) and len(sizes) > 2
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_toxicity_learns_insults_and_contexts(spark):
    """Made-up insults ("zorg" and words beginning with "blix") among made-up words."""
    rng, rows = random.Random(5), []
    for i in range(600):
        words = made_up_words(i, 30)
        if i % 4 == 0:
            words[rng.randrange(30)] = "Zorg!" if i % 8 else f"blix{made_up_words(i + 9999, 1)[0]}"
        rows.append((i, " ".join(words), i % 4 == 0))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    grammar = toxicity.fit_grammar(labelled)
    assert grammar.score("you zorg") > 0.5 > grammar.score("a fine day")
    assert grammar.score("they blixabc") > 0.5
    assert grammar.score("you are not a zorg") < grammar.score("you are a zorg")
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "zorg")], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_documents(odd, grammar).collect()]
    assert scores[0] == scores[1] < 0.5 < scores[2]


def test_clauses_end_in_the_state_of_their_meaning():
    """Against a scorer that looks at whole sets of words; "zorg" and "blixa" are made-up insults."""
    grammar = toxicity.Grammar({"zorg$": 0.9, "blix": 0.7}, background=0.02)
    for place, meaning in enumerate(grammar.factors):
        grammar.factors[meaning] = 0.3 + 0.05 * place

    def expected(text):
        clean = 0.98
        for words in (set(re.findall(r"\w+", clause)) for clause in re.split("[.!]", text)):
            context = ("reported" if words & toxicity.REPORTS else "negated" if words & toxicity.NEGATIONS
                       else "targeted" if words & toxicity.TARGETS else "plain")
            if words & {"zorg", "blixa"}:
                clean *= 1 - grammar.factors["insult", context] * (0.9 if "zorg" in words else 0.7)
            elif words & toxicity.THREATS and words & toxicity.TARGETS:
                clean *= 1 - grammar.factors["threat", context] * toxicity.THREAT_CHANCE
        return 1 - clean

    rng = random.Random(11)
    for _ in range(500):
        text = " ".join(rng.choices("zorg blixa kill you not said . ! the day is zorgs".split(), k=rng.randint(0, 12)))
        assert grammar.score(text) == pytest.approx(expected(text)), text
    found = [[meaning for meaning, _ in grammar.clauses(text)] for text in
             ("you are a zorg", "a zorg", "he said zorg", "not a zorg", "we kill you", "we kill time")]
    assert found == [[("insult", "targeted")], [("insult", "plain")], [("insult", "reported")], [("insult", "negated")],
                     [("threat", "targeted")], []]


def test_toxicity_of_documents_whose_labels_were_not_learned(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = toxicity.document_toxicity(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert all(r.predicted == (r.score >= 0.5) for r in found)
    tested = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert len(tested) > 50 and sum(tested) > 0.9 * len(tested)


def test_no_rows(no_docs):
    assert quality_rules.quality_ledger(no_docs).count() == 0
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert packing.pack_documents(no_docs).count() == 0
    assert sharding.assign_shards(no_docs).count() == 0
    assert toxicity.score_documents(no_docs, toxicity.fit_grammar(
        no_docs.selectExpr("text", "false as toxic"))).count() == 0
