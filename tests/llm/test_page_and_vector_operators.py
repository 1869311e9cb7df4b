"""Page and vector operators against brute force and round trips, on small rows made up for the tests."""

import collections
import hashlib
import io
import math
import os
import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursepulse.llm import exact_search, main_text, subword_sampling, web_archives


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 5000
    rows = [(1, "http://a/x y", long), (2, None, long), (3, "http://a", "short"), (4, "http://b", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archives.write_archives(pages, str(tmp_path)).collect()
    found = {r.page_id: r for r in web_archives.read_archives(spark.createDataFrame(archives), str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert bytes(found[i].payload) == (b"" if i == 2 else data)


def test_damaged_archives_are_noticed():
    """The records are deliberately damaged for this test."""
    good = web_archives.record_bytes("1", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert [r[2] for r in web_archives.read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    wrong = web_archives.record_bytes("1", "u", b"payload", hashlib.sha256(b"other").hexdigest(), None)
    for data in (wrong, good[:-20]):
        with pytest.raises(ValueError):
            list(web_archives.read_records(io.BytesIO(data)))


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 100)
    rng = random.Random(2)
    rows = [(i, [rng.choice((-1.0, -0.3, 0.0, 0.5, 2.0)) for _ in range(40)]) for i in range(300)]
    odd = [(900, None), (901, [math.nan] * 40), (902, [math.inf] * 40), (903, [1.0, None]), (904, [0.5]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in exact_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows + [(904, [0.5]), (905, [])]}
    expected = {}
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores)}
    assert got == expected
    assert exact_search.exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_sampled_segmentations(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], subword_sampling.VOCABULARY)
    texts = ["", None, "  two  spaces \n", "a ▁ literal▁mark", "日本語 😀 \U0010ffff", "x" * 3000, "the same text", "the same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.withColumn("piece_ids", subword_sampling.sampled_pieces(model))
    first = {r.doc_id: r for r in encoded.withColumn("decoded", subword_sampling.decoded_text(model)).collect()}
    assert [first[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    again = {r.doc_id: r.piece_ids for r in encoded.repartition(3).collect()}
    assert again == {i: r.piece_ids for i, r in first.items()}


def test_segmentations_are_drawn_by_weight():
    lattice = subword_sampling.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], subword_sampling.VOCABULARY))
    weights = {lattice.bytes_of[i]: (i, w) for i, w in zip(lattice.ids.tolist(), lattice.weights)}

    def ways(text):
        if not text:
            yield (), 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in weights:
                piece, weight = weights[text[:n]]
                yield from (((piece, *rest), weight + more) for rest, more in ways(text[n:]))

    chances = {ids: math.exp(weight) for ids, weight in ways(b" token")}
    drawn = collections.Counter(tuple(ids.tolist()) for ids in lattice.encode(["token"] * 4000, list(range(4000))))
    assert set(drawn) <= set(chances)
    for ids, chance in chances.items():
        assert abs(drawn[ids] / 4000 - chance / sum(chances.values())) < 0.03


def test_words_are_filtered_once(monkeypatch):
    """Lattices stay for later texts; forgetting them changes no draw."""
    lattice = subword_sampling.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], subword_sampling.VOCABULARY))
    filtered, filter_words = [], lattice._filter
    monkeypatch.setattr(lattice, "_filter", lambda *words: filtered.append(words) or filter_words(*words))
    texts = ["a token and another  token", "日本語 tokenisation", "token 日本語 and ▁"]
    first = [ids.tolist() for ids in lattice.encode(texts, [1, 2, 3])]
    n_filtered = len(filtered)
    assert [lattice.encode([text], [key])[0].tolist() for text, key in zip(texts, (1, 2, 3))] == first
    assert len(filtered) == n_filtered
    monkeypatch.setattr(subword_sampling, "KEPT_CHARS", 5)
    monkeypatch.setattr(subword_sampling, "FILTER_CHARS", 7)
    monkeypatch.setattr(subword_sampling, "BATCH_BYTES", 10)
    assert [ids.tolist() for ids in lattice.encode(["quite new words", *texts], [9, 1, 2, 3])][1:] == first
    assert len(filtered) > n_filtered + 1


def test_documents_are_segmented_and_decoded_in_one_python_step(spark, tmp_path):
    texts = ["", None, "two  spaces ", "▁ 日本語", "twice", "twice"]
    docs = spark.createDataFrame([(min(i, 4), t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = subword_sampling.document_pieces(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = found.collect()
    assert len(rows) == 6 and all(r.lossless and r.n_pieces == len(r.piece_ids) for r in rows)
    assert len({tuple(r.piece_ids) for r in rows if r.doc_id == 4}) == 1


def test_main_text(spark):
    """Made-up pages: one marks its article, two neighbours share their menu and footer lines."""
    template = "<div>Home</div><div>Shop</div>{}<div>All rights reserved</div>"
    rows = [
        (1, "http://a/1", "<nav>Menu</nav><article><h1>T &amp; U</h1><p>One  <b>t</b>wo<br>three</p>"
                          "<div class='comments'>Nice!</div><script>var x='<p>';</script></article><footer>f</footer>"),
        (2, "http://b/1", template.format("<p>First story</p>")), (3, "http://b/2", template.format("<p>Second</p><p>story</p>")),
        (4, "http://c/1", None), (5, None, "<p>cut off &am"), (6, "http://d", "<p>alone</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    texts = {1: "T & U One two three", 4: "", 5: "cut off &am", 6: "alone"}
    assert {i: got[i] for i in texts} == {i: (t, len(t)) for i, t in texts.items()}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_all_visible_lines_are_compared(spark):
    """Made-up pages: teasers beside the story, a notice inside main, and a quoted article."""
    teasers = "<article>Teaser one</article><article>Teaser two</article>"
    story = "<div>Home</div><main><div>We moved</div><p>{}</p></main>" + teasers
    quoted = "<div>Home</div><article><p>Quoted</p><p>{}</p></article>"
    rows = [(1, "http://a/1", story.format("First")), (2, "http://a/2", story.format("Second")),
            (3, "http://c/1", quoted.format("x")), (4, "http://c/2", quoted.format("y"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "First", 2: "Second", 3: "Quoted x", 4: "Quoted y"}


def test_copies_are_compared_with_the_nearest_page_that_differs(spark):
    """Made-up pages of one host with runs of copies."""
    texts = ["Copied", "Copied", "Copied", "Other", None, "Last", "Last"]
    pages = spark.createDataFrame([(i, f"http://b/{i}", text and f"<div>Home</div><p>{text}</p>") for i, text in enumerate(texts)],
                                  "page_id long, url string, html string")
    for parts in (1, 7):
        got = {r.page_id: r.text for r in main_text.extract_main_text(pages.repartition(parts)).collect()}
        assert got == {i: text or "" for i, text in enumerate(texts)}


@pytest.mark.parametrize("html", [
    "<head><title>T</title><body><p>Story", "<title>T</title><p>Story", "<head><meta charset=utf-8>Story",
    "<p class='ad'>Buy<p>Story", "<p class='ad'>Buy <b>now<div>Story</div>", "<ul><li class=ad>Buy<li>Story</ul>",
    "<div class='content has-sidebar'>Story</div><div class='cookie-banner'>Accept</div>",
    "<article><p>Story</p><div class='comment-list'>Nice</div><div id=comments-section>Me too</div></article>",
    "<article>Story<div class=ad-slot>Buy</div><div class='newsletter-signup'>Mail</div><article class=comment>No</article></article>",
    "<article class=social>Story</article><article class='user-comment'>Yes</article>"])
def test_hidden_elements_end_where_html_ends_them(html):
    assert [line for line, _ in main_text.page_lines(html)] == ["Story"]


def test_shared_lines_are_deleted():
    lines = lambda *middle: ["Home", "Shop", *middle, "Home", "Contact"]
    assert main_text.shared_lines(lines("a", "b"), lines("c")) == {0, 1, 4, 5}
    assert main_text.shared_lines(["x", "y"], ["y", "x"]) in ({0}, {1})


@given(st.lists(st.sampled_from("abcd"), max_size=9), st.lists(st.sampled_from("bcde"), max_size=9))
def test_shared_lines_are_a_longest_common_subsequence(lines, others):
    found = [lines[i] for i in sorted(main_text.shared_lines(lines, others))]
    in_order = lambda part, whole: all(line in whole for whole in [iter(whole)] for line in part)
    longest = max(n for n in range(len(lines) + 1) for part in combinations(lines, n) if in_order(part, others))
    assert in_order(found, others) and len(found) == longest
