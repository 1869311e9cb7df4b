"""Spelling variants in a corpus: rare words that are one edit away from a far more frequent word.

If two words differ by one edit, one half of the first stands unchanged at its end of the second. So each word
is looked up twice in an FM-index of the delimited vocabulary: from its delimiter, the exact
half narrows an interval of suffix ranks, which is then extended across the other half with one
inserted, deleted or replaced letter. The second direction uses the index of the reversed words.
Words meet only those with the same two letters at the exact end, so each task indexes a
small part of the vocabulary; large parts are split into blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.run_length_index import suffix_array
from coursepulse.llm.tables import stored

#: Runs of letters, after A-Z is lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Letters that route a word to the words it is compared with. Half of the shortest word must hold them.
END_LETTERS = 2
#: Words in an index, and words looked up together.
BLOCK_WORDS = 100_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

_DELIMITER = 1


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """(word, n) for all words of at least ``min_letters`` letters in the ``text`` of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall(lower_ascii(text)))
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    def table(counts: Counter[str]) -> pd.DataFrame:
        rows = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
        return pd.DataFrame(rows, columns=["word", "n"])

    partial = docs.where("text IS NOT NULL").select("text").mapInPandas(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of ``words`` in a row, and where each word starts in them."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return letters, np.concatenate([[0], np.cumsum([len(word) for word in words])])


class WordIndex:
    """An FM-index over words between delimiters, searched from the end of a word towards its start."""

    def __init__(self, words: list[str]):
        letters, starts = _code_points(words)
        self.alphabet = np.unique(letters)
        text = np.full(len(letters) + len(words) + 2, _DELIMITER, dtype=np.int64)
        text[-1] = 0
        self.word_starts = starts[:-1] + np.arange(len(words))
        text[np.arange(len(letters)) + np.repeat(np.arange(len(words)), np.diff(starts)) + 1] = self.encode(letters)
        self.order = suffix_array(text)
        self.before = text[self.order - 1]
        self.size = len(text)
        self.places = np.sort(self.before * self.size + np.arange(self.size))

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Symbols of ``letters``; letters that no indexed word has share one symbol that never occurs."""
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters
        return np.where(known, at + 2, len(self.alphabet) + 2)

    def extend(self, symbol: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that start with ``symbol`` followed by those of [low, high)."""
        return (np.searchsorted(self.places, symbol * self.size + low),
                np.searchsorted(self.places, symbol * self.size + high))

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, symbol) for every letter that stands before a suffix of an interval."""
        n_symbols = len(self.alphabet) + 2
        width = high - low
        wide = np.flatnonzero(width > n_symbols)
        narrow = np.flatnonzero(width <= n_symbols)
        owner = np.repeat(narrow, width[narrow])
        first = np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        rows = low[owner] + np.arange(len(owner)) - first
        keys = np.concatenate([np.unique(owner * n_symbols + self.before[rows]),
                               (wide[:, None] * n_symbols + np.arange(2, n_symbols)).ravel()])
        keys = keys[keys % n_symbols > _DELIMITER]
        return keys // n_symbols, keys % n_symbols

    def one_edit_away(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for each word that is a query with one edit before its last ``exact`` letters."""
        letters, starts = _code_points(queries)
        symbols = np.append(self.encode(letters), 0)
        query, left = np.arange(len(queries)), np.diff(starts)
        low, high = self.extend(_DELIMITER, np.zeros(len(queries), dtype=np.int64), np.full(len(queries), self.size))
        edited = (query[:0],) * 4
        found, matched = [], 0

        def letter(query, left):
            """The next letter of each query from its end, or the delimiter before its first one."""
            return np.where(left > 0, symbols[starts[query] + left - 1], _DELIMITER)

        def extended(symbol, query, left, low, high):
            low, high = self.extend(symbol, low, high)
            on = low < high
            return query[on], left[on] - 1, low[on], high[on]

        while len(query) or len(edited[0]):
            # Queries that had their edit: the rest must match exactly, up to the delimiter.
            edited = extended(letter(*edited[:2]), *edited)
            done = edited[1] < 0
            found.append((edited[0][done], np.searchsorted(self.word_starts, self.order[edited[2][done]])))
            edited = tuple(part[~done] for part in edited)
            # The others have an edit here, once their exact end is over, or go on.
            may_edit = matched >= exact[query]
            q, r, lo, hi = query[may_edit], left[may_edit], low[may_edit], high[may_edit]
            state, symbol = self._letters_before(lo, hi)
            new_low, new_high = self.extend(symbol, lo[state], hi[state])
            replaced, deleted = (r[state] > 0) & (symbol != letter(q, r)[state]), r > 0
            new = ((q[state], q[state][replaced], q[deleted]), (r[state], r[state][replaced] - 1, r[deleted] - 1),
                   (new_low, new_low[replaced], lo[deleted]), (new_high, new_high[replaced], hi[deleted]))
            edited = tuple(np.concatenate([old, *parts]) for old, parts in zip(edited, new))
            on = left > 0
            query, left, low, high = query[on], left[on], low[on], high[on]
            query, left, low, high = extended(letter(query, left), query, left, low, high)
            matched += 1
        pairs = np.unique(np.concatenate([q * len(self.word_starts) + w for q, w in found]))
        return pairs // len(self.word_starts), pairs % len(self.word_starts)


NEAR = "word string, n_near long, form_n long, form string"


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    """Per looked-up word of ``group``: how many indexed words are near it, and the most frequent of them.

    A near word that shares the whole first half is found from the front, any other from the back.
    """
    from_front = group["side"].iloc[0] == 0
    indexed = group[group["indexed"]].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    asked = group.loc[~group["indexed"], "word"].to_list()
    if not len(indexed) or not asked:
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
    words = indexed["word"].to_list()
    half = np.array([len(word) // 2 for word in asked])
    if from_front:
        query, word = WordIndex([w[::-1] for w in words]).one_edit_away([w[::-1] for w in asked], half)
    else:
        query, word = WordIndex(words).one_edit_away(asked, np.array([len(w) for w in asked]) - half)
        other = np.array([words[w][:half[q]] != asked[q][:half[q]] for q, w in zip(query, word)], dtype=bool)
        query, word = query[other], word[other]
    query, first, count = np.unique(query, return_index=True, return_counts=True)
    best = word[first]
    return pd.DataFrame({"word": [asked[q] for q in query], "n_near": count,
                         "form_n": indexed["n"].to_numpy()[best], "form": [words[b] for b in best]}, dtype=object)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``n_near``, ``form`` and ``form_n`` of each word of ``vocabulary`` (``word``, ``n``) that has near words.

    Two words are near if they differ by exactly one inserted, deleted or replaced letter. The form
    is the near word with the largest ``n``, the smallest of several.
    """
    ends = vocabulary.select("word", "n", F.posexplode(F.array(
        F.substring("word", 1, END_LETTERS), F.expr(f"right(word, {END_LETTERS})"))).alias("side", "end"))
    blocks = ends.groupBy("side", "end").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks"))
    dealt = (ends.join(blocks, ["side", "end"]).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("indexed", F.explode(F.array(F.lit(True), F.lit(False)))))
    indexed = lambda yes, no: F.when(F.col("indexed"), F.col(yes)).otherwise(F.col(no))
    found = (dealt.select("word", "n", "side", "end", "indexed", indexed("own", "other").alias("i"), indexed("other", "own").alias("j"))
             .groupBy("side", "end", "i", "j").applyInPandas(_near_words, NEAR))
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the ``form`` links of ``forms`` lead to.

    Each pass doubles the length of the links. A form is at least as frequent as its word and some factor above
    one more, so links are short and never run in circles.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = longer.drop("moved")
        if longer.where("moved").limit(1).count() == 0:
            return links


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Group the words in the ``text`` of ``docs`` with the more frequent words that they misspell.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``min_letters`` letters and
    ``min_count`` occurrences. Returns ``word``, ``form`` (its most frequent near word, null unless that is
    ``dominance`` times as frequent), ``root`` (where the forms lead in the end, or the word itself), ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words, repeated rows count again, and
    other columns are ignored. An empty table gives an empty result.
    """
    if min_letters < 2 * END_LETTERS or dominance < 2:
        raise ValueError(f"min_letters must be at least {2 * END_LETTERS} and dominance at least 2")
    vocabulary = stored(word_counts(docs, min_letters).where(F.col("n") >= min_count))
    misspelt = F.col("form_n") >= dominance * F.col("n")
    near = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(misspelt, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(misspelt, F.col("form_n")).alias("form_n")))
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
