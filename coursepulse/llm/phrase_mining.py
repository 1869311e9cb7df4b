"""Collocations: phrases whose words occur together far more often than apart, ranked per language.

Nearly all word sequences of a corpus are rare. So a first pass counts words and phrases by hash, in slots that are
dealt over the cluster: a slot's count is never below that of a phrase in it, so slots below the limit rule phrases
out, and no frequent phrase is lost. Tasks send only the slots that they met, so there can be billions, and only the
frequent ones take room in the table that every task gets. The second pass counts what is left exactly.

The frequent phrases are dealt by their first words. Each part is built into a weighted automaton of its
sorted phrases, in which the parts of the candidates are looked up.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.count_transducer import CountTransducer
from coursepulse.llm.tables import read_table, stored
from coursepulse.llm.text_hashes import mix, running_hash, substring_hashes

MAX_WORDS = 4
#: Slots by which phrases are counted to rule out the rare ones, and slices that they are dealt in.
SLOTS = 1 << 32
SLICES = 1024
#: Bits of the table of frequent slots; neighbouring slots share a bit.
TABLE_BITS = 1 << 28
#: Words and phrases that a task counts by slot before it passes them on.
COUNTED_SLOTS = 8_000_000
#: Text that is analysed at once, cut between pieces.
CHUNK_BYTES = 1 << 20
#: Different phrases that a task counts before it passes them on.
COUNTED_PHRASES = 500_000
#: Phrases in one automaton, on average.
PHRASES_PER_PART = 50_000
UNKNOWN_LANGUAGE = "und"

_BLANKS = re.compile(rb"[ \t]+")
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """(language, text) of documents joined by line ends, with A-Z lower-cased and blanks reduced to one space."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            waiting, size = [], 0
            for text in texts:
                data = _BLANKS.sub(b" ", text.encode("utf-8", "surrogatepass").lower())
                while len(data) > 2 * CHUNK_BYTES:
                    end = re.compile(rb"[.,;:!?\n\v\f\r]").search(data, CHUNK_BYTES)
                    if not end:
                        break
                    yield lang, data[:end.end()]
                    data = data[end.end():]
                waiting.append(data)
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield lang, b"\n".join(waiting)
                    waiting, size = [], 0
            if waiting:
                yield lang, b"\n".join(waiting)


def _phrase_slots(lang: str, data: bytes) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Start and end of every word of ``data``, and by phrase length the first words and slots of its phrases."""
    symbols = np.frombuffer(data, dtype=np.uint8)
    ends = _ENDS[symbols]
    edges = np.flatnonzero(np.diff((~ends & (symbols != 32)).view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    piece = np.cumsum(ends)[start]
    language = np.frombuffer(lang.encode(), dtype=np.uint8)
    words = substring_hashes(running_hash(symbols), start, end) + mix(
        substring_hashes(running_hash(language), np.array([0]), np.array([len(language)])))
    shift = np.uint64(64 - (SLOTS.bit_length() - 1))
    first, hashes, phrases = np.arange(len(words)), mix(words), []
    for length in range(1, MAX_WORDS + 1):
        phrases.append((first, (hashes >> shift).astype(np.uint32)))
        goes_on = first + length < len(words)
        goes_on[goes_on] = piece[first[goes_on] + length] == piece[first[goes_on]]
        first = first[goes_on]
        hashes = mix(hashes[goes_on] * _FACTOR + words[first + length])
    return start, end, phrases


def _slot_counts(at_least: int):
    """Counts of the slots that occur, by slice, none above ``at_least`` as more doesn't matter.

    A slot is sent as its last two bytes; ``blocks`` has the number of slots that share the others.
    """
    width = SLOTS // SLICES

    def rows(waiting: list[np.ndarray]) -> pd.DataFrame:
        slots, counts = np.unique(np.concatenate(waiting), return_counts=True)
        counts = np.minimum(counts, at_least).astype(np.uint8)
        edges = np.searchsorted(slots, np.arange(1, SLICES, dtype=np.uint32) * np.uint32(width))
        parts = zip(np.split(slots % np.uint32(width), edges), np.split(counts, edges))
        return pd.DataFrame([(number, np.bincount(part >> 16).astype(np.uint32).tobytes(), part.astype(np.uint16).tobytes(),
                              own.tobytes()) for number, (part, own) in enumerate(parts) if len(part)],
                            columns=["slice", "blocks", "slots", "counts"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for lang, data in _chunks(batches):
            for _, slots in _phrase_slots(lang, data)[2]:
                waiting.append(slots)
                size += len(slots)
            if size >= COUNTED_SLOTS:
                yield rows(waiting)
                waiting, size = [], 0
        if size:
            yield rows(waiting)
    return count


def _slots_per_bit() -> int:
    return max(1, SLOTS // TABLE_BITS)


def _frequent_slots(at_least: int):
    """The part of the table for each slice: whether counts add up to ``at_least``. Slices come together, in order."""
    def bits(number: int, total: np.ndarray) -> pd.DataFrame:
        frequent = (total >= at_least).reshape(-1, _slots_per_bit()).any(axis=1)
        return pd.DataFrame({"slice": [number], "bits": [np.packbits(frequent).tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            for number, blocks, ends, counts in zip(batch["slice"], batch["blocks"], batch["slots"], batch["counts"]):
                if number != current:
                    if current is not None:
                        yield bits(current, total)
                    current, total = number, np.zeros(SLOTS // SLICES, dtype=np.uint16)
                sizes = np.frombuffer(blocks, dtype=np.uint32)
                slots = np.repeat(np.arange(len(sizes)) << 16, sizes) + np.frombuffer(ends, dtype=np.uint16)
                total[slots] = np.minimum(total[slots] + np.frombuffer(counts, dtype=np.uint8), at_least)
        if current is not None:
            yield bits(current, total)
    return add


def _phrases(lang: str, data: bytes, table: np.ndarray) -> tuple[int, Iterable[bytes]]:
    """How many words ``data`` has, and every occurrence of a word or phrase that may be frequent."""
    start, end, phrases = _phrase_slots(lang, data)
    wanted = []
    for length, (first, slots) in enumerate(phrases):
        bit = slots // np.uint32(_slots_per_bit())
        wanted.append((first[(table[bit >> 3] << (bit & 7).astype(np.uint8)) & 128 > 0], length))
    return len(start), itertools.chain.from_iterable(
        map(data.__getitem__, map(slice, start[first].tolist(), end[first + length].tolist())) for first, length in wanted)


def phrase_counts(docs: DataFrame, at_least: int) -> DataFrame:
    """(lang, phrase, n) for the words and phrases that occur ``at_least`` times, and the empty phrase: all words.

    Each task sends its counts as sorted shards, one per range; a range holds the phrases of some first words.
    """
    spark = docs.sparkSession
    slots = (docs.mapInPandas(_slot_counts(at_least), "slice int, blocks binary, slots binary, counts binary").repartition("slice")
             .sortWithinPartitions("slice").mapInPandas(_frequent_slots(at_least), "slice int, bits binary"))
    # The table's size is fixed: 32 megabytes in all.
    bits = {row["slice"]: row["bits"] for row in slots.collect()}
    nothing = bytes(SLOTS // _slots_per_bit() // SLICES // 8)
    shared = spark.sparkContext.broadcast(b"".join(bits.get(i, nothing) for i in range(SLICES)))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.frombuffer(shared.value, dtype=np.uint8)
        counts: dict[str, Counter[bytes]] = {}
        for lang, data in _chunks(batches):
            own = counts.setdefault(lang, Counter())
            n_words, phrases = _phrases(lang, data, table)
            own.update(phrases)
            own[b""] += n_words
            if sum(map(len, counts.values())) >= COUNTED_PHRASES:
                yield from shards(counts)
                counts = {}
        yield from shards(counts)

    def shards(counts: dict[str, Counter[bytes]]) -> Iterator[pd.DataFrame]:
        for lang, own in counts.items():
            ranges: dict[int, list[bytes]] = {}
            for phrase in sorted(own):
                ranges.setdefault(zlib.crc32(b" ".join(phrase.split(b" ", 2)[:2])) % n_ranges, []).append(phrase)
            yield pd.DataFrame([(number, lang, b"\n".join(part), np.array([own[p] for p in part]).tobytes())
                                for number, part in ranges.items()], columns=["range", "lang", "phrases", "counts"])

    def union(range_shards: pd.DataFrame) -> pd.DataFrame:
        """The phrases of all shards of a range with their counts added up, those that are frequent."""
        total: dict[str, Counter[bytes]] = {}
        for lang, phrases, counts in zip(range_shards["lang"], range_shards["phrases"], range_shards["counts"]):
            own = total.setdefault(lang, Counter())
            for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, dtype=np.int64).tolist()):
                own[phrase] += n
        return pd.DataFrame([(lang, phrase.decode("utf-8", "replace"), n) for lang, own in total.items()
                             for phrase, n in own.items() if n >= at_least or not phrase],
                            columns=["lang", "phrase", "n"], dtype=object)

    return (docs.mapInPandas(count, "range int, lang string, phrases binary, counts binary")
            .groupBy("range").applyInPandas(union, "lang string, phrase string, n long"))


def _look_up(key: tuple, counted: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """The counts of the ``wanted`` parts, from an automaton of the ``counted`` phrases."""
    split = lambda rows: [[lang, *part.split(" ")] for lang, part in zip(rows["lang"], rows["part"])]
    counts = CountTransducer(sorted(zip(split(counted), counted["n"])))
    return pd.DataFrame({"lang": wanted["lang"], "phrase": wanted["phrase"], "cut": wanted["cut"], "side": wanted["side"],
                         "n": [counts[words] for words in split(wanted)]})


def _with_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates`` with ``l``, ``r`` and ``score`` of their lowest-scoring cut, the first of several."""
    words = F.split("phrase", " ")
    parts = candidates.select("lang", "phrase", words.alias("words"), F.explode(
        F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")).select(
        "lang", "phrase", "cut", F.posexplode(F.array(
            F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "),
            F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))).alias("side", "part"))
    n_parts = counts.count() // PHRASES_PER_PART + 1
    # Both sides come from one table; new names for their columns keep Spark from mixing them up.
    dealt = lambda rows: rows.select(*[F.col(c).alias(c) for c in rows.columns], F.pmod(
        F.xxhash64("lang", F.substring_index("part", " ", 2)), F.lit(n_parts)).alias("deal"))
    found = (dealt(counts.withColumnRenamed("phrase", "part")).groupBy("deal").cogroup(dealt(parts).groupBy("deal"))
             .applyInPandas(_look_up, "lang string, phrase string, cut int, side int, n long"))
    side = lambda number: F.max(F.when(F.col("side") == number, F.col("n")))
    cuts = found.groupBy("lang", "phrase", "cut").agg(side(0).alias("l"), side(1).alias("r")).join(candidates, ["lang", "phrase"])
    # Decimals, as the product can exceed 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    return lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def _inside_longer(candidates: DataFrame, share: int) -> DataFrame:
    """(lang, phrase) of the parts that occur in at least ``share`` percent within one longer candidate."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    parts = (candidates.where(size > 2).select("lang", "a", words.alias("words"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    return parts.join(candidates, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * share).select("lang", "phrase")


def collocations(docs: DataFrame, at_least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each ``lang`` in the ``text`` of ``docs``.

    Texts are split into pieces at punctuation and line ends, and pieces into words, with A-Z lower-cased.
    Candidates are phrases of two to four words that occur ``at_least`` times. A phrase is as strong as the weakest way to
    cut it in two: 2,000,000 times its count ``a`` by the sum of the counts ``l`` and ``r`` of both parts, rounded
    down. Phrases that occur in ``share`` percent or more of cases within one longer candidate are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, by score, count and phrase.

    Null and empty texts have no words; a null ``lang`` is ``und``. Repeated rows count again, other columns
    are ignored, and an empty table gives an empty result. ``at_least`` is 255 at most.
    """
    if not 1 <= at_least <= 255:
        raise ValueError("at_least must lie between 1 and 255")
    docs = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    counts = stored(phrase_counts(docs, at_least))
    phrases = counts.where("phrase != ''")
    candidates = phrases.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    kept = candidates.join(_inside_longer(candidates, share), ["lang", "phrase"], "left_anti")
    totals = counts.where("phrase = ''").select("lang", "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_with_scores(kept, phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
