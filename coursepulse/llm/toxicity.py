"""Toxicity scores from a weighted grammar of word patterns.

Five small transducers follow whether a clause has insulted, threatened, named a target, negated or
reported somebody's speech. They are composed into one machine, and the state in which a clause ends tells
what it means: an insult counts in any clause, a threat only with a target. The meaning's weight scales the
clause's chance to be toxic. Insults (whole words and word beginnings) and all weights are learned from
labelled documents. A document's score is the chance that at least one clause is toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.columns import let
from coursepulse.llm.tables import read_table, stored

#: The grammar is fitted on at most this many labelled documents, chosen by the hash of their id.
MAX_TRAINING_DOCS = 20_000
#: Shortest and longest learned word beginning.
PREFIX_LENGTHS = (3, 10)
#: An insult's documents must be toxic in at least this share.
PURITY = 0.9
#: Chance findings are kept out: the evidence (in nats) must exceed the log of the candidates by this.
MARGIN = 4.0

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")

#: Function words of English, German, French and Spanish by what they do in a clause.
TARGETS = frozenset("you your he she they them him her du dich dir dein ihr euch er sie tu toi te ton vous il elle "
                    "ils elles tú te ti usted ustedes él ella ellos ellas".split())
NEGATIONS = frozenset("not no never neither nor nicht kein keine keinen nie niemals ne pas jamais aucun no nunca "
                      "jamás ningún ninguna".split())
REPORTS = frozenset("said says called reported wrote quoted sagte sagt nannte schrieb dit disait appelé écrit dijo "
                    "dice llamó escribió".split())
THREATS = frozenset("kill hurt destroy murder beat töten umbringen verletzen vernichten tuer frapper détruire matar "
                    "golpear destruir".split())

#: Classes of words. The transducer of each class but the last adds its bit to a composed state.
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
#: Share of toxic clauses assumed in each context before any label is seen, and the assumption's weight in documents.
PRIOR = {"plain": 1.0, "targeted": 1.0, "negated": 0.6, "reported": 0.6}
PRIOR_DOCS = 5
THREAT_CHANCE = 0.6


def _switch(on: int) -> dict[tuple[int, int], int]:
    """A two-state transducer that turns on at a word of class ``on`` and stays on to the clause's end."""
    return {(state, word): int(state or word == on) for state in (0, 1) for word in range(6)}


def _compose(parts: list[dict[tuple[int, int], int]]) -> dict[tuple[int, int], int]:
    """The product of two-state transducers; a state has one bit for each."""
    return {(state, word): sum(part[state >> bit & 1, word] << bit for bit, part in enumerate(parts))
            for state in range(1 << len(parts)) for word in range(6)}


def _meaning(state: int) -> tuple[str, str] | None:
    """(what, context) of a clause that ends in ``state``, or None if it neither insults nor threatens anybody."""
    on = {word for word in range(OTHER) if state >> word & 1}
    context = ("reported" if REPORT in on else "negated" if NEGATION in on else "targeted" if TARGET in on else "plain")
    return ("insult", context) if INSULT in on else ("threat", context) if {THREAT, TARGET} <= on else None


ARCS = _compose([_switch(word) for word in range(OTHER)])
MEANINGS = [_meaning(state) for state in range(1 << OTHER)]


@dataclass
class Grammar:
    """Learned weights: insult -> chance that its documents are toxic, meaning of a clause -> factor."""

    insults: dict[str, float]
    factors: dict[tuple[str, str], float] = field(
        default_factory=lambda: {meaning: PRIOR[meaning[1]] for meaning in filter(None, MEANINGS)})
    background: float = 0.01

    def insult_chance(self, word: str) -> float:
        """The chance of the word's strongest entry; ``word$`` is the whole word."""
        keys = [word[:n] for n in range(PREFIX_LENGTHS[0], min(len(word), PREFIX_LENGTHS[1]) + 1)]
        return max((self.insults.get(key, 0.0) for key in [*keys, word + "$"]), default=0.0)

    def clauses(self, text: str) -> Iterator[tuple[tuple[str, str], float]]:
        """(meaning, chance) of every clause of the lower-cased text that insults or threatens."""
        for clause in CLAUSE_END.split(text):
            state, strongest = 0, 0.0
            for word in WORD.findall(clause):
                insult = self.insult_chance(word)
                strongest = max(strongest, insult)
                kind = (INSULT if insult else THREAT if word in THREATS else TARGET if word in TARGETS
                        else NEGATION if word in NEGATIONS else REPORT if word in REPORTS else OTHER)
                state = ARCS[state, kind]
            meaning = MEANINGS[state]
            if meaning:
                yield meaning, strongest or THREAT_CHANCE

    def score(self, text: str) -> float:
        clean = 1.0 - self.background
        for meaning, chance in self.clauses(text):
            clean *= 1.0 - min(self.factors[meaning], 1.0) * chance
        return 1.0 - clean


def _suspects(grammar: Grammar, texts: pd.Series) -> Iterator[str | None]:
    """Each text lower-cased, or None if no word of it can start an insult or threat."""
    harmless: set[str] = set()
    for text in texts:
        lower = text.lower()
        new = set(WORD.findall(lower)) - harmless
        bad = {word for word in new if word in THREATS or grammar.insult_chance(word)}
        if len(harmless) > 1_000_000:
            harmless.clear()
        harmless |= new - bad
        yield lower if bad else None


def _keys(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    low, high = PREFIX_LENGTHS
    return {word[:n] for word in words for n in range(low, min(len(word), high) + 1)} | {w + "$" for w in words}


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents of ``labelled`` (``text``, ``toxic``).

    All that pass the evidence test are kept; their number is bounded by the size of ``labelled``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(_keys(text))
        # What no toxic document of this task has can't count for it, but may count against another task's finding.
        keys = [*toxic, *(key for key in clean if key not in toxic)]
        for i in range(0, len(keys), 100_000):
            part = keys[i:i + 100_000]
            yield pd.DataFrame({"key": part, "toxic": [toxic[k] for k in part], "clean": [clean[k] for k in part]})

    totals = {bool(row["toxic"]): row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return {}
    base = totals[True] / sum(totals.values())
    counts = (labelled.mapInPandas(count, "key string, toxic long, clean long")
              .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 3"))
    n = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (n * F.lit(base)))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * F.lit(1 - base)))).otherwise(0.0))
    counts = stored(counts.withColumn("evidence", evidence).where(F.col("toxic") >= PURITY * n))
    threshold = math.log(max(counts.count(), 1)) + MARGIN
    found = counts.where(F.col("evidence") > threshold).collect()
    return {row["key"]: (row["toxic"] + 0.5) / (row["toxic"] + row["clean"] + 1) for row in found}


def fit_grammar(labelled: DataFrame) -> Grammar:
    """Learn insults, the weight of each meaning and the background rate from ``labelled`` (``text``, ``toxic``).

    A meaning's weight comes from the documents whose suspicious clauses all have it.
    """
    grammar = Grammar(learn_insults(labelled))

    def meanings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({" ".join(meaning) for meaning, _ in grammar.clauses(text)}) if text else []
                     for text in _suspects(grammar, batch["text"])]
            yield pd.DataFrame({"meanings": ["+".join(m) for m in found], "toxic": batch["toxic"].astype("int64")})

    seen = {row["meanings"]: (row["toxic"], row["n"])
            for row in labelled.mapInPandas(meanings, "meanings string, toxic long")
            .groupBy("meanings").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    for meaning, prior in grammar.factors.items():
        toxic, n = seen.get(" ".join(meaning), (0, 0))
        grammar.factors[meaning] = (toxic + PRIOR_DOCS * prior) / (n + PRIOR_DOCS)
    toxic, n = seen.get("", (0, 0))
    grammar.background = min(0.45, (toxic + 0.01) / (n + 1))
    return grammar


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``docs``, reading only its ``text``.

    Null and empty texts get the background rate. All rows and columns are kept; a column named
    ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.score(text) if text else grammar.background
                             for text in _suspects(grammar, texts)], dtype="float64")

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing (one in five, by its id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_docs`` labelled documents that aren't held out.

    Documents without a label, and labels without a document or with a null value, are left out.
    Of copies, exact or near, mostly one is kept: equal smallest hashes of three-word runs mark
    them. Otherwise the rare words of a much-copied toxic text would look like insults.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    signature = let(F.split(F.lower("text"), r"\s+"), lambda words: F.when(
        F.size(words) < 3, F.xxhash64(words)).otherwise(F.array_min(F.transform(
            F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.slice(words, i, 3))))))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").groupBy(signature.alias("signature"))
            .agg(F.min_by(F.struct("text", (F.col("toxic") > 0).alias("toxic")), "doc_id").alias("first"))
            .select("first.text", "first.toxic"))


def fitted_on(spark: SparkSession, tables_dir: str) -> Grammar:
    """The grammar learned from the ``labels`` and ``documents`` tables of a folder."""
    return fit_grammar(stored(training_sample(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "labels"))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and prediction for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(docs, fitted_on(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
