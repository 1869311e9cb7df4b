"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one
failure bit per rule; a policy is a set of rules, so applying another policy, or asking what
a rule contributes to it, only takes bitwise operations on the stored ledger. Everything here
is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.columns import let
from coursepulse.llm.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule name -> condition on the measurements m under which a document fails. The position is the bit.
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 20 * m["n_symbols"] > m["word_chars"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "stuttering_words": lambda m: 10 * m["n_stutter_words"] > 3 * m["n_words"],
}

#: Policy version -> the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines", "stuttering_words"),
}


def _repeat_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the same text."""

    def covered(ordered: Column) -> Column:
        hash_at = lambda i: F.get(ordered, i)["window"]
        repeated = F.filter(ordered, lambda w, i: F.coalesce(
            (w["window"] == hash_at(i - 1)) | (w["window"] == hash_at(i + 1)),
            w["window"] == hash_at(i - 1), w["window"] == hash_at(i + 1), F.lit(False)))
        starts = F.sort_array(F.transform(repeated, lambda w: w["start"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, start: F.struct((s["n"] + F.least(F.lit(WINDOW), start - s["last"])).alias("n"),
                                      start.alias("last")),
            lambda s: s["n"])

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(0)


def _word_measures(words: Column) -> Column:
    stutter = F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False))))
    return F.struct(F.size(words).alias("n_words"), _repeat_words(words).alias("n_repeat_words"),
                    stutter.alias("n_stutter_words"))


def with_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``ledger``: the measurements of its ``text`` and ``failed_rules``.

    All rows and columns are kept; a column named ``ledger`` is replaced. Null and empty texts
    measure zero everywhere, so they fail ``too_few_words``. Bit i of ``failed_rules`` is set if the i-th
    entry of ``RULES`` fails. 8-word windows are compared by 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    measured = F.struct(
        let(words, _word_measures).alias("words"),
        let(lines, lambda a: F.struct(F.size(a).alias("n_lines"),
                                      (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines"))).alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    # A generated column is computed once; the optimizer would copy a plain one into every use and filter.
    rows = docs.drop("ledger").select("*", F.explode(F.array(measured)).alias("ledger"))
    m = {name: F.col(f"ledger.{path}").cast("long") for name, path in {
        "n_words": "words.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_lines": "lines.n_lines",
        "n_dup_lines": "lines.n_dup_lines", "n_repeat_words": "words.n_repeat_words",
        "n_stutter_words": "words.n_stutter_words"}.items()}
    bits = F.lit(0).cast("long")
    for bit, failed in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(failed(m), F.lit(1 << bit)).otherwise(0).cast("long"))
    return rows.withColumn("ledger", F.struct(*[value.alias(name) for name, value in m.items()],
                                              bits.alias("failed_rules")))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ledger's fields as columns, one row per row of ``docs`` (``doc_id``, ``text``)."""
    return with_ledger(docs.select("doc_id", "text")).select("doc_id", "ledger.*")


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether the failure bits in the column ``failed_rules`` pass ``policy``."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy))) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """One row per rule of ``policy``: documents that fail it, and those that only it rejects."""
    mask, names = policy_mask(policy), list(RULES)
    in_policy = F.col("failed_rules").bitwiseAND(F.lit(mask))
    per_mask = ledger.groupBy(in_policy.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    share = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return (per_mask.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(share(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
                 share(F.col("failed") == F.col("r.bit")).alias("n_only_by_this_rule")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and the quality verdict of every document."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
                         "n_lines", "n_stutter_words", "failed_rules")
