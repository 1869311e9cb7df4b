"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import near_duplicates, packing, quality_rules, repeated_passages, toxicity
from coursepulse.llm.tables import read_table, stored

QUALITY_POLICY = "v1"
#: Passages of this many bytes that repeat are cut: about 35 words, so that 50 words are longer in any language.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the grammar learned from the labels doesn't call toxic."""
    columns = docs.columns
    scored = toxicity.score_documents(docs, toxicity.fitted_on(spark, tables_dir))
    return scored.where("score < 0.5").select(columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    passed = quality_rules.passes(QUALITY_POLICY, "ledger.failed_rules")
    return quality_rules.with_ledger(docs).where(passed).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that repeat in the corpus; ``n_chars`` is counted anew."""
    columns = docs.columns
    return (repeated_passages.remove_repeated_passages(docs, PASSAGE_BYTES)
            .withColumn("text", repeated_passages.remaining_text())
            .withColumn("n_chars", F.length("text").cast("long")).select(columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
