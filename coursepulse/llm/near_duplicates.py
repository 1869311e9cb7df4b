"""Near-duplicate documents by MinHash with tensored banding.

A band table needs a key that near copies share and others don't. Instead of computing new
hashes for every table, two small collections of half keys are combined pairwise: 9 and 9 half
keys give 81 tables from 36 minimum hashes. A half key that nobody else has can't be
part of a shared key, so most documents leave before any table is built.

The members of a bucket are first compared with its leader only: the document whose half keys are the
most common ones, which is the original among edited copies that resemble it more than each other.
Buckets that this leaves in several components are then compared in full, each member with all those
in other components, so every link between members of a bucket counts. Both steps use the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.tables import read_table, stored
from coursepulse.llm.text_hashes import mix, shingle_set

#: Half keys in each of the two collections, and minimum hashes in a half key.
HALF_KEYS = 9
HASHES = 2
#: Documents are linked from this similarity (in percent) of their shingle sets on.
SIMILARITY = 75
#: Shingles in a block of documents; a task compares two blocks.
BLOCK_SHINGLES = 1 << 18
#: Slots of the table that tells most documents nobody asks for; 64 share a row, so it stays below about 15 MB.
SLOTS = 1 << 24

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 2 * HALF_KEYS * HASHES, dtype=np.uint64) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, half_keys array<long>"


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of a shingle set: first those of the one collection, then those of the other."""
    smallest = np.array([(shingles * factor).min() for factor in _FACTORS], dtype=np.uint64)
    return mix(smallest.reshape(-1, HASHES) @ np.array([1, 0x9E3779B97F4A7C15][:HASHES], dtype=np.uint64)
               + np.arange(2 * HALF_KEYS, dtype=np.uint64))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_set(text)
            digest = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * s)], dtype=np.uint64).view(np.int64)
            rows.append((int(doc_id), len(s), digest[0], digest[1], half_keys(s).view(np.int64) if len(s) else []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_low", "set_high", "half_keys"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})


def _asked_for(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``; most others are left out before any text is sent.

    The table of taken slots has a fixed size, so it can go to every task. Documents that share a
    slot with a wanted one pass it and are left out by the join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(doc_id), {SLOTS}) % 64 AS INT))")
    taken = wanted.groupBy(F.floor(slot / 64).alias("slots")).agg(F.bit_or(bit).alias("taken"))
    likely = (docs.withColumn("slots", F.floor(slot / 64)).join(F.broadcast(taken), "slots")
              .where(F.col("taken").bitwiseAND(bit) != 0).select(docs.columns))
    # Spark would move a semi join below the one above, and so send every text after all.
    return likely.join(wanted.distinct(), "doc_id")


def _buckets(classes: DataFrame) -> DataFrame:
    """(half, key, doc, common) for every table key whose two half keys both occur in other documents too.

    ``half`` is the key's first half; ``common`` adds up how many documents have each half key of ``doc``.
    """
    halves = classes.select("doc", F.posexplode("half_keys").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    kept = halves.join(shared, "half")
    sides = kept.groupBy("doc").agg(
        F.sum("n").alias("common"),
        F.collect_list(F.when(F.col("place") < HALF_KEYS, F.col("half"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= HALF_KEYS, F.col("half"))).alias("second"))
    return (sides.select("doc", "common", F.explode("first").alias("half"), "second")
            .select("doc", "common", "half", F.explode("second").alias("y"))
            .select("half", F.xxhash64("half", "y").alias("key"), "doc", "common"))


def _candidates(buckets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a > b, of each bucket member with the bucket's leader."""
    leaders = (buckets.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(-F.col("common"), "doc"))["doc"].alias("leader"))
               .where("n > 1").drop("n"))
    return (buckets.join(leaders, "key").where("doc != leader")
            .select(F.greatest("doc", "leader").alias("a"), F.least("doc", "leader").alias("b")).distinct())


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored ``pairs`` whose full shingle sets are similar enough.

    Sets that none of these pairs asks for are left out before any set is sent.
    """
    side = lambda name: (sets.join(pairs.select(F.col(name).alias("doc_id")), "doc_id", "left_semi")
                         .select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set")))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= SIMILARITY * union).select("a", "b")


def _apart(buckets: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """(half, i, j, doc, group): the members of buckets that hold several groups, dealt to tasks.

    Buckets with the same first half key share their tasks, so a document is sent once for them all.
    Many members are split into blocks, and each two blocks i and j meet in a task.
    """
    grouped = (buckets.join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left")
               .select("half", "key", "doc", F.coalesce("component", "doc").alias("group")))
    mixed = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("key"))
    members = stored(grouped.join(mixed, "key", "left_semi").select("half", "doc", "group").distinct().join(sizes, "doc"))
    blocks = members.groupBy("half").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    return (members.join(blocks, "half").withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .where("own != other or blocks = 1")
            .select("half", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc", "group"))


def _joining_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all groups of ``members`` between which any two documents are similar enough.

    Members of the largest group needn't be compared from their side: all others are compared with them.
    """
    docs, group = members["doc"].to_numpy(), np.unique(members["group"], return_inverse=True)[1]
    n = members["shingles"].map(len).to_numpy()
    ends = np.cumsum(n)
    values, places = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True)
    present, links = np.zeros(len(values), dtype=np.int32), []
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        own = places[ends[i] - n[i]:ends[i]]
        present[own] = 1
        common = np.add.reduceat(present[places], ends - n)
        present[own] = 0
        similar = 100 * common >= SIMILARITY * (n + n[i] - common)
        for j in np.flatnonzero(similar):
            if group[j] != group[i]:
                links.append((docs[i], docs[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near copies of every document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` (distinct runs of five words), ``component_id`` (the smallest
    ``doc_id`` linked with it directly or through others) and ``kept``, true for that document.
    Texts of fewer words are one shingle; null, empty and blank texts have none and are linked with
    nothing. Rows with equal ``doc_id`` count as one document each but share its group; rows
    without an id form no group and are kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    sketches = stored(known.mapInPandas(_sketch, SKETCH))
    same_set = ["n_shingles", "set_low", "set_high"]
    classes = (sketches.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min("doc_id").alias("doc"), F.any_value("half_keys").alias("half_keys")))
    sizes = classes.select("doc", "n_shingles")
    size_of = lambda name: sizes.select(F.col("doc").alias(name), F.col("n_shingles").alias(f"n_{name}"))
    buckets = stored(_buckets(classes))
    candidates = stored(_candidates(buckets).join(size_of("a"), "a").join(size_of("b"), "b")
                        .where(100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")).select("a", "b"))
    sets_of = lambda wanted: (_asked_for(known, wanted).dropDuplicates(["doc_id"])
                              .mapInPandas(_sets, "doc_id long, shingles array<long>"))
    sets = stored(sets_of(candidates.select(F.explode(F.array("a", "b")).alias("doc_id"))))
    groups = stored(connected_components(_linked(candidates, sets)))
    apart = stored(_apart(buckets, groups, sizes))
    links = (apart.join(sets_of(apart.select(F.col("doc").alias("doc_id"))).withColumnRenamed("doc_id", "doc"), "doc")
             .groupBy("half", "i", "j").applyInPandas(_joining_links, "a long, b long"))
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    member_groups = (classes.select(*same_set, "doc").join(groups, F.col("doc") == F.col("node"), "left")
                     .select(*same_set, F.coalesce("component", "doc").alias("component_id")))
    found = (sketches.select("doc_id", *same_set).join(member_groups, same_set, "left")
             .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
             .withColumn("kept", F.col("doc_id") == F.col("component_id")))
    nameless = (docs.where("doc_id is null").mapInPandas(
        lambda batches: (pd.DataFrame({"n_shingles": [len(shingle_set(t)) for t in b["text"]]}) for b in batches),
        "n_shingles long").select(F.lit(None).cast("long").alias("doc_id"), "n_shingles",
                                  F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept")))
    return found.unionByName(nameless)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
