"""Cutting a table into shards of bounded size by extendible hashing.

A shard is a prefix of the key's hash bits. Only shards over the limit are split on one more bit,
so a growing table splits a few shards and leaves the others as they are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table, stored

SHARD_BYTES = 128 << 20
HASH_BITS = 64


def _bits(key: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(key)), HASH_BITS, "0")


def shard_directory(rows: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """The shards of ``rows`` (``bits``, ``n_bytes``) and the number of bits that all of them have.

    Returns ``shard`` (its hash prefix) and ``shard_bytes``. A shard over the limit holds a single key.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    common = depth = max(0, math.floor(math.log2(max(1, total / shard_bytes))))
    finished, open_ = [], rows
    while True:
        sizes = stored(open_.groupBy(F.substring("bits", 1, depth).alias("shard")).agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("bits") < F.max("bits")).alias("divisible")))
        over = F.col("divisible") & (F.col("shard_bytes") > shard_bytes)
        finished.append(sizes.where(~over).select("shard", "shard_bytes"))
        split = sizes.where(over).select("shard")
        if split.isEmpty():
            return reduce(DataFrame.union, finished), common
        open_ = open_.join(split, F.substring("bits", 1, depth) == F.col("shard"), "left_semi")
        depth += 1


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every row of ``docs`` (``doc_id``, ``text``), none with over ``shard_bytes`` of text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8 bytes of the text, null: 0), ``shard`` (a string of hash bits;
    empty if one shard holds everything) and ``shard_bytes``. Rows with equal ids, null ids included, stay
    together; only a shard of a single id can exceed the limit. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       _bits("doc_id").alias("bits"))
    shards, common = shard_directory(rows.select("bits", "n_bytes"), shard_bytes)
    directory = shards.groupBy(F.substring("shard", 1, common).alias("slot")).agg(
        F.collect_list(F.struct("shard", "shard_bytes")).alias("shards"))
    found = F.filter("shards", lambda s: F.startswith(F.col("bits"), s["shard"]))
    return (rows.join(directory, F.substring("bits", 1, common) == F.col("slot"))
            .select("doc_id", "n_bytes", F.get(found, F.lit(0)).alias("found"))
            .select("doc_id", "n_bytes", "found.shard", "found.shard_bytes"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at most 128 MiB of text each."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
