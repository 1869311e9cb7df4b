"""Exact top-k search by inner product, with branch and bound over columns.

Vectors are whole numbers. Candidates are laid out by dimension; scores are summed one block of
dimensions at a time, and candidates leave as soon as the mass of the remaining dimensions can't
lift them to the k-th best score known. Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table

SCALE = 256
DIMENSIONS = 16
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """floor(256 x) of every component, one column per vector; short vectors end in zeros."""
    out = np.zeros((width, len(vectors)))
    for i, vector in enumerate(vectors):
        out[:len(vector), i] = np.floor(SCALE * np.asarray(vector, dtype=np.float64))
    return out


def best_matches(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's ``k`` best candidates, ties to smaller ids."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * len(queries)
    kind = np.float64 if largest < 2**52 else np.int64  # floats are exact up to there, and faster
    queries, candidates = queries.astype(kind), np.ascontiguousarray(candidates.astype(kind))
    blocks = [slice(i, i + DIMENSIONS) for i in range(0, len(queries), DIMENSIONS)]
    rest = lambda x: np.sqrt(np.cumsum([(x[b].astype(np.float64) ** 2).sum(0) for b in blocks][::-1], axis=0)[::-1])
    query_rest, rest_mass = rest(queries), rest(candidates) * (1 + 1e-9)
    seeds = slice(0, 16 * k)
    known = queries.T @ candidates[:, seeds]
    for i, query_id in enumerate(query_ids):
        others = known[i][ids[seeds] != query_id]
        enough = np.partition(others, len(others) - k)[len(others) - k] if len(others) >= k else -np.inf
        alive, score = np.flatnonzero(ids != query_id), None
        for n, block in enumerate(blocks):
            part = queries[block, i] @ (candidates[block] if score is None else candidates[block, :][:, alive])
            score = part[alive] if score is None else score + part
            if n + 1 < len(blocks):
                keep = score + query_rest[n + 1, i] * rest_mass[n + 1, alive] + 1e-6 >= enough
                alive, score = alive[keep], score[keep]
        if score is not None:
            for j in np.lexsort((ids[alive], -score))[:k]:
                yield int(query_id), int(ids[alive[j]]), int(score[j])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. A component x counts as floor(256 x); the score is the inner
    product, a shorter vector counting as filled up with zeros. Rows with the query's own id are no
    candidates. Vectors that are null or hold null, NaN or infinite components take no part, nor do
    rows without an id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    smaller ids. Scores must fit into 64 bits. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    vectors, queries = (t.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                        for t in (vectors, queries))
    n_slices = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("vec_id", "embedding", place(n_blocks).alias("block"), every(n_slices).alias("slice"))
    right = vectors.select("vec_id", "embedding", every(n_blocks).alias("block"), place(n_slices).alias("slice"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(given):
            width = max(asked["embedding"].map(len).max(), given["embedding"].map(len).max())
            rows = best_matches(whole_numbers(asked["embedding"], width), asked["vec_id"].to_numpy(),
                                whole_numbers(given["embedding"], width), given["vec_id"].to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))
