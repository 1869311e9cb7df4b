"""Packing tokenized documents into fixed-length training sequences of balanced cost.

Attention makes a long piece dearer than several short ones of the same total length, so
pieces are dealt by estimated cost, not by length: longest first, each to the cheapest
sequence that still has room for it. Groups of documents are packed where they are read;
nothing is shuffled and a group's ids are all that a task holds.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Tokens packed together. Each group leaves less than one sequence of padding.
GROUP_TOKENS = 4_000_000
#: Cost of a piece of n tokens: n + QUADRATIC_COST * n * n.
QUADRATIC_COST = 1 / 512

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text into words. Possessive repeats keep very long runs from overflowing the stack.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")

#: Named in a text, this token of the vocabulary stands for itself.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def load_encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of ``tokenizer_dir``."""
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given token counts; returns (document, start, length, sequence, offset).

    Whole sequences are cut off long documents first. The rest goes to as few sequences as can
    hold it: in descending order, each to the cheapest sequence with room. A piece is cut only
    when no sequence has room for all of it, so less than one sequence of padding remains.
    """
    pieces, rests, n_sequences = [], [], 0
    for doc, length in enumerate(lengths):
        full = length // capacity
        for k in range(full):
            pieces.append((doc, k * capacity, capacity, n_sequences + k, 0))
        n_sequences += full
        if length % capacity:
            rests.append((length % capacity, doc, full * capacity))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    n_open = -(-sum(rest[0] for rest in rests) // capacity)
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    by_room[capacity] = [(0.0, n_sequences + k) for k in range(n_open)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0 if n_open else np.inf
    for length, doc, start in rests:
        while length:
            room = length + int(np.argmin(cheapest[length:]))
            if cheapest[room] == np.inf:
                room = int(np.flatnonzero(cheapest[:length] < np.inf)[-1])
            cost, sequence = heapq.heappop(by_room[room])
            cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
            part = min(length, room)
            pieces.append((doc, start, part, sequence, capacity - room))
            if part < room:
                heapq.heappush(by_room[room - part], (cost + part + QUADRATIC_COST * part * part, sequence))
                cheapest[room - part] = by_room[room - part][0][0]
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``capacity`` tokens.

    Every document is its tokens and an end-of-document id; null and empty texts are that id
    alone. Returns one row per piece: the document's ``doc_id``, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated rows and null ids are
    packed as documents of their own; other columns are ignored. ``tokenizer_dir`` holds the
    vocabulary on every machine and defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def packed(ids: list[np.ndarray], doc_ids: list, first_sequence: int) -> pd.DataFrame:
        pieces = pack_lengths([len(x) for x in ids], capacity)
        return pd.DataFrame({
            "doc_id": pd.array([doc_ids[p[0]] for p in pieces], dtype="Int64"),
            "start": [p[1] for p in pieces],
            "length": [p[2] for p in pieces],
            "ids_crc32": [zlib.crc32(ids[p[0]][p[1]:p[1] + p[2]]) for p in pieces],
            "doc_tokens": [len(ids[p[0]]) for p in pieces],
            "sequence_id": [first_sequence + p[3] for p in pieces],
            "offset": [p[4] for p in pieces]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(folder)
        next_sequence = TaskContext.get().partitionId() << 33
        ids, doc_ids, n_tokens = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                named = any(token in text for token in SPECIAL_TOKENS)
                tokens = encoding.encode(text, allowed_special="all") if named else encoding.encode_ordinary(text)
                tokens.append(END_OF_DOCUMENT)
                ids.append(np.array(tokens, dtype="<u4"))
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                n_tokens += len(tokens)
                if n_tokens >= GROUP_TOKENS:
                    rows = packed(ids, doc_ids, next_sequence)
                    next_sequence = int(rows["sequence_id"].max()) + 1
                    ids, doc_ids, n_tokens = [], [], 0
                    yield rows
        if ids:
            yield packed(ids, doc_ids, next_sequence)

    # Ids travel as text: pandas would turn a long column with nulls into rounded floats.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(pack, PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
