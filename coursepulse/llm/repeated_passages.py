"""Removal of passages that occur more than once in a corpus, exact to the byte.

Equal strings of ``min_bytes`` bytes agree on which of their substrings of half that length has the
smallest hash. Documents are reduced to these cores; a core that occurs once in the corpus rules
out every long string around it. For a shared core only the few bytes before and after it decide
how much more is shared. These surroundings meet in one task per core, which builds a
run-length compressed Burrows-Wheeler index over them and streams matching statistics.

Equal surroundings are counted beforehand and enter once. A core with very many different ones is split: a long
string around it holds half of the bytes before it or half of those behind it, so either half makes a longer
core, with fewer surroundings left to compare. So no task depends on how often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.run_length_index import repeated_starts
from coursepulse.llm.tables import read_table, stored
from coursepulse.llm.text_hashes import mix, running_hash, substring_hashes

MIN_BYTES = 400
#: A core with more different surroundings than this is split into longer ones.
MAX_INDEXED = 300
#: Symbols per index.
INDEX_SYMBOLS = 1_000_000

CORES = "row_key long, core long, whole long, start int, before int, after int"


def core_bytes(min_bytes: int) -> int:
    """Length of the cores of strings of ``min_bytes`` bytes."""
    return min_bytes // 2 + 1


def core_runs(data: np.ndarray, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, ...]:
    """The cores of ``data`` and the strings of ``min_bytes`` bytes that choose them.

    Returns arrays (core hash, hash of everything the strings cover, core position, first string,
    last string); the strings that choose a core start at consecutive positions.
    """
    size = core_bytes(min_bytes)
    if len(data) < min_bytes:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    sums = running_hash(data)
    starts = np.arange(len(data) - size + 1)
    hashes = substring_hashes(sums, starts, starts + size)
    smallest, place, width, window = hashes, starts, 1, min_bytes - size + 1
    while width < window:
        step = min(width, window - width)
        right = smallest[step:] < smallest[:-step]
        smallest = np.where(right, smallest[step:], smallest[:-step])
        place = np.where(right, place[step:], place[:-step])
        width += step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    core = place[first]
    whole = mix(substring_hashes(sums, first, last + min_bytes) + (core - first).astype(np.uint64))
    return hashes[core].view(np.int64), whole.view(np.int64), core, first, last


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _find_cores(min_bytes: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["row_key"], batch["text"]):
                core, whole, at, first, last = core_runs(_bytes(text), min_bytes)
                if len(core):
                    parts.append((np.full(len(core), key), core, whole, at, at - first, last + min_bytes - at - core_bytes(min_bytes)))
            if parts:
                yield pd.DataFrame(dict(zip(("row_key", "core", "whole", "start", "before", "after"),
                                            map(np.concatenate, zip(*parts)))))
    return find


def _cut(min_bytes: int):
    """The bytes before and after each wanted core."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"]):
                data = text.encode("utf-8", "surrogatepass")
                for p in places:
                    start, end = p["start"], p["start"] + core_bytes(min_bytes)
                    rows.append((p["core"], p["whole"], data[start - p["before"]:start], data[end:end + p["after"]]))
            yield pd.DataFrame(rows, columns=["core", "whole", "left", "right"])
    return cut


def _index(min_bytes: int):
    """Strings that repeat, per group and surroundings; expects whole groups in order."""
    needed = min_bytes - core_bytes(min_bytes) + 1

    def repeats(part: pd.DataFrame) -> pd.DataFrame:
        joined = b"".join([b"%b\0%b\0" % both for both in zip(part["left"], part["right"])])
        symbols = np.frombuffer(joined, dtype=np.uint8).astype(np.int64)
        left, right = part["left"].str.len().to_numpy(), part["right"].str.len().to_numpy()
        ends = np.cumsum(left + right + 2) - 1
        cores = ends - right - 1
        groups = np.cumsum(np.diff(part["group"].to_numpy(), prepend=part["group"].iloc[0]) != 0)
        symbols[cores] = 256 + groups
        symbols[ends] = 257 + groups[-1] + np.arange(len(part))
        found = repeated_starts(symbols, needed)
        edges = np.flatnonzero(np.diff(found.view(np.int8), prepend=0, append=0))
        first, last = edges[::2], edges[1::2] - 1
        row = np.searchsorted(ends, first)
        return pd.DataFrame({"core": part["core"].to_numpy()[row], "whole": part["whole"].to_numpy()[row],
                             "first": first - cores[row], "last": last - cores[row]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            while len(batch):
                batch_sizes = (batch["left"].str.len() + batch["right"].str.len() + 2).cumsum()
                take = max(1, int((size + batch_sizes <= INDEX_SYMBOLS).sum()))
                waiting.append(batch.iloc[:take])
                size += int(batch_sizes.iloc[take - 1])
                batch = batch.iloc[take:]
                if size >= INDEX_SYMBOLS or len(batch):
                    together = pd.concat(waiting, ignore_index=True)
                    complete = together["group"] != together["group"].iloc[-1]
                    if complete.any():
                        yield repeats(together[complete])
                    rest = together[~complete]
                    waiting, size = [rest], int((rest["left"].str.len() + rest["right"].str.len() + 2).sum())
        if waiting and size:
            yield repeats(pd.concat(waiting, ignore_index=True))

    return index


def _repeated_strings(surroundings: DataFrame, min_bytes: int) -> DataFrame:
    """(core, whole, first, last): strings around a core that repeat, by their starts relative to the core.

    A string takes x bytes before the core and ``extra - x`` behind it. A group holds the surroundings that agree on all
    bytes that its strings share, those with x from ``low`` to ``high``; at first these are just the core's.
    """
    extra = min_bytes - core_bytes(min_bytes)
    left = lambda n: F.expr(f"substring(left, greatest(length(left) - {n}, 0) + 1, {n})")
    right = lambda n: F.expr(f"substring(right, 1, {extra} - {n})")
    columns = ["group", "core", "whole", "low", "high", "left", "right"]
    members = surroundings.select(F.col("core").alias("group"), "core", "whole", F.lit(0).alias("low"),
                                  F.lit(extra).alias("high"), "left", "right")
    found = []
    while True:
        members = stored(members.withColumn("rest", F.xxhash64(left("high"), right("low"))))
        kinds = stored(members.groupBy("group", "rest").agg(
            F.count("*").alias("n"), F.min(F.struct(*columns[1:])).alias("member")))
        # Where all bytes that strings could take are equal, every string repeats.
        equal = members.join(kinds.where("n > 1").select("group", "rest"), ["group", "rest"], "left_semi")
        found.append(equal.select("core", "whole", (-F.least("high", F.length("left"))).alias("first"),
                                  (-F.greatest("low", extra - F.length("right"))).alias("last")))
        n_kinds = kinds.groupBy("group").agg(F.count("*").alias("kinds")).where("kinds > 1")
        different = stored(kinds.join(n_kinds, "group").select("group", "kinds", "member.*"))
        found.append(different.where(F.col("kinds") <= MAX_INDEXED)
                     .select("group", "core", "whole", left("high").alias("left"), right("low").alias("right"))
                     .repartition("group").sortWithinPartitions("group")
                     .mapInPandas(_index(min_bytes), "core long, whole long, first int, last int"))
        large = different.where(F.col("kinds") > MAX_INDEXED)
        if large.limit(1).count() == 0:
            break
        middle = F.expr("(low + high) div 2").cast("int")
        halves = large.select("core", "whole", "left", "right", F.explode(F.array(
            F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))).alias("half"))
        members = (halves.select("core", "whole", "left", "right", "half.*")
                   .where((F.col("low") <= F.length("left")) & (extra - F.col("high") <= F.length("right")))
                   .withColumn("group", F.xxhash64("core", "low", "high", left("low"), right("high"))).select(columns))
    repeats = found[0]
    for more in found[1:]:
        repeats = repeats.union(more)
    return repeats


def _joined_runs(spans: Column) -> Column:
    """Sorted spans (first, last), with those that touch or overlap joined."""
    def add(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["last"] + 1 >= span["first"]),
                      F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first: int, last: int>>"), add)


REMOVED = "kept binary, n_bytes long, n_removed long, n_spans long"


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, removed in zip(texts, spans):
        data = _bytes(text)
        if removed is None or not len(removed):
            rows.append((data.tobytes(), len(data), 0, 0))
            continue
        steps = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(steps, [s["begin"] for s in removed], 1)
        np.add.at(steps, [s["end"] for s in removed], -1)
        gone = np.cumsum(steps[:-1]) > 0
        n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), n_spans))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find and remove every byte of ``docs`` covered by a string of ``min_bytes`` bytes that repeats.

    A string repeats if it also starts anywhere else, in another document or the same one; all its
    occurrences go, and matches never cross documents. Returns all rows and columns of ``docs``
    (``doc_id``, ``text``) with a struct ``passages``: ``kept`` (the remaining UTF-8 bytes, joined),
    ``n_bytes`` and ``n_removed``, and ``n_spans``, the number of maximal removed runs. Null texts are
    empty. Repeated rows are repeated text. A column named ``passages`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
    cores = stored(keyed.where(F.octet_length("text") >= min_bytes).mapInPandas(_find_cores(min_bytes), CORES))
    common = cores.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    shared = stored(cores.join(common, "core"))
    wholes = stored(shared.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "start", "before", "after")).alias("at")))
    several = wholes.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    wanted = wholes.join(several, "core").select("core", "whole", "at.*").groupBy("row_key").agg(
        F.collect_list(F.struct("core", "whole", "start", "before", "after")).alias("places"))
    surroundings = keyed.join(wanted, "row_key").select("text", "places").mapInPandas(
        _cut(min_bytes), "core long, whole long, left binary, right binary")
    copied = wholes.where("n > 1").select("core", "whole", (-F.col("at.before")).alias("first"),
                                          (F.col("at.after") + core_bytes(min_bytes) - min_bytes).alias("last"))
    runs = (_repeated_strings(surroundings, min_bytes).union(copied).groupBy("core", "whole")
            .agg(_joined_runs(F.collect_set(F.struct("first", "last"))).alias("runs")))
    spans = (shared.join(runs, ["core", "whole"])
             .select("row_key", F.transform("runs", lambda run: F.struct(
                 (F.col("start") + run["first"]).alias("begin"), (F.col("start") + run["last"] + min_bytes).alias("end"))).alias("spans"))
             .groupBy("row_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    remove = F.pandas_udf(_remove, REMOVED)
    rows = docs.select(F.xxhash64("doc_id", text).alias("row_key"), text.alias("whole_text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "passages"]).alias("row"))
    return rows.join(spans, "row_key", "left").select("row.*", remove("whole_text", "spans").alias("passages"))


def remaining_text() -> Column:
    """The text of ``passages.kept``; characters that a cut went through are dropped."""
    return F.pandas_udf(lambda kept: kept.map(lambda data: bytes(data).decode("utf-8", "ignore")), "string")("passages.kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans",
        F.sha2("passages.kept", 256).alias("kept_sha256"))
