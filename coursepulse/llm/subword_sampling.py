"""Reproducible sampled segmentations of text into SentencePiece pieces, and lossless decoding.

All segmentations of a word form a lattice. Filtering forward sums the weight of the ways to
reach each position; sampling backward then draws a whole segmentation in proportion to its
weight. The draws depend only on the row's key and the place in the text. No piece spans two
words, so a word is filtered when it is first met and its lattice kept for later occurrences;
all occurrences in a stretch of text are sampled together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table
from coursepulse.llm.text_hashes import mix

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a SPACE that is in the text itself, which only its bytes can encode. No valid text has it.
LITERAL_SPACE = "\udfff"
#: Log weight of a character that has no piece and is spelled in bytes.
BYTES_WEIGHT = -12.0
#: Bytes of text that are segmented together.
BATCH_BYTES = 2_000_000
#: Characters of new words that are filtered together.
FILTER_CHARS = 250_000
#: Characters of words whose lattices are kept; beyond that all are forgotten and filtered anew when met.
KEPT_CHARS = 2_000_000
#: First bits of a key that look up where to search for it.
KEY_BITS = 17
#: Draws are whole numbers below this.
DRAWS = 1 << 23

STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """Samples segmentations with the pieces of a SentencePiece model.

    Weights follow Zipf's law over the pieces' order by score, which suits models whose scores are
    merge ranks as well as those with log probabilities. ``sharpness`` above 1 favours common and long pieces.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        pieces = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                pieces.append((-model.get_score(i), i, piece))
        pieces.sort()
        self.longest = max(len(piece) for _, _, piece in pieces)
        sizes = np.array([len(piece) for _, _, piece in pieces])
        codes = mix(self._codes("".join(piece for _, _, piece in pieces)))
        keys, first = np.zeros(len(pieces), dtype=np.uint64), np.cumsum(sizes) - sizes
        for k in range(self.longest):
            long_enough = sizes > k
            keys[long_enough] = keys[long_enough] * STEP + codes[first[long_enough] + k]
        order = np.argsort(keys)
        self.keys = keys[order]
        #: Where the keys with given first bits begin.
        self.nearby = np.searchsorted(self.keys, np.arange(1 << KEY_BITS, dtype=np.uint64) << np.uint64(64 - KEY_BITS))
        self.ids = np.array([i for _, i, _ in pieces], dtype=np.int32)[order]
        self.weights = (-sharpness * np.log(np.arange(len(pieces)) + 2.0))[order]
        self.spellings = pa.array(self.bytes_of, pa.large_binary())
        self._forget()

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Positions in ``self.keys`` of these keys, or of others where they are missing."""
        last = len(self.keys) - 1
        at = np.minimum(self.nearby[keys >> np.uint64(64 - KEY_BITS)], last)
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] = np.minimum(at[behind] + 1, last)
            behind = behind[(self.keys[at[behind]] < keys[behind]) & (at[behind] < last)]
        return at

    def _filter(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first choice of every character of the words, and all choices (see ``_forget``).

        Columns go by depth in the word, longest words first, so that each step forward adds up neighbours.
        """
        depth = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        in_depth = np.bincount(depth)
        first = np.cumsum(in_depth) - in_depth
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        column = first[depth] + np.repeat(rank, lengths)
        fitting = np.zeros((len(codes), self.longest), dtype=bool)
        piece = np.zeros((self.longest, len(codes)), dtype=np.int32)
        weight = np.full((self.longest, len(codes)), -np.inf, dtype=np.float32)
        left = np.repeat(lengths, lengths) - depth
        start, hashes, mixed = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64), mix(codes)
        for length in range(1, self.longest + 1):
            long_enough = np.flatnonzero(left[start] >= length)
            start = start[long_enough]
            hashes = hashes[long_enough] * STEP + mixed[start + length - 1]
            at = self._find(hashes)
            fits = np.flatnonzero(self.keys[at] == hashes)
            end, at = column[start[fits] + length - 1], at[fits]
            piece[length - 1, end], weight[length - 1, end] = self.ids[at], self.weights[at]
            fitting[end, length - 1] = True
        bare = np.flatnonzero(~fitting[column, 0])
        end = column[bare]
        piece[0, end], weight[0, end], fitting[end, 0] = -codes[bare].astype(np.int32), BYTES_WEIGHT, True
        reach = np.zeros((self.longest, len(lengths)))  # of the last positions, the latest first
        for step, (begin, n) in enumerate(zip(first.tolist(), in_depth.tolist())):
            back = min(step + 1, self.longest)
            here = weight[:back, begin:begin + n]
            ways = reach[:back, :n] + here
            top = ways.max(axis=0)
            chance = np.cumsum(np.exp(ways - top), axis=0)
            here[:] = chance / chance[-1]
            reach[1:, :n] = reach[:-1, :n]
            reach[0, :n] = top + np.log(chance[-1])
        at, length = np.divmod(np.flatnonzero(fitting), self.longest)
        limit = np.ceil(weight[length, at] * np.float32(DRAWS)).astype(np.uint64)
        choices = limit << np.uint64(40) | (length + 1).astype(np.uint64) << np.uint64(32) | piece[length, at].view(np.uint32)
        per_column = np.bincount(at, minlength=len(codes))
        return (np.cumsum(per_column) - per_column)[column], choices

    def _forget(self) -> None:
        """Start without any word's lattice."""
        self.known: dict[bytes, int] = {}
        #: Where each known word ends among the characters of all, after a leading 0.
        self.edges = np.zeros(1, dtype=np.int64)
        #: Where the choices of each character begin: the pieces that can end there, shortest first.
        self.first = np.zeros(0, dtype=np.int32)
        #: From the highest bits: what a draw must be below to take the choice (24 bits), the piece's length (8), its id (32).
        self.choices = np.zeros(0, dtype=np.uint64)

    def _learn(self, words: list[bytes]) -> None:
        """Filter the words that are not known yet."""
        new = [word for word in words if word not in self.known]
        if new and len(self.first) > KEPT_CHARS:
            self._forget()
            new = words
        joined = b"".join(new)
        begins_char = np.frombuffer(joined, dtype=np.uint8) & 0xC0 != 0x80
        ends = np.cumsum(begins_char)[np.cumsum([len(word) for word in new], dtype=np.int64) - 1]
        codes = self._codes(joined.decode("utf-8", "surrogatepass").replace(SPACE, LITERAL_SPACE).replace(" ", SPACE))
        lengths = np.diff(ends, prepend=0)
        cuts = [0, *(np.flatnonzero(np.diff(ends // FILTER_CHARS)) + 1), len(new)]
        first, choices, n_choices = [self.first], [self.choices], len(self.choices)
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                own_first, own_choices = self._filter(codes[ends[a] - lengths[a]:ends[b - 1]], lengths[a:b])
                first.append((own_first + n_choices).astype(np.int32))
                choices.append(own_choices)
                n_choices += len(own_choices)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.edges = np.concatenate([self.edges, self.edges[-1] + ends])
        self.first, self.choices = np.concatenate(first), np.concatenate(choices)

    def _sample(self, words: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, and how many each word has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        which = np.array([self.known[word] for word in distinct])[coded.indices.to_numpy()]
        start, at = self.edges[which], self.edges[which + 1]
        open_, step, drawn = np.arange(len(words)), 0, []
        n_pieces = np.zeros(len(words), dtype=np.int64)
        while len(open_):
            draw = (mix(seeds + np.uint64(step)) >> np.uint64(41)) + np.uint64(1) << np.uint64(40)
            place = self.first[at - 1]
            choice = self.choices[place]
            later = np.flatnonzero(choice < draw)
            while len(later):
                place[later] += 1
                choice[later] = following = self.choices[place[later]]
                later = later[following < draw[later]]
            drawn.append((open_, choice.astype(np.uint32).view(np.int32)))
            at = at - (choice >> np.uint64(32) & np.uint64(255)).astype(np.int64)
            step += 1
            more = at > start
            n_pieces[open_[~more]] = step
            more = np.flatnonzero(more)
            open_, start, at, seeds = open_[more], start[more], at[more], seeds[more]
        last = np.cumsum(n_pieces) - 1
        out = np.empty(int(n_pieces.sum()), dtype=np.int32)
        for step, (rows, ids) in enumerate(drawn):
            out[last[rows] - step] = ids
        return self._spell(out, n_pieces)

    def _spell(self, ids: np.ndarray, n_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        bare = np.flatnonzero(ids <= 0)
        if not len(bare):
            return ids, n_pieces
        codes, which = np.unique(-ids[bare], return_inverse=True)
        spelled = [(SPACE if chr(c) == LITERAL_SPACE else chr(c)).encode("utf-8", "surrogatepass") for c in codes]
        size = np.ones(len(ids), dtype=np.int64)
        size[bare] = np.array([len(s) for s in spelled], dtype=np.int64)[which]
        ends = np.cumsum(size)
        first = (ends - size)[bare]
        out = np.repeat(ids, size)
        for k in range(4):
            table = np.array([self.byte_ids[s[k]] if k < len(s) else 0 for s in spelled], dtype=np.int32)
            has = size[bare] > k
            out[first[has] + k] = table[which][has]
        return out, np.diff(ends[np.cumsum(n_pieces) - 1], prepend=0)

    def segment(self, texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
        """Sampled piece ids of each text (UTF-8, no nulls); equal texts with equal keys get equal ids."""
        spaced = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), texts.cast(pa.large_binary()),
                                             pa.scalar(b" ", pa.large_binary()))
        _, offsets, data = spaced.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1)
        space = np.frombuffer(data, dtype=np.uint8, count=bounds[-1]) == ord(" ")
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[bounds[:-1]] = True
        edges = np.append(np.flatnonzero(opens), bounds[-1])
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), data])
        first = np.searchsorted(edges, bounds)
        n_words = np.diff(first)
        place = np.arange(len(words)) - np.repeat(first[:-1], n_words)
        seeds = mix(np.repeat(mix(keys.view(np.uint64)), n_words) + place.astype(np.uint64))
        cuts = [0, *(np.flatnonzero(np.diff(edges[1:] // BATCH_BYTES)) + 1), len(words)]
        found = [self._sample(words[a:b], seeds[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
        ends = np.concatenate([[0], *(n for _, n in found)]).cumsum()
        return pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), np.concatenate([ids for ids, _ in found]))

    def spell_out(self, pieces: pa.ListArray) -> pa.Array:
        """The UTF-8 bytes of the texts that were segmented."""
        bounds = pieces.offsets.to_numpy()
        spelled = self.spellings.take(pieces.values[bounds[0]:bounds[-1]])
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64, count=len(spelled) + 1)[bounds - bounds[0]]
        data = np.frombuffer(data, dtype=np.uint8, count=ends[-1])
        filled = np.diff(ends) > 0
        text = np.delete(data, ends[:-1][filled])  # each text was given a leading space
        ends = ends - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(text)])

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """``segment`` for Python strings."""
        found = self.segment(pa.array([t.encode("utf-8", "surrogatepass") for t in texts], pa.large_binary()),
                             np.array(keys, dtype=np.int64))
        return np.split(found.values.to_numpy(), found.offsets.to_numpy()[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join([self.bytes_of[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def _groups(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts of about ``BATCH_BYTES`` together."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def sampled_pieces(model_file: str, key: str = "doc_id", text: str = "text") -> Column:
    """Array of sampled piece ids of ``text``, seeded by ``key``. Null and empty texts are one space piece."""

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model_file)
        for keys, texts in batches:
            for part in _groups(texts):
                yield lattice.segment(texts[part], keys[part].to_numpy())

    encode.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(F.xxhash64(key), F.coalesce(text, F.lit("")))


def checked_pieces(model_file: str, key: str = "doc_id", text: str = "text") -> Column:
    """``sampled_pieces`` as ``piece_ids`` of a struct, with ``lossless``: whether decoding them gives ``text`` back.

    Pieces are decoded where they were drawn, so they are neither sent nor held a second time.
    """

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model_file)
        for keys, texts in batches:
            for part in _groups(texts):
                pieces = lattice.segment(texts[part], keys[part].to_numpy())
                same = pc.equal(lattice.spell_out(pieces), texts[part].cast(pa.large_binary()))
                yield pa.StructArray.from_arrays([pieces, same], ["piece_ids", "lossless"])

    encode.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "piece_ids array<int>, lossless boolean")(F.xxhash64(key), F.coalesce(text, F.lit("")))


def decoded_text(model_file: str, pieces: str = "piece_ids") -> Column:
    """The text that an array of piece ids stands for."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model_file)
        for batch in batches:
            yield lattice.spell_out(batch).cast(pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(pieces)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", checked_pieces(model_file).alias("found")).select(
        "doc_id", F.size("found.piece_ids").alias("n_pieces"), "found.piece_ids", "found.lossless")
