"""64-bit hashes of words, word runs and byte strings of a text, computed with numpy.

A byte string's hash is a polynomial modulo 2**64 over random byte values, so the hashes of
all substrings follow from one running sum.
"""

from __future__ import annotations

import numpy as np

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 to n at least."""
    size = max(1 << 14, 1 << n.bit_length())
    if size not in _powers:
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size + 1, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[size] = (both[0], both[1])
    return _powers[size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``substring_hashes`` takes the hash of any substring."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_for(len(data))[0][:len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end): equal strings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_for(len(sums))[1][starts])


def _segments(data: bytes) -> list[bytes]:
    """``data`` cut at white space into parts of about a megabyte."""
    parts, start = [], 0
    while len(data) - start > _SEGMENT:
        cut = start + _SEGMENT
        found = [i for i in (data.find(c, cut, cut + _SEGMENT) for c in (b" ", b"\n")) if i >= 0]
        if not found:
            break
        parts.append(data[start:min(found)])
        start = min(found)
    return [*parts, data[start:]]


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of ``text`` between ASCII white space, with A-Z lower-cased."""
    hashes = []
    for part in _segments(text.encode("utf-8", "surrogatepass").translate(_LOWER)):
        data = np.frombuffer(part, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_WHITE_SPACE[data].view(np.int8), prepend=1, append=1))
        hashes.append(substring_hashes(running_hash(data), edges[::2], edges[1::2]))
    return np.concatenate(hashes)


def shingle_set(text: str, n_words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n_words`` words; of all words, if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(n_words, len(words))
    count = len(words) - size + 1
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k:k + count]
    return np.unique(mix(runs))
