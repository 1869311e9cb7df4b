"""Repeated substrings of a set of short strings from a run-length compressed Burrows-Wheeler index."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix order of ``symbols``, which must end in a symbol that occurs once."""
    n = len(symbols)
    base = int(symbols.max()) + 2
    rank, depth = symbols.astype(np.int64) + 1, 1
    if base < 1 << 21:  # three symbols fit into one key
        padded = np.concatenate([rank, [0, 0]])
        rank, depth = (padded[:n] * base + padded[1:n + 1]) * base + padded[2:n + 2], 3
    else:
        depth = 1
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        if new[order[-1]] == n:
            return order
        rank = new * (n + 1)
        rank[:n - depth] += new[depth:]
        depth *= 2


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the substring of ``length`` symbols at each position occurs at another position too.

    Only the first suffix of each run of the transform is sampled: its text position, its
    predecessor in suffix order, and how far the two agree. Within a run, the match of the next text
    position is the same match less one symbol, so streaming over the text from sample to
    sample gives the matching statistics of all positions. ``symbols`` must end in a symbol that
    occurs once; so must every string in it, for matches not to cross strings.
    """
    n = len(symbols)
    order = suffix_array(symbols)
    transform = symbols[order - 1]
    heads = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    sample, before = order[heads], order[heads - 1]
    agree = np.zeros(len(heads), dtype=np.int64)
    open_ = np.arange(len(heads))
    while len(open_):
        at, other = sample[open_] + agree[open_], before[open_] + agree[open_]
        inside = np.maximum(at, other) < n
        open_, at, other = open_[inside], at[inside], other[inside]
        open_ = open_[symbols[at] == symbols[other]]
        agree[open_] += 1
    match, partner = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    match[sample], partner[sample] = agree, before
    sampled = np.zeros(n, dtype=np.int64)
    sampled[sample] = sample
    last = np.maximum.accumulate(sampled)
    steps = np.arange(n) - last
    long = match[last] - steps >= length
    found = long.copy()
    found[(partner[last] + steps)[long]] = True
    return found
