"""Suffix arrays of many texts at once, by prefix doubling.

Suffixes are first sorted by as many leading symbols as fit one number.  Then those that are
still tied are sorted by the rank of what follows the part compared so far, which doubles it.
Each round is a few numpy operations over the tied suffixes of all texts, and the number of
rounds grows with the logarithm of the longest repeat, not with the length of a text.
"""

from __future__ import annotations

import numpy as np


def suffix_arrays(symbols: np.ndarray, offsets: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffix array of each text ``symbols[offsets[i]:offsets[i + 1]]``, one after the other.

    Positions count from the start of ``symbols``, which are small numbers from 0 on.  Every text must
    end with a symbol that is smaller than all its others.  With ``depth``, suffixes that agree in so
    many symbols may stand in any order.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    bits = max(int(symbols.max()).bit_length(), 1)
    have = max((63 - len(offsets).bit_length()) // bits, 1)
    key = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    padded = np.append(symbols, np.zeros(have, symbols.dtype))
    for k in range(have):
        key = key << bits | padded[k : k + size]

    # The rank of a suffix is the first place of those tied with it; ``open_`` are the places of ties.
    order, rank, open_ = np.empty(size, np.int64), np.empty(size, np.int64), np.arange(size)
    tied = open_
    while True:
        turn = np.argsort(key)
        tied, key = tied[turn], key[turn]
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        first = np.flatnonzero(new)
        order[open_] = tied
        rank[tied] = np.repeat(open_[first[:-1]], np.diff(first))
        more = ~(new[:-1] & new[1:])
        open_, tied = open_[more], tied[more]
        if not len(open_) or (depth is not None and have >= depth):
            return order
        # Tied suffixes hold no end of a text in what was compared, so both go on within it.
        key = rank[tied] * size + rank[tied + have]
        have *= 2
