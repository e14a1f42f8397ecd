"""Suffix arrays by the difference-cover method, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _names(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort the triples of symbols that start at ``places``; equal triples share a name from 1 up."""
    a, b, c = symbols[places], symbols[places + 1], symbols[places + 2]
    base = int(symbols.max()) + 1
    if base < 1 << 21:
        key = (a * base + b) * base + c
        order = np.argsort(key)
        key = key[order]
        fresh = key[1:] != key[:-1]
    else:
        order = np.lexsort((c, b, a))
        fresh = np.zeros(len(order) - 1, bool)
        for x in (a[order], b[order], c[order]):
            fresh |= x[1:] != x[:-1]
    names = np.empty(len(places), np.int64)
    names[order] = np.concatenate(([1], 1 + np.cumsum(fresh)))
    return order, names, int(fresh.sum()) + 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (symbols from 1 up) in lexical order.

    The suffixes at places 1 and 2 modulo 3 are sorted by naming their triples
    and, while names repeat, by sorting the string of names in the same way.
    The rest follow from their first symbol and the rank of what comes after,
    and are merged in.
    """
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: text[i:].tolist()), np.int64)
    symbols = np.concatenate((text.astype(np.int64), np.zeros(4, np.int64)))
    # A last, empty triple at the end keeps the two sampled parts apart.
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sample = np.concatenate((ones, twos))
    order, names, distinct = _names(symbols, sample)
    if distinct < len(sample):
        order = suffix_array(names)
    sampled = sample[order]
    rank = np.zeros(size + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    rest = np.arange(0, size, 3)
    width = len(sampled) + 2
    rest = rest[np.argsort(symbols[rest] * width + rank[rest + 1])]
    sampled = sampled[sampled < size]
    by_one, by_two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    short = symbols[rest] * width + rank[rest + 1]
    before_one = np.searchsorted(short, symbols[by_one] * width + rank[by_one + 1])
    # Pairs of symbols are renamed so that a pair and a rank fit one number.
    base = int(symbols.max()) + 1
    pair = lambda at: symbols[at] * base + symbols[at + 1]
    _, named = np.unique(np.concatenate((pair(rest), pair(by_two))), return_inverse=True)
    before_two = np.searchsorted(named[:len(rest)] * width + rank[rest + 2], named[len(rest):] * width + rank[by_two + 2])
    before = np.zeros(size + 4, np.int64)
    before[by_one], before[by_two] = before_one, before_two
    out = np.empty(size, np.int64)
    final = np.arange(len(sampled)) + before[sampled]
    out[final] = sampled
    free = np.ones(size, bool)
    free[final] = False
    out[free] = rest
    return out
