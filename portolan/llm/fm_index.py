"""A compressed full-text index over whole-number symbols, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts ordered by their first ``depth`` symbols, then by place."""
    rank, reach = text.astype(np.int64), 1
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        _, rank = np.unique(rank * (len(text) + int(rank.max()) + 2) + after, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


class _Bits:
    """Packed bits that count the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = self._words[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return self._before[word] + np.bitwise_count(below)


class FMIndex:
    """Finds patterns of up to ``depth`` symbols in ``text`` (symbols from 0 up).

    The Burrows-Wheeler transform is kept as a wavelet tree, one packed bit
    vector per bit of the alphabet; ``places`` gives where each row's suffix starts.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        self.places = _sorted_suffixes(text, depth)
        transformed = text[self.places - 1]
        symbols = int(text.max()) + 1
        self._levels = []
        left = transformed
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (left >> bit) & 1
            self._levels.append((bit, _Bits(ones)))
            left = np.concatenate((left[ones == 0], left[ones == 1]))
        counts = np.bincount(text, minlength=symbols)
        every = np.arange(symbols)
        self._shift = np.cumsum(counts) - counts - self._descend(every, np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            ones = level.ones(place)
            place = np.where((symbol >> bit) & 1, level.zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Row bounds after putting ``symbol`` before the pattern that ``place`` bounds."""
        return self._shift[symbol] + self._descend(symbol, place)


def matching_lengths(index: FMIndex, text: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For streamed text that the index holds too: how far back from each end it also occurs elsewhere.

    Returns, per end, the length of the longest suffix of ``text[:end]``, up to
    ``most``, with a second occurrence, and the row bounds of the last step.
    """
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), index.size, np.int64)
    length = np.zeros(len(ends), np.int64)
    alive = np.arange(len(ends))
    for step in range(1, most + 1):
        symbol = text[ends[alive] - step]
        bounds = index.extend(np.concatenate((symbol, symbol)), np.concatenate((low[alive], high[alive])))
        low[alive], high[alive] = bounds[:len(alive)], bounds[len(alive):]
        alive = alive[high[alive] - low[alive] > 1]
        length[alive] = step
        if not len(alive):
            break
    return length, low, high
