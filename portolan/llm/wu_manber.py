"""Searching a text for many word sequences of one length at once, skipping most of it."""

from __future__ import annotations

import numpy as np

from portolan.llm.hashing import MULTIPLIER, mix

#: Bits of a block's hash in the shift table.
_BLOCK_BITS = 24
_SPREAD = np.uint64(MULTIPLIER)


class PatternSet:
    """Patterns of ``length`` words each, found by the Wu-Manber method.

    ``words`` holds a number from 1 up for each word of a collection, and a
    pattern starts at each of ``starts``. A block is the last two words of the
    place under test (one, for patterns of one word). The shift table tells by
    the block's hash how far the search can move on; blocks that may end a
    pattern lead to the patterns of that hash, whose words are then compared.

    Equal patterns form a group: group ``i`` starts at the places
    ``places[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        ends = length - self.block
        blocks = self._blocks(words)
        self._shift = np.full(1 << _BLOCK_BITS, min(ends + 1, 255), np.uint8)
        for place in range(max(0, ends - 254), ends + 1):
            self._shift[blocks[starts + place]] = ends - place
        keys = self._keys(words, blocks, starts)
        order = np.argsort(keys, kind="stable")
        keys, self.places = keys[order], starts[order]
        heads = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | ~self._equal(words, self.places[1:], self.places[:-1]))))
        self._group_keys, self.bounds = keys[heads], np.append(heads, len(keys))

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        """The hash of the block that starts at each word."""
        blocks = words.astype(np.uint64) * _SPREAD
        if self.block == 2:
            blocks = (blocks[:-1] ^ words[1:].astype(np.uint64)) * _SPREAD
        return blocks >> np.uint64(64 - _BLOCK_BITS)

    def _keys(self, words: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For the pattern that may start at each of ``starts``: the hash of its last block, then that of all its words."""
        whole = np.zeros(len(starts), np.uint64)
        for i in range(self.length):
            whole = (whole ^ words[starts + i].astype(np.uint64)) * _SPREAD
        return (blocks[starts + self.length - self.block] << np.uint64(64 - _BLOCK_BITS)) | (mix(whole) >> np.uint64(_BLOCK_BITS))

    def _equal(self, words: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
        same = np.ones(len(at), bool)
        for i in range(self.length):
            same &= words[at + i] == self.words[places + i]
        return same

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and group of every occurrence in a text, overlapping ones too; words of no pattern are 0."""
        nothing = np.zeros(0, np.int64)
        if len(words) < self.length:
            return nothing, nothing
        blocks = self._blocks(words)
        steps, place, tested = self._shift[blocks].tobytes(), self.length - self.block, []
        while place < len(steps):
            if steps[place]:
                place += steps[place]
            else:
                tested.append(place)
                place += 1
        if not tested:
            return nothing, nothing
        starts = np.array(tested) - (self.length - self.block)
        keys = self._keys(words, blocks, starts)
        group, last = (np.searchsorted(self._group_keys, keys, side) for side in ("left", "right"))
        found = []
        while len(starts := starts[(open_ := group < last)]):
            group, last = group[open_], last[open_]
            same = self._equal(words, starts, self.places[self.bounds[group]])
            found.append((starts[same], group[same]))
            # Different patterns of one hash stand side by side.
            starts, group, last = starts[~same], group[~same] + 1, last[~same]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (nothing, nothing)
