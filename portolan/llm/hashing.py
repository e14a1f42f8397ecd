"""Hashes of every stretch of a token sequence, from running sums."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size not in _POWERS:
        steps = np.full((2, size), [[MULTIPLIER], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        up, down = np.cumprod(steps, axis=1)
        _POWERS[size] = up, down
    return _POWERS[size]


class Stretches:
    """Hashes of ``codes[start:end]`` for any bounds, equal for equal stretches."""

    def __init__(self, codes: np.ndarray):
        size = max(1 << 12, 1 << int(len(codes)).bit_length())
        self._up, down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * down[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._up[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` tokens, by start."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._up[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
