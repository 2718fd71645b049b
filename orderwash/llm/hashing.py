"""64-bit fingerprints of stretches of bytes, the same on every machine."""

from __future__ import annotations

import numpy as np

_BYTES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            powers = np.full(n, factor, np.uint64)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ByteSums:
    """Prefix sums of a byte string; equal stretches have equal fingerprints wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers, self.inverse = _tables(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of the ``width`` bytes from every position that has them."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverse[:n]) if n > 0 else np.zeros(0, np.uint64)
