"""64-bit hashes of many substrings at once, with NumPy.

``SpanHasher`` keeps prefix sums of ``table[byte] * base**position`` (modulo
2**64), from which the hash of any span follows in constant time.  Equal spans
hash alike wherever they stand, in every process and on every machine.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; the longest array asked for is kept."""
    have = _POWERS.get(base)
    if have is None or len(have) <= n:
        factors = np.full(max(n + 1, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        have = _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    def __init__(self, data: bytes):
        values = _BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]
        values *= _powers(_BASE, len(data))[:-1]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span [start, end) of the data."""
        shifted = (self.sums[ends] - self.sums[starts]) * _powers(_BASE_INVERSE, len(self.sums))[starts]
        return mix(shifted + (ends - starts).astype(np.uint64))


def blocks(sizes: list[int], limit: int = 2_000_000):
    """Ranges (first, last) of consecutive items whose sizes add up to about ``limit``."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)
