"""Wavelet matrix: a number sequence as bit planes that can be searched without decoding it.

Plane by plane, from the highest bit down, the numbers are parted by that bit,
zeros first, in stable order.  A running count of ones for every 512 bits makes
``rank`` and ``select`` on a plane short lookups, and these give single
numbers, counts within a range and all places of a number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS = 8           # 64-bit words between two counts
BITS = 64 * WORDS
_AT = 64 * np.arange(WORDS)
# Places that ``select`` looks up at once: each takes half a kilobyte.
CHUNK = 20_000


@dataclass
class Plane:
    words: np.ndarray       # uint64, lines of WORDS
    before: np.ndarray      # ones before each line, and in all
    zeros: int

    @classmethod
    def of(cls, ones: np.ndarray) -> "Plane":
        packed = np.packbits(ones, bitorder="little").tobytes()
        return cls.read(packed, len(ones))

    @classmethod
    def read(cls, packed: bytes, size: int) -> "Plane":
        padded = np.zeros((size // BITS + 1) * WORDS * 8, dtype=np.uint8)
        padded[:len(packed)] = np.frombuffer(packed, dtype=np.uint8)
        words = padded.view("<u8").reshape(-1, WORDS)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words).sum(axis=1, dtype=np.int64))])
        return cls(words, before, size - int(before[-1]))

    def packed(self, size: int) -> bytes:
        return self.words.tobytes()[:(size + 7) // 8]

    def bits(self, size: int) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8).ravel(), count=size, bitorder="little").astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        line = places // BITS
        inside = np.clip((places % BITS)[:, None] - _AT, 0, 64)
        # A shift by 64 isn't defined, so the full mask is made in two steps.
        mask = (np.uint64(1) << np.minimum(inside, 63).astype(np.uint64)) - np.uint64(1)
        mask |= np.where(inside == 64, np.uint64(1) << np.uint64(63), np.uint64(0))
        return self.before[line] + np.bitwise_count(self.words[line] & mask).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The place of each bit of the given kind, counted from 0."""
        before = self.before if bit else np.arange(len(self.before)) * BITS - self.before
        out = np.empty(len(numbers), dtype=np.int64)
        for at in range(0, len(numbers), CHUNK):
            some = numbers[at:at + CHUNK]
            line = np.searchsorted(before, some, side="right") - 1
            bits = np.unpackbits(self.words[line].view(np.uint8), axis=1, bitorder="little") == bit
            reached = np.cumsum(bits, axis=1, dtype=np.int32) > (some - before[line])[:, None]
            out[at:at + CHUNK] = line * BITS + reached.argmax(axis=1)
        return out


@dataclass
class WaveletMatrix:
    size: int
    planes: list[Plane]     # of the highest bit first

    @classmethod
    def of(cls, numbers: np.ndarray) -> "WaveletMatrix":
        planes = []
        for bit in reversed(range(int(numbers.max()).bit_length() if len(numbers) else 0)):
            ones = (numbers >> bit) & 1 == 1
            planes.append(Plane.of(ones))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])
        return cls(len(numbers), planes)

    @classmethod
    def read(cls, size: int, packed: list[bytes]) -> "WaveletMatrix":
        return cls(size, [Plane.read(p, size) for p in packed])

    def packed(self) -> list[bytes]:
        return [p.packed(self.size) for p in self.planes]

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, dtype="<u4")
        for bit, plane in enumerate(reversed(self.planes)):
            ones, parted = plane.bits(self.size), out
            out = np.empty_like(parted)
            out[~ones] = parted[:plane.zeros]
            out[ones] = parted[plane.zeros:] | np.uint32(1 << bit)
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        out, places = np.zeros(len(places), dtype=np.int64), np.asarray(places, dtype=np.int64)
        for plane in self.planes:
            line, inside = places // BITS, places % BITS
            ones = (plane.words[line, inside // 64] >> (inside % 64).astype(np.uint64)) & np.uint64(1) == 1
            rank = plane.rank(places)
            out = 2 * out + ones
            places = np.where(ones, plane.zeros + rank, places - rank)
        return out

    def _range(self, number: int, first: int, end: int) -> tuple[int, int]:
        """Where the last plane has parted the number's occurrences between two places to."""
        if number >> len(self.planes):
            return 0, 0
        ends = np.array([first, end], dtype=np.int64)
        for bit, plane in zip(reversed(range(len(self.planes))), self.planes):
            rank = plane.rank(ends)
            ends = plane.zeros + rank if number >> bit & 1 else ends - rank
        return int(ends[0]), int(ends[1])

    def count(self, number: int, first: int = 0, end: int | None = None) -> int:
        """How often a number stands from ``first`` to before ``end``."""
        low, high = self._range(number, first, self.size if end is None else end)
        return high - low

    def places(self, number: int) -> np.ndarray:
        """All places of a number, ascending."""
        found = np.arange(*self._range(number, 0, self.size))
        for bit, plane in enumerate(reversed(self.planes)):
            one = number >> bit & 1
            found = plane.select(one, found - plane.zeros if one else found)
        return found
