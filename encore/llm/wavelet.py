"""Wavelet matrix: a sequence of token ids as bit planes with rank and select.

The planes hold the ids' bits from the highest to the lowest. Each plane is in
the order that the planes above leave: first what had a 0 there, then what
had a 1. Counts of ones before every block of 512 bits make ranks constant-time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_MAGIC = b"WVM1"


class WaveletMatrix:
    """Read access to the ids of one shard."""

    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray):
        self.n, self.zeros, self.planes = n, zeros, planes
        self.bits = len(planes)
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int = 16) -> WaveletMatrix:
        """From ids below ``2 ** bits``."""
        ids, zeros = ids.astype(np.uint16 if bits <= 16 else np.uint32), np.zeros(bits, np.uint32)
        planes = np.zeros((bits, -(-len(ids) // BLOCK) * (BLOCK // 8)), np.uint8)
        for plane in range(bits):
            one = (ids & ids.dtype.type(1 << (bits - 1 - plane))) != 0
            packed = np.packbits(one)
            planes[plane, : len(packed)] = packed
            low = ids[~one]
            zeros[plane] = len(low)
            ids = np.concatenate((low, ids[one]))
        return cls(int(sum(zeros[:1])) + int(len(ids) - sum(zeros[:1])), zeros, planes)

    def to_bytes(self) -> bytes:
        """Header, zeros of each plane and the planes, all little-endian."""
        return _MAGIC + np.array([self.bits, self.n], "<u8").tobytes() + self.zeros.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        if bytes(data[:4]) != _MAGIC:
            raise ValueError("not a wavelet matrix")
        bits, n = (int(x) for x in np.frombuffer(data, "<u8", 2, 4))
        zeros = np.frombuffer(data, "<u4", bits, 20)
        return cls(n, zeros, np.frombuffer(data, np.uint8, offset=20 + 4 * bits).reshape(bits, -1))

    def _rank1(self, plane: int, at: int) -> int:
        """Ones of a plane before a position."""
        if self._ones is None:
            blocks = np.bitwise_count(self.planes).reshape(self.bits, -1, BLOCK // 8).sum(2, dtype=np.int64)
            self._ones = np.concatenate((np.zeros((self.bits, 1), np.int64), np.cumsum(blocks, 1)), 1)
        block, rest = divmod(at, BLOCK)
        inside = np.unpackbits(self.planes[plane, block * BLOCK // 8 : (at + 7) // 8])[:rest]
        return int(self._ones[plane, block]) + int(inside.sum())

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for plane in range(self.bits):
            ones = self._rank1(plane, at)
            bit = int(self.planes[plane, at >> 3]) >> (7 - (at & 7)) & 1
            value = value << 1 | bit
            at = int(self.zeros[plane]) + ones if bit else at - ones
        return value

    def _narrow(self, token: int, low: int, high: int) -> tuple[int, int]:
        for plane in range(self.bits):
            a, b = self._rank1(plane, low), self._rank1(plane, high)
            if token >> (self.bits - 1 - plane) & 1:
                low, high = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, first: int = 0, end: int | None = None) -> int:
        """How often an id occurs from position ``first`` to before ``end``."""
        if not 0 <= token < 1 << self.bits:
            return 0
        low, high = self._narrow(token, first, self.n if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Position of the id's occurrence number ``k`` (from 0)."""
        low, high = (self._narrow(token, 0, self.n)) if 0 <= token < 1 << self.bits else (0, 0)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for plane in reversed(range(self.bits)):
            one = token >> (self.bits - 1 - plane) & 1
            want = at - int(self.zeros[plane]) if one else at
            a, b = 0, self.n  # the last position with `want` such bits before it
            while b - a > 1:
                middle = (a + b) // 2
                ones = self._rank1(plane, middle)
                a, b = (middle, b) if (ones if one else middle - ones) <= want else (a, middle)
            at = a
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the lowest."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[plane], count=self.n).view(bool)
            before, zeros = np.empty_like(ids), int(self.zeros[plane])
            before[~one] = ids[:zeros]
            before[one] = ids[zeros:] | ids.dtype.type(1 << (self.bits - 1 - plane))
            ids = before
        return ids
