"""Elias-Fano coding of non-decreasing integers.

The low bits of each value are packed; the high bits are counted in unary in a
bit vector, where the i-th set bit holds the i-th value. ``select`` finds that
bit from counts sampled once per 512 bits, so a value is read without decoding
the others.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_BITS = 512
_HEADER = struct.Struct("<QQB")


def _pack(values: np.ndarray, width: int) -> bytes:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of non-negative integers."""
    values = np.asarray(values, dtype=np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    marks = np.zeros((top >> width) + n + 1, dtype=np.uint8)
    marks[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
    return _HEADER.pack(n, len(marks), width) + _pack(values, width) + np.packbits(marks, bitorder="little").tobytes()


class EliasFano:
    """Random access to a coded sequence."""

    def __init__(self, data: bytes):
        self.n, self.n_marks, self.width = _HEADER.unpack_from(data)
        split = _HEADER.size + (self.n * self.width + 7) // 8
        self._low = np.frombuffer(data, np.uint8, split - _HEADER.size, _HEADER.size)
        self._high = np.frombuffer(data, np.uint8, offset=split)
        ones = np.bitwise_count(self._high).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), SAMPLE_BITS // 8)))])

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        sample = int(np.searchsorted(self._before, i, side="right")) - 1
        at = sample * SAMPLE_BITS // 8
        bits = np.unpackbits(self._high[at : at + SAMPLE_BITS // 8], bitorder="little")
        mark = at * 8 + int(np.flatnonzero(bits)[i - self._before[sample]])
        begin = i * self.width
        window = int.from_bytes(self._low[begin // 8 : (begin + self.width + 7) // 8].tobytes(), "little")
        return ((mark - i) << self.width) | ((window >> (begin % 8)) & ((1 << self.width) - 1))

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self._low, bitorder="little", count=self.n * self.width).reshape(self.n, self.width)
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.width)) | low
