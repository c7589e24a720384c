"""Elias-Fano coding of a non-decreasing sequence of whole numbers, with constant-time access.

Each value is cut in two: its low bits are stored as they are, its high part in unary in a bit vector. With n values up
to u this takes about n * (2 + log2(u / n)) bits, near the least possible. Every 256th one-bit's place is stored, so
that the i-th value is found by a short scan.
"""

from __future__ import annotations

import struct

import numpy as np

SELECT_EVERY = 256
_HEAD = struct.Struct("<QQBQ")


def encode(values: np.ndarray) -> bytes:
    """Encodes a non-decreasing array of whole numbers from 0 on."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros((int(ones[-1]) // 8 + 1) * 8 if n else 0, np.uint8)
    high[ones] = 1
    low = ((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    samples = ones[::SELECT_EVERY].astype("<u4")
    packed = np.packbits(high, bitorder="little").tobytes()
    return b"".join([_HEAD.pack(n, top, low_bits, len(packed)), packed, samples.tobytes(), np.packbits(low.ravel(), bitorder="little").tobytes()])


class EliasFano:
    """Reads an encoded sequence: one value by its place, or all of them."""

    def __init__(self, data: bytes, at: int = 0):
        self.n, self.top, self.low_bits, size = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        self.high = np.frombuffer(data, np.uint8, size, at)
        at += size
        count = -(-self.n // SELECT_EVERY)
        self.samples = np.frombuffer(data, "<u4", count, at)
        at += 4 * count
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at)
        self.end = at + len(self.low)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """The i-th value: from the nearest stored place, on to the i-th one-bit."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, left = int(self.samples[i // SELECT_EVERY]), i % SELECT_EVERY
        byte, skip = place >> 3, place & 7
        word = int(self.high[byte]) >> skip << skip
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        start = i * self.low_bits
        piece = int.from_bytes(self.low[start >> 3:(start + self.low_bits + 7) >> 3].tobytes(), "little")
        return (place - i) << self.low_bits | piece >> (start & 7) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        if not self.n:
            return np.empty(0, np.int64)
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (high << self.low_bits) | low
