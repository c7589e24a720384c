"""Helpers shared by the corpus operators: table access, word hashing and joins that survive hot keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A key is hot when it holds more than one in HOT_SHARE of all rows, so there are fewer than HOT_SHARE hot keys.
HOT_SHARE = 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two columns of the documents table that the operators need."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text):
    """Lower-cases A-Z and leaves every other letter as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def lookup(facts: DataFrame, table: DataFrame, key: str, weight: str, total: int, how: str = "inner") -> DataFrame:
    """Joins `facts` with `table`, which has one row per `key` and that key's number of facts in `weight`.

    Keys that hold more than a thousandth of all `total` facts are joined by broadcast: there are fewer than
    a thousand of them whatever the size of the tables. All other keys are joined by shuffling. Both inputs
    are read twice, so pass written tables.
    """
    is_hot = F.col(weight) * HOT_SHARE > F.lit(total)
    hot, cold = table.where(is_hot), table.where(~is_hot)
    direct = facts.join(F.broadcast(hot), key)
    rest = facts.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, how)
    return direct.unionByName(rest)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that any part of them can choose a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


# An odd multiplier has an inverse modulo 2**64, which lets one running sum give every window's hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of every `width` consecutive items of an array of 64-bit hashes.

    The hash of items i..i+width-1 is the sum of item[i+j] * B**-j. It comes from a running sum of
    item[k] * B**-k, so the cost doesn't depend on the width.
    """

    def __init__(self, width: int):
        self.width = width
        self.down = np.ones(1, np.uint64)
        self.up = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.down) < n:
            size = 1 << (n - 1).bit_length()
            for name, step in (("down", _INVERSE), ("up", _BASE)):
                powers = np.full(size, step, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))

    def __call__(self, items: np.ndarray) -> np.ndarray:
        n = len(items) - self.width + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        self._grow(len(items))
        sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * self.down[: len(items)], out=sums[1:])
        return mix((sums[self.width:] - sums[:n]) * self.up[:n])


# Long texts are hashed in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 1 << 20


class WordHashes:
    """64-bit hashes of a text's words: runs of other signs than ASCII white space, `fold`ed to A-Z in lower case.

    A word's hash comes from a running sum over the text's bytes, as in RollingHash, so no word is handled by itself.
    """

    def __init__(self, fold: bool = False):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold:
            self.values[65:91] = self.values[97:123]
        self.is_space = np.zeros(256, bool)
        self.is_space[[9, 10, 11, 12, 13, 32]] = True
        self.rolling = RollingHash(1)

    def _piece(self, data: np.ndarray) -> np.ndarray:
        edges = np.flatnonzero(np.diff(self.is_space[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        self.rolling._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.rolling.down[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.rolling.up[starts] + (ends - starts).astype(np.uint64))

    def __call__(self, text: pa.Scalar) -> np.ndarray:
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
        found, start = [], 0
        while start < len(data):
            end = start + PIECE_BYTES
            while end < len(data) and not self.is_space[data[end]]:
                end += 1
            found.append(self._piece(data[start:end]))
            start = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)
