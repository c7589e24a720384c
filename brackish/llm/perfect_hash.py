"""Minimal perfect hashes of byte strings, made in shards and looked up many words at a time.

A shard has levels of bits. A key sets the bit that its digest names on the first level where no other key of the shard
names the same one, so each key has one bit and its slot is the number of bits set before it. Keys are stored in slot
order, and a looked-up word counts only if it equals the key in its slot.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from brackish.llm.common import mix

# A level has this many bits for each key that is left for it.
BITS_PER_KEY = 2


def digests(keys: Iterable[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def shard_hash(digest: np.ndarray) -> np.ndarray:
    """A whole number of 63 bits for each digest; modulo the number of shards it names a key's shard."""
    return (digest[:, 0] >> np.uint64(1)).astype(np.int64)


def _places(digest: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """The bit that each digest names among `size` ones of a level."""
    return (mix(digest[:, 1] + np.uint64(level) * digest[:, 0]) % np.asarray(size, np.uint64)).astype(np.int64)


def build_shard(keys: list[bytes]) -> tuple[list[int], bytes, list[bytes]]:
    """Sizes of the levels, their bits, packed, and the keys in slot order. Keys must differ."""
    digest, rest = digests(keys), np.arange(len(keys))
    sizes, bits, order = [], [], []
    while len(rest):
        size = BITS_PER_KEY * len(rest)
        at = _places(digest[rest], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        order.append(rest[placed][np.argsort(at[placed])])
        sizes.append(size)
        bits.append(alone)
        rest = rest[~placed]
    if not keys:
        return [], b"", []
    return sizes, np.packbits(np.concatenate(bits)).tobytes(), [keys[i] for i in np.concatenate(order)]


class ShardedHash:
    """The results of build_shard for some of `total` shards, by their number."""

    def __init__(self, by_number: dict[int, tuple[list[int], bytes, list[bytes]]], total: int):
        self.first, self.total = min(by_number), total
        shards = [by_number.get(i, ([], b"", [])) for i in range(self.first, max(by_number) + 1)]
        levels = max([len(sizes) for sizes, _, _ in shards], default=0)
        self.sizes = np.array([[*sizes, *[0] * (levels - len(sizes))] for sizes, _, _ in shards], np.int64).reshape(-1, levels)
        self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        self.bits = np.concatenate([np.empty(0, bool), *[np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(sizes)).astype(bool) for sizes, bits, _ in shards]])
        self.slots = np.cumsum(self.bits, dtype=np.int32) - 1
        self.keys = pa.array([key for _, _, keys in shards for key in keys], pa.binary())
        # Slots of shard first + i are edges[i] to edges[i + 1] - 1.
        self.edges = np.cumsum([0, *[len(keys) for _, _, keys in shards]])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places in `words` of those that are keys, and their slots."""
        digest = digests(words)
        shard = shard_hash(digest) % self.total - self.first
        left = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        places, slots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            at = self.starts[shard[left], level] + _places(digest[left], level, self.sizes[shard[left], level])
            hit = self.bits[at]
            places.append(left[hit])
            slots.append(self.slots[at[hit]].astype(np.int64))
            left = left[~hit]
        place, slot = np.concatenate(places), np.concatenate(slots)
        same = pc.equal(pa.array(words, pa.binary()).take(pa.array(place)), self.keys.take(pa.array(slot))).to_numpy(zero_copy_only=False)
        return place[same.astype(bool)], slot[same.astype(bool)]
