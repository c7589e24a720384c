"""Byte-level BPE encoding and decoding of whole documents.

Merges are driven by a queue over merge ranks: each rank has a bucket of positions in a linked list of symbols, and a
hierarchical bitmap tells by find-first-set which lowest rank has a bucket. One queue merges all new pre-tokens of many
texts together, a whole bucket at a time. The cost per byte doesn't depend on a pre-token's length, so runs of a million
characters are encoded in about linear time.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from brackish.llm.common import documents

# Contractions, letters, digits and other signs with one leading space, then white space. The white space
# is spelt out, as \s differs between regular-expression libraries.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
RANK_FILE = "byte_bpe_50k.tiktoken"

# No pre-token goes on after a run of other signs than white space, so the ids of such a run, with the one
# space before it, don't depend on what surrounds it. Runs are found by a cheap pattern and kept with their ids.
RUN_PATTERN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"

# Longer runs are encoded each time they occur, and at most KNOWN_RUNS are kept, so that what a worker keeps takes some
# 50 MB, and about 100 MB at worst.
KEPT_CHARS = 32
KNOWN_RUNS = 1 << 18

# Texts are encoded, and sent on, together up to this many characters.
SLICE_CHARS = 1 << 20


class RankQueue:
    """Positions by merge rank: `low` has a bit per rank that has a bucket, in words of 256, and `high` a bit per word."""

    def __init__(self, size: int):
        self.buckets: dict[int, list[int]] = {}
        self.low, self.high = [0] * ((size >> 8) + 1), 0

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Adds the places whose rank isn't negative."""
        valid = ranks >= 0
        buckets = self.buckets
        for rank, place in zip(ranks[valid].tolist(), places[valid].tolist()):
            if rank in buckets:
                buckets[rank].append(place)
            else:
                buckets[rank] = [place]
                self.low[rank >> 8] |= 1 << (rank & 255)
                self.high |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its places, in order."""
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.high &= self.high - 1
        places = np.array(self.buckets.pop(rank))
        places.sort()
        return rank, places


class ByteBPE:
    """Encodes texts to ids and decodes ids to bytes by a table of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.runs = re.compile(RUN_PATTERN).findall
        self.known: dict[str, bytes] = {}
        # A symbol that merges with nothing stands between pre-tokens.
        self.edge = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks.get(bytes([b]), self.edge) for b in range(256)])
        keys, merged = [1 << 62], [-1]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    keys.append(left * (self.edge + 1) + right)
                    merged.append(rank)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.array(keys)[order], np.array(merged)[order]

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Reads lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines)
            return cls({base64.b64decode(p[0]): int(p[1]) for p in pairs if p})

    def merged_rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """The rank of merging two symbols, -1 for none."""
        key = left * (self.edge + 1) + right
        at = self.pair_keys.searchsorted(key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes], together: bool = True) -> list[bytes]:
        """The ids of each pre-token, packed: the pair with the lowest rank is merged first, the leftmost among equals.

        All pairs of a rank are merged in one step. That equals merging one by one unless a merge makes a pair of a
        lower rank, which would go before the rest of the step; pre-tokens where this happens are merged anew, with
        `together` off, by steps of one pair.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        edges = np.concatenate([[0], np.cumsum(sizes + 1)])
        symbol = self.byte_ids[np.frombuffer(b"\0" + b"".join([p + b"\0" for p in pieces]), np.uint8)]
        symbol[edges] = self.edge
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive = symbol != self.edge
        pair = np.append(self.merged_rank(symbol[:-1], symbol[1:]), -1)
        queue, again = RankQueue(self.edge), set()
        queue.push(pair, np.arange(n))
        while queue.high:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others are stale: one of their symbols has changed since
            if not together and len(at) > 1:
                queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            if not len(at):
                continue
            overlaps = after[at[:-1]] == at[1:]
            if overlaps.any():  # of pairs that overlap in a row, every other one is merged
                first = np.flatnonzero(np.concatenate([[True], ~overlaps]))
                at = at[(np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) % 2 == 0]
            gone = after[at]
            end, left = after[gone], before[at]
            right_rank = self.merged_rank(rank, symbol[end])
            symbol[at], after[at], before[end] = rank, end, at
            alive[gone], pair[gone] = False, -1
            if together:
                early = (right_rank >= 0) & (right_rank < rank)
                if early.any():
                    again.update(np.searchsorted(edges, at[early]).tolist())
            touching = end[:-1] == at[1:]
            if touching.any():
                right_rank[:-1][touching] = self.merged_rank(rank, rank)
                left = left[np.concatenate([[True], ~touching])]
            left_rank = self.merged_rank(symbol[left], rank)
            pair[at], pair[left] = right_rank, left_rank
            ranks, places = np.concatenate([right_rank, left_rank]), np.concatenate([at, left])
            if together:
                early = (ranks >= 0) & (ranks < rank)
                if early.any():
                    again.update(np.searchsorted(edges, places[early]).tolist())
            queue.push(ranks, places)
        packed = symbol[alive].astype("<u4").tobytes()
        ends = (np.cumsum(alive)[edges] * 4).tolist()
        found = [packed[a:b] for a, b in zip(ends, ends[1:])]
        for i in again:
            found[i - 1] = self.merge([pieces[i - 1]], together=False)[0]
        return found

    def _learn(self, runs: set[str]) -> dict[str, bytes]:
        """The packed ids of runs."""
        split = {run: [p.encode() for p in self.split(run)] for run in runs}
        pieces = {p for parts in split.values() for p in parts}
        ids = {p: self.ranks[p].to_bytes(4, "little") for p in pieces if p in self.ranks}
        rest = [p for p in pieces if p not in ids]
        ids.update(zip(rest, self.merge(rest)))
        return {run: b"".join([ids[p] for p in parts]) for run, parts in split.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        runs = [self.runs(text) for text in texts]
        found = set().union(*runs)
        new = found - self.known.keys()
        if len(self.known) + len(new) > KNOWN_RUNS:
            self.known, new = {}, found
        ids = self.known
        ids.update(self._learn(new))
        packed = [np.frombuffer(b"".join([ids[r] for r in of_text]), "<u4") for of_text in runs]
        for run in new:
            if len(run) > KEPT_CHARS:
                del ids[run]
        return packed

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts, null as empty, in lists that end with the text that brings them to `chars` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def ship_file(spark: SparkSession, path: str) -> str:
    """Sends a local file to every executor and returns the name to look it up by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encodes every whole `text` by the ranks in `rank_file` and decodes the ids again.

    Returns one row per row of `docs`: doc_id, n_tokens, the hash of the ids as decimal text, the hash of the
    decoded bytes, and with `with_ids` the ids (array<int>). A null text counts as empty and has no tokens.
    Other columns of `docs` are not read; rows are independent, so repeated rows and null ids are kept as they are.
    """
    name = ship_file(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.set_threshold(500_000)  # encoding makes many lists and no cycles
        bpe = ByteBPE.from_file(SparkFiles.get(name))
        decimal = {i: str(i) for i in bpe.token}
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + with_ids]
        for batch in batches:
            start = 0
            for part in slices(batch.column(1)):
                counts, ids_hash, text_hash, all_ids = [], [], [], []
                for packed in bpe.encode(part):
                    ids = packed.tolist()
                    counts.append(len(ids))
                    ids_hash.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text_hash.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                    if with_ids:
                        all_ids.append(packed.astype(np.int32))
                columns = [batch.column(0).slice(start, len(part)), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
                if with_ids:
                    columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)
                start += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    return encode_documents(documents(spark, data_dir), rank_path())
