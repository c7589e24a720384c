"""Removes passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash. Hashes are dealt into buckets, where each window's first
document is found; windows of later documents are marked, and marked windows that touch or overlap become one interval
to remove. Only hashes and places are shuffled to find repeats, packed by the thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm.common import RollingHash, WordHashes, documents, mix, shuffle_partitions

WINDOW_WORDS = 13

# Windows gathered in a task before they are packed.
BATCH_WINDOWS = 1 << 21

# Stands for a missing doc_id, which counts as the smallest.
NO_ID = np.iinfo(np.int64).min

PACKED = "part int, is_text boolean, doc_id long, a binary, b binary, c binary"
_NAMES = ["part", "is_text", "doc_id", "a", "b", "c"]


def _squeeze(values: np.ndarray) -> bytes:
    """Packs whole numbers: neighbours' differences, first all lowest bytes, then the next ones, as most are zero."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _stretch(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _later(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same hash."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)
    later = np.zeros(len(hashes), bool)
    if len(starts) < len(hashes):
        ids = doc_ids[order]
        first = np.minimum.reduceat(ids, starts)
        later[order] = ids > np.repeat(first, np.diff(starts, append=len(hashes)))
    return later


def _by_part(parts: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each part's entries, in their order."""
    order = np.argsort(parts, kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(count + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), order[bounds[part]:bounds[part + 1]]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], _NAMES)


def mark_repeats(docs: DataFrame, window: int = WINDOW_WORDS, buckets: int | None = None) -> DataFrame:
    """Packed places (doc_id, first word) of all windows that a document with a smaller doc_id has, dealt by document.

    A task first settles what it can alone: of the windows it has seen in several documents only those of the smallest
    doc_id go on. So a passage that a third of all documents share adds a row per task to its bucket, not per document.
    """
    buckets = buckets or max(256, 4 * shuffle_partitions(docs.sparkSession))

    def found(doc_ids: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
        for part, at in _by_part((mix(doc_ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32), buckets):
            yield part, False, None, _squeeze(doc_ids[at]), _squeeze(places[at]), None

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, roll = WordHashes(), RollingHash(window)
        gathered: list[tuple[int, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(h) for _, h in gathered])
            hashes = np.concatenate([h for _, h in gathered])
            doc_ids = np.repeat(np.array([d for d, _ in gathered], np.int64), sizes)
            places = (np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
            later = _later(hashes, doc_ids)
            rows = list(found(doc_ids[later], places[later]))
            hashes, doc_ids, places = hashes[~later], doc_ids[~later], places[~later]
            for part, at in _by_part((hashes % np.uint64(buckets)).astype(np.int32), buckets):
                rows.append((part, False, None, _squeeze(doc_ids[at]), _squeeze(places[at]), hashes[at].tobytes()))
            return _batch(rows)

        total = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = roll(words(text))
                if len(hashes):
                    gathered.append((NO_ID if doc_id is None else doc_id, hashes))
                    total += len(hashes)
                if total >= BATCH_WINDOWS:
                    yield packed()
                    gathered, total = [], 0
        if gathered:
            yield packed()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets come one after another; each is settled when the next begins. What they mark goes out together."""
        current, kept, marked, size = None, [], [], 0

        def end_bucket() -> int:
            hashes, doc_ids, places = (np.concatenate(x) for x in zip(*kept))
            later = _later(hashes, doc_ids)
            marked.append((doc_ids[later], places[later]))
            kept.clear()
            return len(marked[-1][1])

        def send() -> pa.RecordBatch:
            rows = list(found(*(np.concatenate(x) for x in zip(*marked))))
            marked.clear()
            return _batch(rows)

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current and kept:
                    size += end_bucket()
                current = row["part"]
                doc_ids, places = _stretch(row["a"], np.int64), _stretch(row["b"], np.int32)
                if row["c"] is None:
                    marked.append((doc_ids, places))
                    size += len(places)
                else:
                    kept.append((np.frombuffer(row["c"], np.uint64), doc_ids, places))
                if size >= BATCH_WINDOWS:
                    yield send()
                    size = 0
        if kept:
            end_bucket()
        if marked:
            yield send()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hash_windows, PACKED)
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(settle, PACKED)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, buckets: int | None = None, with_text: bool = False) -> DataFrame:
    """Removes every word in a window of `window` words that also starts in a document with a smaller doc_id.

    Words are runs of other signs than ASCII white space. Windows are judged on the texts as they come, not on what is
    left of them. Returns per row doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space) and with
    `with_text` the kept words as `text`. Null texts count as empty; a null doc_id counts as the smallest. Rows that
    repeat a doc_id are one document: what is marked in one of them goes from all.
    """
    buckets = buckets or max(256, 4 * shuffle_partitions(docs.sparkSession))
    marked = mark_repeats(docs, window, buckets)

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            parts = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            n = len(parts)
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.ones(n, bool)), batch.column(0), batch.column(1).cast(pa.binary()),
                                              pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], _NAMES)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part's marked places come before its texts."""
        current, marks, ids, places = None, [], np.empty(0, np.int64), np.empty(0, np.int32)
        for batch in batches:
            out = []
            for part, is_text, doc_id, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), batch.column(4)):
                if part != current:
                    current, marks, ids, places = part, [], ids[:0], places[:0]
                if not is_text:
                    marks.append((_stretch(a.as_buffer(), np.int64), _stretch(b.as_buffer(), np.int32)))
                    continue
                if marks:
                    ids, places = (np.concatenate(x) for x in zip(*marks))
                    order = np.argsort(ids, kind="stable")
                    ids, places, marks = ids[order], places[order], []
                words = a.as_buffer().to_pybytes().split() if a.is_valid else []
                key = NO_ID if doc_id is None else doc_id
                low, high = np.searchsorted(ids, key, "left"), np.searchsorted(ids, key, "right")
                kept = words
                if low < high:
                    # One more open interval at a window's first word, one less behind its last.
                    steps = np.zeros(len(words) + window + 1, np.int32)
                    starts = np.unique(places[low:high])
                    starts = starts[starts + window <= len(words)]
                    steps[starts] += 1
                    steps[starts + window] -= 1
                    kept = list(compress(words, (np.cumsum(steps)[:len(words)] == 0).tolist()))
                joined = b" ".join(kept)
                out.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if with_text else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()][:4 + with_text]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "text"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names[:len(kinds)])

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_texts, PACKED)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return marked.unionByName(texts).repartition("part").sortWithinPartitions("part", "is_text").mapInArrow(apply, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    return remove_repeats(documents(spark, data_dir))
