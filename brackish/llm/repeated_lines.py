"""Drops lines that many documents share, and keeps each in one of them.

Lines are hashed and dealt by range of hash, document and position, so even a line that a third of all documents share is
spread over tasks. Each task streams its sorted rows, where the first document of a line is the one that keeps it. What
comes out is a compressed bitmap of kept lines per document; texts are only read again to apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm.common import documents

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3

# Lines are hashed and sent on in batches of about this many.
BATCH_LINES = 1 << 16

_LINES = "line binary, doc_id long, version long, at int"
_NAMES = ["line", "doc_id", "version", "at"]


def _with_version(docs: DataFrame) -> DataFrame:
    """The documents with a hash of their text, which tells rows of one doc_id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))


def _batch(lines: list, doc_ids: list, versions: list, places: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(doc_ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(places, pa.int32())], _NAMES)


def hash_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """A 128-bit hash of each line with `least_chars` signs or more, its document and its number in it.

    ASCII white space at both ends doesn't count, nor does the case of A-Z.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, doc_ids, versions, places = [], [], [], []
        for batch in batches:
            for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for at, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    line = line.strip()
                    if len(line) >= least_chars and (len(line) >= 4 * least_chars or len(line.decode(errors="replace")) >= least_chars):
                        lines.append(xxhash.xxh3_128_digest(line))
                        places.append(at)
                doc_ids += [doc_id] * (len(lines) - len(doc_ids))
                versions += [version] * (len(lines) - len(versions))
                if len(lines) >= BATCH_LINES:
                    yield _batch(lines, doc_ids, versions, places)
                    lines, doc_ids, versions, places = [], [], [], []
        yield _batch(lines, doc_ids, versions, places)

    return _with_version(docs).mapInArrow(hashed, _LINES)


class LineStream:
    """Goes through one task's rows in order of line, and within a line from the largest doc_id down.

    Of each line it keeps the first document's rows and drops those from the `least`-th document on. The rows in between
    wait for the `least`-th document. Where a line may go on in a neighbouring task, the rows of its first documents
    stay open: they come out with their line, to be settled by all the documents that the tasks saw first.
    """

    def __init__(self, least: int):
        self.least, self.line, self.begins = least, None, True
        self.documents: list[int | None] = []
        self.waiting: list[tuple] = []

    def end_line(self, last: bool = False) -> Iterator[tuple]:
        """What is left open of the line: nothing if it lies in this task alone."""
        if self.line is not None and (last or self.begins):
            yield from self.waiting
            # Rows without a place say which documents have the line.
            yield from [(self.line, doc_id, None, None) for doc_id in self.documents]

    def add(self, line: bytes, doc_id: int | None, version: int, at: int) -> Iterator[tuple]:
        if line != self.line:
            yield from self.end_line()
            self.begins = self.line is None
            self.line, self.documents, self.waiting = line, [], []
        if not self.documents or len(self.documents) < self.least and self.documents[-1] != doc_id:
            self.documents.append(doc_id)
            if len(self.documents) == self.least:
                yield from [(None, *row[1:]) for row in self.waiting if row[1] != self.documents[0]]
                self.waiting = [row for row in self.waiting if row[1] == self.documents[0]]
        if len(self.documents) == self.least:
            yield None, doc_id, version, at
        elif len(self.documents) > 1 or self.begins:
            self.waiting.append((line, doc_id, version, at))


def find_repeated(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The places (doc_id, version, at) of lines that `least_documents` documents have, but for those in the largest doc_id."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = LineStream(least_documents)
        for batch in batches:
            found = [out for row in zip(*(column.to_pylist() for column in batch.columns)) for out in state.add(*row)]
            yield _batch(*zip(*found)) if found else _batch([], [], [], [])
        found = list(state.end_line(last=True))
        yield _batch(*zip(*found)) if found else _batch([], [], [], [])

    order = [F.col("line"), F.col("doc_id").desc_nulls_last(), F.col("version"), F.col("at")]
    rows = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(stream, _LINES), "repeated-lines")
    # A few rows for each task, whatever the number of documents that share a line.
    shared = (rows.where("at IS NULL").groupBy("line")
              .agg(F.max("doc_id").alias("keeper"), (F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("documents"))
              .where(F.col("documents") >= least_documents))
    late = rows.where("line IS NOT NULL AND at IS NOT NULL").join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return rows.where("line IS NULL").select(_NAMES[1:]).unionByName(late.select(_NAMES[1:]))


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines to keep of the documents that lose any: rows of doc_id, version (a hash of the text) and keep.

    Lines are equal without regard to ASCII white space at their ends and to the case of A-Z. Those of at least `least_chars`
    signs that `least_documents` documents have stay only in the largest doc_id, there in all places. `keep` is a compressed
    bitmap up to the last line to drop; later lines stay. Null texts have one empty line. Rows without doc_id count as one
    document, the smallest, and so do rows that repeat a doc_id.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for places in batch.column(2):
                dropped = places.values.to_numpy()
                bits = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)
                bits[dropped] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.binary())], ["doc_id", "version", "keep"])

    return (find_repeated(hash_lines(docs, least_chars), least_documents).groupBy("doc_id", "version").agg(F.collect_list("at").alias("at"))
            .mapInArrow(pack, "doc_id long, version long, keep binary"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, with_text: bool = False) -> DataFrame:
    """Applies the bitmaps of keep_bitmaps to every row: doc_id, n_lines, n_dropped, kept_sha256 and with `with_text` the text that is left."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, keep in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py() or b""
                if keep is None:
                    n, dropped = text.count(b"\n") + 1, 0
                else:
                    lines = text.split(b"\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                    kept = [*compress(lines, bits.tolist()), *lines[len(bits):]]
                    n, dropped, text = len(lines), len(lines) - len(kept), b"\n".join(kept)
                out.append((n, dropped, hashlib.sha256(text).hexdigest(), text.decode() if with_text else None))
            n, dropped, digest, text = zip(*out) if out else [()] * 4
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digest, pa.string()), pa.array(text, pa.string())]
            names = ["doc_id", "n_lines", "n_dropped", "kept_sha256", "text"]
            yield pa.RecordBatch.from_arrays(columns[:4 + with_text], names[:4 + with_text])

    texts, keep = _with_version(docs), bitmaps.select(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"), "keep")
    joined = texts.join(keep, texts["doc_id"].eqNullSafe(keep["of_doc"]) & (texts["version"] == keep["of_version"]), "left")
    schema = "doc_id long, n_lines long, n_dropped long, kept_sha256 string" + ", text string" * with_text
    return joined.select("doc_id", "text", "keep").mapInArrow(apply, schema)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that at least three documents share are kept in one of them only."""
    docs = documents(spark, data_dir)
    return drop_lines(docs, keep_bitmaps(docs))


SHARED_LINES_SQL = r"""
WITH t AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM t),
k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
kept AS (
  SELECT doc_id, place, line, keeper IS NULL OR keeper = doc_id AS stays FROM k LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM kept GROUP BY doc_id
"""
