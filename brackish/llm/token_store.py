"""Tokenised documents as binary files: one array of ids and the documents' boundaries in Elias-Fano code.

A file holds a run of documents in ascending order of doc_id:

    magic "TOKS1\\n", bytes per id (1), documents (8), of these without doc_id (8), smallest doc_id (8, signed),
    doc_ids less the smallest (Elias-Fano), where each document ends in the id array (Elias-Fano),
    the ids (2 or 4 bytes each, little-endian), a closing line feed.

The numbers in the file names give the order of the files, and a file's first id follows the last one of the file before it.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import shared_dir
from brackish.llm.byte_bpe import ship_file
from brackish.llm.common import documents
from brackish.llm.elias_fano import EliasFano, encode

MAGIC = b"TOKS1\n"
_HEAD = struct.Struct("<6sBQQq")
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2

# A file is closed when it has so many ids, so a reader's memory doesn't depend on the size of the table.
FILE_IDS = 1 << 23


# The ids of so many words are kept; then the tokenizer starts anew.
KEPT_WORDS = 1 << 20


class WordTokenizer:
    """The tokenizers library on whole texts, with the ids of frequent words kept.

    A vocabulary that turns white space into word ends never joins letters across it, so a text's ids are those of
    its words, one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kept: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.split()
        new = [w for w in set(words) if w not in self.kept]
        if new:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
                new = list(set(words))
            for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
                self.kept[word] = array("I", found.ids).tobytes()
        return b"".join(map(self.kept.__getitem__, words))


@lru_cache(maxsize=1)
def kept_tokenizer(path: str) -> WordTokenizer:
    """A worker process runs many tasks, and each finds the frequent words of those before it."""
    return WordTokenizer(path)


def pack_file(doc_ids: list[int | None], ends: np.ndarray, ids: bytes) -> bytes:
    """One file's content but for the closing line feed. `doc_ids` ascend, with nulls first; `ids` have 4 bytes each."""
    nulls = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[nulls:], np.int64)
    first = int(known[0]) if len(known) else 0
    values = np.frombuffer(ids, "<u4")
    width = 2 if not len(values) or values.max() < 1 << 16 else 4
    return b"".join([_HEAD.pack(MAGIC, width, len(doc_ids), nulls, first), encode((known - first).astype(np.uint64)), encode(ends), values.astype(f"<u{width}").tobytes()])


class TokenFile:
    """Reads one file: `doc_ids`, `ends` and `ids`."""

    def __init__(self, data: bytes):
        magic, width, n, nulls, first = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        known = EliasFano(data, _HEAD.size)
        self.ends = EliasFano(data, known.end)
        self.doc_ids = [None] * nulls + (known.all() + first).tolist()
        total = self.ends[n - 1] if n else 0
        self.ids = np.frombuffer(data, f"<u{width}", total, self.ends.end)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the file."""
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Tokenises every whole `text` and writes the ids, each document closed by `end_id`, to new files under `path`.

    Documents are dealt out by ranges of doc_id. Null texts count as empty; null doc_ids come first; rows that repeat
    a doc_id are all written, next to each other.
    """
    name = ship_file(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_tokenizer(SparkFiles.get(name))
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        ends: list[int] = []
        total = 0
        for doc_id, text in itertools.chain.from_iterable(zip(b.column(0), b.column(1)) for b in batches):
            data = tokenizer.encode(text.as_buffer().to_pybytes() if text.is_valid else b"")
            doc_ids.append(doc_id.as_py())
            parts += [data, end]
            total += len(data) // 4 + 1
            ends.append(total)
            if total >= FILE_IDS:
                yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, np.array(ends), b"".join(parts))], pa.binary())], ["content"])
                doc_ids, parts, ends, total = [], [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, np.array(ends), b"".join(parts))], pa.binary())], ["content"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a row's bytes into a file as they are, and a line feed after them, on any storage Spark knows.
    (rows.mapInArrow(pack, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Reads files back: per document doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [len(TokenFile(c.as_buffer()).ids) for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["path", "total"])

    # One small row per file of FILE_IDS ids.
    totals = sorted(((r.path, r.total) for r in files.select("path", "content").mapInArrow(sizes, "path string, total long").collect()),
                    key=lambda f: [int(n) for n in re.search(r"part-(\d+)-.*-c(\d+)[^/]*$", f[0]).groups()])
    starts = dict(zip((p for p, _ in totals), itertools.accumulate((n for _, n in totals), initial=0)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_buffer())
                ends = file.ends.all()
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(begins + starts[where.as_py()], pa.int64()), pa.array(ends - begins, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "content").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists them as read back."""
    path = f"{shared_dir(spark)}/brackish/tokens/{uuid.uuid4().hex}"
    write_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), path)
    return read_tokens(spark, path)
