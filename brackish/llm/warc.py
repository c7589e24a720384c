"""WARC archives written from and read into a table of payload chunks.

A record's payload travels as rows (record, chunk number, bytes), so that neither writing nor reading allocates more
than a chunk of an oversized record. Each chunk row carries the SHA-1 of the payload up to its end; the last one's is
the payload's digest. In the archive, a payload of several chunks is a segmented record: the first chunk is in the
`response`, the others in `continuation` records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize, shared_dir
from brackish.llm.common import lookup

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 1000

CHUNK_SCHEMA = "record_id long, chunk_no long, is_last boolean, payload_bytes long, payload_digest string"


def chunk_table(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of records (record_id, payload string or binary), without their bytes.

    `payload_bytes` and `payload_digest` cover the payload up to the chunk's end. A null payload counts as empty and
    has one empty chunk.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                view = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                digest = hashlib.sha1()
                for start in range(0, max(len(view), 1), chunk_bytes):
                    part = view[start:start + chunk_bytes]
                    digest.update(part)
                    end = start + len(part)
                    rows.append((record, start // chunk_bytes, end == len(view), end, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) if rows else pa.array([]) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string())],
                                             ["record_id", "chunk_no", "is_last", "payload_bytes", "payload_digest"])

    return records.mapInArrow(chunks, CHUNK_SCHEMA)


def revisits(digests: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Adds `refers_to` to rows (record_id, payload_bytes, payload_digest), a written table.

    Of records with equal payloads of at least `least_bytes`, the one with the largest id is kept whole and the others
    refer to it. `refers_to` is null where a record is kept whole.
    """
    long = digests.where(F.col("payload_bytes") >= least_bytes)
    groups = materialize(long.groupBy("payload_digest").agg(F.max("record_id").alias("kept_id"), F.count("*").alias("copies")), "warc-groups")
    found = lookup(long, groups.where("copies > 1"), "payload_digest", "copies", digests.count(), how="left").select(*digests.columns, "kept_id")
    rest = digests.where(F.col("payload_bytes") < least_bytes).withColumn("kept_id", F.lit(None).cast("long"))
    refers = F.when(F.col("record_id") != F.col("kept_id"), F.col("kept_id"))
    return found.unionByName(rest).withColumn("refers_to", refers).drop("kept_id")


def _urn(archive: str, record: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.UUID(archive), str(record))}>"


def _boundary(archive: str) -> str:
    """What every record of the archive begins with. The archive's random id keeps it from occurring in a payload."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def record_segments(archive: str, date: str, record: int | None, uri: str | None, payload: memoryview, size: int, digest: str, refers_to: int | None, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records that hold one payload, each without its closing line feed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    own = _urn(archive, record)
    for number, start in enumerate(range(0, max(len(payload), 1), chunk_bytes), 1):
        part = payload[start:start + chunk_bytes]
        kind = "revisit" if refers_to is not None else "response" if number == 1 else "continuation"
        head = [f"{_boundary(archive)}WARC-Type: {kind}", f"WARC-Record-ID: {own if number == 1 else _urn(archive, f'{record}/{number}')}", f"WARC-Date: {date}",
                f"WARC-Payload-Digest: sha1:{digest}"]
        if record is not None:
            head.append(f"X-Record-Number: {record}")
        if number == 1:
            head.append("Content-Type: application/http; msgtype=response")
        if uri:
            head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
        if refers_to is not None:
            head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: {_urn(archive, refers_to)}", f"X-Refers-To-Number: {refers_to}"]
        if len(payload) > chunk_bytes:
            head.append(f"WARC-Segment-Number: {number}")
            if number > 1:
                head.append(f"WARC-Segment-Origin-ID: {own}")
            if start + len(part) == len(payload):
                head.append(f"WARC-Segment-Total-Length: {len(http) + len(payload)}")
        block = len(part) + (len(http) if number == 1 else 0)
        yield b"".join(["\r\n".join([*head, f"Content-Length: {block}", "", ""]).encode(), http if number == 1 else b"", part, b"\r\n\r"])


def write_archive(records: DataFrame, path: str, date: str, chunk_bytes: int = CHUNK_BYTES) -> str:
    """Writes rows (record_id, uri, payload, payload_bytes, payload_digest, refers_to) as WARC files; returns the archive's id."""
    archive = str(uuid.uuid4())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            record, uri, _, size, digest, refers = (c.to_pylist() if i != 2 else None for i, c in enumerate(batch.columns))
            for i, payload in enumerate(batch.column(2)):
                view = memoryview(payload.as_buffer()) if payload.is_valid and refers[i] is None else memoryview(b"")
                for segment in record_segments(archive, date, record[i], uri[i], view, size[i], digest[i], refers[i], chunk_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

    rows = records.select("record_id", "uri", "payload", "payload_bytes", "payload_digest", "refers_to")
    # The text writer puts a row's bytes into a file as they are, and the record's last line feed after them.
    # Files are compressed as a whole; one is as large as a task's share of the records.
    rows.mapInArrow(write, "segment binary").select(F.col("segment").cast("string").alias("value")).write.option("compression", "gzip").text(path)
    return archive


_FIELD = re.compile(rb"^([\w-]+): ([^\r\n]*)\r$", re.M)


def parse_segment(data: bytes) -> tuple[dict[str, str], memoryview]:
    """Header fields and payload bytes of one WARC record, given from behind its boundary."""
    end = data.index(b"\r\n\r\n") + 4
    fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(data[:end])}
    length = int(fields["content-length"])
    block = memoryview(data)[end:end + length]
    if len(block) != length or data[end + length:].strip(b"\r\n"):
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
    if fields["warc-type"] != "continuation":
        http_end = data.index(b"\r\n\r\n", end) + 4
        fields["payload-bytes"] = re.search(rb"Content-Length: (\d+)", data[end:http_end])[1].decode()
        block = block[http_end - end:]
    return fields, block


RESULT_SCHEMA = "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Reads an archive back: per record its id, type, payload size and digest, and the record a revisit refers to.

    Digests are taken from the bytes that were read and held against the recorded ones; a difference is an error.
    """
    lines = spark.read.option("lineSep", _boundary(archive)).text(path).where("value != ''")
    segmented = F.substring("value", 1, 2000).contains("\r\nWARC-Segment-Number: ")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Payloads whose segments follow each other; the digest is carried from one to the next."""
        digest, size = hashlib.sha1(), 0
        for batch in batches:
            rows = []
            for value in batch.column(0):
                fields, part = parse_segment(value.as_py())
                if fields["warc-type"] != "continuation":
                    digest, size, first = hashlib.sha1(), 0, fields
                digest.update(part)
                size += len(part)
                whole = fields["warc-type"] == "revisit" or size == int(first["payload-bytes"])
                if whole:
                    revisit = fields["warc-type"] == "revisit"
                    found = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest.hexdigest()
                    if f"sha1:{found}" != fields["warc-payload-digest"]:
                        raise ValueError(f"record {fields['warc-record-id']} has another digest than recorded")
                    number = fields.get("x-record-number")
                    rows.append((number and int(number), int(first["payload-bytes"]), found, "revisit" if revisit else "response",
                                 int(fields["x-refers-to-number"]) if revisit else None))
            names = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    whole = lines.where(~segmented).select(F.col("value").cast("binary")).mapInArrow(read, RESULT_SCHEMA)
    head = F.substring("value", 1, 2000)
    parts = (lines.where(segmented)
             .withColumn("origin", F.coalesce(F.nullif(F.regexp_extract(head, r"WARC-Segment-Origin-ID: (\S+)", 1), F.lit("")), F.regexp_extract(head, r"WARC-Record-ID: (\S+)", 1)))
             .withColumn("number", F.regexp_extract(head, r"WARC-Segment-Number: (\d+)", 1).cast("long"))
             .repartition("origin").sortWithinPartitions("origin", "number"))
    return whole.unionByName(parts.select(F.col("value").cast("binary")).mapInArrow(read, RESULT_SCHEMA))


def archive_records(records: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes rows (record_id, uri, payload) as an archive under `path`, equal payloads once, and reads it back.

    Null and empty payloads are written as empty records. Rows that repeat both id and payload are written alike.
    """
    chunks = chunk_table(records.select("record_id", "payload"), chunk_bytes)
    digests = materialize(chunks.where("is_last").select("record_id", "payload_bytes", "payload_digest"), "warc-digests")
    decided = revisits(digests).dropDuplicates(["record_id", "payload_digest"])
    payload = records.withColumn("digest", F.sha1(F.coalesce(F.col("payload"), F.lit("")).cast("binary")))
    same = payload["record_id"].eqNullSafe(decided["record_id"]) & (payload["digest"] == decided["payload_digest"])
    archive = write_archive(payload.join(decided, same).select(payload["record_id"], "uri", "payload", "payload_bytes", "payload_digest", "refers_to"), path, date, chunk_bytes)
    return read_archive(records.sparkSession, path, archive)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the pages table and lists the records as read back."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    records = pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    return archive_records(records, f"{shared_dir(spark)}/brackish/warc/{uuid.uuid4().hex}").withColumnRenamed("record_id", "page_id")
