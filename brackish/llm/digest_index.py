"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by digest. A new batch is reduced to its
digests, an anti-join by sort-merge finds those the index lacks, and these are appended. The index's side of that
join is read as it is stored: neither shuffled nor gathered.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize, shared_dir
from brackish.llm.common import documents, lookup, lower_ascii

BUCKETS = 64


class DigestIndex:
    """The index stored in the folder `path`, made on first use. An index keeps its number of buckets for life."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        location = f"{path.rstrip('/')}/digests-{buckets}"
        self.table = "digest_index_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Adds the texts of `docs` (doc_id, text) that are new, and says of every row whether it stays.

        Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts within a batch the
        largest doc_id stays, unless an earlier batch had the text: then its document stays and all of the batch go.
        Returns doc_id, keep_id (the document that stays), group_size (rows of this batch with the text), kept and
        text_sha256. A null doc_id stays only if its text has no other id. Adding a batch again changes nothing, so a
        run that was cut off can be repeated.
        """
        rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                       F.unhex(F.sha2(lower_ascii(F.col("text")).cast("binary"), 256)).alias("digest")), "digests")
        groups = materialize(rows.groupBy("digest").agg(F.max("doc_id").alias("batch_id"), F.count("*").alias("group_size")), "digest-groups")
        fresh = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("batch_id").alias("keep_id"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table))
        kept = materialize(groups.join(self.spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "digest-kept")
        return lookup(rows, kept, "digest", "group_size", rows.count()).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder of the shared storage."""
    return DigestIndex(spark, f"{shared_dir(spark)}/brackish/digest-index/{uuid.uuid4().hex}")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of those with the same text stays."""
    return new_index(spark).add(documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
