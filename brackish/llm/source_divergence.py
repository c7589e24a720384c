"""Compares the vocabularies of a corpus's sources, language by language.

A first pass counts exactly in how many documents each term occurs and keeps those in enough of them. Minimal perfect
hashes of the kept terms, made in shards, are broadcast, and a second pass adds up each source's occurrences in dense
arrays with a slot per term. Sources are then compared shard by shard, so no task holds a whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm.perfect_hash import ShardedHash, build_shard, digests, shard_hash

# Runs of ASCII letters and of all signs beyond ASCII, in UTF-8 with A-Z in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")

LEAST_DOCUMENTS = 10
TOP_TERMS = 10

# Shares of a vocabulary are whole numbers of this many parts. Each term counts as often as it occurs, and twice more.
PARTS = 1_000_000_000
EXTRA = 2

# A shard has about this many terms. One pass over the texts counts the terms of at most PASS_TERMS, which bounds what is broadcast.
SHARD_TERMS = 4096
PASS_TERMS = 1 << 20

# Different words, and slots for counts, that a task gathers before it sends them on.
GATHERED_WORDS = 1 << 19
GATHERED_SLOTS = 1 << 22


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, bytes]]:
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            yield lang, source, text.as_py()


def common_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms (lang, term, hash) in at least `least` documents of their language. Every row counts as a document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def send() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                terms = list(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                                                  pa.array(shard_hash(digests(terms))), pa.array(list(counts.values()), pa.int64())], ["lang", "term", "hash", "n"])
            found.clear()

        size = 0
        for lang, _, text in _rows(batches):
            counts = found[lang]
            size -= len(counts)
            counts.update(set(TERM.findall(text.lower())))
            size += len(counts)
            if size > GATHERED_WORDS:
                yield from send()
                size = 0
        yield from send()

    return (_texts(docs).mapInArrow(count, "lang string, term binary, hash long, n long")
            .groupBy("lang", "hash", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term", "hash"))


def hash_shards(terms: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Perfect hashes of each language's terms: rows of lang, shards (their number), vocabulary (number of terms), shard, sizes, bits and keys."""
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary")).withColumn("shards", F.ceil(F.col("vocabulary") / shard_terms))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [build_shard(keys) for keys in batch.column(4).to_pylist()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*built), (pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], ["lang", "vocabulary", "shards", "shard", "sizes", "bits", "keys"])

    return (terms.join(sizes, "lang").withColumn("shard", F.col("hash") % F.col("shards"))
            .groupBy("lang", "vocabulary", "shards", "shard").agg(F.collect_list("term").alias("keys"))
            .mapInArrow(build, "lang string, vocabulary long, shards long, shard long, sizes array<int>, bits binary, keys array<binary>"))


def _count_pass(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences of the terms of some neighbouring shards: rows of lang, source, shard, total and packed counts by slot."""
    parts, totals = defaultdict(dict), {}
    for lang, total, shard, sizes, bits, keys in shards.select("lang", "shards", "shard", "sizes", "bits", "keys").toLocalIterator():
        parts[lang][shard], totals[lang] = (sizes, bytes(bits), [bytes(key) for key in keys]), total
    shared = docs.sparkSession.sparkContext.broadcast((dict(parts), totals))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, totals = shared.value
        hashes = {lang: ShardedHash(shards, totals[lang]) for lang, shards in parts.items()}
        words: dict[tuple, Counter] = defaultdict(Counter)
        slots: dict[tuple, np.ndarray] = {}

        def send() -> Iterator[pa.RecordBatch]:
            rows = []
            for (lang, source), counts in slots.items():
                table = hashes[lang]
                for i, (start, end) in enumerate(zip(table.edges, table.edges[1:])):
                    if total := int(counts[start:end].sum()):
                        rows.append((lang, source, table.first + i, total, zstandard.compress(counts[start:end].tobytes(), 1)))
            slots.clear()
            yield _packed(rows)

        def settle() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in words.items():
                place, slot = hashes[lang].find(list(counts))
                if (lang, source) not in slots:
                    slots[lang, source] = np.zeros(len(hashes[lang].keys), np.int64)
                slots[lang, source][slot] += np.fromiter(counts.values(), np.int64, len(counts))[place]
                if sum(map(len, slots.values())) > GATHERED_SLOTS:
                    yield from send()
            words.clear()

        size = 0
        for lang, source, text in _rows(batches):
            if lang in hashes:
                counts = words[lang, source]
                size -= len(counts)
                counts.update(TERM.findall(text.lower()))
                size += len(counts)
                if size > GATHERED_WORDS:
                    yield from settle()
                    size = 0
        yield from settle()
        yield from send()

    found = materialize(_texts(docs).mapInArrow(count, COUNTS), "term-counts")
    shared.unpersist()
    return found


COUNTS = "lang string, source string, shard long, total long, counts binary"


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["lang", "source", "shard", "total", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), np.int64)


def term_counts(docs: DataFrame, shards: DataFrame, pass_terms: int = PASS_TERMS) -> DataFrame:
    """Each source's occurrences of every kept term, a row of packed counts per lang, source and shard that has any.

    The texts are read once for each `pass_terms` kept terms.
    """
    order = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per shard, without its terms.
    numbered = shards.select("lang", "shard", F.size("keys").alias("n")).withColumn("pass", F.floor(F.coalesce(F.sum("n").over(order), F.lit(0)) / pass_terms))
    numbered = materialize(numbered, "hash-passes")
    last = numbered.agg(F.max("pass")).first()[0]
    passes = [_count_pass(docs, shards.join(numbered.where(F.col("pass") == i).select("lang", "shard"), ["lang", "shard"])) for i in range(0 if last is None else last + 1)]
    if not passes:
        return docs.sparkSession.createDataFrame([], COUNTS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of lang, source and shard."""
        key, total, counts = None, 0, np.empty(0, np.int64)
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["lang"], row["source"], row["shard"]) == key:
                    total, counts = total + row["total"], counts + _unpacked(row["counts"])
                    continue
                if key:
                    done.append((*key, total, zstandard.compress(counts.tobytes(), 1)))
                key, total, counts = (row["lang"], row["source"], row["shard"]), row["total"], _unpacked(row["counts"])
            yield _packed(done)
        if key:
            yield _packed([(*key, total, zstandard.compress(counts.tobytes(), 1))])

    keys = ["lang", "source", "shard"]
    return reduce(DataFrame.unionByName, passes).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, COUNTS)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than the whole part of PARTS * counts / totals, for counts up to their totals and totals up to 9e15: three digits at a time."""
    found = np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        counts = counts * 1000
        found = found * 1000 + counts // totals
        counts = counts % totals
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a shard's terms and all counts of a language's sources to divergences within that shard."""
    names = ["lang", "source", "part", "item", "value"]
    for batch in batches:
        for row in batch.to_pylist():
            sources, keys = [g["source"] for g in row["groups"]], row["keys"] or []
            place = {source: i for i, source in enumerate(sources)}
            counts = np.zeros((len(sources), len(keys)), np.int64)
            for found in row["found"] or []:
                counts[place[found["source"]]] = _unpacked(found["counts"])
            extra = EXTRA * row["vocabulary"]
            totals = np.array([g["total"] for g in row["groups"]])
            p = shares(counts + EXTRA, totals[:, None] + extra) if keys else counts
            q = shares(counts.sum(0) + EXTRA, totals.sum() + extra) if keys else counts[:0]
            by_name = np.empty(len(keys), np.int64)
            by_name[sorted(range(len(keys)), key=keys.__getitem__)] = np.arange(len(keys))
            for i, source in enumerate(sources):
                others = [j for j in range(len(sources)) if j != i]
                values = divergence(p, p[i]).sum(1) if keys else np.zeros(len(sources), np.int64)
                part, items, found = ["pair"] * len(others), [sources[j] for j in others], values[others].tolist()
                if keys:
                    more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                    value = divergence(p[i][more], q[more])
                    top = np.lexsort((by_name[more], -value))[:TOP_TERMS]
                    part, items, found = part + ["term"] * len(top), items + [keys[j].decode() for j in more[top]], found + value[top].tolist()
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(part), pa.string()), pa.array([source] * len(part), pa.string()), pa.array(part, pa.string()),
                                                  pa.array(items, pa.string()), pa.array(found, pa.int64())], names)


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, shard_terms: int = SHARD_TERMS, pass_terms: int = PASS_TERMS) -> DataFrame:
    """How far the vocabularies of `docs` (text, lang, source) differ between the sources of a language.

    Terms are compared by their shares of all occurrences of kept terms. With shares p and q, a term's divergence is the
    whole part of (p - q)^2 / (p + q). Rows: lang, source, part, item, value and rank, the greatest value first and equal
    ones by item. Part `pair` has each other source of the language and the sum over all kept terms; part `term` has the
    ten terms that stand out most among those more frequent in the source than in the language.

    Null counts as an empty string in every column. Rows are documents, so repeated rows count each. A language without
    kept terms has pairs of value 0, an empty table gives no rows. The result has a row for each pair of a language's
    sources, and comparing takes memory for SHARD_TERMS counts of each source at a time.
    """
    shards = materialize(hash_shards(common_terms(docs, least), shard_terms), "hash-shards")
    counts = materialize(term_counts(docs, shards, pass_terms), "source-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    groups = (_texts(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups")))
    # Every language has one shard without terms, so that it has pairs in any case.
    slots = shards.select("lang", "vocabulary", "shard", "keys").unionByName(groups.select("lang", F.lit(0).cast("long").alias("vocabulary"), F.lit(-1).cast("long").alias("shard"), F.array().cast("array<binary>").alias("keys")))
    found = counts.groupBy("lang", "shard").agg(F.collect_list(F.struct("source", "counts")).alias("found"))
    parts = (slots.join(found, ["lang", "shard"], "left").join(groups, "lang").select("lang", "vocabulary", "keys", "found", "groups")
             .mapInArrow(_compare, "lang string, source string, part string, item string, value long"))
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of the documents table differ in their vocabulary."""
    return compare_sources(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))


SOURCE_DIVERGENCES_SQL = r"""
WITH d AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT lang, source, unnest(terms) AS term FROM d),
kept AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM d)
  GROUP BY lang, term HAVING count(*) >= 10),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY lang, source, term),
dense AS (
  SELECT g.lang, g.source, kept.term, coalesce(c.n, 0)::HUGEINT AS n
  FROM g JOIN kept USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = kept.term),
p AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 2 * v) AS p
  FROM dense JOIN v USING (lang)),
q AS (
  SELECT lang, term, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang)::HUGEINT + 2 * v) AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM dense GROUP BY lang, term) JOIN v USING (lang)),
f AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
             FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
         ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM f QUALIFY part = 'pair' OR rank <= 10
"""
