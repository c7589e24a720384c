"""Finds benchmark passages in documents, also where single words were replaced.

Spaced seeds are masks over eight consecutive words that ignore two of them. Documents and benchmark items are hashed
under the same masks at every place; where hashes meet, the two texts are laid over each other and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm.common import documents

# 1: the word counts; 0: it may differ. Together they hit passages in which every fourth, fifth or sixth word differs.
MASKS = ("11101011", "11011101")
SPAN = 8

# An overlap counts from so many equal words on, or from half of a shorter item, if so large a share of the words is equal.
LEAST_WORDS = 13
LEAST_SHARE = 0.7

# A shorter item, in UTF-8 bytes of its words, may stand in any text, as "yes" does, so it must be a document's whole text.
LEAST_BYTES = 16

# Seeds of the benchmark are broadcast up to this number (16 to 40 bytes each).
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits. Null counts as empty; a text that begins with another sign has an empty first word."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def seeds(tokens: str, mask: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(F.col(tokens), at + k) for k, bit in enumerate(mask) if bit == "1"])


def seed_rows(texts: DataFrame, key: str) -> DataFrame:
    """A row for every place in every text: key, place and a hash per mask. Texts of fewer than SPAN words have none."""
    places = F.slice(F.sequence(F.lit(0), F.size("tokens")), F.lit(1), F.greatest(F.size("tokens") - SPAN + 1, F.lit(0)))
    hashed = F.transform(places, lambda i: F.struct(i.alias("place"), *[seeds("tokens", m, i).alias(f"seed_{n}") for n, m in enumerate(MASKS)]))
    return texts.select(key, words(F.col("text")).alias("tokens")).select(key, F.inline(hashed))


def longest_stretch(least_share: float) -> Column:
    """The stretch with most equal words that counts as an overlap, as (equal_words, passage_words), or null.

    `same` holds the places of equal words, `passage_words` the length from the first to the last seed, `enough` the
    equal words needed. Where the whole has too many other words, every stretch between two equal words is tried, so a
    rewritten part doesn't hide what is equal before or behind it.
    """
    def counts(equal: Column, passage: Column) -> Column:
        return F.when((equal >= F.col("enough")) & (equal >= least_share * passage), F.struct(equal.alias("equal_words"), passage.alias("passage_words")))

    parts = F.transform("same", lambda first, i: F.array_max(F.transform("same", lambda last, j: counts(j - i + 1, last - first + 1))))
    return F.coalesce(counts(F.size("same"), F.col("passage_words")), F.array_max(parts))


def short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Rows (doc_id, item_id, best) for items too short for a seed that a document holds whole, or, below LEAST_BYTES, is. None without such items."""
    tokens = F.array_remove(words(F.col("text")), "")
    items = benchmark.select("item_id", tokens.alias("tokens")).where(F.size("tokens").between(1, SPAN - 1))
    items = materialize(items.select("item_id", F.size("tokens").alias("n"), F.array_join("tokens", " ").alias("phrase")), "short-items")
    lengths = [r.n for r in items.select("n").distinct().collect()]
    if not lengths:
        return None

    def phrases(n: int) -> Column:
        places = F.slice(F.sequence(F.lit(1), F.size("tokens") + 1), F.lit(1), F.greatest(F.size("tokens") - n + 1, F.lit(0)))
        found = F.transform(places, lambda i: F.array_join(F.slice("tokens", i, n), " "))
        return F.filter(found, lambda phrase: (F.octet_length(phrase) >= LEAST_BYTES) | (F.size("tokens") == n))

    held = docs.select("doc_id", tokens.alias("tokens")).select("doc_id", F.explode(F.array_distinct(F.concat(*map(phrases, lengths)))).alias("phrase"))
    found = held.join(F.broadcast(items) if items.count() <= BROADCAST_SEEDS else items, "phrase")
    return found.select("doc_id", "item_id", F.struct(F.col("n").alias("equal_words"), F.col("n").alias("passage_words")).alias("best"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that share a passage.

    Returns one row per pair: doc_id, item_id, equal_words and passage_words of the longest shared passage. Null texts
    count as empty; items of fewer than eight words are found where a document holds all of them in a row, very short
    ones only where they are the whole text; rows that repeat a doc_id or item_id are reported once. Long texts are
    compared whole.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text")
    known = materialize(seed_rows(benchmark, "item_id"), "benchmark-seeds")
    small = known.count() <= BROADCAST_SEEDS
    rows = seed_rows(docs, "doc_id")
    for n in range(len(MASKS)):
        side = known.groupBy(f"seed_{n}").agg(F.collect_set(F.struct("item_id", F.col("place").alias("item_place"))).alias(f"found_{n}"))
        rows = rows.join(F.broadcast(side) if small else side, f"seed_{n}", "left")
    found = [F.coalesce(F.col(f"found_{n}"), F.array().cast("array<struct<item_id:bigint,item_place:int>>")) for n in range(len(MASKS))]
    hits = (rows.where(" OR ".join(f"found_{n} IS NOT NULL" for n in range(len(MASKS))))
            .select("doc_id", "place", F.explode(F.array_union(*found)).alias("item"))
            .select("doc_id", "item.item_id", (F.col("place") - F.col("item.item_place")).alias("shift"), F.col("item.item_place").alias("at")))
    spans = materialize(hits.groupBy("doc_id", "item_id", "shift").agg(F.min("at").alias("first"), (F.max("at") + SPAN).alias("end")), "benchmark-hits")

    items = benchmark.select(F.col("item_id").alias("item"), words(F.col("text")).alias("item_words"))
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    # A seed may end just before a replaced word, so the comparison goes on for a seed's length to both sides.
    begin = F.greatest(F.col("first") - SPAN, -F.col("shift"), F.lit(0))
    length = F.least(F.col("end") + SPAN, F.size("item_words")) - begin
    lined = (spans.join(texts, F.col("doc_id").eqNullSafe(F.col("doc"))).join(items, F.col("item_id").eqNullSafe(F.col("item")))
             .select("doc_id", "item_id", F.size("item_words").alias("item_size"), (F.col("end") - F.col("first")).alias("passage_words"),
                     F.slice("item_words", begin + 1, length).alias("a"), F.slice(words(F.col("text")), begin + F.col("shift") + 1, length).alias("b")))
    same = F.array_compact(F.transform("a", lambda word, i: F.when(word == F.get("b", i), i)))
    compared = lined.select("doc_id", "item_id", "passage_words", F.least(F.lit(least_words), F.ceil(F.col("item_size") / 2)).alias("enough"), same.alias("same"))
    best = compared.select("doc_id", "item_id", longest_stretch(least_share).alias("best"))
    short = short_items(docs, benchmark)
    best = (best if short is None else best.unionByName(short)).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.where("best IS NOT NULL").select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the items they hold."""
    return find_overlaps(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
