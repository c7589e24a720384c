"""Prepares a text corpus for training: drops toxic, repeated and benchmark texts, then encodes what is left.

Each stage takes the session, the documents left by the stage before and the folder of the other tables. All but the last
return documents with all their columns. Rows that repeat a doc_id are one document, and one is dropped only if all of
its rows are to go. Rows without doc_id can't be told apart and pass the stages that decide by doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm import byte_bpe, decontaminate, digest_index, jaccard_join, toxicity


def without(docs: DataFrame, decided: DataFrame, dropped: Column) -> DataFrame:
    """The documents but for those with `dropped` in all their rows of `decided`."""
    gone = materialize(decided.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.every(dropped).alias("gone")).where("gone").select(F.col("doc_id").alias("gone_id")), "dropped")
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier of the labels table doesn't find toxic."""
    return toxicity.keep_clean(docs, toxicity.labelled_model(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    return without(docs, digest_index.new_index(spark).add(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 over five-word shingles, the one with the smallest doc_id."""
    return without(docs, jaccard_join.similar_groups(docs, width=5, percent=80), F.col("doc_id") != F.col("component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return without(docs, decontaminate.find_overlaps(docs, benchmark), F.lit(True))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    return byte_bpe.encode_documents(docs, byte_bpe.rank_path(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents table. Each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
