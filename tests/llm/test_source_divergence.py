"""Divergences between the vocabularies of sources, held against SQL, also where one pass can't hold all terms."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from brackish.llm import perfect_hash, source_divergence
from tests.compare import assert_frames_match, duckdb_result

KEYS = ["lang", "source", "part", "rank"]


@pytest.mark.parametrize("sizes", [{}, {"shard_terms": 50, "pass_terms": 400}])
def test_documents_equal_sql(spark, odd_dir, sizes):
    found = source_divergence.compare_sources(spark.read.parquet(f"{odd_dir}/documents.parquet"), **sizes).toPandas()
    assert_frames_match(found, duckdb_result(source_divergence.SOURCE_DIVERGENCES_SQL, odd_dir), KEYS)


def test_odd_rows_equal_sql(spark, tmp_path):
    draw = random.Random(2)
    words = ["the", "The", "été", "Ünder", "x" * 5000, "a1b", "中文"]
    rows = [(None if i == 5 else i, draw.choice(["l", None]), draw.choice(["s", "t", "", None]), " ".join(draw.choices(words, k=9)), 1.0) for i in range(80)]
    rows += [(90, "l", "no terms", "1 2 3", 1.0), (91, "rare", "s", "few", 1.0), (92, "rare", "t", None, 1.0), rows[0], rows[0]]
    pd.DataFrame(rows, columns=["doc_id", "lang", "source", "text", "value"]).to_parquet(tmp_path / "documents.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    found = source_divergence.compare_sources(docs).toPandas()
    assert set(found.lang) == {"", "l", "rare"}
    assert_frames_match(found, duckdb_result(source_divergence.SOURCE_DIVERGENCES_SQL, str(tmp_path)), KEYS)
    assert source_divergence.compare_sources(docs.limit(0)).isEmpty()


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([0, 1, 123_456_789_012_345, 8 * 10**15]), np.array([1, 3, 987_654_321_098_765, 8 * 10**15 + 1])
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_perfect_hash_gives_each_key_a_slot_and_other_words_none():
    keys = [f"key{i}".encode() for i in range(3000)] + [b""]
    numbers = perfect_hash.shard_hash(perfect_hash.digests(keys)) % 4
    shards = {i: perfect_hash.build_shard([k for k, n in zip(keys, numbers) if n == i]) for i in (1, 3)}
    table = perfect_hash.ShardedHash(shards, 4)
    words = [*keys, *[f"other{i}".encode() for i in range(3000)]]
    place, slot = table.find(words)
    assert sorted(place) == np.flatnonzero(np.isin(numbers, [1, 3])).tolist()
    assert sorted(slot) == list(range(len(place))) and [words[i] for i in place] == table.keys.take(slot).to_pylist()
