"""Shared lines in made-up documents, held against a plain search, with one line in most documents and many small tasks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from brackish.llm import repeated_lines
from tests.compare import assert_frames_match, duckdb_result


def test_documents_equal_sql(spark, sf001):
    found = repeated_lines.documents_without_shared_lines(spark, sf001).toPandas()
    assert_frames_match(found, duckdb_result(repeated_lines.SHARED_LINES_SQL, sf001), ["doc_id"])


@pytest.mark.parametrize("tasks", [1, 40])
def test_lines_equal_a_plain_search(spark, tasks):
    draw = random.Random(5)
    pool = [*[f"Línea {i} that documents share" for i in range(6)], "short", " \t", "línea de 19 letras", "línea de 20 letras.."]
    texts = ["\n".join(draw.choice(("{}", " {}\r", "{}\v")).format(draw.choice(pool)) for _ in range(draw.randint(0, 9))) for _ in range(60)]
    rows = [*enumerate(texts), *[(100 + i, "One line that most of the documents have\nlast") for i in range(300)], (None, "\n".join(pool)), (None, None), (7000, None),
            (3, texts[3]), (7001, "a long text " * 50_000 + f"\n{pool[0].upper()}\n"), (3, f"{pool[1]}\nother\n{pool[1]}")]
    documents = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            documents[repeated_lines_key(line)].add(-1 if doc_id is None else doc_id)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := repeated_lines_key(x)) < 20 or len(documents[k]) < 3 or max(documents[k]) == (-1 if doc_id is None else doc_id)]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, version int")
        found = repeated_lines.drop_lines(docs, repeated_lines.keep_bitmaps(docs), with_text=True).collect()
        assert repeated_lines.keep_bitmaps(docs.limit(0)).isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found], key=str) == sorted(want, key=str)


def repeated_lines_key(line: str) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return line.strip(" \t\n\v\f\r").translate(str.maketrans(upper, lower))
