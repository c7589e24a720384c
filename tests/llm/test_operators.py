"""Corpus operators on small made-up rows, held against plain brute force, exact round trips or other libraries."""

from __future__ import annotations

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from brackish.llm import byte_bpe, decontaminate, digest_index, elias_fano, jaccard_join, language_id, repeated_passages, surrogates, token_store, toxicity, warc
from tests.compare import assert_frames_match, duckdb_result

WORDS = [a + b for a in "ka lo mi ren ta vel no sa".split() for b in "dri be ju el fa ro ti gan".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with copies, near copies, a shared passage, nulls, empty and odd texts, and a repeated row."""
    base, passage = prose(1, 200), prose(2, 30)
    near = [" ".join("changed" if i == 7 * k else w for i, w in enumerate(base.split())) for k in range(1, 6)]
    texts = [base, base.upper(), *near, f"{prose(3, 40)} {passage}", f"{passage} {prose(4, 50)}", "", None, "one", "One", " \n\t ", "a " * 5000, "a " * 4000,
             "é 中文 \U0001f600 'll 12 \x1c x", "x" * 30_000, prose(5, 3000)]
    return [*enumerate(texts), (3, near[1]), (None, prose(6, 20))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit(1)).withColumn("score", F.lit("clash")).write.parquet(path)
    return spark.read.parquet(path)


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs, rows):
    bpe = byte_bpe.ByteBPE.from_file(byte_bpe.rank_path())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    found = sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.encode_documents(docs, byte_bpe.rank_path()).collect())
    want = []
    for _, text in rows:
        ids = other.encode_ordinary(text or "")
        want.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(want)


def test_merges_follow_ranks_one_by_one_under_any_vocabulary():
    """Random vocabularies, made up for the test, have merges that bring up pairs of lower ranks."""
    def plain(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
        parts = [piece] if piece in ranks else [piece[i:i + 1] for i in range(len(piece))]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    for seed in range(60):
        draw = random.Random(seed)
        longer = sorted({"".join(draw.choices("ab", k=draw.randint(2, 5))).encode() for _ in range(12)})
        draw.shuffle(longer)
        ranks = {token: rank for rank, token in enumerate([bytes([b]) for b in range(256)] + longer)}
        texts = ["".join(draw.choices("ab", k=draw.randint(0, 40))) for _ in range(30)]
        assert [ids.tolist() for ids in byte_bpe.ByteBPE(ranks).encode(texts)] == [plain(t.encode(), ranks) for t in texts]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1 << 40], list(range(0, 9000, 3))])
def test_elias_fano_round_trip(values):
    read = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert read.all().tolist() == values == [read[i] for i in range(len(read))]


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY_FILE)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    token_store.write_tokens(docs, vocabulary, path)
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    encode = Tokenizer.from_file(vocabulary).encode
    want = sorted((-1 if d is None else d, zlib.crc32(np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for d, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_digest_index_on_all_documents_and_again(spark, odd_dir):
    index, table = digest_index.new_index(spark), spark.read.parquet(f"{odd_dir}/documents.parquet")
    want = duckdb_result(digest_index.EXACT_DUPLICATES_SQL, odd_dir)
    for _ in range(2):  # adding the same batch again changes nothing
        assert_frames_match(index.add(table).toPandas(), want, ["doc_id"])
    later = index.add(table.select((F.col("doc_id") + 10_000_000).alias("doc_id"), "text"))
    assert later.where("kept").isEmpty()


def test_repeated_windows_equal_brute_force(docs, rows):
    unique = {d: t for d, t in rows if d is not None and d != 3}
    words = {d: (t or "").encode().split() for d, t in unique.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i:i + 13]), d)
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs.where("doc_id != 3"), with_text=True).collect()}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for k in range(13)}
        assert (found[d].n_words, found[d].n_removed) == (len(w), len(gone))
        assert found[d].text.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_brute_force(docs, rows, width, percent):
    sets = []
    for d, t in rows:
        w = (t or "").encode().lower().split()
        sets.append((d, {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    want = [(d, len(s), min((e for (e, _), x in zip(sets, label) if x == label[i] and e is not None), default=None)) for i, (d, s) in enumerate(sets)]
    found = [tuple(r) for r in jaccard_join.similar_groups(docs, width, percent).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = prose(11, 40).split()
    swapped = [("other" if i % 5 == 4 else w) for i, w in enumerate(item)]
    texts = [(1, " ".join(["x", *item, "y"])), (2, " ".join([*prose(12, 60).split(), *swapped])), (3, prose(13, 500)), (4, None), (5, ""), (None, "few words")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_overlaps(docs, benchmark).collect()) == [(1, 7), (2, 7)]
    assert decontaminate.find_overlaps(docs.limit(0), benchmark).isEmpty()


def test_benchmark_passages_are_found_around_rewritten_stretches(spark):
    item, other = prose(21, 60).split(), [f"other{i}" for i in range(60)]
    middle = [*item[:20], *other[20:40], *item[40:]]
    # Two close parts count only together, and the third is too far away to count with them.
    close = [*item[:8], *other[8:10], *item[10:18], *other[18:52], *item[52:]]
    scattered = [*item[:8], *other[8:52], *item[52:]]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate((middle, close, scattered, item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.equal_words, r.passage_words) for r in decontaminate.find_overlaps(docs, benchmark).collect()}
    assert found == {0: (20, 20), 1: (16, 18), 3: (60, 60)}


def test_short_benchmark_items_are_found_whole(spark):
    texts = [(1, "They asked: what is the capital of Kalo? Nobody knew."), (2, "what is the capital of Mira"), (3, "前文。这是一个问题。后文"), (4, "Kalo"), (5, None), (6, "Oh yes, they said."), (9, " yes!")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of Kalo?"), (8, "这是一个问题。"), (9, None), (10, "?"), (11, "Yes.")], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_overlaps(docs, benchmark).collect())) == [(1, 7, 6, 6), (3, 8, 1, 1), (9, 11, 1, 1)]


def test_archive_keeps_equal_pages_once_and_splits_long_ones(spark):
    # Made-up pages; one holds what looks like a record of its own.
    long = "<p>" + "ab" * 3000
    pages = [(1, "http://a", long), (2, "http://b c", long), (3, None, "short"), (4, None, "short"), (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50)]
    records = spark.createDataFrame(pages, "record_id long, uri string, payload string")
    found = {r.record_id: r for r in warc.archive_records(records, f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}", chunk_bytes=1000).collect()}
    for number, _, payload in pages:
        data = (payload or "").encode()
        assert (found[number].payload_bytes, found[number].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {n: r.refers_to for n, r in found.items() if r.record_type == "revisit"} == {1: 2}


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).toPandas().merge(pd.read_parquet(f"{sf001}/documents.parquet"), on="doc_id")
    assert (found.lang == found.lang_pred)[found.held_out].mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify_languages(odd, {"en": b"the of and"}).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf001, docs):
    found = toxicity.toxicity_scores(spark, sf001).toPandas().merge(pd.read_parquet(f"{sf001}/labels.parquet"), on="doc_id")
    rank, toxic = found[found.held_out].score.rank(), found[found.held_out].toxic == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.85 and found.score.between(0, 1).all()
    assert toxicity.score_documents(docs, toxicity.labelled_model(spark, sf001)).count() == docs.count()


def test_surrogates_are_consistent_and_keep_the_format(spark):
    # Made-up people, numbers and credentials.
    text = "Mr. John Smith, +1 (212) 555-0100, j@corp.com, 8.8.4.4; password=abc123def; Mr. Smith again, Frau Anna Berg. Version 2.0."
    docs = spark.createDataFrame([(1, text), (2, "Write to j@corp.com"), (3, None), (4, "nothing")], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "secret").collect()}
    assert not any(x in found[1].text for x in ("Smith", "555-0100", "corp", "8.8.4.4", "abc123def", "Berg")) and found[1].text.endswith("Version 2.0.")
    assert found[2].text.split()[-1] in found[1].text
    assert (found[1].n_replaced, found[3].text, found[4].text) == (7, None, "nothing")


def test_credentials_without_letters_get_surrogates(spark):
    # Made-up credentials, masked or of few letters and digits; the ten last ones use up their format.
    texts = ["password=****** x", "token: -------- x", *[f"pwd=*****{i} x" for i in range(10)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "secret").collect()}
    assert len(set(found.values()) - set(texts)) == len(texts)
    assert found[0].startswith("password=") and found[1].startswith("token: ") and all(t.endswith(" x") for t in found.values())


def test_formats_with_few_surrogates_have_enough_for_all(spark):
    """Made-up addresses: 20,000 mailboxes of one letter, more than there are surrogates of just that format."""
    mentions = spark.range(20_000).select(F.concat(F.lit("a@host"), "id", F.lit(".net")).alias("original"))
    found = surrogates.surrogate_table(mentions, "key").agg(F.count("*").alias("n"), F.countDistinct(F.lower("surrogate")).alias("different")).first()
    assert (found.n, found.different) == (20_000, 20_000)
    odd = spark.createDataFrame([("10.1.2.3", "ip"), ("123-45-6789", "ssn"), ("pwd=123456", "secret"), ("a@b.net", "email")], "original string, kind string")
    lengths = [[len(r[0]) for r in odd.select(surrogates.surrogate(F.col("original"), F.col("kind"), "key", F.lit(n))).collect()] for n in (2, 3, 4)]
    assert all(a < b for a, b in zip(lengths[0], lengths[1])) and all(a < b for a, b in zip(lengths[1][1:], lengths[2][1:]))


def test_surnames_have_one_surrogate_each_under_all_titles(spark):
    # Made-up people, so many that some surnames begin with the same surrogate.
    surnames = [(a + b).capitalize() for a in WORDS[:50] for b in WORDS[:50]]
    texts = [f"{('Dr', 'Prof')[i % 2]} {name} met Dr John {name} and Mr Ann-{name}" for i, name in enumerate(surnames)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text.replace("-", " ").split() for r in surrogates.replace_personal_data(docs, "secret").collect()]
    # Dr A met Dr John A and Mr Ann A
    assert len({w[1] for w in found}) == len(surnames) and len({w[4] for w in found}) == 1
    assert all(w[5] == w[1] and w[9] == w[1] + "us" for w in found)


def test_pipeline_stages_keep_columns_and_drop_copies(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test-stage")
        assert left.columns == docs.columns and 0 < left.count() < docs.count()
        docs = left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).count() == docs.count()
