"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature says whether an n-gram occurs in the text. Its value is the n-gram's log-count ratio: how much more often
it occurs in toxic than in other texts. A logistic regression over these values gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from brackish.llm.common import documents, mix
from brackish.llm.language_id import held_out

NGRAMS = (4, 5)
HASH_BITS = 18

# N-grams with a weight.
FEATURES = 1000

# Labelled texts to learn from, per label.
SAMPLE_TEXTS = 3000

THRESHOLD = 0.3


def ngram_numbers(text: str | None, bits: int = HASH_BITS) -> np.ndarray:
    """A hashed number for every character n-gram of the lower-cased text, in order and with repeats."""
    letters = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    letters[(letters == 10) | (letters == 13) | (letters == 9)] = 32
    sums, found = np.zeros(len(letters), np.uint64), []
    for k in range(min(max(NGRAMS), len(letters))):
        sums = sums[: len(letters) - k] * np.uint64(0x100000001B3) + letters[k:] + np.uint64(1)
        if k + 1 in NGRAMS:
            found.append((mix(sums) >> np.uint64(64 - bits)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


def log_count_ratios(rows: list[np.ndarray], toxic: np.ndarray, size: int, smooth: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Per feature the log of its share of toxic texts over its share of others, and that in standard errors."""
    counts = np.full((2, size), smooth)
    for ids, label in zip(rows, toxic):
        counts[int(label)][ids] += 1
    totals = np.array([[np.sum(toxic == 0)], [np.sum(toxic == 1)]]) + 2 * smooth
    shares = counts / totals
    ratio = np.log(shares[1] / shares[0])
    return ratio, ratio / np.sqrt(((1 - shares) / counts).sum(axis=0))


def fit(rows: list[np.ndarray], toxic: np.ndarray, prior: float, size: int = 1 << HASH_BITS, features: int = FEATURES, penalty: float = 3.0) -> tuple[np.ndarray, float]:
    """Weights per feature and an intercept: a penalised logistic regression, solved by Newton's method.

    It uses the `features` n-grams whose ratio is surest. `prior` is the share of toxic texts among all labelled ones;
    the sample has another share, and the intercept is corrected for it.
    """
    weights = np.zeros(size, np.float32)
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    if len(rows) == 0 or toxic.min() == toxic.max():
        return weights, float(np.log(prior / (1 - prior)))
    ratio, sureness = log_count_ratios(rows, toxic, size)
    used = np.argsort(-np.abs(sureness), kind="stable")[:features]
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    x = np.zeros((len(rows), len(used) + 1))
    x[:, -1] = 1
    for i, ids in enumerate(rows):
        at = place[ids]
        at = at[at >= 0]
        x[i, at] = ratio[used[at]]
    beta = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (toxic - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    weights[used] = beta[:-1] * ratio[used]
    sampled = toxic.mean()
    return weights, float(beta[-1] + np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled)))


class ToxicityModel:
    """Scores texts by the weights of the n-grams they contain."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.bias, self.bits = bias, len(weights).bit_length() - 1
        used = np.flatnonzero(weights)
        self.weight = np.concatenate([[0.0], weights[used]])
        self.place = np.zeros(len(weights), np.int32)
        self.place[used] = np.arange(1, len(used) + 1)

    def score(self, text: str | None) -> float:
        known = np.unique(self.place[ngram_numbers(text, self.bits)])
        return float(1 / (1 + np.exp(-np.clip(self.weight[known].sum() + self.bias, -30, 30))))


def train(labelled: DataFrame, docs: DataFrame, per_label: int = SAMPLE_TEXTS, features: int = FEATURES) -> ToxicityModel:
    """Learns from labels (doc_id, toxic 0/1) of documents (doc_id, text).

    At most `per_label` documents with each label are used, drawn by a hash of the id. Their n-gram numbers are made
    where the texts are; only these, at most 2**HASH_BITS a text, reach the driver. The `features` n-grams that tell
    toxic texts most surely get a weight, all others none.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    picked = None
    for label in (0, 1):
        top = labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = top if picked is None else picked.unionByName(top)

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_numbers(t.as_py())).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["toxic", "numbers"])

    # The sample has at most 2 x per_label rows, so it is small enough to broadcast.
    rows = docs.join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(numbers, "toxic int, numbers binary").collect()
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return ToxicityModel(*fit([np.frombuffer(r.numbers, np.int32) for r in rows], np.array([r.toxic for r in rows]), prior, features=features))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Scores every whole text: the columns of `docs`, then score (0 to 1) and predicted (1 from `threshold` on).

    A text that is null or empty gets the score of a text without any known n-gram. Columns of `docs` named like a
    result are replaced.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    at = keep.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()),
                                              pa.array([int(s >= threshold) for s in scores], pa.int32())], [*keep, "score", "predicted"])

    kept = docs.select(*keep)
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, with all columns, whose text scores under `threshold`."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def labelled_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learnt from the labels table, without the documents that are held out."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return train(labels.where(~held_out(F.col("doc_id"))), documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    rows = documents(spark, data_dir).withColumn("held_out", held_out(F.col("doc_id")))
    return score_documents(rows, labelled_model(spark, data_dir)).drop("text")
