"""Language identification by compression.

A sample of each language's text is a raw-content dictionary for zstandard. A text compresses best with the
dictionary that shares its words and letter sequences, so the smallest result names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds of the training sample: texts per language, characters taken from each (at an offset that depends on the
# text, as beginnings are often boilerplate), and bytes of a dictionary.
SAMPLE_TEXTS = 200
SAMPLE_CHARS = 600
DICTIONARY_BYTES = 32 * 1024

# Long texts are compressed in blocks, as a text's own beginning would soon serve better than any dictionary.
BLOCK_CHARS = 16_384

LETTER = regex.compile(r"\p{L}")
OTHER_SIGNS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def plain(text: str) -> str:
    """Words in lower case between single spaces, as signs, digits and capitals say little of the language."""
    return OTHER_SIGNS.sub(" ", f" {text.lower()} ")


def sample_texts(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language, the most frequent first, from rows (text, lang) that have both.

    The sample is drawn by a hash of the text: each language's texts with a hash under a limit that lets through
    about twice SAMPLE_TEXTS of them. At most SAMPLE_TEXTS x SAMPLE_CHARS characters per language reach the driver.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.lit(None).cast("double")
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, 2.0 * SAMPLE_TEXTS / n).otherwise(share)
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    drawn = (rows.where(spread < share * (1 << 30))
             .select("lang", spread.alias("h"), F.substring("text", F.lit(1) + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int"),
                                                            F.lit(SAMPLE_CHARS)).alias("part")))
    best = None
    for lang in counts:
        top = drawn.where(F.col("lang") == lang).orderBy("h", "part").limit(SAMPLE_TEXTS)
        best = top if best is None else best.unionByName(top)
    parts: dict[str, list[str]] = {}
    for row in best.collect():
        parts.setdefault(row.lang, []).append(row.part)
    return {lang: plain(" ".join(parts[lang])).encode()[:DICTIONARY_BYTES] for lang in sorted(parts, key=lambda k: (-counts[k], k))}


class CompressionClassifier:
    """Names the language whose dictionary gives a text the smallest size."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 9):
        self.compress = {}
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            params = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
            self.compress[lang] = params.compress

    def sizes(self, text: str) -> dict[str, int]:
        text = plain(text)
        blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
        return {lang: sum(len(compress(b)) for b in blocks) for lang, compress in self.compress.items()}

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score (0 to 1) and margin: how much smaller than the runner-up, as a share of its size."""
        if text is None or not self.compress or not LETTER.search(text):
            return UNKNOWN, 0.0, 0.0
        sizes = self.sizes(text)
        lang = min(sizes, key=sizes.__getitem__)  # the more frequent one of equals
        others = [n for k, n in sizes.items() if k != lang]
        if not others:
            return lang, 1.0, 1.0
        # Each byte saved makes a language 2**8 times likelier; a quarter of a bit per byte keeps the scores apart.
        score = 1 / (1 + sum(2.0 ** (-min(n - sizes[lang], 4000) / 4) for n in others))
        return lang, score, (min(others) - sizes[lang]) / max(min(others), 1)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Names the language of every whole text: the columns of `docs`, then lang_pred, score, margin and accepted.

    `accepted` is false where the two best sizes differ by less than `least_margin`. A text that is null or has no
    letter gets `und`, score 0. Columns of `docs` named like a result are replaced.
    """
    new = ["lang_pred", "score", "margin", "accepted"]
    keep = [c for c in docs.columns if c not in [*new, "text"]]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(dictionaries)
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(len(keep))]
            langs, scores, margins = (list(x) for x in zip(*found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64()),
                 pa.array([m >= least_margin for m in margins], pa.bool_())], [*keep, *new])

    kept = docs.select(*keep, "text")
    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double").add("margin", "double").add("accepted", "boolean")
    return kept.mapInArrow(identify, schema)


def held_out(doc_id):
    """A quarter of all documents, by a checksum of the id, is never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    dictionaries = sample_texts(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, dictionaries)
