"""Replaces personal data and credentials in texts by surrogates of the same kind.

A surrogate is made from a keyed hash of what it stands for, so the same person, address or number gets the same one in
every document. It keeps the format: digits stay digits, letters keep their case and script, names keep their title and
gender. A table of all surrogates is checked, so that no two different originals share one and none is itself an original.
Where a format has too few surrogates for all its originals, some get longer ones.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm.common import documents, lookup

# Titles tell a name and its gender; all but the neutral ones.
MALE = ("Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа")
NEUTRAL = ("Dr", "Prof")

_TITLE = "(?:" + "|".join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True)) + r")\.?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)\s?[=:]\s?["']?"""

# In order of precedence. The first letters differ where possible, which keeps the search quick.
PATTERNS = {
    "secret": rf"""{_SECRET}[^\s"'!]{{6,}}""",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}}){_TITLE} \p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# What stays as it is at an original's start: a credential's label, a key's type, a country code, a title.
KEPT_START = rf"^(?:{_SECRET}|AKIA|ASIA|\+\d{{1,3}}(?=\D)|{_TITLE} )"

# A name's parts, chosen by hexadecimal digits, in two scripts.
SYLLABLES = {
    "latin": "ka lo mi ren ta vel no sa dri be ju el fa ro ti gan".split(),
    "cyrillic": "ка ло ми рен та вел но са дри бе ю эл фа ро ти ган".split(),
}
ENDINGS = {"latin": ("us", "ia"), "cyrillic": ("ов", "ова")}

# A credential with fewer letters and digits than this has too few surrogates of its format, or none but itself.
LEAST_REPLACED = 6

# Surrogates of exactly the original's format that are tried before longer ones.
SAME_FORMAT_ATTEMPTS = 3

# The session setting with the secret that surrogates are made with.
KEY_SETTING = "spark.brackish.surrogates.key"


def kind_of(original: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(original.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _formatted(original: Column, digest: Column) -> Column:
    """Every digit and letter behind the kept start replaced by one of its kind, chosen by the digest's digits."""
    start = F.length(F.regexp_extract(original, KEPT_START, 0))
    hexadecimal = original.rlike(r"[=:]\s?[\"']?[0-9a-fA-F]+$")
    numbers = F.translate(digest, "abcdef", "258369")
    letters = F.when(hexadecimal, F.translate(digest, "0123456789", "abcdefabcd")).otherwise(F.translate(digest, "0123456789abcdef", "bcdfghklmnprstvz"))
    cyrillic = F.translate(digest, "0123456789abcdef", "бвгдежзиклмнопрс")

    def one(char: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(128)) + 1
        return (F.when(i < start, char).when(char.rlike(r"\d"), F.substring(numbers, at, F.lit(1)))
                .when(char.rlike(r"\p{IsCyrillic}"), F.when(char == F.lower(char), F.substring(cyrillic, at, F.lit(1))).otherwise(F.upper(F.substring(cyrillic, at, F.lit(1)))))
                .when(char.rlike(r"\p{Ll}"), F.substring(letters, at, F.lit(1)))
                .when(char.rlike(r"\p{L}"), F.upper(F.substring(letters, at, F.lit(1)))).otherwise(char))

    return F.array_join(F.transform(F.split(original, ""), one), "")


def _stem(name: Column, key: str, attempt: Column) -> Column:
    """Syllables that stand for a name. Each further attempt takes two more, so there is room for any number of names."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), F.lower(name), attempt.cast("string")), 256)
    digits = F.split(F.substring(digest, F.lit(1), 4 + 2 * attempt), "")

    def spelt(script: str) -> Column:
        table = F.array(*map(F.lit, SYLLABLES[script]))
        return F.array_join(F.transform(digits, lambda digit: F.get(table, F.conv(digit, 16, 10).cast("int"))), "")

    return F.when(name.rlike(r"\p{IsCyrillic}"), spelt("cyrillic")).otherwise(spelt("latin"))


def surrogate(original: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an original that is no name; another `attempt` gives another one.

    From attempt SAME_FORMAT_ATTEMPTS on, each has more places than the one before, so there is room for any number of
    originals. Addresses of machines are then of the longer kind, from the range kept for documentation.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(original), attempt.cast("string")), 512)
    numbers = [F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") for i in range(3)]
    start = F.regexp_extract(original, KEPT_START, 0)
    replaced = F.length(F.regexp_replace(F.substring(original, F.length(start) + 1, F.length(original)), r"[^\p{L}\d]", ""))
    # The longer part comes from the digest's second half, which short originals leave unused.
    extra = F.substring(F.translate(F.substring(digest, 65, 64), "abcdef", "258369"), F.lit(1), F.greatest(F.lit(0), 4 * (attempt - SAME_FORMAT_ATTEMPTS + 1)))
    longer = attempt >= SAME_FORMAT_ATTEMPTS
    # Addresses of a private network and of a domain that is reserved for examples reach nobody.
    return (F.when((kind == "ip") & longer, F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(digest, 1 + 4 * i, 4)) for i in range(6)]))
            .when(kind == "ip", F.concat_ws(".", F.lit("10"), *[(n % 256).cast("string") for n in numbers]))
            .when(kind == "email", F.concat(_formatted(F.substring_index(original, "@", 1), digest), F.lit("@mail"), (numbers[0] % 1000).cast("string"), extra, F.lit(".example.org")))
            .when((kind == "secret") & (replaced < LEAST_REPLACED), F.concat(start, F.substring(digest, 1, 16)))
            .otherwise(F.concat(_formatted(original, digest), extra)))


def without_clashes(originals: DataFrame, taken: DataFrame, made: Callable[[Column], Column]) -> DataFrame:
    """`originals` as a written table with a `surrogate` of its own for each, which `made` gives for an attempt.

    Where surrogates clash, or are in the column `clash` of `taken`, all but the smallest original get another one, until
    none clashes. Originals that differ only in case count as one.
    """
    table = originals.withColumn("attempt", F.lit(0))
    while True:
        table = materialize(table.withColumn("surrogate", made(F.col("attempt"))), "surrogates")
        same = table.groupBy(F.lower("surrogate").alias("clash")).agg(F.min(F.lower("original")).alias("first"), F.max(F.lower("original")).alias("last")).where("first != last")
        used = taken.select("clash").distinct().withColumn("first", F.lit(None).cast("string"))
        clashes = materialize(same.select("clash", "first").unionByName(used.join(table.select(F.lower("surrogate").alias("clash")).distinct(), "clash", "left_semi")).groupBy("clash").agg(F.min(F.struct("first")).alias("f")).select("clash", "f.first"), "surrogate-clashes")
        if clashes.isEmpty():
            return table.drop("attempt")
        again = F.col("clash").isNotNull() & ~F.lower("original").eqNullSafe(F.col("first"))
        table = table.join(clashes, F.lower("surrogate") == F.col("clash"), "left").select(*originals.columns, (F.col("attempt") + again.cast("int")).alias("attempt"))


def with_new_names(names: DataFrame, key: str) -> DataFrame:
    """Titled names (original, mentions, kind) as a written table with their `surrogate`: the same title with new names.

    Each first name or surname has one surrogate of its own under all titles, so a surname alone gets the same one as in
    a full name, and no two surnames share one.
    """
    title = F.regexp_extract("original", KEPT_START, 0)
    rest = F.substring(F.col("original"), F.length(title) + 1, F.length("original"))
    found = materialize(names.select("*", title.alias("title"), F.regexp_extract(rest, "[ -]", 0).alias("between"), F.posexplode(F.split(F.lower(rest), "[ -]")).alias("n", "part")), "name-parts")
    parts = found.groupBy(F.col("part").alias("original")).agg(F.count("*").alias("names"))
    # A surrogate may get an ending, so it must also differ from what a name is without one.
    endings = "|".join(e for pair in ENDINGS.values() for e in pair)
    taken = found.select(F.explode(F.array("part", F.regexp_replace("part", f"(?:{endings})$", ""))).alias("clash"))
    stems = without_clashes(parts, taken, lambda attempt: _stem(F.col("original"), key, attempt)).select(F.col("original").alias("part"), "names", F.col("surrogate").alias("stem"))

    bare = F.regexp_replace("title", r"[. ]", "")
    gender = F.when(bare.isin(*FEMALE), 1).when(bare.isin(*MALE), 0)
    latin, cyrillic = (F.get(F.array(*map(F.lit, ENDINGS[script])), gender) for script in ("latin", "cyrillic"))
    ending = F.coalesce(F.when(F.col("part").rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin), F.lit(""))
    new = F.array_sort(F.collect_list(F.struct("n", F.initcap(F.concat("stem", ending)).alias("name"))))["name"]
    built = lookup(found, stems, "part", "names", found.count()).groupBy("original", "mentions", "kind", "title", "between").agg(new.alias("new"))
    return materialize(built.select("original", "mentions", "kind", F.concat("title", F.element_at("new", 1), F.when(F.size("new") > 1, F.concat("between", F.element_at("new", 2))).otherwise("")).alias("surrogate")), "new-names")


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """A written table (original, mentions, kind, surrogate) with a surrogate of its own for each original."""
    originals = materialize(mentions.groupBy("original").agg(F.count("*").alias("mentions")).withColumn("kind", kind_of(F.col("original"))), "originals")
    is_name = F.col("kind").eqNullSafe("name")
    others = originals.where(~is_name)
    table = without_clashes(others, others.select(F.lower("original").alias("clash")), lambda attempt: surrogate(F.col("original"), F.col("kind"), key, attempt))
    return table.unionByName(with_new_names(originals.where(is_name), key))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replaces what PATTERNS find in every whole text: rows (doc_id, text, n_replaced).

    `key` is a secret: who has it can test guesses at what a surrogate stands for. Null texts stay null. Names are found
    by their title. Rows may repeat or lack a doc_id.
    """
    docs = docs.select("doc_id", "text")
    place = F.xxhash64("text")
    found = docs.select("doc_id", place.alias("place"), F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("n", "original"))
    mentions = materialize(found, "mentions")
    table = surrogate_table(mentions, key)
    new = (lookup(mentions, table, "original", "mentions", mentions.count())
           .groupBy("doc_id", "place").agg(F.array_sort(F.collect_set(F.struct("n", "surrogate"))).alias("new"))
           .select(F.col("doc_id").alias("doc"), "place", "new.surrogate"))
    between = F.split("text", ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, "surrogate", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    joined = docs.withColumn("at", place).join(new, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("at") == F.col("place")), "left")
    return joined.select("doc_id", F.when(F.col("surrogate").isNull(), F.col("text")).otherwise(rebuilt).alias("text"), F.coalesce(F.size("surrogate"), F.lit(0)).alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and credentials.

    The secret is the session's setting KEY_SETTING. Without it each run draws its own, and surrogates differ between runs.
    """
    return replace_personal_data(documents(spark, data_dir), spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
