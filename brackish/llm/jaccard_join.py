"""Finds documents whose sets of word n-grams are nearly equal, by prefixes of token combinations.

Two sets can only be as similar as asked if the first few of their tokens, in one order for all documents with rare
tokens first, share one. So documents are indexed by those few tokens. A frequent token would gather too many documents;
it is indexed in combination with a second token of a prefix that is one token longer. Documents that meet are compared
by sketches, which rule out most pairs and never a right one, and then by their whole sets.

Documents with equal sets are one node throughout, named by a fingerprint of the set. Of a group of near copies only
links that connect parts not yet connected are compared, never all pairs.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.llm.common import RollingHash, WordHashes, documents, lookup, mix, shuffle_partitions
from brackish.llm.components import connected_components

# Tokens are counted by slots of a table of fixed size, which every task gets.
SLOT_BITS = 18
COUNT_PARTS = 64

# A token is frequent when its slot counts this share of all distinct sets more than the mean slot.
FREQUENT_SHARE = 0.01

# The second token of a combination is represented by one of so many classes, which bounds the combinations of a long text.
SECOND_CLASSES = 16

SKETCH_BITS = 1024

# Members of an index entry that are compared in one task; larger entries are compared block by block.
BLOCK = 4096

# How often parts of a group are joined by single links before all pairs that are still apart are compared.
SPANNING_PASSES = 2

# Two sets mostly meet in many entries. Each carries this many of its smallest ones, which tell where a pair was found already.
KNOWN_ENTRIES = 16
NO_ENTRY = (1 << 63) - 1


def set_maker(width: int) -> Callable[[pa.Scalar], np.ndarray]:
    """A function from a text to the sorted hashes of its distinct `width`-word shingles, A-Z in lower case."""
    hashes = WordHashes(fold=True)
    rolls = {n: RollingHash(n) for n in range(1, width + 1)}

    def shingles(text: pa.Scalar) -> np.ndarray:
        words = hashes(text)
        if not len(words):
            return words
        return np.unique(rolls[min(width, len(words))](words))

    return shingles


def fingerprint(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(mix(np.sum(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True, dtype=np.uint64) + np.uint64(len(tokens)))[0].astype(np.int64))


def _record(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def describe_sets(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """A written table (doc_id, n_shingles, node) of all documents, and the number of sets per slot of tokens."""
    slots = 1 << SLOT_BITS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, counts, seen = set_maker(width), np.zeros(slots, np.uint32), set()
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column(1):
                tokens = make(text)
                node = fingerprint(tokens) if len(tokens) else None
                sizes.append(len(tokens))
                nodes.append(node)
                if node is not None and node not in seen:
                    seen.add(node)
                    np.add.at(counts, (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64), 1)
            n = len(sizes)
            yield _record({"doc_id": (batch.column(0), pa.int64()), "n_shingles": (sizes, pa.int64()), "node": (nodes, pa.int64()), "part": ([None] * n, pa.int32()), "counts": ([None] * n, pa.binary())})
        parts = [zstandard.compress(c.tobytes(), 1) for c in np.split(counts, COUNT_PARTS)]
        none = [None] * COUNT_PARTS
        yield _record({"doc_id": (none, pa.int64()), "n_shingles": (none, pa.int64()), "node": (none, pa.int64()), "part": (range(COUNT_PARTS), pa.int32()), "counts": (parts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(zstandard.decompress(data), np.uint32).astype(np.uint64)
        if sums:
            yield _record({"part": (list(sums), pa.int32()), "counts": ([c.tobytes() for c in sums.values()], pa.binary())})

    rows = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, node long, part int, counts binary"), "shingle-sets")
    totals = np.zeros((COUNT_PARTS, slots // COUNT_PARTS), np.uint64)
    for row in rows.where("part IS NOT NULL").select("part", "counts").repartition(COUNT_PARTS, "part").mapInArrow(add, "part int, counts binary").collect():
        totals[row.part] = np.frombuffer(row.counts, np.uint64)
    return rows.where("part IS NULL").select("doc_id", "n_shingles", "node"), totals.ravel()


def token_levels(counts: np.ndarray, sets: int) -> tuple[np.ndarray, int]:
    """How frequent each slot's tokens are, in steps beyond chance, and the level from which a token is frequent."""
    mean = counts.mean()
    step = 3 * np.sqrt(mean) + 1
    levels = np.minimum(counts / step, 65_000).astype(np.uint16)
    return levels, int((mean + FREQUENT_SHARE * sets) / step) + 1


def signatures(tokens: np.ndarray, levels: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """The index entries of a set: rare tokens of its prefix, and frequent ones each with the classes of later tokens.

    A set of n tokens shares at least `percent` % of them with any set it links with. So the first k common tokens are
    among the first n - least + k of both sets. The prefix is a few tokens longer than needed for one or two common ones:
    linked sets then meet in several entries, and a chance meeting in fewer can be ignored.
    """
    n = len(tokens)
    least = -(-percent * n // 100)
    size = n - least + min(least, 4 + n // 50)
    level = levels[(tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    order = np.lexsort((tokens, level))[:size]
    first, many = tokens[order], level[order] >= frequent
    if least < 2 or not many.any():
        return first
    start = int(np.argmax(many))
    kinds = (mix(first) % np.uint64(SECOND_CLASSES)).astype(np.int64)
    pairs = []
    for kind in range(SECOND_CLASSES):
        where = np.flatnonzero(kinds == kind)
        if len(where) and where[-1] > start:
            pairs.append(mix(first[start:where[-1]] + np.uint64(kind + 1)))
    return np.concatenate([first[:start], *pairs])


def shared_entries(docs: DataFrame, width: int, percent: int, levels: np.ndarray, frequent: int) -> DataFrame:
    """The distinct groups of nodes that meet in index entries: (entry, members, times), members packed and ascending."""
    spark = docs.sparkSession
    buckets = 4 * shuffle_partitions(spark)
    known = spark.sparkContext.broadcast(levels)  # 2**SLOT_BITS small numbers

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, seen, keys, nodes, sizes, total = set_maker(width), set(), [], [], [], 0

        def packed() -> pa.RecordBatch:
            counts = [len(k) for k in keys]
            key, node, size = np.concatenate(keys), np.repeat(np.array(nodes, np.int64), counts), np.repeat(np.array(sizes, np.uint32), counts)
            part = (mix(key) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(bounds)).tolist()
            cut = [order[bounds[p]:bounds[p + 1]] for p in full]
            return _record({"part": (full, pa.int32()), "keys": ([key[c].tobytes() for c in cut], pa.binary()), "nodes": ([node[c].tobytes() for c in cut], pa.binary()), "sizes": ([size[c].tobytes() for c in cut], pa.binary())})

        for batch in batches:
            for text in batch.column(0):
                tokens = make(text)
                node = fingerprint(tokens) if len(tokens) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                keys.append(signatures(tokens, known.value, frequent, percent))
                nodes.append(node)
                sizes.append(len(tokens))
                total += len(keys[-1])
                if total >= 1 << 21:
                    yield packed()
                    keys, nodes, sizes, total = [], [], [], 0
        if keys:
            yield packed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept = None, []

        def groups() -> pa.RecordBatch:
            key, node, size = (np.concatenate(x) for x in zip(*kept))
            order = np.lexsort((node, size, key))
            key, node, size = key[order], node[order], size[order]
            fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
            key, node, size = key[fresh], node[fresh], size[fresh].astype(np.int64)
            # Sets of too different sizes can't link, so an entry falls apart where the sizes leave a gap.
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])]))
            ends = np.append(starts[1:], len(key))
            members = Counter(np.sort(node[a:b]).tobytes() for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()))
            names = [fingerprint(np.frombuffer(m, np.uint64)) for m in members]
            return _record({"entry": (names, pa.int64()), "members": (list(members), pa.binary()), "times": (list(members.values()), pa.int64())})

        for batch in batches:
            for part, key, node, size in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current and kept:
                    yield groups()
                    kept = []
                current = part
                kept.append((np.frombuffer(key, np.uint64), np.frombuffer(node, np.int64), np.frombuffer(size, np.uint32)))
        if kept:
            yield groups()

    rows = docs.select("text").mapInArrow(index, "part int, keys binary, nodes binary, sizes binary")
    met = rows.repartition("part").sortWithinPartitions("part").mapInArrow(meet, "entry long, members binary, times long")
    return materialize(met.groupBy("entry").agg(F.first("members").alias("members"), F.sum("times").alias("times")), "index-entries")


def sets_of(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """A written table (node, size, sketch, tokens) of the documents in `chosen` (doc_id, node).

    A sketch has a bit for each of SKETCH_BITS classes of tokens: whether the set has an odd number of them. Two sets
    differ in at least as many tokens as their sketches in bits.
    """
    def make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = set_maker(width)
        for batch in batches:
            found = [make(text) for text in batch.column(1)]
            odd = [np.packbits((np.bincount((t & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes() for t in found]
            # The text is that of the node unless rows repeat a doc_id; such rows are told apart here.
            right = [len(t) > 0 and fingerprint(t) == node for t, node in zip(found, batch.column(0).to_pylist())]
            yield _record({"node": (batch.column(0), pa.int64()), "size": ([len(t) for t in found], pa.int64()), "sketch": (odd, pa.binary()), "tokens": ([t.tobytes() for t in found], pa.binary())}).filter(pa.array(right, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    rows = chosen.join(texts, F.col("doc_id").eqNullSafe(F.col("doc"))).select("node", "text")
    return materialize(rows.mapInArrow(make_sets, "node long, size long, sketch binary, tokens binary"), "candidate-sets")


def likely_links(members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs (a, b) of members of one entry that lie in different parts and may be similar enough by their sketches.

    `members` has entry, row, column (the blocks compared), block, node, size, sketch, part and known: the node's smallest
    entries. With `spanning` only enough pairs to connect all that may be linked are returned.

    A pair that also meets in a smaller entry is left to that one. Its smallest common entry has no smaller one to leave it
    to, so no pair is lost; and what a smaller entry connects needn't be connected again.
    """
    # Tokens in which two sets differ, on average, by the bits in which their sketches do: tokens that share a class cancel out.
    expected = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1 / SKETCH_BITS))

    def compare(entry: int, row: int, column: int, block: np.ndarray, node: np.ndarray, size: np.ndarray, part: np.ndarray, sketch: np.ndarray, known: np.ndarray) -> list[tuple[int, int]]:
        order = np.argsort(size, kind="stable")
        node, size, part, block, sketch, known = node[order], size[order], part[order], block[order], sketch[order], known[order]
        group, found = np.arange(len(node)), []
        for i in range(len(node) - 1):
            # Later members are no smaller, and similar sets are of similar size.
            at = np.arange(i + 1, np.searchsorted(size, size[i] * 100 // percent, "right"))
            at = at[part[at] != part[i]]
            if spanning:
                at = at[group[at] != group[i]]
            if row != column:
                at = at[block[at] != block[i]]
            if not len(at):
                continue
            differ = np.bitwise_count(sketch[at] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            if spanning:
                # A wrong link here leaves its sides apart after all, so the most probable difference counts instead of the least.
                differ = expected[differ]
            # |A & B| / |A | B| >= p  is  |A ^ B| <= (1 - p) / (1 + p) * (|A| + |B|)
            over = differ * (100 + percent) - (100 - percent) * (size[at] + size[i])
            near = at[over <= 0]
            if spanning and len(near):
                near = near[np.argsort(over[over <= 0], kind="stable")]
                _, first = np.unique(group[near], return_index=True)
                near = near[first]
                group[np.isin(group, group[near])] = group[i]
            earlier = known[i][known[i] < entry]
            if len(earlier) and len(near):
                near = near[~(known[near][:, :, None] == earlier).any(axis=(1, 2))]
            found += [(int(min(node[i], node[j])), int(max(node[i], node[j]))) for j in near.tolist()]
        return found

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of an entry follow each other; the last entry of a batch may go on in the next."""
        rest = None
        for batch in itertools.chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest is not None or batch is not None else None
            if table is None or not len(table):
                continue
            entry, row, column, block, node, size, part = (table.column(c).to_numpy() for c in ("entry", "row", "column", "block", "node", "size", "part"))
            cuts = np.flatnonzero((np.diff(entry) != 0) | (np.diff(row) != 0) | (np.diff(column) != 0)) + 1
            bounds = [0, *cuts.tolist()] + [len(entry)] * (batch is None)
            whole = bounds[-1]
            sketch = np.frombuffer(b"".join(table.column("sketch").slice(0, whole).to_pylist()), np.uint64).reshape(whole, -1) if whole else None
            known = pc.list_flatten(table.column("known").slice(0, whole)).to_numpy().reshape(whole, KNOWN_ENTRIES)
            pairs = {p for a, b in zip(bounds, bounds[1:]) for p in compare(entry[a], row[a], column[a], *(x[a:b] for x in (block, node, size, part, sketch, known)))}
            rest = table.slice(whole).combine_chunks().to_batches()[0] if whole < len(entry) else None
            yield _record({"a": ([p[0] for p in pairs], pa.int64()), "b": ([p[1] for p in pairs], pa.int64())})

    dealt = members.select("entry", "row", "column", "block", "node", "size", "part", "sketch", "known").repartition("entry", "row", "column")
    return dealt.sortWithinPartitions("entry", "row", "column").mapInArrow(compare_all, "a long, b long").distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                right.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(right, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked, directly or over others, by shingle sets with a Jaccard similarity of `percent` %.

    Words are runs of other signs than ASCII white space, with A-Z in lower case. A text of fewer than `width` words is
    one shingle; a null text or one without words has an empty set and is linked with nothing. Returns per row doc_id,
    n_shingles and component_id: the smallest doc_id of the group. Rows without doc_id never name a group.
    """
    docs = docs.select("doc_id", "text")
    rows, counts = describe_sets(docs, width)
    nodes = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.count("*").alias("copies")), "set-nodes")
    levels, frequent = token_levels(counts, nodes.count())
    entries = shared_entries(docs, width, percent, levels, frequent)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per member and pair of blocks that it takes part in."""
        names = ["entry", "times", "row", "column", "block", "node"]
        for batch in batches:
            parts = []
            for entry, packed, times in zip(*(c.to_pylist() for c in batch.columns)):
                node = np.frombuffer(packed, np.int64)
                block = np.arange(len(node)) // BLOCK
                for row, column in itertools.combinations_with_replacement(range(-(-len(node) // BLOCK)), 2):
                    at = (block == row) | (block == column)
                    n = int(at.sum())
                    parts.append((np.full(n, entry), np.where(block[at] == row, times * (row == column), 0), np.full(n, row), np.full(n, column), block[at], node[at]))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], names)

    members = materialize(entries.select("entry", "members", "times").mapInArrow(unpack, "entry long, times long, row long, column long, block long, node long"), "entry-nodes")
    # A set that meets others less often than linked sets do is linked with none.
    known = F.slice(F.concat(F.array_sort(F.collect_set("entry")), F.array_repeat(F.lit(NO_ENTRY), KNOWN_ENTRIES)), 1, KNOWN_ENTRIES)
    met = materialize(members.groupBy("node").agg(F.sum("times").alias("times"), known.alias("known")).join(nodes, "node"), "met-nodes")
    least = F.least(F.floor(F.floor(F.col("size") * percent / 100) / 50) + 2, F.ceil(F.col("size") * percent / 100) - 1)
    sets = sets_of(docs, met.where(F.col("times") >= least).select("doc_id", "node"), width)
    sketched = materialize(members.drop("times").join(sets.select("node", "size", "sketch").join(met.select("node", "known"), "node"), "node"), "entry-members")

    # An entry of more than BLOCK members is compared by pairs of blocks. First a few times as many links as may connect each
    # entry's parts, as some prove wrong and leave large parts unconnected; then whatever may connect what is still apart.
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    for spanning in [True] * SPANNING_PASSES + [False]:
        apart = sketched.join(roots, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
        links = materialize(verified(likely_links(apart, percent, spanning), sets, percent), "links")
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))

    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = materialize(named.join(smallest, "root").select("node", "copies", "component_id"), "set-groups")
    total = rows.count()
    linked = lookup(rows.where("node IS NOT NULL"), found, "node", "copies", total).select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(rows.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, data_dir), width=3, percent=90)
