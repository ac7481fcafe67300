"""N-gram Jaccard join with signature trees.

Documents link when their sets of shingles overlap by a given percentage or more, by default 85 %
of four-word shingles. Equal sets form one class and are joined once. Sets that agree in a band of minimum hashes fall into one cluster, and
each cluster is searched exactly: a tree over its documents holds OR-combined token bitmaps and
size ranges, and a walk over pairs of nodes skips those whose overlap can't be large enough or
whose documents are already connected.

There are as many bands as it takes for a pair at the limit to share none of them with a
probability of at most MISSED; pairs above the limit are safer still.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, components, let, saved, table

SHINGLE = 4
PERCENT = 85
ROWS = 6
MISSED = 1.2e-12
#: A task searches at most about twice so many shingles; larger clusters are split into parts that meet pairwise.
PART_SHINGLES = 2_000_000
LEAF = 16
SIFT_BITS = 1 << 22


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text, its letters A to Z in lower case; null for a null text."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return let(F.filter(F.split(low, BLANK), lambda w: w != ""), lambda ws: F.transform(ws, lambda w: F.xxhash64(w)))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    """The sorted set of hashes of ``length`` words in a row; a text of fewer words is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    n = max(len(words) - length + 1, 1)
    found = np.zeros(n, np.uint64)
    for k in range(min(length, len(words))):
        found = mix(found + words[k:k + n] + np.uint64(k + 1))
    return np.unique(found)


def bands_for(percent: int) -> int:
    """How many bands miss a pair that overlaps by ``percent`` with a probability of at most MISSED."""
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** ROWS)) if percent < 100 else 1


def bands(tokens: np.ndarray, count: int) -> np.ndarray:
    """``count`` hashes, each of ROWS minimum hashes of the set."""
    random = np.random.default_rng(5)
    factors = random.integers(1 << 31, size=count * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    least, short = np.full(count * ROWS, 0xFFFFFFFF, np.uint32), (mix(tokens) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        least = np.minimum(least, (short[at:at + 256, None] * factors).min(0))
    keys = np.arange(1, count + 1, dtype=np.uint64)
    for column in least.reshape(count, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def lists(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row of an Arrow list of longs as an unsigned numpy array; null as an empty one."""
    ends = np.asarray(column.offsets)
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return (values[low:high] for low, high in zip(ends[:-1], ends[1:]))


def describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document (doc_id long, text): n_shingles, a digest of its set, half the digest as a number, the set's bands."""
    count = bands_for(percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = [shingles(words, length) for words in lists(batch.column(1))]
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in found], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], pa.int64()),
                    pa.array([bands(s, count) if len(s) else None for s in found], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "node", "bands"])
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), word_hashes(F.coalesce("text", F.lit(""))).alias("words")) \
        .mapInArrow(sets, "doc_id long, n_shingles long, digest binary, node long, bands array<long>")


class Tree:
    """Nodes over documents in order of size: OR of their bitmaps, range of their sizes, most bits lost to collisions."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
        self.sets = [sets[k] for k in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        tokens = np.concatenate(self.sets)
        known, ids, times = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = times > 1  # a token of one document is in no overlap
        places = np.cumsum(shared) - 1
        self.width = int(min(max(shared.sum(), 1), max(4 * self.sizes.max(), 1024)))
        self.exact = self.width >= shared.sum()
        self.bits = np.zeros((len(sets), -(-self.width // 64)), np.uint64)
        self.lost = np.zeros(len(sets), np.int64)
        at = 0
        for k, n in enumerate(self.sizes):
            own = ids[at:at + n]
            own = places[own[shared[own]]] % self.width
            np.bitwise_or.at(self.bits[k], own >> 6, np.uint64(1) << (own & 63).astype(np.uint64))
            self.lost[k] = len(own) - int(np.bitwise_count(self.bits[k]).sum())
            at += n
        self.nodes: dict[tuple[int, int], np.ndarray] = {}

    def combined(self, low: int, high: int) -> np.ndarray:
        if (low, high) not in self.nodes:
            middle = self.middle(low, high)
            self.nodes[low, high] = np.bitwise_or.reduce(self.bits[low:high]) if middle is None else \
                self.combined(low, middle) | self.combined(middle, high)
        return self.nodes[low, high]

    @staticmethod
    def middle(low: int, high: int) -> int | None:
        return None if high - low <= LEAF else (low + high) // 2

    def may_link(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether the largest possible overlap between two nodes is enough for their smallest documents."""
        if 100 * self.sizes[a[1] - 1] < self.percent * self.sizes[b[0]]:
            return False
        common = int(np.bitwise_count(self.combined(*a) & self.combined(*b)).sum())
        most = common + min(self.lost[a[0]:a[1]].max(), self.lost[b[0]:b[1]].max())
        return enough(most, self.sizes[a[0]] + self.sizes[b[0]], self.percent)


def enough(overlap, total, percent: int = PERCENT):
    """Whether an overlap is ``percent`` of the union, of sets whose sizes sum to ``total``."""
    return 100 * overlap >= percent * (total - overlap)


def spanning_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between the sets, as few as connect all that are connected."""
    tree, found = Tree(sets, percent), []
    root = np.arange(len(sets))  # the component of each document, by its place in the tree

    def leaves(a, b) -> None:
        common = np.bitwise_count(tree.bits[a[0]:a[1], None] & tree.bits[None, b[0]:b[1]]).sum(2, dtype=np.int64)
        common += np.minimum(tree.lost[a[0]:a[1], None], tree.lost[None, b[0]:b[1]])
        total = tree.sizes[a[0]:a[1], None] + tree.sizes[None, b[0]:b[1]]
        for i, j in np.argwhere(enough(common, total, percent)).tolist():
            x, y = a[0] + i, b[0] + j
            if root[x] != root[y] and (tree.exact or enough(
                    len(np.intersect1d(tree.sets[x], tree.sets[y], assume_unique=True)), total[i, j], percent)):
                found.append((tree.order[x], tree.order[y]))
                root[root == root[y]] = root[x]

    todo = [((0, len(sets)), (0, len(sets)))]
    while todo:
        a, b = todo.pop()
        if (root[a[0]:a[1]] == root[a[0]]).all() and (root[b[0]:b[1]] == root[a[0]]).all():
            continue
        if a != b and not tree.may_link(a, b):
            continue
        left, right = tree.middle(*a), tree.middle(*b)
        if left is None and right is None:
            leaves(a, b)
        elif a == b:
            one, two = (a[0], left), (left, a[1])
            todo += [(one, two), (two, two), (one, one)]
        elif right is None or left is not None and a[1] - a[0] >= b[1] - b[0]:
            todo += [((a[0], left), b), ((left, a[1]), b)]
        else:
            todo += [(a, (b[0], right)), (a, (right, b[1]))]
    return found


def clusters(sets: DataFrame, members: DataFrame) -> DataFrame:
    """One document of each class that may link to another, as (id, component, part, parts).

    ``node`` stands for a class; should two classes share one, they are only searched together.
    """
    keys = sets.select("node", F.explode("bands").alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub != top")
    met = components(keys.join(first.select("key", "hub"), "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    sized = saved(members.where("doc_id = rep and n_shingles > 0").select("node", F.col("rep").alias("id"), "n_shingles")
                  .distinct().join(met.withColumnRenamed("id", "node"), "node"), "clusters")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    return sized.join(parts, "component") \
        .select("id", "component", "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))


def sift(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id may be in ``ids``, so that a join needs to move few of the others.

    One bit of ``SIFT_BITS`` is set for every id. All wanted rows pass, and the more ids, the more others.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(SIFT_BITS))
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {SIFT_BITS}) % 64 as int))")).alias("bits")).toPandas()
    marks = np.zeros(SIFT_BITS // 64, np.int64)
    marks[words["word"].to_numpy(int)] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return docs.where(passes(place))


def link(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id, the smallest doc_id reachable by links.

    Texts link whose sets of ``length``-word shingles overlap by ``percent`` of their union or more.
    Texts without a word (null, empty, blank) have no shingles and are their own component. Equal
    texts link; rows that repeat a doc_id come back as often. Other columns are ignored.
    """
    sets = saved(describe(docs, length, percent), "sets")
    # Read back, so that the join below is free to split the rows of a text with very many copies.
    reps = saved(sets.groupBy("digest").agg(F.min("doc_id").alias("rep")), "reps")
    members = saved(sets.drop("bands").join(reps, "digest").select(
        "doc_id", "n_shingles", "node", F.when(F.col("n_shingles") > 0, F.col("rep")).otherwise(F.col("doc_id")).alias("rep")),
        "members")
    near = saved(clusters(sets, members), "near")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        ids = rows["id"].tolist()
        sets = [shingles(np.asarray(words).astype(np.int64).view(np.uint64), length) for words in rows["words"]]
        pairs = spanning_links(sets, percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    meets = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part")))
    texts = sift(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), near).join(near, "id") \
        .select("id", "component", "part", F.explode(meets).alias("other"), word_hashes(F.col("text")).alias("words"))
    edges = texts.groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")) \
        .applyInPandas(search, "a long, b long")
    joined = components(edges).select(F.col("id").alias("rep"), "component")
    return members.join(joined, "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))


def keep_one(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that link to one of a smaller doc_id, with all other rows and columns."""
    gone = saved(link(docs, length, percent).where("component_id != doc_id").select(F.col("doc_id").alias("_gone")).distinct(), "gone")
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal documents of the folder."""
    return link(table(spark, folder, "documents"))
