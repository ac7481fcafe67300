"""Scoring documents by cross-entropy difference between two matched n-gram models.

One model counts the words and word pairs of the target texts, the other those of all texts. They share their
vocabulary, all words of the data, and their smoothing. A document's score is the mean over its words of the log
probability that the target model gives the word after the one before it, less that of the other model. The
document itself is left out of both.

Documents are worked on in blocks. A block sends each n-gram once, whichever of its documents have it, gets back
how often all documents have it, and scores its documents with these counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import saved, table
from llm.overlap import mix, word_hashes

#: Added to the count of every word, and the weight of pairs against single words. Both models know what follows
#: a rare word, so words themselves tell topics apart, and weigh more.
UNSEEN, PAIRS = 0.5, 0.25
#: Words that fill a block, and n-grams of all blocks that are counted together.
BLOCK, BUCKET = 1_000_000, 2_000_000
#: So many target ids, some 200 MB, are sent to every executor at most; more are joined by a shuffle.
FEW_TARGETS = 4_000_000
BLOCKS = "block long, ids array<long>, sizes array<int>, targets array<boolean>, known array<long>, words binary"
SENT = "bucket int, block long, grams binary, n_all binary, n_target binary"
REPLIES = "block long, bucket int, n_all binary, n_target binary, vocabulary long"


def as_list(values: np.ndarray, kind=None) -> pa.Array:
    """One row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def planes(values: np.ndarray) -> bytes:
    """Whole numbers with all their highest bytes first, which are mostly zero and compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T[::-1].tobytes()


def from_planes(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers in the one row of a column of ``planes``."""
    size = np.dtype(kind).itemsize
    packed = np.frombuffer(column[0].as_buffer(), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(packed[::-1].T).view(kind).ravel()


def only(column: pa.Array) -> np.ndarray:
    """The list in the one row of a column."""
    return column.flatten().to_numpy(zero_copy_only=False)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each value of ``key``, one a batch, from batches sorted by it."""
    last, rows = None, []
    for batch in batches:
        for i, value in enumerate(batch.column(key).to_pylist()):
            if rows and value != last:
                yield rows
                rows = []
            last = value
            rows.append(batch.slice(i, 1))
    if rows:
        yield rows


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (doc_id, words, target), their words as places in the block's vocabulary."""
    for whole in batches:
        offsets, start = whole.column("words").offsets.to_numpy(), 0
        while start < len(whole):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
            part = whole.slice(start, end - start)
            vocabulary, words = np.unique(part.column("words").flatten().to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                as_list(part.column("doc_id").to_numpy()), as_list(np.diff(offsets[start:end + 1]), pa.int32()),
                as_list(part.column("target").to_numpy(zero_copy_only=False)), as_list(vocabulary), pa.array([planes(words.astype(np.int32))])],
                names=["ids", "sizes", "targets", "known", "words"])
            start = end
    pa.default_memory_pool().release_unused()


class Grams(NamedTuple):
    """The n-grams of a block: sorted hashes (even for words, odd for pairs), and for each word of its texts the
    document, its n-gram, and that of its pair with the word before; -1 for a text's first word."""
    hashes: np.ndarray
    document: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def grams_of(block: pa.RecordBatch) -> Grams:
    sizes, vocabulary, words = only(block.column("sizes")), only(block.column("known")), from_planes(block.column("words"), np.int32)
    document = np.repeat(np.arange(len(sizes)), sizes)
    known = mix(vocabulary.view(np.uint64))
    inside = np.flatnonzero(document[1:] == document[:-1]) + 1
    pairs, at = np.unique(words[inside - 1] * np.int64(len(known)) + words[inside], return_inverse=True)
    first, second = np.divmod(pairs, max(len(known), 1))
    one = np.uint64(1)
    both = np.r_[known & ~one, mix(known[first] + mix(known[second])) | one]
    hashes, place = np.unique(both, return_inverse=True)
    pair = np.full(len(words), -1)
    pair[inside] = place[len(known):][at]
    return Grams(hashes, document, place[:len(known)][words], pair)


def send(buckets: int):
    """For each block, its n-grams and their counts, cut into ``buckets`` by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                grams = grams_of(row)
                target = only(row.column("targets"))[grams.document]
                n_all, n_target = (sum(np.bincount(at[chosen & (at >= 0)], minlength=len(grams.hashes)) for at in (grams.word, grams.pair))
                                   for chosen in (np.ones(len(target), bool), target.astype(bool)))
                cuts = [*np.searchsorted(grams.hashes, bounds(buckets)).tolist(), len(grams.hashes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), pa.array([row.column("block")[0].as_py()] * buckets),
                     pa.array([planes(np.diff(grams.hashes[low:high], prepend=np.uint64(0))) for low, high in zip(cuts, cuts[1:])], pa.binary()),
                     *[pa.array([planes(values[low:high].astype(np.int32)) for low, high in zip(cuts, cuts[1:])], pa.binary())
                       for values in (n_all, n_target)]],
                    names=["bucket", "block", "grams", "n_all", "n_target"])
        pa.default_memory_pool().release_unused()
    return run


def bounds(buckets: int) -> np.ndarray:
    """The first hash of each bucket."""
    return np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What all blocks together have of the n-grams that each sent, in the order sent, one bucket after the other."""
    for rows in groups(batches, "bucket"):
        grams = [np.cumsum(from_planes(row.column("grams"), np.uint64), dtype=np.uint64) for row in rows]
        known, at = np.unique(np.concatenate(grams), return_inverse=True)
        ends, totals = np.cumsum([len(part) for part in grams]), []
        for name in ("n_all", "n_target"):
            sent = np.concatenate([from_planes(row.column(name), np.int32) for row in rows])
            counts = np.bincount(at, sent, len(known)).astype(np.int64)
            totals.append(pa.array([planes(counts[at[end - len(part):end]]) for part, end in zip(grams, ends)], pa.binary()))
        words = [int((known & np.uint64(1) == 0).sum())] + [0] * (len(rows) - 1)
        yield pa.RecordBatch.from_arrays(
            [*[pa.concat_arrays([row.column(name) for row in rows]) for name in ("block", "bucket")], *totals, pa.array(words, pa.int64())],
            names=["block", "bucket", "n_all", "n_target", "vocabulary"])


def rate(n_all: int, n_target: int, vocabulary: int):
    """Score the documents of blocks, each followed by its replies in order, given the words of all texts, of the target
    texts, and the different ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, *replies in groups(batches, "block"):
            yield scored(block, replies)
        pa.default_memory_pool().release_unused()

    def scored(block: pa.RecordBatch, replies: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, sizes, targets = (only(block.column(name)) for name in ("ids", "sizes", "targets"))
        grams = grams_of(block)

        def own(at: np.ndarray) -> np.ndarray:
            """How often the document of each word has its n-gram."""
            _, which, times = np.unique(grams.document * np.int64(len(grams.hashes) + 1) + at, return_inverse=True, return_counts=True)
            return times[which]

        follows = np.flatnonzero(grams.pair >= 0)
        own_word, own_pair, gain = own(grams.word), own(grams.pair), np.zeros(len(grams.word))
        for name, total, part, sign in (("n_target", n_target, targets.astype(np.int64), 1), ("n_all", n_all, np.ones(len(ids), np.int64), -1)):
            counts, inside = np.concatenate([from_planes(row.column(name), np.int64) for row in replies]), part[grams.document]
            word = counts[grams.word] - own_word * inside
            chance = (word + UNSEEN) / ((total - (sizes * part)[grams.document]) + UNSEEN * vocabulary)
            pair, before = counts[grams.pair[follows]] - (own_pair * inside)[follows], word[follows - 1]
            chance[follows] = np.where(before > 0, PAIRS * pair / np.maximum(before, 1) + (1 - PAIRS) * chance[follows], chance[follows])
            gain += sign * np.log(chance)
        scores = np.bincount(grams.document, gain, len(ids)) / np.maximum(sizes, 1)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes, pa.int64()), pa.array(scores)],
                                          names=["doc_id", "n_tokens", "score"])
    return run


def marked(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``docs`` with a column target: whether their doc_id is in ``target_ids`` (doc_id).

    Up to ``FEW_TARGETS`` ids go to the documents; with more of them, ids and documents are shuffled.
    """
    wanted = saved(target_ids.select(F.col("doc_id").alias("_id")).distinct(), "targets")
    if wanted.count() <= FEW_TARGETS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, F.col("doc_id") == F.col("_id"), "left") \
        .withColumn("target", F.col("_id").isNotNull()).drop("_id")


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_tokens, its words, and score, higher the more it resembles the target documents.

    ``target_ids`` (doc_id) names them. Texts without a word (null, empty, blank) have no tokens and score 0.
    Repeated rows are scored and counted each, and each leaves out only itself; other columns are ignored. An empty
    table gives no rows.
    """
    ids = marked(docs.select("doc_id", "text"), target_ids)
    texts = ids.select("doc_id", word_hashes(F.coalesce("text", F.lit(""))).alias("words"), "target")
    packed = texts.mapInArrow(pack, BLOCKS.partition(", ")[2]).withColumn("block", F.monotonically_increasing_id())
    blocks = saved(packed, "blocks")
    words = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size)
    in_target = F.aggregate(F.arrays_zip("sizes", "targets"), F.lit(0).cast("long"), lambda n, d: n + F.when(d.targets, d.sizes).otherwise(0))
    n_all, n_target, n_blocks = blocks.agg(F.coalesce(F.sum(words), F.lit(0)), F.coalesce(F.sum(in_target), F.lit(0)), F.count("*")).first()
    buckets = math.ceil((2 * n_all + 1) / BUCKET)
    # With a number of partitions given, Spark doesn't join small ones: a task holds its rows, which are large, in one batch.
    sent = blocks.mapInArrow(send(buckets), SENT).repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
    replies = saved(sent.mapInArrow(count, REPLIES), "counts")
    vocabulary = replies.agg(F.sum("vocabulary")).first()[0] or 0
    together = blocks.unionByName(replies.drop("vocabulary"), allowMissingColumns=True) \
        .repartition(max(n_blocks, 1), "block").sortWithinPartitions("block", F.col("bucket").asc_nulls_first())
    return together.mapInArrow(rate(n_all, n_target, vocabulary), "doc_id long, n_tokens long, score double")


def score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to those labelled as good and not toxic."""
    good = table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return score(table(spark, folder, "documents"), good)
