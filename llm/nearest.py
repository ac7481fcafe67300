"""Nearest neighbours by largest inner product, with a hash-prefix forest.

Every tree of the forest is a sorted array of long bit strings. A query descends to the rows that
share its longest prefix, then all trees ascend together, one bit at a time, until they hold enough
candidates, which are scored exactly. Vectors are dealt at random into shards of bounded size, each
with a forest of its own, and blocks of queries meet every shard, so the share of the vectors that
are candidates, and with it the recall, is the same at every size. Products are computed for whole
shards, as that costs less than gathering the candidates of each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import saved, table

NEAREST = 20
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
TREES, BITS = 64, 24
#: A query's trees ascend until together they hold this share of a shard, repeats counted. On vectors that are
#: little more than noise around a few centres, some 60 % of a shard are then candidates, with 95 % of the nearest.
CANDIDATES = 0.65


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted bit strings of the rows of ``vectors`` under ``TREES`` sets of random planes.

    Rows are first given one more coordinate that makes them equally long, by which the largest
    inner product is the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        lengths = (vectors ** 2).sum(1)
        rows = np.c_[vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]
        rows /= np.sqrt(lengths.max())
        self.planes = np.random.default_rng(seed).standard_normal((rows.shape[1], TREES * BITS))
        keys = self.keys(rows)
        self.order = np.argsort(keys, axis=0, kind="stable")
        self.sorted = np.take_along_axis(keys, self.order, 0)

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """One string of ``BITS`` bits per row and tree."""
        bits = (rows @ self.planes > 0).reshape(len(rows), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the rows that share a prefix with it, at the greatest depth at which there are ``wanted``."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        keys = self.keys(np.c_[queries / lengths, np.zeros(len(queries))])
        low, high = np.zeros(keys.shape, int), np.full(keys.shape, len(self.order))
        open_ = np.ones(len(queries), bool)
        for drop in range(BITS):
            start = keys >> drop << drop
            for tree in range(TREES):
                own = np.flatnonzero(open_)
                low[own, tree] = np.searchsorted(self.sorted[:, tree], start[own, tree])
                high[own, tree] = np.searchsorted(self.sorted[:, tree], start[own, tree] + (1 << drop))
            open_ &= (high - low).sum(1) < wanted
            if not open_.any():
                break
        low[open_], high[open_] = 0, len(self.order)
        for k in range(len(queries)):
            found = np.zeros(len(self.order), bool)
            for tree in range(TREES):
                found[self.order[low[k, tree]:high[k, tree], tree]] = True
            yield np.flatnonzero(found)


def search_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of a shard for every query of a block; ``ids`` are the equal vectors of a row."""
    queries, items = rows[rows["asks"]], rows[~rows["asks"]]
    found: dict[str, list] = {"query": [], "vec_id": [], "score": []}
    if len(queries) and len(items):
        vectors = np.stack(items["vector"]).astype(float)
        asked, ids = np.stack(queries["vector"]).astype(float), items["ids"].tolist()
        forest, wanted = Forest(vectors), max(8 * k, int(CANDIDATES * len(vectors)))
        for at, (query, near) in enumerate(zip(queries["rep"], forest.candidates(asked, wanted))):
            if at % 128 == 0:  # one product of matrices costs less than gathering each query's candidates
                products = asked[at:at + 128] @ vectors.T
            scores = products[at % 128, near]
            best = scores >= np.partition(scores, -k)[-k] if len(near) > k else slice(None)
            listed = sorted((-score, i) for row, score in zip(near[best], scores[best]) for i in ids[row])[:k]
            found["query"] += [query] * len(listed)
            found["vec_id"] += [i for _, i in listed]
            found["score"] += [-score for score, _ in listed]
    return pd.DataFrame(found).astype({"query": "int64", "vec_id": "int64", "score": "float64"})


def search(items: DataFrame, asks: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``items`` (vec_id, embedding) for which ``asks`` holds.

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision; ties go
    to the smaller vec_id. Unusable vectors take no part, and vectors meet only those of their own
    length. Equal vectors are searched once: of theirs only the k + 1 smallest ids can be among
    anyone's nearest. A vec_id that repeats counts once per distinct vector.
    """
    rows = saved(items.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
        .distinct(), "vectors")
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = saved(rows.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
                     .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("rep", F.get("ids", F.lit(0))), "distinct")
    asking = saved(rows.where("asks").select("vec_id", "vector").join(distinct.select("vector", "rep"), "vector")
                   .select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query")), "asking")
    asked = asking.select(F.col("query").alias("rep")).distinct()
    shards, blocks = -(-distinct.count() // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        own = lambda n: F.array(F.pmod(F.xxhash64("rep"), F.lit(n)).cast("int"))
        every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
        return df.select("rep", "vector", "ids", F.lit(is_query).alias("asks"),
                         F.explode(every(shards) if is_query else own(shards)).alias("shard")) \
            .withColumn("block", F.explode(own(blocks) if is_query else every(blocks)))

    met = dealt(distinct, False).union(dealt(distinct.join(asked, "rep", "left_semi").select(distinct.columns), True))
    near = met.groupBy(F.size("vector"), "shard", "block").applyInPandas(
        lambda block: search_block(block, k + 1), "query long, vec_id long, score double")
    order = [F.col("score").desc(), "vec_id"]
    best = near.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("at") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return asking.join(best, "query").where("vec_id != query_id").withColumn("rank", rank.cast("int")) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector of the folder."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
