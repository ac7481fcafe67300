"""What the operators share: table reading, results kept on shared storage, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidal.session import work_dir

#: A word is a run of characters that are neither a space nor one of the five ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str = "part") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts lineage so that a lost executor costs no recomputation, and gives the optimizer the
    true size, by which it decides whether a join may broadcast this side.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a long, b long) as (id, component): the smallest id reachable.

    Alternates the large-star and small-star steps, which hang every node under ever smaller
    neighbours. Each step is a partial aggregate and a join, and the edge count never grows,
    so a node with very many neighbours is no more work than its edges. Ids without an edge to
    another id are absent. No edges: no rows.
    """
    def nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def marks(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    seen = marks(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        large = saved(large, "edges")
        low = nearest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(low).where("a != b").distinct(), "edges")
        now = marks(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())


def numbered(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """``rows`` with ``at``, which numbers the rows of each ``key`` (a long, never null) from 0 in the given order.

    Rows are dealt out by ranges of key and order, so a key with most of the rows spans many tasks. Each task
    numbers its own; only a key cut by a bound between tasks needs the counts of the tasks before.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            keys = batch.column(key).to_numpy()
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[keys[0] != last, keys[1:] != keys[:-1]])
            begun = np.zeros(len(keys), np.int64)
            begun[starts] = starts
            at = np.arange(len(keys)) - np.maximum.accumulate(begun)
            at[:starts[0] if len(starts) else None] += seen
            last, seen = keys[-1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names=[*batch.schema.names, "at"])

    ranged = rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order) \
        .withColumn("_task", F.spark_partition_id())
    found = saved(ranged.mapInArrow(count, ranged.withColumn("at", F.lit(0).cast("long")).schema), "numbered")
    by_task = Window.partitionBy(key).orderBy("_task")
    before = found.groupBy(key, "_task").agg(F.count("*").alias("n")) \
        .withColumn("_before", F.sum("n").over(by_task.rowsBetween(Window.unboundedPreceding, -1))) \
        .where("_before is not null").drop("n")
    # At most one key goes on from each task to the next.
    return found.join(F.broadcast(before), [key, "_task"], "left") \
        .withColumn("at", F.col("at") + F.coalesce("_before", F.lit(0))).drop("_task", "_before")


def digests(rows: DataFrame, key: str, order: list[str], text: str, between: str) -> DataFrame:
    """(key, sha256) of the texts of each key in order, joined by ``between``, in lower-case hexadecimal.

    A digest takes its texts one after the other, so those of a key pass through one task, which holds one
    batch of them at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for value, part in zip(*(batch.column(name).to_pylist() for name in (key, text))):
                if running is None or value != last:
                    if running is not None:
                        done.append((last, running.hexdigest()))
                    last, running = value, sha256(part.encode())
                else:
                    running.update((between + part).encode())
            yield made(done)
        if running is not None:
            yield made([(last, running.hexdigest())])

    def made(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=[key, "sha256"])

    wanted = rows.select(key, text, *order)
    kind = to_arrow_type(wanted.schema[key].dataType)
    return wanted.repartition(key).sortWithinPartitions(key, *order) \
        .mapInArrow(run, wanted.select(key, F.lit("").alias("sha256")).schema)
