"""Mixing sources to target weights by Pareto order sampling.

A document is due its source's target over the source's size in copies, more or less by its own
weight. Whole copies are certain; the fraction is the probability of one more. Documents are
ranked by random odds over inclusion odds, and the lowest ranks are taken until the words of
their source are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import WORD, saved, table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
CELLS = 4096
RANK = ["rank", "doc_id", "size"]


def source_key(source: Column) -> Column:
    """A source as a join key that is never null and differs from every other source's."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source, from one row per source (key, source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words. A source takes at most ``most`` times its size; the excess goes to the others by weight.
    Ordered by size over weight, the sources that fill up come first, and the level at which the
    rest share is the highest of the levels that each prefix would leave.
    """
    turn = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    weight, full = F.get(F.array(*map(F.lit, weights)), turn % len(weights)), most * F.col("source_size")
    rows = sizes.withColumns({"weight": weight, "full": full})
    by, everything = Window.partitionBy().orderBy(F.col("full") / F.col("weight"), "key"), Window.partitionBy()
    earlier, later = by.rowsBetween(Window.unboundedPreceding, -1), by.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(later))
    return rows.select("key", "source_size", F.least(
        "full", F.max("level").over(everything) * F.col("weight")).alias("target"))


def ranked(rows: DataFrame, aims: DataFrame, seed: int, most: float) -> DataFrame:
    """``rows`` (doc_id, key, size, own) with their certain copies and their rank for one more."""
    due = F.least(F.lit(float(int(most))), F.coalesce(
        F.try_divide("target", "source_size") * F.try_divide("own", "mean"), F.lit(0.0)))
    drawn = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return rows.join(aims, "key").withColumn("due", due).withColumn("sure", F.floor("due")) \
        .withColumn("part", F.col("due") - F.col("sure")) \
        .withColumn("rank", F.when(F.col("part") > 0, drawn / (1 - drawn) / (F.col("part") / (1 - F.col("part"))))) \
        .withColumn("cell", F.floor(F.col("rank") / (1 + F.col("rank")) * CELLS))


def taken(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``ranked`` rows with the copies the mix takes of each: the certain ones, and one more up to the source's limit."""
    more = F.coalesce(F.col("cell") < F.coalesce("last_cell", F.lit(CELLS + 1)), F.lit(False)) \
        | F.coalesce(F.struct(*RANK) <= F.col("edge"), F.lit(False)) & F.col("rank").isNotNull()
    return rows.join(limits, "key", "left") \
        .withColumn("copies", (F.col("sure") + F.when(more & (F.col("size") > 0), 1).otherwise(0)).cast("long"))


def measured(docs: DataFrame, size: Column, weight: Column | None, *others) -> DataFrame:
    """What the mix needs of each document, with ``others``."""
    return docs.select(
        *others, "doc_id", source_key(F.col("source")).alias("key"), "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (F.lit(1.0) if weight is None else weight).cast("double").alias("own"))


def plan(rows: DataFrame, seed: int = 17, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """One row a source: its size and target, and the rank up to which its documents get one more copy.

    A source may hold most rows: ranks fall into cells whose sizes are summed first, and only the one cell in
    which a source fills up is ordered row by row.
    """
    sizes = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                    F.try_divide(F.sum(F.col("own") * F.col("size")), F.sum("size")).alias("mean"))
    aims = saved(targets(sizes, weights, share, most).join(sizes.select("key", "mean"), "key"), "targets")
    order = ranked(rows, aims, seed, most)
    cells = order.groupBy("key", "target", "cell").agg(
        F.sum("size").alias("words"), F.sum(F.col("sure") * F.col("size")).alias("sure_words"))
    per_key = Window.partitionBy("key")
    upto = per_key.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("room", F.col("target") - F.sum("sure_words").over(per_key)).where("cell is not null") \
        .withColumn("upto", F.sum("words").over(upto)).where("upto >= room") \
        .groupBy("key", "room").agg(F.min(F.struct("cell", "upto", "words")).alias("at")) \
        .select("key", "at.cell", (F.col("room") - F.col("at.upto") + F.col("at.words")).alias("room"))
    last = saved(cells, "cells")
    inside = Window.partitionBy("key").orderBy(*RANK).rowsBetween(Window.unboundedPreceding, 0)
    edge = order.join(last, ["key", "cell"]).withColumn("upto", F.sum("size").over(inside)) \
        .where(F.col("upto") - F.col("size") / 2 <= F.col("room")) \
        .groupBy("key").agg(F.max(F.struct(*RANK)).alias("edge"))
    return aims, saved(last.select("key", F.col("cell").alias("last_cell")).join(edge, "key", "left"), "limits")


def copies(docs: DataFrame, size: Column, weight: Column | None = None, seed: int = 17,
           weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id and source; other columns matter only to ``size`` (words, 0 if null) and
    ``weight`` (positive, 1 by default). Returns doc_id, size, source_size, target, copies. The
    random part depends only on ``seed``, doc_id and size, so reruns agree and repeated rows fare
    alike. No document gets more than ``most`` copies (rounded down). Empty documents get only the
    certain copies of their source, and none if the source has no words. An empty table gives no rows.
    """
    rows = saved(measured(docs, size, weight), "mix")
    aims, limits = plan(rows, seed, weights, share, most)
    return taken(ranked(rows, aims, seed, most), limits).select("doc_id", "key", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weight: Column | None = None, seed: int = 17, weights=WEIGHTS, share: float = SHARE,
        most: float = MOST) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, with its own columns, whatever their names.

    Only sizes are gathered. Texts stay where they are and meet one row a source.
    """
    size = word_count(F.col("text"))
    aims, limits = plan(saved(measured(docs, size, weight), "mix"), seed, weights, share, most)
    rows = measured(docs, size, weight, F.struct("*").alias("row"))
    return taken(ranked(rows, aims, seed, most), limits) \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def mix_table(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of the folder."""
    docs = table(spark, folder, "documents")
    return copies(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
