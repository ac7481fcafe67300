"""Visits: runs of a user's clicks without a pause longer than the gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000
SLOT_SCHEMA = "user_name string, slot bigint, clicks bigint, entry struct<ts_ms: bigint, click_id: bigint, url: string>, " \
              "exit struct<ts_ms: bigint, click_id: bigint, url: string>"
SESSION_SCHEMA = "user_name string, start_ms bigint, end_ms bigint, clicks bigint, entry_url string, exit_url string"


def slots(clicks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Clicks of each user and slot of time: their number, the first and the last by (ts_ms, click_id).

    A slot is as long as the gap, so no session ends within one. Slots are counted before the shuffle: a user
    with most of the clicks has no more rows than slots, and a late click changes just one.
    """
    click = F.struct("ts_ms", "click_id", "url")
    return clicks.groupBy("user_name", F.floor(F.col("ts_ms") / max(gap_ms, 1)).alias("slot")) \
        .agg(F.count(F.lit(1)).alias("clicks"), F.min(click).alias("entry"), F.max(click).alias("exit"))


def sessions(slots: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of the ``slots``: one starts where more than the gap lies between a click and the one before.

    Of a column ``changed``, if there is one, the session has the greatest value.
    """
    order = Window.partitionBy("user_name").orderBy("slot")
    pause = F.col("entry.ts_ms") - F.lag("exit.ts_ms").over(order)
    cut = slots.withColumn("_starts", F.when(pause <= gap_ms, 0).otherwise(1)) \
        .withColumn("_session", F.sum("_starts").over(order))
    marks = ["changed"] if "changed" in slots.columns else []
    return cut.groupBy("user_name", "_session").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("clicks").alias("clicks"), *[F.max(m).alias(m) for m in marks]) \
        .select("user_name", F.col("entry.ts_ms").alias("start_ms"), F.col("exit.ts_ms").alias("end_ms"), "clicks",
                F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"), *marks)


def in_force(written: DataFrame) -> DataFrame:
    """Of sessions written by several batches (with ``batch``), those that no later one has taken in.

    A session only grows, so its newest form covers all earlier ones, and sessions in force never overlap.
    """
    order = Window.partitionBy("user_name").orderBy("start_ms", F.desc("end_ms"))
    earlier_end = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    row = F.struct("start_ms", "end_ms", "clicks", "entry_url", "exit_url")
    return written.withColumn("_new", F.when(F.col("start_ms") <= earlier_end, 0).otherwise(1)) \
        .withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("user_name", "_session").agg(F.max_by(row, "batch").alias("s")).select("user_name", "s.*")
