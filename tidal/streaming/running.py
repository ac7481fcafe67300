"""Results that every row of a stream adds to: running counts and current visits.

Batches are worked off with the plans of the batch jobs. What they need of earlier batches, one row a key,
is kept under the checkpoint (see ``KeyedTable``), so results don't depend on how the input is cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidal.functions.text import tokenize
from tidal.operators.sequence import running_count
from tidal.operators.sessions import GAP_MS, SESSION_SCHEMA, SLOT_SCHEMA, in_force, sessions, slots
from tidal.sources.tables import read_stream_table
from tidal.streaming.batches import BatchTable, KeyedTable, run_available

Runner = Callable[[DataStreamWriter], StreamingQuery]


def running_counts(rows: DataFrame, key: str, key_type: str, order: list[str], checkpoint: str, out_path: str, run: Runner,
                   prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Write each row with ``count``: how many rows of its ``key`` came up to it, earlier batches included.

    Batches must come in ``order``, whose first column is an integer; within a batch rows may come in any order.
    ``prepare`` makes the rows to count of a batch. A batch that is run again writes the same rows.
    """
    root = checkpoint.rstrip("/")
    table, totals = BatchTable(out_path), KeyedTable(f"{root}/totals", (key,), f"{key} {key_type}, total bigint")

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, prepare(batch).persist()
        before = totals.before(spark, batch_id).withColumnRenamed("total", "_before")
        counted = running_count(new, [key], order, "count").join(before, key, "left") \
            .withColumn("count", F.col("count") + F.coalesce("_before", F.lit(0))).drop("_before").persist()
        table.write(counted, batch_id)
        totals.write(counted.groupBy(key).agg(F.max("count").alias("total")), batch_id)
        counted.unpersist()
        new.unpersist()

    run(rows.writeStream.foreachBatch(emit).option("checkpointLocation", f"{root}/counts"))


def word_count_running(spark: SparkSession, source: str, checkpoint: str, out_path: str, run: Runner = run_available) -> None:
    """One row (line_id, pos, word, count) for each word of a stream of text lines in line order."""
    lines = read_stream_table(spark, source, "text_lines")
    running_counts(lines, "word", "string", ["line_id", "pos"], checkpoint, out_path, run, tokenize)


def clicks_per_user_running(spark: SparkSession, source: str, checkpoint: str, out_path: str, run: Runner = run_available) -> None:
    """One row (click_id, user_name, count) for each click of a stream in click order; repeated deliveries count once."""
    clicks = read_stream_table(spark, source, "click_log").where(F.col("user_name").isNotNull())
    running_counts(clicks.select("click_id", "user_name").dropDuplicates(["click_id"]), "user_name", "string", ["click_id"],
                   checkpoint, out_path, run)


def click_sessions(spark: SparkSession, source: str, checkpoint: str, out_path: str, run: Runner = run_available,
                   gap_ms: int = GAP_MS) -> None:
    """Each batch writes the visits that its clicks began, extended or joined, however late they came.

    The stream's state counts clicks by user and slot of time. A changed slot is put among the user's others to
    find its session. Read the result with ``read_sessions``.
    """
    root = checkpoint.rstrip("/")
    known, written = KeyedTable(f"{root}/slots", ("user_name", "slot"), SLOT_SCHEMA), BatchTable(out_path)
    clicks = read_stream_table(spark, source, "click_log").where(F.col("user_name").isNotNull())

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known.write(batch, batch_id)
        changed = known.changed_by(spark, batch_id)
        before = known.before(spark, batch_id).join(changed.select("user_name").distinct(), "user_name", "left_semi")
        both = before.withColumn("changed", F.lit(False)).unionByName(changed.withColumn("changed", F.lit(True)))
        now = both.groupBy("user_name", "slot").agg(
            F.max_by(F.struct("clicks", "entry", "exit"), "changed").alias("row"), F.max("changed").alias("changed")) \
            .select("user_name", "slot", "row.*", "changed")
        written.write(sessions(now, gap_ms).where("changed").drop("changed"), batch_id)

    counted = slots(clicks.dropDuplicates(["click_id"]), gap_ms)
    run(counted.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", f"{root}/clicks"))


def read_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The visits as they are after all batches so far."""
    return in_force(BatchTable(out_path).read(spark, SESSION_SCHEMA))
