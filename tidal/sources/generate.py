"""Seeded, parallel stand-in click streams.

Each output row draws its user and URL independently and uniformly from choice
lists, by hashing ``(seed, list name, row id)``: the same parameters give the same
rows on any cluster, and every task generates its own range of ids. Choice lists
are numbered 0..k-1 in parallel (by a hash order, see ``dense_index``) and joined
on the drawn number; adaptive execution broadcasts a list when its measured size
is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.operators.sequence import dense_index


def numbered_choices(values: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` numbered 0..k-1 (``idx``), and k."""
    distinct = values.where(F.col(col).isNotNull()).select(col).distinct()
    hashed = distinct.withColumn("_h", F.shiftrightunsigned(F.xxhash64(col), 2))
    numbered = dense_index(hashed, "_h", "idx", tie_cols=[col]).drop("_h")
    return numbered, distinct.count()


def draw(seed: int, name: str, k: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("click_id")), F.lit(k))


def generate_clicks(spark: SparkSession, users: DataFrame, urls: DataFrame, rows: int, seed: int,
                    start_ms: int, step_ms: int = 1, partitions: int | None = None) -> DataFrame:
    """``rows`` clicks: click_id 1..rows, user_name and url drawn uniformly, ts_ms = start + id * step.

    ``users`` and ``urls`` are (idx, value) tables numbered 0..k-1.
    """
    k_users, k_urls = users.count(), urls.count()
    if rows <= 0 or k_users == 0 or k_urls == 0:
        return spark.createDataFrame([], "click_id bigint, user_name string, url string, ts_ms bigint")
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    ids = spark.range(1, rows + 1, numPartitions=parts).withColumnRenamed("id", "click_id")
    drawn = ids.select("click_id", draw(seed, "user", k_users).alias("_u"), draw(seed, "url", k_urls).alias("_r"))
    return (drawn.join(users.withColumnRenamed("idx", "_u"), "_u")
                 .join(urls.withColumnRenamed("idx", "_r"), "_r")
                 .select("click_id", "user_name", "url",
                         (F.lit(start_ms) + F.col("click_id") * F.lit(step_ms)).cast("long").alias("ts_ms")))


def number_lines(spark: SparkSession, count: int, partitions: int | None = None) -> DataFrame:
    """``Number:<i>`` for i = 0..count-1, generated in parallel (column ``value``)."""
    ids = spark.range(0, count, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    return ids.select(F.concat(F.lit("Number:"), F.col("id").cast("string")).alias("value"))


def number_stream(spark: SparkSession, rows_per_second: int = 1000) -> DataFrame:
    """An endless stream of ``Number:<i>`` lines at a fixed rate (the ``rate`` source)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(F.concat(F.lit("Number:"), F.col("value").cast("string")).alias("value"))
