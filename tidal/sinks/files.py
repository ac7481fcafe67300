"""File delivery: UTF-8 text lines, one folder per bucket, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, value_col: str = "value", mode: str = "errorifexists") -> None:
    """Write one UTF-8 line per row."""
    df.select(F.col(value_col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_bucketed_lines(df: DataFrame, path: str, bucket_col: str = "bucket", value_col: str = "value",
                         mode: str = "errorifexists") -> None:
    """Write lines as text into one ``<bucket_col>=<value>`` folder per bucket.

    Rows are first gathered by bucket, with busy buckets split, so that a bucket gets few files.
    """
    (df.select(F.col(value_col).alias("value"), F.col(bucket_col)).hint("rebalance", bucket_col)
       .write.mode(mode).option("lineSep", "\n").partitionBy(bucket_col).text(path))


def read_bucketed_lines(spark: SparkSession, path: str, bucket_col: str = "bucket") -> DataFrame:
    """Read bucketed text back: ``value`` and the bucket taken (as text) from the folder name."""
    return (spark.read.schema(f"value string, `{bucket_col}` string").option("lineSep", "\n")
                 .option("basePath", path).text(path))
