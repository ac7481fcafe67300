"""Declared-schema readers for the workload's parquet tables.

Reading with a declared schema keeps the plan stable (no inference pass) and lets
Catalyst prune columns and push predicates into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidal.schemas import TABLES


SMALL_SPLITS = 8


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of parquet instalments of table ``name`` as a stream, oldest file first.

    ``max_files`` caps the files per micro-batch (default: all files present).
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread the scan of a small table over some cores when it yields fewer partitions than those.

    Small files can arrive as a single split; CPU-heavy per-row work (JSON parsing) would
    then run in one task. Tables of ``SMALL_SPLITS`` splits or more are never shuffled,
    whatever the size of the cluster.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, SMALL_SPLITS)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def inline_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """Literal rows (scalars, tuples or records) as a table with a declared schema."""
    return spark.createDataFrame(rows, schema)
