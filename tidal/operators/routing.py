"""Routing, co-location and merging of streams.

* ``route_by_user`` tags every row with exactly one route (first match wins), so one
  pass can feed all outputs; ``write_routes`` writes them as one folder per route.
* ``key_partition`` hash-partitions rows so equal keys share a partition.
* ``union_checked`` is a bag union that refuses inputs whose schemas differ instead
  of letting Spark widen types silently.
* ``co_map`` merges two differently typed inputs through one mapping per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN = "main"


def route_column(value: Column, first: str, second: str) -> Column:
    return F.when(value == F.lit(first), F.lit(first)).when(value == F.lit(second), F.lit(second)).otherwise(MAIN)


def route_by_user(df: DataFrame, first: str, second: str, col: str = "user_name") -> DataFrame:
    """All columns plus ``route``: ``first``, ``second`` or ``main`` (NULL goes to main)."""
    return df.withColumn("route", route_column(F.col(col), first, second))


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write every route to its own ``route=<name>`` folder in a single pass over the input."""
    routed.write.mode(mode).partitionBy("route").format(fmt).save(path)


def read_routes(spark, path: str, schema) -> DataFrame:
    """Read routed output back; the folder names become the ``route`` column."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def key_partition(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Rows unchanged, hash-partitioned on ``key``; ``partition`` is each row's partition index."""
    return df.repartition(partitions, F.col(key)).withColumn("partition", F.spark_partition_id())


def union_checked(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two inputs with the same schema (names, types and order)."""
    sa = [(f.name, f.dataType) for f in a.schema.fields]
    sb = [(f.name, f.dataType) for f in b.schema.fields]
    if sa != sb:
        raise ValueError(f"union inputs differ in schema: {sa} vs {sb}")
    return a.unionByName(b)


def co_map(a: DataFrame, map_a: Column, b: DataFrame, map_b: Column, out_col: str = "value") -> DataFrame:
    """Merge two inputs of different types into one column, with one mapping per side."""
    return a.select(map_a.alias(out_col)).unionByName(b.select(map_b.alias(out_col)))


def co_map_keyed(a: DataFrame, key_a: Column, map_a: Column, b: DataFrame, key_b: Column, map_b: Column,
                 partitions: int | None = None) -> DataFrame:
    """``co_map`` with a key per side; rows with equal keys are placed in one partition."""
    merged = a.select(key_a.alias("key"), map_a.alias("value")).unionByName(
        b.select(key_b.alias("key"), map_b.alias("value")))
    return merged.repartition(partitions, "key") if partitions else merged.repartition("key")
