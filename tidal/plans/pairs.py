"""Keyed pair joins and two-type merges over ``pair_left`` and ``pair_right``.

``pair_left`` is (row_id, id INT, name); ``pair_right`` is (row_id, id INT, name, n INT).
``row_id`` values of both tables come from one arrival sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.operators import joins, routing
from tidal.sources.tables import read_table


def sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "pair_left"), read_table(spark, folder, "pair_right")


def pair_join(spark: SparkSession, folder: str) -> DataFrame:
    left, right = sides(spark, folder)
    return joins.pair_join(left, right)


def run_pair_join(spark: SparkSession, folder: str, out_path: str, mode: str = "errorifexists") -> None:
    """The whole join job: read both sides with declared schemas, write the pairs as parquet."""
    pair_join(spark, folder).write.mode(mode).parquet(out_path)


def pair_join_history(spark: SparkSession, folder: str) -> DataFrame:
    left, right = sides(spark, folder)
    return joins.pair_join_history(left, right)


def co_map_merge(spark: SparkSession, folder: str) -> DataFrame:
    """INT side (pair_left.id) and BIGINT side (pair_right.row_id) merged as tagged text."""
    left, right = sides(spark, folder)
    ints = left.where(F.col("id").isNotNull())
    return routing.co_map(ints, F.concat(F.lit("Integer:"), F.col("id").cast("string")),
                          right, F.concat(F.lit("Long:"), F.col("row_id").cast("string")))


def co_map_keyed(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The two-type merge keyed by each value's decimal text, equal keys in one partition."""
    left, right = sides(spark, folder)
    ints = left.where(F.col("id").isNotNull())
    int_key = F.col("id").cast("string")
    long_key = F.col("row_id").cast("string")
    return routing.co_map_keyed(ints, int_key, F.concat(F.lit("integer :"), int_key),
                                right, long_key, F.concat(F.lit("long "), long_key), partitions)


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over views ``pair_left`` and ``pair_right``.

PAIR_JOIN_SQL = """
SELECT l.id, l.row_id AS left_row_id, l.name AS left_name, r.row_id AS right_row_id, r.name AS right_name, r.n
FROM pair_left l JOIN pair_right r ON l.id = r.id"""
PAIR_JOIN_HISTORY_SQL = """
WITH arrivals AS (
  SELECT 'left' AS side, row_id, id, name FROM pair_left WHERE id IS NOT NULL
  UNION ALL SELECT 'right', row_id, id, name FROM pair_right WHERE id IS NOT NULL
), lists AS (
  SELECT a.side AS arriving_side, a.id, a.row_id AS arriving_row_id, a.name AS arriving_name,
         list(o.row_id ORDER BY o.row_id) AS opposite_row_ids, list(o.name ORDER BY o.row_id) AS opposite_names
  FROM arrivals a JOIN arrivals o ON o.id = a.id AND o.side <> a.side AND o.row_id < a.row_id
  GROUP BY ALL
)
SELECT arriving_side, id, arriving_row_id, arriving_name, opposite_row_ids, opposite_names
FROM lists, range(len(opposite_row_ids))"""
CO_MAP_MERGE_SQL = """
SELECT 'Integer:' || id AS value FROM pair_left WHERE id IS NOT NULL
UNION ALL SELECT 'Long:' || row_id FROM pair_right"""
CO_MAP_KEYED_SQL = """
SELECT id::VARCHAR AS key, 'integer :' || id AS value FROM pair_left WHERE id IS NOT NULL
UNION ALL SELECT row_id::VARCHAR, 'long ' || row_id FROM pair_right"""
