"""Jobs that run a caller's own functions, with the demo functions as defaults."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.operators.udfs import flat_map, keyed_running_reduce, map_with_setup, udf_filter
from tidal.sources.tables import read_table


def url_contains(keyword: str, url: pd.Series) -> pd.Series:
    """Demo predicate: the url contains ``keyword`` literally (null url gives null)."""
    return url.str.contains(keyword, regex=False)


def udf_keyword_filter(spark: SparkSession, folder: str, keyword: str = "home", predicate=url_contains) -> DataFrame:
    return udf_filter(read_table(spark, folder, "click_log"), predicate, keyword, ["url"])


def add_one(_resource, batch: pd.DataFrame) -> pd.DataFrame:
    """Demo map: value = n + 1, keeping nulls."""
    return pd.DataFrame({"row_id": batch["row_id"], "value": (batch["n"].astype("Int64") + 1).astype("Int32")})


def udf_lifecycle(spark: SparkSession, folder: str, setup=lambda: {"opened": True}, fn=add_one,
                  teardown=lambda resource: resource.clear()) -> DataFrame:
    right = read_table(spark, folder, "pair_right").select("row_id", "n")
    return map_with_setup(right, setup, fn, teardown, "row_id bigint, value int")


def split_words(row: dict):
    """Demo generator: the single-space word splitter (see ``tidal.functions.text``)."""
    line = row["value"]
    if line == "":
        yield ("",)
        return
    trimmed = line.rstrip(" ")
    if trimmed == "":
        return
    for word in trimmed.split(" "):
        yield (word,)


def udtf_flatmap(spark: SparkSession, folder: str, fn=split_words) -> DataFrame:
    lines = read_table(spark, folder, "text_lines")
    return flat_map(lines, fn, "line_id", "line_id bigint, pos int, word string", ["value"])


def udaf_keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Demo keyed reduce: (user_name, 1) per click summed per user, in click order."""
    clicks = (read_table(spark, folder, "click_log").where(F.col("user_name").isNotNull())
              .select("click_id", "user_name").dropDuplicates(["click_id"]))
    folded = keyed_running_reduce(clicks, "user_name", "click_id", lambda row: 1, lambda a, b: a + b,
                                  "bigint", "clicks", associative=True)
    return folded.select("click_id", "user_name", "clicks")


UDF_LIFECYCLE_SQL = "SELECT row_id, n + 1 AS value FROM pair_right"
