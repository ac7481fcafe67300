"""The current rows of the tables that the change log describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions import changelog as cl
from tidal.operators.changes import current_records
from tidal.plans.wallet import coin_lines


def of_lines(lines: DataFrame) -> DataFrame:
    """The current records after raw change-log lines (line_id, line); lines that are no JSON object are skipped."""
    return current_records(cl.change_records(cl.parse_lines(lines), "line"))


def changelog_current_records(spark: SparkSession, folder: str) -> DataFrame:
    return of_lines(coin_lines(spark, folder))


def run_current_records(lines: DataFrame, records_path: str, rejects_path: str, mode: str = "errorifexists") -> None:
    """The whole job: a typed table of current records, and the lines that are not JSON objects with the reason."""
    rejects = cl.keep_rows(cl.parse_lines(lines), ~F.col("accepted"))
    rejects.select("line_id", "line", cl.reject_reason().alias("reason")).write.mode(mode).parquet(rejects_path)
    of_lines(lines).write.mode(mode).parquet(records_path)
