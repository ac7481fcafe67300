"""Stand-in click generation drawing from the users and URLs of a click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.sources.generate import generate_clicks, numbered_choices
from tidal.sources.tables import read_table


def click_generate(spark: SparkSession, folder: str, seed: int = 42, rows: int | None = None,
                   start_ms: int | None = None, step_ms: int = 1) -> DataFrame:
    """Seeded clicks drawing from the distinct users and URLs of ``click_log``.

    Defaults: as many rows as the click log, starting at its earliest ``ts_ms``.
    """
    log = read_table(spark, folder, "click_log")
    users, _ = numbered_choices(log, "user_name")
    urls, _ = numbered_choices(log, "url")
    if rows is None or start_ms is None:
        stats = log.agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("t0")).first()
        rows = stats["n"] if rows is None else rows
        start_ms = (stats["t0"] or 0) if start_ms is None else start_ms
    return generate_clicks(spark, users, urls, rows, seed, start_ms, step_ms)
