"""Text files as one row per line, read once or as a bounded stream.

Lines are split on ``\\n`` only, so a carriage return or other control character
stays part of its line; blank lines and an unterminated last line are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` once: one row per line, column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def text_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of text files as a stream of lines (column ``value``).

    Run it with ``trigger(availableNow=True)`` to process the files present at start
    and stop; the checkpoint records processed files so a rerun adds nothing.
    """
    reader = spark.readStream.option("lineSep", "\n").option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(path)
