"""Word-count jobs over ``text_lines`` (``line_id``, ``value``).

Batch counts use a partial (map-side) then final hash aggregate, so a very frequent
word costs one row per map task in the shuffle. The running count per word uses
sequence blocks (see ``tidal.operators.sequence``) so a frequent word is spread over
many tasks instead of one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions.text import labelled, tokenize
from tidal.operators.sequence import running_count
from tidal.sources.tables import read_table
from tidal.sources import text as text_source


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize(text_lines(spark, folder))


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return count_words(tokenize_lines(spark, folder).select("word"))


def run_word_count(spark: SparkSession, text_path: str, out_path: str, mode: str = "errorifexists") -> None:
    """The batch job on text files: read lines, split on single spaces, count, write parquet."""
    lines = text_source.text_scan(spark, text_path).select(F.lit(0).cast("long").alias("line_id"), "value")
    count_words(tokenize(lines).select("word")).write.mode(mode).parquet(out_path)


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """One row per token with the word's count at or before it, in (line_id, pos) order."""
    return running_count(tokens, ["word"], ["line_id", "pos"], "count", block_col="line_id")


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    return running_word_counts(tokenize_lines(spark, folder)).select("line_id", "pos", "word", "count")


def word_summary(words: DataFrame, error: float = 0.001, *by: str) -> DataFrame:
    """A frequency summary (column ``summary``) of the column ``word``, one row, or one for each value of ``by``.

    Its size depends on ``error`` alone, the share of all words by which a count may be too high, not on the
    vocabulary. Summaries of parts, such as days or batches, can be stored and put together by ``top_words``.
    """
    return words.groupBy(*by).agg(F.expr(f"approx_top_k_accumulate(word, {_tracked(error)})").alias("summary"))


def top_words(summaries: DataFrame, k: int = 100, error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent words (word, est_count) over all ``summaries``.

    A count is never too low, and too high by at most ``error`` times the number of all words. No word is
    missing that is more frequent than the k-th by more than that.
    """
    merged = summaries.agg(F.expr(f"approx_top_k_combine(summary, {_tracked(error)})").alias("s"))
    return merged.select(F.inline(F.expr(f"approx_top_k_estimate(s, {k})")).alias("word", "est_count"))


def _tracked(error: float) -> int:
    """Words that a summary follows: counts are off by up to 2.7 / tracked, and must be clear of twice that to be listed."""
    return math.ceil(7 / error)


def top_words_approx(spark: SparkSession, folder: str, k: int = 100, error: float = 0.001) -> DataFrame:
    return top_words(word_summary(tokenize_lines(spark, folder), error), k, error)


def labelled_print(spark: SparkSession, folder: str, label: str | None = "words") -> DataFrame:
    return text_lines(spark, folder).select(labelled(F.col("value"), label).alias("line"))


def print_labelled(df: DataFrame, label: str | None, text_col: str = "value") -> None:
    """Write every row as a labelled line to the console (stdout of the driver), a partition at a time."""
    for row in df.select(labelled(F.col(text_col), label).alias("line")).toLocalIterator():
        print(row["line"])


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over a view ``text_lines``.

TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT line_id, pos::INTEGER AS pos, toks[pos] AS word
FROM (SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS pos FROM t WHERE len(toks) > 0)"""
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENIZE_LINES_SQL}) GROUP BY word"
WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENIZE_LINES_SQL})"""
LABELLED_PRINT_SQL = "SELECT 'words> ' || value AS line FROM text_lines"
