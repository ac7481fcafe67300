"""Word splitting on single spaces, with exact empty- and trailing-token rules.

Tokens of a line ``l``:

* ``l`` empty gives one empty token;
* ``l`` made only of spaces (U+0020) gives none;
* otherwise ``l`` without its trailing spaces, split at every single space, keeping
  empty tokens between or before spaces.

Tabs and other white space belong to tokens; there is no case folding and no
Unicode normalisation. ``split`` keeps trailing empty strings, so trailing spaces
are removed first (``rtrim`` removes only U+0020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Array of tokens of a line (NULL line gives NULL)."""
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def tokenize(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per token: ``line_id``, ``pos`` (1-based) and ``word``."""
    return lines.select(id_col, F.posexplode(tokens(F.col(text_col))).alias("pos0", "word")).select(
        id_col, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def labelled(value: Column, label: str | None) -> Column:
    """``label> value``, or the value alone without a label."""
    return value if label is None else F.concat(F.lit(f"{label}> "), value)
