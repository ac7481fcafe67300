"""Applying logged inserts, updates and deletes, so that the last change of a record wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ["database", "table_name", "record_id"]
FIELDS = ["user_id", "friend_user_id", "change_type", "create_time", "balance"]


def current_records(changes: DataFrame, text: str = "line") -> DataFrame:
    """The rows that exist after all ``changes``: typed change records with the ``text`` each came as.

    A change takes part if its event type is insert, update or delete in any letter case and its database,
    table, record id and time are there. Changes that came as equal texts are one, under the smallest line_id.
    A record has the values of the change with the highest time, then the highest line_id, and is gone if
    that deletes it. So neither late nor repeated changes alter the result. Repeats and then the changes of a
    record are combined before each shuffle; a record with very many changes sends one row from each task.
    """
    kind = F.lower("event_type")
    taking_part = changes.where(kind.isin("insert", "update", "delete") & F.col("event_time_ms").isNotNull()) \
        .dropna(subset=RECORD)
    values = [kind.alias("kind"), *FIELDS]
    same_text = [F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y")]
    once = taking_part.groupBy(*RECORD, "event_time_ms", *values, *same_text).agg(F.min("line_id").alias("line_id"))
    last = once.groupBy(*RECORD).agg(F.max(F.struct("event_time_ms", "line_id", "kind", *FIELDS)).alias("last"))
    return last.where("last.kind != 'delete'").select(*RECORD, "last.line_id", "last.event_time_ms", *[f"last.{f}" for f in FIELDS])
