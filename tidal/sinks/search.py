"""Search-index delivery: each line is a document whose id is the line itself.

Equal lines share an id, so the index keeps one document per distinct line and a
resend overwrites instead of duplicating. Documents are deduplicated before
sending (a shuffle on the id), then each partition sends bulk requests of at most
``chunk`` actions through a caller-supplied ``sender(index, bulk_body)``; a failed
task resends its chunks, which is safe because indexing by id is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents(df: DataFrame, index: str, text_col: str = "value") -> DataFrame:
    """One document per distinct non-empty line: index, id and source {data}."""
    lines = df.where(F.col(text_col).isNotNull() & (F.col(text_col) != "")).select(F.col(text_col).alias("id"))
    return lines.dropDuplicates(["id"]).select(
        F.lit(index).alias("index"), "id", F.struct(F.col("id").alias("data")).alias("source"))


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Per document its ``index`` and ``line``: the index action and the source, each ended by a newline."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("id").alias("_id")).alias("index")))
    return docs.select("index", F.concat(action, F.lit("\n"), F.to_json("source"), F.lit("\n")).alias("line"))


def send_documents(docs: DataFrame, sender: Callable[[str, int, int, str], None], chunk: int = 500) -> None:
    """Send documents in bulk requests: ``sender(index, partition, chunk_no, body)`` per chunk."""
    def send_partition(rows):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        for n in count():
            part = list(islice(rows, chunk))
            if not part:
                return
            sender(part[0]["index"], pid, n, "".join(row["line"] for row in part))
    bulk_lines(docs).foreachPartition(send_partition)
