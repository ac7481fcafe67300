"""Delivery to any store through a caller's own sink, which writes tasks and commits or aborts a batch as a whole."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidal.streaming.batches import run_available


class Sink(Protocol):
    """What a caller supplies. It is sent to the executors, so it must not hold open connections."""

    def is_committed(self, batch: str) -> bool:
        """Whether a batch of this name is already in the store."""

    def write(self, batch: str, attempt: str, rows: Iterator[pa.RecordBatch]) -> str:
        """Write the rows of one task where readers don't see them yet, and name what was written."""

    def commit(self, batch: str, attempt: str, written: list[str]) -> None:
        """Show what the successful tasks wrote, all at once, and remove what failed ones left."""

    def abort(self, batch: str, attempt: str) -> None:
        """Remove all that this attempt wrote."""


@dataclass
class Written(WriterCommitMessage):
    name: str


def _source_of(sink: Sink) -> type[DataSource]:
    class Writer(DataSourceArrowWriter):
        def __init__(self, batch: str, attempt: str):
            self.batch, self.attempt = batch, attempt

        def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
            return Written(sink.write(self.batch, self.attempt, iterator))

        def commit(self, messages: list) -> None:
            sink.commit(self.batch, self.attempt, [message.name for message in messages])

        def abort(self, messages: list) -> None:
            sink.abort(self.batch, self.attempt)

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "caller_sink"

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            return Writer(self.options["batch"], self.options["attempt"])

    return Delivery


def deliver(rows: DataFrame, sink: Sink, batch: str) -> None:
    """Write ``rows`` to the ``sink`` as one batch, unless a batch of that name is there.

    The batch is committed when all tasks have written, and aborted if one fails for good. So a failed delivery
    leaves nothing behind and can be repeated under the same name.
    """
    if sink.is_committed(batch):
        return
    spark = rows.sparkSession
    spark.dataSource.register(_source_of(sink))
    rows.write.format("caller_sink").option("batch", batch).option("attempt", uuid.uuid4().hex).mode("append").save()


def deliver_stream(rows: DataFrame, sink: Sink, name: str, checkpoint: str,
                   run: Callable[[DataStreamWriter], StreamingQuery] = run_available) -> None:
    """Deliver a stream batch by batch; one that was committed just before a stop is recognised after the restart."""
    run(rows.writeStream.foreachBatch(lambda batch, number: deliver(batch, sink, f"{name}-{number}"))
        .option("checkpointLocation", checkpoint))


class FolderSink:
    """A sink of Parquet files in a folder that all executors share; ``read`` shows committed batches only.

    Each attempt at a batch writes to a folder of its own. A small file that lists the attempt's files commits it.
    """

    def __init__(self, folder: str):
        self.folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def is_committed(self, batch: str) -> bool:
        store, root = self._store()
        return store.get_file_info(f"{root}/committed/{batch}.json").type == fs.FileType.File

    def write(self, batch: str, attempt: str, rows: Iterator[pa.RecordBatch]) -> str:
        store, root = self._store()
        name = f"attempts/{attempt}/{uuid.uuid4().hex}.parquet"
        store.create_dir(f"{root}/attempts/{attempt}")
        file = None
        for part in rows:
            file = file or pq.ParquetWriter(f"{root}/{name}", part.schema, filesystem=store)
            file.write_batch(part)
        if file is None:
            return ""
        file.close()
        return name

    def commit(self, batch: str, attempt: str, written: list[str]) -> None:
        store, root = self._store()
        kept = sorted(filter(None, written))
        for found in store.get_file_info(fs.FileSelector(f"{root}/attempts/{attempt}", allow_not_found=True)):
            if f"attempts/{attempt}/{found.base_name}" not in kept:
                store.delete_file(found.path)
        store.create_dir(f"{root}/committed")
        with store.open_output_stream(f"{root}/{attempt}.json") as file:
            file.write(json.dumps(kept).encode())
        store.move(f"{root}/{attempt}.json", f"{root}/committed/{batch}.json")

    def abort(self, batch: str, attempt: str) -> None:
        store, root = self._store()
        if store.get_file_info(f"{root}/attempts/{attempt}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/attempts/{attempt}")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All rows of committed batches."""
        lists = f"{self.folder}/committed"
        store, root = self._store()
        if store.get_file_info(f"{root}/committed").type == fs.FileType.NotFound:
            return spark.createDataFrame([], schema)
        names = [json.loads(r.value) for r in spark.read.text(lists, wholetext=True).collect()]
        files = [f"{self.folder}/{name}" for batch in names for name in batch]
        return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
