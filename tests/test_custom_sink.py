"""A caller's sink keeps whole batches only, each once."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from tidal.sinks.custom import FolderSink, deliver, deliver_stream


def failing(folder: str) -> FolderSink:
    class Failing(FolderSink):
        """Fails in the middle of a task, after its first rows are written."""

        def write(self, batch, attempt, rows):
            def broken():
                for part in rows:
                    yield part.slice(0, 1)
                    raise OSError("the store is gone")
            return super().write(batch, attempt, broken())
    return Failing(folder)


def test_only_committed_batches_are_seen_and_only_once(spark, tmp_path):
    sink, schema = FolderSink(str(tmp_path)), "id bigint, name string"
    rows = spark.range(100).selectExpr("id div 2 AS id", "if(id % 3 = 0, null, 'n') AS name").repartition(5)
    assert sink.read(spark, schema).count() == 0
    with pytest.raises(Exception, match="the store is gone"):
        deliver(rows, failing(str(tmp_path)), "one")
    assert sink.read(spark, schema).count() == 0 and not any(files for _, _, files in os.walk(tmp_path))
    for _ in range(2):
        deliver(rows, sink, "one")
    deliver(rows.limit(0), sink, "empty")
    assert sorted(map(str, sink.read(spark, schema).collect())) == sorted(map(str, rows.collect()))


def test_rows_of_failed_tasks_are_removed_at_commit(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    part = pa.RecordBatch.from_pydict({"id": [1, 2]})
    sink.write("b", "attempt", iter([part]))  # this task is lost after writing, and repeated
    sink.commit("b", "attempt", [sink.write("b", "attempt", iter([part]))])
    assert sink.read(spark, "id bigint").count() == 2
    assert sum(name.endswith(".parquet") for _, _, files in os.walk(tmp_path) for name in files) == 1


def test_stream_is_delivered_once_across_restarts(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "store"))
    for part in (spark.range(10), spark.range(10, 15)):
        part.write.mode("append").parquet(str(tmp_path / "in"))
        for _ in range(2):
            deliver_stream(spark.readStream.schema("id bigint").parquet(str(tmp_path / "in")), sink, "ids", str(tmp_path / "checkpoint"))
    assert sorted(r.id for r in sink.read(spark, "id bigint").collect()) == list(range(15))
