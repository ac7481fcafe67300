"""Exactly-once building blocks for Structured Streaming jobs.

* ``BatchTable`` stores one folder per micro-batch id. A batch that is replayed after
  a failure overwrites its own folder, so outputs and small carried state written
  inside ``foreachBatch`` are exactly-once together with the stream's checkpoint.
* ``run_available`` processes everything present in the sources and stops
  (``availableNow``); ``run_continuously`` starts a job on a processing-time trigger.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class BatchTable:
    """A folder of ``batch=<id>`` parquet sub-folders, one per micro-batch."""
    path: str

    def write(self, df: DataFrame, batch_id: int, by: tuple[str, ...] = ()) -> None:
        """Store the rows of a batch, in sub-folders of the columns ``by``."""
        df.write.mode("overwrite").partitionBy(*by).parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All batches, with a ``batch`` column; empty (with ``batch``) when nothing was written."""
        numbered = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long")).schema
        try:
            return spark.read.schema(numbered).option("basePath", self.path).parquet(f"{self.path}/batch=*")
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))

    def read_batch(self, spark: SparkSession, schema, batch_id: int) -> DataFrame | None:
        path = f"{self.path}/batch={batch_id}"
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return None

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Ids of the batch folders written so far (listed through Hadoop's FileSystem API)."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        ids = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch=") and name[6:].isdigit():
                ids.append(int(name[6:]))
        return sorted(ids)

    def latest_before(self, spark: SparkSession, schema, batch_id: int) -> DataFrame | None:
        """The newest batch folder with an id below ``batch_id`` (state carried between batches)."""
        earlier = [i for i in self.batch_ids(spark) if i < batch_id]
        return self.read_batch(spark, schema, earlier[-1]) if earlier else None

    def latest(self, spark: SparkSession, schema) -> DataFrame | None:
        ids = self.batch_ids(spark)
        return self.read_batch(spark, schema, ids[-1]) if ids else None


@dataclass(frozen=True)
class KeyedTable:
    """The newest row of each key, kept as what each batch changed and now and then a whole copy.

    A batch reads the last whole copy and at most ``every`` folders of changes after it. A batch that is
    replayed overwrites its own folders and reads none of its own or later ones.
    """
    path: str
    keys: tuple[str, ...]
    schema: str
    every: int = 16

    def _parts(self, kind: str) -> BatchTable:
        return BatchTable(f"{self.path}/{kind}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Each key's row as it was before a batch."""
        whole = [i for i in self._parts("whole").batch_ids(spark) if i < batch_id][-1:]
        changed = [i for i in self._parts("changes").batch_ids(spark) if i < batch_id and i > max(whole, default=-1)]
        rows = spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0))
        for kind, ids in (("whole", whole), ("changes", changed)):
            for i in ids:
                rows = rows.unionByName(self._parts(kind).read_batch(spark, self.schema, i).withColumn("batch", F.lit(i)))
        return self._newest(rows)

    def changed_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a batch wrote."""
        return self._parts("changes").read_batch(spark, self.schema, batch_id)

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [name for name in rows.columns if name not in (*self.keys, "batch")]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch").alias("_row")) \
            .select(*self.keys, *[F.col(f"_row.{name}").alias(name) for name in others])

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch changed, one a key."""
        spark, changes, whole = changed.sparkSession, self._parts("changes"), self._parts("whole")
        changes.write(changed, batch_id)
        since = max((i for i in whole.batch_ids(spark) if i < batch_id), default=-1)
        if sum(since < i <= batch_id for i in changes.batch_ids(spark)) >= self.every:
            now = self.before(spark, batch_id).withColumn("batch", F.lit(0)).unionByName(
                changes.read_batch(spark, self.schema, batch_id).withColumn("batch", F.lit(1)))
            whole.write(self._newest(now), batch_id)


@dataclass(frozen=True)
class HistoryTable:
    """The rows of all batches, in sub-folders of the column ``by``.

    Whenever ``every`` batches are complete, their rows are also written as one folder, and so are ``every`` of
    those, so that a batch reads few folders however many batches came before. Batch ids must start at 0 and leave
    none out, as those of a stream do. A batch that is replayed overwrites its own folders.
    """
    path: str
    schema: str
    by: str
    every: int = 16

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of all batches before one."""
        parts, first = [], 0
        while first < batch_id:
            size = 1
            while first + size * self.every < batch_id:  # joined when the batch after them was written
                size *= self.every
            parts.append((size, first))
            first += size
        return self._read(spark, parts)

    def of(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self._read(spark, [(1, batch_id)])

    def values_of(self, spark: SparkSession, batch_id: int) -> set[int]:
        """The values of the column ``by``, if it holds integers, in one batch; taken from folder names, without reading rows."""
        folders = (re.search(rf"/{self.by}=(-?\d+)/", file) for file in self.of(spark, batch_id).inputFiles())
        return {int(folder[1]) for folder in folders if folder}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, after joining folders of earlier ones."""
        size = self.every
        while batch_id and batch_id % size == 0:
            part = size // self.every
            self._write(self._read(df.sparkSession, [(part, first) for first in range(batch_id - size, batch_id, part)]),
                        size, batch_id - size)
            size *= self.every
        self._write(df, 1, batch_id)

    def _folder(self, size: int, first: int) -> str:
        return f"{self.path}/size={size}/first={first}"

    def _write(self, df: DataFrame, size: int, first: int) -> None:
        df.write.mode("overwrite").partitionBy(self.by).parquet(self._folder(size, first))

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        none = spark.createDataFrame([], self.schema)
        if not parts:
            return none
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*[self._folder(*part) for part in parts]) \
            .select(none.columns)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From update rows with a ``batch`` column, each key's row of its newest batch."""
    best = updates.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return updates.join(best, [*keys, "batch"]).drop("batch")


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process all input present now, then stop; returns the finished query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def run_continuously(writer: DataStreamWriter, interval: str = "2 seconds") -> StreamingQuery:
    """Start on a processing-time trigger; the caller stops it."""
    return writer.trigger(processingTime=interval).start()
