"""Message-topic delivery: records as (topic, key, value) with a record id header.

``topic_records`` builds the rows a topic writer sends: ``key`` and ``value`` are the
UTF-8 bytes of the text (``key`` NULL when unkeyed), and a ``record_id`` header lets
readers drop repeats, since Spark's topic sink delivers at least once.
``kafka_writer`` is the thin writer for a caller-supplied broker; it needs Spark's
Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def topic_records(df: DataFrame, topic: str, value: Column, key: Column | None = None,
                  id_col: str = "line_id") -> DataFrame:
    """line_id, topic, key (binary or NULL), value (binary) and a ``headers`` record id."""
    key_bytes = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    record_id = F.concat_ws(":", F.lit(topic), F.col(id_col).cast("string"))
    return df.select(
        F.col(id_col), F.lit(topic).alias("topic"), key_bytes.alias("key"), F.encode(value, "UTF-8").alias("value"),
        F.array(F.struct(F.lit("record_id").alias("key"), F.encode(record_id, "UTF-8").alias("value"))).alias("headers"))


def kafka_writer(records: DataFrame, servers: str, options: dict | None = None) -> DataStreamWriter:
    """Stream writer to a broker; ``topic`` comes from each record."""
    writer = (records.select("topic", "key", "value", "headers").writeStream.format("kafka")
                     .option("kafka.bootstrap.servers", servers).option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def distinct_records(delivered: DataFrame) -> DataFrame:
    """A reader's view of a topic that keeps one record of each ``record_id`` header, added as text.

    Needs only a broker's columns. Records without the header are all kept.
    """
    header = F.get(F.filter("headers", lambda h: h["key"] == "record_id"), F.lit(0))
    named = delivered.withColumn("record_id", F.decode(header["value"], "UTF-8"))
    return (named.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
                 .unionByName(named.where(F.col("record_id").isNull())))
