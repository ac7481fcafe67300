"""Reading text messages from a topic.

``decode_lines`` is the pure step: message values as UTF-8 text, optionally skipping
messages without a value; keys are ignored. ``kafka_lines`` subscribes to a
caller-supplied broker, topic and consumer group; its progress lives in the stream
checkpoint, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.sinks.topics import distinct_records


def decode_lines(messages: DataFrame, skip_null: bool = False) -> DataFrame:
    """``value`` of each message as text (column ``value``)."""
    if skip_null:
        messages = messages.where(F.col("value").isNotNull())
    return messages.select(F.decode(F.col("value"), "UTF-8").alias("value"))


def kafka_lines(spark: SparkSession, servers: str, topic: str, group: str, starting: str = "latest",
                skip_null: bool = False, options: dict | None = None) -> DataFrame:
    """Text of the topic's messages; a message delivered again (equal ``record_id`` header) is dropped."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", starting)
                   .option("groupIdPrefix", group).option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_lines(distinct_records(reader.load()), skip_null)
