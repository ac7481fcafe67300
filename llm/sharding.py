"""Sharding by fixed virtual slots.

Records hash into thousands of slots. Bytes are summed per slot, and a slot-to-shard map deals
whole slots to shards so that their bytes come out nearly equal. The map is small (one row per
slot, whatever the data), is stored with a version, and a later version is an edit of the
earlier one that moves few slots.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import saved, table
from tidal.session import work_dir

SLOTS = 8192
SHARDS = 24


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def deal(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of every slot: the largest slots first, each to the shard with the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heap[0]
        shard_of[slot] = shard
        heapq.heapreplace(heap, (load + sizes.get(slot, 0), shard))
    return shard_of


def rebalance(shard_of: list[int], sizes: dict[int, int], shards: int, slack: float = 0.01) -> list[int]:
    """An edited map for a new shard count or changed sizes; slots move only off overfull or removed shards."""
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    loose = [slot for slot, shard in enumerate(shard_of) if shard >= shards]
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            held[shard].append(slot)
    load = {s: sum(sizes.get(x, 0) for x in own) for s, own in held.items()}
    most = sum(sizes.values()) / shards * (1 + slack)
    for shard, own in held.items():
        for slot in sorted(own, key=lambda x: (-sizes.get(x, 0), x)):
            if load[shard] <= most:
                break
            if sizes.get(slot, 0) <= load[shard] - most / (1 + slack) * (1 - slack):
                loose.append(slot)
                load[shard] -= sizes.get(slot, 0)
    edited, heap = list(shard_of), [(n, s) for s, n in load.items()]
    heapq.heapify(heap)
    for slot in sorted(loose, key=lambda x: (-sizes.get(x, 0), x)):
        n, shard = heap[0]
        edited[slot] = shard
        heapq.heapreplace(heap, (n + sizes.get(slot, 0), shard))
    return edited


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int], rows: dict[int, int]) -> DataFrame:
    """Write one version of the map below ``path`` and read it: slot, shard and the shard's rows before the slot."""
    before, first = {}, []
    for slot, shard in enumerate(shard_of):
        first.append(before.get(shard, 0))
        before[shard] = first[-1] + rows.get(slot, 0)
    listed = lambda values: F.split(F.lit(",".join(map(str, values))), ",")
    target = f"{path.rstrip('/')}/version={version}"
    spark.range(len(shard_of)).select(
        F.col("id").cast("int").alias("slot"), F.get(listed(shard_of), F.col("id").cast("int")).cast("int").alias("shard"),
        F.get(listed(first), F.col("id").cast("int")).cast("long").alias("first_row")).coalesce(1).write.parquet(target)
    return spark.read.parquet(target)


def newest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The highest version stored below ``path`` and its shard of every slot; 0 and none if there is no map yet."""
    try:
        stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    version = stored.agg(F.max("version")).first()[0] or 0
    return version, [r["shard"] for r in stored.where(F.col("version") == version).orderBy("slot").collect()]


def place(docs: DataFrame, map_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Per document (doc_id, text): size in bytes, CRC of the text, virtual slot, shard and its place there.

    Size is the text's UTF-8 bytes plus 8; a null text has none and the CRC of an empty one. Rows
    that repeat a doc_id share its shard. The newest map below ``map_path`` is edited so that few slots
    move, and stored as the next version; without one, all slots are dealt. Other columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot")), "sizes")
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["virtual_slot"]: r["size"] for r in sums}
    version, stored = newest_map(docs.sparkSession, map_path)
    if stored and len(stored) != slots:
        raise ValueError(f"the map below {map_path} has {len(stored)} slots, not {slots}")
    shard_of = rebalance(stored, sizes, shards) if stored else deal(sizes, shards, slots)
    slot_map = store_map(docs.sparkSession, map_path, version + 1, shard_of, {r["virtual_slot"]: r["n"] for r in sums})
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    numbered = rows.withColumn("_at", F.row_number().over(order) - 1)
    return numbered.join(slot_map.withColumnRenamed("slot", "virtual_slot"), "virtual_slot") \
        .withColumn("slot", F.col("first_row") + F.col("_at")).drop("_at", "first_row")


def shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder in one of 24 shards of nearly equal bytes."""
    placed = place(table(spark, folder, "documents"), work_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
