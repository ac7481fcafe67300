"""Joining each row that arrives with the whole history of its key on the other stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidal.sources.tables import read_stream_table
from tidal.streaming.batches import run_available

HISTORY = "arriving_side string, id int, arriving_row_id bigint, arriving_name string, " \
          "opposite_row_ids array<bigint>, opposite_names array<string>"


class PairWithHistory(StatefulProcessor):
    """Keeps the rows of an id in one list a side, and gives each new row the other side's list up to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = {side: handle.getListState(side, "row_id bigint, name string") for side in ("left", "right")}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values("row_id")
        history = {side: list(state.get()) if state.exists() else [] for side, state in self.seen.items()}
        new = {side: [] for side in history}
        for row in arrived.itertuples(index=False):
            other = history["right" if row.side == "left" else "left"]
            if other:
                # As often as the list is long.
                yield pd.DataFrame({
                    "arriving_side": row.side, "id": key[0], "arriving_row_id": row.row_id, "arriving_name": row.name,
                    "opposite_row_ids": [[r[0] for r in other]] * len(other), "opposite_names": [[r[1] for r in other]] * len(other)})
            history[row.side].append((row.row_id, row.name))
            new[row.side].append((row.row_id, row.name))
        for side, added in new.items():
            if added:
                self.seen[side].appendList(added)

    def close(self) -> None:
        pass


def pair_with_history(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of two streams (row_id, id, name), each once for every opposite row of its id that came before.

    Each carries the ids and names of all of these in ``row_id`` order. Batches must come in that order; a batch may
    hold many rows of both sides. Null ids are left out. The lists of one id are in one task, as the result has them
    whole in every row.
    """
    both = left.select(F.lit("left").alias("side"), "row_id", "id", "name") \
        .unionByName(right.select(F.lit("right").alias("side"), "row_id", "id", "name"))
    return both.where("id is not null").groupBy("id").transformWithStateInPandas(
        PairWithHistory(), outputStructType=HISTORY, outputMode="Append", timeMode="None")


def pair_join_history(spark: SparkSession, left_source: str, right_source: str, checkpoint: str, out_path: str,
                      run: Callable[[DataStreamWriter], StreamingQuery] = run_available) -> None:
    """Write each arriving row with its history to a file sink. The session needs the RocksDB state store."""
    pairs = pair_with_history(read_stream_table(spark, left_source, "pair_left"), read_stream_table(spark, right_source, "pair_right"))
    run(pairs.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", f"{checkpoint.rstrip('/')}/history"))
