"""Live reconciliation of two payment streams by time: matches, events still without one, and late events.

An event may come any time late: it is matched with all earlier events near its own time, and a match takes back
the report that one of its events was missing. So the result depends neither on arrival order nor on batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidal.operators.joins import interval_matches
from tidal.operators.reconcile import OUTCOME_SCHEMA
from tidal.sources.tables import read_stream_table
from tidal.streaming.batches import BatchTable, HistoryTable, run_available

Runner = Callable[[DataStreamWriter], StreamingQuery]

SIDES = {"app": "app_payments", "gateway": "gateway_payments"}
EVENT_SCHEMA = "side string, order_id string, pay_id bigint, ts_ms bigint"
PAIR_SCHEMA = "order_id string, app_pay_id bigint, gateway_pay_id bigint, app_ts_ms bigint, third_party_ts_ms bigint"
#: Before any event time, for a stream in which one side has sent nothing yet.
NO_TIME = -(1 << 62)


def _matched_events(pairs: DataFrame) -> DataFrame:
    """Side and id of every event in ``pairs``."""
    return pairs.select(F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_pay_id").alias("pay_id"))
                                            for side in SIDES])).alias("event")).select("event.*")


def payment_intervals(spark: SparkSession, app_source: str, gateway_source: str, checkpoint: str, out_path: str,
                      run: Runner = run_available, within_ms: int = 5000, lateness_ms: int = 120_000,
                      slot_ms: int = 6 * 3_600_000) -> None:
    """Match app and gateway events of an order at most ``within_ms`` apart, and report those that stay alone.

    Event time has come as far as the side that is behind, less ``lateness_ms``. An event is reported as missing its
    counterpart once that time is ``within_ms`` past it; one that arrives behind that time is late. Under ``out_path``,
    ``matched`` has the pairs, ``unmatched`` the events reported (``passed``) or still waiting after each batch, and
    ``late`` the late events with the time reached before them. ``read_report`` puts them together.

    Events are kept under the checkpoint by slots of time, and a batch reads only the slots that its events touch;
    choose a shorter ``slot_ms`` for a busy feed. Rows without order or time take no part, and an event counts once
    however often it is delivered.
    """
    root, out = checkpoint.rstrip("/"), out_path.rstrip("/")
    events, highest = HistoryTable(f"{root}/events", f"{EVENT_SCHEMA}, slot bigint", "slot"), BatchTable(f"{root}/highest")
    matched, unmatched, late = (BatchTable(f"{out}/{name}") for name in ("matched", "unmatched", "late"))

    def slot(ms: Column) -> Column:
        return F.floor(ms / slot_ms).cast("long")

    def reached(arrived: DataFrame, batch_id: int) -> tuple[int, int]:
        """Event time before and after a batch, whose highest time of each side is kept for the next one."""
        times = {side: F.max(F.when(F.col("side") == side, F.col("ts_ms"))).alias(side) for side in SIDES}
        before = highest.latest_before(spark, "app bigint, gateway bigint", batch_id)
        was = before.first() if before is not None else {side: None for side in SIDES}
        now = arrived.agg(*times.values()).select(*[F.greatest(side, F.lit(was[side]).cast("long")).alias(side) for side in SIDES])
        highest.write(now, batch_id)
        return tuple(min(NO_TIME if row[side] is None else row[side] - lateness_ms for side in SIDES) for row in (was, now.first()))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = F.sequence(slot(F.col("ts_ms") - within_ms), slot(F.col("ts_ms") + within_ms))
        slots = [row[0] for row in batch.select(F.explode(touched)).distinct().collect()]
        old = events.before(spark, batch_id).where(F.col("slot").isin(slots)).drop("slot")
        events.write(batch.dropDuplicates(["side", "pay_id"]).join(old, ["side", "pay_id"], "left_anti")
                     .withColumn("slot", slot(F.col("ts_ms"))), batch_id)
        batch.unpersist()
        new = events.of(spark, batch_id).drop("slot")
        before, now = reached(new, batch_id)
        late.write(new.where(F.col("ts_ms") <= before).withColumn("reached_ms", F.lit(before)), batch_id)

        is_app, is_gateway = F.col("side") == "app", F.col("side") == "gateway"
        pairs = interval_matches(new.where(is_app), old.unionByName(new).where(is_gateway), within_ms).unionByName(
            interval_matches(old.where(is_app), new.where(is_gateway), within_ms))
        matched.write(pairs, batch_id)
        found = _matched_events(matched.read_batch(spark, PAIR_SCHEMA, batch_id))
        waiting = unmatched.latest_before(spark, f"{EVENT_SCHEMA}, passed boolean", batch_id)
        alone = new if waiting is None else new.unionByName(waiting.where(~F.col("passed")).drop("passed"))
        unmatched.write(alone.join(found, ["side", "pay_id"], "left_anti")
                        .withColumn("passed", F.col("ts_ms") + within_ms <= now), batch_id)

    arriving = reduce(DataFrame.unionByName, [
        read_stream_table(spark, source, table).select(F.lit(side).alias("side"), "order_id", "pay_id", "ts_ms")
        for source, (side, table) in zip((app_source, gateway_source), SIDES.items())])
    usable = arriving.where(F.col("order_id").isNotNull() & F.col("ts_ms").isNotNull())
    run(usable.writeStream.foreachBatch(emit).option("checkpointLocation", f"{root}/intervals"))


def read_report(spark: SparkSession, out_path: str, ended: bool = False) -> DataFrame:
    """All matches, and the events reported as missing that no later event matched.

    With ``ended``, no more input is to come, and events that still wait are missing their counterpart too.
    """
    out, schema = out_path.rstrip("/"), f"{EVENT_SCHEMA}, passed boolean"
    pairs, alone = BatchTable(f"{out}/matched").read(spark, PAIR_SCHEMA), BatchTable(f"{out}/unmatched")
    reported = alone.read(spark, schema).where("passed").drop("batch")
    waiting = alone.latest(spark, schema) if ended else None
    if waiting is not None:
        reported = reported.unionByName(waiting.where(~F.col("passed")))
    is_app = F.col("side") == "app"
    missing = reported.join(_matched_events(pairs), ["side", "pay_id"], "left_anti").select(
        "order_id", F.when(is_app, "missing_third_party").otherwise("missing_app").alias("status"),
        F.when(is_app, F.col("pay_id")).alias("app_pay_id"), F.when(~is_app, F.col("pay_id")).alias("gateway_pay_id"),
        F.when(is_app, F.col("ts_ms")).alias("app_ts_ms"), F.when(~is_app, F.col("ts_ms")).alias("third_party_ts_ms"))
    columns = spark.createDataFrame([], OUTCOME_SCHEMA).columns
    return pairs.withColumn("status", F.lit("matched")).select(columns).unionByName(missing)
