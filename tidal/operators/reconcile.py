"""Per-order payment reconciliation by state rules, replayed in event-time order.

Rules per order (one waiting slot per side, ``timeout`` = 5000 ms by default):

1. an arriving row whose opposite slot is full is ``matched`` with it and empties it;
   the arriving row is not stored (timestamps are not compared);
2. otherwise it replaces its own side's slot (a replaced row is never reported) and
   sets a timer at ``ts + timeout``;
3. a timer at ``T`` fires after every row with ``ts <= T`` and reports the full slot:
   an app row as ``missing_third_party``, a gateway row as ``missing_app``;
4. timers are never cancelled, and the end of input fires all of them.

Rows are replayed by ``(ts_ms, pay_id)``.

Splitting a busy order: every stored row is cleared by its own timer at the latest,
so when an order has no row for more than ``timeout`` ms all its slots are empty and
the replay can restart from scratch. Orders are therefore cut into *sessions* at
such gaps. Sessions are found on a small table of one row per order and time bucket
(bucket width = ``timeout``): a bucket opens a session when the previous bucket is
empty or its last row is more than ``timeout`` ms before this bucket's first row.
Each ``(order_id, session)`` run is replayed in one sorted pass per partition.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOME_SCHEMA = ("order_id string, status string, app_pay_id bigint, gateway_pay_id bigint, "
                  "app_ts_ms bigint, third_party_ts_ms bigint")


def tag_events(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Both inputs as one event table: order_id, side ('app'/'gateway'), pay_id, ts_ms."""
    cols = ["order_id", "pay_id", "ts_ms"]
    return (app.select(*cols, F.lit("app").alias("side"))
               .unionByName(gateway.select(*cols, F.lit("gateway").alias("side"))))


def with_sessions(events: DataFrame, timeout_ms: int, having: Column | None = None) -> DataFrame:
    """Add ``session``: the first time bucket of the gap-separated run the row belongs to.

    With ``having``, only sessions are kept that have a row for which it is true.
    """
    width = max(int(timeout_ms), 1)
    # Rows without a bucket join nothing; left out here, both uses of the rows stay alike and share one shuffle.
    bucketed = events.withColumn("_bucket", F.floor(F.col("ts_ms") / width).cast("long")).where("_bucket is not null")
    kept = [] if having is None else [F.bool_or(having).alias("_kept")]
    buckets = bucketed.groupBy("order_id", "_bucket").agg(F.min("ts_ms").alias("_first"),
                                                           F.max("ts_ms").alias("_last"), *kept)
    w = Window.partitionBy("order_id").orderBy("_bucket")
    prev_bucket = F.lag("_bucket").over(w)
    prev_last = F.lag("_last").over(w)
    opens = (prev_bucket.isNull() | (prev_bucket != F.col("_bucket") - 1)
             | (F.col("_first") - prev_last > F.lit(timeout_ms)))
    starts = buckets.withColumn("_start", F.when(opens, F.col("_bucket")))
    sessions = starts.withColumn("session", F.max("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if kept:
        sessions = sessions.withColumn("_kept", F.bool_or("_kept").over(Window.partitionBy("order_id", "session"))).where("_kept")
    sessions = sessions.select("order_id", "_bucket", "session")
    return bucketed.join(sessions, ["order_id", "_bucket"]).drop("_bucket")


def replay_rows(order_id, rows: list[tuple], timeout_ms: int) -> list[tuple]:
    """Replay one order's rows ``(side, pay_id, ts_ms)`` sorted by (ts_ms, pay_id); all timers fire at the end."""
    slots: dict[str, tuple | None] = {"app": None, "gateway": None}
    timers: list[int] = []
    out: list[tuple] = []

    def fire(until):
        while timers and (until is None or timers[0] < until):
            heapq.heappop(timers)
            if slots["app"] is not None:
                out.append((order_id, "missing_third_party", slots["app"][0], None, slots["app"][1], None))
                slots["app"] = None
            if slots["gateway"] is not None:
                out.append((order_id, "missing_app", None, slots["gateway"][0], None, slots["gateway"][1]))
                slots["gateway"] = None

    for side, pid, ts in rows:
        fire(ts)
        other = "gateway" if side == "app" else "app"
        if slots[other] is not None:
            opid, ots = slots[other]
            out.append((order_id, "matched", pid, opid, ts, ots) if side == "app"
                       else (order_id, "matched", opid, pid, ots, ts))
            slots[other] = None
        else:
            slots[side] = (pid, ts)
            heapq.heappush(timers, ts + timeout_ms)
    fire(None)
    return out


def outcome_frame(out: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(out, columns=["order_id", "status", "app_pay_id", "gateway_pay_id",
                                       "app_ts_ms", "third_party_ts_ms"])
    for c in ("app_pay_id", "gateway_pay_id", "app_ts_ms", "third_party_ts_ms"):
        frame[c] = frame[c].astype("Int64")
    return frame


def _replay_partitions(timeout_ms: int):
    """Replay every (order_id, session) run of a partition sorted by order_id, session, ts_ms, pay_id."""
    def replay(batches):
        state = {"key": None, "app": None, "gateway": None, "timers": []}
        out: list[tuple] = []

        def fire(until):
            timers = state["timers"]
            order_id = state["key"][0] if state["key"] else None
            while timers and (until is None or timers[0] < until):
                heapq.heappop(timers)
                if state["app"] is not None:
                    pid, ts = state["app"]
                    out.append((order_id, "missing_third_party", pid, None, ts, None))
                    state["app"] = None
                if state["gateway"] is not None:
                    pid, ts = state["gateway"]
                    out.append((order_id, "missing_app", None, pid, None, ts))
                    state["gateway"] = None

        def frame():
            result = pd.DataFrame(out, columns=["order_id", "status", "app_pay_id", "gateway_pay_id",
                                                "app_ts_ms", "third_party_ts_ms"])
            for c in ("app_pay_id", "gateway_pay_id", "app_ts_ms", "third_party_ts_ms"):
                result[c] = result[c].astype("Int64")
            out.clear()
            return result

        for pdf in batches:
            rows = zip(pdf["order_id"].tolist(), pdf["session"].tolist(), pdf["side"].tolist(),
                       pdf["pay_id"].tolist(), pdf["ts_ms"].tolist())
            for order_id, session, side, pid, ts in rows:
                key = (order_id, session)
                if key != state["key"]:
                    fire(None)
                    state.update(key=key, app=None, gateway=None, timers=[])
                fire(ts)
                other = "gateway" if side == "app" else "app"
                if state[other] is not None:
                    opid, ots = state[other]
                    if side == "app":
                        out.append((order_id, "matched", pid, opid, ts, ots))
                    else:
                        out.append((order_id, "matched", opid, pid, ots, ts))
                    state[other] = None
                else:
                    state[side] = (pid, ts)
                    heapq.heappush(state["timers"], ts + timeout_ms)
            if out:
                yield frame()
        fire(None)
        if out:
            yield frame()
    return replay


def reconcile_stateful(app: DataFrame, gateway: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    """Outcomes of the per-order state rules; inputs need order_id, pay_id, ts_ms (non-null).

    Sessions are hash-partitioned and sorted, then replayed in one streaming pass per
    partition: memory holds one session's two slots and timers, never a whole group.
    """
    return replay_sessions(with_sessions(tag_events(app, gateway), timeout_ms), timeout_ms)


def replay_sessions(events: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    """Outcomes of events that carry a ``session`` column (see ``with_sessions``)."""
    ordered = (events.repartition("order_id", "session")
                     .sortWithinPartitions("order_id", "session", "ts_ms", "pay_id"))
    return ordered.mapInPandas(_replay_partitions(timeout_ms), OUTCOME_SCHEMA)
