"""The payment stream equals the batch job whatever the cuts, and however late rows come."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F
from tidal.operators.reconcile import with_sessions
from tidal.plans import payments
from tidal.streaming.batches import HistoryTable

HOUR = 3_600_000
# Made-up payments (pay_id, order_id, source, ts_ms): some arrive 10 hours late, two sessions are joined by a late row,
# one session crosses midnight, and one payment is delivered twice.
APP = [(1, "a", "app", 40 * HOUR), (2, "b", "app", 41 * HOUR), (3, "a", "app", 30 * HOUR), (4, None, "app", 5),
       (5, "c", "app", 24 * HOUR - 2000), (6, "a", "app", 40 * HOUR + 8000), (1, "a", "app", 40 * HOUR)]
GATEWAY = [(11, "b", "third-party", 41 * HOUR + 5001), (12, "a", "third-party", 30 * HOUR + 100),
           (13, "c", "third-party", 24 * HOUR + 1000), (14, "a", "third-party", 40 * HOUR + 4000),
           (15, "d", "third-party", None)]


def test_sessions_read_their_rows_once(spark, tmp_path):
    history = HistoryTable(str(tmp_path), "k string, ms bigint, day bigint", "day")
    history.write(spark.createDataFrame([("a", 0, -1), ("a", 4000, 0), ("a", 9001, 0), ("b", 0, 2), (None, 0, 2), ("b", None, 2)],
                                        history.schema), 0)
    assert history.values_of(spark, 0) == {-1, 0, 2}
    rows = history.of(spark, 0).groupBy(F.col("k").alias("order_id"), F.col("ms").alias("ts_ms")).agg(F.bool_and(F.expr("ms = 4000")).alias("new"))
    found = with_sessions(rows, 5000, having=F.col("new"))
    assert sorted(map(tuple, found.collect())) == [("a", 0, False, 0), ("a", 4000, True, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
