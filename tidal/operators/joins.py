"""Keyed joins: the many-to-many pair join, its arrival-history variant, and the
time-bounded full outer reconciliation join.

Hot keys: the pair join's output for a key with l left and r right rows is l*r rows
whatever the plan; adaptive skew-join handling splits an oversized key partition and
replicates the matching side, so no single task builds the whole product. The
reconciliation join adds a time bucket to the equi-key, so a busy order is spread
over its time buckets and each pair is compared only with rows within one bucket of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidal.session import materialize


def pair_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join on ``id`` (NULL ids match nothing), one row per left-right pair."""
    l = left.where(F.col("id").isNotNull()).select(
        "id", F.col("row_id").alias("left_row_id"), F.col("name").alias("left_name"))
    r = right.where(F.col("id").isNotNull()).select(
        "id", F.col("row_id").alias("right_row_id"), F.col("name").alias("right_name"), "n")
    return l.join(r, "id", "inner").select("id", "left_row_id", "left_name", "right_row_id", "right_name", "n")


def pair_join_history(left: DataFrame, right: DataFrame) -> DataFrame:
    """For each arriving row, the list of opposite rows with the same id that arrived before it.

    Arrival order is ``row_id`` across both sides. A row with ``m`` earlier opposite
    rows is emitted ``m`` times, each copy carrying the whole list (``row_id`` and
    ``name`` in arrival order). Every left-right pair is found once by the pair join,
    at whichever row arrived later; grouping by that arriving row builds its list.
    """
    pairs = pair_join(left, right)
    later_right = F.col("right_row_id") > F.col("left_row_id")
    arriving = pairs.select(
        F.when(later_right, "right").otherwise("left").alias("arriving_side"),
        "id",
        F.when(later_right, F.col("right_row_id")).otherwise(F.col("left_row_id")).alias("arriving_row_id"),
        F.when(later_right, F.col("right_name")).otherwise(F.col("left_name")).alias("arriving_name"),
        F.struct(
            F.when(later_right, F.col("left_row_id")).otherwise(F.col("right_row_id")).alias("row_id"),
            F.when(later_right, F.col("left_name")).otherwise(F.col("right_name")).alias("name"),
        ).alias("opp"))
    grouped = (arriving.groupBy("arriving_side", "id", "arriving_row_id", "arriving_name")
                       .agg(F.array_sort(F.collect_list("opp")).alias("opp")))
    return grouped.select(
        "arriving_side", "id", "arriving_row_id", "arriving_name",
        F.transform("opp", lambda o: o["row_id"]).alias("opposite_row_ids"),
        F.transform("opp", lambda o: o["name"]).alias("opposite_names"),
        F.explode(F.sequence(F.lit(1), F.size("opp"))).alias("_copy"),
    ).drop("_copy")


def interval_matches(app: DataFrame, gateway: DataFrame, within_ms: int) -> DataFrame:
    """Pairs with equal ``order_id`` and ``|g.ts_ms - a.ts_ms| <= within_ms``.

    Inputs have ``order_id``, ``pay_id`` and ``ts_ms``. The equi-key includes a time
    bucket of width ``within_ms``: each gateway row sits in one bucket and each app
    row is offered to its own and both neighbouring buckets, so every pair within the
    bound meets exactly once.
    """
    width = max(int(within_ms), 1)
    a = app.select(F.col("order_id"), F.col("pay_id").alias("app_pay_id"), F.col("ts_ms").alias("app_ts_ms"),
                   F.explode(F.array(*[F.floor(F.col("ts_ms") / width) + d for d in (-1, 0, 1)])).alias("bucket"))
    g = gateway.select(F.col("order_id"), F.col("pay_id").alias("gateway_pay_id"),
                       F.col("ts_ms").alias("third_party_ts_ms"),
                       F.floor(F.col("ts_ms") / width).alias("bucket"))
    close = F.abs(F.col("third_party_ts_ms") - F.col("app_ts_ms")) <= within_ms
    return a.join(g, ["order_id", "bucket"]).where(close).drop("bucket")


def reconcile_outer(app: DataFrame, gateway: DataFrame, within_ms: int = 5000) -> DataFrame:
    """Full outer interval join: matched pairs, then each unmatched side on its own.

    Columns: order_id, status, app_pay_id, gateway_pay_id, app_ts_ms, third_party_ts_ms.
    Unmatched rows are anti-joins on the unique pay ids of the matched pairs, which are
    computed once and kept in the shared checkpoint folder.
    """
    matched = materialize(interval_matches(app, gateway, within_ms))
    matched_rows = matched.select("order_id", F.lit("matched").alias("status"), "app_pay_id", "gateway_pay_id",
                                  "app_ts_ms", "third_party_ts_ms")
    app_left = (app.join(matched.select(F.col("app_pay_id").alias("pay_id")), "pay_id", "left_anti")
                   .select("order_id", F.lit("missing_third_party").alias("status"),
                           F.col("pay_id").alias("app_pay_id"), F.lit(None).cast("long").alias("gateway_pay_id"),
                           F.col("ts_ms").alias("app_ts_ms"), F.lit(None).cast("long").alias("third_party_ts_ms")))
    gw_left = (gateway.join(matched.select(F.col("gateway_pay_id").alias("pay_id")), "pay_id", "left_anti")
                      .select("order_id", F.lit("missing_app").alias("status"),
                              F.lit(None).cast("long").alias("app_pay_id"), F.col("pay_id").alias("gateway_pay_id"),
                              F.lit(None).cast("long").alias("app_ts_ms"), F.col("ts_ms").alias("third_party_ts_ms")))
    return matched_rows.unionByName(app_left).unionByName(gw_left)
