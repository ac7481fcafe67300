"""Payment reconciliation jobs over ``app_payments`` and ``gateway_payments``.

Both inputs have ``pay_id``, ``order_id``, ``source`` and ``ts_ms`` (event time in
epoch ms). Rows with equal ``pay_id`` within a table are one event (repeated
deliveries); rows without ``order_id`` or ``ts_ms`` take no part and are counted.
The ``source`` column is not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions.render import utc_day
from tidal.operators.joins import reconcile_outer
from tidal.operators.nearest import nearest_counterparts
from tidal.operators.reconcile import reconcile_stateful
from tidal.operators.sequence import prefix_max
from tidal.sources.tables import read_table

TIMEOUT_MS = 5000


def payments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "app_payments"), read_table(spark, folder, "gateway_payments")


def usable(df: DataFrame) -> DataFrame:
    """One row per pay_id with both order_id and ts_ms present."""
    return (df.where(F.col("order_id").isNotNull() & F.col("ts_ms").isNotNull())
              .select("pay_id", "order_id", "ts_ms").dropDuplicates(["pay_id"]))


def excluded_counts(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Rows that take no part, per side: missing order_id or missing ts_ms."""
    def count(df: DataFrame, side: str) -> DataFrame:
        return df.agg(F.lit(side).alias("side"),
                      F.count(F.when(F.col("order_id").isNull(), 1)).alias("no_order_id"),
                      F.count(F.when(F.col("ts_ms").isNull(), 1)).alias("no_ts_ms"))
    return count(app, "app").unionByName(count(gateway, "gateway"))


def payment_excluded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per side, the payment rows left out of reconciliation for a missing order_id or ts_ms."""
    app, gateway = payments(spark, folder)
    return excluded_counts(app, gateway)


def payment_reconcile(spark: SparkSession, folder: str, within_ms: int = TIMEOUT_MS) -> DataFrame:
    app, gateway = payments(spark, folder)
    return reconcile_outer(usable(app), usable(gateway), within_ms)


def run_reconcile(spark: SparkSession, folder: str, out_path: str, excluded_path: str,
                  within_ms: int = TIMEOUT_MS, mode: str = "errorifexists") -> None:
    """The whole reconciliation job: outcomes and the count of rows left out, as parquet."""
    app, gateway = payments(spark, folder)
    excluded_counts(app, gateway).write.mode(mode).parquet(excluded_path)
    reconcile_outer(usable(app), usable(gateway), within_ms).write.mode(mode).parquet(out_path)


def payment_reconcile_stateful(spark: SparkSession, folder: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    app, gateway = payments(spark, folder)
    return reconcile_stateful(usable(app), usable(gateway), timeout_ms)


def status_counts(outcomes: DataFrame) -> DataFrame:
    """Daily counts per status; the day is the UTC date of the earlier timestamp of the outcome."""
    day = utc_day(F.least("app_ts_ms", "third_party_ts_ms"))
    return outcomes.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("outcomes"))


def payment_status_counts(spark: SparkSession, folder: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    return status_counts(payment_reconcile_stateful(spark, folder, timeout_ms))


def event_time_marks(df: DataFrame, side: str, delay_ms: int = 1) -> DataFrame:
    """Event time, the watermark before each row (highest earlier ts minus the delay) and lateness.

    The order is ``pay_id``; repeated deliveries (equal pay_id) see only strictly
    earlier rows and so get equal outputs.
    """
    marked = prefix_max(df, "pay_id", F.col("ts_ms"), "_seen", exclusive=True)
    watermark = F.col("_seen") - F.lit(delay_ms)
    return marked.select(
        F.lit(side).alias("side"), "pay_id", "order_id",
        F.timestamp_millis("ts_ms").alias("event_time"),
        watermark.alias("watermark_ms"),
        F.coalesce(F.col("ts_ms") <= watermark, F.lit(False)).alias("late"))


def payment_event_time(spark: SparkSession, folder: str) -> DataFrame:
    app, gateway = payments(spark, folder)
    return event_time_marks(app, "app").unionByName(event_time_marks(gateway, "gateway"))


def with_notices(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Every usable payment event of both sides with its order's nearest event on the other side, however far away."""
    return nearest_counterparts(usable(app), usable(gateway), "order_id", "ts_ms", "pay_id")


def unmatched_followup(app: DataFrame, gateway: DataFrame, within_ms: int = TIMEOUT_MS) -> DataFrame:
    """Events without a counterpart within ``within_ms``, with the nearest one and how much later it came.

    A late notice has a counterpart some way off; a missing one has none.
    """
    gap = F.col("other_time") - F.col("ts_ms")
    return with_notices(app, gateway).where(gap.isNull() | (F.abs(gap) > within_ms)).select(
        F.when(F.col("is_left"), "app").otherwise("gateway").alias("side"), "pay_id", "order_id", "ts_ms",
        F.col("other_event").alias("counterpart_pay_id"), gap.alias("gap_ms"))


def payment_unmatched_followup(spark: SparkSession, folder: str, within_ms: int = TIMEOUT_MS) -> DataFrame:
    return unmatched_followup(*payments(spark, folder), within_ms)


def notice_delay(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Per UTC day of the payments: how many there were, how many the provider confirmed, and its delays.

    A percentile is the least delay of the day that at least so many percent of the delays do not exceed.
    """
    delay = F.col("other_time") - F.col("ts_ms")
    events = with_notices(app, gateway).where("is_left").select(utc_day(F.col("ts_ms")).alias("day"), delay.alias("delay"))
    shares = [F.expr(f"percentile_disc({n / 100}) WITHIN GROUP (ORDER BY delay)").cast("long").alias(f"p{n}_ms") for n in (50, 95, 99)]
    return events.groupBy("day").agg(F.count("*").alias("payments"), F.count("delay").alias("confirmed"), *shares,
                                     F.max("delay").alias("max_ms"))


def payment_notice_delay(spark: SparkSession, folder: str) -> DataFrame:
    return notice_delay(*payments(spark, folder))


def run_provider_report(app: DataFrame, gateway: DataFrame, followup_path: str, delay_path: str,
                        within_ms: int = TIMEOUT_MS, mode: str = "errorifexists") -> None:
    """The whole provider report: unmatched events to follow up, and the daily delay of notices."""
    unmatched_followup(app, gateway, within_ms).write.mode(mode).parquet(followup_path)
    notice_delay(app, gateway).write.mode(mode).parquet(delay_path)


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over views ``app_payments`` and ``gateway_payments``.

PAYMENT_RECONCILE_SQL = """
WITH a AS (SELECT DISTINCT pay_id, order_id, ts_ms FROM app_payments WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT DISTINCT pay_id, order_id, ts_ms FROM gateway_payments WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
m AS (SELECT a.order_id, 'matched' AS status, a.pay_id AS app_pay_id, g.pay_id AS gateway_pay_id,
             a.ts_ms AS app_ts_ms, g.ts_ms AS third_party_ts_ms
      FROM a JOIN g ON a.order_id = g.order_id AND abs(g.ts_ms - a.ts_ms) <= 5000)
SELECT * FROM m
UNION ALL SELECT order_id, 'missing_third_party', pay_id, NULL, ts_ms, NULL FROM a
          WHERE pay_id NOT IN (SELECT app_pay_id FROM m)
UNION ALL SELECT order_id, 'missing_app', NULL, pay_id, NULL, ts_ms FROM g
          WHERE pay_id NOT IN (SELECT gateway_pay_id FROM m)"""
PAYMENT_EVENT_TIME_SQL = """
WITH s AS (
  SELECT 'app' AS side, pay_id, order_id, ts_ms,
         max(ts_ms) OVER (ORDER BY pay_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM app_payments
  UNION ALL
  SELECT 'gateway', pay_id, order_id, ts_ms,
         max(ts_ms) OVER (ORDER BY pay_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM gateway_payments
)
SELECT side, pay_id, order_id, make_timestamp(ts_ms * 1000) AS event_time, seen - 1 AS watermark_ms,
       coalesce(ts_ms <= seen - 1, false) AS late
FROM s"""
PAYMENT_EXCLUDED_ROWS_SQL = """
SELECT 'app' AS side, count(*) FILTER (WHERE order_id IS NULL) AS no_order_id,
       count(*) FILTER (WHERE ts_ms IS NULL) AS no_ts_ms FROM app_payments
UNION ALL
SELECT 'gateway', count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE ts_ms IS NULL) FROM gateway_payments"""
PAYMENT_NEAREST_SQL = """
WITH a AS (SELECT DISTINCT pay_id, order_id, ts_ms FROM app_payments WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT DISTINCT pay_id, order_id, ts_ms FROM gateway_payments WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
e AS (SELECT 'app' AS side, * FROM a UNION ALL SELECT 'gateway', * FROM g),
pairs AS (SELECT e.*, o.pay_id AS other, o.ts_ms - e.ts_ms AS gap,
                 row_number() OVER (PARTITION BY e.side, e.pay_id ORDER BY abs(o.ts_ms - e.ts_ms), o.ts_ms, o.pay_id) AS place
          FROM e LEFT JOIN e AS o ON o.order_id = e.order_id AND o.side <> e.side)
SELECT side, pay_id, order_id, ts_ms, other, gap FROM pairs WHERE place = 1"""
PAYMENT_UNMATCHED_FOLLOWUP_SQL = f"SELECT * FROM ({PAYMENT_NEAREST_SQL}) WHERE gap IS NULL OR abs(gap) > 5000"
PAYMENT_NOTICE_DELAY_SQL = f"""
SELECT make_timestamp(ts_ms * 1000)::DATE AS day, count(*) AS payments, count(gap) AS confirmed,
       quantile_disc(gap, 0.5) AS p50_ms, quantile_disc(gap, 0.95) AS p95_ms, quantile_disc(gap, 0.99) AS p99_ms, max(gap) AS max_ms
FROM ({PAYMENT_NEAREST_SQL}) WHERE side = 'app' GROUP BY day"""
