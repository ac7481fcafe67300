"""Wallet change-log jobs: ingest, quarantine, recharge filter, margin totals and folds.

All jobs read ``coin_log_lines`` (``line_id``, raw JSON ``line``) from a caller-supplied
folder. A *kept recharge* is a line that, trimmed of ASCII white space, is one JSON
object of either envelope with top-level ``table`` exactly ``user_coin_wallet_log``,
an object ``data`` with ``change_type`` exactly ``coin_recharge`` and a numeric
``balance`` (a JSON number, or a string holding only a signed decimal). Repeated
lines all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions import changelog as cl
from tidal.functions.render import change_record_text
from tidal.functions.margin import DEFAULT_RATES, Rates, margin, margin_rate_exact
from tidal.operators.fold import fold_by_key, fold_final, fold_trace
from tidal.session import materialize
from tidal.sources.tables import read_table, spread


def coin_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "coin_log_lines"))


def _totals(df: DataFrame, rates: Rates) -> list:
    return [F.count(F.lit(1)).alias("recharge_rows"),
            F.sum("balance").alias("balance_total")]


def _with_margin_total(df: DataFrame, rates: Rates) -> DataFrame:
    return df.withColumn("margin_total", F.col("balance_total") * F.lit(margin_rate_exact(rates)))


# ---------------------------------------------------------------- ingest and quarantine

def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed change records and a rejects table (line_id, line, reason)."""
    parsed = cl.parse_lines(lines)
    records = cl.change_records(parsed)
    rejects = cl.keep_rows(parsed, ~F.col("accepted")).select("line_id", "line", cl.reject_reason().alias("reason"))
    return records, rejects


def changelog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(coin_lines(spark, folder))[0]


def changelog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(coin_lines(spark, folder))[1]


def write_ingest(spark: SparkSession, folder: str, records_path: str, rejects_path: str,
                 mode: str = "errorifexists") -> None:
    """Run the ingest job: typed records and rejects are written as parquet."""
    lines = coin_lines(spark, folder)
    parsed = cl.parse_lines(lines).select("line_id", "line", "v", "accepted")
    records = cl.change_records(parsed)
    rejects = cl.keep_rows(parsed, ~F.col("accepted")).select("line_id", "line", cl.reject_reason().alias("reason"))
    records.write.mode(mode).parquet(records_path)
    rejects.write.mode(mode).parquet(rejects_path)


def render_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted change-log lines in the change record's text form (maps with sorted keys)."""
    parsed = cl.keep_rows(cl.parse_lines(coin_lines(spark, folder)), F.col("accepted"))
    v = F.col("v")
    binlog = cl.has_key(v, "database")
    text = change_record_text(
        F.when(binlog, cl.typed_field(v, "string", "database")).otherwise(cl.typed_field(v, "string", "dataBase")),
        cl.typed_field(v, "string", "table"),
        F.when(binlog, cl.typed_field(v, "string", "type")).otherwise(cl.typed_field(v, "string", "eventType")),
        F.when(binlog, cl.typed_field(v, "bigint", "ts")).otherwise(cl.typed_field(v, "bigint", "eventTime")),
        cl.typed_field(v, "bigint", "xid"), cl.typed_field(v, "boolean", "commit"),
        cl.object_as_map(v, "data"), cl.object_as_map(v, "old"))
    return parsed.select("line_id", text.alias("text"))


# ---------------------------------------------------------------- recharge filter and margin

def recharge_filter(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept recharges (line_id, line, balance) and passing lines without a numeric balance."""
    flagged = cl.wallet_recharge_flag(cl.parse_lines(lines)).select("line_id", "line", "balance", "recharge")
    kept = cl.keep_rows(flagged, F.col("recharge") & F.col("balance").isNotNull()).select("line_id", "line", "balance")
    rejects = (cl.keep_rows(flagged, F.col("recharge") & F.col("balance").isNull())
                 .select("line_id", "line", F.lit("balance is not numeric").alias("reason")))
    return kept, rejects


def wallet_recharge_filter(spark: SparkSession, folder: str) -> DataFrame:
    return recharge_filter(coin_lines(spark, folder))[0]


def wallet_recharge_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet-recharge lines set aside because their balance is missing or not numeric."""
    return recharge_filter(coin_lines(spark, folder))[1]


def recharge_margin(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    kept = cl.wallet_recharges(coin_lines(spark, folder))
    return kept.select("line_id", "balance", margin(F.col("balance"), rates).alias("margin"))


def margin_total(kept: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """One row: recharge_rows, balance_total, margin_total (partial then final aggregate)."""
    return _with_margin_total(kept.agg(*_totals(kept, rates)), rates)


def wallet_margin_total(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    return margin_total(cl.wallet_recharges(coin_lines(spark, folder)).select("balance"), rates)


def wallet_margin_by_user(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    kept = cl.wallet_recharges(coin_lines(spark, folder), {"user_id": cl.user_id_of})
    return _with_margin_total(kept.groupBy("user_id").agg(*_totals(kept, rates)), rates)


def hour_of_create_time(create_time: F.Column) -> F.Column:
    """'yyyy-MM-dd HH' of a 'yyyy-MM-dd HH:mm:ss' text taken as written, else NULL."""
    return F.when(create_time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  F.substring(create_time, 1, 13))


def wallet_margin_hourly(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    kept = cl.wallet_recharges(coin_lines(spark, folder), {"create_time": cl.create_time_of})
    hourly = kept.withColumn("hour", hour_of_create_time(F.col("create_time")))
    return _with_margin_total(hourly.groupBy("hour").agg(*_totals(hourly, rates)), rates)


# ---------------------------------------------------------------- the fold

def wallet_margin_fold(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Per kept recharge in line order: line_id, balance and the fold after it."""
    kept = materialize(cl.wallet_recharges(coin_lines(spark, folder)).select("line_id", "balance"))
    return fold_trace(kept, "line_id", "balance", "fold", rates)


def run_margin_fold(spark: SparkSession, folder: str, recharges_path: str, folds_path: str, rejects_path: str,
                    rates: Rates = DEFAULT_RATES, mode: str = "errorifexists") -> None:
    """The whole fold job: write the lines set aside, the kept recharge rows, then the fold after each of them."""
    changelog_rejects(spark, folder).write.mode(mode).parquet(rejects_path)
    kept = cl.wallet_recharges(coin_lines(spark, folder))
    kept.write.mode(mode).parquet(recharges_path)
    emitted = spark.read.parquet(recharges_path).select("line_id", "balance")
    fold_trace(emitted, "line_id", "balance", "fold", rates).write.mode(mode).parquet(folds_path)


def wallet_margin_fold_final(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    kept = materialize(cl.wallet_recharges(coin_lines(spark, folder)).select("line_id", "balance"))
    return fold_final(kept, "line_id", "balance", rates)


def wallet_margin_fold_by_user(spark: SparkSession, folder: str, rates: Rates = DEFAULT_RATES) -> DataFrame:
    kept = materialize(cl.wallet_recharges(coin_lines(spark, folder), {"user_id": cl.user_id_of}))
    folded = fold_by_key(kept.select("user_id", "line_id", "balance"), "user_id", "line_id", "balance", rates)
    return folded.select("user_id", F.col("rows").alias("recharge_rows"), "fold")


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Independent statements of the same results over a view ``coin_log_lines``; tests run
# them with DuckDB and compare.

_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
KEPT_RECHARGES_SQL = f"""
WITH trimmed AS (
  SELECT line_id, line, trim(line, {_WS}) AS t FROM coin_log_lines
), objects AS (
  SELECT line_id, line, t::JSON AS j FROM trimmed WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'
), passing AS (
  SELECT line_id, line, j,
         json_type(j, '$.data.balance') AS bt, j->>'$.data.balance' AS bs
  FROM objects
  WHERE json_type(j, '$.table') = 'VARCHAR' AND j->>'$.table' = 'user_coin_wallet_log'
    AND json_type(j, '$.data') = 'OBJECT'
    AND json_type(j, '$.data.change_type') = 'VARCHAR' AND j->>'$.data.change_type' = 'coin_recharge'
), kept AS (
  SELECT line_id, line, j,
         CASE WHEN bt IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN bs::DOUBLE
              WHEN bt = 'VARCHAR' AND regexp_full_match(bs, '[ \\t\\n\\r\\f\\v]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[ \\t\\n\\r\\f\\v]*')
              THEN trim(bs, {_WS})::DOUBLE END AS balance
  FROM passing
)
"""

_MARGIN = "(((((b / 0.9) / 100) - ((b / 0.9) / 100) * 0.3 * 0.3) - (((b / 0.9) / 100) - ((b / 0.9) / 100) * 0.3 * 0.3) * 0.95) - ((b / 0.9) / 100) * 0.3 * (1 - 0.3))"


def _margin_of(name: str) -> str:
    return _MARGIN.replace("b", name)


WALLET_RECHARGE_FILTER_SQL = KEPT_RECHARGES_SQL + "SELECT line_id, line, balance FROM kept WHERE balance IS NOT NULL"

RECHARGE_MARGIN_SQL = KEPT_RECHARGES_SQL + (
    f"SELECT line_id, balance, {_margin_of('balance')} AS margin FROM kept WHERE balance IS NOT NULL")

WALLET_MARGIN_TOTAL_SQL = KEPT_RECHARGES_SQL + """
SELECT count(*) AS recharge_rows, sum(balance) AS balance_total, sum(balance) * (-329.0 / 180000.0) AS margin_total
FROM kept WHERE balance IS NOT NULL"""

WALLET_MARGIN_BY_USER_SQL = KEPT_RECHARGES_SQL + """
SELECT CASE WHEN json_type(j, '$.data.user_id') = 'VARCHAR' THEN j->>'$.data.user_id' END AS user_id,
       count(*) AS recharge_rows, sum(balance) AS balance_total,
       sum(balance) * (-329.0 / 180000.0) AS margin_total
FROM kept WHERE balance IS NOT NULL GROUP BY 1"""

WALLET_MARGIN_HOURLY_SQL = KEPT_RECHARGES_SQL + """
SELECT CASE WHEN json_type(j, '$.data.create_time') = 'VARCHAR'
             AND regexp_full_match(j->>'$.data.create_time', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN substr(j->>'$.data.create_time', 1, 13) END AS hour,
       count(*) AS recharge_rows, sum(balance) AS balance_total,
       sum(balance) * (-329.0 / 180000.0) AS margin_total
FROM kept WHERE balance IS NOT NULL GROUP BY 1"""

_FOLD = f"list_reduce(xs, lambda a, x: {_margin_of('a')} + {_margin_of('x')})"

WALLET_MARGIN_FOLD_SQL = KEPT_RECHARGES_SQL + f"""
, traced AS (
  SELECT line_id, balance, list(balance) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
  FROM kept WHERE balance IS NOT NULL
)
SELECT line_id, balance, {_FOLD} AS fold FROM traced"""

WALLET_MARGIN_FOLD_FINAL_SQL = KEPT_RECHARGES_SQL + f"""
, agg AS (SELECT count(*) AS kept_rows, max(line_id) AS last_line_id, list(balance ORDER BY line_id) AS xs
          FROM kept WHERE balance IS NOT NULL)
SELECT kept_rows, last_line_id, {_FOLD} AS fold FROM agg WHERE kept_rows > 0"""

WALLET_MARGIN_FOLD_BY_USER_SQL = KEPT_RECHARGES_SQL + f"""
, agg AS (SELECT CASE WHEN json_type(j, '$.data.user_id') = 'VARCHAR' THEN j->>'$.data.user_id' END AS user_id,
                 count(*) AS recharge_rows, list(balance ORDER BY line_id) AS xs
          FROM kept WHERE balance IS NOT NULL GROUP BY 1)
SELECT user_id, recharge_rows, {_FOLD} AS fold FROM agg"""

WALLET_RECHARGE_REJECTS_SQL = KEPT_RECHARGES_SQL + (
    "SELECT line_id, line, 'balance is not numeric' AS reason FROM kept WHERE balance IS NULL")
