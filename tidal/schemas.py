"""Declared schemas of every input and output record; nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

COIN_LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("feed", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("pay_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

PAIR_LEFT = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

PAIR_RIGHT = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("n", T.IntegerType()),
])

TABLES = {
    "coin_log_lines": COIN_LOG_LINES,
    "click_log": CLICK_LOG,
    "app_payments": PAYMENTS,
    "gateway_payments": PAYMENTS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "pair_left": PAIR_LEFT,
    "pair_right": PAIR_RIGHT,
}

# Typed change record produced from either change-log envelope.
CHANGE_RECORD = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("envelope", T.IntegerType()),
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time_ms", T.LongType()),
    T.StructField("xid", T.LongType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("friend_user_id", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("old", T.MapType(T.StringType(), T.StringType())),
])

# Envelope 1 (row-image log): top-level keys and their declared types.
ENVELOPE_ROW_IMAGE = {
    "dataBase": "string", "table": "string", "eventType": "string", "eventTime": "bigint",
}
# Envelope 2 (binlog style): top-level keys and their declared types.
ENVELOPE_BINLOG = {
    "database": "string", "table": "string", "type": "string", "ts": "bigint",
    "xid": "bigint", "commit": "boolean",
}
# Fields of the ``data`` object shared by both envelopes (balance is typed separately).
DATA_FIELDS = {
    "id": "string", "user_id": "string", "friend_user_id": "string",
    "change_type": "string", "create_time": "string",
}

SENSOR_READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])
