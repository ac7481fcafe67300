"""Change-log parsing: raw JSON lines of two envelopes into typed change records.

Each line is parsed once, JVM-side, into a VARIANT with ``try_parse_json``; every
declared field is then read from the binary variant by path. The variant keeps the
JSON type of each value, which the balance rule needs: a JSON number counts as is,
a JSON string only when it holds a plain signed decimal.

A line is *accepted* when, after trimming ASCII white space, it is one JSON object.
Everything else is a reject with a short reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidal.schemas import DATA_FIELDS, ENVELOPE_BINLOG, ENVELOPE_ROW_IMAGE

WALLET_TABLE = "user_coin_wallet_log"
RECHARGE = "coin_recharge"

# ASCII white space as Java regex \s: space, tab, newline, vertical tab, form feed, return.
_TRIM = r"^\s+|\s+$"
# An optionally signed plain decimal, optionally padded with ASCII white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC = _INTEGRAL + ("DOUBLE", "FLOAT")


def _jpath(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def _kind(v: Column, *keys: str) -> Column:
    """JSON type name of the value at a path (NULL when absent), e.g. STRING, BIGINT, OBJECT<...>."""
    return F.schema_of_variant(F.variant_get(v, _jpath(*keys), "variant"))


def _get(v: Column, type_name: str, *keys: str) -> Column:
    return F.try_variant_get(v, _jpath(*keys), type_name)


def typed_field(v: Column, type_name: str, *keys: str) -> Column:
    """Value at a path when its JSON type fits the declared type, else NULL."""
    kind = _kind(v, *keys)
    if type_name == "string":
        ok = kind == F.lit("STRING")
    elif type_name == "bigint":
        ok = kind.isin(*_INTEGRAL) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    elif type_name == "boolean":
        ok = kind == F.lit("BOOLEAN")
    elif type_name == "double":
        ok = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    else:
        raise ValueError(f"unsupported declared type {type_name}")
    return F.when(ok, _get(v, type_name, *keys))


def object_as_map(v: Column, *keys: str) -> Column:
    """A JSON object at a path as MAP<STRING,STRING> (non-string values as their JSON text), else NULL."""
    return F.when(_kind(v, *keys).startswith("OBJECT"), _get(v, "map<string,string>", *keys))


def has_key(v: Column, *keys: str) -> Column:
    return F.variant_get(v, _jpath(*keys), "variant").isNotNull()


def numeric_balance(v: Column) -> Column:
    """``data.balance`` as DOUBLE: a JSON number, or a string holding only a signed decimal."""
    kind = _kind(v, "data", "balance")
    text = _get(v, "string", "data", "balance")
    from_number = _get(v, "double", "data", "balance")
    from_text = F.regexp_replace(text, _TRIM, "").try_cast("double")
    return (F.when(kind.isin(*_NUMERIC) | kind.startswith("DECIMAL"), from_number)
             .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), from_text))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``v`` (the parsed VARIANT, NULL if not valid JSON) and ``accepted`` (is one JSON object).

    Valid JSON whose text starts with ``{`` is an object, so no schema walk is needed. The parser
    ignores whatever follows the first value, so each line is parsed as the first element of a list
    that ends with the line's hash: only a line of exactly one value leaves the hash in second place.
    An object may repeat a key; the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(line_col)
    trimmed = F.regexp_replace(F.col(line_col), _TRIM, "")
    listed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(","), mark.cast("string"), F.lit("]")))
    one_value = (F.try_variant_get("_listed", "$[1]", "bigint") == mark) \
        & F.variant_get("_listed", "$[2]", "variant").isNull()
    parsed = lines.withColumn("_listed", listed) \
        .withColumn("v", F.when(one_value, F.variant_get("_listed", "$[0]", "variant"))).drop("_listed")
    is_object = F.col("v").isNotNull() & F.col(line_col).rlike(r"^\s*\{")
    return parsed.withColumn("accepted", F.coalesce(is_object, F.lit(False)))


def keep_rows(df: DataFrame, flag: Column) -> DataFrame:
    """Rows where ``flag`` is true, without re-evaluating the columns ``flag`` depends on.

    A plain filter would be pushed below the projection that parses each line and
    repeat the parse inside the predicate; a one-element array filtered and inlined
    keeps the parsed value computed once per line.
    """
    flagged = df.withColumn("_keep", F.coalesce(flag, F.lit(False)))
    row = F.struct(*[F.col(c) for c in df.columns])
    return flagged.select(F.inline(F.filter(F.array(row), lambda _: F.col("_keep"))))


def reject_reason(line_col: str = "line") -> Column:
    """Short cause for a line that is not one JSON object (use on rows with accepted = false)."""
    blank = F.regexp_replace(F.col(line_col), _TRIM, "") == ""
    return (F.when(blank, F.lit("blank line"))
             .when(F.col("v").isNull(), F.lit("not valid JSON"))
             .when(F.is_variant_null(F.col("v")), F.lit("JSON null, not an object"))
             .otherwise(F.concat(F.lit("JSON "), F.lower(F.regexp_extract(
                 F.schema_of_variant(F.col("v")), r"^([A-Z]+)", 1)), F.lit(", not an object"))))


def change_records(parsed: DataFrame, *carried: str) -> DataFrame:
    """Typed change records of accepted lines, from either envelope, after the ``carried`` columns of ``parsed``."""
    v = F.col("v")
    binlog = has_key(v, "database")
    f1 = {k: typed_field(v, t, k) for k, t in ENVELOPE_ROW_IMAGE.items()}
    f2 = {k: typed_field(v, t, k) for k, t in ENVELOPE_BINLOG.items()}
    data = {k: typed_field(v, t, "data", k) for k, t in DATA_FIELDS.items()}
    return keep_rows(parsed, F.col("accepted")).select(
        *carried, "line_id",
        F.when(binlog, 2).otherwise(1).cast("int").alias("envelope"),
        F.when(binlog, f2["database"]).otherwise(f1["dataBase"]).alias("database"),
        typed_field(v, "string", "table").alias("table_name"),
        F.when(binlog, f2["type"]).otherwise(f1["eventType"]).alias("event_type"),
        F.when(binlog, F.try_multiply(f2["ts"], F.lit(1000))).otherwise(f1["eventTime"]).alias("event_time_ms"),
        f2["xid"].alias("xid"),
        f2["commit"].alias("committed"),
        data["id"].alias("record_id"),
        data["user_id"].alias("user_id"),
        data["friend_user_id"].alias("friend_user_id"),
        data["change_type"].alias("change_type"),
        data["create_time"].alias("create_time"),
        numeric_balance(v).alias("balance"),
        F.when(binlog, object_as_map(v, "old")).alias("old"),
    )


def wallet_recharge_flag(parsed: DataFrame) -> DataFrame:
    """Add ``recharge`` (a wallet-log recharge row) and ``balance`` (numeric balance or NULL)."""
    v = F.col("v")
    is_recharge = (F.col("accepted")
                   & (typed_field(v, "string", "table") == WALLET_TABLE)
                   & _kind(v, "data").startswith("OBJECT")
                   & (typed_field(v, "string", "data", "change_type") == RECHARGE))
    return (parsed.withColumn("recharge", F.coalesce(is_recharge, F.lit(False)))
                  .withColumn("balance", numeric_balance(v)))


def wallet_recharges(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Kept recharge lines: ``line_id``, ``line``, ``balance`` plus any extra fields read from the JSON.

    ``extra`` maps output names to functions of the variant column, e.g. the user id.
    """
    flagged = wallet_recharge_flag(parse_lines(lines))
    cols = [F.col("line_id"), F.col("line"), F.col("balance")]
    for name, fn in (extra or {}).items():
        cols.append(fn(F.col("v")).alias(name))
    return keep_rows(flagged.select(*cols, "recharge"), F.col("recharge") & F.col("balance").isNotNull()) \
        .drop("recharge")


def user_id_of(v: Column) -> Column:
    return typed_field(v, "string", "data", "user_id")


def create_time_of(v: Column) -> Column:
    return typed_field(v, "string", "data", "create_time")
