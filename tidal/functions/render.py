"""Record text forms and UTC time formatting, as column expressions.

Times are epoch milliseconds. Formatting is done with integer arithmetic on the
milliseconds and a DATE built from the day number, so the text is UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def _day(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(_DAY_MS)).cast("int"))


def _ms_of_day(ms: Column) -> Column:
    return F.pmod(ms, F.lit(_DAY_MS))


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return _day(ms)


def in_calendar_range(ms: Column) -> Column:
    return ms.between(MIN_MS, MAX_MS)


def utc_hour_text(ms: Column) -> Column:
    """'yyyy-MM-dd HH' of an epoch-millisecond time, in UTC."""
    hour = F.floor(_ms_of_day(ms) / F.lit(3_600_000)).cast("int")
    return F.concat(F.date_format(_day(ms), "yyyy-MM-dd"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def utc_time_text(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.f' in UTC, the fraction without trailing zeros but at least one digit."""
    tod = _ms_of_day(ms)
    hh = F.floor(tod / F.lit(3_600_000)).cast("int")
    mm = F.floor(F.pmod(tod, F.lit(3_600_000)) / F.lit(60_000)).cast("int")
    ss = F.floor(F.pmod(tod, F.lit(60_000)) / F.lit(1000)).cast("int")
    frac = F.regexp_replace(F.lpad(F.pmod(tod, F.lit(1000)).cast("string"), 3, "0"), "0{1,2}$", "")
    text = F.format_string("%s %02d:%02d:%02d.%s", F.date_format(_day(ms), "yyyy-MM-dd"), hh, mm, ss, frac)
    return F.when(ms.isNotNull(), text)


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def event_text(user: Column, url: Column, ts_ms: Column) -> Column:
    """Event{user='U', url='X', timestamp=T}; NULL values are written as null."""
    return F.concat(F.lit("Event{user='"), _text_or_null(user), F.lit("', url='"), _text_or_null(url),
                    F.lit("', timestamp="), F.coalesce(utc_time_text(ts_ms), F.lit("null")), F.lit("}"))


def sensor_text(sensor_id: Column, ts: Column, vc: Column) -> Column:
    """WaterSensor{id='I', ts=T, vc=V} with plain decimal numbers."""
    return F.concat(F.lit("WaterSensor{id='"), _text_or_null(sensor_id), F.lit("', ts="),
                    _text_or_null(ts), F.lit(", vc="), _text_or_null(vc), F.lit("}"))


def map_text(m: Column) -> Column:
    """A string map as ``{k1=v1, k2=v2}`` with keys in sorted order; NULL stays NULL."""
    entries = F.transform(F.array_sort(F.map_entries(m)),
                          lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))))
    return F.when(m.isNotNull(), F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))


def change_record_text(database: Column, table: Column, kind: Column, ts: Column, xid: Column,
                       commit: Column, data: Column, old: Column) -> Column:
    """user_coin_wallet_log{database='D', table='T', type='K', ts=S, xid=X, commit=B, data={..}, old={..}}."""
    return F.concat(
        F.lit("user_coin_wallet_log{database='"), _text_or_null(database), F.lit("', table='"), _text_or_null(table),
        F.lit("', type='"), _text_or_null(kind), F.lit("', ts="), _text_or_null(ts), F.lit(", xid="),
        _text_or_null(xid), F.lit(", commit="), _text_or_null(commit), F.lit(", data="),
        F.coalesce(map_text(data), F.lit("null")), F.lit(", old="), F.coalesce(map_text(old), F.lit("null")),
        F.lit("}"))
