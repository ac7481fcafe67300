"""Current records of the change log against a plain replay."""

from __future__ import annotations

import random

from helpers import assert_same_bag
from tidal.plans import records, wallet
from tidal.sources.tables import read_table


def replayed(lines, changes):
    """Apply changes, sorted by time and line, one by one; equal texts are one change."""
    first = {}
    for line_id, line in sorted(lines):
        first.setdefault(line, line_id)
    found = {}
    for c in sorted((c for c in changes if c.event_time_ms is not None), key=lambda c: (c.event_time_ms, c.line_id)):
        key = (c.database, c.table_name, c.record_id)
        if None in key or (c.event_type or "").lower() not in ("insert", "update", "delete") or c.line_id not in first.values():
            continue
        found[key] = None if c.event_type.lower() == "delete" else (
            *key, c.line_id, c.event_time_ms, c.user_id, c.friend_user_id, c.change_type, c.create_time, c.balance)
    return [row for row in found.values() if row]


def test_current_records_match_a_replay_in_any_order(spark, sf0001):
    lines = [tuple(r) for r in read_table(spark, sf0001, "coin_log_lines").collect()]
    expected = replayed(lines, wallet.changelog_ingest(spark, sf0001).collect())
    assert expected
    assert_same_bag(records.changelog_current_records(spark, sf0001).collect(), expected)
    random.Random(1).shuffle(lines)
    repeated = lines + [(line_id + 10 ** 9, line) for line_id, line in lines[::3]]
    assert_same_bag(records.of_lines(spark.createDataFrame(repeated, "line_id long, line string")).collect(), expected)


def change(kind, time, record="r", balance=1.0):
    """An invented change-log line."""
    return f'{{"dataBase": "d", "table": "t", "eventType": "{kind}", "eventTime": {time}, "data": {{"id": "{record}", "balance": {balance}}}}}'


def test_last_change_wins(spark, tmp_path):
    lines = [change("INSERT", 1), change("update", 5, balance=2.0), change("Delete", 4), change("UPDATE", 3),  # late ones lose
             change("INSERT", 1, "gone"), change("DELETE", 1, "gone"),  # a tie goes to the later line
             change("INSERT", 2, "back"), change("DELETE", 2, "back"), change("INSERT", 2, "back"),  # a repeat is the first line again
             change("TRUNCATE", 9, "none"), "not JSON"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    records.run_current_records(table, str(tmp_path / "records"), str(tmp_path / "rejects"))
    got = spark.read.parquet(str(tmp_path / "records")).select("record_id", "line_id", "balance").collect()
    assert [tuple(r) for r in got] == [("r", 1, 2.0)]
    assert [r.line_id for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [10]
