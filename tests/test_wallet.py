"""Change-log parsing, the margin formula and the fold on hand-built lines."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import write_tables
from tidal.functions.margin import fold_lookback, margin_factor, margin_py
from tidal.operators.fold import fold_chains
from tidal.plans import wallet


def change_line(table="user_coin_wallet_log", change_type="coin_recharge", balance=100, user="u1", **extra):
    # Made-up change-log record for the tests.
    data = {"balance": balance, "create_time": "2026-03-02 14:05:55", "user_id": user,
            "id": "0" * 32, "friend_user_id": "u2", "change_type": change_type}
    record = {"dataBase": "wallet", "table": table, "eventType": "INSERT", "eventTime": 1772460355875, "data": data}
    record.update(extra)
    return json.dumps(record)


def fold(values):
    acc = None
    out = []
    for i, v in enumerate(values):
        acc = v if i == 0 else margin_py(acc) + margin_py(v)
        out.append(acc)
    return out


SAMPLE = [change_line() for _ in range(6)] + [change_line(change_type="coin_delete"),
                                               change_line(table="user_info")]


def test_recharge_margin_and_fold_of_sample(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"coin_log_lines": list(enumerate(SAMPLE, 1))})
    margins = wallet.recharge_margin(spark, folder).orderBy("line_id").collect()
    assert [r.margin for r in margins] == [-0.18277777777777773] * 6
    folds = [r.fold for r in wallet.wallet_margin_fold(spark, folder).orderBy("line_id").collect()]
    assert folds == [100.0, -0.36555555555555547, -0.18210962345679008, -0.18244492185490394,
                     -0.18244430900394293, -0.1824443101240983]
    total = wallet.wallet_margin_total(spark, folder).first()
    assert total.recharge_rows == 6 and total.balance_total == 600.0
    assert total.margin_total == pytest.approx(600 * -329 / 180000, rel=1e-12)
    final = wallet.wallet_margin_fold_final(spark, folder).first()
    assert (final.kept_rows, final.last_line_id, final.fold) == (6, 6, folds[-1])


def test_balance_forms_and_rejects(spark, tmp_path):
    lines = [
        change_line(balance="100"),           # quoted number counts
        change_line(balance=" -12.5 "),       # padded, signed
        change_line(balance="1,000"),         # not numeric
        change_line(balance="N/A"),
        change_line(balance="１００"),  # full-width digits are not ASCII
        change_line(balance=None),
        change_line(balance=6.000e+00),
        change_line(change_type="coin_recharge "),  # trailing space: a different type
        change_line(table="USER_COIN_WALLET_LOG"),
        json.dumps({"table": "user_coin_wallet_log"}),  # wallet row without data
        "{\"table\": \"user_coin_wallet_log\", \"data\": {\"balance\": 1",  # truncated
        "", "   ", "null", "[]", "{}", "plain text",
        "\t " + change_line(balance=7) + "\r",  # leading tab and space, trailing carriage return
    ]
    folder = write_tables(spark, tmp_path, {"coin_log_lines": list(enumerate(lines, 1))})
    kept = {r.line_id: r.balance for r in wallet.wallet_recharge_filter(spark, folder).collect()}
    assert kept == {1: 100.0, 2: -12.5, 7: 6.0, 18: 7.0}
    rejects = {r.line_id: r.reason for r in wallet.changelog_rejects(spark, folder).collect()}
    assert set(rejects) == {11, 12, 13, 14, 15, 17}
    records = {r.line_id: r for r in wallet.changelog_ingest(spark, folder).collect()}
    assert records[16].envelope == 1 and records[16].table_name is None
    assert records[3].balance is None and records[1].balance == 100.0


def test_second_envelope(spark, tmp_path):
    # Made-up binlog-style record.
    line = json.dumps({"database": "wallet", "table": "user_coin_wallet_log", "type": "insert", "ts": 1772688230,
                       "xid": 61, "commit": True, "data": {"id": "a", "user_id": "7", "balance": "30",
                                                           "change_type": "coin_recharge",
                                                           "create_time": "2026-03-05 05:23:49"},
                       "old": {"balance": "20"}})
    folder = write_tables(spark, tmp_path, {"coin_log_lines": [(1, line)]})
    rec = wallet.changelog_ingest(spark, folder).first()
    assert (rec.envelope, rec.database, rec.event_type, rec.event_time_ms, rec.xid, rec.committed) == \
        (2, "wallet", "insert", 1772688230000, 61, True)
    assert rec.old == {"balance": "20"} and rec.balance == 30.0
    hourly = wallet.wallet_margin_hourly(spark, folder).first()
    assert hourly.hour == "2026-03-05 05" and hourly.recharge_rows == 1


def test_fold_by_user_and_unequal_balances(spark, tmp_path):
    rng = random.Random(7)
    users = ["a", "b", None]
    rows, per_user = [], {}
    for i in range(1, 400):
        u = users[i % 3] if i % 5 else "a"
        b = round(rng.uniform(-50, 600), 2) if i % 7 else 0.0
        line = change_line(balance=b, user=u) if u is not None else change_line(balance=b, user=None)
        rows.append((i, line))
        per_user.setdefault(u, []).append(b)
    folder = write_tables(spark, tmp_path, {"coin_log_lines": rows})
    got = {r.user_id: (r.recharge_rows, r.fold) for r in wallet.wallet_margin_fold_by_user(spark, folder).collect()}
    assert got == {u: (len(v), fold(v)[-1]) for u, v in per_user.items()}
    trace = [r.fold for r in wallet.wallet_margin_fold(spark, folder).orderBy("line_id").collect()]
    assert trace == fold([b for _, b in sorted((i, json.loads(l)["data"]["balance"]) for i, l in rows)])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=300))
def test_bounded_lookback_equals_serial_fold(values):
    depth = fold_lookback(max(abs(v) for v in values))
    full = fold(values)
    for i in range(len(values)):
        window = values[max(0, i - depth + 1): i + 1]
        assert fold(window)[-1] == full[i]


def test_margin_factor_is_about_minus_329_over_180000():
    assert margin_factor() == pytest.approx(-329 / 180000, rel=1e-12)


def test_change_record_text(spark, tmp_path):
    # Made-up binlog-style record.
    line = json.dumps({"database": "w", "table": "user_coin_wallet_log", "type": "insert", "ts": 5, "xid": 6,
                       "commit": True, "data": {"user_id": "7", "balance": "30"}, "old": {}})
    folder = write_tables(spark, tmp_path, {"coin_log_lines": [(1, line), (2, "[]")]})
    rows = wallet.render_change_records(spark, folder).collect()
    assert [r.text for r in rows] == ["user_coin_wallet_log{database='w', table='user_coin_wallet_log', type='insert', "
                                      "ts=5, xid=6, commit=true, data={balance=30, user_id=7}, old={}}"]


def test_number_lines(spark):
    from tidal.sources.generate import number_lines
    assert [r.value for r in number_lines(spark, 3).collect()] == ["Number:0", "Number:1", "Number:2"]


def test_chains_equal_the_serial_fold_wherever_rows_are_cut():
    values = np.random.default_rng(3).standard_normal(700) * 1e6
    serial = [values[0]]
    for v in values[1:]:
        serial.append(margin_py(serial[-1]) + margin_py(v))
    depth = fold_lookback(1e8)
    for cut in (1, 60, depth - 1, depth, 400):
        known = values[max(0, cut - depth + 1):]
        assert [*fold_chains(values[:cut], 0, depth), *fold_chains(known, min(cut, depth - 1), depth)] == serial
