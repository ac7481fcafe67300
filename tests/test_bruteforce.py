"""Jobs without a SQL statement against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import heapq
import json
import re
from collections import Counter
from itertools import groupby

import duckdb

from helpers import assert_same_bag
from tidal.plans import payments, text, wallet

DECIMAL = re.compile(r"^[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\r\x0b\x0c]*$")
WS = " \t\n\r\x0b\x0c"


def rows_of(folder, table, order):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet') ORDER BY {order}").fetchall()


def typed(value, kind):
    if kind is str:
        return value if isinstance(value, str) else None
    if kind is int:
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind is bool:
        return value if isinstance(value, bool) else None


def balance_of(data):
    b = data.get("balance") if isinstance(data, dict) else None
    if isinstance(b, bool) or b is None:
        return None
    if isinstance(b, (int, float)):
        return float(b)
    if isinstance(b, str) and DECIMAL.match(b):
        return float(b.strip(WS))
    return None


def test_ingest_and_rejects(spark, sf001):
    records, rejects = [], []
    for line_id, line in rows_of(sf001, "coin_log_lines", "line_id"):
        text_ = line.strip(WS)
        try:
            obj = json.loads(text_)
        except ValueError:
            rejects.append((line_id, line))
            continue
        if not isinstance(obj, dict):
            rejects.append((line_id, line))
            continue
        binlog = "database" in obj
        data = obj.get("data") if isinstance(obj.get("data"), dict) else {}
        ts = typed(obj.get("ts"), int)
        old = obj.get("old") if binlog and isinstance(obj.get("old"), dict) else None
        records.append((
            line_id, 2 if binlog else 1,
            typed(obj.get("database" if binlog else "dataBase"), str), typed(obj.get("table"), str),
            typed(obj.get("type" if binlog else "eventType"), str),
            (ts * 1000 if ts is not None else None) if binlog else typed(obj.get("eventTime"), int),
            typed(obj.get("xid"), int), typed(obj.get("commit"), bool),
            typed(data.get("id"), str), typed(data.get("user_id"), str), typed(data.get("friend_user_id"), str),
            typed(data.get("change_type"), str), typed(data.get("create_time"), str), balance_of(data),
            {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in old.items()} if old is not None else None))
    assert_same_bag(wallet.changelog_ingest(spark, sf001).collect(), records)
    assert_same_bag(wallet.changelog_rejects(spark, sf001).select("line_id", "line").collect(), rejects)


def replay(app, gateway, timeout=5000):
    events = sorted([(o, t, p, "app") for p, o, t in app] + [(o, t, p, "gateway") for p, o, t in gateway])
    out = []
    for order, rows in groupby(events, key=lambda e: e[0]):
        slots, timers = {"app": None, "gateway": None}, []

        def fire(until):
            while timers and (until is None or timers[0] < until):
                heapq.heappop(timers)
                if slots["app"]:
                    out.append((order, "missing_third_party", slots["app"][0], None, slots["app"][1], None))
                    slots["app"] = None
                if slots["gateway"]:
                    out.append((order, "missing_app", None, slots["gateway"][0], None, slots["gateway"][1]))
                    slots["gateway"] = None
        for _, t, p, side in rows:
            fire(t)
            other = "gateway" if side == "app" else "app"
            if slots[other]:
                q, u = slots[other]
                out.append((order, "matched", p, q, t, u) if side == "app" else (order, "matched", q, p, u, t))
                slots[other] = None
            else:
                slots[side] = (p, t)
                heapq.heappush(timers, t + timeout)
        fire(None)
    return out


def test_stateful_replay_and_daily_counts(spark, sf001):
    def usable(table):
        seen = {}
        for p, o, _, t in rows_of(sf001, table, "pay_id"):
            if o is not None and t is not None:
                seen[p] = (p, o, t)
        return list(seen.values())
    expected = replay(usable("app_payments"), usable("gateway_payments"))
    assert_same_bag(payments.payment_reconcile_stateful(spark, sf001).collect(), expected)
    days = Counter()
    for _, status, _, _, a, g in expected:
        t = min(x for x in (a, g) if x is not None)
        days[(dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).date(), status)] += 1
    assert_same_bag(payments.payment_status_counts(spark, sf001).collect(), [(d, s, n) for (d, s), n in days.items()])


def test_top_words_bound(spark, sf001):
    counts = Counter()
    for _, value in rows_of(sf001, "text_lines", "line_id"):
        if value == "":
            counts[""] += 1
        elif value.rstrip(" "):
            counts.update(value.rstrip(" ").split(" "))
    k, e, n = 100, 0.001, sum(counts.values())
    got = {r.word: r.est_count for r in text.top_words_approx(spark, sf001, k).collect()}
    kth = sorted(counts.values(), reverse=True)[k - 1]
    assert len(got) <= k
    assert all(counts[w] <= c <= counts[w] + e * n for w, c in got.items())
    assert all(w in got for w, c in counts.items() if c > kth + e * n)


def test_generated_clicks_are_uniform_over_real_choices(spark, sf001):
    from tidal.plans import generate
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    users = {r[0] for r in log.select("user_name").where("user_name IS NOT NULL").distinct().collect()}
    urls = {r[0] for r in log.select("url").where("url IS NOT NULL").distinct().collect()}
    generated = generate.click_generate(spark, sf001, seed=7)
    n = log.count()
    assert generated.count() == n
    assert generated.agg({"click_id": "max"}).first()[0] == n
    for col, values in (("user_name", users), ("url", urls)):
        k = len(values)
        sd = (n * (1 / k) * (1 - 1 / k)) ** 0.5
        counts = {r[0]: r[1] for r in generated.groupBy(col).count().collect()}
        assert set(counts) <= values
        assert all(abs(counts.get(v, 0) - n / k) <= 5 * sd for v in values)
