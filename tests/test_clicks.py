"""Click jobs on hand-built clicks, including repeated deliveries and a hot user."""

from __future__ import annotations

import random

from helpers import write_tables
from tidal.plans import clicks, generate, udfs


def click(i, user, url="/docs", ts=None, feed="primary"):
    return (i, user, url, ts if ts is not None else i * 1000, feed)


def test_running_counts_and_leader_tie_rule(spark, tmp_path):
    users = ["mira", "tove", "mira", "tove", "tove", "mira", "mira"]
    rows = [click(i, u) for i, u in enumerate(users, 1)] + [click(3, "mira")]  # a repeated delivery
    folder = write_tables(spark, tmp_path, {"click_log": rows})
    running = [(r.click_id, r.clicks) for r in clicks.clicks_per_user_running(spark, folder).orderBy("click_id").collect()]
    assert running == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4)]
    lead = [(r.leader, r.leader_clicks) for r in clicks.top_user_running(spark, folder).orderBy("click_id").collect()]
    assert lead == [("mira", 1), ("tove", 1), ("mira", 2), ("tove", 2), ("tove", 3), ("mira", 3), ("mira", 4)]
    final = clicks.top_user_final(spark, folder).first()
    assert (final.user_name, final.clicks, final.reached_at) == ("mira", 4, 7)
    assert [(r.click_id, r.clicks) for r in udfs.udaf_keyed_reduce(spark, folder).orderBy("click_id").collect()] \
        == running


def test_hot_user_running_count_is_exact(spark, tmp_path):
    rng = random.Random(3)
    rows, counts, expected = [], {}, {}
    for i in range(1, 3001):
        user = "kiro_vex" if rng.random() < 0.4 else f"u{rng.randint(1, 30)}"
        if rng.random() < 0.01:
            user = None
        rows.append(click(i, user))
        if user is not None:
            counts[user] = counts.get(user, 0) + 1
            expected[i] = counts[user]
    folder = write_tables(spark, tmp_path, {"click_log": rows + rows[:50]})
    got = {r.click_id: r.clicks for r in clicks.clicks_per_user_running(spark, folder).collect()}
    assert got == expected


def test_filters_flatmap_render_and_routes(spark, tmp_path):
    rows = [click(1, "mira", "/blog"), click(2, "tove", "/map"), click(3, "mira", "/map?z=4"),
            click(4, "MIRA", "/docs"), click(5, None, None), click(6, "tove", None, ts=1230)]
    folder = write_tables(spark, tmp_path, {"click_log": rows})
    assert [r.click_id for r in clicks.click_filter_user(spark, folder, "mira").collect()] == [1, 3]
    assert [r.click_id for r in clicks.click_filter_keyword(spark, folder, "map?").collect()] == [3]
    flat = sorted(r.value for r in clicks.click_flatmap(spark, folder, "mira", "tove").collect())
    assert flat == sorted(["/blog", "/map?z=4", "Event{user='tove', url='/map', timestamp=1970-01-01 00:00:02.0}",
                           "Event{user='tove', url='null', timestamp=1970-01-01 00:00:01.23}"])
    routes = {r.click_id: r.route for r in clicks.click_route_split(spark, folder, "mira", "tove").collect()}
    assert routes == {1: "mira", 2: "tove", 3: "mira", 4: "main", 5: "main", 6: "tove"}
    parts = clicks.click_key_partition(spark, folder, 3).collect()
    assert len(parts) == len(rows)
    by_user = {}
    for r in parts:
        by_user.setdefault(r.user_name, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_user.values())


def test_generator_is_seeded_and_uniform(spark, tmp_path):
    users = [f"u{i}" for i in range(5)]
    urls = ["/docs", "/blog", "/map?z=4", "/jobs/7", "/help"]
    rows = [click(i, users[i % 5], urls[(i // 5) % 5]) for i in range(50)]
    folder = write_tables(spark, tmp_path, {"click_log": rows})
    a = generate.click_generate(spark, folder, seed=1, rows=20000, start_ms=0)
    b = generate.click_generate(spark, folder, seed=1, rows=20000, start_ms=0)
    assert sorted(a.collect()) == sorted(b.collect())
    n, k = 20000, 5
    sd = (n * (1 / k) * (1 - 1 / k)) ** 0.5
    for col in ("user_name", "url"):
        for r in a.groupBy(col).count().collect():
            assert abs(r["count"] - n / k) <= 5 * sd
