"""Streams that carry counts, visits and histories end like their batch forms, for any cuts and after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from tidal.plans import clicks, pairs, text
from tidal.sources.tables import read_table
from tidal.streaming import history, running
from tidal.streaming.batches import BatchTable, KeyedTable


def fed(spark, tmp_path, data_root, tables, order, cuts, job):
    """Run ``job(sources, checkpoint, out)`` after each part of the tables, as if it had been stopped in between."""
    sources = [str(tmp_path / name) for name in tables]
    whole = [read_table(spark, f"{data_root}/sf0.001", name) for name in tables]
    bounds = [-1, *whole[0].approxQuantile(order, cuts, 0), 10 ** 15]
    for low, high in zip(bounds, bounds[1:]):
        for rows, source in zip(whole, sources):
            rows.where((F.col(order) > low) & (F.col(order) <= high)).write.mode("append").parquet(source)
        job(sources, str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    return str(tmp_path / "out")


CUTS = pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.3, 0.9]])


@CUTS
def test_running_word_counts(spark, tmp_path, data_root, sf0001, cuts):
    out = fed(spark, tmp_path, data_root, ["text_lines"], "line_id", cuts, lambda s, c, o: running.word_count_running(spark, *s, c, o))
    got = BatchTable(out).read(spark, "line_id bigint, pos int, word string, count bigint").drop("batch")
    assert_same_bag(got.collect(), text.word_count_running(spark, sf0001).collect())


def test_running_clicks(spark, tmp_path, data_root, sf0001):
    out = fed(spark, tmp_path, data_root, ["click_log"], "click_id", [0.4, 0.5],
              lambda s, c, o: running.clicks_per_user_running(spark, *s, c, o))
    got = BatchTable(out).read(spark, "click_id bigint, user_name string, count bigint").drop("batch")
    assert_same_bag(got.collect(), clicks.clicks_per_user_running(spark, sf0001).collect())


@CUTS
def test_sessions(spark, tmp_path, data_root, sf0001, cuts):
    out = fed(spark, tmp_path, data_root, ["click_log"], "click_id", cuts, lambda s, c, o: running.click_sessions(spark, *s, c, o))
    assert_same_bag(running.read_sessions(spark, out).collect(), clicks.click_sessions(spark, sf0001).collect())


@CUTS
def test_pairs_with_history(spark, tmp_path, data_root, sf0001, cuts):
    out = fed(spark, tmp_path, data_root, ["pair_left", "pair_right"], "row_id", cuts,
              lambda s, c, o: history.pair_join_history(spark, *s, c, o))
    assert_same_bag(spark.read.parquet(out).collect(), pairs.pair_join_history(spark, sf0001).collect())


def test_late_click_joins_two_sessions_and_the_exact_gap_stays(spark, tmp_path):
    gap = 1_800_000
    log = [(1, "u", "/a", 0, "f"), (2, "u", "/b", 2 * gap, "f"), (3, "v", "/c", 5, "f"), (4, "u", None, gap, "f"), (4, "u", None, gap, "f")]
    for part in (log[:3], log[3:]):
        spark.createDataFrame(part, "click_id long, user_name string, url string, ts_ms long, feed string") \
            .write.mode("append").parquet(str(tmp_path / "in"))
        running.click_sessions(spark, str(tmp_path / "in"), str(tmp_path / "c"), str(tmp_path / "out"))
    got = running.read_sessions(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("u", 0, 2 * gap, 3, "/a", "/b"), ("v", 5, 5, 1, "/c", "/c")]


def test_keyed_table_gives_newest_rows_and_forgets_replayed_batches(spark, tmp_path):
    table, expected = KeyedTable(str(tmp_path / "t"), ("k",), "k int, v int", every=3), {}
    for batch in range(8):
        for value in (-1, batch):  # each batch is written twice; the second time counts
            table.write(spark.createDataFrame([(batch % 3, value), (9, batch)], "k int, v int"), batch)
        assert {r.k: r.v for r in table.before(spark, batch).collect()} == expected
        expected |= {batch % 3: batch, 9: batch}
