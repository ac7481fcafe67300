"""Blocks of an order column stay small however its values are spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidal.operators.sequence import block_of, dense_index, plan_blocks, running_count
from tidal.plans import clicks

SPREADS = {
    "outlier": [*range(20_000), 1 << 61],
    "two clusters": [*range(-9_000, 1_000), *range(1 << 50, (1 << 50) + 10_000)],
    "doubling gaps": [(1 << (i // 400)) * 1_000 + i for i in range(20_000)],
    "one value": [7] * 5_000 + [8],
}


@pytest.mark.parametrize("name", SPREADS)
def test_blocks_are_bounded_and_in_order(spark, name):
    values = SPREADS[name]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    plan = plan_blocks(df, "v", block_rows=1_000)
    blocks = (df.groupBy(block_of("v", plan).alias("b"))
                .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("b").collect())
    most = 2 * -(-len(values) // plan.blocks)
    assert all(b.n <= most or b.lo == b.hi for b in blocks)
    assert all(a.hi < b.lo for a, b in zip(blocks, blocks[1:]))


def test_running_values_with_an_outlier(spark):
    values = SPREADS["outlier"]
    df = spark.createDataFrame([(v, v % 3) for v in values], "v bigint, k bigint")
    assert [r.idx for r in dense_index(df, "v").orderBy("v").collect()] == list(range(len(values)))
    last = running_count(df, ["k"], ["v"], "n").groupBy("k").agg(F.max("n").alias("n"))
    assert {r.k: r.n for r in last.collect()} == {k: sum(v % 3 == k for v in values) for k in range(3)}


def test_running_leader_reads_its_clicks_once(spark, sf0001):
    led = clicks.top_user_running(spark, sf0001)
    plan = led._jdf.queryExecution().executedPlan()
    led._jdf.queryExecution().toRdd().count()
    assert plan.toString().split("== Initial Plan ==")[0].count("FileScan") == 1


def test_running_count_leaves_out_rows_without_key_or_order(spark):
    rows = [("a", 1), (None, 2), ("a", 3), ("a", 3), ("b", None), ("b", 4)]
    counted = running_count(spark.createDataFrame(rows, "k string, v bigint"), ["k"], ["v"], "n", distinct_order=True)
    assert sorted(map(tuple, counted.collect())) == [("a", 1, 1), ("a", 3, 2), ("b", 4, 1)]
