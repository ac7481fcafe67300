"""Whole jobs write their outputs to caller-supplied folders in one run."""

from __future__ import annotations

import os

from helpers import assert_same_bag
from tidal.plans import clicks, pairs, payments, sensors, text, wallet
from pyspark.sql.types import StringType, StructField, StructType

from tidal.schemas import CLICK_LOG
from tidal.operators.routing import read_routes
from tidal.sinks.files import write_text_lines


def test_jobs_write_their_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path)
    clicks.run_route_split(spark, sf0001, f"{out}/routes")
    routed_schema = StructType(CLICK_LOG.fields + [StructField("route", StringType())])
    routed = read_routes(spark, f"{out}/routes", routed_schema)
    assert {"route=kiro_vex", "route=loka_0000001", "route=main"} <= set(os.listdir(f"{out}/routes"))
    assert_same_bag(routed.collect(), clicks.click_route_split(spark, sf0001).collect())

    wallet.write_ingest(spark, sf0001, f"{out}/records", f"{out}/rejects")
    assert spark.read.parquet(f"{out}/records").count() == wallet.changelog_ingest(spark, sf0001).count()
    assert spark.read.parquet(f"{out}/rejects").count() == wallet.changelog_rejects(spark, sf0001).count()

    wallet.run_margin_fold(spark, sf0001, f"{out}/recharges", f"{out}/folds", f"{out}/set_aside")
    assert_same_bag(spark.read.parquet(f"{out}/set_aside").collect(), wallet.changelog_rejects(spark, sf0001).collect())
    assert_same_bag(spark.read.parquet(f"{out}/folds").collect(), wallet.wallet_margin_fold(spark, sf0001).collect())

    payments.run_reconcile(spark, sf0001, f"{out}/outcomes", f"{out}/excluded")
    assert_same_bag(spark.read.parquet(f"{out}/outcomes").collect(), payments.payment_reconcile(spark, sf0001).collect())
    assert spark.read.parquet(f"{out}/excluded").count() == 2

    pairs.run_pair_join(spark, sf0001, f"{out}/pairs")
    assert_same_bag(spark.read.parquet(f"{out}/pairs").collect(), pairs.pair_join(spark, sf0001).collect())

    clicks.run_top_user(spark, sf0001, f"{out}/leaders")
    assert_same_bag(spark.read.parquet(f"{out}/leaders").collect(), clicks.top_user_running(spark, sf0001).collect())

    sensors.run_sensor_parse(spark, sf0001, f"{out}/readings", f"{out}/unread")
    assert_same_bag(spark.read.parquet(f"{out}/readings").collect(), sensors.sensor_parse(spark, sf0001).collect())
    assert_same_bag(spark.read.parquet(f"{out}/unread").collect(), sensors.sensor_rejects(spark, sf0001).collect())

    write_text_lines(text.text_lines(spark, sf0001), f"{out}/lines")
    text.run_word_count(spark, f"{out}/lines", f"{out}/words")
    assert_same_bag(spark.read.parquet(f"{out}/words").collect(), text.word_count(spark, sf0001).collect())
