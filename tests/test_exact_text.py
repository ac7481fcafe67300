"""Inputs that are nearly, but not exactly, of the expected form."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import write_tables
from tidal.functions.render import utc_time_text
from tidal.operators.udfs import keyed_running_reduce
from tidal.plans import clicks, sensors, text, wallet


def test_a_line_is_exactly_one_object(spark, tmp_path):
    # Deliberately corrupted lines, made up for this test.
    lines = ['{"a":1}', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1,"a":2}', ' {"a":1}\r',
             '{"database":"d","ts":9223372036854775807}', "[]", "null", ""]
    folder = write_tables(spark, tmp_path, {"coin_log_lines": list(enumerate(lines))})
    accepted = {r.line_id: r.event_time_ms for r in wallet.changelog_ingest(spark, folder).collect()}
    assert accepted == {0: None, 5: None, 6: None, 7: None}
    assert {r.line_id for r in wallet.changelog_rejects(spark, folder).collect()} == {1, 2, 3, 4, 8, 9, 10}


def test_line_breaks_are_not_digits_or_commas(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"sensor_lines": [(1, "s,1,12\r"), (2, ",,\r"), (3, "s,1,12\n"), (4, "s,1,12")]})
    assert [r.line_id for r in sensors.sensor_parse(spark, folder).collect()] == [4]
    assert sensors.keyed_records(sensors.sensor_lines(spark, folder))[1].count() == 0


def test_union_takes_two_feeds_and_null_times_stay_null(spark, tmp_path):
    rows = [(k, "u", "/docs", 1, feed) for k, feed in enumerate(["primary", "secondary", "trial"])]
    folder = write_tables(spark, tmp_path, {"click_log": rows})
    assert sorted(r.click_id for r in clicks.click_union(spark, folder).collect()) == [0, 1]
    assert spark.range(1).select(utc_time_text(F.lit(None).cast("long"))).first()[0] is None


def test_any_reduce_is_folded_in_order(spark):
    rows = spark.createDataFrame([("k", i, float(i)) for i in range(40)], "k string, i long, x double")
    got = keyed_running_reduce(rows, "k", "i", lambda row: row["x"], lambda a, b: a * 0.5 + b, "double", "out")
    folded, expected = None, []
    for i in range(40):
        folded = float(i) if folded is None else folded * 0.5 + i
        expected.append(folded)
    assert [r.out for r in got.orderBy("i").collect()] == expected


def test_every_row_is_printed(spark, capsys):
    text.print_labelled(spark.range(50).select(F.col("id").cast("string").alias("value")), "row")
    assert capsys.readouterr().out.count("row> ") == 50
