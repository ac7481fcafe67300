"""Pair joins, two-type merges, sensor parsing and topic keys on hand-built rows."""

from __future__ import annotations

from helpers import write_tables
from tidal.plans import pairs, sensors, udfs
from tidal.plans.sensors import keyed_records


def test_pair_join_and_history(spark, tmp_path):
    left = [(1, 4, "fern"), (3, 4, "moss"), (4, 9, "reed"), (7, None, "x")]
    right = [(2, 4, "oak", 5), (5, 9, "elm", 2), (6, 4, "ash", 3), (8, 6, "yew", 1)]
    folder = write_tables(spark, tmp_path, {"pair_left": left, "pair_right": right})
    got = sorted((r.left_name, r.right_name) for r in pairs.pair_join(spark, folder).collect())
    assert got == [("fern", "ash"), ("fern", "oak"), ("moss", "ash"), ("moss", "oak"), ("reed", "elm")]
    hist = sorted((r.arriving_name, tuple(r.opposite_names)) for r in pairs.pair_join_history(spark, folder).collect())
    assert hist == [("ash", ("fern", "moss")), ("ash", ("fern", "moss")), ("elm", ("reed",)), ("moss", ("oak",)),
                    ("oak", ("fern",))]
    merged = sorted(r.value for r in pairs.co_map_merge(spark, folder).collect())
    assert merged == ["Integer:4", "Integer:4", "Integer:9", "Long:2", "Long:5", "Long:6", "Long:8"]
    keyed = sorted((r.key, r.value) for r in pairs.co_map_keyed(spark, folder).collect())
    assert ("4", "integer :4") in keyed and ("5", "long 5") in keyed and len(keyed) == 7
    assert sorted(tuple(r) for r in udfs.udf_lifecycle(spark, folder).collect()) == [(2, 6), (5, 3), (6, 4), (8, 2)]


LINES = ["s1,1,10", "s1,2,20,x", "s1, 3,30", "s1,4", "\"a,b\",5,50", "s1,6,2147483648", "s,1,2,", ",,",
         "", "s1,+7,-8", "s1,1e3,1", "WS,0x1F,2", "s1,9223372036854775807,1", "s1,9223372036854775808,1",
         "s1,1,2,,,"]


def test_sensor_parse_and_keys(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"sensor_lines": list(enumerate(LINES, 1))})
    parsed = {r.line_id: (r.id, r.ts, r.vc) for r in sensors.sensor_parse(spark, folder).collect()}
    assert parsed == {1: ("s1", 1, 10), 2: ("s1", 2, 20), 7: ("s", 1, 2), 10: ("s1", 7, -8),
                      13: ("s1", 9223372036854775807, 1), 15: ("s1", 1, 2)}
    rejected = {r.line_id for r in sensors.sensor_rejects(spark, folder).collect()}
    assert rejected == set(range(1, len(LINES) + 1)) - set(parsed)
    text = {r.line_id: r.text for r in sensors.render_sensor_records(spark, folder).collect()}
    assert text[10] == "WaterSensor{id='s1', ts=7, vc=-8}"
    records, rejects = keyed_records(sensors.sensor_lines(spark, folder))
    keys = {r.line_id: bytes(r.key) for r in records.collect()}
    assert keys[5] == b'"a' and keys[9] == b"" and keys[1] == b"s1"
    assert {r.line_id for r in rejects.collect()} == {8}


def test_hourly_layout_buckets(spark, tmp_path):
    lines = ["s,1772431176214,1", "s,0,2", "s,-1,3", "s,253402300800000,4"]
    folder = write_tables(spark, tmp_path, {"sensor_lines": list(enumerate(lines, 1))})
    placed, rejects = sensors.hourly_layout(sensors.sensor_lines(spark, folder))
    got = {r.line_id: r.bucket for r in placed.collect()}
    assert got == {1: "2026-03-02 05", 2: "1970-01-01 00", 3: "1969-12-31 23"}
    assert [r.line_id for r in rejects.collect()] == [4]
