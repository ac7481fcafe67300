"""Text scanning, union checks, topic records and bulk bodies on small inputs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag
from tidal.operators.routing import union_checked
from tidal.sinks.search import bulk_lines, documents
from tidal.sinks.topics import distinct_records, topic_records
from tidal.sources.text import text_scan


def test_text_scan_keeps_blank_and_unterminated_lines(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_bytes("first\n\n  \nlast\r".encode("utf-8"))
    (folder / "b.txt").write_bytes("ünï\ncode\n".encode("utf-8"))
    got = [r.value for r in text_scan(spark, str(folder)).collect()]
    assert sorted(got) == sorted(["first", "", "  ", "last\r", "ünï", "code"])


def test_union_requires_equal_schemas(spark):
    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([(2,)], "v bigint")
    with pytest.raises(ValueError):
        union_checked(a, b)
    assert sorted(r.v for r in union_checked(a, a).collect()) == [1, 1]


def test_topic_records_and_repeats(spark):
    lines = spark.createDataFrame([(1, "s1,5,6"), (2, ""), (1, "s1,5,6")], "line_id bigint, value string")
    records = topic_records(lines, "ws", F.col("value"), F.substring_index("value", ",", 1))
    rows = distinct_records(records.drop("line_id")).orderBy("record_id").collect()
    assert [(r.record_id, bytes(r.key), bytes(r.value)) for r in rows] == [("ws:1", b"s1", b"s1,5,6"), ("ws:2", b"", b"")]
    assert bytes(rows[0].headers[0].value) == b"ws:1"


def test_documents_and_bulk_body(spark):
    lines = spark.createDataFrame([("a",), ("a",), ("",), ("é",)], "value string")
    docs = documents(lines, "my-index").orderBy("id")
    assert [(d["index"], d["id"], d["source"]["data"]) for d in docs.collect()] == \
        [("my-index", "a", "a"), ("my-index", "é", "é")]
    body = "".join(r.line for r in bulk_lines(docs).collect()).splitlines()
    assert json.loads(body[0]) == {"index": {"_index": "my-index", "_id": "a"}} and json.loads(body[1]) == {"data": "a"}
