"""Caller functions over the rows of a key."""

from __future__ import annotations

import pytest

from tidal.operators.udfs import keyed_running_reduce, per_key


@pytest.mark.parametrize("associative", [True, False])
def test_reduce_of_lists(spark, associative):
    rows = [(i, i % 3) for i in range(200)]
    got = keyed_running_reduce(spark.createDataFrame(rows, "at long, k long"), "k", "at", lambda r: [r["at"], 1],
                               lambda a, b: [max(a[0], b[0]), a[1] + b[1]], "array<long>", "acc", associative)
    assert sorted((r.at, list(r.acc)) for r in got.collect()) == [(i, [i, i // 3 + 1]) for i, _ in rows]


def test_a_class_sees_all_rows_of_a_key_in_order(spark):
    class Seen:
        def __init__(self):
            self.rows = []

        def eval(self, row, most):
            self.rows.append(row["at"])
            if len(self.rows) > most:
                yield row["k"], str(self.rows)

        def terminate(self):
            yield None, str(self.rows)

    rows = spark.createDataFrame([(9 - i, "ab"[i % 2]) for i in range(6)], "at long, k string").repartition(4)
    got = per_key(rows, Seen, "k", ["at"], "k string, seen string", 2)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        ("a", "[5, 7, 9]"), ("b", "[4, 6, 8]"), (None, "[5, 7, 9]"), (None, "[4, 6, 8]")]))
    assert per_key(rows.limit(0), Seen, "k", ["at"], "k string, seen string", 2).count() == 0
