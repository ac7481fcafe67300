"""Live reconciliation by time: reports as time passes, corrections by late events, and the batch job's result in the end."""

from __future__ import annotations

import pytest

from helpers import assert_same_bag, write_tables
from tidal.plans import payments
from tidal.schemas import TABLES
from tidal.streaming.batches import BatchTable, HistoryTable
from tidal.streaming.intervals import EVENT_SCHEMA, payment_intervals, read_report

HOUR = 3_600_000
NAMES = ("app_payments", "gateway_payments")


def arrive(spark, tmp_path, app, gateway):
    """Add made-up payments (pay_id, order_id, ts_ms) to the sources and run the job until it has read them."""
    sources = [f"{tmp_path}/{name}" for name in NAMES]
    for source, name, rows in zip(sources, NAMES, (app, gateway)):
        spark.createDataFrame([(i, order, name, ms) for i, order, ms in rows], TABLES[name]).write.mode("append").parquet(source)
    payment_intervals(spark, *sources, f"{tmp_path}/checkpoint", f"{tmp_path}/out", lateness_ms=1000, slot_ms=HOUR)


def statuses(spark, tmp_path, ended=False):
    return {(r.status, r.app_pay_id, r.gateway_pay_id) for r in read_report(spark, f"{tmp_path}/out", ended).collect()}


def test_reports_follow_event_time_and_late_events_correct_them(spark, tmp_path):
    arrive(spark, tmp_path, [(1, "a", HOUR - 1), (2, "b", HOUR + 100_000)], [])
    assert statuses(spark, tmp_path) == set()  # the other side hasn't sent any time yet
    arrive(spark, tmp_path, [], [(11, "b", HOUR + 105_000), (12, "c", HOUR + 99_000)])
    assert statuses(spark, tmp_path) == {("matched", 2, 11), ("missing_third_party", 1, None)}
    arrive(spark, tmp_path, [(1, "a", HOUR - 1)], [(13, "a", HOUR + 4999), (11, "b", HOUR + 105_000), (14, "a", 5), (15, None, 5)])
    assert statuses(spark, tmp_path) == {("matched", 1, 13), ("matched", 2, 11), ("missing_app", None, 14)}
    assert statuses(spark, tmp_path, ended=True) - statuses(spark, tmp_path) == {("missing_app", None, 12)}
    late = BatchTable(f"{tmp_path}/out/late").read(spark, f"{EVENT_SCHEMA}, reached_ms bigint").collect()
    assert sorted((r.side, r.pay_id, r.reached_ms) for r in late) == [("gateway", 13, HOUR + 99_000), ("gateway", 14, HOUR + 99_000)]


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.3, 0.9]])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ends_like_the_batch_job_for_any_cuts(spark, tmp_path, data_root, tables, cuts):
    whole = [payments.payments(spark, f"{data_root}/{tables}")[i] for i in (0, 1)]
    bounds = [-1, *whole[0].approxQuantile("pay_id", cuts, 0), 10 ** 15]
    sources = [f"{tmp_path}/{name}" for name in NAMES]
    for low, high in zip(bounds, bounds[1:]):
        for rows, source in zip(whole, sources):
            rows.where(f"pay_id > {low} and pay_id <= {high}").write.mode("append").parquet(source)
        payment_intervals(spark, *sources, f"{tmp_path}/checkpoint", f"{tmp_path}/out")
    assert_same_bag(read_report(spark, f"{tmp_path}/out", ended=True).collect(),
                    payments.payment_reconcile(spark, f"{data_root}/{tables}").collect())


def test_history_joins_old_folders_and_forgets_replayed_batches(spark, tmp_path):
    table, expected = HistoryTable(str(tmp_path / "t"), "v int, k int", "k", every=2), []
    for batch in range(10):
        assert sorted(r.v for r in table.before(spark, batch).collect()) == expected
        for value in (-1, batch):  # each batch is written twice; the second time counts
            table.write(spark.createDataFrame([(value, value % 3)] if batch != 4 else [], "v int, k int"), batch)
        expected += [batch] if batch != 4 else []
    assert len({file.split("/k=")[0] for file in table.before(spark, 8).inputFiles()}) == 4  # of 4, 2, 1 and 1 batches
    assert [tuple(r) for r in table.of(spark, 5).collect()] == [(5, 2)]
