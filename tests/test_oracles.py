"""Every job with a SQL statement of its result agrees with DuckDB on the shared tables."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_bag, duck_views
from tidal.plans import clicks, pairs, payments, sensors, text, udfs, wallet

CASES = [
    (wallet.wallet_recharge_filter, wallet.WALLET_RECHARGE_FILTER_SQL),
    (wallet.recharge_margin, wallet.RECHARGE_MARGIN_SQL),
    (wallet.wallet_margin_total, wallet.WALLET_MARGIN_TOTAL_SQL),
    (wallet.wallet_margin_by_user, wallet.WALLET_MARGIN_BY_USER_SQL),
    (wallet.wallet_margin_hourly, wallet.WALLET_MARGIN_HOURLY_SQL),
    (wallet.wallet_margin_fold, wallet.WALLET_MARGIN_FOLD_SQL),
    (wallet.wallet_margin_fold_final, wallet.WALLET_MARGIN_FOLD_FINAL_SQL),
    (wallet.wallet_margin_fold_by_user, wallet.WALLET_MARGIN_FOLD_BY_USER_SQL),
    (clicks.click_project_user, clicks.CLICK_PROJECT_USER_SQL),
    (clicks.click_project_tuple, clicks.CLICK_PROJECT_TUPLE_SQL),
    (clicks.click_filter_user, clicks.CLICK_FILTER_USER_SQL),
    (clicks.click_filter_keyword, clicks.CLICK_FILTER_KEYWORD_SQL),
    (clicks.click_union, clicks.CLICK_UNION_SQL),
    (clicks.click_route_split, clicks.CLICK_ROUTE_SPLIT_SQL),
    (clicks.render_click_records, clicks.RENDER_CLICK_RECORDS_SQL),
    (clicks.click_flatmap, clicks.CLICK_FLATMAP_SQL),
    (clicks.clicks_per_user, clicks.CLICKS_PER_USER_SQL),
    (clicks.clicks_per_url, clicks.CLICKS_PER_URL_SQL),
    (clicks.clicks_per_user_running, clicks.CLICKS_PER_USER_RUNNING_SQL),
    (clicks.top_user_running, clicks.TOP_USER_RUNNING_SQL),
    (clicks.top_user_final, clicks.TOP_USER_FINAL_SQL),
    (clicks.click_sessions, clicks.CLICK_SESSIONS_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (text.labelled_print, text.LABELLED_PRINT_SQL),
    (pairs.pair_join, pairs.PAIR_JOIN_SQL),
    (pairs.pair_join_history, pairs.PAIR_JOIN_HISTORY_SQL),
    (pairs.co_map_merge, pairs.CO_MAP_MERGE_SQL),
    (pairs.co_map_keyed, pairs.CO_MAP_KEYED_SQL),
    (payments.payment_reconcile, payments.PAYMENT_RECONCILE_SQL),
    (payments.payment_unmatched_followup, payments.PAYMENT_UNMATCHED_FOLLOWUP_SQL),
    (payments.payment_notice_delay, payments.PAYMENT_NOTICE_DELAY_SQL),
    (payments.payment_event_time, payments.PAYMENT_EVENT_TIME_SQL),
    (sensors.sensor_parse, sensors.SENSOR_PARSE_SQL),
    (sensors.sensor_alarm_periods, sensors.SENSOR_ALARM_PERIODS_SQL),
    (udfs.udtf_flatmap, text.TOKENIZE_LINES_SQL),
    (sensors.render_sensor_records, sensors.RENDER_SENSOR_RECORDS_SQL),
    (sensors.sensor_hourly_layout, sensors.SENSOR_HOURLY_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    expected = duck_views(folder).execute(sql).fetchall()
    assert_same_bag(job(spark, folder).collect(), expected)
