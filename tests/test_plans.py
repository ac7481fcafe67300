"""Plan shape: predicates reach the scan, native jobs run no Python, folds stay bounded."""

from __future__ import annotations

from tidal.plans import clicks, pairs, payments, text, wallet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_is_pushed_into_the_scan(spark, sf001):
    plan = plan_text(clicks.click_filter_user(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,kiro_vex)]" in plan


def test_projection_prunes_columns(spark, sf001):
    plan = plan_text(clicks.click_project_user(spark, sf001))
    assert "ReadSchema: struct<user_name:string>" in plan


def test_native_jobs_run_no_python(spark, sf001):
    for job in (wallet.wallet_margin_total, wallet.wallet_margin_fold_final, clicks.top_user_running,
                text.word_count_running, pairs.pair_join_history, payments.payment_reconcile):
        plan = plan_text(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_per_key_fold_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(wallet.wallet_margin_fold_by_user(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_counts_aggregate_partially(spark, sf001):
    plan = plan_text(text.word_count(spark, sf001))
    assert plan.count("HashAggregate") >= 2
