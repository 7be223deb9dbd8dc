"""Plan shape: predicates reach the scan, no Python evaluation, no cartesian products, and the
per-user top-n is limited before the shuffle."""

from __future__ import annotations

import pytest

from paylake.plans import graph_reports, ledger_reports, merchant_jobs, payment_reports, session_reports
from tests.conftest import data_dir

QUERIES = [payment_reports.top_districts, payment_reports.fees_by_hour, payment_reports.recent_transactions,
           payment_reports.daily_top_districts, payment_reports.payments_dedup, merchant_jobs.billing_by_type,
           merchant_jobs.premium_merchants, ledger_reports.account_balances, ledger_reports.reconcile_payments,
           ledger_reports.orphan_references, session_reports.user_sessions, graph_reports.reciprocal_transfers]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_validity_filter_is_pushed_down(spark):
    plan = _plan(payment_reports.top_districts(spark, data_dir("sf0.001")))
    assert "EqualTo(status,completada)" in plan and "GreaterThan(amount,0.0)" in plan
    assert "ReadSchema: struct<amount:double,district:string,status:string,is_merchant:boolean>" in plan


def test_recent_history_limits_before_shuffle(spark):
    plan = _plan(payment_reports.recent_transactions(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") == 2
