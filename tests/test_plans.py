"""Physical plans stay on the JVM and avoid shapes that do not scale."""

from __future__ import annotations

import pytest

from settlekit.plans import cash, holdings, intake, trades, valuation

JOBS = [
    cash.reconcile_unwinds,
    cash.cash_break_report,
    cash.swap_accruals,
    trades.allocate_trades,
    trades.trade_costs,
    holdings.consolidate_holdings,
    valuation.reconcile_swap_valuations,
    intake.match_mail_rules,
    intake.latest_report_file,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs_or_cartesian_products(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_filters_reach_the_scan(spark, small):
    plan = _plan(cash.reconcile_unwinds(spark, small))
    assert "EqualTo(event,close trade)" in plan and "EqualTo(on_swap,SWAP)" in plan


def test_allocated_trades_are_checkpointed(spark, small):
    # lineage is cut at the allocated trades: later jobs read the checkpoint, not the blotter again
    plan = _plan(trades.allocate_trades(spark, small))
    assert "blotter_snapshots" not in plan and "ExistingRDD" in plan


def test_fill_rates_read_the_columns_they_need(spark, small):
    plan = _plan(trades.broker_fill_rates(spark, small))
    assert "emsx_amount" in plan and "emsx_notes" not in plan and "emsx_custom_note1" not in plan
