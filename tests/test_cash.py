"""Cash reconciliation jobs against independent SQL, plus worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.plans import cash, cash_sql
from tests.sql_check import assert_same

CASES = [
    (cash.clean_amounts, cash_sql.CLEAN_AMOUNTS_SQL),
    (cash.clean_dates, cash_sql.CLEAN_DATES_SQL),
    (cash.extract_sedols, cash_sql.EXTRACT_SEDOLS_SQL),
    (cash.broker_unwind_cashflows, cash_sql.BROKER_UNWIND_CASHFLOWS_SQL),
    (cash.broker_dividends, cash_sql.BROKER_DIVIDENDS_SQL),
    (cash.unmapped_identifiers, cash_sql.UNMAPPED_IDENTIFIERS_SQL),
    (cash.reconcile_unwinds, cash_sql.RECONCILE_UNWINDS_SQL),
    (cash.reconcile_dividends, cash_sql.RECONCILE_DIVIDENDS_SQL),
    (cash.break_totals, cash_sql.BREAK_TOTALS_SQL),
    (cash.reset_financing, cash_sql.RESET_FINANCING_SQL),
    (cash.lookback_report_dates, cash_sql.LOOKBACK_REPORT_DATES_SQL),
    (cash.month_boundaries, cash_sql.MONTH_BOUNDARIES_SQL),
    (cash.swap_accruals, cash_sql.SWAP_ACCRUALS_SQL),
    (cash.financing_cost_by_account, cash_sql.FINANCING_COST_BY_ACCOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_amount_examples(spark):
    df = spark.createDataFrame(
        [("(1,234.50)",), ("-",), ("1,000",), ("abc",), (None,), ("  -12.5 ",)], "cell string"
    )
    got = df.select(
        "cell",
        cash.parse_decimal(F.col("cell")).alias("v"),
        cash.amount_ok(F.col("cell")).alias("ok"),
    ).collect()
    values = {r.cell: (r.v, r.ok) for r in got}
    assert values["(1,234.50)"] == (Decimal("-1234.500000"), True)
    assert values["-"] == (Decimal("0E-6"), True)
    assert values["1,000"] == (Decimal("1000.000000"), True)
    assert values["abc"] == (None, False)
    assert values[None] == (None, True)
    assert values["  -12.5 "] == (Decimal("-12.500000"), True)


def test_reconcile_statuses(spark):
    from settlekit.operators.reconcile import reconcile_amounts

    internal = spark.createDataFrame(
        [("a", Decimal(100)), ("b", Decimal(100)), ("d", Decimal(5)), (None, Decimal(1))],
        "k string, internal_amount decimal(28,6)",
    )
    broker = spark.createDataFrame(
        [("a", Decimal("110")), ("b", Decimal("110.01")), ("c", Decimal(5)), (None, Decimal(2))],
        "k string, broker_amount decimal(28,6)",
    )
    out = {r.k: (r.diff, r.status) for r in reconcile_amounts(internal, broker, ["k"]).collect()}
    assert out["a"] == (Decimal("10.000000"), "matched")
    assert out["b"] == (Decimal("10.010000"), "break")
    assert out["c"] == (Decimal("5.000000"), "internal missing")
    assert out["d"] == (Decimal("-5.000000"), "broker missing")
    assert out[None] == (Decimal("1.000000"), "matched")
