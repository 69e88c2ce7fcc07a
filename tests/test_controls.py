"""Controls over all sources: worked examples, and the jobs against independent statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlekit.operators.reconcile import align_sums
from settlekit.plans import controls, controls_sql
from tests.sql_check import assert_same

CASES = [
    (controls.daily_control_report, controls_sql.DAILY_CONTROL_REPORT_SQL),
    (controls.three_way_positions, controls_sql.THREE_WAY_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert assert_same(job(spark, base), sql, base) > 0


def test_sources_side_by_side(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), (None, 5)], "k string, a int")
    b = spark.createDataFrame([("x", None), ("y", 4)], "k string, b int")
    c = spark.createDataFrame([(None, 7)], "k string, a int")
    got = {r.k: (r.a, r.b) for r in align_sums(["k"], a, b, c).collect()}
    assert got == {"x": (3, None), "y": (None, 4), None: (12, None)}


def test_a_day_is_clean_only_without_open_points(spark):
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    reports = spark.createDataFrame([(d1, "GS", "found"), (d2, "GS", "missing")], "report_date date, broker string, status string")
    positions = spark.createDataFrame([(d1, "GS", "matched"), (d1, "MS", "break")], "date date, prime string, status string")
    unwinds = spark.createDataFrame(
        [(d1, "GS", 3, "matched"), (d2, "GS", 40, "break"), (None, "GS", 1, "break")],
        "settle_date date, prime string, diff int, status string",
    )
    dividends = unwinds.withColumn("diff", -F.col("diff"))
    rows = controls.daily_control_report_from(reports, positions, unwinds, dividends).collect()
    got = {(r.date, r.prime): tuple(r)[2:6] + (float(r.cash_diff), r.clean) for r in rows}
    assert got == {
        (d1, "GS"): (0, 0, 0, 0, 0.0, True),
        (d1, "MS"): (0, 1, 0, 0, 0.0, False),
        (d2, "GS"): (1, 0, 1, 1, 80.0, False),  # opposite differences don't cancel out
    }


def test_odd_one_out(spark):
    cases = [
        (1.0, 1.0, 1.0, "none"),
        (None, 0.0, None, "none"),
        (2.0, 1.0, 1.0, "broker"),
        (1.0, None, 1.0, "books"),
        (1.0, 1.0, None, "admin"),
        (1.0, 2.0, None, "all"),
    ]
    df = spark.createDataFrame(cases, "a double, b double, c double, want string")
    assert df.where(controls.odd_one_out(F.col("a"), F.col("b"), F.col("c")) != F.col("want")).count() == 0


def test_positions_without_ticker_are_those_left_out(spark, odd):
    listed = controls.positions_without_ticker(spark, odd)
    t = controls.Tables(spark, odd)
    admin = controls.admin_positions(t.admin_valuations, t.security_master)
    assert listed.where("side = 'admin'").agg(F.sum("positions")).first()[0] == admin.where("ticker IS NULL").count()
