"""Worked examples of financing rates, renamed tickers, margin tables, futures multipliers, unwind breaks and report amounts. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlekit.functions.amounts import amount_ok, parse_decimal
from settlekit.plans.cash import explain_unwind_breaks_from
from settlekit.plans.financing import attach_spreads_from
from settlekit.plans.futures import futures_multiplier_asof_from
from settlekit.plans.holdings import apply_overrides, apply_overrides_from, weighted_financing_of, with_current_tickers
from settlekit.plans.margins import CASH, CLIENT, MARGIN, margin_summary_from
from settlekit.plans.trades import snapshot_at_cutoff_from
from settlekit.plans.securities import ticker_history_from
from settlekit.sources.tables import Tables

DAY = dt.date(2024, 3, 5)


def test_every_source_of_a_spread_wins_once(spark, small):
    empty = Tables(spark, small).position_lines.limit(0)
    given = ["src_file", "line_no", "report_date", "broker", "account_cell", "sedol_cell", "ric_cell", "ticker_cell", "product_cell", "quantity_cell", "spread_cell"]
    # sedol, ric, ticker, spread on the line
    ids = [("B100001", "A.T", "A JP", "9"), ("B200002", "B.T", "B JP", "9"), ("B300003", "C.T", "C JP", "9"), ("B400004", "D.T", "D JP", "9"), ("B500005", "E.T", "E JP", None)]
    rows = [("20240305/MS/p.csv", i + 2, DAY, "MS", "ACC", s, r, t, "EQS", "100", spread) for i, (s, r, t, spread) in enumerate(ids)]
    lines = empty.unionByName(spark.createDataFrame(rows, empty.select(given).schema), allowMissingColumns=True)
    before = dt.date(2024, 3, 1)
    rates = [
        (before, "MS", "B100001", "A.T", "A JP", "L", 100.0, 1.0),
        (before, "MS", "B100001", "A.T", "A JP", "L", 300.0, 2.0),
        (before, "MS", "B100001", "A.T", "A JP", "L", 300.0, 2.0),  # a repeated line
        (before, "MS", None, "B.T", "B JP", "L", 1.0, 3.0),
        (before, "MS", None, None, "C JP", "L", 1.0, 4.0),
        (before, "MS", "B400004", "D.T", "D JP", "S", 1.0, 5.0),  # the other side
        (dt.date(2024, 2, 1), "MS", "B400004", "D.T", "D JP", "L", 1.0, 6.0),  # an older report
        (DAY, "GS", "B400004", "D.T", "D JP", "L", 1.0, 7.0),  # another broker
    ]
    rates = spark.createDataFrame(rates, "report_date date, broker string, sedol string, ric string, broker_id string, side string, quantity double, spread double")
    got = {r.bb_code: (round(r.spread, 9), r.spread_source) for r in attach_spreads_from(lines, rates).collect()}
    assert got == {"A JP": (0.0175, "sedol"), "B JP": (0.03, "ric"), "C JP": (0.04, "broker id"), "D JP": (0.09, "own"), "E JP": (0.0, "none")}


def test_one_line_keeps_its_spread(spark):
    rows = [("a", 0.0, 0.013), ("b", 3.0, 0.1), ("c", 1.0, 0.1), ("c", 3.0, 0.5), ("d", 1.0, None), ("d", 1.0, 0.2)]
    got = weighted_financing_of(spark.createDataFrame(rows, "k string, quantity double, spread double"), ["k"]).collect()
    assert {r.k: r.spread for r in got} == {"a": 0.013, "b": 0.1, "c": 0.4, "d": None}


def test_numbers_too_long_for_money_are_no_amounts(spark):
    cells = spark.createDataFrame([("9" * 25,), ("9" * 40,), ("1" * 22,), ("(5)",), ("",), ("x",)], "cell string")
    got = cells.select(parse_decimal(F.col("cell")), amount_ok(F.col("cell"))).collect()
    assert [tuple(r) for r in got] == [(None, False), (None, False), (Decimal("1" * 22), True), (Decimal(-5), True), (None, True), (None, False)]


def test_european_orders_have_their_own_cutoff(spark, small):
    blotter = Tables(spark, small).blotter_snapshots.where("msg_sub_type = 'O'")
    order = blotter.orderBy("emsx_sequence").limit(1).drop("snapshot_ts", "emsx_exchange", "emsx_date")
    times = [dt.datetime(2024, 3, 6, 5, 9, 59), dt.datetime(2024, 3, 6, 5, 10), dt.datetime(2024, 3, 5, 17)]
    copies = spark.createDataFrame([(t, "GB", DAY) for t in times], "snapshot_ts timestamp_ntz, emsx_exchange string, emsx_date date")
    got = snapshot_at_cutoff_from(order.join(copies).select(blotter.columns)).collect()
    assert [(r.market_group, r.snapshot_ts) for r in got] == [("05:10", times[0])]


def test_margin_tables_are_found_by_their_labels(spark):
    def sheet(name, top, table, where="Margin"):
        return [(name, where, top + i, 1 + j, v) for i, row in enumerate(table) for j, v in enumerate(row)]

    labels = [CLIENT, "REMARK", CASH, MARGIN]
    plain = [labels, ["C1", None, "1", "2"], ["TOTAL", None, "1,200.50", "(300)"], ["TOTAL", None, "9", "9"]]
    cells = (
        sheet("20240305/MS/MS_margin_20240305_1.xls", 18, [["TOTAL", "0"], *plain])
        + sheet("20240306/MS/MS_margin_20240306_1.xls", 1, plain)
        + sheet("20240306/MS/MS_margin_20240306_1_corrected.xls", 1, [[CLIENT, CASH], ["TOTAL", "-"]])
        + sheet("20240307/GS/GS_margin_20240307_1.xls", 1, plain)
        + sheet("20240307/GS/GS_margin_20240307_1_corrected.xls", 1, plain[:2])  # cut off before the total
        + sheet("20240307/GS/GS_margin_20240307_1.xls", 1, [["TOTAL", "7"]], "Cover")
        + sheet("20240308/GS/GS_trade_recap_1.xls", 1, plain)
    )
    got = margin_summary_from(spark.createDataFrame(cells, "src_file string, sheet string, row_no long, col_no long, value string").repartition(3)).collect()
    assert {(r.date.day, r.broker): (r.cash, r.margin) for r in got} == {(5, "MS"): (1200.5, -300.0), (6, "MS"): (0.0, None), (7, "GS"): (1200.5, -300.0)}


def test_multipliers_differ_by_date(spark):
    day = lambda month: dt.date(2024, month, 1)
    history = spark.createDataFrame([("X", day(2), 50.0), ("X", day(5), 100.0), ("X", day(6), None), ("OLD=H4 IS", day(3), 500.0)], "bb_code string, date date, multiplier double")
    master = spark.createDataFrame([("1", "X", "FUT", 75.0), ("2", "S", "EQ", None)], "sedol string, bb_code string, sec_type string, multiplier double")
    traded = spark.createDataFrame([(c, day(m)) for c in ("X", "OLD=H4 IS", "S") for m in (1, 3, 6)], "bb_code string, date date")
    got = {(r.bb_code, r.date.month): r.multiplier for r in futures_multiplier_asof_from(history, master, traded).collect()}
    assert got == {("X", 1): 50.0, ("X", 3): 100.0, ("X", 6): 75.0, **{("OLD=H4 IS", m): 500.0 for m in (1, 3, 6)}}


def test_breaks_that_only_settled_on_another_day(spark):
    rows = [
        ("GS", dt.date(2024, 5, 2), "A", DAY, Decimal(500), None, "broker missing"),
        ("GS", dt.date(2024, 5, 3), "A", DAY, None, Decimal(500), "internal missing"),
        ("GS", dt.date(2024, 5, 2), "B", DAY, Decimal(500), None, "broker missing"),
        ("GS", dt.date(2024, 5, 2), "C", DAY, Decimal(500), Decimal(520), "break"),
        ("GS", dt.date(2024, 5, 3), "C", DAY, Decimal(20), Decimal(20), "matched"),
        ("GS", dt.date(2024, 5, 3), "D", DAY, Decimal(20), Decimal(20), "matched"),
        ("GS", dt.date(2024, 5, 3), None, DAY, Decimal(20), None, "broker missing"),
    ]
    schema = "prime string, settle_date date, bb_code string, trade_date date, internal_amount decimal(28,6), broker_amount decimal(28,6), status string"
    got = {r.bb_code: (r.cause, int(r["diff"]), r.settle_dates) for r in explain_unwind_breaks_from(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"A": ("timing", 0, 2), "B": ("broker missing", -500, 1), "C": ("amount", 20, 2)}


def test_a_ticker_renamed_twice_is_followed_to_its_end(spark, small):
    day = lambda month: dt.date(2024, month, 1)
    master = spark.createDataFrame([("S1", "Z"), ("S2", "X"), ("S3", "Q")], "sedol string, bb_code string")
    # S1 was X until March and Y until June. S2 was W until May and has been X since.
    changes = spark.createDataFrame([("S1", day(3), "X"), ("S1", day(6), "Y"), ("S2", day(5), "W")], "sedol string, date date, bb_code_old string")
    rows = [("X", 2), ("X", 4), ("X", 5), ("Y", 4), ("Y", 7), ("Y", 2), ("Z", 8), ("W", 8), ("Q", 1), ("none", 1), (None, 1)]
    lines = spark.createDataFrame([(i, t, day(m)) for i, (t, m) in enumerate(rows)], "i int, bb_code string, date date")
    got = with_current_tickers(lines, ticker_history_from(master, changes), "date").orderBy("i").collect()
    assert [r.bb_code for r in got] == ["Z", "Z", "X", "Z", "Z", "Y", "Z", "X", "Q", "none", None]


def test_overrides_keep_every_line_once(spark, odd):
    t = Tables(spark, odd)
    got = apply_overrides_from(t.position_lines, t.security_master, t.security_changes)
    assert got.count() == got.select("src_file", "line_no").distinct().count() > 0


def test_overrides_always_win_or_only_fill_gaps(spark):
    rows = spark.createDataFrame([(1, "a", "i1"), (2, None, "i2"), (3, "c", "i3")], "k int, v string, isin string")
    mapping = spark.createDataFrame([("a", "A"), ("a", "A"), ("x", "X")], "from_value string, to_value string")
    blocked = spark.createDataFrame([("i3",)], "value string")
    got = apply_overrides(rows, "v", mapping, "always", blocked, "isin").orderBy("k").collect()
    assert [tuple(r) for r in got] == [(1, "A", "i1"), (2, None, "i2"), (3, "c", None)]
    assert [r.v for r in apply_overrides(rows, "v", mapping, "fill").orderBy("k").collect()] == ["a", None, "c"]
