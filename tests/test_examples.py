"""Worked examples for the column functions and operators, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlekit.functions.dates import add_weekdays, parse_report_date, trading_date
from settlekit.functions.identifiers import admin_ric, complete_sedol, country_ticker, extract_sedol, traded_ric
from settlekit.operators.allocation import allocate_fill, allocate_sizes
from settlekit.operators.windows import cumulative_share, fill_down, sequential_ids
from settlekit.plans.calendars import landing_settlement_dates_for, settlement_dates_for
from settlekit.plans.trades import with_costs
from settlekit.plans.valuation import swap_valuation_from


def test_dates_in_every_written_form(spark):
    rows = [
        ("20241007", False), ("45572", False), ("07-Oct-24", False), ("07/10/2024", False),
        ("07 OCT 2024", False), ("oct-07-2024", False), ("2024/10/07", False), ("2024-10-07", False),
        ("10/07/24", True), ("07/10/85", False), ("31/02/2024", False), ("garbage", False), (None, False),
        ("19750101", False),
    ]
    df = spark.createDataFrame(rows, "cell string, us boolean")
    got = [r.d for r in df.select(parse_report_date(F.col("cell"), F.col("us")).alias("d")).collect()]
    oct7 = dt.date(2024, 10, 7)
    assert got[:9] == [oct7] * 9
    assert got[9] == dt.date(1985, 10, 7)
    assert got[10] is None and got[11] is None and got[12] is None
    # an eight-digit number outside 1976-2099 is a spreadsheet serial beyond year 9999: no date
    assert got[13] is None


def test_weekday_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 7),), (dt.date(2024, 10, 5),)], "d date")
    got = df.select(
        add_weekdays(F.col("d"), -1).alias("p"), add_weekdays(F.col("d"), 1).alias("n"),
        add_weekdays(F.col("d"), -5).alias("m5"),
    ).collect()
    assert (got[0].p, got[0].n, got[0].m5) == (dt.date(2024, 10, 4), dt.date(2024, 10, 8), dt.date(2024, 9, 30))
    # Saturday: the weekday before is Friday, the one after is Monday
    assert (got[1].p, got[1].n) == (dt.date(2024, 10, 4), dt.date(2024, 10, 7))


def test_trading_date_rules(spark):
    ts = [dt.datetime(2024, 10, 7, 6, 25, 0), dt.datetime(2024, 10, 7, 6, 25, 1), dt.datetime(2024, 10, 6, 12, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [r.d for r in df.select(trading_date(F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2024, 10, 4), dt.date(2024, 10, 7), dt.date(2024, 10, 4)]


def test_identifier_examples(spark):
    df = spark.createDataFrame(
        [("BD0BDJ",), ("_CASH_USD",), ("BD0BDJ3",), ("BD0BDJ4",), ("BA0001",), ("B12",)], "s string"
    )
    s7, ok = complete_sedol(F.col("s"))
    got = [(r.a, r.b) for r in df.select(s7.alias("a"), ok.alias("b")).collect()]
    assert got == [
        ("BD0BDJ3", True), ("_CASH_USD", True), ("BD0BDJ3", True), ("BD0BDJ4", False), (None, False), (None, False)
    ]
    t = spark.createDataFrame([("1234 JT Equity",), ("ABC=Z4  IS Equity",), ("XYZ US",), ("SOLO",)], "t string")
    assert [r.b for r in t.select(country_ticker(F.col("t")).alias("b")).collect()] == [
        "1234 JP", "ABC= IN", "XYZ US", "SOLO"
    ]
    r = spark.createDataFrame([("ABC/F TB", "ABC.BK"), ("DEF-R TB", "DEF.BK"), ("7203 JP", "7203.T")], "b string, r string")
    assert [x.v for x in r.select(traded_ric(F.col("b"), F.col("r")).alias("v")).collect()] == [
        "ABC_f.BK", "DEF_n.BK", "7203.T"
    ]
    a = spark.createDataFrame([(" ABCF.BK^H24 ",), ("XYZ_N",), ("QQN.BK",)], "i string")
    assert [x.v for x in a.select(admin_ric(F.col("i")).alias("v")).collect()] == ["ABC_f.BK", "XYZ_n", "QQ_n.BK"]
    d = spark.createDataFrame([("Falcon Zephyr Steel B100017",), ("Acme SEDOL B2QWERT x",), ("short",)], "t string")
    assert [x.v for x in d.select(extract_sedol(F.col("t")).alias("v")).collect()] == ["B10001", "B2QWER", None]


def _alloc(spark, rows, amount, lot, fill=None):
    df = spark.createDataFrame(
        [(1, i + 1, acc, req, amount, lot) for i, (acc, req) in enumerate(rows)],
        "emsx_sequence long, position int, account string, requested long, amount long, lot long",
    )
    sized = allocate_sizes(df)
    if fill is None:
        return [r.size for r in sized.orderBy("position").collect()]
    filled = allocate_fill(sized.withColumn("fill", F.lit(fill).cast("long")).select(
        "emsx_sequence", "position", "account", "size", "fill", "lot"
    ))
    return [(r.filled, r.status) for r in filled.orderBy("position").collect()]


def test_allocation_examples(spark):
    three = [("A", 2000), ("B", 1000), ("C", 3000)]
    assert _alloc(spark, three, 7000, 100) == [2300, 1200, 3500]
    assert _alloc(spark, three, 7000, 100, 5250) == [(1700, "ok"), (900, "ok"), (2650, "ok")]
    even = [("A", 100), ("B", 100), ("C", 100)]
    assert _alloc(spark, even, 500, 100) == [300, 100, 100]
    assert _alloc(spark, even, 300, 100, 250) == [(100, "ok"), (100, "ok"), (50, "ok")]
    two = [("A", 100), ("B", 100)]
    assert _alloc(spark, two, 200, 100, 300) == [(None, "rejected"), (None, "rejected")]
    # an unparsed request rejects the whole order
    assert _alloc(spark, [("A", 100), ("B", None)], 200, 1, 100) == [(None, "rejected"), (None, "rejected")]


def test_allocations_add_up(spark):
    import random

    rng = random.Random(7)
    rows = []
    for seq in range(200):
        n = rng.randint(1, 5)
        reqs = [rng.randint(1, 50) * 100 for _ in range(n)]
        amount = rng.randint(1, 300) * 100
        lot = rng.choice([1, 100])
        for i, q in enumerate(reqs):
            rows.append((seq, i + 1, f"A{i % 3}", q, amount, lot))
    df = spark.createDataFrame(rows, "emsx_sequence long, position int, account string, requested long, amount long, lot long")
    sized = allocate_sizes(df)
    per = sized.groupBy("emsx_sequence").agg(F.sum("size").alias("s"), F.first("amount").alias("a"))
    assert per.where(F.col("s") != F.col("a")).count() == 0
    filled = allocate_fill(sized.withColumn("fill", (F.col("amount") * 0.37).cast("long")).select(
        "emsx_sequence", "position", "account", "size", "fill", "lot"
    ))
    check = filled.groupBy("emsx_sequence").agg(
        F.sum("filled").alias("f"), F.first("fill").alias("want"), F.max(F.col("filled") > F.col("size")).alias("over")
    )
    assert check.where((F.col("f") != F.col("want")) | F.col("over")).count() == 0


def test_settlement_examples(spark):
    probes = spark.createDataFrame([(dt.date(2024, 10, 3), "JP", "JP", 2)], "trade_date date, country_exchange string, cal_country string, lag int")
    cases = [
        (["2024-10-04"], dt.date(2024, 10, 8), dt.date(2024, 10, 7)),
        (["2024-10-07"], dt.date(2024, 10, 8), dt.date(2024, 10, 8)),
        (["2024-10-04", "2024-10-15"], dt.date(2024, 10, 8), dt.date(2024, 10, 7)),
        (["2024-10-04", "2024-10-04", "2024-10-05"], dt.date(2024, 10, 8), dt.date(2024, 10, 7)),
    ]
    for hol, want, want_landing in cases:
        h = spark.createDataFrame([("JP", dt.date.fromisoformat(d)) for d in hol], "iso_country string, date date")
        assert settlement_dates_for(probes, h).first().settle_date == want
        assert landing_settlement_dates_for(probes, h).first().settle_date == want_landing


def test_cumulative_share_and_numbering(spark):
    df = spark.createDataFrame([("d", "x", 50.0), ("d", "y", 30.0), ("d", "z", 20.0)], "p string, k string, v double")
    got = cumulative_share(df, ["p"], [F.col("v").desc()], "v").orderBy("rank").collect()
    assert [r.cum_share for r in got] == [0.5, 0.8, 1.0]
    lines = spark.createDataFrame(
        [("f1", 3, None), ("f1", 1, "A"), ("f1", 2, " "), ("f2", 1, None), ("f2", 200_000, "B"), ("f2", 200_001, None)],
        "src_file string, line_no long, acc string",
    )
    blank = F.when(F.trim("acc") != "", F.trim("acc"))
    filled = {(r.src_file, r.line_no): r.account for r in fill_down(lines, ["src_file"], "line_no", blank, "account", 1000).collect()}
    assert filled == {("f1", 1): "A", ("f1", 2): "A", ("f1", 3): "A", ("f2", 1): None, ("f2", 200000): "B", ("f2", 200001): "B"}
    ids = sequential_ids(lines, ["src_file"], "line_no", "h", block_lines=2).orderBy("src_file", "line_no").collect()
    assert [r.h for r in ids] == [1, 2, 3, 4, 5, 6]


def test_swap_pnl_and_costs(spark):
    lots = spark.createDataFrame(
        [(dt.date(2024, 1, 31), "X", "n", "SWAP", "JPY", 100.0, 70.0, 7.0, 88.0, 8.0)],
        "date date, bb_code string, name string, on_swap string, curr_underlying string, quantity_adj double, "
        "price_local_adj double, fx_rate_adj double, price_local_now double, fx_rate_now double",
    )
    assert swap_valuation_from(lots).first().pnl_usd == 100.0
    trades = spark.createDataFrame(
        [(1, 1, "A", "GS", "JP", "N", "B", 10000.0, dt.date(2024, 3, 1)),
         (2, 1, "A", "GS", "JP", "N", "S", 10000.0, dt.date(2024, 3, 1)),
         (3, 1, "A", "GS", "JP", "N", "B", 10000.0, dt.date(2023, 1, 1))],
        "emsx_sequence long, position int, account string, prime_broker string, country_exchange string, swap string, "
        "side string, principal_local double, trade_date date",
    )
    fees = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "A", "GS", "JP", "PHYSICAL", 0.001, 0.0005, 0.002, 0.0, 0.0),
         (dt.date(2024, 1, 1), "A", "GS", "JP", "PHYSICAL", 0.001, 0.0005, 0.002, 0.0, 0.0),
         (dt.date(2024, 6, 1), "A", "GS", "JP", "PHYSICAL", 0.5, 0.5, 0.5, 0.0, 0.0)],
        "date date, account string, broker string, country_exchange string, type string, commission double, "
        "fees_buy double, fees_sell double, long_finance double, short_finance double",
    )
    net = {r.emsx_sequence: r.net_local for r in with_costs(trades, fees).collect()}
    assert abs(net[1] - 10015.0) < 1e-9 and abs(net[2] - 9970.0) < 1e-9
    assert net[3] is None  # no fee row in force before 2024: costs stay unknown


def test_decimal_money_sums_exactly(spark):
    from settlekit.operators.reconcile import reconcile_amounts

    internal = spark.createDataFrame([("k", Decimal("0.1"))] * 10, "k string, internal_amount decimal(28,6)")
    broker = spark.createDataFrame([("k", Decimal("1.0"))], "k string, broker_amount decimal(28,6)")
    row = reconcile_amounts(internal, broker, ["k"]).first()
    assert row.diff == Decimal("0E-6") and row.status == "matched"


def test_forward_multiplier_lookup(spark):
    from settlekit.plans.securities import forward_asof

    history = spark.createDataFrame(
        [("X1", dt.date(2024, 1, 10), 50.0), ("X1", dt.date(2024, 2, 10), 75.0)], "bb_code string, date date, multiplier double"
    )
    probes = spark.createDataFrame(
        [("X1", dt.date(2024, 1, 1)), ("X1", dt.date(2024, 1, 20)), ("X1", dt.date(2024, 3, 1)), ("X2", dt.date(2024, 1, 1))],
        "bb_code string, date date",
    )
    got = {(r.bb_code, r.date): r.multiplier for r in forward_asof(probes, history, "bb_code", "date", "multiplier").collect()}
    assert got == {
        ("X1", dt.date(2024, 1, 1)): 50.0, ("X1", dt.date(2024, 1, 20)): 75.0,
        ("X1", dt.date(2024, 3, 1)): 75.0, ("X2", dt.date(2024, 1, 1)): None,
    }


def test_weighted_financing_and_valuation_rounding(spark):
    from settlekit.plans.holdings import weighted_financing_of
    from settlekit.plans.valuation import valuation_status

    rated = spark.createDataFrame([("S1", -100.0, 0.01), ("S1", -300.0, 0.03), ("S2", 5.0, None)], "k string, quantity double, spread double")
    got = {r.k: (r.quantity, r.spread) for r in weighted_financing_of(rated, ["k"]).collect()}
    assert got["S1"][0] == -400.0 and abs(got["S1"][1] - 0.025) < 1e-12 and got["S2"] == (5.0, None)
    admin = spark.createDataFrame([(dt.date(2024, 1, 31), "A", 110.004), (dt.date(2024, 1, 31), "B", 1.0)], "date date, bb_code string, value double")
    internal = spark.createDataFrame([(dt.date(2024, 1, 31), "A", 100.0), (dt.date(2024, 1, 31), "C", 2.0)], "date date, bb_code string, value double")
    out = {r.bb_code: (r.diff, r.comment, r.status) for r in valuation_status(admin, internal).collect()}
    assert out["A"] == (Decimal("10.00"), None, "matched")
    assert out["B"] == (None, None, "internal missing") and out["C"] == (None, None, "admin missing")


def test_recap_classification(spark):
    from settlekit.plans.intake import classify_recaps

    # made-up recap lines: the first commission of r1 is negative (a recall), r2's is positive
    lines = spark.createDataFrame(
        [("r1", 2, "ACC1", -5.0), ("r1", 3, " ", 7.0), ("r2", 2, None, 3.0), ("r2", 3, "ACC2", -1.0)],
        "src_file string, line_no long, account string, commission double",
    )
    got = {(r.src_file, r.line_no): (r.recap_type, r.account) for r in classify_recaps(lines, "DEFAULT").collect()}
    assert got[("r1", 2)] == ("recall", "ACC1") and got[("r1", 3)] == ("recall", "DEFAULT")
    assert got[("r2", 2)] == ("market", "DEFAULT") and got[("r2", 3)] == ("market", "ACC2")
