"""Worked examples: exact lot division, ticket numbers, late mail, settlement dates that are booked already, and report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators.allocation import allocate_fill, allocate_sizes
from settlekit.plans import exports, intake, securities
from settlekit.session import work_dir
from settlekit.sources.cells import type_cells_from
from settlekit.sources.tables import Tables
from settlekit.streaming.attachments import attachment_landing_stream, first_arrivals, run_attachment_landing

DAY = dt.date(2024, 3, 4)  # a Monday


def test_lots_are_divided_exactly(spark):
    requests = [(1, i, f"A{i}", r, 3_000_003, 1) for i, r in enumerate([1_500_000, 800_000, 700_001])]
    sized = allocate_sizes(spark.createDataFrame(requests, "emsx_sequence long, position int, account string, requested long, amount long, lot int"))
    assert [r["size"] for r in sized.orderBy("position").collect()] == [1_500_002, 800_000, 700_001]
    sizes = [(1, i, f"A{i}", s, 3_000_003, 1) for i, s in enumerate([1_500_001, 800_001, 700_002])]
    filled = allocate_fill(spark.createDataFrame(sizes, "emsx_sequence long, position int, account string, size long, fill long, lot int"))
    exact = [s * 3_000_003 // 3_000_004 for s in (1_500_001, 800_001, 700_002)]
    got = [r.filled for r in filled.orderBy("position").collect()]
    assert sum(got) == 3_000_003 and all(e <= g <= e + 2 for e, g in zip(exact, got))


def test_late_mail_is_landed(spark, small, tmp_path):
    inbound = Tables(spark, small).inbound_files.where("message_id IS NOT NULL")
    source, root = str(tmp_path / "mail"), work_dir(spark, "late-mail")
    early = F.col("sent_ts") < F.lit("2024-07-01").cast("timestamp_ntz")
    for half, part in enumerate([~early, early]):
        inbound.where(part).coalesce(1).write.mode("append").parquet(source)
        run_attachment_landing(spark, source, inbound.schema, f"{root}/landed", f"{root}/checkpoint")
    keys = spark.read.parquet(f"{root}/landed").select("landing_key")
    eligible = intake.with_keys(intake.eligibility(inbound)).where("eligible")
    assert sorted(keys.collect()) == sorted(first_arrivals(eligible).select("landing_key").collect())
    assert attachment_landing_stream(spark, small).count() == keys.count()


def test_booked_settlement_dates_win(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    trades = [(1, DAY, "GSI", "AAA JP", day(2)), (2, DAY, "MS-PT", "AAA JP", day(2)), (3, DAY, "GS", "NEW JP", day(2)), (4, DAY, None, None, None)]
    trades = spark.createDataFrame(trades, "emsx_sequence long, trade_date date, prime_broker string, bb_code string, settle_date date")
    master = spark.createDataFrame([("S1", "AAA JP", "P"), ("S2", "AAB JP", "P"), ("S3", "NEW JP", None)], "sedol string, bb_code string, sedol_hist_0 string")
    tickets = [("open trade", DAY, "GSCO", "AAB JP", day(4)), ("open trade", DAY, "GS", "AAA JP", day(3)), ("close trade", DAY, "MS", "AAA JP", day(1)), ("open trade", DAY, "GS", "NEW JP", day(9))]
    tickets = spark.createDataFrame(tickets, "event string, date_trade_entry date, prime string, bb_code string, date_settle date")
    got = exports.with_confirmed_settlement(trades, tickets, master).orderBy("emsx_sequence").collect()
    assert [(r.computed_date, r.confirmed_date, r.settle_date) for r in got] == [
        (day(2), day(3), day(3)), (day(2), None, day(2)), (day(2), None, day(2)), (None, None, None)
    ]


def test_preferred_report(spark):
    stamp = dt.datetime(2024, 3, 1, 8)
    names = [("20240301/GS", "GS_{k}_a.csv"), ("20240304/MS", "MS_{k}_b.csv"), ("20240304/MS", "MS_{k}_EarlyRun_a.csv"), ("20240304/MS", "MS_{k}_z.pdf"), ("20240305/MS", "other.csv")]
    files = [(i, f, n.format(k=intake.KINDS[0]), stamp, 1) for i, (f, n) in enumerate(names)]
    inbound = spark.createDataFrame(files + files[:1], "file_id long, folder string, file_name string, modified_ts timestamp_ntz, size_bytes long")
    got = {(r.report_date.day, r.broker): (r.file_id, r.previous_day) for r in intake.preferred_report_from(inbound).where(F.col("kind") == intake.KINDS[0]).collect()}
    assert got[1, "GS"] == (0, False) and got[4, "GS"] == (0, True) and got[5, "GS"] == (None, None)
    assert got[4, "MS"] == (2, False) and got[5, "MS"] == (2, True)


def test_cells_get_their_kind(spark):
    values = ["1,234.50", "1,234", "-5.0", "2024-02-30", "2024-02-29", None, "@NA", "Inf", ".5", "5.", "1.2.3", " 1.0", "", "a,b", "1.0\n"]
    cells = spark.createDataFrame([("f", "s", 1, i, v) for i, v in enumerate(values)], "src_file string, sheet string, row_no long, col_no long, value string")
    got = [(r.kind, r.number_value or r.date_value or r.text_value) for r in type_cells_from(cells).orderBy("col_no").collect()]
    assert got == [
        ("number", 1234.5), ("text", "1234"), ("text", "-5.0"), ("text", "2024-02-30"), ("date", dt.date(2024, 2, 29)), ("null", None), ("null", None),
        ("null", None), ("text", ".5"), ("number", 5.0), ("text", "1.2.3"), ("text", " 1.0"), ("text", ""), ("text", "ab"), ("text", "1.0\n"),
    ]


def test_recaps_and_month_ends(spark, medium):
    recaps = intake.classified_recaps(spark, medium)
    assert {r.recap_type for r in recaps.select("recap_type").distinct().collect()} == {"recall", "market"}
    assert recaps.where("account IS NULL OR trim(account) = ''").count() == 0
    t = Tables(spark, medium)
    ends = securities.security_master_asof_from(t.security_master, t.security_changes.limit(0), [2024])
    assert ends.count() == 12 * t.security_master.count()
