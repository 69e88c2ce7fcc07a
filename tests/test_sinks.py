"""Sinks write what they promise and are safe to rerun."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from settlekit.operators.sinks import (
    SnapshotArchive,
    append_aligned,
    append_missing_dates,
    create_keyed_table,
    replace_dates,
)
from settlekit.plans import exports, intake, trades
from settlekit.sources.tables import Tables


def test_replace_dates_touches_only_batch_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    replace_dates(spark.createDataFrame([(d1, 1), (d2, 2)], "date date, v int"), path, "date")
    replace_dates(spark.createDataFrame([(d2, 20), (d2, 21)], "date date, v int"), path, "date")
    got = sorted((r.date, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(d1, 1), (d2, 20), (d2, 21)]


def test_append_missing_dates_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(dt.date(2024, 1, 1), "a")], "date date, k string").write.parquet(path)
    batch = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "x", 1.0), (dt.date(2024, 1, 2), "b", 2.0)], "date date, k string, extra double"
    )
    assert append_missing_dates(spark, batch, path, "date") == 1
    assert append_missing_dates(spark, batch, path, "date") == 0
    got = spark.read.parquet(path)
    assert got.columns == ["date", "k"] and got.count() == 2


def test_snapshot_retention_keeps_newest(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path / "a"), keep=5)
    rows = spark.createDataFrame([(dt.date(2024, m, 1), m) for m in range(1, 13)], "date date, v int")
    for m in range(1, 13):
        archive.expire()
        archive.save(rows.where(F.month("date") <= m), "date")
    dates = archive.dates()
    assert len(dates) == 6 and dates[-1] == dt.date(2024, 12, 1)
    assert archive.retained().where(F.col("snapshot_date") == dt.date(2024, 12, 1)).count() == 12


def test_keyed_table_requires_unique_keys(spark, tmp_path):
    ok = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    bad = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    assert create_keyed_table(ok, ["k"], str(tmp_path / "ok"))
    assert not create_keyed_table(bad, ["k"], str(tmp_path / "bad"))
    assert not os.path.exists(str(tmp_path / "bad"))


def test_eod_archive_and_landing_rerun_add_nothing(spark, small, tmp_path):
    t = Tables(spark, small)
    path = str(tmp_path / "eod")
    first = trades.append_eod_archive(spark, t.blotter_snapshots, path)
    assert first > 0
    assert trades.append_eod_archive(spark, t.blotter_snapshots, path) == 0
    chosen = intake.chosen_attachments(spark, t.inbound_files)
    landed = str(tmp_path / "landed")
    assert intake.land(spark, chosen, landed).count() == chosen.count()
    assert intake.land(spark, chosen, landed).count() == 0


def test_trade_files_layouts(spark, small, tmp_path):
    t = Tables(spark, small)
    rows = exports.export_order_load(spark, small)
    out = str(tmp_path / "order_load")
    exports.write_order_load(rows, out)
    files = glob.glob(os.path.join(out, "trade_date=*", "file_account=*", "*.csv"))
    assert files
    first = dict(zip(exports.ORDER_LOAD_COLUMNS, open(files[0]).readline().rstrip("\n").split(","), strict=True))
    assert first["order_type"] == "MKT" and f"file_account={first['account']}" in files[0]  # no header, stated order
    phys = exports.physical_trades_from(exports.booking_rows(exports._trades(t), t.fee_schedule, t.holidays), "GS")
    out2 = str(tmp_path / "physical")
    exports.write_physical_trades(phys, out2)
    for folder in glob.glob(os.path.join(out2, "file_date=*")):
        lines = [ln.rstrip("\n") for f in sorted(glob.glob(os.path.join(folder, "*.txt"))) for ln in open(f)]
        assert lines[0].startswith("H|") and lines[-1].startswith("T|")
        assert int(lines[-1].split("|")[1]) == len(lines) - 2
        assert all(len(ln.split("|")) == 39 for ln in lines[1:-1])


def test_report_writers_and_checks(spark, medium, tmp_path):
    from settlekit.plans import cash, holdings, valuation

    t = Tables(spark, medium)
    breaks = cash.reconcile_unwinds(spark, medium)
    cash.write_breaks(breaks, str(tmp_path / "breaks"))
    back = spark.read.parquet(str(tmp_path / "breaks"))
    assert back.count() == breaks.count() and {"prime", "settle_date"} <= set(back.columns)
    report = cash.cash_break_report(spark, medium)
    cash.write_break_reports(report, str(tmp_path / "reports"))
    assert glob.glob(os.path.join(str(tmp_path / "reports"), "prime=*", "settle_date=*", "*.csv"))
    recon = valuation.reconcile_swap_valuations(spark, medium)
    ranked = valuation.ranked_report(recon)
    first = ranked.where(F.col("rank") == 1).select("date", "diff").collect()
    best = recon.groupBy("date").agg(F.max("diff").alias("m")).collect()
    assert {r.date: r.diff for r in first} == {r.date: r.m for r in best if r.m is not None} | {
        r.date: None for r in best if r.m is None
    }
    holdings.write_quarantine(t.position_lines, str(tmp_path / "quarantine"))
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    assert q.count() == holdings.quarantine(t.position_lines).count() and q.where("reason = 'ok'").count() == 0
    trades_df = trades.trades_with_orders(t.blotter_snapshots, t.security_master, t.fx_daily)
    assert trades.check_allocations(trades_df).count() == 0


def test_rows_are_counted_while_written(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(1000).withColumn("extra", F.lit(1))
    schema = spark.createDataFrame([], "id long, name string").schema
    assert append_aligned(spark, rows, path, schema) == 1000
    assert append_aligned(spark, rows.where("id < 0"), path, schema) == 0
    assert append_aligned(spark, spark.createDataFrame([], "id long"), path, schema) == 0
    table = spark.read.parquet(path)
    assert table.columns == ["id", "name"] and table.count() == 1000
