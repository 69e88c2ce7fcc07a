"""Layouts of the trade files, read back by column label."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from settlekit.plans import trade_files
from settlekit.sources.tables import Tables


@pytest.fixture(scope="module")
def lines(spark, small):
    return {layout: df.persist() for layout, df in trade_files.all_lines(Tables(spark, small)).items()}


def read_files(folder):
    found = {}
    for path in sorted(glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True)):
        with open(path, newline="") as file:
            found[os.path.relpath(os.path.dirname(path), folder)] = list(csv.DictReader(file))
    return found


def test_files_have_their_labels_and_a_rerun_adds_none(lines, tmp_path):
    for _ in range(2):
        trade_files.write_trade_files(lines, str(tmp_path))
    for layout, labels, n in (("booking", trade_files.BOOKING_FILE, 21), ("swap", trade_files.SWAP_FILE, 25), ("fund", trade_files.FUND_FILE, 18)):
        files = read_files(tmp_path / layout)
        assert len(labels) == n and all(list(row) == list(labels.values()) for rows in files.values() for row in rows)
        assert sum(map(len, files.values())) == lines[layout].count()
    # A later run for one date leaves the files of other dates alone.
    before = read_files(tmp_path / "booking")
    day = lines["booking"].agg(F.min("file_date")).first()[0]
    trade_files.write_lines(lines["booking"].where(F.col("file_date") == day), str(tmp_path / "booking"), trade_files.BOOKING_FILE, ["file_date", "file_account"])
    assert read_files(tmp_path / "booking") == before


def test_manual_tickets_are_lines(spark, small, lines):
    tickets = Tables(spark, small).manual_tickets
    booked = lines["booking"].where("basket = 'ticket'")
    assert booked.count() == tickets.count()
    currency = booked.where("short_note LIKE '%FWD%'").collect()
    assert currency and all(r.ticker == "" and r.net_amount == r.amount and r.settle_amount == r.amount * r.price for r in currency)
    in_fund = lines["fund"].where(F.length("order_id") == 11)
    assert in_fund.count() == tickets.where(F.trim("portfolio") == trade_files.FUND).count() == in_fund.select("order_id").distinct().count()
    assert {r.security_type for r in lines["fund"].select("security_type").distinct().collect()} <= {"FWDFX", "FUT", "EQSWAP", "CS"}
    assert {r.fund for r in lines["fund"].select("fund").distinct().collect()} == {trade_files.FUND}


def test_ticket_numbers_stay_unique_past_a_thousand(spark, small):
    t = Tables(spark, small)
    one = t.manual_tickets.where(F.trim("portfolio") == trade_files.FUND).limit(1)
    many = one.withColumn("ticket_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(1205).cast("long"))))
    ids = trade_files._ticket_trades(many, t.security_master, t.fx_daily).select("order_id")
    assert ids.count() == ids.distinct().count() == 1205


def test_swaps_pay_no_costs(lines):
    rows = lines["swap"].collect()
    assert all(r.commission == r.trade_tax == r.levies == 0 and r.settle_currency == "USD" for r in rows if r.is_cfd == "Y")
    taxed = [r for r in rows if r.is_cfd == "N" and r.trade_tax is not None]
    assert all(r.trade_tax == pytest.approx(0.001 * r.quantity * r.price) and r.settle_currency == "HKD" for r in taxed)


def test_description_of_files(lines):
    got = trade_files.describe_files(lines).collect()
    assert len(got) == len({(r.layout, r.file_date, r.account) for r in got})
    for layout, columns in (("booking", 21), ("physical", 39), ("swap", 25), ("fund", 18)):
        mine = [r for r in got if r.layout == layout]
        assert {r.columns for r in mine} <= {columns} and sum(r.lines for r in mine) == lines[layout].count()
        assert layout == "booking" or all(r.account is None for r in mine)
