"""Trade files in fixed layouts: booking files per account, one prime broker's swap file, one fund's file, and what each of them holds.

Lines have plain column names; the files carry the labels that their readers expect. Trades booked by hand are lines of the booking and
fund files like those from the blotter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.codes import settlement_country, settlement_lag
from settlekit.functions.identifiers import map_lookup
from settlekit.operators.asof import fx_on
from settlekit.operators.lookup import lookup, master_by_bb_code
from settlekit.operators.sinks import write_partitioned_csv
from settlekit.plans.calendars import landing_settlement_dates_for
from settlekit.plans.exports import (
    booking_rows,
    physical_trades_from,
    trader,
    with_confirmed_settlement,
    with_settlement,
    write_physical_trades,
)
from settlekit.plans.tickets import normalize_tickets_from
from settlekit.plans.trades import trades_with_orders, with_costs
from settlekit.session import materialize
from settlekit.sources.tables import Tables

SWAP_PRIME = "GS"
FUND = "KTF_MST"
#: Labels of each file's columns, in order, by the names of the lines' columns.
BOOKING_FILE = {
    "cfd": "CFD",
    "ticker": "Ticker & Exc",
    "long_desc": "Long Description",
    "side": "B/S",
    "amount": "Amount",
    "price": "Price",
    "broker": "Broker ID",
    "prime": "Prime",
    "as_of_date": "As of Dt",
    "settle_date": "Stl Date",
    "commission": "Commission",
    "ticket_no": "Tkt #",
    "type": "Type",
    "net_amount": "Full Net Amt",
    "settle_amount": "Setl Total in Setl C",
    "short_note": "Short Note1",
    "order_number": "Order Num",
    "basket": "basket",
    "trader": "trader",
    "notes": "emsx_notes",
    "allocation": "allocation",
}
SWAP_FILE = {
    "order_number": "Order number",
    "activity": "Activity",
    "account": "Account",
    "security": "Security",
    "broker": "Broker",
    "custodian": "Custodian",
    "side": "Transaction type",
    "settle_currency": "Settlement Ccy",
    "trade_date": "Trade date",
    "settle_date": "Settle date",
    "quantity": "Quantity",
    "commission": "Commission",
    "price": "Price",
    "accrued_interest": "Accrued interest",
    "sec_fee": "Sec Fee",
    "trade_tax": "Trade tax",
    "levies": "Misc money",
    "net_amount": "Net amount",
    "principal": "Principal",
    "description": "Description",
    "reserved_1": "Reserved1",
    "reserved_2": "Reserved2",
    "reserved_3": "Reserved3",
    "is_cfd": "Is_CFD",
    "clearing_agent": "Clearing Agent",
}
FUND_FILE = {
    "order_id": "ClientOrderID",
    "security_type": "Security Type",
    "currency": "Security Currency",
    "description": "Security Description",
    "side": "Buy/Sell/Short/Cover",
    "id_source": "ID Source",
    "security_id": "Security Id",
    "fill_qty": "Fill Qty",
    "fill_price": "Fill Price",
    "trade_date": "Trade Date",
    "settle_date": "Settlement Date",
    "exec_broker": "Execution Broker",
    "clearing_agent": "Clearing Agent",
    "fx_rate": "FX Rate",
    "commission": "Commission",
    "expenses": "Expenses",
    "settle_currency": "Settle Currency",
    "fund": "Fund",
}
PHYSICAL_FILE_COLUMNS = 39
#: Side codes in the swap and fund files.
SWAP_SIDES = {"B": "B", "S": "S", "H": "SS", "C": "BC"}
FUND_SIDES = {"B": "B", "S": "SS", "H": "SS", "C": "BC"}
#: Tax and levies on physical trades, as fractions of their value, by country of listing.
TRADE_TAX = {"HK": 0.0010}
LEVIES = {"HK": 0.00005 + 0.000027, "SG": 0.000325 + 0.000075}


def _described(trades: DataFrame, master: DataFrame) -> DataFrame:
    """Add the security's ``name`` and ``sec_type``."""
    found = lookup(trades, master_by_bb_code(master, "name", "sec_type"), F.col("bb_code"), "_n")
    return found.withColumnsRenamed({"_n_name": "name", "_n_sec_type": "sec_type"})


# --- booking files -----------------------------------------------------------------


def booking_lines(trades: DataFrame, tickets: DataFrame, master: DataFrame) -> DataFrame:
    """Fills (with ``settle_date``) and manual tickets in the 21-column booking layout, with the file's date and account."""
    text, number = F.lit("").cast("string"), F.col("principal_local")
    fills = _described(trades, master).select(
        F.col("trade_date").alias("file_date"),
        F.col("account").alias("file_account"),
        F.col("swap").alias("cfd"),
        F.col("bb_code").alias("ticker"),
        F.col("name").alias("long_desc"),
        "side",
        F.col("filled").cast("double").alias("amount"),
        F.col("avg_price_local").alias("price"),
        F.col("exec_broker").alias("broker"),
        F.col("prime_broker").alias("prime"),
        F.col("trade_date").alias("as_of_date"),
        "settle_date",
        F.lit(0.0).alias("commission"),
        text.alias("ticket_no"),
        F.lit("OA").alias("type"),
        number.alias("net_amount"),
        number.alias("settle_amount"),
        text.alias("short_note"),
        F.col("emsx_sequence").alias("order_number"),
        F.col("emsx_basket_name").alias("basket"),
        trader(F.col("emsx_custom_note2")).alias("trader"),
        F.col("emsx_notes").alias("notes"),
        F.col("emsx_custom_note1").alias("allocation"),
    )
    by_hand = normalize_tickets_from(tickets).select(
        F.col("trade_date").alias("file_date"),
        F.col("account").alias("file_account"),
        "cfd",
        "ticker",
        "long_desc",
        "side",
        F.col("quantity").alias("amount"),
        "price",
        "broker",
        F.col("prime_broker").alias("prime"),
        F.col("trade_date").alias("as_of_date"),
        "settle_date",
        F.lit(0.0).alias("commission"),
        text.alias("ticket_no"),
        "type",
        "net_amount",
        "settle_amount",
        F.col("short_notes").alias("short_note"),
        F.col("ticket_id").alias("order_number"),
        F.lit("ticket").alias("basket"),
        "trader",
        "notes",
        "allocation",
    )
    return fills.unionByName(by_hand)


# --- swap file ---------------------------------------------------------------------


def swap_lines(trades: DataFrame, prime: str = SWAP_PRIME) -> DataFrame:
    """One prime broker's non-Indian trades in its 25-column layout, with the file's date.

    Physical trades pay commission, tax and levies; swaps pay nothing and settle in USD. Countries without tax or levies leave them empty.
    """
    df = trades.where((F.regexp_replace("prime_broker", "^(GSI|GSCO)$", "GS") == prime) & (F.col("country_exchange") != "IN"))
    is_swap, value = F.col("swap") == "Y", F.col("filled") * F.col("avg_price_local")
    physical = lambda amount: F.when(is_swap, 0.0).otherwise(amount)
    rate = lambda rates: map_lookup({k: str(v) for k, v in rates.items()}, F.col("country_exchange")).cast("double")
    empty = F.lit("").cast("string")
    return df.select(
        F.col("trade_date").alias("file_date"),
        "order_number",
        F.lit("N").alias("activity"),
        F.concat_ws("_", "account", F.when(is_swap, "SWAP").otherwise("CASH")).alias("account"),
        F.coalesce(F.trim("emsx_sedol"), "bb_code").alias("security"),
        F.col("exec_broker").alias("broker"),
        F.col("prime_broker").alias("custodian"),
        map_lookup(SWAP_SIDES, F.col("side")).alias("side"),
        F.when(is_swap, "USD").otherwise(F.col("currency")).alias("settle_currency"),
        F.date_format("trade_date", "yyyyMMdd").alias("trade_date"),
        F.date_format("settle_date", "yyyyMMdd").alias("settle_date"),
        F.col("filled").cast("double").alias("quantity"),
        physical(F.col("commission")).alias("commission"),
        F.col("avg_price_local").alias("price"),
        *(empty.alias(c) for c in ("accrued_interest", "sec_fee")),
        physical(value * rate(TRADE_TAX)).alias("trade_tax"),
        physical(value * rate(LEVIES)).alias("levies"),
        *(empty.alias(c) for c in ("net_amount", "principal", "description", "reserved_1", "reserved_2", "reserved_3")),
        F.col("swap").alias("is_cfd"),
        empty.alias("clearing_agent"),
    )


# --- fund file ---------------------------------------------------------------------


def _ticket_trades(tickets: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Manual tickets with the columns that costs, dates and fund lines need. A security that the master lacks counts as listed in Hong Kong."""
    t = lookup(normalize_tickets_from(tickets), master_by_bb_code(master, "country_exchange", "currency"), F.col("ticker"), "_m")
    t = fx_on(t, "trade_date", F.col("_m_currency"), fx_daily)
    # Three digits at least; a day with more tickets gets longer numbers.
    number = F.row_number().over(Window.partitionBy("trade_date", "account").orderBy("ticket_id")).cast("string")
    return t.select(
        "trade_date",
        "account",
        F.concat(F.date_format("trade_date", "yyyyMMdd"), F.lpad(number, F.greatest(F.length(number), F.lit(3)), F.lit("0"))).alias("order_id"),
        F.col("ticker").alias("bb_code"),
        F.col("cfd").alias("swap"),
        "side",
        F.col("quantity").alias("filled"),
        F.col("price").alias("avg_price_local"),
        F.col("settle_amount").alias("principal_local"),
        F.col("broker").alias("exec_broker"),
        "prime_broker",
        F.coalesce("_m_country_exchange", F.lit("HK")).alias("country_exchange"),
        F.col("_m_currency").alias("currency"),
        "fx",
        F.col("short_notes").contains("FWD").alias("is_forward"),
    )


def _with_landing_settlement(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    days = trades.select("trade_date", "country_exchange").distinct()
    days = days.withColumns({"cal_country": settlement_country(F.col("country_exchange")), "lag": settlement_lag(F.col("country_exchange"))})
    dates = landing_settlement_dates_for(days, holidays).select(F.col("emsx_date").alias("trade_date"), "country_exchange", "settle_date")
    return trades.join(dates, ["trade_date", "country_exchange"], "left")


def fund_lines(trades: DataFrame, tickets: DataFrame, t: Tables, fund: str = FUND) -> DataFrame:
    """One fund's fills and manual tickets in the 18-column layout, with the file's date.

    The type is FWDFX for currency forwards, FUT for futures, EQSWAP for swaps and CS for shares. A ticket's id is its date and its number on that day.
    """
    by_hand = _ticket_trades(tickets.where(F.trim("portfolio") == fund), t.security_master, t.fx_daily)
    columns = [c for c in by_hand.columns if c not in ("order_id", "is_forward")]
    fills = trades.where(F.col("account") == fund).select(
        *(F.col(c).cast(by_hand.schema[c].dataType).alias(c) for c in columns), F.col("emsx_sequence").cast("string").alias("order_id"), F.lit(False).alias("is_forward")
    )
    df = _with_landing_settlement(_described(with_costs(fills.unionByName(by_hand), t.fee_schedule), t.security_master), t.holidays)
    is_swap, is_future = F.col("swap") == "Y", F.col("bb_code").contains("=") | F.coalesce(F.col("sec_type") == "FUT", F.lit(False))
    kind = F.when(F.col("is_forward"), "FWDFX").when(is_future, "FUT").when(is_swap, "EQSWAP").otherwise("CS")
    return df.select(
        F.col("trade_date").alias("file_date"),
        "order_id",
        kind.alias("security_type"),
        "currency",
        F.col("name").alias("description"),
        map_lookup(FUND_SIDES, F.col("side")).alias("side"),
        F.lit("Bloomberg Ticker").alias("id_source"),
        F.col("bb_code").alias("security_id"),
        F.col("filled").alias("fill_qty"),
        F.col("avg_price_local").alias("fill_price"),
        F.date_format("trade_date", "yyyyMMdd").alias("trade_date"),
        F.date_format("settle_date", "yyyyMMdd").alias("settle_date"),
        "exec_broker",
        F.col("prime_broker").alias("clearing_agent"),
        F.col("fx").alias("fx_rate"),
        F.col("commission_amt").alias("commission"),
        F.col("fee").alias("expenses"),
        F.when(is_swap | F.col("currency").isNull(), "USD").otherwise(F.col("currency")).alias("settle_currency"),
        F.col("account").alias("fund"),
    )


# --- all files -----------------------------------------------------------------------


def _fills(t: Tables) -> DataFrame:
    return trades_with_orders(t.blotter_snapshots, t.security_master, t.fx_daily).where("filled > 0")


def _confirmed(fills: DataFrame, t: Tables) -> DataFrame:
    """Fills with costs and order numbers, and the settlement dates booked with the prime brokers where there are any."""
    return with_confirmed_settlement(booking_rows(fills, t.fee_schedule, t.holidays), t.cash_tickets, t.security_master)


def all_lines(t: Tables) -> dict[str, DataFrame]:
    """Lines of every layout, from one reading of the blotter."""
    fills = _fills(t)
    confirmed = materialize(_confirmed(fills, t))
    return {
        "booking": booking_lines(with_settlement(fills, t.holidays), t.manual_tickets, t.security_master),
        "physical": physical_trades_from(confirmed),
        "swap": swap_lines(confirmed),
        "fund": fund_lines(fills, t.manual_tickets, t),
    }


def export_booking_files(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return booking_lines(with_settlement(_fills(t), t.holidays), t.manual_tickets, t.security_master)


def export_swap_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return swap_lines(_confirmed(_fills(t), t))


def export_fund_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fund_lines(_fills(t), t.manual_tickets, t)


def write_lines(lines: DataFrame, path: str, labels: dict[str, str], by: list[str]) -> None:
    """Write one CSV per value of ``by`` with the layout's labels. A rerun replaces the files of its dates and adds none."""
    labelled = lines.select(*by, *(F.col(c).alias(label) for c, label in labels.items()))
    write_partitioned_csv(labelled, path, by, list(labels.values()), header=True, order=[F.col(f"`{next(iter(labels.values()))}`")])


def write_trade_files(lines: dict[str, DataFrame], path: str) -> None:
    """Write all lines of :func:`all_lines`, each layout to a folder of its name."""
    write_lines(lines["booking"], f"{path}/booking", BOOKING_FILE, ["file_date", "file_account"])
    write_lines(lines["swap"], f"{path}/swap", SWAP_FILE, ["file_date"])
    write_lines(lines["fund"], f"{path}/fund", FUND_FILE, ["file_date"])
    write_physical_trades(lines["physical"], f"{path}/physical")


def describe_files(lines: dict[str, DataFrame]) -> DataFrame:
    """One row per file with lines: its layout, date, account (booking files only) and columns, and the lines' number, quantity, value and missing settlement dates."""

    def summary(layout: str, columns: int, account: Column, quantity: str, price: str) -> DataFrame:
        value = F.col(quantity).cast("double") * F.col(price)
        return (
            lines[layout]
            .groupBy("file_date", account.alias("account"))
            .agg(
                F.count("*").alias("lines"),
                F.sum(F.col(quantity).cast("double")).alias("quantity"),
                F.sum(value).alias("gross"),
                F.count_if(F.col("settle_date").isNull()).alias("no_settle_date"),
            )
            .select(F.lit(layout).alias("layout"), "file_date", "account", F.lit(columns).alias("columns"), "lines", "quantity", "gross", "no_settle_date")
        )

    none = F.lit(None).cast("string")
    return (
        summary("booking", len(BOOKING_FILE), F.col("file_account"), "amount", "price")
        .unionByName(summary("physical", PHYSICAL_FILE_COLUMNS, none, "quantity", "price"))
        .unionByName(summary("swap", len(SWAP_FILE), none, "quantity", "price"))
        .unionByName(summary("fund", len(FUND_FILE), none, "fill_qty", "fill_price"))
    )


def trade_file_layouts(spark: SparkSession, base: str) -> DataFrame:
    """What the trade files of every date hold."""
    return describe_files(all_lines(Tables(spark, base)))
