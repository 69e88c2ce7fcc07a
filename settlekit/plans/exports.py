"""Outbound trade files: physical trades of a prime broker, order load and intraday fills; see also :mod:`settlekit.plans.trade_files`.

Every layout is one ``select`` over the allocated trades joined with costs
and settlement dates; files are written per key with the DataFrame writer
(one folder per key), never assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.codes import settlement_country, settlement_lag
from settlekit.functions.identifiers import blank_to_null, map_lookup
from settlekit.operators.lookup import lookup, master_by_bb_code
from settlekit.operators.sinks import envelope_lines, write_partitioned_csv, write_text_files
from settlekit.plans.calendars import settlement_dates_for
from settlekit.plans.trades import trades_with_orders, with_costs, with_order_numbers
from settlekit.sources.tables import Tables

# Side codes -> words of the intraday fills layout.
FILL_TRANSACTION_TYPES = {"B": "Buy", "S": "Sell", "C": "BuyToCover", "H": "SellShort"}
# Side codes -> the physical-trade file's side codes.
PHYSICAL_SIDES = {"B": "BY", "S": "SL", "H": "SS", "C": "CS"}
# Accounts sent to the outside fills system, and that system's account id.
INTRADAY_ACCOUNTS = ["KTF_QNT", "KTF_EVT"]
INTRADAY_ACCOUNT_ID = "000001"


def _trades(t: Tables) -> DataFrame:
    return trades_with_orders(t.blotter_snapshots, t.security_master, t.fx_daily)


def with_settlement(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``settle_date`` (lag-th open day of the listing country after the trade date)."""
    probes = (
        trades.select("trade_date", "country_exchange")
        .distinct()
        .withColumn("cal_country", settlement_country(F.col("country_exchange")))
        .withColumn("lag", settlement_lag(F.col("country_exchange")))
    )
    dates = settlement_dates_for(probes, holidays).withColumnRenamed("emsx_date", "trade_date").drop("lag")
    return trades.join(dates, ["trade_date", "country_exchange"], "left")


def _prime_group(c: Column) -> Column:
    """Prime brokers under one name: both GS entities, and the others without their ``-PT`` desks."""
    return F.when(c.isin("GSI", "GSCO"), F.lit("GS")).otherwise(F.regexp_replace(c, r"^(BOAML|CS|UBS|JPM|MS)-PT$", "$1"))


def with_confirmed_settlement(trades: DataFrame, tickets: DataFrame, master: DataFrame) -> DataFrame:
    """Let a settlement date that is already booked with the prime broker replace the computed one.

    ``trades`` carry the computed ``settle_date``. Adds ``computed_date`` and ``confirmed_date``: the
    earliest settle date of the ledger's opening trades of that day, prime and parent security, for any account.
    """
    parents = master_by_bb_code(master, "sedol_hist_0")
    booked = lookup(tickets.where(F.col("event") == "open trade"), parents, F.col("bb_code"), "_t")
    key = ["trade_date", "_prime", "_parent"]
    booked = (
        booked.select(
            F.col("date_trade_entry").alias("trade_date"),
            _prime_group(F.col("prime")).alias("_prime"),
            F.col("_t_sedol_hist_0").alias("_parent"),
            "date_settle",
        )
        .groupBy(*key)
        .agg(F.min("date_settle").alias("confirmed_date"))
    )
    keyed = lookup(trades, parents, F.col("bb_code"), "_t").withColumnRenamed("_t_sedol_hist_0", "_parent")
    return (
        keyed.withColumn("_prime", _prime_group(F.col("prime_broker")))
        .join(booked, key, "left")
        .withColumn("computed_date", F.col("settle_date"))
        .withColumn("settle_date", F.coalesce("confirmed_date", "computed_date"))
        .drop("_prime", "_parent")
    )


def confirmed_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Settlement date of every filled trade: the one booked with the prime broker, else the computed one."""
    t = Tables(spark, base)
    filled = with_settlement(_trades(t).where(F.col("filled") > 0), t.holidays)
    return with_confirmed_settlement(filled, t.cash_tickets, t.security_master).select(
        "trade_date", "emsx_sequence", "position", "computed_date", "confirmed_date", "settle_date"
    )


def trader(c: Column) -> Column:
    """Trader code: the fourth field of a piped routing note."""
    return blank_to_null(F.get(F.split(c, r"\|"), 3))


# --- fixed layouts -----------------------------------------------------------------

INTRADAY_COLUMNS = [
    "emsx_sequence",
    "position",
    "trade_date",
    "account_id",
    "counterparty_code",
    "transaction_type",
    "identifier",
    "identifier_type",
    "quantity",
    "trade_ccy",
    "trade_price",
    "settle_ccy",
    "trs_id",
]


def intraday_fills_from(trades: DataFrame, accounts: list[str], account_id: str) -> DataFrame:
    """The day's trades of ``accounts`` in the 11-column fills layout (plus row keys)."""
    swap = F.col("swap") == "Y"
    return trades.where(F.col("account").isin(accounts)).select(
        "emsx_sequence",
        "position",
        F.date_format("trade_date", "MM/dd/yy").alias("trade_date"),
        F.lit(account_id).alias("account_id"),
        F.lit("Internal").alias("counterparty_code"),
        map_lookup(FILL_TRANSACTION_TYPES, F.col("side")).alias("transaction_type"),
        F.col("emsx_ticker").alias("identifier"),
        F.lit("Bloomberg Yellow").alias("identifier_type"),
        F.col("shares").alias("quantity"),
        F.col("currency").alias("trade_ccy"),
        F.col("avg_price_local").alias("trade_price"),
        F.when(swap, F.lit("USD")).otherwise(F.col("currency")).alias("settle_ccy"),
        F.when(swap, F.col("emsx_ts_ordnum").cast("string")).otherwise(F.lit("")).alias("trs_id"),
    )


def export_intraday_fills(spark: SparkSession, base: str) -> DataFrame:
    return intraday_fills_from(_trades(Tables(spark, base)), INTRADAY_ACCOUNTS, INTRADAY_ACCOUNT_ID)


def write_intraday_fills(fills: DataFrame, path: str) -> None:
    """One CSV with header per trade date."""
    write_partitioned_csv(
        fills.withColumn("file_date", F.regexp_replace("trade_date", "/", "")),
        path,
        ["file_date"],
        INTRADAY_COLUMNS[2:],
        header=True,
        order=[F.col("emsx_sequence"), F.col("position")],
    )


ORDER_LOAD_COLUMNS = [
    "bb_code_traded",
    "exec_broker",
    "account",
    "side",
    "trade_shares",
    "price",
    "prime_broker",
    "strategy",
    "cfd_flag",
    "order_type",
    "limit_price",
    "emsx_notes",
    "tif",
    "algo",
    "parameters",
]


def order_load_from(trades: DataFrame) -> DataFrame:
    """Filled trades in the headerless 15-column order-load layout (plus date and row keys)."""
    physical_gs = (F.col("prime_broker") == "GS") & (F.col("swap") == "N") & ~F.col("emsx_ticker").contains("=")
    return trades.where(F.col("filled") > 0).select(
        "trade_date",
        F.col("emsx_ticker").alias("bb_code_traded"),
        "exec_broker",
        "account",
        "side",
        F.col("filled").alias("trade_shares"),
        F.col("avg_price_local").alias("price"),
        F.when(physical_gs, F.lit("GSI")).otherwise(F.col("prime_broker")).alias("prime_broker"),
        F.replace(F.col("prime_broker"), F.lit("GSI"), F.lit("GS")).alias("strategy"),
        F.col("swap").alias("cfd_flag"),
        F.lit("MKT").alias("order_type"),
        F.lit(None).cast("double").alias("limit_price"),
        "emsx_notes",
        F.lit("DAY").alias("tif"),
        F.lit(None).cast("string").alias("algo"),
        F.lit(None).cast("string").alias("parameters"),
        "emsx_sequence",
        "position",
    )


def export_order_load(spark: SparkSession, base: str) -> DataFrame:
    return order_load_from(_trades(Tables(spark, base)))


def write_order_load(rows: DataFrame, path: str) -> None:
    """One headerless CSV per trade date and account, columns in layout order."""
    write_partitioned_csv(
        rows, path, ["trade_date", "account"], ORDER_LOAD_COLUMNS,
        header=False, order=[F.col("emsx_sequence"), F.col("position")],
    )


# --- prime-broker layout ------------------------------------------------

def booking_rows(trades: DataFrame, fees: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filled trades with settlement date, costs, order number and trader."""
    filled = trades.where(F.col("filled") > 0)
    df = with_order_numbers(with_settlement(with_costs(filled, fees), holidays))
    return df.withColumn("commission", F.col("commission_amt")).withColumn(
        "trader", trader(F.col("emsx_custom_note2"))
    )


PHYSICAL_PRIME = "BOAML"


def physical_trades_from(rows: DataFrame, prime: str = PHYSICAL_PRIME) -> DataFrame:
    """One prime broker's physical trades in its 39-column layout."""
    df = rows.where((F.col("prime_broker") == prime) & (F.col("swap") == "N"))
    cols = [
        F.lit("D").alias("record_type"),
        F.lit("NEW").alias("transaction_status"),
        F.col("order_number").alias("client_reference"),
        F.col("account").alias("account"),
        F.col("account").alias("fund"),
        map_lookup(PHYSICAL_SIDES, F.col("side")).alias("side"),
        F.date_format("trade_date", "yyyyMMdd").alias("trade_date"),
        F.date_format("settle_date", "yyyyMMdd").alias("settle_date"),
        F.col("sedol").alias("sedol"),
        F.col("isin").alias("isin"),
        F.col("bb_code").alias("ticker"),
        F.lit("SEDOL").alias("security_id_type"),
        F.col("sedol").alias("security_id"),
        F.col("country_exchange").alias("market"),
        F.col("filled").alias("quantity"),
        F.col("avg_price_local").alias("price"),
        F.col("currency").alias("trade_currency"),
        F.col("currency").alias("settle_currency"),
        F.col("principal_local").alias("gross_amount"),
        F.col("commission").alias("commission"),
        F.lit("A").alias("commission_type"),
        F.col("fee").alias("fees"),
        F.lit(0.0).alias("tax"),
        F.lit(0.0).alias("accrued_interest"),
        F.col("net_local").alias("net_amount"),
        F.col("fx").alias("fx_rate"),
        F.col("principal_usd").alias("gross_amount_usd"),
        F.col("exec_broker").alias("executing_broker"),
        F.col("prime_broker").alias("clearing_broker"),
        F.lit("DVP").alias("settlement_type"),
        F.lit("N").alias("short_exempt"),
        F.col("trader").alias("trader"),
        F.col("emsx_sequence").cast("string").alias("order_id"),
        F.col("position").cast("string").alias("allocation_id"),
        F.col("multiplier").alias("multiplier"),
        F.col("lot_size").alias("lot_size"),
        F.col("bb_code").alias("security_name"),
        F.lit("EQ").alias("asset_class"),
        F.lit("").alias("comments"),
    ]
    return df.select(F.col("trade_date").alias("file_date"), "emsx_sequence", "position", *cols)


def export_physical_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rows = booking_rows(_trades(t), t.fee_schedule, t.holidays)
    return physical_trades_from(with_confirmed_settlement(rows, t.cash_tickets, t.security_master))


def write_physical_trades(rows: DataFrame, path: str, client: str = "KTF") -> None:
    """Pipe-delimited file per trade date with a header record and a trailer holding the row count."""
    body = rows.drop("emsx_sequence", "position")
    header = F.concat_ws("|", F.lit("H"), F.lit(client), F.date_format("file_date", "yyyyMMdd"))
    trailer = F.concat_ws("|", F.lit("T"), F.col("_n").cast("string"))
    write_text_files(envelope_lines(body, ["file_date"], header, trailer), path, ["file_date"])
