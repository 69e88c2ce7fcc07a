"""Trades booked by hand and events booked more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import MONEY
from settlekit.sources.tables import Tables


def is_currency_ticker(bb_code: Column) -> Column:
    return bb_code.rlike(r"(?i)(^|\s)curncy$")


def normalize_tickets_from(tickets: DataFrame) -> DataFrame:
    """Booking line of every manual ticket.

    Texts lose line ends and outer white space. Currency tickets have an empty ticker and their quantity as net amount; for others it is quantity times
    price, without contract multipliers.
    """
    clean = lambda c: F.regexp_replace(F.regexp_replace(c, r"[\r\n]", ""), r"^\s+|\s+$", "")
    t = tickets.withColumns({c: clean(F.col(c)) for c, kind in tickets.dtypes if kind == "string"})
    ticker, value = F.regexp_replace("bb_code", r"(?i)\s+equity$", ""), F.col("quantity") * F.col("price")
    currency = is_currency_ticker(F.col("bb_code"))
    return t.select(
        "ticket_id",
        F.col("date").alias("trade_date"),
        "settle_date",
        F.col("portfolio").alias("account"),
        "cfd",
        F.when(currency, "").otherwise(ticker).alias("ticker"),
        F.coalesce("long_desc", F.lit("")).alias("long_desc"),
        F.col("action").alias("side"),
        "quantity",
        "price",
        "broker",
        "prime_broker",
        "type",
        F.when(currency, F.col("quantity")).otherwise(value).alias("net_amount"),
        value.alias("settle_amount"),
        F.coalesce("short_notes", F.lit("")).alias("short_notes"),
        "trader",
        F.concat(F.lit("ticket-ts"), F.col("stamp").cast("string")).alias("notes"),
        F.concat("portfolio", F.lit(":"), F.col("quantity").cast("long").cast("string")).alias("allocation"),
    )


def normalize_tickets(spark: SparkSession, base: str) -> DataFrame:
    return normalize_tickets_from(Tables(spark, base).manual_tickets)


def double_bookings_from(tickets: DataFrame) -> DataFrame:
    """Ledger events with several tickets that differ in id and booking date only, and the cash counted too often."""
    event = [c for c in tickets.columns if c not in ("ticket_id", "date")]
    groups = tickets.groupBy(*event).agg(F.min("ticket_id").alias("first_ticket_id"), F.count("*").alias("tickets")).where("tickets > 1")
    cash = F.col("cash_local") + F.coalesce("accrued_fin", F.lit(0))
    overstated = ((F.col("tickets") - 1) * cash).cast(MONEY)
    return groups.select("first_ticket_id", "tickets", "prime", "date_settle", "bb_code", "event", "currency", overstated.alias("overstated"))


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    return double_bookings_from(Tables(spark, base).cash_tickets)
