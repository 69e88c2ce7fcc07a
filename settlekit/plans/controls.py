"""Controls over all sources at once: is a day clean, and who is wrong when positions differ.

The checks of single reports and positions lie in the other modules. Here their results are counted or summed
per key in one grouped pass, however many sources take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import MONEY
from settlekit.operators.lookup import lookup, master_by_sedol6
from settlekit.operators.reconcile import MATCHED, align_sums
from settlekit.plans.cash import reconcile_dividends_from, reconcile_unwinds_from, resolved_cashflows
from settlekit.plans.holdings import normalized_lines, reconcile_positions_from
from settlekit.plans.intake import latest_report_file_from
from settlekit.plans.valuation import admin_equities, admin_swaps
from settlekit.sources.tables import Tables

PHYSICAL, SWAP = "physical", "swap"


# --- is the day clean? ---------------------------------------------------------------

COUNTS = ["missing_reports", "position_breaks", "unwind_breaks", "dividend_breaks"]


def daily_control_report_from(
    reports: DataFrame, positions: DataFrame, unwinds: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Open points per date and prime broker, over every pair that any of the four checks knows.

    ``reports`` are the expected report files, the others the results of the position, unwind and dividend
    reconciliations. Everything that isn't matched counts, lines that only one side has included. ``cash_diff`` adds
    up the size of the cash differences, so that opposite ones don't cancel out. Rows without a date are left out.
    """
    is_open = F.col("status") != MATCHED
    count = lambda condition, name: condition.cast("long").alias(name)
    size = F.when(is_open, F.abs("diff")).alias("cash_diff")
    settled = F.col("settle_date").alias("date")
    found = align_sums(
        ["date", "prime"],
        reports.select(
            F.col("report_date").alias("date"),
            F.col("broker").alias("prime"),
            count(F.col("status") == "missing", "missing_reports"),
        ),
        positions.select("date", "prime", count(is_open, "position_breaks")),
        unwinds.select(settled, "prime", count(is_open, "unwind_breaks"), size),
        dividends.select(settled, "prime", count(is_open, "dividend_breaks"), size),
    ).where(F.col("date").isNotNull())
    counted = found.select(
        "date",
        "prime",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce("cash_diff", F.lit(0)).cast(MONEY).alias("cash_diff"),
    )
    return counted.withColumn("clean", sum((F.col(c) for c in COUNTS), F.lit(0)) == 0)


def daily_control_report(spark: SparkSession, base: str) -> DataFrame:
    """Is the day clean? Missing reports and open breaks per date and prime broker."""
    t = Tables(spark, base)
    resolved = resolved_cashflows(t.broker_cashflows, t.security_master)
    return daily_control_report_from(
        latest_report_file_from(t.inbound_files),
        reconcile_positions_from(t.position_lines, t.internal_lots, t.security_master),
        reconcile_unwinds_from(t.cash_tickets, t.broker_cashflows, t.security_master, resolved),
        reconcile_dividends_from(t.cash_tickets, t.broker_cashflows, t.security_master, resolved),
    )


# --- three sets of books ---------------------------------------------------------------


def _kind(is_physical: Column) -> Column:
    return F.when(is_physical, F.lit(PHYSICAL)).otherwise(F.lit(SWAP)).alias("kind")


def broker_positions(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Position lines of the prime brokers with the master's ticker for their SEDOL, else the line's own."""
    named = lookup(normalized_lines(lines), master_by_sedol6(master, "bb_code"), F.substring("sedol", 1, 6), "_m")
    return named.select(
        "date",
        "prime",
        F.coalesce("_m_bb_code", "bb_code").alias("ticker"),
        _kind(F.col("on_swap") == "PHYSICAL"),
        F.coalesce("sedol", "isin", "ric").alias("reported_id"),
        "quantity",
    )


def admin_positions(valuations: DataFrame, master: DataFrame) -> DataFrame:
    """Swap and listed-equity positions of the fund administrator, whose sheets are named after prime brokers."""
    columns = ["valuation_date", "sheet", "bb_code", "asset_type", "investment", "contracts"]
    swaps, equities = admin_swaps(valuations, master), admin_equities(valuations, master)
    return swaps.select(*columns).unionByName(equities.select(*columns)).select(
        F.col("valuation_date").alias("date"),
        F.col("sheet").alias("prime"),
        F.col("bb_code").alias("ticker"),
        _kind(F.col("asset_type") == "EQYLST"),
        F.col("investment").alias("reported_id"),
        F.col("contracts").alias("quantity"),
    )


def odd_one_out(broker: Column, books: Column, admin: Column) -> Column:
    """Which of three quantities differs from the other two: its name, ``none`` or ``all``. A null counts as 0."""
    broker, books, admin = (F.coalesce(c, F.lit(0.0)) for c in (broker, books, admin))
    return (
        F.when((broker == books) & (books == admin), F.lit("none"))
        .when(books == admin, F.lit("broker"))
        .when(broker == admin, F.lit("books"))
        .when(broker == books, F.lit("admin"))
        .otherwise(F.lit("all"))
    )


def three_way_positions_from(
    lines: DataFrame, lots: DataFrame, valuations: DataFrame, master: DataFrame
) -> DataFrame:
    """Positions of broker, own books and administrator on every valuation date, all accounts together.

    One row per date, prime broker, ticker and kind (``physical`` or ``swap``) that any of the three holds. Positions
    without a ticker are left out; :func:`positions_without_ticker_from` lists them.
    """
    dates = valuations.select(F.col("valuation_date").alias("date")).distinct()
    key = ["date", "prime", "ticker", "kind"]
    books = lots.select(
        "date", "prime", F.col("bb_code").alias("ticker"), _kind(F.col("on_swap") == "PHYSICAL"), "quantity_adj"
    )
    found = align_sums(
        key,
        broker_positions(lines, master).join(dates, "date", "left_semi").select(*key, F.col("quantity").alias("broker_qty")),
        books.join(dates, "date", "left_semi").select(*key, F.col("quantity_adj").alias("books_qty")),
        admin_positions(valuations, master).select(*key, F.col("quantity").alias("admin_qty")),
    ).where("date IS NOT NULL AND ticker IS NOT NULL")
    sides = ["broker_qty", "books_qty", "admin_qty"]
    rounded = found.select(*key, *[F.round(F.col(c).cast("double"), 3).alias(c) for c in sides])
    return rounded.withColumn("odd_one", odd_one_out(*[F.col(c) for c in sides]))


def three_way_positions(spark: SparkSession, base: str) -> DataFrame:
    """Do prime broker, own books and administrator hold the same, and if not, which is the odd one out?"""
    t = Tables(spark, base)
    return three_way_positions_from(t.position_lines, t.internal_lots, t.admin_valuations, t.security_master)


def positions_without_ticker_from(lines: DataFrame, valuations: DataFrame, master: DataFrame) -> DataFrame:
    """Broker and administrator positions on valuation dates that map to no ticker, so that nobody compares them."""
    dates = valuations.select(F.col("valuation_date").alias("date")).distinct()
    broker = broker_positions(lines, master).join(dates, "date", "left_semi").withColumn("side", F.lit("broker"))
    admin = admin_positions(valuations, master).withColumn("side", F.lit("admin"))
    unknown = broker.unionByName(admin).where(F.col("ticker").isNull())
    return unknown.groupBy("date", "prime", "side", "kind", "reported_id").agg(
        F.count(F.lit(1)).alias("positions"), F.round(F.sum("quantity"), 3).alias("quantity")
    )


def positions_without_ticker(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return positions_without_ticker_from(t.position_lines, t.admin_valuations, t.security_master)
