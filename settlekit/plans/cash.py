"""Cash reconciliation: broker cash-flow reports against the internal ledger.

Broker reports arrive as text cells (``broker_cashflows``); they are parsed
with built-in expressions, resolved to tickers through unique-key lookups on
the security master, summed per key and matched with the internal
``cash_tickets`` in one grouped pass per reconciliation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.amounts import MONEY, amount_ok, parse_decimal
from settlekit.functions.dates import (
    add_weekdays,
    is_month_end,
    parse_report_date,
    previous_month_label,
)
from settlekit.functions.identifiers import blank_to_null, extract_sedol, strip_equity
from settlekit.operators.lookup import lookup, master_by_ric, master_by_sedol6
from settlekit.operators.reconcile import reconcile_amounts
from settlekit.sources.tables import Tables

CANCELLED_WORDS = ["cancelled", "cncelled"]
# Brokers whose two-digit-year slash dates are month first.
MONTH_FIRST_BROKERS = ["UBS"]

THRESHOLD = 10


def _word(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def not_cancelled() -> Column:
    return ~_word("status_cell").isin(CANCELLED_WORDS)


def month_first() -> Column:
    return F.col("broker").isin(MONTH_FIRST_BROKERS)


# --- cell cleaning ---------------------------------------------------------------


def clean_amounts_from(cashflows: DataFrame) -> DataFrame:
    """Amount and financing cells as decimals, with an ``ok`` flag for bad cells."""
    return cashflows.select(
        "src_file",
        "line_no",
        parse_decimal(F.col("amount_cell")).alias("amount"),
        parse_decimal(F.col("financing_cell")).alias("financing"),
        (amount_ok(F.col("amount_cell")) & amount_ok(F.col("financing_cell"))).alias("ok"),
    )


def clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    return clean_amounts_from(Tables(spark, base).broker_cashflows)


def clean_dates_from(cashflows: DataFrame) -> DataFrame:
    """Trade and settle date cells as dates, whatever their written form."""
    return cashflows.select(
        "src_file",
        "line_no",
        parse_report_date(F.col("trade_date_cell"), month_first()).alias("trade_date"),
        parse_report_date(F.col("settle_date_cell"), month_first()).alias("settle_date"),
    )


def clean_dates(spark: SparkSession, base: str) -> DataFrame:
    return clean_dates_from(Tables(spark, base).broker_cashflows)


def extract_sedols_from(cashflows: DataFrame) -> DataFrame:
    """SEDOL found in each non-null description cell."""
    return cashflows.where(F.col("description_cell").isNotNull()).select(
        "src_file", "line_no", extract_sedol(F.col("description_cell")).alias("sedol")
    )


def extract_sedols(spark: SparkSession, base: str) -> DataFrame:
    return extract_sedols_from(Tables(spark, base).broker_cashflows)


# --- broker side -------------------------------------------------------------------


def resolve_cashflow_tickers(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``bb_code``, ``ric`` and ``sedol`` to broker cash-flow lines.

    ``bb_code``: the ticker cell without ``Equity``; else the master ticker of
    the RIC cell; else that of the SEDOL in the description; several master
    rows resolve to the smallest SEDOL.
    """
    df = lines.withColumn("ric", blank_to_null(F.col("ric_cell"))).withColumn(
        "sedol", F.when(F.col("description_cell").isNotNull(), extract_sedol(F.col("description_cell")))
    )
    df = lookup(df, master_by_ric(master, "bb_code"), F.col("ric"), "r")
    df = lookup(df, master_by_sedol6(master, "bb_code"), F.col("sedol"), "s")
    return df.withColumn(
        "bb_code", F.coalesce(strip_equity(F.col("ticker_cell")), F.col("r_bb_code"), F.col("s_bb_code"))
    ).drop("r_bb_code", "s_bb_code")


def parsed_cashflows(cashflows: DataFrame) -> DataFrame:
    """Cash-flow lines with amounts and dates parsed (one projection)."""
    return cashflows.select(
        "*",
        parse_decimal(F.col("amount_cell")).alias("amount"),
        parse_decimal(F.col("financing_cell")).alias("financing"),
        parse_report_date(F.col("trade_date_cell"), month_first()).alias("trade_date"),
        parse_report_date(F.col("settle_date_cell"), month_first()).alias("settle_date"),
        _word("event_cell").alias("_event"),
        _word("status_cell").alias("_status"),
        _word("level_cell").alias("_level"),
    )


def resolved_cashflows(cashflows: DataFrame, master: DataFrame) -> DataFrame:
    """Parsed lines of the events the reconciliations use, with tickers resolved, written once.

    The unwind, dividend and reset branches of a report all read this one
    checkpointed result instead of parsing the reports three times.
    """
    from settlekit.session import materialize

    events = cashflows.where(
        _word("event_cell").isin("unwind", "close", "dividend", "reset", "financing payment")
    )
    return materialize(resolve_cashflow_tickers(parsed_cashflows(events), master))


def unwind_lines(resolved: DataFrame) -> DataFrame:
    """Unwind and close lines at trade level (or without a level), not cancelled."""
    return resolved.where(
        F.col("_event").isin("unwind", "close")
        & (F.col("level_cell").isNull() | (F.col("_level") == "trade"))
        & ~F.col("_status").isin(CANCELLED_WORDS)
    )


def dividend_lines(resolved: DataFrame) -> DataFrame:
    """Settled USD dividend lines; JPM only at trade level and SETTLED."""
    return resolved.where(
        (F.col("_event") == "dividend")
        & (F.upper(F.trim("pay_ccy_cell")) == "USD")
        & ~F.col("_status").isin(CANCELLED_WORDS)
        & ((F.col("broker") != "JPM") | ((F.col("_level") == "trade") & (F.col("_status") == "settled")))
    )


def broker_unwind_cashflows_from(cashflows: DataFrame, master: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Swap unwind flows as reported, one row per report line, repeats kept."""
    if resolved is None:
        lines = cashflows.where(_word("event_cell").isin("unwind", "close"))
        resolved = resolve_cashflow_tickers(parsed_cashflows(lines), master)
    return unwind_lines(resolved).select(
        "src_file", "line_no", "broker", "bb_code", "trade_date", "settle_date", "amount"
    )


def broker_unwind_cashflows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return broker_unwind_cashflows_from(t.broker_cashflows, t.security_master)


def broker_dividends_from(cashflows: DataFrame, master: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Settled USD cash dividends, one row per report line."""
    if resolved is None:
        lines = cashflows.where(_word("event_cell") == "dividend")
        resolved = resolve_cashflow_tickers(parsed_cashflows(lines), master)
    return dividend_lines(resolved).select("src_file", "line_no", "broker", "bb_code", "settle_date", "amount")


def broker_dividends(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return broker_dividends_from(t.broker_cashflows, t.security_master)


def unmapped_identifiers_from(cashflows: DataFrame, master: DataFrame) -> DataFrame:
    """Broker securities that resolve to no ticker, with line count and amount."""
    lines = cashflows.where(_word("event_cell").isin("unwind", "close", "dividend"))
    df = resolve_cashflow_tickers(lines.select("*", parse_decimal(F.col("amount_cell")).alias("amount")), master)
    return (
        df.where(F.col("bb_code").isNull())
        .groupBy("broker", "ric", "sedol")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("amount"))
    )


def unmapped_identifiers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unmapped_identifiers_from(t.broker_cashflows, t.security_master)


def require_all_mapped(unmapped: DataFrame) -> None:
    """Strict mode: fail the run when any broker security is unmapped."""
    first = unmapped.limit(5).collect()
    if first:
        raise ValueError(f"unmapped broker securities, e.g. {[r.asDict() for r in first]}")


# --- reconciliations ---------------------------------------------------------------


def internal_unwinds(tickets: DataFrame) -> DataFrame:
    """Internal swap closes: financing plus cash per ticket, null terms skipped."""
    return tickets.where((F.col("event") == "close trade") & (F.col("on_swap") == "SWAP")).select(
        "prime",
        F.col("date_settle").alias("settle_date"),
        "bb_code",
        F.col("date_trade_entry").alias("trade_date"),
        (F.coalesce("cash_local", F.lit(0)) + F.coalesce("accrued_fin", F.lit(0))).alias("internal_amount"),
    )


UNWIND_KEYS = ["prime", "settle_date", "bb_code", "trade_date"]


def reconcile_unwinds_from(
    tickets: DataFrame, cashflows: DataFrame, master: DataFrame, resolved: DataFrame | None = None
) -> DataFrame:
    """Internal swap closes against broker unwinds per (prime, settle date, ticker, trade date)."""
    broker = broker_unwind_cashflows_from(cashflows, master, resolved).select(
        F.col("broker").alias("prime"), "settle_date", "bb_code", "trade_date", F.col("amount").alias("broker_amount")
    )
    return reconcile_amounts(internal_unwinds(tickets), broker, UNWIND_KEYS, threshold=THRESHOLD)


def reconcile_unwinds(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_unwinds_from(t.cash_tickets, t.broker_cashflows, t.security_master)


DIVIDEND_KEYS = ["prime", "settle_date", "bb_code"]


def reconcile_dividends_from(
    tickets: DataFrame, cashflows: DataFrame, master: DataFrame, resolved: DataFrame | None = None
) -> DataFrame:
    """Internal USD cash dividends against broker dividend payments."""
    internal = tickets.where((F.col("event") == "cash dividend") & (F.col("currency") == "USD")).select(
        "prime",
        F.col("date_settle").alias("settle_date"),
        "bb_code",
        F.col("cash_local").alias("internal_amount"),
        "ticket_id",
        "date_trade_entry",
    )
    broker = broker_dividends_from(cashflows, master, resolved).select(
        F.col("broker").alias("prime"), "settle_date", "bb_code", F.col("amount").alias("broker_amount")
    )
    out = reconcile_amounts(
        internal,
        broker,
        DIVIDEND_KEYS,
        threshold=THRESHOLD,
        extra_aggs=[F.min_by("date_trade_entry", "ticket_id").alias("ex_date")],
    )
    return out.select(*DIVIDEND_KEYS, "ex_date", "internal_amount", "broker_amount", "diff", "status")


def reconcile_dividends(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_dividends_from(t.cash_tickets, t.broker_cashflows, t.security_master)


def _cents(c: Column) -> Column:
    return F.bround(F.coalesce(c, F.lit(0)), 2).cast("decimal(28,2)")


def break_totals_from(unwinds: DataFrame) -> DataFrame:
    """Per (prime, settle date): diff totals of matched rows, breaks and all rows."""
    return unwinds.groupBy("prime", "settle_date").agg(
        _cents(F.sum(F.when(F.col("status") == "matched", F.col("diff")))).alias("matched_total"),
        _cents(F.sum(F.when(F.col("status") == "break", F.col("diff")))).alias("break_total"),
        _cents(F.sum("diff")).alias("all_total"),
    )


def break_totals(spark: SparkSession, base: str) -> DataFrame:
    return break_totals_from(reconcile_unwinds(spark, base))


def reset_financing_from(cashflows: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Swap reset interest per broker and settle date, labelled with the previous month."""
    df = (parsed if parsed is not None else parsed_cashflows(cashflows)).where(~F.col("_status").isin(CANCELLED_WORDS))
    ev = F.col("_event")
    broker = F.col("broker")
    value = (
        F.when((broker == "GS") & (ev == "financing payment") & is_month_end(F.col("settle_date")), F.col("amount"))
        .when((broker == "BOAML") & (ev == "reset"), F.col("amount"))
        .when((broker == "JPM") & (ev == "reset") & (F.col("_status") == "unsettled"), F.col("amount"))
        .when((broker == "MS") & (ev == "reset"), F.col("financing"))
    )
    counted = (
        ((broker == "GS") & (ev == "financing payment") & F.coalesce(is_month_end(F.col("settle_date")), F.lit(False)))
        | ((broker == "BOAML") & (ev == "reset"))
        | ((broker == "JPM") & (ev == "reset") & (F.col("_status") == "unsettled"))
        | ((broker == "MS") & (ev == "reset"))
    )
    return (
        df.where(counted)
        .groupBy("broker", "settle_date")
        .agg(F.sum(value).cast(MONEY).alias("interest"))
        .withColumn("month_label", previous_month_label(F.col("settle_date")))
    )


def reset_financing(spark: SparkSession, base: str) -> DataFrame:
    return reset_financing_from(Tables(spark, base).broker_cashflows)


REPORT_COLUMNS = [
    "prime",
    "settle_date",
    "seq",
    "section",
    "rank",
    "label",
    "bb_code",
    "trade_date",
    "internal_amount",
    "broker_amount",
    "diff",
    "status",
]


def _ranked(df: DataFrame, section: str, order: int) -> DataFrame:
    w = Window.partitionBy("prime", "settle_date").orderBy(
        F.abs("diff").desc_nulls_last(), F.col("bb_code").asc_nulls_last(), F.col("trade_date").asc_nulls_last()
    )
    return df.select(
        "prime",
        "settle_date",
        F.lit(section).alias("section"),
        F.row_number().over(w).alias("rank"),
        F.lit(None).cast("string").alias("label"),
        "bb_code",
        "trade_date",
        "internal_amount",
        "broker_amount",
        "diff",
        "status",
        F.lit(order).alias("_section_order"),
    )


def cash_break_report_from(unwinds: DataFrame, dividends: DataFrame, resets: DataFrame) -> DataFrame:
    """The daily cash break report: ranked unwind breaks, totals, reset interest, dividends.

    Totals sum unwinds only. Days with dividends alone have them too, all zero.
    """
    unwind_lines = _ranked(unwinds, "unwind", 1)
    # Section order: unwinds (1), totals (21-23), reset (30), dividends (40).
    div_lines = _ranked(dividends.withColumn("trade_date", F.lit(None).cast("date")), "dividend", 40)
    no_unwind = dividends.select("prime", "settle_date", F.lit(None).cast("string").alias("status"), F.lit(0).cast(MONEY).alias("diff"))
    totals = break_totals_from(unwinds.select("prime", "settle_date", "status", "diff").unionByName(no_unwind))
    labels = F.array(
        F.struct(F.lit("matched").alias("label"), F.col("matched_total").alias("d"), F.lit(1).alias("o")),
        F.struct(F.lit("break").alias("label"), F.col("break_total").alias("d"), F.lit(2).alias("o")),
        F.struct(F.lit("all").alias("label"), F.col("all_total").alias("d"), F.lit(3).alias("o")),
    )
    total_lines = totals.select("prime", "settle_date", F.explode(labels).alias("t")).select(
        "prime",
        "settle_date",
        F.lit("total").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        F.col("t.label").alias("label"),
        F.lit(None).cast("string").alias("bb_code"),
        F.lit(None).cast("date").alias("trade_date"),
        F.lit(None).cast(MONEY).alias("internal_amount"),
        F.lit(None).cast(MONEY).alias("broker_amount"),
        F.col("t.d").cast(MONEY).alias("diff"),
        F.lit(None).cast("string").alias("status"),
        (F.lit(20) + F.col("t.o")).alias("_section_order"),
    )
    keys = unwinds.select("prime", "settle_date").unionByName(dividends.select("prime", "settle_date")).distinct()
    reset_lines = resets.join(keys, (resets.broker.eqNullSafe(keys.prime)) & resets.settle_date.eqNullSafe(
        keys.settle_date
    ), "left_semi").select(
        F.col("broker").alias("prime"),
        "settle_date",
        F.lit("reset").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        F.col("month_label").alias("label"),
        F.lit(None).cast("string").alias("bb_code"),
        F.lit(None).cast("date").alias("trade_date"),
        F.lit(None).cast(MONEY).alias("internal_amount"),
        F.lit(None).cast(MONEY).alias("broker_amount"),
        F.col("interest").alias("diff"),
        F.lit(None).cast("string").alias("status"),
        F.lit(30).alias("_section_order"),
    )
    lines = unwind_lines.unionByName(total_lines).unionByName(reset_lines).unionByName(div_lines)
    w = Window.partitionBy("prime", "settle_date").orderBy("_section_order", F.col("rank").asc_nulls_first())
    return lines.withColumn("seq", F.row_number().over(w)).select(*REPORT_COLUMNS)


def _break_report_parts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, base)
    resolved = resolved_cashflows(t.broker_cashflows, t.security_master)
    unwinds = reconcile_unwinds_from(t.cash_tickets, t.broker_cashflows, t.security_master, resolved)
    dividends = reconcile_dividends_from(t.cash_tickets, t.broker_cashflows, t.security_master, resolved)
    return unwinds, dividends, reset_financing_from(t.broker_cashflows, resolved)


def cash_break_report(spark: SparkSession, base: str) -> DataFrame:
    return cash_break_report_from(*_break_report_parts(spark, base))


def total_lines_of_dividend_days_from(unwinds: DataFrame, dividends: DataFrame, resets: DataFrame) -> DataFrame:
    """The report's total lines of brokers and settle dates with dividends but no unwinds."""
    day = ["prime", "settle_date"]
    report = cash_break_report_from(unwinds, dividends, resets)
    with_unwinds = F.max((F.col("section") == "unwind").cast("int"))
    days = report.groupBy(*day).agg(with_unwinds.alias("u")).where("u = 0").select(F.col("prime").alias("_p"), F.col("settle_date").alias("_d"))
    lines = report.where("section = 'total'").join(days, F.col("prime").eqNullSafe(F.col("_p")) & F.col("settle_date").eqNullSafe(F.col("_d")), "left_semi")
    seq = F.array_position(F.array(*map(F.lit, ("matched", "break", "all"))), F.col("label")).cast("int")
    return lines.select(*day, seq.alias("seq"), "label", "diff")


def total_lines_of_dividend_days(spark: SparkSession, base: str) -> DataFrame:
    return total_lines_of_dividend_days_from(*_break_report_parts(spark, base))


def explain_unwind_breaks_from(unwinds: DataFrame) -> DataFrame:
    """Why each closed swap does not match, over all its settle dates: a side is missing, cash only came on another day, or the amount is wrong.

    ``unwinds`` are the rows of :func:`reconcile_unwinds`. Matched rows of a swap with breaks count in its sums. Rows without ticker or trade date are left out.
    """
    swaps = (
        unwinds.where("bb_code IS NOT NULL AND trade_date IS NOT NULL")
        .groupBy("prime", "bb_code", "trade_date")
        .agg(
            F.sum("internal_amount").cast(MONEY).alias("internal_amount"),
            F.sum("broker_amount").cast(MONEY).alias("broker_amount"),
            F.count_distinct("settle_date").alias("settle_dates"),
            F.max((F.col("status") != "matched").cast("int")).alias("broken"),
        )
        .where("broken = 1")
    )
    diff = (F.coalesce("broker_amount", F.lit(0)) - F.coalesce("internal_amount", F.lit(0))).cast(MONEY)
    cause = (
        F.when(F.col("internal_amount").isNull(), "internal missing")
        .when(F.col("broker_amount").isNull(), "broker missing")
        .when(F.abs(diff) <= THRESHOLD, "timing")
        .otherwise("amount")
    )
    return swaps.select("prime", "bb_code", "trade_date", "internal_amount", "broker_amount", diff.alias("diff"), "settle_dates", cause.alias("cause"))


def explain_unwind_breaks(spark: SparkSession, base: str) -> DataFrame:
    return explain_unwind_breaks_from(reconcile_unwinds(spark, base))


def balance_view(report: DataFrame) -> DataFrame:
    """Flat view of break lines: trade date, settle date, ticker, both amounts, diff, status."""
    return report.where(F.col("section").isin("unwind", "dividend")).select(
        "prime", "trade_date", "settle_date", "bb_code", "internal_amount", "broker_amount", "diff", "status"
    )


def cash_balance_view(spark: SparkSession, base: str) -> DataFrame:
    """The break report's flat view: one line per unwind or dividend break line with both amounts."""
    return balance_view(cash_break_report(spark, base))


def cashflow_detail_from(tickets: DataFrame, cashflows: DataFrame, master: DataFrame) -> DataFrame:
    """Rows behind each unwind that is not matched: internal tickets and broker lines."""
    resolved = resolved_cashflows(cashflows, master)
    unwinds = reconcile_unwinds_from(tickets, cashflows, master, resolved).where(F.col("status") != "matched")
    keys = unwinds.select(*UNWIND_KEYS, F.col("status").alias("break_status"))
    internal = (
        tickets.where((F.col("event") == "close trade") & (F.col("on_swap") == "SWAP"))
        .select(
            "prime",
            F.col("date_settle").alias("settle_date"),
            "bb_code",
            F.col("date_trade_entry").alias("trade_date"),
            F.lit("internal").alias("side"),
            F.col("ticket_id").cast("string").alias("ref"),
            (F.coalesce("cash_local", F.lit(0)) + F.coalesce("accrued_fin", F.lit(0))).cast(MONEY).alias("net"),
            F.when(F.col("currency") == "USD", F.col("cash_local")).cast(MONEY).alias("usd_cash"),
        )
        .withColumn("negated_net", (-F.col("net")).cast(MONEY))
    )
    broker = broker_unwind_cashflows_from(cashflows, master, resolved).select(
        F.col("broker").alias("prime"),
        "settle_date",
        "bb_code",
        "trade_date",
        F.lit("broker").alias("side"),
        F.concat_ws("#", "src_file", F.col("line_no").cast("string")).alias("ref"),
        F.col("amount").alias("net"),
        F.lit(None).cast(MONEY).alias("usd_cash"),
        F.lit(None).cast(MONEY).alias("negated_net"),
    )
    rows = internal.unionByName(broker)
    cond = [rows[k].eqNullSafe(keys[k]) for k in UNWIND_KEYS]
    return rows.join(keys, cond, "inner").select(
        *[rows[k] for k in UNWIND_KEYS], "break_status", "side", "ref", "net", "negated_net", "usd_cash"
    )


def cashflow_detail(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cashflow_detail_from(t.cash_tickets, t.broker_cashflows, t.security_master)


# --- calendars of the cash run -----------------------------------------------------


def lookback_report_dates_from(tickets: DataFrame) -> DataFrame:
    """Report dates to read per (prime, settle date): trade dates settling then, plus five weekdays back."""
    closes = tickets.where((F.col("event") == "close trade") & (F.col("on_swap") == "SWAP")).select(
        "prime", F.col("date_settle").alias("settle_date"), "date_trade_entry"
    )
    trade_dates = closes.select("prime", "settle_date", F.col("date_trade_entry").alias("report_date"))
    back = closes.select("prime", "settle_date").distinct().select(
        "prime",
        "settle_date",
        F.explode(F.array(*[add_weekdays(F.col("settle_date"), -i) for i in range(1, 6)])).alias("report_date"),
    )
    return trade_dates.unionByName(back).distinct()


def lookback_report_dates(spark: SparkSession, base: str) -> DataFrame:
    return lookback_report_dates_from(Tables(spark, base).cash_tickets)


def month_boundaries_from(tickets: DataFrame) -> DataFrame:
    d = F.col("date_settle")
    return (
        tickets.select("date_settle")
        .distinct()
        .select(d, is_month_end(d).alias("is_month_end"), previous_month_label(d).alias("previous_month"))
    )


def month_boundaries(spark: SparkSession, base: str) -> DataFrame:
    return month_boundaries_from(Tables(spark, base).cash_tickets)


def month_ends_between(lo: Column, hi: Column) -> Column:
    """Array of calendar month ends from the month of ``lo`` to that of ``hi``."""
    n = F.months_between(F.trunc(hi, "month"), F.trunc(lo, "month")).cast("int")
    return F.transform(F.sequence(F.lit(0), n), lambda k: F.last_day(F.add_months(lo, k)))


def swap_accruals_from(tickets: DataFrame) -> DataFrame:
    """Per prime and month end A: financing plus cash of USD closes with date <= A < settle date.

    Each ticket is expanded to the few month ends it straddles (an explode,
    not a join), limited to the months up to the ledger's last booking date.
    """
    # The months of the report: up to the month of the latest booking date
    # (one scalar, read once).
    last_booking = tickets.agg(F.max("date")).first()[0]
    closes = tickets.where((F.col("event") == "close trade") & (F.col("currency") == "USD"))
    expanded = closes.select(
        "prime",
        "accrued_fin",
        "cash_local",
        "date",
        "date_settle",
        F.explode(month_ends_between(F.col("date"), F.date_sub(F.col("date_settle"), 1))).alias("asof_date"),
    )
    qualifying = expanded.where(
        (F.col("date") <= F.col("asof_date"))
        & (F.col("asof_date") < F.col("date_settle"))
        & (F.col("asof_date") <= F.last_day(F.lit(last_booking)))
    )
    return qualifying.groupBy("prime", "asof_date").agg(
        F.coalesce(F.sum(F.col("accrued_fin") + F.col("cash_local")), F.lit(0)).cast(MONEY).alias("accrual"),
        F.count(F.lit(1)).alias("tickets"),
    )


def swap_accruals(spark: SparkSession, base: str) -> DataFrame:
    return swap_accruals_from(Tables(spark, base).cash_tickets)


def financing_cost_by_account_from(tickets: DataFrame) -> DataFrame:
    """Monthly USD swap financing and dividends per account and prime."""
    ev = F.col("event")
    return (
        tickets.where(F.col("currency") == "USD")
        .withColumn("month", F.trunc("date_settle", "month"))
        .groupBy("account", "prime", "month")
        .agg(
            (
                F.coalesce(F.sum(F.when(ev == "financing reset", F.col("cash_local"))), F.lit(0))
                + F.coalesce(F.sum(F.when(ev == "close trade", F.col("accrued_fin"))), F.lit(0))
            )
            .cast(MONEY)
            .alias("financing"),
            F.coalesce(F.sum(F.when(ev == "cash dividend", F.col("cash_local"))), F.lit(0))
            .cast(MONEY)
            .alias("dividends"),
        )
    )


def financing_cost_by_account(spark: SparkSession, base: str) -> DataFrame:
    return financing_cost_by_account_from(Tables(spark, base).cash_tickets)


# Currencies that always appear in the balance report, zero when no flow.
BALANCE_CURRENCIES = ["USD", "AUD", "HKD", "JPY", "SGD"]


def broker_cash_balances_from(cashflows: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """Settled cash per broker, settle date and currency; listed currencies default to zero.

    The listed currencies are pivoted to columns (no join against a currency
    list), filled with zero and unpivoted back, and other currencies seen in
    the reports are added as they are.
    """
    listed = currencies or BALANCE_CURRENCIES
    df = parsed_cashflows(cashflows.where(not_cancelled() & (_word("status_cell") == "settled"))).select(
        "*", F.upper(F.trim("pay_ccy_cell")).alias("currency")
    )
    per = df.groupBy("broker", "settle_date", "currency").agg(F.sum("amount").cast(MONEY).alias("balance"))
    wide = per.groupBy("broker", "settle_date").pivot("currency", listed).agg(F.first("balance"))
    filled = wide.select(
        "broker", "settle_date", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in listed]
    )
    long = filled.unpivot(["broker", "settle_date"], listed, "currency", "balance")
    others = per.where(~F.col("currency").isin(listed) | F.col("currency").isNull())
    return long.unionByName(others.select("broker", "settle_date", "currency", "balance"))


def broker_cash_balances(spark: SparkSession, base: str) -> DataFrame:
    return broker_cash_balances_from(Tables(spark, base).broker_cashflows)


# --- ledger archive ------------------------------------------------------------------


def snapshot_with_retention_from(spark: SparkSession, tickets: DataFrame, archive_path: str, keep: int = 5) -> DataFrame:
    """Archive the ledger as it stood at each month end, keeping the newest ``keep`` snapshots before each save.

    One run per month end of the years in the ledger, in order: expire all
    but the newest ``keep`` snapshots, then save the tickets booked up to
    that month end, labelled with their latest booking date. Returns the
    snapshots left, with row counts.
    """
    from settlekit.operators.sinks import SnapshotArchive
    from settlekit.plans.securities import month_ends_of_years

    years = [r[0] for r in tickets.select(F.year("date")).distinct().collect() if r[0] is not None]
    archive = SnapshotArchive(spark, archive_path, keep)
    for month_end in month_ends_of_years(years):
        archive.expire()
        rows = tickets.where(F.col("date") <= F.lit(month_end))
        if rows.limit(1).count():
            archive.save(rows, "date")
    return spark.read.parquet(archive_path).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_with_retention(spark: SparkSession, base: str) -> DataFrame:
    from settlekit.session import work_dir

    return snapshot_with_retention_from(spark, Tables(spark, base).cash_tickets, work_dir(spark, "ledger-snapshots"))


# --- report writers ------------------------------------------------------------------


def write_breaks(breaks: DataFrame, path: str) -> None:
    """Write the break table partitioned by prime and settle date, replacing the partitions present."""
    (
        breaks.repartition("prime", "settle_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("prime", "settle_date")
        .parquet(path)
    )


def write_break_reports(report: DataFrame, path: str) -> None:
    """One CSV report per broker and settle date, lines in ``seq`` order."""
    from settlekit.operators.sinks import write_partitioned_csv

    columns = [c for c in REPORT_COLUMNS if c not in ("prime", "settle_date")]
    write_partitioned_csv(report, path, ["prime", "settle_date"], columns, header=True, order=[F.col("seq")])
