"""Holdings consolidation: broker position report lines -> one typed holdings table.

``position_lines`` holds every report line as text cells with its file and
line number. Broker conventions (signed or unsigned quantities, percent or
basis-point spreads, inverted FX, account written once per block) are
column expressions keyed on the broker, so all brokers, files and dates are
normalised in one pass. Account fill-down and row numbering are block-wise
window operators that stay parallel inside huge files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import MONEY, is_blank, parse_decimal, parse_double
from settlekit.functions.dates import two_digit_year, ymd
from settlekit.functions.identifiers import blank_to_null, strip_equity
from settlekit.operators.lookup import master_by_sedol6
from settlekit.operators.windows import fill_down, sequential_ids
from settlekit.sources.tables import Tables

TEXT_CELLS = [
    "account_cell",
    "sedol_cell",
    "ric_cell",
    "ticker_cell",
    "isin_cell",
    "name_cell",
    "product_cell",
    "side_cell",
    "quantity_cell",
    "price_local_cell",
    "price_usd_cell",
    "notional_local_cell",
    "notional_usd_cell",
    "fx_cell",
    "spread_cell",
    "ccy_cell",
    "maturity_cell",
]
ID_CELLS = ["sedol_cell", "ric_cell", "ticker_cell", "isin_cell"]
# Brokers that write unsigned quantities with a separate long/short cell.
SIDE_CELL_BROKERS = ["JPM", "CS"]
# Spread units: basis points for these brokers, percent for the others.
BPS_SPREAD_BROKERS = ["GS"]
# Product words -> holding type.
PRODUCT_TYPES = {"PHYSICAL": "PHYSICAL", "PB": "PHYSICAL", "SWAP": "SWAP", "EQS": "SWAP", "SWAP_FF": "SWAP_FF"}
SWAP_PRODUCTS = ["SWAP", "SWAP_FF", "EQS"]

BLANK = "blank"
HEADER = "header"
BAD_NUMBER = "bad_number"
ZERO = "zero"
NO_ID = "no_id"
OK = "ok"


# --- line classification ------------------------------------------------------------


def classified(lines: DataFrame) -> DataFrame:
    """Add the parsed quantity ``_q`` and the line ``_status`` once, for reuse by every filter.

    Status, first that applies: blank, header, bad_number, zero, no_id, ok.
    """
    if "_status" in lines.columns:
        return lines
    all_blank = F.lit(True)
    for c in TEXT_CELLS:
        all_blank = all_blank & is_blank(F.col(c))
    no_id = F.lit(True)
    for c in ID_CELLS:
        no_id = no_id & is_blank(F.col(c))
    header = (F.lower(F.trim("quantity_cell")) == "quantity") | (F.lower(F.trim("sedol_cell")) == "sedol")
    q = F.col("_q")
    status = (
        F.when(all_blank, F.lit(BLANK))
        .when(F.coalesce(header, F.lit(False)), F.lit(HEADER))
        .when(q.isNull(), F.lit(BAD_NUMBER))
        .when(q == 0, F.lit(ZERO))
        .when(no_id, F.lit(NO_ID))
        .otherwise(F.lit(OK))
    )
    return lines.withColumn("_q", parse_double(F.col("quantity_cell"))).withColumn("_status", status)


def validate_position_lines_from(lines: DataFrame) -> DataFrame:
    return classified(lines).select("src_file", "line_no", "broker", "report_date", F.col("_status").alias("status"))


def validate_position_lines(spark: SparkSession, base: str) -> DataFrame:
    return validate_position_lines_from(Tables(spark, base).position_lines)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines (anything but ok), with file, line and reason."""
    return validate_position_lines_from(lines).where(F.col("status") != OK).withColumnRenamed("status", "reason")


def position_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Position lines that are not loaded, with file, line and reason."""
    return quarantine(Tables(spark, base).position_lines)


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write rejected lines (file, line, reason) partitioned by report date, replacing the dates present."""
    from settlekit.operators.sinks import replace_dates

    replace_dates(quarantine(lines), path, "report_date")


def current_files(lines: DataFrame) -> DataFrame:
    """Lines of files not superseded by a ``_corrected`` file in the same folder."""
    files = lines.select("src_file").distinct()
    superseded = files.where(F.col("src_file").endswith("_corrected.csv")).select(
        F.regexp_replace("src_file", r"_corrected\.csv$", ".csv").alias("src_file")
    )
    return lines.join(superseded, "src_file", "left_anti")


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines of current files that are not blank or headers and have a non-zero quantity."""
    return classified(current_files(lines)).where(F.col("_status").isin(OK, NO_ID))


def current_content_lines(lines: DataFrame) -> DataFrame:
    """Lines of current files that are neither blank nor repeated headers."""
    return classified(current_files(lines)).where(~F.col("_status").isin(BLANK, HEADER))


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor repeated headers."""
    return classified(lines).where(~F.col("_status").isin(BLANK, HEADER))


# --- per-line normalisation ---------------------------------------------------------


def with_accounts(lines: DataFrame) -> DataFrame:
    """Account of each line: its own cell, else the last non-blank one above it in the file."""
    return fill_down(lines, ["src_file"], "line_no", blank_to_null(F.col("account_cell")), "account")


def fill_down_accounts_from(lines: DataFrame) -> DataFrame:
    return with_accounts(content_lines(lines)).select("src_file", "line_no", "account")


def fill_down_accounts(spark: SparkSession, base: str) -> DataFrame:
    return fill_down_accounts_from(Tables(spark, base).position_lines)


def with_signs(lines: DataFrame) -> DataFrame:
    """Add ``side`` (L/S) and signed ``quantity``; lines whose quantity is not a non-zero number are dropped."""
    lines = classified(lines)
    q = F.col("_q")
    word = F.lower(F.trim("side_cell"))
    from_cell = F.when(word.isin("l", "long"), F.lit("L")).when(word.isin("s", "short"), F.lit("S"))
    by_cell = F.col("broker").isin(SIDE_CELL_BROKERS)
    side = F.when(by_cell, from_cell).otherwise(F.when(q < 0, F.lit("S")).otherwise(F.lit("L")))
    quantity = F.when(by_cell, F.when(side == "L", F.abs(q)).when(side == "S", -F.abs(q))).otherwise(q)
    return lines.where(q.isNotNull() & (q != 0)).withColumn("side", side).withColumn("quantity", quantity)


def sign_quantities_from(lines: DataFrame) -> DataFrame:
    return with_signs(lines).select("src_file", "line_no", "broker", "side", "quantity")


def sign_quantities(spark: SparkSession, base: str) -> DataFrame:
    return sign_quantities_from(Tables(spark, base).position_lines)


def spread_fraction() -> Column:
    """Financing spread as a fraction; a JPM short's zero means unknown (null). Needs ``side``."""
    s = parse_double(F.col("spread_cell"))
    frac = F.when(F.col("broker").isin(BPS_SPREAD_BROKERS), s / 10000).otherwise(s / 100)
    unknown = (F.col("broker") == "JPM") & (F.col("side") == "S") & (s == 0)
    return F.when(is_blank(F.col("spread_cell")), F.lit(None)).when(unknown, F.lit(None)).otherwise(frac)


def fx_per_usd() -> Column:
    """FX as currency per USD; CS quotes AUD the other way round; zero or unparsable is null."""
    fx = parse_double(F.col("fx_cell"))
    inverted = (F.col("broker") == "CS") & (F.upper(F.trim("ccy_cell")) == "AUD")
    value = F.when(inverted, F.try_divide(F.lit(1.0), fx)).otherwise(fx)
    return F.when(fx == 0, F.lit(None)).otherwise(value)


def with_rates(signed: DataFrame) -> DataFrame:
    rated = signed.withColumns({"spread": spread_fraction(), "fx_rate": fx_per_usd()})
    return rated.withColumns(
        {
            "price_usd": F.try_divide(parse_double(F.col("price_local_cell")), F.col("fx_rate")),
            "notional_usd": F.try_divide(parse_double(F.col("notional_local_cell")), F.col("fx_rate")),
        }
    )


def normalize_rates_from(lines: DataFrame) -> DataFrame:
    return with_rates(with_signs(lines)).select("src_file", "line_no", "spread", "fx_rate", "price_usd", "notional_usd")


def normalize_rates(spark: SparkSession, base: str) -> DataFrame:
    return normalize_rates_from(Tables(spark, base).position_lines)


def maturity_date() -> Column:
    """Maturity in the broker's format: GS ``dd MMM yyyy``, UBS ``MM/dd/yy``, others ``yyyy-MM-dd``."""
    from settlekit.functions.dates import month_number

    t = F.trim("maturity_cell")
    gs = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"
    ubs = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(t, p, i)

    broker = F.col("broker")
    return (
        F.when((broker == "GS") & t.rlike(gs), ymd(g(gs, 3), month_number(g(gs, 2)), g(gs, 1)))
        .when((broker == "UBS") & t.rlike(ubs), ymd(two_digit_year(g(ubs, 3)), g(ubs, 1), g(ubs, 2)))
        .when(~broker.isin("GS", "UBS") & t.rlike(iso), ymd(g(iso, 1), g(iso, 2), g(iso, 3)))
    )


def flag_expiring_swaps_from(lines: DataFrame) -> DataFrame:
    """Swap lines maturing within seven calendar days of the report date, or already matured."""
    df = lines.where(~is_blank(F.col("maturity_cell"))).withColumn("maturity", maturity_date())
    days_left = F.datediff("maturity", "report_date")
    return df.select(
        "src_file",
        "line_no",
        "maturity",
        days_left.alias("days_left"),
        F.when(F.col("maturity").isNull(), F.lit(None)).otherwise(days_left <= 7).alias("is_expiring"),
    )


def flag_expiring_swaps(spark: SparkSession, base: str) -> DataFrame:
    return flag_expiring_swaps_from(Tables(spark, base).position_lines)


# --- financing rates ----------------------------------------------------------------


def weighted_financing_of(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity sum and |quantity|-weighted spread per key; null if any spread is null. One line alone keeps its spread as it is."""
    absq = F.abs("quantity")
    return rated.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"),
        F.when(F.count(F.lit(1)) == 1, F.max("spread"))
        .when(
            F.max(F.col("spread").isNull().cast("int")) == 1, F.lit(None)
        ).otherwise(F.try_divide(F.sum(F.col("spread") * absq), F.sum(absq))).alias("spread"),
        F.count(F.lit(1)).alias("lines"),
    )


def weighted_financing_from(lines: DataFrame) -> DataFrame:
    rated = with_rates(with_signs(kept_lines(lines))).withColumn("sedol", blank_to_null(F.col("sedol_cell")))
    return weighted_financing_of(rated, ["report_date", "broker", "sedol", "side"])


def weighted_financing(spark: SparkSession, base: str) -> DataFrame:
    return weighted_financing_from(Tables(spark, base).position_lines)


def mean_short_spread_from(lines: DataFrame) -> DataFrame:
    rated = with_rates(with_signs(kept_lines(lines)))
    shorts = rated.where(
        (F.col("side") == "S")
        & F.upper(F.trim("product_cell")).isin(SWAP_PRODUCTS)
        & F.col("spread").isNotNull()
    ).withColumn("bb_code", strip_equity(F.col("ticker_cell")))
    return (
        shorts.where(F.col("bb_code").isNotNull())
        .groupBy("report_date", "broker", "bb_code")
        .agg(F.avg("spread").alias("mean_spread"), F.count(F.lit(1)).alias("lines"))
    )


def mean_short_spread(spark: SparkSession, base: str) -> DataFrame:
    return mean_short_spread_from(Tables(spark, base).position_lines)


def financing_rate_history_from(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Daily spread per (broker, RIC, side) from weighted SEDOL groups; non-finite spreads dropped."""
    wf = weighted_financing_from(lines).where(
        F.col("spread").isNotNull() & ~F.isnan("spread") & (F.abs("spread") != float("inf"))
    )
    rics = master_by_sedol6(master, "ric")
    df = wf.join(rics, F.substring(wf.sedol, 1, 6) == rics._k_sedol6, "inner").where(F.col("m_ric").isNotNull())
    absq = F.abs("quantity")
    return df.groupBy(F.col("report_date").alias("date"), "broker", F.col("m_ric").alias("ric"), F.col("side").alias("type")).agg(
        F.try_divide(F.sum(F.col("spread") * absq), F.sum(absq)).alias("spread"),
    ).withColumn("src", F.col("broker"))


def financing_rate_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return financing_rate_history_from(t.position_lines, t.security_master)


# --- consolidation -----------------------------------------------------------------

HOLDINGS_COLUMNS = [
    "h_ref",
    "date",
    "prime",
    "account",
    "src_file",
    "line_no",
    "sedol",
    "ric",
    "bb_code",
    "isin",
    "on_swap",
    "type",
    "quantity",
    "net_price_local",
    "net_price_usd",
    "net_notional_local",
    "net_notional_usd",
    "fx_rate",
    "ref_spread",
    "z_sedol",
]


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Kept lines of current files with every broker convention applied (no parent ids yet)."""
    from settlekit.functions.identifiers import map_lookup

    with_acc = with_accounts(current_content_lines(lines))
    kept = with_acc.where(F.col("_status").isin(OK, NO_ID))
    rated = with_rates(with_signs(kept))
    return rated.select(
        F.col("report_date").alias("date"),
        F.col("broker").alias("prime"),
        "account",
        "src_file",
        "line_no",
        blank_to_null(F.col("sedol_cell")).alias("sedol"),
        blank_to_null(F.col("ric_cell")).alias("ric"),
        strip_equity(F.col("ticker_cell")).alias("bb_code"),
        blank_to_null(F.col("isin_cell")).alias("isin"),
        map_lookup(PRODUCT_TYPES, F.upper(F.trim("product_cell"))).alias("on_swap"),
        F.col("side").alias("type"),
        "quantity",
        parse_double(F.col("price_local_cell")).alias("net_price_local"),
        parse_double(F.col("price_usd_cell")).alias("net_price_usd"),
        parse_decimal(F.col("notional_local_cell"), MONEY).alias("net_notional_local"),
        parse_decimal(F.col("notional_usd_cell"), MONEY).alias("net_notional_usd"),
        "fx_rate",
        F.col("spread").alias("ref_spread"),
    )


def consolidate_holdings_from(lines: DataFrame, master: DataFrame) -> DataFrame:
    from settlekit.plans.securities import with_parents

    norm = normalized_lines(lines).select(
        "*", F.substring("sedol", 1, 6).alias("_s6"), F.col("bb_code").alias("_bb"), F.col("isin").alias("_isin")
    )
    resolved = with_parents(norm, master)
    numbered = sequential_ids(resolved, ["date", "src_file"], "line_no", "h_ref")
    return numbered.select(*HOLDINGS_COLUMNS)


def consolidate_holdings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return consolidate_holdings_from(t.position_lines, t.security_master)


def write_holdings(holdings: DataFrame, path: str) -> None:
    """Write holdings partitioned by date, replacing exactly the dates present in ``holdings``."""
    (
        holdings.hint("rebalance", "date")
        .sortWithinPartitions("src_file", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


# --- position checks and spread enrichment ------------------------------------------


def reconcile_positions_from(lines: DataFrame, lots: DataFrame, master: DataFrame) -> DataFrame:
    """Broker-reported quantities against internal lots per (date, account, prime, ticker).

    Only (date, prime) pairs the broker reported at all are compared.
    """
    from settlekit.operators.reconcile import combine_sides

    holdings = consolidate_holdings_from(lines, master)
    by6 = master_by_sedol6(master, "bb_code")
    broker = holdings.join(by6, F.substring(holdings.sedol, 1, 6) == by6._k_sedol6, "left").select(
        "date",
        "account",
        "prime",
        F.coalesce(F.col("m_bb_code"), F.col("bb_code")).alias("ticker"),
        F.col("quantity").alias("_b"),
    )
    reported = broker.select("date", "prime").distinct()
    internal = lots.select(
        "date", "account", "prime", F.col("bb_code").alias("ticker"), F.col("quantity_adj").alias("_i")
    ).join(reported, ["date", "prime"], "left_semi")
    g = combine_sides(
        internal, broker, ["date", "account", "prime", "ticker"], [F.sum("_i").alias("_i"), F.sum("_b").alias("_b")]
    )
    broker_qty = F.when(F.col("has_right"), F.coalesce(F.col("_b"), F.lit(0.0)))
    internal_qty = F.when(F.col("has_left"), F.coalesce(F.col("_i"), F.lit(0.0)))
    diff = F.coalesce(broker_qty, F.lit(0.0)) - F.coalesce(internal_qty, F.lit(0.0))
    status = (
        F.when(~F.col("has_left"), F.lit("internal missing"))
        .when(~F.col("has_right"), F.lit("broker missing"))
        .when(broker_qty != internal_qty, F.lit("break"))
        .otherwise(F.lit("matched"))
    )
    return g.select(
        "date",
        "account",
        "prime",
        "ticker",
        broker_qty.alias("broker_qty"),
        internal_qty.alias("internal_qty"),
        diff.alias("diff"),
        status.alias("status"),
    )


def reconcile_positions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_positions_from(t.position_lines, t.internal_lots, t.security_master)


def weighted_spread_distinct_from(lines: DataFrame) -> DataFrame:
    """Per day, broker, RIC and side: distinct (spread, quantity) events weighted by signed quantity.

    Events are swap lines with a non-zero spread; repeated identical events
    count once; results that are not finite are dropped.
    """
    rated = with_rates(with_signs(kept_lines(lines))).where(
        F.upper(F.trim("product_cell")).isin(SWAP_PRODUCTS) & (F.col("spread") != 0)
    )
    events = rated.select(
        "report_date", "broker", blank_to_null(F.col("ric_cell")).alias("ric"), "spread", "quantity", "side"
    ).distinct()
    out = events.groupBy("report_date", "broker", "ric", "side").agg(
        F.try_divide(F.sum(F.col("spread") * F.col("quantity")), F.sum("quantity")).alias("spread"),
        F.count(F.lit(1)).alias("events"),
    )
    return out.where(F.col("spread").isNotNull() & ~F.isnan("spread"))


def weighted_spread_distinct(spark: SparkSession, base: str) -> DataFrame:
    return weighted_spread_distinct_from(Tables(spark, base).position_lines)


def apply_overrides(
    df: DataFrame,
    column: str,
    overrides: DataFrame,
    mode: str = "always",
    blocklist: DataFrame | None = None,
    blocked_column: str | None = None,
) -> DataFrame:
    """Apply a manual mapping ``overrides(from_value, to_value)`` to ``column``.

    ``always``: a mapped value replaces the column. ``fill``: the mapping only
    fills a null column, keyed by ``from_value`` matching another column
    named in the mapping's ``key`` (default: the column itself). A
    ``blocklist(value)`` nulls ``blocked_column`` where it matches.
    """
    m = overrides.select(F.col("from_value").alias("_from"), F.col("to_value").alias("_to")).dropDuplicates(["_from"])
    out = df.join(m, df[column] == m._from, "left")
    if mode == "always":
        out = out.withColumn(column, F.coalesce(F.col("_to"), F.col(column)))
    elif mode == "fill":
        out = out.withColumn(column, F.coalesce(F.col(column), F.col("_to")))
    else:
        raise ValueError(f"unknown override mode {mode!r}")
    out = out.drop("_from", "_to")
    if blocklist is not None and blocked_column:
        blocked = blocklist.select(F.col("value").alias("_blocked")).distinct().withColumn("_hit", F.lit(True))
        out = out.join(blocked, out[blocked_column] == blocked._blocked, "left")
        out = out.withColumn(
            blocked_column, F.when(F.col("_hit"), F.lit(None)).otherwise(F.col(blocked_column))
        ).drop("_blocked", "_hit")
    return out


def with_current_tickers(df: DataFrame, history: DataFrame, date_col: str) -> DataFrame:
    """Replace ``bb_code`` by today's ticker of the security that had it on the row's date, else of the last that had it before.

    ``history`` has the periods of :func:`settlekit.plans.securities.ticker_history`, so a ticker renamed several times is followed to its end. Tickers
    that no security had by then stay as they are.
    """
    held = history.groupBy(F.col("bb_code").alias("_ticker")).agg(F.collect_list(F.struct("valid_from", "valid_to", "sedol", "current_bb_code")).alias("_held"))
    day = F.col(date_col)
    started = F.filter("_held", lambda h: h["valid_from"].isNull() | (h["valid_from"] <= day))
    ranked = F.transform(
        started, lambda h: F.struct((h["valid_to"].isNull() | (h["valid_to"] >= day)).alias("holds"), h["valid_from"], h["sedol"], h["current_bb_code"].alias("now"))
    )
    joined = df.join(held, F.col("bb_code") == F.col("_ticker"), "left")
    return joined.withColumn("bb_code", F.coalesce(F.array_max(ranked)["now"], F.col("bb_code"))).drop("_ticker", "_held")


def identifier_overrides(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Override tables derived from the security master.

    ISIN fills: each ticker's ISIN (fills gaps). Blocklist: ISINs carried by more than one SEDOL.
    """
    isin_fill = master.where(F.col("isin").isNotNull()).groupBy(F.col("bb_code").alias("from_value")).agg(
        F.min_by("isin", "sedol").alias("to_value")
    )
    ambiguous = (
        master.where(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(F.count_distinct("sedol").alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("isin").alias("value"))
    )
    return isin_fill, ambiguous


def apply_overrides_from(lines: DataFrame, master: DataFrame, changes: DataFrame) -> DataFrame:
    """Identifier cells of kept position lines after ticker renames, ISIN gap fills and the ISIN blocklist."""
    from settlekit.plans.securities import ticker_history_from

    isin_fill, blocked = identifier_overrides(master)
    df = kept_lines(lines).select(
        "src_file",
        "line_no",
        "report_date",
        blank_to_null(F.col("sedol_cell")).alias("sedol"),
        strip_equity(F.col("ticker_cell")).alias("bb_code"),
        blank_to_null(F.col("isin_cell")).alias("isin"),
    )
    df = with_current_tickers(df, ticker_history_from(master, changes), "report_date")
    filled = isin_fill.select(F.col("from_value").alias("_bb"), F.col("to_value").alias("_isin_fill"))
    df = df.join(filled, df.bb_code == filled._bb, "left").withColumn(
        "isin", F.coalesce(F.col("isin"), F.col("_isin_fill"))
    ).drop("_bb", "_isin_fill")
    blocked_set = blocked.select(F.col("value").alias("_blocked")).withColumn("_hit", F.lit(True))
    df = df.join(blocked_set, df.isin == blocked_set._blocked, "left")
    return df.select(
        "src_file",
        "line_no",
        "sedol",
        "bb_code",
        F.when(F.col("_hit"), F.lit(None)).otherwise(F.col("isin")).alias("isin"),
    )


def apply_overrides_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return apply_overrides_from(t.position_lines, t.security_master, t.security_changes)
