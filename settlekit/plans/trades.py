"""From order-blotter snapshots to allocated trades, costs and trade summaries.

The blotter holds complete copies of the order book taken many times a day.
An order's end-of-day state is its row in the last copy taken strictly
before its market's cutoff. That selection is solved on distinct snapshot
times (a small date-level summary from one narrow pass), then equi-joined back
to the blotter, which is read in the columns a job needs and never range-joined. Per-order work (routing, allocation) is row-local or uses
windows partitioned by the order number; reference data (security master,
fee schedule, FX) joins through unique-key lookups that adaptive execution
broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.codes import cutoff_ts, market_group, side_code
from settlekit.functions.dates import trading_date as trading_date_of
from settlekit.functions.identifiers import blank_to_null, complete_sedol, country_ticker, exchange_country
from settlekit.operators.allocation import OK, allocate_fill, allocate_sizes
from settlekit.operators.asof import asof_dates, fx_on
from settlekit.operators.lookup import lookup, master_by_bb_code
from settlekit.session import materialize
from settlekit.sources.tables import Tables

FUND_PREFIX = "KTF_"
# Time of day before which the last snapshot of a day is archived.
ARCHIVE_BEFORE = "18:30:00"
# Blotter columns that choose the snapshot of a market day and one row per order in it.
SELECTION_COLUMNS = ["emsx_date", "emsx_sequence", "emsx_exchange", "msg_sub_type", "snapshot_ts", "loaded_ts", "emsx_day_fill"]
ROUTING_COLUMNS = ["emsx_custom_note2", "emsx_custom_note3", "emsx_custom_note4", "emsx_broker", "emsx_side"]
REQUEST_COLUMNS = ["emsx_custom_note1", "emsx_account"]
SIZING_COLUMNS = [*REQUEST_COLUMNS, "emsx_ticker", "emsx_amount"]


# --- order selection -------------------------------------------------------------


def cutoff_orders(blotter: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Blotter order rows (sub-type O) of the last snapshot strictly before each market's cutoff.

    Adds ``country_exchange`` and ``market_group``; one row per order (see
    :func:`one_row_per_order`). With ``columns``, only these and the ones that
    the selection needs are read from the blotter and shuffled.
    """
    if columns is not None:
        wanted = {*SELECTION_COLUMNS, *columns}
        blotter = blotter.select(*[c for c in blotter.columns if c in wanted])
    is_order = F.coalesce(F.col("msg_sub_type") == "O", F.lit(False))
    # One narrow pass finds every snapshot time and market day; a few rows per day and snapshot are left.
    seen = materialize(
        blotter.select(
            "emsx_date", "snapshot_ts", F.when(is_order, market_group(exchange_country(F.col("emsx_exchange")))).alias("market_group")
        ).distinct()
    )
    groups = (
        seen.where(F.col("market_group").isNotNull())
        .select("emsx_date", "market_group")
        .distinct()
        .withColumn("_cutoff", cutoff_ts(F.col("emsx_date"), F.col("market_group")))
    )
    chosen = asof_dates(groups, "_cutoff", seen, "snapshot_ts", strict=True)
    picks = groups.join(chosen, "_cutoff").select(
        "emsx_date", "market_group", F.col("asof_snapshot_ts").alias("snapshot_ts")
    )
    orders = blotter.where(is_order).withColumn("country_exchange", exchange_country(F.col("emsx_exchange")))
    orders = orders.withColumn("market_group", market_group(F.col("country_exchange")))
    # One pick per calendar day and market group, however large the blotter is: safe to broadcast.
    return one_row_per_order(orders.join(F.broadcast(picks), ["emsx_date", "market_group", "snapshot_ts"]))


def one_row_per_order(rows: DataFrame) -> DataFrame:
    """Keep one row per (order date, order number) of a snapshot.

    A snapshot copy can land twice (rows equal but for ``loaded_ts``) and a
    few copies disagree; the latest landed copy wins, then the larger
    cumulative fill (fills never fall), then the other columns of ``rows`` in
    their order.
    """
    key = ["emsx_date", "emsx_sequence"]
    derived = ["country_exchange", "market_group"]
    rest = [c for c in rows.columns if c not in (*key, "loaded_ts", "emsx_day_fill", *derived)] + [
        c for c in derived if c in rows.columns
    ]
    best = rows.groupBy(*key).agg(F.max(F.struct("loaded_ts", "emsx_day_fill", *rest)).alias("_r"))
    return best.select(*[F.col(c) if c in key else F.col(f"_r.{c}") for c in rows.columns])


def snapshot_at_cutoff_from(blotter: DataFrame) -> DataFrame:
    return cutoff_orders(blotter, ["emsx_status", "emsx_amount", "emsx_day_avg_price"]).select(
        "emsx_date",
        "market_group",
        "snapshot_ts",
        "emsx_sequence",
        "emsx_status",
        "emsx_amount",
        "emsx_day_fill",
        "emsx_day_avg_price",
    )


def snapshot_at_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_at_cutoff_from(Tables(spark, base).blotter_snapshots)


# --- routing and allocation notes --------------------------------------------------


def with_routing(orders: DataFrame) -> DataFrame:
    """Add ``prime_broker``, ``exec_broker`` and ``side`` decoded from the routing notes.

    Note 2 ``prime|exec broker|side|trader`` gives all three. Otherwise side is
    note 3 if it maps, else the order's side; the executing broker is note 4,
    else the order's broker; the prime is note 2, else the order's broker.
    """
    n2 = blank_to_null(F.col("emsx_custom_note2"))
    n3 = blank_to_null(F.col("emsx_custom_note3"))
    n4 = blank_to_null(F.col("emsx_custom_note4"))
    piped = F.coalesce(n2.contains("|"), F.lit(False))
    parts = F.split(n2, r"\|")
    return orders.withColumns(
        {
            "prime_broker": F.when(piped, blank_to_null(F.get(parts, 0))).otherwise(
                F.coalesce(n2, F.col("emsx_broker"))
            ),
            "exec_broker": F.when(piped, blank_to_null(F.get(parts, 1))).otherwise(
                F.coalesce(n4, F.col("emsx_broker"))
            ),
            "side": F.when(piped, side_code(F.get(parts, 2))).otherwise(
                F.coalesce(side_code(n3), side_code(F.col("emsx_side")))
            ),
        }
    )


def decode_routing_notes_from(blotter: DataFrame) -> DataFrame:
    return with_routing(cutoff_orders(blotter, ROUTING_COLUMNS)).select("emsx_sequence", "prime_broker", "exec_broker", "side")


def decode_routing_notes(spark: SparkSession, base: str) -> DataFrame:
    return decode_routing_notes_from(Tables(spark, base).blotter_snapshots)


def allocation_requests(orders: DataFrame) -> DataFrame:
    """Explode ``ACC:shares;ACC:shares`` allocation notes into one request per account.

    Applies when note 1 has ``;`` or the account is ``MULTI``. Accounts get the
    fund prefix when they lack it; unparsable share counts are null.
    """
    note = blank_to_null(F.col("emsx_custom_note1"))
    applies = F.coalesce(note.contains(";"), F.lit(False)) | (F.col("emsx_account") == "MULTI")
    exploded = orders.where(applies).select(
        "*", F.posexplode(F.split(note, ";")).alias("_pos", "_entry")
    )
    name = F.trim(F.split(F.col("_entry"), ":").getItem(0))
    shares = F.trim(F.get(F.split(F.col("_entry"), ":"), 1))
    return exploded.withColumns(
        {
            "position": (F.col("_pos") + 1).cast("int"),
            "account": F.when(name.startswith(FUND_PREFIX), name).otherwise(F.concat(F.lit(FUND_PREFIX), name)),
            "requested": shares.try_cast("bigint"),
        }
    ).drop("_pos", "_entry")


def explode_allocations_from(blotter: DataFrame) -> DataFrame:
    return allocation_requests(cutoff_orders(blotter, REQUEST_COLUMNS)).select("emsx_sequence", "position", "account", "requested")


def explode_allocations(spark: SparkSession, base: str) -> DataFrame:
    return explode_allocations_from(Tables(spark, base).blotter_snapshots)


# --- reference data ----------------------------------------------------------------


def with_security(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Add the country ticker and the security master's identifiers, currency, lot and multiplier."""
    dim = master_by_bb_code(master, "sedol", "isin", "sedol_hist_0", "currency", "lot_size", "multiplier")
    df = orders.withColumn("bb_code", country_ticker(F.col("emsx_ticker")))
    df = lookup(df, dim, F.col("bb_code"), "sec")
    return df.withColumnsRenamed(
        {
            "sec_sedol": "sedol",
            "sec_isin": "isin",
            "sec_sedol_hist_0": "z_sedol",
            "sec_currency": "currency",
            "sec_lot_size": "lot_size",
        }
    ).withColumn("multiplier", F.coalesce(F.col("sec_multiplier"), F.lit(1.0))).drop("sec_multiplier")


def enriched(orders: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Cutoff orders, cancelled ones dropped, with reference data and FX."""
    orders = orders.where(F.col("emsx_status") != "CANCEL")
    return fx_on(with_security(orders, master), "emsx_date", F.col("currency"), fx_daily)


ENRICHED_COLUMNS = [
    "emsx_sequence",
    "emsx_date",
    "bb_code",
    "sedol",
    "isin",
    "z_sedol",
    "currency",
    "lot_size",
    "multiplier",
    "fx",
    "country_exchange",
]


def enrich_orders_from(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    return enriched(cutoff_orders(blotter, ["emsx_status", "emsx_ticker"]), master, fx_daily).select(*ENRICHED_COLUMNS)


def enrich_orders(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return enrich_orders_from(t.blotter_snapshots, t.security_master, t.fx_daily)


# --- allocation --------------------------------------------------------------------


def order_allocations(orders: DataFrame) -> DataFrame:
    """Sizes and fills per (order, account) for orders that carry ``lot_size``.

    Columns: emsx_sequence, position, account, requested, size, filled, status.
    """
    req = allocation_requests(orders).select(
        "emsx_sequence",
        "position",
        "account",
        "requested",
        F.col("emsx_amount").alias("amount"),
        F.col("emsx_day_fill").alias("fill"),
        F.col("lot_size").alias("lot"),
    )
    sized = allocate_sizes(req)
    filled = allocate_fill(sized.select("emsx_sequence", "position", "account", "requested", "size", "fill", "lot"))
    return filled.select("emsx_sequence", "position", "account", "requested", "size", "filled", "status")


def allocate_order_sizes_from(blotter: DataFrame, master: DataFrame) -> DataFrame:
    orders = with_security(cutoff_orders(blotter, SIZING_COLUMNS), master)
    req = allocation_requests(orders).select(
        "emsx_sequence",
        "position",
        "account",
        "requested",
        F.col("emsx_amount").alias("amount"),
        F.col("lot_size").alias("lot"),
    )
    return allocate_sizes(req).select("emsx_sequence", "position", "account", "size")


def allocate_order_sizes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return allocate_order_sizes_from(t.blotter_snapshots, t.security_master)


def allocate_fills_from(blotter: DataFrame, master: DataFrame) -> DataFrame:
    orders = with_security(cutoff_orders(blotter, SIZING_COLUMNS), master)
    return order_allocations(orders).select("emsx_sequence", "position", "account", "size", "filled", "status")


def allocate_fills(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return allocate_fills_from(t.blotter_snapshots, t.security_master)


TRADE_COLUMNS = [
    "trade_date",
    "emsx_sequence",
    "position",
    "account",
    "bb_code",
    "side",
    "prime_broker",
    "exec_broker",
    "swap",
    "shares",
    "filled",
    "avg_price_local",
    "multiplier",
    "currency",
    "principal_local",
    "principal_usd",
]


def trades_with_orders(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Allocated trades with every order column kept (for exports)."""
    # Stored once, as the allocation and the trades both read them.
    orders = with_routing(enriched(materialize(cutoff_orders(blotter)), master, fx_daily))
    alloc = order_allocations(orders).select(
        "emsx_sequence",
        F.col("position").alias("_a_position"),
        F.col("account").alias("_a_account"),
        F.col("size").alias("_a_size"),
        F.col("filled").alias("_a_filled"),
        F.col("status").alias("_a_status"),
    )
    df = orders.join(alloc, "emsx_sequence", "left").where(
        F.col("_a_status").isNull() | (F.col("_a_status") == OK)
    )
    allocated = F.col("_a_status").isNotNull()
    trades = df.withColumns(
        {
            "trade_date": F.col("emsx_date"),
            "position": F.when(allocated, F.col("_a_position")).otherwise(F.lit(1)).cast("int"),
            "account": F.when(allocated, F.col("_a_account")).otherwise(F.coalesce("emsx_account", "emsx_port_name")),
            "shares": F.when(allocated, F.col("_a_size")).otherwise(F.col("emsx_amount")).cast("long"),
            "filled": F.when(allocated, F.col("_a_filled")).otherwise(F.col("emsx_day_fill")).cast("long"),
            "swap": F.col("emsx_cfd_flag"),
            "avg_price_local": F.col("emsx_day_avg_price"),
        }
    )
    principal = F.col("filled") * F.col("avg_price_local") * F.col("multiplier")
    trades = trades.withColumns({"principal_local": principal.cast("double")}).withColumn(
        "principal_usd", F.try_divide(F.col("principal_local"), F.col("fx"))
    ).drop("_a_position", "_a_account", "_a_size", "_a_filled", "_a_status")
    return materialize(trades)


def allocate_trades_from(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    return trades_with_orders(blotter, master, fx_daily).select(*TRADE_COLUMNS)


def allocate_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return allocate_trades_from(t.blotter_snapshots, t.security_master, t.fx_daily)


def allocation_rejects(blotter: DataFrame, master: DataFrame) -> DataFrame:
    """Orders whose allocation is rejected, with the reason, for the quarantine table."""
    orders = with_security(cutoff_orders(blotter, ["emsx_status", *SIZING_COLUMNS]).where(F.col("emsx_status") != "CANCEL"), master)
    alloc = order_allocations(orders)
    return (
        alloc.groupBy("emsx_sequence")
        .agg(
            F.max(F.col("requested").isNull().cast("int")).alias("_unparsed"),
            F.max((F.col("status") != OK).cast("int")).alias("_rejected"),
        )
        .where(F.col("_rejected") == 1)
        .select(
            "emsx_sequence",
            F.when(F.col("_unparsed") == 1, F.lit("unparsed allocation")).otherwise(F.lit("overfill")).alias("reason"),
        )
    )


def allocation_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose allocation is rejected (unparsed request or overfill), for the quarantine table."""
    t = Tables(spark, base)
    return allocation_rejects(t.blotter_snapshots, t.security_master)


def check_allocations(trades: DataFrame) -> DataFrame:
    """Orders whose account rows do not add up to the order's size and fill (empty when all do).

    ``trades`` are rows of :func:`trades_with_orders`, which keep the order's
    ``emsx_amount`` and ``emsx_day_fill`` on every account row.
    """
    return (
        trades.groupBy("emsx_date", "emsx_sequence")
        .agg(
            F.sum("shares").alias("shares"),
            F.first("emsx_amount").alias("emsx_amount"),
            F.sum("filled").alias("filled"),
            F.first("emsx_day_fill").alias("emsx_day_fill"),
        )
        .where((F.col("shares") != F.col("emsx_amount")) | (F.col("filled") != F.col("emsx_day_fill")))
    )


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected orders (order number and reason) to the quarantine table."""
    rejects.write.mode("append").parquet(path)


def write_trades(trades: DataFrame, path: str) -> None:
    """Write the trades table partitioned by trade date, replacing only the dates present."""
    (
        trades.hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(path)
    )


# --- costs and checks --------------------------------------------------------------

RATE_KEYS = ["account", "broker", "country_exchange", "type"]


def with_fee_rates(trades: DataFrame, fees: DataFrame) -> DataFrame:
    """Attach the effective fee-schedule row: same account, prime, country and type, latest date on or before."""
    probes = trades.select(
        "account",
        F.col("prime_broker").alias("broker"),
        "country_exchange",
        F.when(F.col("swap") == "N", F.lit("PHYSICAL")).otherwise(F.lit("SWAP")).alias("type"),
        "trade_date",
    )
    dates = asof_dates(probes, "trade_date", fees, "date", keys=RATE_KEYS)
    rates = fees.dropDuplicates([*RATE_KEYS, "date"]).select(
        *RATE_KEYS,
        F.col("date").alias("asof_date"),
        "commission",
        "fees_buy",
        "fees_sell",
        "long_finance",
        "short_finance",
    )
    effective = dates.join(rates, [*RATE_KEYS, "asof_date"], "inner").drop("asof_date")
    keyed = trades.withColumn("broker", F.col("prime_broker")).withColumn(
        "type", F.when(F.col("swap") == "N", F.lit("PHYSICAL")).otherwise(F.lit("SWAP"))
    )
    return keyed.join(effective, [*RATE_KEYS, "trade_date"], "left").drop("broker", "type")


def with_costs(trades: DataFrame, fees: DataFrame) -> DataFrame:
    """Commission, fee and net local amount; buys and covers add costs, sells and shorts subtract."""
    df = with_fee_rates(trades, fees)
    buyish = F.col("side").isin("B", "C")
    fee_rate = F.when(buyish, F.col("fees_buy")).when(F.col("side").isin("S", "H"), F.col("fees_sell"))
    commission = F.col("principal_local") * F.col("commission")
    fee = F.col("principal_local") * fee_rate
    net = F.when(buyish, F.col("principal_local") + commission + fee).when(
        F.col("side").isin("S", "H"), F.col("principal_local") - commission - fee
    )
    return df.withColumn("commission_amt", commission).withColumn("fee", fee).withColumn("net_local", net)


def trade_costs_from(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame, fees: DataFrame) -> DataFrame:
    trades = trades_with_orders(blotter, master, fx_daily).where(F.col("filled") > 0)
    return with_costs(trades, fees).select(
        "emsx_sequence",
        "position",
        "principal_local",
        F.col("commission_amt").alias("commission"),
        "fee",
        "net_local",
    )


def trade_costs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return trade_costs_from(t.blotter_snapshots, t.security_master, t.fx_daily, t.fee_schedule)


def unallocated_trades_from(
    blotter: DataFrame, master: DataFrame, fx_daily: DataFrame, fees: DataFrame
) -> DataFrame:
    """Filled trades booked to an account that is not in the fee schedule."""
    known = fees.select("account").distinct()
    trades = allocate_trades_from(blotter, master, fx_daily).where(F.col("filled") > 0)
    return trades.join(known, "account", "left_anti").select(
        "trade_date", "emsx_sequence", "position", "account", "bb_code", "filled"
    )


def unallocated_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unallocated_trades_from(t.blotter_snapshots, t.security_master, t.fx_daily, t.fee_schedule)


def with_order_numbers(trades: DataFrame) -> DataFrame:
    """Order number from the notes (or the sequence), suffixed ``b`` for every repeat within a day."""
    first_field = F.trim(F.regexp_replace(F.split(F.col("emsx_notes"), r"\|").getItem(0), "#", ""))
    base = F.when(F.coalesce(first_field, F.lit("")) == "", F.col("emsx_sequence").cast("string")).otherwise(
        first_field
    )
    w = Window.partitionBy("trade_date", "_base").orderBy("emsx_sequence", "position")
    return (
        trades.withColumn("_base", base)
        .withColumn("_n", F.row_number().over(w))
        .withColumn("order_number", F.when(F.col("_n") == 1, F.col("_base")).otherwise(F.concat("_base", F.lit("b"))))
        .drop("_base", "_n")
    )


def unique_order_numbers_from(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    trades = trades_with_orders(blotter, master, fx_daily).where(F.col("filled") > 0)
    return with_order_numbers(trades).select("trade_date", "emsx_sequence", "position", "order_number")


def unique_order_numbers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unique_order_numbers_from(t.blotter_snapshots, t.security_master, t.fx_daily)


# --- oversight summaries -----------------------------------------------------------


def daily_trade_summary_from(blotter: DataFrame, master: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Daily volume and USD principal per account and prime broker."""
    trades = allocate_trades_from(blotter, master, fx_daily).where(F.col("filled") > 0)
    total = F.sum("principal_usd")
    swap_part = F.coalesce(F.sum(F.when(F.col("swap") == "Y", F.col("principal_usd"))), F.lit(0.0))
    return trades.groupBy("trade_date", "account", "prime_broker").agg(
        F.count_distinct("emsx_sequence").alias("orders"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("filled").cast("long").alias("filled"),
        total.alias("principal_usd"),
        F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(swap_part / total).alias("swap_share"),
    )


def daily_trade_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_trade_summary_from(t.blotter_snapshots, t.security_master, t.fx_daily)


def broker_fill_rates_from(blotter: DataFrame) -> DataFrame:
    """Per executing broker and day: orders, ordered and filled shares, fill rate, unfilled orders."""
    orders = with_routing(cutoff_orders(blotter, ["emsx_amount", *ROUTING_COLUMNS]))
    ordered = F.sum("emsx_amount")
    filled = F.sum("emsx_day_fill")
    return orders.groupBy("emsx_date", "exec_broker").agg(
        F.count(F.lit(1)).alias("orders"),
        ordered.cast("long").alias("ordered"),
        filled.cast("long").alias("filled"),
        F.when(ordered == 0, F.lit(None)).otherwise(filled / ordered).alias("fill_rate"),
        F.sum((F.col("emsx_day_fill") == 0).cast("long")).alias("unfilled_orders"),
    )


def broker_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    return broker_fill_rates_from(Tables(spark, base).blotter_snapshots)


# --- snapshot housekeeping ---------------------------------------------------------


def trading_date_from(blotter: DataFrame) -> DataFrame:
    return blotter.select("snapshot_ts").distinct().withColumn("trading_date", trading_date_of(F.col("snapshot_ts")))


def trading_date(spark: SparkSession, base: str) -> DataFrame:
    return trading_date_from(Tables(spark, base).blotter_snapshots)


def eod_snapshots(blotter: DataFrame) -> DataFrame:
    """Per day, the last snapshot before 18:30 and its row count; the latest day is skipped.

    Works on per-snapshot counts (one row per snapshot time), never on the
    blotter rows themselves.
    """
    per_snap = blotter.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "snapshot_day", F.to_date("snapshot_ts")
    )
    latest_day = per_snap.agg(F.max("snapshot_day").alias("snapshot_day"))
    early = per_snap.where(F.date_format("snapshot_ts", "HH:mm:ss") < ARCHIVE_BEFORE)
    best = early.groupBy("snapshot_day").agg(F.max(F.struct("snapshot_ts", "rows")).alias("b"))
    return best.join(latest_day, "snapshot_day", "left_anti").select(
        "snapshot_day", F.col("b.snapshot_ts").alias("snapshot_ts"), F.col("b.rows").alias("rows")
    )


def archive_eod_snapshots_from(blotter: DataFrame) -> DataFrame:
    return eod_snapshots(blotter)


def archive_eod_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return archive_eod_snapshots_from(Tables(spark, base).blotter_snapshots)


def append_eod_archive(spark: SparkSession, blotter: DataFrame, archive_path: str) -> int:
    """Append the chosen snapshots' rows to the archive, skipping days already archived.

    The archive is Parquet partitioned by ``snapshot_day``. Returns the number
    of days added; a rerun adds nothing.
    """
    chosen = eod_snapshots(blotter)
    try:
        done = spark.read.parquet(archive_path).select("snapshot_day").distinct()
        chosen = chosen.join(done, "snapshot_day", "left_anti")
    except Exception as err:  # no archive yet
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    picks = chosen.select("snapshot_day", "snapshot_ts")
    days = picks.count()
    if days:
        rows = blotter.join(picks, "snapshot_ts", "inner")
        rows.hint("rebalance", "snapshot_day").write.mode("append").partitionBy("snapshot_day").parquet(archive_path)
    return days


# --- identifier views of the blotter -----------------------------------------------


def normalize_tickers_from(blotter: DataFrame) -> DataFrame:
    return blotter.select("emsx_ticker").distinct().withColumn("bb_code", country_ticker(F.col("emsx_ticker")))


def normalize_tickers(spark: SparkSession, base: str) -> DataFrame:
    return normalize_tickers_from(Tables(spark, base).blotter_snapshots)


def complete_sedols_from(blotter: DataFrame) -> DataFrame:
    s = blotter.where(F.col("emsx_sedol").isNotNull()).select(F.trim("emsx_sedol").alias("emsx_sedol")).distinct()
    sedol7, valid = complete_sedol(F.col("emsx_sedol"))
    return s.select("emsx_sedol", sedol7.alias("sedol7"), valid.alias("valid"))


def complete_sedols(spark: SparkSession, base: str) -> DataFrame:
    return complete_sedols_from(Tables(spark, base).blotter_snapshots)
