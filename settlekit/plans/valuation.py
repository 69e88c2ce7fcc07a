"""Month-end valuation: internal books against the fund administrator.

Valuation dates are the last book date of each calendar month, found with
one aggregate over the books' dates and equi-joined back. Administrator
identifiers are mapped through unique-key lookups; both sides are summed per
key in one grouped pass (see ``settlekit.operators.reconcile``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.identifiers import admin_ric
from settlekit.operators.lookup import unique_by
from settlekit.operators.reconcile import combine_sides
from settlekit.operators.windows import cumulative_share
from settlekit.plans.securities import traded_ticker_map_from
from settlekit.sources.tables import Tables

THRESHOLD = 10
CENTS = "decimal(28,2)"


def month_end_lots(lots: DataFrame) -> DataFrame:
    """Lots dated on the last book date of their calendar month."""
    ends = lots.groupBy(F.trunc("date", "month").alias("_m")).agg(F.max("date").alias("date"))
    return lots.join(ends.select("date"), "date", "left_semi")


def _all_or_null(term: Column) -> Column:
    """Sum of ``term``, or null when any term is null."""
    return F.when(F.max(term.isNull().cast("int")) == 1, F.lit(None)).otherwise(F.sum(term))


def swap_valuation_from(lots: DataFrame) -> DataFrame:
    """Quantity and unrealised USD P&L of swap lots at each month end."""
    now = F.try_divide(F.col("price_local_now"), F.col("fx_rate_now"))
    cost = F.try_divide(F.col("price_local_adj"), F.col("fx_rate_adj"))
    term = F.col("quantity_adj") * (now - cost)
    return (
        month_end_lots(lots)
        .where(F.col("on_swap") == "SWAP")
        .groupBy(
            "date", "bb_code", "name", F.col("curr_underlying").alias("currency"), "price_local_now", "fx_rate_now"
        )
        .agg(F.sum("quantity_adj").alias("quantity"), _all_or_null(term).alias("pnl_usd"))
    )


def swap_valuation(spark: SparkSession, base: str) -> DataFrame:
    return swap_valuation_from(Tables(spark, base).internal_lots)


def physical_valuation_from(lots: DataFrame) -> DataFrame:
    """Quantity and USD market value of physical lots at each month end, cash lines excluded."""
    value = F.col("quantity_adj") * F.try_divide(F.col("price_local_now"), F.col("fx_rate_now"))
    return (
        month_end_lots(lots)
        .where((F.col("on_swap") == "PHYSICAL") & (F.col("bb_code").isNull() | ~F.col("bb_code").contains("CASH")))
        .groupBy("date", "bb_code", "price_local_now", "fx_rate_now")
        .agg(F.sum("quantity_adj").alias("quantity"), _all_or_null(value).alias("value_usd"))
    )


def physical_valuation(spark: SparkSession, base: str) -> DataFrame:
    return physical_valuation_from(Tables(spark, base).internal_lots)


def swap_position_mtm_from(lots: DataFrame) -> DataFrame:
    """Month-end swap positions per ticker and prime: quantity, open price and mark-to-market in USD."""
    cost = F.try_divide(F.col("price_local_adj"), F.col("fx_rate_adj"))
    df = (
        month_end_lots(lots)
        .where(F.col("on_swap") == "SWAP")
        .withColumn("price_usd_now", F.try_divide(F.col("price_local_now"), F.col("fx_rate_now")))
    )
    g = df.groupBy("date", "bb_code", "name", "prime", "price_usd_now").agg(
        F.sum("quantity_adj").alias("quantity"),
        F.sum(F.col("quantity_adj") * cost).alias("_cost"),
        F.sum(F.col("quantity_adj") * (F.col("price_usd_now") - cost)).alias("mtm_usd"),
    )
    return g.select(
        "date",
        "bb_code",
        "name",
        "prime",
        "price_usd_now",
        "quantity",
        F.when(F.col("quantity") == 0, F.lit(None)).otherwise(F.try_divide(F.col("_cost"), F.col("quantity"))).alias(
            "open_price_usd"
        ),
        "mtm_usd",
    )


def swap_position_mtm(spark: SparkSession, base: str) -> DataFrame:
    return swap_position_mtm_from(Tables(spark, base).internal_lots)


# --- administrator side ------------------------------------------------------------


def admin_swaps(valuations: DataFrame, master: DataFrame) -> DataFrame:
    """Administrator CFD rows with ``ric`` normalised and ``bb_code`` mapped (null when unknown)."""
    tickers = unique_by(
        traded_ticker_map_from(master), "ric_traded", "_k", [F.col("bb_code_traded").alias("bb_code")], "sedol"
    )
    cfd = valuations.where(F.col("asset_type") == "CFD").withColumn("ric", admin_ric(F.col("investment")))
    return cfd.join(tickers, cfd.ric == tickers._k, "left").drop("_k")


def admin_equities(valuations: DataFrame, master: DataFrame) -> DataFrame:
    """Administrator listed-equity rows mapped by ISIN, then by the first six SEDOL characters."""
    by_isin = unique_by(master, "isin", "_ki", [F.col("bb_code").alias("_bb_isin")], "sedol")
    by_sedol = unique_by(master, F.substring("sedol", 1, 6), "_ks", [F.col("bb_code").alias("_bb_sedol")], "sedol")
    eq = valuations.where(F.col("asset_type") == "EQYLST").withColumn("_inv", F.trim("investment"))
    eq = eq.join(by_isin, eq._inv == by_isin._ki, "left").join(
        by_sedol, F.substring(eq._inv, 1, 6) == by_sedol._ks, "left"
    )
    return eq.withColumn("bb_code", F.coalesce("_bb_isin", "_bb_sedol")).drop("_ki", "_ks", "_bb_isin", "_bb_sedol")


def unmapped_admin(mapped: DataFrame) -> DataFrame:
    """Administrator securities that map to no ticker, with row count and value."""
    return (
        mapped.where(F.col("bb_code").isNull())
        .groupBy("valuation_date", "asset_type", "investment")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("final_value").alias("final_value"))
    )


def valuation_status(admin: DataFrame, internal: DataFrame) -> DataFrame:
    """Round each side to cents, diff = admin - internal, comment ``check`` above the threshold."""
    g = combine_sides(
        internal.select("date", "bb_code", F.col("value").alias("_internal")),
        admin.select("date", "bb_code", F.col("value").alias("_admin")),
        ["date", "bb_code"],
        [F.sum("_internal").alias("_i"), F.sum("_admin").alias("_a")],
    )
    admin_value = F.when(F.col("has_right"), F.bround(F.col("_a"), 2).cast(CENTS))
    internal_value = F.when(F.col("has_left"), F.bround(F.col("_i"), 2).cast(CENTS))
    both = F.col("has_left") & F.col("has_right")
    diff = F.when(both, (admin_value - internal_value).cast(CENTS))
    return g.select(
        "date",
        "bb_code",
        admin_value.alias("admin_value"),
        internal_value.alias("internal_value"),
        diff.alias("diff"),
        F.when(both & (F.abs(diff) > THRESHOLD), F.lit("check")).alias("comment"),
        F.when(~F.col("has_left"), F.lit("internal missing"))
        .when(~F.col("has_right"), F.lit("admin missing"))
        .otherwise(F.lit("matched"))
        .alias("status"),
    )


def reconcile_swap_valuations_from(valuations: DataFrame, lots: DataFrame, master: DataFrame) -> DataFrame:
    admin = admin_swaps(valuations, master).where(F.col("bb_code").isNotNull())
    internal = swap_valuation_from(lots).select("date", "bb_code", F.col("pnl_usd").alias("value"))
    return valuation_status(
        admin.select(F.col("valuation_date").alias("date"), "bb_code", F.col("final_value").alias("value")), internal
    )


def reconcile_swap_valuations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_swap_valuations_from(t.admin_valuations, t.internal_lots, t.security_master)


def ranked_report(recon: DataFrame) -> DataFrame:
    """Add ``rank`` per valuation date: signed diff descending, nulls last (ties by ticker)."""
    from pyspark.sql import Window

    w = Window.partitionBy("date").orderBy(F.col("diff").desc_nulls_last(), F.col("bb_code").asc_nulls_last())
    return recon.withColumn("rank", F.row_number().over(w))


def write_valuation_report(recon: DataFrame, path: str) -> None:
    """One CSV per valuation date, rows ranked by signed difference."""
    from settlekit.operators.sinks import write_partitioned_csv

    ranked = ranked_report(recon)
    cols = ["rank", "bb_code", "admin_value", "internal_value", "diff", "comment", "status"]
    write_partitioned_csv(ranked, path, ["date"], cols, header=True, order=[F.col("rank")])


def reconcile_physical_valuations_from(valuations: DataFrame, lots: DataFrame, master: DataFrame) -> DataFrame:
    admin = admin_equities(valuations, master).where(F.col("bb_code").isNotNull())
    internal = physical_valuation_from(lots).select("date", "bb_code", F.col("value_usd").alias("value"))
    return valuation_status(
        admin.select(F.col("valuation_date").alias("date"), "bb_code", F.col("final_value").alias("value")), internal
    )


def reconcile_physical_valuations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_physical_valuations_from(t.admin_valuations, t.internal_lots, t.security_master)


def reconcile_nav_swaps_from(valuations: DataFrame, lots: DataFrame, master: DataFrame) -> DataFrame:
    """Internal swap MTM against the administrator's MTM and cash adjustment, per ticker and prime."""
    admin = admin_swaps(valuations, master).where(F.col("bb_code").isNotNull()).select(
        F.col("valuation_date").alias("date"),
        "bb_code",
        F.col("sheet").alias("prime"),
        F.col("contracts").alias("_aq"),
        F.col("mtm_usd").alias("_am"),
        F.col("cash_adjustment").alias("_aa"),
    )
    internal = swap_position_mtm_from(lots).select(
        "date", "bb_code", "prime", F.col("quantity").alias("_iq"), F.col("mtm_usd").alias("_im")
    )
    g = combine_sides(
        internal,
        admin,
        ["date", "bb_code", "prime"],
        [F.sum(c).alias(c) for c in ["_iq", "_im", "_aq", "_am", "_aa"]],
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast("double")

    return g.select(
        "date",
        "bb_code",
        "prime",
        z("_iq").alias("internal_quantity"),
        z("_aq").alias("admin_quantity"),
        z("_im").alias("internal_mtm"),
        z("_am").alias("admin_mtm"),
        z("_aa").alias("admin_adjustment"),
        (z("_im") - z("_am") - z("_aa")).alias("diff"),
    )


def reconcile_nav_swaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_nav_swaps_from(t.admin_valuations, t.internal_lots, t.security_master)


def dividend_accrual_report_from(valuations: DataFrame, master: DataFrame) -> DataFrame:
    """Accrued dividends at each month end with the ticker resolved from the SEDOL."""
    by_sedol = unique_by(master, F.substring("sedol", 1, 6), "_ks", [F.col("bb_code").alias("bb_code")], "sedol")
    acc = valuations.where(F.col("asset_type") == "DIVACC").withColumn(
        "sedol", F.substring(F.trim("investment"), 1, 6)
    )
    return acc.join(by_sedol, acc.sedol == by_sedol._ks, "left").select(
        "src_file", "row_no", "valuation_date", "sedol", "bb_code", F.col("final_value").alias("accrued_usd")
    )


def dividend_accrual_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dividend_accrual_report_from(t.admin_valuations, t.security_master)


def holdings_concentration_from(lots: DataFrame) -> DataFrame:
    """Per day and account: holdings ranked by absolute USD notional with cumulative share."""
    notional = F.abs(F.col("quantity_adj") * F.try_divide(F.col("price_local_now"), F.col("fx_rate_now")))
    per = (
        lots.withColumn("_n", notional)
        .where(F.col("_n").isNotNull() & F.col("bb_code").isNotNull())
        .groupBy("date", "account", "bb_code")
        .agg(F.sum("_n").alias("notional"))
    )
    return cumulative_share(
        per, ["date", "account"], [F.col("notional").desc(), F.col("bb_code").asc()], "notional"
    ).select("date", "account", "bb_code", "notional", F.col("rank").cast("int").alias("rank"), "cum_share")


def holdings_concentration(spark: SparkSession, base: str) -> DataFrame:
    return holdings_concentration_from(Tables(spark, base).internal_lots)


def unmapped_admin_securities(spark: SparkSession, base: str) -> DataFrame:
    """Administrator swap and listed-equity ids that map to no ticker, with row count and value."""
    t = Tables(spark, base)
    swaps = admin_swaps(t.admin_valuations, t.security_master)
    equities = admin_equities(t.admin_valuations, t.security_master)
    cols = ["valuation_date", "asset_type", "investment", "bb_code", "final_value"]
    return unmapped_admin(swaps.select(*cols).unionByName(equities.select(*cols)))
