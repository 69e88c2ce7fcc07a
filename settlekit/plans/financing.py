"""Financing of swap positions: the spread each one is charged, whether it was agreed, and who would charge less."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.asof import asof_dates
from settlekit.operators.lookup import lookup, master_by_bb_code, master_by_sedol6
from settlekit.plans.holdings import normalized_lines
from settlekit.session import materialize
from settlekit.sources.tables import Tables

SWAPS = ("SWAP", "SWAP_FF")


def loan_rates(rate_lines: DataFrame, *keys: Column) -> DataFrame:
    """Percent spread per report date, ``keys`` and side, weighted by quantity.

    Equal lines count once, lines without a spread not at all. There is no rate where the weights sum to zero.
    """
    known = rate_lines.where(F.col("spread").isNotNull()).distinct()
    rate = F.try_divide(F.sum(F.col("spread") * F.col("quantity")), F.sum("quantity"))
    return known.groupBy("report_date", *keys, "side").agg(rate.alias("rate")).where("rate IS NOT NULL")


# --- spread of every swap holding --------------------------------------------------


def attach_spreads_from(lines: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """Swap holdings with the spread (a fraction) of the broker's rate report, and where it comes from.

    The first that is known counts: the rate of the holding's SEDOL and side, of its RIC and side, of the broker's own id and side, the spread on the
    position line, zero. On days when a broker sends no rates, those of its last report before apply.
    """
    swaps = materialize(
        normalized_lines(lines)
        .where(F.col("on_swap").isin(*SWAPS))
        .select("date", "prime", "account", "src_file", "line_no", "sedol", "ric", "bb_code", "type", "quantity", "ref_spread")
    )
    rates = rate_lines.withColumns({"prime": F.col("broker"), "sedol6": F.substring("sedol", 1, 6)})
    used = asof_dates(swaps, "date", rates, "report_date", keys=["prime"])
    df = swaps.join(used, ["prime", "date"], "left")
    for name, key, own in (("sedol", "sedol6", F.substring("sedol", 1, 6)), ("ric", "ric", F.col("ric")), ("broker id", "broker_id", F.col("bb_code"))):
        known = loan_rates(rates.where(F.col(key).isNotNull()), F.col("prime"), F.col(key))
        known = known.select(F.col("report_date").alias("asof_report_date"), "prime", F.col(key).alias("_key"), F.col("side").alias("type"), F.col("rate").alias(f"by {name}"))
        df = df.withColumn("_key", own).join(known, ["asof_report_date", "prime", "_key", "type"], "left").drop("_key")
    found = [(name, F.col(f"by {name}") / 100) for name in ("sedol", "ric", "broker id")] + [("own", F.col("ref_spread"))]
    source = F.coalesce(*(F.when(value.isNotNull(), F.lit(name)) for name, value in found), F.lit("none"))
    return df.select(*swaps.columns, F.coalesce(*(value for _, value in found), F.lit(0.0)).alias("spread"), source.alias("spread_source"))


def attach_spreads(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attach_spreads_from(t.position_lines, t.loan_rate_lines)


# --- charged against agreed ----------------------------------------------------------


def check_financing_rates_from(lines: DataFrame, master: DataFrame, fees: DataFrame) -> DataFrame:
    """Spread charged on every swap line against the fee schedule in force, and what the excess costs in a year.

    The schedule row is that of the line's account, broker and country of listing with the latest date on or before the
    line's. The country comes from the SEDOL, else from the ticker.
    """
    swaps = normalized_lines(lines).where(F.col("on_swap").isin(*SWAPS) & F.col("ref_spread").isNotNull())
    swaps = lookup(swaps, master_by_sedol6(master, "country_exchange"), F.substring("sedol", 1, 6), "_s")
    swaps = lookup(swaps, master_by_bb_code(master, "country_exchange"), F.col("bb_code"), "_b")
    country = F.coalesce("_s_country_exchange", "_b_country_exchange").alias("country")
    swaps = materialize(swaps.select("src_file", "line_no", "date", "prime", "account", "type", country, "ref_spread", "net_notional_usd"))

    keys = ["account", "prime", "country"]
    rates = fees.where("type = 'SWAP'").select("account", F.col("broker").alias("prime"), F.col("country_exchange").alias("country"), F.col("date").alias("since"), "long_finance", "short_finance")
    used = asof_dates(swaps, "date", rates, "since", keys=keys).withColumnRenamed("asof_since", "since")
    agreed = used.join(rates.dropDuplicates([*keys, "since"]), [*keys, "since"]).drop("since")

    df = swaps.join(agreed, [*keys, "date"], "left")
    df = df.withColumn("agreed", F.when(F.col("type") == "L", F.col("long_finance")).when(F.col("type") == "S", F.col("short_finance")) / 100)
    df = df.withColumn("excess", F.round(F.col("ref_spread") - F.col("agreed"), 8))
    status = F.when(F.col("excess").isNull(), "no rate").when(F.col("excess") > 0, "over").when(F.col("excess") < 0, "under").otherwise("agreed")
    cost = F.col("excess") * F.abs(F.col("net_notional_usd").cast("double"))
    return df.select(
        "src_file", "line_no", "date", "prime", "account", "type", F.col("ref_spread").alias("charged"), "agreed", "excess", cost.alias("yearly_cost_usd"), status.alias("status")
    )


def check_financing_rates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return check_financing_rates_from(t.position_lines, t.security_master, t.fee_schedule)


# --- cheapest broker ---------------------------------------------------------------


def cheapest_financing_from(lots: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """Per day, prime, ticker and side of the swap book: the prime's rate, the lowest rate of any broker, and a year's saving at it."""
    side = F.when(F.col("quantity_adj") > 0, "L").otherwise("S")
    value = F.coalesce(F.try_divide(F.abs("quantity_adj") * F.col("price_local_now"), F.col("fx_rate_now")), F.lit(0.0))
    held = lots.where(F.col("on_swap").isin(*SWAPS) & F.col("bb_code").isNotNull() & (F.col("quantity_adj") != 0))
    held = held.groupBy("date", "prime", "bb_code", side.alias("side")).agg(F.sum(value).alias("value_usd"))
    rates = loan_rates(rate_lines, F.col("broker"), F.col("broker_id")).select(
        F.col("report_date").alias("date"), F.col("broker").alias("prime"), F.col("broker_id").alias("bb_code"), "side", F.round("rate", 9).alias("own_rate")
    )
    best = rates.groupBy("date", "bb_code", "side").agg(F.min(F.struct(F.col("own_rate").alias("best_rate"), F.col("prime").alias("best_prime"))).alias("best"))
    df = held.join(rates, ["date", "prime", "bb_code", "side"], "left").join(best.select("date", "bb_code", "side", "best.*"), ["date", "bb_code", "side"], "left")
    best_prime = F.when(F.col("own_rate") == F.col("best_rate"), F.col("prime")).otherwise(F.col("best_prime"))
    saving = (F.col("own_rate") - F.col("best_rate")) / 100 * F.col("value_usd")
    return df.select("date", "prime", "bb_code", "side", "value_usd", "own_rate", "best_rate", best_prime.alias("best_prime"), saving.alias("saving_usd"))


def cheapest_financing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cheapest_financing_from(t.internal_lots, t.loan_rate_lines)
