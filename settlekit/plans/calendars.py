"""Business calendars and settlement dates.

Settlement dates use a per-country calendar of open days (Monday to Friday,
not a holiday of that country). Each calendar day carries the running count
of open days up to it, so "the n-th open day after T" is an equi-join on
(country, count + n) rather than a day-by-day loop. The calendar spans only
the traded dates plus a provable horizon, and is partitioned by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.codes import settlement_country, settlement_lag
from settlekit.functions.dates import add_weekdays, bd_ordinal, is_weekday
from settlekit.plans.trades import enrich_orders_from
from settlekit.sources.tables import Tables


def business_calendar_from(lots: DataFrame) -> DataFrame:
    """Weekdays from the first to the last internal book date, with ordinals and neighbours."""
    span = lots.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select("lo", F.explode(F.sequence("lo", "hi")).alias("date")).where(is_weekday(F.col("date")))
    first = bd_ordinal(F.col("lo"), weekend_forward=True)
    return days.select(
        "date",
        (bd_ordinal(F.col("date")) - first + 1).cast("int").alias("bd_index"),
        add_weekdays(F.col("date"), -1).alias("prev_bd"),
        add_weekdays(F.col("date"), 1).alias("next_bd"),
        add_weekdays(F.col("date"), -5).alias("minus_5_bd"),
    )


def business_calendar(spark: SparkSession, base: str) -> DataFrame:
    return business_calendar_from(Tables(spark, base).internal_lots)


def open_day_calendar(probes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per-country calendar: (cal_country, day, is_holiday, is_open, open_count).

    ``probes`` has ``cal_country``, ``trade_date`` and ``lag``. Each country's
    calendar runs from its first trade date to its last plus a horizon that
    cannot be outrun: every holiday delays settlement by at most one weekday
    (three calendar days), so lag weeks plus three days per holiday suffice.
    """
    hol = holidays.select(F.col("iso_country").alias("cal_country"), F.col("date").alias("day")).distinct()
    hol_count = hol.groupBy("cal_country").agg(F.count(F.lit(1)).alias("_n_hol"))
    span = (
        probes.groupBy("cal_country")
        .agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"), F.max("lag").alias("_lag"))
        .join(hol_count, "cal_country", "left")
    )
    horizon = F.coalesce(F.col("_lag"), F.lit(0)) * 7 + 7 + 3 * F.coalesce(F.col("_n_hol"), F.lit(0))
    days = span.select(
        "cal_country", F.explode(F.sequence(F.col("_lo"), F.date_add(F.col("_hi"), horizon.cast("int")))).alias("day")
    )
    marked = days.join(hol.withColumn("is_holiday", F.lit(True)), ["cal_country", "day"], "left").withColumn(
        "is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False))
    )
    marked = marked.withColumn("is_open", is_weekday(F.col("day")) & ~F.col("is_holiday"))
    w = Window.partitionBy("cal_country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("open_count", F.sum(F.col("is_open").cast("long")).over(w))


def _probes(orders: DataFrame) -> DataFrame:
    return (
        orders.select(F.col("emsx_date").alias("trade_date"), "country_exchange")
        .distinct()
        .withColumn("cal_country", settlement_country(F.col("country_exchange")))
        .withColumn("lag", settlement_lag(F.col("country_exchange")))
    )


def settlement_dates_for(probes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Settle date = T for lag 0, else the lag-th open day after T; null for unknown countries."""
    cal = open_day_calendar(probes.where(F.col("lag").isNotNull()), holidays)
    at_t = cal.select("cal_country", F.col("day").alias("trade_date"), F.col("open_count").alias("_base"))
    opens = cal.where("is_open").select("cal_country", F.col("open_count").alias("_target"), F.col("day").alias("_d"))
    df = probes.join(at_t, ["cal_country", "trade_date"], "left").withColumn("_target", F.col("_base") + F.col("lag"))
    df = df.join(opens, ["cal_country", "_target"], "left")
    settle = F.when(F.col("lag").isNull(), F.lit(None)).when(F.col("lag") == 0, F.col("trade_date")).otherwise(F.col("_d"))
    return df.select(
        F.col("trade_date").alias("emsx_date"), "country_exchange", "lag", settle.alias("settle_date")
    )


def landing_settlement_dates_for(probes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Settle date = T plus lag weekdays, then forward while that day is a holiday."""
    cal = open_day_calendar(probes.where(F.col("lag").isNotNull()), holidays)
    df = probes.withColumn(
        "_landing", F.when(F.col("lag") == 0, F.col("trade_date")).otherwise(add_weekdays(F.col("trade_date"), F.col("lag")))
    )
    at_landing = cal.select(
        "cal_country", F.col("day").alias("_landing"), "is_holiday", (F.col("open_count") + 1).alias("_target")
    )
    opens = cal.where("is_open").select("cal_country", F.col("open_count").alias("_target"), F.col("day").alias("_next"))
    df = df.join(at_landing, ["cal_country", "_landing"], "left").join(opens, ["cal_country", "_target"], "left")
    settle = F.when(F.col("lag").isNull(), F.lit(None)).when(
        F.coalesce(F.col("is_holiday"), F.lit(False)), F.col("_next")
    ).otherwise(F.col("_landing"))
    return df.select(
        F.col("trade_date").alias("emsx_date"), "country_exchange", "lag", settle.alias("settle_date")
    )


def settlement_dates_from(blotter, master, fx_daily, holidays) -> DataFrame:
    return settlement_dates_for(_probes(enrich_orders_from(blotter, master, fx_daily)), holidays)


def settlement_dates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return settlement_dates_from(t.blotter_snapshots, t.security_master, t.fx_daily, t.holidays)


def settlement_dates_landing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    probes = _probes(enrich_orders_from(t.blotter_snapshots, t.security_master, t.fx_daily))
    return landing_settlement_dates_for(probes, t.holidays)


def settlement_rejects(settled: DataFrame) -> DataFrame:
    """Trade date and country pairs whose country has no settlement convention."""
    return settled.where(F.col("lag").isNull()).select(
        "emsx_date", "country_exchange", F.lit("unknown settlement country").alias("reason")
    )


def settlement_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """Trade date and country pairs traded in a country with no settlement convention."""
    return settlement_rejects(settlement_dates(spark, base))
