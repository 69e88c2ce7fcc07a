"""Futures contracts with their multipliers as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.identifiers import country_ticker
from settlekit.operators.lookup import unique_by
from settlekit.plans.securities import forward_asof
from settlekit.plans.tickets import normalize_tickets_from
from settlekit.sources.tables import Tables

#: Today's multipliers hold from the last recorded change on.
TODAY = "9999-12-31"


def futures_contract_master_from(history: DataFrame, master: DataFrame) -> DataFrame:
    """Every multiplier that a contract ever had: when it was last recorded, and whether it holds today. Expired contracts are included."""
    futures = master.where("sec_type = 'FUT'")
    seen = history.select("bb_code", "multiplier", "date", F.lit(False).alias("today"))
    today = futures.select("bb_code", "multiplier", F.lit(None).cast("date").alias("date"), F.lit(True).alias("today"))
    found = seen.unionByName(today).where("multiplier IS NOT NULL").groupBy("bb_code", "multiplier").agg(F.max("date").alias("last_date"), F.max("today").alias("current"))
    return found.join(unique_by(futures, "bb_code", "bb_code", ["ric"], "sedol"), "bb_code", "left")


def futures_contract_master(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return futures_contract_master_from(t.futures_history, t.security_master)


def futures_multiplier_asof_from(history: DataFrame, master: DataFrame, traded: DataFrame) -> DataFrame:
    """Multiplier of each futures contract on each date of ``traded`` (``bb_code``, ``date``).

    It is that of the first record on or after the date, today's value being the last one, else of the last before it. Other securities are left out.
    """
    today = master.where("sec_type = 'FUT'").select("bb_code", F.lit(TODAY).cast("date").alias("date"), "multiplier")
    known = history.select("bb_code", "date", "multiplier").unionByName(today).where("multiplier IS NOT NULL")
    return forward_asof(traded.distinct().join(known.select("bb_code"), "bb_code", "left_semi"), known, "bb_code", "date", "multiplier")


def futures_multiplier_asof(spark: SparkSession, base: str) -> DataFrame:
    """Multipliers on the dates when contracts were traded, in the blotter or by hand."""
    t = Tables(spark, base)
    blotter = t.blotter_snapshots.select(country_ticker(F.col("emsx_ticker")).alias("bb_code"), F.col("emsx_date").alias("date"))
    by_hand = normalize_tickets_from(t.manual_tickets).select(F.col("ticker").alias("bb_code"), F.col("trade_date").alias("date"))
    return futures_multiplier_asof_from(t.futures_history, t.security_master, blotter.distinct().union(by_hand))
