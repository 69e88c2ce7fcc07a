"""As-of lookups on effective-dated data.

Spark has no as-of join. Effective dates are few (one per calendar day at
most), so the lookup is solved on the *distinct* dates only: probe dates and
effective dates are unioned, sorted, and each probe takes the last effective
date at or before it (or strictly before it). The result is a small
date-to-date map that is then equi-joined to the facts, so the facts
themselves are never range-joined or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_dates(
    probes: DataFrame,
    probe_col: str,
    effective: DataFrame,
    effective_col: str,
    strict: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Map each distinct probe value to the greatest effective value <= it (< it when ``strict``).

    ``keys`` partitions the lookup (per-key as-of); without keys the lookup is
    table-wide. Returns ``keys``, ``probe_col`` and ``asof_<effective_col>``
    (null when nothing qualifies).
    """
    k = list(keys)
    p = probes.select(*k, F.col(probe_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    e = effective.select(*k, F.col(effective_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    both = p.withColumn("_probe", F.lit(1)).unionByName(
        e.withColumn("_probe", F.lit(0)).withColumn("_eff", F.col("_v")), allowMissingColumns=True
    )
    # On equal values an effective row sorts before the probe (<=) or after it (<).
    tie = F.col("_probe").desc() if strict else F.col("_probe").asc()
    w = (Window.partitionBy(*k) if k else Window).orderBy(F.col("_v"), tie).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out_name = f"asof_{effective_col}"
    return (
        both.withColumn(out_name, F.last("_eff", ignorenulls=True).over(w))
        .where(F.col("_probe") == 1)
        .select(*k, F.col("_v").alias(probe_col), out_name)
    )


def fx_long(fx_daily: DataFrame, prefix: str = "xrate_usd") -> DataFrame:
    """Wide daily FX (one ``xrate_usd<ccy>`` column per currency) -> (date, currency, fx), USD = 1."""
    rate_cols = [c for c in fx_daily.columns if c.lower().startswith(prefix)]
    long = fx_daily.unpivot(["date"], rate_cols, "_col", "fx").select(
        "date",
        F.upper(F.substring(F.col("_col"), len(prefix) + 1, 10)).alias("currency"),
        F.col("fx").cast("double").alias("fx"),
    )
    usd = fx_daily.select("date", F.lit("USD").alias("currency"), F.lit(1.0).alias("fx"))
    return long.unionByName(usd)


def fx_on(df: DataFrame, date_col: str, currency: Column, fx_daily: DataFrame, out: str = "fx") -> DataFrame:
    """Add the FX rate (currency per USD) of the latest rate date on or before ``date_col``.

    One rate date serves every currency; a null value there is not looked up
    on earlier dates. USD is always 1.
    """
    dates = asof_dates(df, date_col, fx_daily, "date")
    rates = fx_long(fx_daily)
    with_date = df.join(dates, on=date_col, how="left").withColumn("_ccy", currency)
    joined = with_date.join(
        rates.select(F.col("date").alias("asof_date"), F.col("currency").alias("_ccy"), F.col("fx").alias("_fx")),
        on=["asof_date", "_ccy"],
        how="left",
    )
    return joined.withColumn(out, F.when(F.col("_ccy") == "USD", F.lit(1.0)).otherwise(F.col("_fx"))).drop(
        "_ccy", "_fx", "asof_date"
    )
