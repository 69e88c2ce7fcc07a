"""Replay a table as a folder of arriving files.

Rows are written in order of a time column, one write per period, so file
modification times follow the period order a file stream source reads in.
Each period lands whole (rows of one period never split across writes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_files(df: DataFrame, order_col: str, path: str, unit: str = "month") -> int:
    """Append ``df`` to ``path`` one ``unit`` of ``order_col`` at a time; returns the number of writes."""
    period = F.date_trunc(unit, F.col(order_col).cast("timestamp"))
    keyed = df.withColumn("_period", period)
    periods = [r[0] for r in keyed.select("_period").distinct().orderBy("_period").collect()]
    for p in periods:
        cond = F.col("_period").isNull() if p is None else (F.col("_period") == F.lit(p))
        keyed.where(cond).drop("_period").coalesce(1).write.mode("append").parquet(path)
    return len(periods)
