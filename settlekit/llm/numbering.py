"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def numbered(df: DataFrame, group: str, block: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... inside each ``group``, ordered by ``block`` and then by ``order``.

    ``block`` is a whole number that deals a group's rows to many tasks. Each block is
    numbered on its own and starts where the counts of the blocks before
    it end, so only one row per block meets in one task. ``df`` is read
    twice and should be a stored table. Neither ``group`` nor ``block`` may be null.
    """
    df = df.withColumn("_block", block)
    counts = df.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return df.withColumn("_in", inside).join(starts, [group, "_block"]).withColumn(name, F.col("_start") + F.col("_in")).drop("_block", "_in", "_start")
