"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(file).orderBy(line)`` puts a whole file into
one task. Here each file is cut into fixed-size blocks of line numbers; the
ordered work runs per block, and only one summary row per block crosses
blocks. A file holding a third of all lines is then spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block for block-wise scans; large enough that the block summary
# stays tiny, small enough that no block is a bottleneck.
BLOCK_LINES = 1 << 16


def fill_down(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    value: Column,
    out: str,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Carry the last non-null ``value`` down each partition in ``order``.

    ``out`` is the row's own value when non-null, else the nearest earlier
    non-null value of the same partition, else null. ``order`` must be an
    integral column (a line number).
    """
    part = list(partition)
    d = df.withColumn("_blk", F.floor(F.col(order) / block_lines)).withColumn("_val", value)
    within = (
        Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_local", F.last("_val", ignorenulls=True).over(within))
    last_in_block = d.groupBy(*part, "_blk").agg(
        F.max(F.when(F.col("_val").isNotNull(), F.struct(F.col(order).alias("o"), F.col("_val").alias("v")))).alias(
            "_last"
        )
    )
    earlier = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(
        *part, "_blk", F.last(F.col("_last.v"), ignorenulls=True).over(earlier).alias("_carry")
    )
    return (
        d.join(carry, [*part, "_blk"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_blk", "_val", "_local", "_carry")
    )


def sequential_ids(
    df: DataFrame,
    order: Sequence[str],
    line: str,
    out: str,
    start: int = 1,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order`` columns then ``line``.

    Rows are counted per (``order``, line block); a running sum over those
    counts (one row per block) gives each block's offset, and rows are then
    numbered within their block.
    """
    keys = list(order)
    d = df.withColumn("_blk", F.floor(F.col(line) / block_lines))
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*keys, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, "_blk").orderBy(line)
    return (
        d.join(offsets, [*keys, "_blk"], "left")
        .withColumn(out, (F.row_number().over(within) + F.col("_offset") + (start - 1)).cast("long"))
        .drop("_blk", "_offset")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in an explicit total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def cumulative_share(df: DataFrame, partition: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` divided by the partition's largest running sum, plus rank."""
    w = Window.partitionBy(*partition).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*partition)
    return (
        df.withColumn("rank", F.row_number().over(w))
        .withColumn("_running", F.sum(value).over(running))
        .withColumn("cum_share", F.try_divide(F.col("_running"), F.max("_running").over(whole)))
        .drop("_running")
    )
