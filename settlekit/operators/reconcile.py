"""Matching of amounts from two or more sources by key.

Both sides of a comparison are tagged, unioned and aggregated in a single ``groupBy``: each
key's sums come out of one shuffle with map-side partial aggregation, hot keys
are pre-aggregated before they move, and a null key value forms its own
group exactly as a null-safe full outer join would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.amounts import MONEY

MATCHED = "matched"
BREAK = "break"


def combine_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Group both sides' rows by ``keys`` in one pass.

    ``left`` and ``right`` carry the key columns plus side-specific columns
    with distinct names; ``aggs`` aggregate those. The result has the keys,
    the aggregates, and boolean ``has_left`` / ``has_right`` flags telling
    whether the key had rows on that side.
    """
    lt = left.withColumn("_on_left", F.lit(True))
    rt = right.withColumn("_on_right", F.lit(True))
    both = lt.unionByName(rt, allowMissingColumns=True)
    return both.groupBy(*keys).agg(
        *aggs,
        F.coalesce(F.max("_on_left"), F.lit(False)).alias("has_left"),
        F.coalesce(F.max("_on_right"), F.lit(False)).alias("has_right"),
    )


def align_sums(keys: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Any number of sources side by side: one row per key with the sums of every source's own columns.

    A sum is null where no source has a number for it. A column that several sources carry is summed over
    all of them. The sources are stacked and grouped once, so each further one costs no further join.
    """
    rows = reduce(lambda done, more: done.unionByName(more, allowMissingColumns=True), sources)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def status(
    has_left: Column,
    has_right: Column,
    diff: Column,
    threshold: float = 10,
    left_missing: str = "internal missing",
    right_missing: str = "broker missing",
) -> Column:
    """First that applies: left missing, right missing, |diff| over threshold, matched."""
    return (
        F.when(~has_left, F.lit(left_missing))
        .when(~has_right, F.lit(right_missing))
        .when(F.abs(diff) > threshold, F.lit(BREAK))
        .otherwise(F.lit(MATCHED))
    )


def reconcile_amounts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_name: str = "internal_amount",
    right_name: str = "broker_amount",
    threshold: float = 10,
    extra_aggs: Sequence[Column] = (),
    left_missing: str = "internal missing",
    right_missing: str = "broker missing",
) -> DataFrame:
    """Sum each side by key and compare.

    ``left`` has the keys and a column ``left_name`` (one value per row);
    ``right`` likewise with ``right_name``. Output: keys, extra aggregates,
    both sums (null for a side without rows), ``diff`` = right - left with a
    missing side as 0, and ``status``.
    """
    aggs = [
        F.sum(left_name).cast(MONEY).alias(left_name),
        F.sum(right_name).cast(MONEY).alias(right_name),
        *extra_aggs,
    ]
    g = combine_sides(left, right, keys, aggs)
    left_amt = F.when(F.col("has_left"), F.coalesce(F.col(left_name), F.lit(0)).cast(MONEY))
    right_amt = F.when(F.col("has_right"), F.coalesce(F.col(right_name), F.lit(0)).cast(MONEY))
    diff = (F.coalesce(right_amt, F.lit(0)) - F.coalesce(left_amt, F.lit(0))).cast(MONEY)
    return g.select(
        *keys,
        *[a for a in g.columns if a not in set(keys) | {left_name, right_name, "has_left", "has_right"}],
        left_amt.alias(left_name),
        right_amt.alias(right_name),
        diff.alias("diff"),
        status(F.col("has_left"), F.col("has_right"), diff, threshold, left_missing, right_missing).alias(
            "status"
        ),
    )
