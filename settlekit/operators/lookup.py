"""Unique-key lookup tables built from reference data.

A lookup must never multiply rows, so every dimension is reduced to one row
per key first, choosing the row with the smallest tie-break value (for the
security master: the smallest SEDOL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_by(
    df: DataFrame,
    key: Column | str,
    key_name: str,
    values: Sequence[Column | str],
    order: Column | str,
) -> DataFrame:
    """One row per non-null ``key``: the ``values`` of the row with the smallest ``order``."""
    k = F.col(key) if isinstance(key, str) else key
    o = F.col(order) if isinstance(order, str) else order
    vals = [F.col(v) if isinstance(v, str) else v for v in values]
    picked = (
        df.where(k.isNotNull())
        .groupBy(k.alias(key_name))
        .agg(F.min(F.struct(o.alias("_order"), *vals)).alias("_best"))
    )
    return picked.select(key_name, *[F.col(f"_best.{c}") for c in picked.schema["_best"].dataType.names[1:]])


def master_by_bb_code(master: DataFrame, *values: str) -> DataFrame:
    """Security master keyed by ``bb_code`` (smallest SEDOL wins)."""
    cols = values or ("sedol",)
    return unique_by(master, "bb_code", "_k_bb_code", [F.col(c).alias(f"m_{c}") for c in cols], "sedol")


def master_by_ric(master: DataFrame, *values: str) -> DataFrame:
    cols = values or ("bb_code",)
    return unique_by(master, "ric", "_k_ric", [F.col(c).alias(f"m_{c}") for c in cols], "sedol")


def master_by_sedol6(master: DataFrame, *values: str) -> DataFrame:
    """Security master keyed by the first six SEDOL characters."""
    cols = values or ("bb_code",)
    return unique_by(
        master, F.substring("sedol", 1, 6), "_k_sedol6", [F.col(c).alias(f"m_{c}") for c in cols], "sedol"
    )


def master_by_isin(master: DataFrame, *values: str) -> DataFrame:
    cols = values or ("bb_code",)
    return unique_by(master, "isin", "_k_isin", [F.col(c).alias(f"m_{c}") for c in cols], "sedol")


def lookup(df: DataFrame, dim: DataFrame, probe: Column, prefix: str) -> DataFrame:
    """Left join ``dim`` (one key column first, unique) on ``probe``; value columns get ``prefix``."""
    key = dim.columns[0]
    renamed = dim.select(F.col(key).alias(f"{prefix}_key"), *[F.col(c).alias(f"{prefix}{c[1:]}") for c in dim.columns[1:]])
    return df.join(renamed, probe == F.col(f"{prefix}_key"), "left").drop(f"{prefix}_key")
