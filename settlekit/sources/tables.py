"""Load the firm's tables by name from a folder of Parquet files.

Each table is one ``<name>.parquet`` under a base folder. Reading is lazy,
so Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reference tables that do not grow with trading volume.
REFERENCE_TABLES = ("security_master", "security_changes", "fx_daily", "holidays", "fee_schedule")

# Fact tables that grow with trading volume.
FACT_TABLES = (
    "blotter_snapshots",
    "position_lines",
    "internal_lots",
    "cash_tickets",
    "broker_cashflows",
    "admin_valuations",
    "inbound_files",
)


def arriving_files(base: str, name: str) -> str:
    """Files of table ``name`` as the source of a stream; the braces let a stream read a table that is a single file."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables in one folder: ``Tables(spark, base).cash_tickets``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
