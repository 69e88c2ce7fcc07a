"""Keep the holdings table current as position report files arrive.

Each micro-batch adds its lines to a log of batches, then rebuilds every
touched report date from *all* lines of that date in the log (each file and
line once) and replaces exactly those dates in the holdings table. A
corrected file therefore supersedes its original even when they arrive in
different batches. The log is only ever added to, so a failure at any point loses no line: the
batch runs again and replaces its own part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.sinks import log_batch, logged_dates, replace_dates
from settlekit.plans.holdings import consolidate_holdings_from
from settlekit.session import checkpoint_root, work_dir
from settlekit.sources.tables import Tables, arriving_files

STREAM_COLUMNS = [
    "h_ref",
    "date",
    "prime",
    "account",
    "src_file",
    "line_no",
    "bb_code",
    "on_swap",
    "type",
    "quantity",
    "ref_spread",
    "z_sedol",
]
# Row ids are the date's day number times this, plus the row's number in its rebuild. No rebuild
# holds 2^46 rows, and day numbers below 2^17 still fit a 64-bit id.
_DAY_STRIDE = 1 << 46


def _rebuild(spark: SparkSession, master: DataFrame, log_path: str, holdings_path: str):
    def rebuild(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, log_path, batch_id, "report_date")
        seen = logged_dates(spark, log_path, batch_id, "report_date")
        holdings = consolidate_holdings_from(seen.dropDuplicates(["src_file", "line_no"]).select(batch.columns), master)
        holdings = holdings.withColumn("h_ref", F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long") * _DAY_STRIDE + F.col("h_ref"))
        replace_dates(holdings, holdings_path, "date")

    return rebuild


def run_holdings_refresh(
    spark: SparkSession,
    source_dir: str,
    schema,
    master: DataFrame,
    log_path: str,
    holdings_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1000,
) -> None:
    """Process every position file available under ``source_dir``, then stop."""
    checkpoint_root(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(_rebuild(spark, master, log_path, holdings_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refresh_holdings_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the position table's files and return the holdings table."""
    t = Tables(spark, base)
    root = work_dir(spark, "holdings-refresh")
    source, schema = arriving_files(base, "position_lines"), t.position_lines.schema
    run_holdings_refresh(spark, source, schema, t.security_master, f"{root}/log", f"{root}/holdings", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/holdings").select(*STREAM_COLUMNS)
