"""Latest state of every order as blotter snapshots arrive.

Fills are cumulative, so an order's state is its row with the greatest
snapshot time, never a sum over snapshots. Each micro-batch reduces its rows
to one per order and adds these to a log of batches. The state of every order date it
touches is then built from the log and replaced. The log is only ever added to, so a
failure at any point loses nothing: the batch runs again and replaces its own part of the log. Late
copies and repeated files leave the same final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.sinks import log_batch, logged_dates, replace_dates
from settlekit.session import checkpoint_root, work_dir
from settlekit.sources.tables import Tables, arriving_files

STATE_COLUMNS = ["emsx_status", "emsx_amount", "emsx_day_fill", "emsx_day_avg_price"]
KEY = ["emsx_date", "emsx_sequence"]


def latest_order_state(rows: DataFrame) -> DataFrame:
    """One row per (order date, order number) of sub-type O rows: the one with the greatest snapshot time."""
    best = (
        rows.where(F.col("msg_sub_type") == "O")
        .groupBy(*KEY)
        .agg(F.max(F.struct("snapshot_ts", *STATE_COLUMNS)).alias("s"))
    )
    return best.select(*KEY, "s.snapshot_ts", *[f"s.{c}" for c in STATE_COLUMNS])


def _merge_into(spark: SparkSession, log_path: str, state_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        log_batch(latest_order_state(batch), log_path, batch_id, "emsx_date")
        seen = logged_dates(spark, log_path, batch_id, "emsx_date").withColumn("msg_sub_type", F.lit("O"))
        replace_dates(latest_order_state(seen), state_path, "emsx_date")

    return merge


def run_blotter_state(
    spark: SparkSession, source_dir: str, schema, log_path: str, state_path: str, checkpoint_path: str, files_per_batch: int = 1000
) -> None:
    """Process every snapshot file available under ``source_dir`` into the state table, then stop."""
    checkpoint_root(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    stream = stream.select(*KEY, "msg_sub_type", "snapshot_ts", *STATE_COLUMNS)
    query = (
        stream.writeStream.foreachBatch(_merge_into(spark, log_path, state_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def blotter_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the blotter table's files and return the final order state."""
    root = work_dir(spark, "blotter-state")
    schema = Tables(spark, base).blotter_snapshots.schema
    run_blotter_state(spark, arriving_files(base, "blotter_snapshots"), schema, f"{root}/log", f"{root}/state", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/state").select(*KEY, "snapshot_ts", *STATE_COLUMNS)
