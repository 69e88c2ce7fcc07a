"""Land mail attachments exactly once per landing key while mail is polled repeatedly.

Each micro-batch keeps the first arrival per landing key, the smallest (sent
time, file id), and appends only keys not yet in the landing catalog, so
restarts and re-polls never land a key twice. A landing key belongs to one folder
day and the catalog is partitioned by it: a batch reads only the days it
touches, however old they are, so late mail is landed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.plans.intake import eligibility, with_keys
from settlekit.session import checkpoint_root, work_dir
from settlekit.sources.tables import Tables, arriving_files

LANDED_COLUMNS = ["landing_key", "file_id", "sent_ts"]
# The folder day is text; left to itself Spark would read the folder names as numbers.
LANDED_SCHEMA = "landing_key string, file_id long, sent_ts timestamp_ntz, batch_id long, folder_day string"


def first_arrivals(att: DataFrame) -> DataFrame:
    """Per landing key, the attachment with the smallest (sent time, file id)."""
    best = att.groupBy("landing_key").agg(F.min(F.struct("sent_ts", "file_id")).alias("b"))
    return best.select("landing_key", "b.file_id", "b.sent_ts")


def _land(spark: SparkSession, landed_path: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        firsts = first_arrivals(batch).withColumn("folder_day", F.substring("landing_key", 1, 8))
        days = [r.folder_day for r in firsts.select("folder_day").distinct().collect()]
        try:
            landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
            done = landed.where(F.col("folder_day").isin(days)).select("landing_key")
            firsts = firsts.join(done, "landing_key", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
        firsts = firsts.checkpoint(eager=True)
        rows = firsts.select(*LANDED_COLUMNS, F.lit(batch_id).alias("batch_id"), "folder_day").hint("rebalance", "folder_day")
        rows.write.mode("append").partitionBy("folder_day").parquet(landed_path)

    return land


def run_attachment_landing(
    spark: SparkSession, source_dir: str, schema, landed_path: str, checkpoint_path: str, files_per_batch: int = 1000
) -> None:
    """Land every eligible attachment available under ``source_dir``, then stop."""
    checkpoint_root(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    att = with_keys(eligibility(stream.where(F.col("message_id").isNotNull()))).where("eligible")
    query = (
        att.writeStream.foreachBatch(_land(spark, landed_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def attachment_landing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the files of received mail and return the landing catalog."""
    root = work_dir(spark, "attachment-landing")
    schema = Tables(spark, base).inbound_files.schema
    run_attachment_landing(spark, arriving_files(base, "inbound_files"), schema, f"{root}/landed", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/landed").select(*LANDED_COLUMNS)
