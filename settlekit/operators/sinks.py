"""Sinks: aligned appends, date replacement, keyed tables, snapshot archives, report files.

All writes are Parquet or CSV through the DataFrame writer, so they run in
parallel and are idempotent where the job needs it (dynamic partition
overwrite replaces exactly the partitions present in the batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target's columns in its order, casting, null-filling missing ones, dropping extras."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def append_aligned(spark: SparkSession, df: DataFrame, path: str, schema: StructType, partition_by=None) -> int:
    """Append ``df`` to the Parquet table at ``path`` in the target's layout; returns the number of rows written.

    The rows are counted while they are written, so neither they nor the table are read once more.
    """
    written = Observation()
    rows = align_to(df, schema).observe(written, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get["rows"]


def replace_dates(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing exactly the dates it contains; large dates go to several tasks."""
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def log_batch(df: DataFrame, path: str, batch_id: int, date_col: str) -> None:
    """Keep the rows of one stream batch in a log partitioned by batch and date.

    A batch that runs again after a failure replaces its own rows; those of other batches are never touched. The log belongs to the stream's
    checkpoint, which numbers the batches.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", date_col)
        .parquet(path)
    )


def logged_dates(spark: SparkSession, path: str, batch_id: int, date_col: str) -> DataFrame:
    """Rows of all batches in a log on the dates that one batch has."""
    log = spark.read.parquet(path)
    return log.join(log.where(F.col("batch") == batch_id).select(date_col).distinct(), date_col, "left_semi")


def rows_for_missing_dates(batch: DataFrame, target: DataFrame, date_col: str) -> DataFrame:
    """Batch rows whose date the target does not hold, in the target's layout."""
    held = target.select(date_col).distinct()
    return align_to(batch.join(held, date_col, "left_anti"), target.schema)


def append_missing_dates(spark: SparkSession, batch: DataFrame, path: str, date_col: str) -> int:
    """Append to the table at ``path`` only batch rows of dates it lacks; returns their number."""
    target = spark.read.parquet(path)
    new = rows_for_missing_dates(batch, target, date_col)
    return append_aligned(spark, new, path, target.schema)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or repeated, with their row count."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(null_key | (F.col("rows") > 1))


def create_keyed_table(df: DataFrame, keys: list[str], path: str) -> bool:
    """Create or replace a table whose keys must be unique and non-null; False (nothing written) otherwise."""
    if key_violations(df, keys).limit(1).count():
        return False
    df.repartition(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return True


class SnapshotArchive:
    """Dated snapshots of a table, kept as ``snapshot_date`` partitions, newest N retained.

    Snapshots that this archive object wrote and that fall out of retention
    are removed; older snapshots found at the path are left in place and
    excluded from :meth:`retained`.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 5):
        self.spark = spark
        self.path = path
        self.keep = keep
        self._written: set = set()

    def dates(self) -> list:
        if not _exists(self.spark, self.path):
            return []
        rows = self.spark.read.parquet(self.path).select("snapshot_date").distinct().collect()
        return sorted(r[0] for r in rows)

    def expire(self) -> list:
        """Drop all but the newest ``keep`` snapshots; returns the expired dates."""
        dates = self.dates()
        expired = dates[: max(len(dates) - self.keep, 0)]
        for d in expired:
            if d in self._written:
                self._delete(f"{self.path.rstrip('/')}/snapshot_date={d.isoformat()}")
                self._written.discard(d)
        return expired

    def _delete(self, path: str) -> None:
        """Delete one partition folder through the Hadoop file system (local disk, HDFS or object store)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def save(self, rows: DataFrame, date_col: str) -> object:
        """Save ``rows`` as one snapshot labelled with their greatest ``date_col``.

        A snapshot saved again under the same label replaces the earlier one.
        """
        label = rows.agg(F.max(date_col)).first()[0]
        (
            rows.withColumn("snapshot_date", F.lit(label))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path)
        )
        self._written.add(label)
        return label

    def retained(self) -> DataFrame:
        """The retained snapshots (the newest ``keep + 1`` after a save)."""
        df = self.spark.read.parquet(self.path)
        newest = self.dates()[-(self.keep + 1):]
        return df.where(F.col("snapshot_date").isin(newest))


def write_partitioned_csv(
    df: DataFrame, path: str, by: list[str], columns: list[str], header: bool = True, order: list[Column] | None = None
) -> None:
    """One CSV per value of ``by`` (as ``by=value`` folders), with exactly ``columns`` in their order. Files of other values stay.

    A column of both lists stays in the file; its folders are made from a copy named ``file_<column>``.
    """
    folders = [f"file_{c}" if c in columns else c for c in by]
    out = df.withColumns({k: F.col(c) for k, c in zip(folders, by)}).repartition(*folders)
    if order:
        out = out.sortWithinPartitions(*folders, *order)
    writer = out.select(*folders, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("header", str(header).lower()).partitionBy(*folders).csv(path)


def envelope_lines(body: DataFrame, key: list[str], header: Column, trailer: Column, sep: str = "|") -> DataFrame:
    """Header record, pipe-delimited body and a trailer with the row count, per file key.

    Returns (key..., _part, _seq, line) rows; ``_part`` 0/1/2 orders header,
    body and trailer within a file.
    """
    cols = [c for c in body.columns if c not in key]
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    lines = body.select(*key, F.lit(1).alias("_part"), F.monotonically_increasing_id().alias("_seq"), text.alias("line"))
    counts = body.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    heads = counts.select(*key, F.lit(0).alias("_part"), F.lit(0).cast("long").alias("_seq"), header.alias("line"))
    tails = counts.select(*key, F.lit(2).alias("_part"), F.lit(0).cast("long").alias("_seq"), trailer.alias("line"))
    return heads.unionByName(lines).unionByName(tails)


def write_text_files(lines: DataFrame, path: str, key: list[str]) -> None:
    """Write ``line`` rows as text, one folder per file key, in (_part, _seq) order. Files of other keys stay."""
    (
        lines.repartition(*key)
        .sortWithinPartitions(*key, "_part", "_seq")
        .select(*key, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*key)
        .text(path)
    )
