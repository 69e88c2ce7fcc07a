"""Small helpers shared by the corpus jobs: stored intermediates and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.session import work_dir

#: Rows that one step of a Python task holds as Python objects at a time.
SLICE_ROWS = 256
#: Column that tells rows apart whose ids are null or repeated.
ROW_KEY = "_row_key"
#: Setting that removes the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and continue from there.

    The work below runs once, later plans start at the written table, and a
    lost executor costs no recomputation of it. Shuffle files of the write go when it ends, as nothing reads them again.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row in ``ROW_KEY``, the same whenever it is read.

    This is ``doc_id`` where no row lacks or repeats it. Otherwise the rows are numbered and stored.
    """
    doc_id = F.col("doc_id").cast("long")
    unclear = df.groupBy(doc_id.alias("id")).count().where("count > 1 OR id IS NULL")
    if unclear.isEmpty():
        return df.withColumn(ROW_KEY, doc_id)
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, so that memory follows the piece, not the batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
