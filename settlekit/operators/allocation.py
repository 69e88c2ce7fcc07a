"""Splitting an order across accounts in whole lots.

Both steps are window functions partitioned by the order key, so all work
for one order happens in one task after a single shuffle on that key, and
all arithmetic is exact integer arithmetic (multiply first, then divide).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OK = "ok"
REJECTED = "rejected"


def allocate_sizes(requests: DataFrame, order_key: str = "emsx_sequence") -> DataFrame:
    """Scale account requests to the ordered amount in whole lots.

    ``requests``: ``order_key``, ``position``, ``account``, ``requested``,
    ``amount`` (ordered shares) and ``lot``. If the requests add up to the
    amount, each size is its request. Otherwise size = floor(requested x
    amount / (total x lot)) x lot and the whole remainder goes to the first
    account by (exact fractional loss desc, size desc, position asc). Orders
    with an unparsed request, or no requested shares against a non-zero
    amount, get null sizes.
    """
    order = Window.partitionBy(order_key)
    lot = F.greatest(F.coalesce(F.col("lot"), F.lit(1)), F.lit(1)).cast("long")
    df = (
        requests.withColumn("_lot", lot)
        .withColumn("_total", F.sum("requested").over(order))
        .withColumn("_bad", F.max(F.col("requested").isNull().cast("int")).over(order) == 1)
    )
    # ``div`` divides whole decimals exactly; ``/`` rounds the quotient first.
    scaled = F.call_function(
        "div",
        F.col("requested").cast("decimal(38,0)") * F.col("amount"),
        F.col("_total").cast("decimal(38,0)") * F.col("_lot"),
    ).cast("long") * F.col("_lot")
    df = df.withColumn(
        "_size",
        F.when(F.col("_bad"), F.lit(None))
        .when(F.col("_total") == F.col("amount"), F.col("requested"))
        .when(F.col("_total") == 0, F.lit(None))
        .otherwise(scaled),
    )
    # Loss from truncation, scaled by the (common) total so it stays integral.
    loss = F.col("requested").cast("decimal(38,0)") * F.col("amount") - F.col("_size").cast("decimal(38,0)") * F.col(
        "_total"
    )
    first = Window.partitionBy(order_key).orderBy(loss.desc(), F.col("_size").desc(), F.col("position").asc())
    df = df.withColumn("_is_first", F.row_number().over(first) == 1).withColumn(
        "_remainder", F.col("amount") - F.sum("_size").over(order)
    )
    size = F.when(F.col("_is_first"), F.col("_size") + F.col("_remainder")).otherwise(F.col("_size"))
    return df.withColumn("size", size.cast("long")).drop(
        "_lot", "_total", "_bad", "_size", "_is_first", "_remainder"
    )


def allocate_fill(sized: DataFrame, order_key: str = "emsx_sequence") -> DataFrame:
    """Split an order's filled quantity across its accounts.

    ``sized``: ``order_key``, ``position``, ``account``, ``size``, ``fill``
    (order's filled shares) and ``lot``. When the fill equals the total size,
    each account is filled to its size. Otherwise each gets floor(size x fill
    / (total x lot)) x lot, and the remainder is handed out greedily in order
    of (unfilled desc, filled asc, size desc, account asc, position asc), each taking at
    most its unfilled size. A fill above the total size, or a missing size,
    rejects the whole order (status ``rejected``, filled null).
    """
    order = Window.partitionBy(order_key)
    lot = F.greatest(F.coalesce(F.col("lot"), F.lit(1)), F.lit(1)).cast("long")
    df = (
        sized.withColumn("_lot", lot)
        .withColumn("_total", F.sum("size").over(order))
        .withColumn("_bad", F.max(F.col("size").isNull().cast("int")).over(order) == 1)
    )
    rejected = F.col("_bad") | (F.col("fill") > F.col("_total"))
    base = F.call_function(
        "div",
        F.col("size").cast("decimal(38,0)") * F.col("fill"),
        F.col("_total").cast("decimal(38,0)") * F.col("_lot"),
    ).cast("long") * F.col("_lot")
    df = df.withColumn(
        "_base",
        F.when(rejected, F.lit(None)).when(F.col("_total") == F.col("fill"), F.col("size")).otherwise(base),
    )
    df = df.withColumn("_rest", F.col("fill") - F.sum("_base").over(order)).withColumn(
        "_unfilled", F.col("size") - F.col("_base")
    )
    greedy = order.orderBy(
        F.col("_unfilled").desc(),
        F.col("_base").asc(),
        F.col("size").desc(),
        F.col("account").asc(),
        F.col("position").asc(),
    ).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_unfilled").over(greedy), F.lit(0))
    take = F.least(F.col("_unfilled"), F.greatest(F.lit(0), F.col("_rest") - before))
    return df.select(
        *[c for c in sized.columns],
        F.when(rejected, F.lit(None)).otherwise(F.col("_base") + take).cast("long").alias("filled"),
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(OK)).alias("status"),
    )
