"""Whitened embeddings: principal components of all vectors, each scaled to a variance of one.

Vectors are compared on a grid of 1/256. Rows with the same grid vector form one group, which enters the fit with a weight and is
projected once; its values then go back to all its rows. The covariance is a weighted product of centred vectors,
summed over tasks; only this square matrix, whose size is the number of dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from settlekit.llm.tables import slices, stored

GRID = 256
#: Components whose share of the largest variance is below this have no direction of their own and are left out.
NO_VARIANCE = 1e-12
_WIDEST = 10**38


class Fit(NamedTuple):
    #: Total weight and weighted sum of each dimension, both exact.
    n: int
    sums: list[int]
    #: One row per component, ready to multiply centred vectors with.
    projection: np.ndarray
    #: Share of the whole variance by component.
    explained: list[float]


def grid_vector(embedding: Column) -> Column:
    """Whole numbers ``floor(256 * c)`` of a vector; null if it is null or holds null or non-finite entries."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID)))


def _rows_of(part: pa.RecordBatch, column: str) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    return part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _sums(groups: DataFrame, column: str, kind: str) -> list:
    """Weighted sum of each dimension of ``column``, in arithmetic of type ``kind``."""
    entries = groups.select("weight", F.posexplode(column).alias("i", "c"))
    return [r.s for r in entries.groupBy("i").agg(F.sum(F.col("c").cast(kind) * F.col("weight")).alias("s")).orderBy("i").collect()]


def _covariance(groups: DataFrame, column: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``column`` with divisor ``n``. Every task multiplies its centred vectors; Spark adds up the products."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for part in slices(batches, 4096):
            centred = _rows_of(part, column) - mean
            total += (centred * part.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(list(total))], names=["i", "products"])

    products = groups.select("weight", column).mapInArrow(multiply, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "p"))
    out = np.zeros((len(mean), len(mean)))
    for i, j, p in products.groupBy("i", "j").agg(F.sum("p")).collect():  # dimensions squared
        out[i, j] = p / n
    return out


def fit_whitening(groups: DataFrame, components: int) -> Fit:
    """Learn from distinct vectors ``x`` of equal length and their ``weight``."""
    n = groups.agg(F.sum("weight")).first()[0]
    sums = [int(s) for s in _sums(groups, "x", "decimal(20,0)")]
    variances, axes = np.linalg.eigh(_covariance(groups, "x", n, np.array([s / n for s in sums])))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > NO_VARIANCE * variances.max()]
    return Fit(n, sums, (axes[:, order] / np.sqrt(variances[order])).T, (variances[order] / variances.sum()).tolist())


def _project(fit: Fit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, projection, _ = fit
        mean, exact = np.array([s / n for s in sums]), np.array(sums, dtype=object)
        for part in slices(batches, 4096):
            x = _rows_of(part, "x")
            # Whole numbers of any size where 64 bits could overflow.
            small = len(sums) * (n * int(np.abs(x).max()) + max(map(abs, sums))) ** 2 < 1 << 63
            far = n * (x if small else x.astype(object)) - (exact.astype(np.int64) if small else exact)
            deviation = [Decimal(d) if d < _WIDEST else None for d in (far * far).sum(axis=1).tolist()]
            columns = [part.column("x"), part.column("weight"), pa.array(deviation, type=pa.decimal128(38, 0)), pa.array(list((x - mean) @ projection.T))]
            yield pa.RecordBatch.from_arrays(columns, names=["x", "weight", "deviation", "whitened"])

    return run


def whiten_embeddings(vectors: DataFrame, components: int = 4, weigh_rows: bool = False, column: str = "embedding") -> DataFrame:
    """Leading whitened components of every row of ``vectors`` (``vec_id`` long and the vector; other columns are ignored).

    Each distinct grid vector counts once in the fit, or as often as it has rows if ``weigh_rows``. Returns a row per input row and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (total weight), ``deviation`` (squared distance of ``n`` times the grid vector from the sum of
    all, exact, null beyond 38 digits), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest difference between the covariance of the
    whitened vectors and the identity matrix).

    Left out are vectors that are null or hold null or non-finite entries, vectors of another length than most (of equally common lengths, the
    greater counts), and components without variance, so that equal vectors alone give no rows. Repeated and null ids are kept.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), grid_vector(F.col(column)).alias("x")).where("size(x) > 0"), "grid-vectors")
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    empty = rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if common is None:
        return empty
    rows = rows.where(F.size("x") == common.d)
    groups = stored(rows.groupBy("x").agg(F.count("*").alias("weight") if weigh_rows else F.lit(1).cast("long").alias("weight")), "distinct-vectors")
    fit = fit_whitening(groups, components)
    if not fit.explained:
        return empty
    whitened = stored(groups.mapInArrow(_project(fit), "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    mean = np.array(_sums(whitened, "whitened", "double")) / fit.n
    error = float(np.abs(_covariance(whitened, "whitened", fit.n, mean) - np.eye(len(mean))).max())
    return (
        rows.join(whitened.drop("weight"), "x")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
        .select(
            "vec_id",
            (F.col("i") + 1).alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*map(F.lit, fit.explained)), F.col("i")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
