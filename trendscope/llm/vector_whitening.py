"""Whitening of integer vectors with an exact covariance matrix.

A covariance is never summed as products. The variance of every dimension and
of the sum of every two dimensions gives it by polarisation:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Spark sums the squares of
centred integers, so the result is exact whatever the order of the tasks and
however far the vectors lie from zero. Only these sums, whose number depends on
the dimensions and not on the rows, reach the driver, where ``eigh`` finds the
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from trendscope.llm.columns import without
from trendscope.llm.stored import stored

#: Rows squared at a time, so that the working arrays stay small.
_BLOCK = 4096
#: Components whose variance is below this share of the largest are rounding errors.
_FLAT = 1e-12

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, sums and components."""

    n: int
    sums: list[int]
    #: One column per component, divided by the square root of its variance.
    projection: np.ndarray
    #: Each component's share of the total variance.
    explained: list[float]
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def is_finite(vector: str) -> Column:
    """Whether an array of numbers is neither null nor empty and holds no null, NaN or infinity."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), d)


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """The same integers, as Python's where results up to ``most`` could pass 64 bits."""
    return values if most < 1 << 62 else values.astype(object)


def _pair_squares(centre: list[int]) -> Batches:
    """Sums over the rows of (x_a + x_b)^2 for every two dimensions and of x_a^2, with x centred."""
    d = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.zeros((d, d), object)
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                rows = (_matrix(batch.column("x").slice(at, _BLOCK), d) - np.array(centre)).T.copy()
                rows = _exact(rows, 4 * _BLOCK * int(np.abs(rows).max()) ** 2)
                for a in range(d):
                    squares[a, a] += int((rows[a] ** 2).sum())
                    if a + 1 < d:
                        squares[a, a + 1 :] += ((rows[a] + rows[a + 1 :]) ** 2).sum(axis=1).astype(object)
        a, b = np.triu_indices(d)
        total = pa.array([str(s) for s in squares[a, b]], pa.string())
        yield pa.record_batch([pa.array(a, pa.int32()), pa.array(b, pa.int32()), total], ["a", "b", "squares"])

    return run


def _covariance(distinct: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance with divisor ``n``, each entry the exact value rounded once."""
    centre = [round(Fraction(s, n)) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    totals = (
        distinct.mapInArrow(_pair_squares(centre), "a int, b int, squares string")
        .groupBy("a", "b")
        .agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares"))
        .collect()
    )
    # n^2 times each variance: the centre is off the mean by rest / n.
    spread = {
        (r.a, r.b): n * int(r.squares) - (rest[r.a] if r.a == r.b else rest[r.a] + rest[r.b]) ** 2 for r in totals
    }
    out = np.zeros((len(sums), len(sums)))
    for (a, b), v in spread.items():
        twice = 2 * v if a == b else v - spread[a, a] - spread[b, b]
        out[a, b] = out[b, a] = float(Fraction(twice, 2 * n * n))
    return out


def _projected(x: np.ndarray, n: int, sums: list[int], projection: np.ndarray) -> np.ndarray:
    centre = [round(Fraction(s, n)) for s in sums]
    off = np.array([float(Fraction(s, n) - c) for s, c in zip(sums, centre, strict=True)])
    return ((x - np.array(centre)) - off) @ projection


def _products(n: int, sums: list[int], projection: np.ndarray) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = projection.shape[1]
        total = np.zeros((k, k))
        for batch in batches:
            white = _projected(_matrix(batch.column("x"), len(sums)), n, sums, projection)
            total += white.T @ white
        yield pa.record_batch([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["cell", "total"])

    return run


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn the ``components`` directions of largest variance from the distinct vectors of column ``x``.

    ``x`` is an array of integers. Repeated vectors count once. Only arrays of
    the most common length (the longer one of two) are used; null and empty ones
    never are. Directions without variance are left out, so there may be fewer
    components, or none if all vectors are equal or there are none.
    """
    given = vectors.select(F.col("x").cast("array<bigint>").alias("x")).where("size(x) > 0")
    distinct = stored(given.groupBy("x").agg(F.count(F.lit(1)).alias("times")), "whitening")
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("times"), F.desc("d")).first()
    if most is None:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    d, n = most.d, most.n
    distinct = distinct.where(F.size("x") == d).select("x")
    entries = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at")
    sums = [int(r.total) for r in entries.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()]
    covariance = _covariance(distinct, n, sums)
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > _FLAT * values.max()]
    directions = directions[:, kept]
    # The entry of largest size is positive, so that reruns agree.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    projection = directions / np.sqrt(values[kept])
    products = distinct.mapInArrow(_products(n, sums, projection), "cell bigint, total double")
    cells = products.groupBy("cell").agg(F.sum("total").alias("total")).collect()
    errors = [abs(c.total / n - (c.cell % (len(kept) + 1) == 0)) for c in cells]
    explained = [float(v) for v in values[kept] / np.trace(covariance)]
    return Whitening(n, sums, projection, explained, max(errors, default=0.0))


def _whitened(fit: Whitening) -> Batches:
    """Append each vector's components and its squared distance from the mean, times n^2."""
    centre = [round(Fraction(s, fit.n)) for s in fit.sums]
    rest = [s - fit.n * c for s, c in zip(fit.sums, centre, strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(batch.num_columns - 1), len(centre))
            white = _projected(x, fit.n, fit.sums, fit.projection)
            off = x - np.array(centre)
            off = _exact(off, len(centre) * (fit.n * (int(np.abs(off).max(initial=0)) + 1)) ** 2)
            far = ((off * fit.n - np.array(rest, off.dtype)) ** 2).sum(axis=1)
            columns = [*batch.columns[:-1], pa.array([str(f) for f in far.tolist()], pa.string()), pa.array(list(white), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Project the integer vectors of column ``x`` on the components of ``fit``, each with variance 1.

    Returns the other columns with ``deviation`` (the sum over all dimensions of
    ``(n * x - sum)^2``, exact) and ``whitened`` (array of doubles, largest
    component first); columns of these names are replaced. Repeated rows are
    kept. Vectors that are null, empty or of another length than the fitted ones
    take no part.
    """
    others = without(vectors, ["x", "deviation", "whitened"])
    schema = StructType([*others.schema.fields, StructField("deviation", StringType()), StructField("whitened", ArrayType(DoubleType()))])
    return (
        vectors.where((F.size("x") == len(fit.sums)) & (F.size("x") > 0))
        .select(*[vectors[f"`{c}`"] for c in others.columns], F.col("x").cast("array<bigint>").alias("x"))
        .mapInArrow(_whitened(fit), schema)
        .withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
    )
