"""Whitening of embeddings by shifted Cholesky QR.

Vectors are put on an integer grid, so that their number, sums and distances from the
mean are exact. The centred distinct vectors are then orthogonalised: a distributed pass
sums their Gram matrix, its Cholesky factor R turns the rows into nearly orthonormal ones
by a triangular solve, and the next pass does the same with what is left. A small shift
keeps the first factors defined where the matrix is close to singular. The product of all
R has the singular values and right vectors of the whole table, however long it is.

Only matrices of the vectors' own width reach the driver. Rows whose vector is null, empty or
holds null or non-finite numbers take no part, nor do those of another length than the
commonest. Repeated rows and vectors are each whitened but fitted once. Directions in
which the vectors do not vary have no component; without any variation there are no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables
from agora.llm.posting_lists import matrix
from agora.sources.storage import shared_root

#: Steps of the grid per unit.
SCALE = 256.0
#: Largest distance of the rows' Gram matrix from the identity when they count as orthonormal.
ORTHONORMAL = 1e-12
MOST_PASSES = 8
#: What orthonormal rows may still hold, squared, of directions in which the vectors do not vary.
FLAT = 1e-7
#: Rows that a task multiplies at a time.
ROWS = 4096


def on_grid(vector: Column, scale: float = SCALE) -> Column:
    """Each number as the whole number of grid steps below it, ``array<long>``; null for vectors that take no part."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, whole)


def gram(points: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all points of the outer product of ``rows_of(x)`` with itself. Each task sends one matrix of it."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch["x"])
            for i in range(0, len(x), ROWS):
                y = rows_of(x[i : i + ROWS])
                total += y.T @ y
        yield pa.record_batch({"cell": pa.array(np.arange(width * width)), "value": pa.array(total.ravel())})

    sums = points.select("x").mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(width * width)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total.reshape(width, width)


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Rows times the inverse of an upper triangular factor, by substitution column after column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


@dataclass
class Whitening:
    n: int  #: distinct vectors
    sums: list[int]  #: of each dimension
    axes: np.ndarray  #: a unit vector in each column, by falling variance
    variances: np.ndarray
    trace: float  #: of the whole covariance

    @classmethod
    def fit(cls, points: DataFrame, n: int, sums: list[int]) -> Whitening:
        """``points`` holds distinct vectors ``x``, and is read several times."""
        width, mean, unit = len(sums), np.array([s / n for s in sums]), np.finfo(float).eps
        factors: list[np.ndarray] = []
        while len(factors) < MOST_PASSES:
            held = gram(points, lambda x: functools.reduce(solve, factors, x - mean), width)
            if not factors:
                trace = float(np.trace(held)) / n
                if trace == 0:
                    return cls(n, sums, np.zeros((width, 0)), np.zeros(0), trace)
            lengths = np.linalg.eigvalsh(held)
            varied = lengths > 0.5
            if factors and np.abs(lengths[varied] - 1).max() < ORTHONORMAL and lengths[~varied].max(initial=0) < FLAT:
                break
            shift = 0.0 if factors and varied.all() else 11 * width * (width + 1) * unit * lengths[-1]
            factors.append(np.linalg.cholesky(held + shift * np.eye(width)).T)
        factor = functools.reduce(lambda r, later: later @ r, factors)
        _, lengths, axes = np.linalg.svd(factor)
        real = varied.sum()
        return cls(n, sums, axes[:real].T, lengths[:real] ** 2 / n, trace)

    def project(self, x: np.ndarray, most: int) -> np.ndarray:
        """Whitened coordinates of grid vectors, one column for each component."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.axes[:, :most] / np.sqrt(self.variances[:most])


def deviations(grid: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum of (n x - S)^2 over the dimensions of each row, in whole numbers of whatever size they need."""
    most = n * int(np.abs(grid).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if most**2 * len(sums) < 1 << 63 else object
    far = grid.astype(kind) * n - np.array(sums, kind)
    return pa.array([Decimal(d) for d in (far * far).sum(1).tolist()], pa.decimal128(38, 0))


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """For each row of ``vectors`` (``id``, ``vector``) and component: ``id``, ``component`` (from 1), ``n`` distinct
    vectors, ``deviation`` (n squared times the squared distance from their mean, exact, ``decimal(38,0)``), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error``, how far the whitened vectors' covariance is from the identity."""
    shared_root(vectors.sparkSession)
    rows = vectors.select("id", on_grid(F.col("vector")).alias("x")).where("x IS NOT NULL")
    rows = rows.where(F.size("x") == F.coalesce(rows.agg(F.mode(F.size("x"), True)).scalar(), F.lit(0)))
    points = rows.select("x").distinct().checkpoint()
    by_place = points.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    sums = by_place.orderBy("place").collect()  # a row for each dimension
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    model = Whitening.fit(points, n, totals)
    if not (count := min(components, len(model.variances))):
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = gram(points, lambda x: model.project(x, count), count) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def place(x: pa.Array) -> pa.Array:
        grid = matrix(x)
        y = model.project(grid, count)
        ends = pa.array(np.arange(0, y.size + 1, count), pa.int32())
        return pa.StructArray.from_arrays([deviations(grid, n, totals), pa.ListArray.from_arrays(ends, pa.array(y.ravel()))], ["deviation", "whitened"])

    placed = rows.select("id", F.arrow_udf(place, "struct<deviation:decimal(38,0),whitened:array<double>>")("x").alias("at"))
    found = placed.select("id", "at.deviation", F.posexplode("at.whitened").alias("at", "whitened"))
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.variances[:count]))
    return found.select(
        "id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of every embedding. A deviation beyond the range of a long is null."""
    embeddings = tables.read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitened(embeddings)
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
