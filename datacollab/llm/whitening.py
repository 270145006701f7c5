"""Whitens embeddings: independent components of equal variance.

The covariance of all distinct vectors is summed up in tasks.  Its pivoted
Cholesky factor is a small triangular matrix whose columns one-sided Jacobi
rotations make orthogonal.  The squared lengths of the rotated columns are the
eigenvalues of the covariance, and their directions its components.  Only
matrices of the vectors' dimensions reach the driver, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from datacollab.session import materialize
from datacollab.sources.tables import read_table

SCALE = 256  # steps per unit that components are rounded down to
COMPONENTS = 4
SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``matrix[order][:, order] = factor @ factor.T``.

    The largest remaining diagonal entry comes next; the factor has as many
    columns as the matrix has rank.
    """
    rest, size = matrix.astype("f8").copy(), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    least = size * np.finfo("f8").eps * max(0.0, rest.diagonal().max(initial=0))
    for k in range(size):
        at = k + int(rest.diagonal()[k:].argmax())
        if rest[at, at] <= least:
            return factor[:, :k], order
        for rows in (rest, rest.T, factor, order):
            rows[[k, at]] = rows[[at, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotates pairs of columns until all are orthogonal, disjoint pairs at once."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    seats, tolerance = np.arange(len(columns)), len(columns) * np.finfo("f8").eps
    for _ in range(SWEEPS):
        moved = False
        for _ in range(len(columns) - 1):
            p, q = np.split(seats, 2)
            a, b = columns[p], columns[q[::-1]]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turn = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            if turn.any():
                moved = True
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine, a, b = cosine * tangent[:, None], a[turn], b[turn]
                columns[p[turn]], columns[q[::-1][turn]] = cosine * a - sine * b, sine * a + cosine * b
            seats[1:] = np.roll(seats[1:], 1)  # every column meets every other once
        if not moved:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as rows; as many as the rank."""
    factor, order = pivoted_cholesky(covariance)
    columns = jacobi(factor)
    norms = np.linalg.norm(columns, axis=0)
    first = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    vectors = np.zeros((len(first), len(covariance)))
    vectors[:, order] = (columns[:, first] / norms[first]).T
    return norms[first] ** 2, vectors


def summed(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors ``x`` of a matrix that ``function`` gives for a batch of them."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(function(np.stack(f.x.to_numpy())) for f in frames if len(f))
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "v": list(total)})

    parts = vectors.select("x").mapInPandas(add, "row int, v array<double>")
    cells = parts.select("row", F.posexplode("v").alias("column", "v")).groupBy("row", "column").agg(F.sum("v").alias("v"))
    found = cells.toPandas()
    total = np.zeros((size, size))
    total[found["row"], found["column"]] = found.v
    return total


def exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """``sum((n x - S)^2)`` per row, exactly; None beyond 64 bits."""
    bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    kind = "i8" if x.shape[1] * bound ** 2 < 1 << 63 else object
    away = n * x.astype(kind) - np.array(sums, dtype=kind)
    return [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]


def whiten_equal(rows: DataFrame, size: int, components: int) -> DataFrame | None:
    """Whitens vectors ``x`` that have ``size`` entries each; None if they don't vary."""
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    entries = distinct.select(F.posexplode("x").alias("place", "v")).groupBy("place")
    sums = [int(r.v) for r in entries.agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).orderBy("place").collect()]
    mean = np.array([s / n for s in sums])
    covariance = summed(distinct, lambda x: (x - mean).T @ (x - mean), size) / n
    values, vectors = principal_components(covariance)
    values, vectors = values[:components], vectors[:components]
    if not len(values):
        return None
    basis = (vectors / np.sqrt(values)[:, None]).T

    def square(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ basis
        return white.T @ white

    error = np.abs(summed(distinct, square, len(values)) / n - np.eye(len(values))).max(initial=0)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        x = np.stack(column.to_numpy())
        return pd.DataFrame({"deviation": pd.Series(exact_deviations(x, n, sums), dtype="Int64"),
                             "whitened": list((x - mean) @ basis)})

    shares = F.array(*[F.lit(float(v)) for v in values / covariance.trace()]).cast("array<double>")
    return rows.select("vec_id", project("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects vectors (``vec_id, embedding``) on their first components, scaled to equal variance.

    Entries are first rounded down to whole steps of 1/256.  The components are
    those of all distinct vectors, so repeated vectors don't count twice.
    Returns per row and component ``vec_id, component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean, times n squared, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity, at most).

    Vectors that are NULL or empty or hold NULL or non-finite entries give no
    rows.  Vectors of different lengths are whitened apart.  Components without
    variance are left out, so a single vector gives no rows.  Repeated rows are
    repeated; other columns are ignored; an empty table gives no rows.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    sound = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    sizes = [r[0] for r in rows.select(F.size("x")).distinct().orderBy(F.size("x")).collect()]
    parts = [whiten_equal(rows.where(F.size("x") == size), size, components) for size in sizes]
    parts = [p for p in parts if p is not None]
    nothing = rows.sparkSession.createDataFrame([], StructType([rows.schema["vec_id"]]).add("component", IntegerType()))
    columns = {"n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    return reduce(DataFrame.unionByName, parts, nothing.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()]))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of the whole ``embeddings`` table."""
    return whiten(read_table(spark, root, "embeddings"))
