"""Whiten embeddings: uncorrelated leading components of variance one.

The covariance is summed over all executors from centred vectors. Only that
matrix, whose size depends on the vectors' length and not on their number,
reaches the driver. There Householder reflections make it tridiagonal,
bisection over Sturm counts finds its leading eigenvalues, and inverse
iteration finds their vectors. Every row is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stages import keep

#: Eigenvalues closer than this share of the largest count as one cluster.
CLUSTER = 1e-3
#: Directions with less than this share of all variance hold nothing but rounding.
FLAT = 1e-13


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Whole-number vectors as rows, shorter ones padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    out = np.zeros((len(vectors), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def covariance(rows: DataFrame, vector: str, n: int, dims: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean product of all pairs of the ``size`` entries that ``centred`` makes of each vector."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = centred(matrix(batch.column(0), dims))
            total += part.T @ part
        yield pa.record_batch({"line": pa.array(range(size), pa.int32()), "entries": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        total = np.asarray(table["entries"].combine_chunks().flatten()).reshape(-1, size).sum(axis=0)
        return pa.table({"line": table["line"][:1], "entries": pa.array([total], pa.list_(pa.float64()))})

    shape = "line int, entries array<double>"
    lines = rows.select(vector).mapInArrow(products, shape).groupBy("line").applyInArrow(add, shape).collect()
    out = np.zeros((size, size))
    for line, entries in lines:
        out[line] = entries
    return out / n


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, off-diagonal, q)`` with ``symmetric = q @ T @ q.T``, by Householder reflections."""
    t, q = symmetric.copy(), np.eye(len(symmetric))
    for j in range(len(t) - 2):
        mirror = t[j + 1:, j].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        t[j + 1:] -= 2 * np.outer(mirror, mirror @ t[j + 1:])
        t[:, j + 1:] -= 2 * np.outer(t[:, j + 1:] @ mirror, mirror)
        q[:, j + 1:] -= 2 * np.outer(q[:, j + 1:] @ mirror, mirror)
    return np.diag(t).copy(), np.diag(t, 1).copy(), q


def below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix are less than each ``x``."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(int)
    for d, square in zip(diagonal[1:], off ** 2, strict=True):
        pivot = d - x - square / np.where(pivot == 0, tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, each by bisection."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max() * (1 + 1e-12) + 1e-300)
    smaller = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        over = below(diagonal, off, middle) > smaller
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one per column, by inverse iteration; those of a cluster are kept at right angles."""
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(t).max()
    start = np.random.default_rng(7)
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        near = [v for v, other in zip(found, values, strict=False) if other - value <= CLUSTER * scale]
        shifted = t - (value + (i + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(t))
        vector = start.standard_normal(len(t))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):  # the second pass removes what rounding left
                for other in near:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).T


def components(symmetric: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` leading eigenvalues and unit eigenvectors (columns) of a covariance; flat directions are left out."""
    diagonal, off, q = tridiagonal(symmetric)
    values = leading_values(diagonal, off, min(k, len(symmetric)))
    values = values[(values > FLAT * np.trace(symmetric)) & (np.trace(symmetric) > 0)]
    if not len(values):
        return values, np.zeros((len(symmetric), 0))
    vectors = q @ leading_vectors(diagonal, off, values)
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


def whiten(rows: DataFrame, k: int = 4, row_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each row's place on the ``k`` leading components: one row per row and component.

    ``vector`` holds whole numbers; shorter vectors count as padded with zeros.
    Mean and covariance are taken over the different vectors, so that copies
    weigh nothing. Rows without a vector take no part; rows without an id, and
    repeated rows, do. Components are numbered from 1 by falling variance. A
    component without variance can't be scaled and is left out, so vectors
    that are all alike, and empty tables, give no rows.

    Returns ``row_id, component, n`` (different vectors), ``deviation`` (exact
    squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the
    identity, at most).
    """
    held = rows.where(F.col(vector).isNotNull()).select(F.col(row_id).alias("row_id"), F.col(vector).cast("array<long>").alias("vector"))
    fitted = keep(held.select("vector").distinct())
    n, dims = fitted.agg(F.count("*"), F.max(F.size("vector"))).first()
    sums = np.zeros(dims or 0, np.int64)
    for place, total in fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    mean = sums / max(n, 1)
    spread = covariance(fitted, "vector", n, dims, lambda x: x - mean, dims) if dims else np.zeros((0, 0))
    values, vectors = components(spread, k) if dims else (np.zeros(0), None)
    found = len(values)
    if found:
        scaled = vectors / np.sqrt(values)
        error = float(np.abs(covariance(fitted, "vector", n, dims, lambda x: (x - mean) @ scaled, found) - np.eye(found)).max())
        explained = values / np.trace(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if found else ():
            x = matrix(batch.column(1), dims)
            again = np.repeat(np.arange(len(x)), found)
            yield pa.record_batch({
                "row_id": batch.column(0).take(pa.array(again)), "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                "squares": pa.array((x * x).sum(axis=1)[again]), "cross": pa.array((x @ sums)[again]),
                "whitened": pa.array(((x - mean) @ scaled).ravel()), "explained": pa.array(np.tile(explained, len(x)))})

    kind = held.schema["row_id"].dataType.simpleString()
    placed = held.mapInArrow(project, f"row_id {kind}, component int, squares long, cross long, whitened double, explained double")
    # Sum of (n * x - S)^2, taken apart so that each part is exact.
    exact = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    deviation = (exact(n * n) * wide("squares")).cast("decimal(38,0)") - (exact(2 * n) * wide("cross")).cast("decimal(38,0)") + exact(sum(int(s) ** 2 for s in sums))
    return placed.select(
        F.col("row_id").alias(row_id), "component", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error if found else None).cast("double").alias("identity_error"))
