"""Exact top-k search by inner product: term-at-a-time accumulation.

Queries meet the rows in blocks. Inside a block pair the rows are an inverted
index (component -> rows and weights). Each query walks its own non-zero
components and scatters ``query weight * row weights`` into a dense score
array, from which its best rows are selected by partition. A window over the
blocks' best rows merges them, so a query's candidates never meet in one task
beyond ``k`` rows per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component x, taken as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def postings(vectors: pa.ListArray) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Component -> (rows that hold it, their weights), non-zero weights only.

    A component that every row holds gets a slice in place of a row list.
    """
    n = len(vectors)
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    values = np.asarray(vectors.flatten()).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    rows = np.repeat(np.arange(n), lengths)
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    held = values != 0
    rows, place, values = rows[held], place[held], values[held]
    order = np.argsort(place, kind="stable")
    parts, first = np.unique(place[order], return_index=True)
    out = {}
    for part, some in zip(parts.tolist(), np.split(order, first[1:]), strict=True):
        out[part] = (slice(None) if len(some) == n else rows[some], values[some])
    return out


def best_rows(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block for each query of one block."""
    ids = np.asarray(rows["row_id"].combine_chunks()).astype(np.int64)
    index = postings(rows["vector"].combine_chunks())
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, vector in zip(queries["row_id"].to_pylist(), queries["vector"].to_pylist(), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for part, weight in enumerate(vector):
            if weight and part in index:
                at, weights = index[part]
                scores[at] += weight * weights
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            least = np.partition(own, len(own) - k)[len(own) - k]
            others = others[own >= least]
            others = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(others), query), ids[others], scores[others]))
    columns = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "row_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.int64())})


def top_k(queries: DataFrame, rows: DataFrame, k: int, row_id: str = "vec_id", vector: str = "vector",
          query_block: int = 8192, row_block: int = 16384) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, row_id, score``.

    ``vector`` holds whole numbers; shorter vectors count as padded with zeros.
    Ties go to the smaller id. Rows with a query's id are its own and never
    its results; if several queries share an id, the smallest vector speaks
    for it. Rows without an id take no part. With fewer than ``k`` rows all
    are returned; empty tables give no rows.

    Every query block meets every row block, so each side is sent once per
    block of the other. A task holds one block of both, and the scores of one
    query at a time.
    """
    asked = queries.where(F.col(row_id).isNotNull()).groupBy(F.col(row_id).alias("row_id")).agg(F.min(vector).alias("vector"))
    held = rows.where(F.col(row_id).isNotNull()).select(F.col(row_id).alias("row_id"), F.col(vector).alias("vector"))
    n_queries = max(1, -(-asked.count() // query_block))
    n_rows = max(1, -(-held.count() // row_block))
    side = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("row_id"), F.lit(n))).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>")))
    left = side(asked, "query_part", n_queries, "row_part", n_rows)
    right = side(held, "row_part", n_rows, "query_part", n_queries)
    partial = (
        left.groupBy("query_part", "row_part")
        .cogroup(right.groupBy("query_part", "row_part"))
        .applyInArrow(lambda q, r: best_rows(q, r, k), "query_id long, row_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return (
        partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("row_id").alias(row_id), "score")
    )
