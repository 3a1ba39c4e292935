"""Nearest neighbours of a set of query vectors among all vectors, by Euclidean distance.

Queries and vectors are dealt to the cells of a grid, so that each query meets each vector
once.  In a cell, products of 8-bit tiles give every distance up to a known
quantisation error; only pairs that may still be among the nearest are measured on the
original vectors, and heaps merge what the tiles find.  The result is exact.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one cell of the grid, and of one tile in it.
QUERIES_PER_CELL, VECTORS_PER_CELL, TILE = 20_000, 50_000, 2048


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, and free of null, NaN and infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each row, and the lengths of the coded vector and of its error."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    coded = codes * step[:, None]
    return codes, step, np.einsum("ij,ij->i", coded, coded), np.linalg.norm(vectors - coded, axis=1)


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> list[list[tuple[float, int]]]:
    """For each query its nearest (distance, id), nearest first, ties to the smaller id; its own id left out."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    whole = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64  # sums of products stay exact integers
    for a in range(0, len(vectors), TILE):
        codes, step, norm, error = quantised(vectors[a:a + TILE])
        for q in range(0, len(queries), TILE):
            q_codes, q_step, q_norm, q_error = quantised(queries[q:q + TILE])
            product = (q_codes.astype(whole) @ codes.astype(whole).T).astype(np.float64) * q_step[:, None] * step
            about = np.sqrt(np.maximum(q_norm[:, None] + norm - 2 * product, 0))
            slack = (q_error[:, None] + error) + 1e-6 * (np.sqrt(q_norm)[:, None] + np.sqrt(norm))
            own = query_ids[q:q + TILE, None] == ids[a:a + TILE]
            most = np.where(own, np.inf, about + slack)
            limit = np.partition(most, count - 1, axis=1)[:, count - 1] if most.shape[1] > count else np.full(len(most), np.inf)
            for row in range(len(about)):
                found = best[q + row]
                edge = min(limit[row], found[-1][0] if len(found) == count else np.inf)
                near = np.flatnonzero((about[row] - slack[row] <= edge) & ~own[row])
                if len(near):
                    distance = np.sqrt(((vectors[a + near] - queries[q + row]) ** 2).sum(axis=1))
                    first = np.lexsort((ids[a + near], distance))[:count]
                    best[q + row] = nsmallest(count, found + list(zip(distance[first].tolist(), ids[a + near][first].tolist(), strict=True)))
    return best


def nearest(vectors: DataFrame, queries: DataFrame, count: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (distance) of each query's nearest vectors.

    Every vector but the query's own counts; with fewer than ``count`` all are returned.  Vectors that
    are not ``usable`` take no part, and vectors of different lengths never meet.  A repeated
    query counts once; repeated vectors are separate candidates.
    """
    def rows(table: DataFrame) -> DataFrame:
        narrow = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return narrow.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))

    asked, given = rows(queries).dropDuplicates(["id"]), rows(vectors)
    across, down = (max(1, -(-table.count() // size)) for table, size in ((asked, QUERIES_PER_CELL), (given, VECTORS_PER_CELL)))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = asked.withColumn("x", part(across)).withColumn("y", every(down))
    right = given.withColumn("y", part(down)).withColumn("x", every(across))

    def cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids = queries["id"].to_numpy()
        best = nearest_in_cell(ids, matrix(queries["vector"]), vectors["id"].to_numpy(), matrix(vectors["vector"]), count) if len(vectors) else []
        found = [(int(i), other, distance) for i, near in zip(ids, best, strict=False) for distance, other in near]
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()), "vec_id": pa.array([f[1] for f in found], pa.int64()),
                         "score": pa.array([f[2] for f in found], pa.float64())})

    keys = ["width", "x", "y"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(cell, "query_id bigint, vec_id bigint, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
