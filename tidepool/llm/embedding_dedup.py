"""Near-duplicate embeddings: cosine links among vectors with the same label.

Equal vectors form a class first, so groups of copies cost one vector.  Classes are hashed to the
closest vertices of randomly rotated cross-polytopes (random signs and fast Hadamard transforms do the rotation);
the second closest vertices serve as further probes.  Only classes that share a bucket are
compared, and every link is verified on the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.neighbours import matrix, usable
from tidepool.llm.staging import written

LEAST_COSINE = 0.98
#: Hash tables; each has a bucket per pair of polytope vertices.
TABLES = 8
#: Classes of a bucket that one task compares with as many others.
BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    return rows


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Three keys per table and row: the closest vertex pair, and those with one vertex the second closest."""
    width = max(8, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(20240229).choice([-1.0, 1.0], (tables, 2, 3, width))
    keys = []
    for table in range(tables):
        closest = []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            values = np.take_along_axis(turned, order, axis=1)
            swap = np.abs(values[:, 0]) < np.abs(values[:, 1])
            order[swap], values[swap] = order[swap][:, ::-1], values[swap][:, ::-1]
            closest.append(order * 2 + (values > 0))
        (a, b), base = closest, table * (2 * width) ** 2
        keys += [base + a[:, i] * 2 * width + b[:, j] for i, j in ((0, 0), (0, 1), (1, 0))]
    return np.stack(keys, axis=1).astype(np.int64)


def links_in_block(key: int, keys: np.ndarray, vectors: np.ndarray, copies: np.ndarray, side: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of vectors it links with, and the first row of its component here.

    A pair counts in the smallest key that its rows share, so that no other bucket counts it again.
    If sides are given, rows of the same side are not compared.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links, label = np.zeros(len(unit), np.int64), np.arange(len(unit))
    firsts, seconds = [], []
    for at in range(0, len(unit), 256):
        near = unit[at:at + 256] @ unit.T >= least
        near &= np.arange(len(unit)) > np.arange(at, at + len(near))[:, None]
        if side is not None:
            near &= side != side[at:at + 256, None]
        a, b = np.nonzero(near)
        a += at
        for cut in range(0, len(a), 1 << 16):
            x, y = a[cut:cut + (1 << 16)], b[cut:cut + (1 << 16)]
            for mine in range(keys.shape[1]):  # pairs that share a smaller key are counted there
                k, table = keys[x, mine], mine // 3 * 3
                if (k < key).any():
                    new = (k >= key) | (k[:, None] != keys[y, table:table + 3]).all(axis=1)
                    x, y = x[new], y[new]
            links += np.bincount(x, copies[y], len(links)).astype(np.int64) + np.bincount(y, copies[x], len(links)).astype(np.int64)
        firsts.append(a)
        seconds.append(b)
    a, b = np.concatenate(firsts or [label[:0]]), np.concatenate(seconds or [label[:0]])
    while len(a) and (label[a] != label[b]).any():
        least_label = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least_label)
        np.minimum.at(label, b, least_label)
        label = label[label]
    return links, label


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link if their labels are equal and not null and their cosine is at least ``least``.  Vectors
    that are not ``usable`` link with nothing.  ``n_links`` counts the other rows
    that a row links with, ``component_id`` is the smallest id reachable by links, and the row with that id is kept.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    able = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    classes = written(able.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "classes")

    def hashed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            widths = np.diff(table["vector"].offsets.to_numpy())
            for width in np.unique(widths):  # vectors of different lengths never meet: their keys differ
                some = table.filter(pa.array(widths == width))
                keys = bucket_keys(matrix(pa.chunked_array([some["vector"]]))) + (int(width) << 44)
                yield pa.RecordBatch.from_pydict({"first": some["first"], "keys": pa.array(keys.tolist(), pa.list_(pa.int64()))})

    keyed = written(classes.select("first", "vector").mapInArrow(hashed, "first bigint, keys array<bigint>"), "keys")
    buckets = classes.select("first", "label").join(keyed, "first").select("first", "label", F.explode("keys").alias("key"))
    shared = buckets.groupBy("label", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    # A bucket of several blocks becomes a triangle of cells; each class goes to the cells of its block.
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    cells = (buckets.join(shared, ["label", "key"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first", "label", "key", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))

    def compared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, bucket, x, y = (k.as_py() for k in key)
        first, side = table["first"].to_numpy(), table["block"].to_numpy()
        links, label = links_in_block(bucket, np.array(table["keys"].to_pylist()), matrix(table["vector"]), table["copies"].to_numpy(),
                                      side if x != y else None, least)
        linked = (links > 0) | (label != np.arange(len(label)))
        return pa.table({"a": first[linked], "b": first[label][linked], "links": links[linked]})

    loaded = cells.join(classes.select("first", "copies", "vector"), "first").join(keyed, "first")
    found = written(loaded.groupBy("label", "key", "x", "y").applyInArrow(compared, "a bigint, b bigint, links bigint"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    known = classes.join(counts, "first", "left").join(parts, "first", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = able.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))))
    return (linked.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
