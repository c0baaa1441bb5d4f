"""Centroid clustering over a vector-approximation file.

Every vector is stored with a few-bit cell per dimension and its distance from
the centre of these cells. Lookup tables turn the cells into an interval of the
distance to each centroid. Only where the intervals of several centroids
overlap, and where a vector changes its cluster, is the full vector read.
Centroids are exact: cluster sums follow the vectors that move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrow_groups import list_values
from candlewick.plans.storage import materialize

#: Bits of a cell, and how many deviations around the mean the cells cover evenly.
BITS, REACH = 8, 3.0
#: Components are held within this size, so that squared distances fit a long.
MOST = 1 << 27


@dataclass(frozen=True)
class Grid:
    """Borders of the cells (one row per dimension) and their centres."""

    borders: np.ndarray
    centres: np.ndarray

    @classmethod
    def around(cls, mean: np.ndarray, deviation: np.ndarray) -> Grid:
        width = np.maximum(deviation, 1)[:, None] * 2 * REACH / (2**BITS - 2)
        borders = (mean - REACH * np.maximum(deviation, 1))[:, None] + width * np.arange(2**BITS - 1)
        return cls(borders, np.concatenate([borders - width / 2, borders[:, -1:] + width / 2], axis=1))

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers of vectors, and how far each lies from its cells' centre."""
        cells = np.stack([np.searchsorted(b, x[:, d], "right") for d, b in enumerate(self.borders)], axis=1)
        return cells.astype(np.uint8), np.linalg.norm(x - self.centres[np.arange(x.shape[1]), cells], axis=1)


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number vectors to every centroid."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def nearest(full: np.ndarray, cells: np.ndarray, away: np.ndarray, grid: Grid, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Nearest centroid of every vector (ties: the smaller number), and how many full vectors that took.

    Distances are taken relative to that from a point amid the centroids, which
    all of them share, so intervals are as narrow as the centroids are close."""
    amid = centroids.mean(axis=0)
    apart = centroids - amid
    tables = (apart * (centroids + amid)).T[:, None] - 2 * grid.centres[:, :, None] * apart.T[:, None]
    middle = np.zeros((len(cells), len(centroids)))
    for d, table in enumerate(tables):
        middle += table[cells[:, d]]
    rounding = 1e-12 * np.abs(tables).max(axis=1).sum(axis=0)
    reach = 2 * away[:, None] * np.linalg.norm(apart, axis=1) * (1 + 1e-9) + rounding
    best = np.argmin(middle + reach, axis=1)
    each = np.arange(len(cells))
    below = middle - reach <= (middle + reach)[each, best][:, None]
    below[each, best] = False
    unclear = np.flatnonzero(below.any(axis=1))
    best[unclear] = distances(full[unclear].astype(np.int64), centroids).argmin(axis=1)
    return best, len(unclear)


def _fixed(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Rows of a binary column without nulls that holds ``width`` numbers each, without copying them."""
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(column.buffers()[2] or b"", kind, len(column) * width, start).reshape(-1, width)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _whole(dims: int, scale: int):
    """Usable vectors as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_values(batch.column("vector"))
            rows = np.flatnonzero(np.diff(offsets) == dims)
            x = values[offsets[rows][:, None] + np.arange(dims)].astype(np.float64)
            good = np.isfinite(x).all(axis=1)
            whole = np.clip(np.floor(x[good] * scale), -MOST, MOST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows[good])), _binary(whole)], names=["id", "vector"])

    return run


def _spread(dims: int):
    """Per task and dimension: number, sum and sum of squares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dims), np.zeros(dims)
        for batch in batches:
            x = _fixed(batch.column("vector"), np.int32, dims).astype(np.float64)
            n, total, squares = n + len(x), total + x.sum(axis=0), squares + (x * x).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(np.full(dims, n)), pa.array(total), pa.array(squares)], names=["d", "n", "total", "squares"])

    return run


def _approximated(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = grid.cells(_fixed(batch.column("vector"), np.int32, len(grid.borders)))
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(cells), pa.array(away)], names=["id", "vector", "cells", "away"])

    return run


def _parts(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _fixed(batch.column("vector"), np.int32, dims), _fixed(batch.column("cells"), np.uint8, dims), batch.column("away").to_numpy()


def _moves(grid: Grid, before: np.ndarray | None, centroids: np.ndarray):
    """What each cluster's sums (by dimension) and its number of vectors (dimension -1) gain."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            parts = _parts(batch, dims)
            now = nearest(*parts, grid, centroids)[0]
            was = np.full(len(now), -1) if before is None else nearest(*parts, grid, before)[0]
            moved = np.flatnonzero(now != was)
            x = np.column_stack([np.ones(len(moved), np.int64), parts[0][moved]])
            for c in range(k):
                gain[c] += x[now[moved] == c].sum(axis=0) - x[was[moved] == c].sum(axis=0)
        cluster, d = np.indices(gain.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(d.ravel() - 1), pa.array(gain.ravel())], names=["cluster", "d", "gain"])

    return run


def _assigned(grid: Grid, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch, len(grid.borders))
            best = nearest(*parts, grid, centroids)[0]
            distance = ((parts[0] - centroids[best]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return run


def centroid_clusters(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Clusters of the vectors with ``dims`` finite components.

    Components count as ``floor(scale * x)``, held within 2^27. Centroids start
    as the ``k`` vectors whose ``seed`` and id have the smallest SHA-256, and
    ``rounds`` times move to the floored mean of their vectors; one without
    vectors stays. Returns one row per usable vector: ``id_col``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``.

    Vectors that are null, of another length or hold null or non-finite
    components are left out. Repeated rows count one by one, a tie goes to the
    smaller cluster, and fewer than ``k`` vectors give as many clusters. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = dict(rows.dtypes)["id"]
    whole = rows.mapInArrow(_whole(dims, scale), f"id {id_type}, vector binary")
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = whole.orderBy(F.col("id").isNull(), order, "vector").limit(k).collect()
    spread = whole.mapInArrow(_spread(dims), "d long, n long, total double, squares double").groupBy("d").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    n, total, squares = np.array([(r.n, r.total, r.squares) for r in spread.orderBy("d").collect()] or [(0, 0.0, 0.0)] * dims).T
    mean = total / np.maximum(n, 1)
    grid = Grid.around(mean, np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0)))

    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64).reshape(-1, dims)
    if first:
        whole = materialize(whole.mapInArrow(_approximated(grid), f"id {id_type}, vector binary, cells binary, away double"))
    sums = [[0] * (dims + 1) for _ in first]
    before = None
    for _ in range(rounds if first else 0):
        gains = whole.mapInArrow(_moves(grid, before, centroids), "cluster long, d long, gain long")
        # k rows a dimension, whatever the number of vectors
        for r in gains.groupBy("cluster", "d").agg(F.sum(F.col("gain").cast("decimal(38,0)")).alias("gain")).collect():
            sums[r.cluster][r.d + 1] += int(r.gain)
        before, centroids = centroids, np.array([[s // own[0] for s in own[1:]] if own[0] else old for own, old in zip(sums, centroids.tolist(), strict=True)], np.int64)

    spark = vectors.sparkSession
    schema = f"id {id_type}, cluster int, distance long"
    placed = materialize(whole.mapInArrow(_assigned(grid, centroids), schema)) if first else spark.createDataFrame([], schema)
    inertia = {r.cluster: int(r.d) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, d, sum(inertia.values()), names[c]) for c, d in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
