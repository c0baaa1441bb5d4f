"""Near-duplicate vectors by cross-polytope hashing.

Each hash table turns a vector by fast Hadamard rotations with random signs;
the largest coordinate and its sign name the bucket. Vectors are also entered
in the next most likely buckets (multiprobe), and every pair that shares a
bucket is verified by its cosine in double precision. A verified pair is
counted only in the smallest bucket that both are in, so link counts are exact
without writing out pairs: tasks return one count per vector and bucket, and
links that keep the bucket's components together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrow_groups import by_group, in_tiles, list_values, whole_groups
from candlewick.llm.graph import block_components, connected_components
from candlewick.plans.storage import materialize

#: Hash tables by the number of vertices in a bucket key: longer keys part more near pairs.
TABLES = {1: 8, 2: 8, 3: 8, 4: 12}
PROBES = 2
#: Vectors of one bucket that a task compares at once; larger buckets are split into tiles.
BLOCK = 1024


def _rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform of the rows."""
    width = x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            y = x.reshape(len(x), -1, 2, step)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), width)
            step *= 2
        x = x / math.sqrt(width)
    return x


def bucket_keys(unit: np.ndarray, parts: int, probes: int = PROBES, seed: int = 7) -> np.ndarray:
    """Bucket keys ``(rows, tables, 1 + probes)`` of unit vectors, the vector's
    own bucket first. A bucket joins ``parts`` polytope vertices; a probe
    replaces the least certain of them by the runner-up."""
    (rows, dims), tables = unit.shape, TABLES[parts]
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((rows, width))
    padded[:, :dims] = unit
    rng = np.random.default_rng(seed)
    each = np.arange(rows)
    keys = np.empty((rows, tables, 1 + probes), np.int64)
    for table in range(tables):
        first = np.empty((rows, parts), np.int64)
        other = np.empty((rows, parts, probes), np.int64)
        margin = np.empty((rows, parts, probes))
        for part in range(parts):
            turned = _rotate(padded, rng)
            size = np.abs(turned)
            top = np.argsort(-size, axis=1, kind="stable")[:, : 1 + probes]
            if top.shape[1] < 1 + probes:
                top = np.pad(top, ((0, 0), (0, 1 + probes - top.shape[1])), mode="edge")
            vertex = 2 * top + (turned[each[:, None], top] < 0)
            first[:, part], other[:, part] = vertex[:, 0], vertex[:, 1:]
            margin[:, part] = size[each, top[:, 0]][:, None] - size[each[:, None], top[:, 1:]]
        place = (2 * width) ** np.arange(parts, dtype=np.int64)
        own = first @ place
        keys[:, table, 0] = own
        nearest = np.argsort(margin.reshape(rows, -1), axis=1, kind="stable")[:, :probes]
        for k in range(probes):
            part, rank = nearest[:, k] // probes, nearest[:, k] % probes
            keys[:, table, 1 + k] = own + (other[each, part, rank] - first[each, part]) * place[part]
        keys[:, table] += np.int64(table) * (2 * width) ** parts
    return keys * (dims + 1) + dims


def _entries(parts: int):
    """Each vector once for every bucket it is entered in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_values(batch.column("vector"))
            sizes = np.diff(offsets)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                x = values[offsets[rows][:, None] + np.arange(dims)].astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                keys = bucket_keys(x, parts).reshape(len(rows), -1)
                # Near a tie two probes may name one bucket: enter it once.
                order = np.sort(keys, axis=1)
                repeat = np.zeros(keys.shape, bool)
                if (order[:, 1:] == order[:, :-1]).any():
                    for c in range(1, keys.shape[1]):
                        repeat[:, c] = (keys[:, :c] == keys[:, c : c + 1]).any(axis=1)
                row, column = np.nonzero(~repeat)
                source = batch.select(["node", "copies", "vector"]).take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row, column]),
                        *source.columns,
                        pa.FixedSizeListArray.from_arrays(pa.array(keys[row].ravel()), keys.shape[1]).cast(pa.list_(pa.int64())),
                    ],
                    names=["bucket", "node", "copies", "vector", "keys"],
                )

    return run


def _counted(i: np.ndarray, j: np.ndarray, keys: np.ndarray, bucket: int) -> np.ndarray:
    """Whether ``bucket`` is the smallest one that both of a pair are in."""
    best = np.full(len(i), np.iinfo(np.int64).max)
    for t in range(keys.shape[1]):
        other = keys[j, t]
        for own in keys[i, t].T:
            shared = (other == own[:, None]).any(axis=1)
            best = np.where(shared, np.minimum(best, own), best)
    return best == bucket


def _links(threshold: float):
    """Link counts and component-keeping links of every bucket tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            values, offsets = list_values(table.column("vector"))
            sizes = np.diff(offsets)
            node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            bucket, side = table.column("bucket").to_numpy(), table.column("side").to_numpy()
            keys = list_values(table.column("keys"))[0].reshape(len(node), -1, 1 + PROBES)
            out = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if b - a < 2:
                    continue
                dims = sizes[a]
                x = values[offsets[a] : offsets[b]].astype(np.float64).reshape(b - a, dims)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                i, j = np.nonzero(np.triu(x @ x.T >= threshold, 1))
                keep = (side[a + i] != side[a + j]) | (side[a + i] == 0)
                i, j = i[keep], j[keep]
                if not len(i):
                    continue
                label = block_components(i, j, b - a)
                once = _counted(a + i, a + j, keys, bucket[a])
                links = np.zeros(b - a, np.int64)
                np.add.at(links, i[once], copies[a + j[once]])
                np.add.at(links, j[once], copies[a + i[once]])
                told = np.flatnonzero((links > 0) | (label != np.arange(b - a)))
                out.append((node[a + told], node[a + label[told]], links[told]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["node", "partner", "links"])

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and components of vectors whose cosine is ``threshold`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (the row with that id). Every link returned is
    verified; of the links at the threshold itself more than 99 in a hundred
    are found and counted, whatever the table's size, and of closer ones more.

    Equal vectors are compared once and counted as often as they occur. A
    vector that is null, empty, zero or holds null or non-finite parts links
    with nothing, nor do vectors of different lengths. Rows with a repeated
    id count as one node. An empty table gives an empty result; other columns
    are ignored.
    """
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    used = "vector is not null and id is not null"
    # Written first, so that the join below can split a vector with many copies over tasks.
    classes = materialize(rows.filter(used).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    placed = rows.filter(used).join(classes, "vector").select("id", F.col("first").alias("node"), "copies", F.lit(True).alias("usable"))
    alone = rows.filter(f"not ({used})").select("id", F.col("id").alias("node"), F.lit(1).cast("long").alias("copies"), F.lit(False).alias("usable"))
    member = materialize(placed.unionAll(alone))
    total = member.count()
    # Vertices joined in a bucket key follow the table's size, so that a bucket holds few unrelated vectors.
    parts = max(1, min(4, round(math.log(max(total, 2) / 8, 128))))
    entries = classes.select(F.col("first").alias("node"), "copies", "vector").mapInArrow(
        _entries(parts), "bucket long, node long, copies long, vector " + dict(classes.dtypes)["vector"] + ", keys array<long>"
    )
    dealt = in_tiles(entries, "bucket", "node", BLOCK)
    found = materialize(by_group(dealt, "tile").mapInArrow(_links(threshold), "node long, partner long, links long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = found.select("node", "partner").unionAll(member.select("id", "node"))
    component = connected_components(joined, "node", "partner")
    return (
        member.join(links, "node", "left")
        .join(component.withColumnRenamed("id", "linked"), F.col("id") == F.col("linked"), "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
