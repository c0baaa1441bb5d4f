"""Whole groups out of a partition sorted by its group key.

Grouped Python functions cost about a millisecond a group. Where groups are
many and small, jobs instead deal rows by key, sort each partition by it and
read runs of equal keys out of large Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_group(df: DataFrame, key: str) -> DataFrame:
    """Rows of one key in one partition, next to each other."""
    return df.repartition(key).sortWithinPartitions(key)


def in_tiles(df: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Adds ``tile`` and ``side``, so that every two members of a group share a
    tile of at most about ``2 * most`` rows.

    A group of up to ``most`` rows is one tile. A larger one is cut into blocks,
    with a tile for each block (side 0) and for each two of them (sides 1 and
    2, whose members need comparing with the other side only)."""
    sizes = df.groupBy(group).count().filter(F.col("count") > most)
    cut = sizes.select(group, F.ceil(F.col("count") / most).alias("blocks"))
    one = F.lit(1).cast("long")
    rows = df.join(cut, group, "left").withColumn("own", F.pmod(F.xxhash64(member), F.coalesce("blocks", one)))
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", one) - 1),
        lambda other: F.struct(
            F.when(F.col("blocks").isNull(), F.col(group)).otherwise(F.xxhash64(group, F.least("own", other), F.greatest("own", other))).alias("tile"),
            F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side"),
        ),
    )
    return rows.withColumn("at", F.explode(tiles)).select(*df.columns, "at.tile", "at.side")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of ``key``, each with the runs' bounds."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
        if cut == 0 and (last is None or last == keys[0]):
            held.append(batch)
        else:
            if cut:
                held.append(batch.slice(0, cut))
            yield _bounded(held, key)
            held = [batch.slice(cut)]
        last = keys[-1]
    if held:
        yield _bounded(held, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def list_values(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a list column; a null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    values = column.flatten()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return values.to_numpy(zero_copy_only=False), offsets
