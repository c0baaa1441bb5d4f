"""Connected components of a link table, as DataFrame joins.

Links are contracted towards the smallest id by alternating two steps until
every component is a star: first each node passes its larger neighbours on to
its smallest one, then its smaller neighbours. Both keep components intact
and need a number of rounds that grows with the logarithm of a component's
width. Nothing is gathered on the driver; each round is a reliable checkpoint.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.plans.storage import materialize


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v, m): m is the smallest id among u and its partners."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _is_star_forest(links: DataFrame) -> bool:
    """Whether each larger end has one partner and no smaller end of its own."""
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select(F.col("v"), F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id with a link to another one, where
    ``component`` is the smallest id reachable.

    Ids are longs. Self-links, repeated links and links with a null end are
    ignored, and an empty table gives an empty result.
    """
    pairs = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = materialize(pairs.distinct())
    while not _is_star_forest(pairs):
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest(large)
        # A row whose partner is the smallest keeps that link; any other
        # partner is handed on to the smallest.
        pairs = materialize(
            small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
        )
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
        pairs.select("v", "v").distinct()
    )


def block_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0..size-1 of one block, the smallest node each is linked to."""
    label = np.arange(size)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label
