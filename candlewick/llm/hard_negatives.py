"""Hard negatives: rows of another label that score nearly as high as a positive.

Every anchor meets all rows, block by block. Its positives come first; their
scores bound the windows in which negatives are wanted. The windows overlap, so
their upper limits cut the scores into disjoint slots instead. Each block keeps
the best rows of a slot, those of all blocks are merged, and a window is read
off the slots from its upper limit downwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrow_groups import list_values
from candlewick.plans.storage import materialize

#: Rows of a block at most, and anchors scored against it at once.
BLOCK, AT_ONCE = 65_536, 64
#: Least rows of a block where the table is small.
SMALL = 1_024
#: Components are held within this size, so that scores are exact in doubles.
MOST = 1 << 23


def _whole(scale: int):
    """Usable vectors as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_values(batch.column("vector"))
            finite = np.concatenate([[0], np.cumsum(~np.isfinite(values.astype(np.float64)))])
            rows = pa.array(np.flatnonzero(finite[offsets[1:]] == finite[offsets[:-1]]))
            whole = np.clip(np.floor(np.nan_to_num(values.astype(np.float64)) * scale), -MOST, MOST).astype(np.int32)
            vector = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(whole))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("label").take(rows), vector.take(rows)], names=["id", "label", "vector"])

    return run


def best_of(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, an earlier place first among equal ones."""
    if len(scores) <= most:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - most)[len(scores) - most]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: most - len(above)]])


class Block:
    """Rows that anchors are scored against, by length of their vectors."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.rows = {}
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        values, offsets = list_values(table.column("vector"))
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        for dims in np.unique(np.diff(offsets)):
            own = np.flatnonzero(first & (np.diff(offsets) == dims))
            self.rows[dims] = ids[own], labels[own], values[offsets[own][:, None] + np.arange(dims)].astype(np.float64)

    def best(self, anchors: pa.RecordBatch, same: bool, most: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, slot, id, score) of the best rows in every slot of each anchor."""
        values, offsets = list_values(anchors.column("vector"))
        tops, bounds = list_values(anchors.column("tops"))
        asked, label, floor = (anchors.column(c).to_numpy() for c in ("id", "label", "floor"))
        for dims in np.unique(np.diff(offsets)):
            if dims not in self.rows:
                continue
            ids, labels, x = self.rows[dims]
            own = np.flatnonzero(np.diff(offsets) == dims)
            for some in np.split(own, range(AT_ONCE, len(own), AT_ONCE)):
                scores = values[offsets[some][:, None] + np.arange(dims)].astype(np.float64) @ x.T
                for a, score in zip(some, scores, strict=True):
                    top = tops[bounds[a] : bounds[a + 1]]
                    fits = ((labels == label[a]) == same) & (ids != asked[a]) & (score >= floor[a]) & (score <= top[0])
                    place = np.flatnonzero(fits)
                    slot = len(top) - np.searchsorted(top[::-1], score[place])
                    for s in np.unique(slot):
                        there = place[slot == s]
                        there = there[best_of(score[there], most)]
                        yield np.full(len(there), asked[a]), np.full(len(there), s), ids[there], score[there].astype(np.int64)


def _scored(same: bool, most: int):
    """Rows of a block come before the anchors that are scored against it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if parts[a] != part:
                    part, held, block = parts[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                block = block or Block(held)
                held = []
                found = list(block.best(batch.slice(a, b - a), same, most))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["anchor", "slot", "id", "score"])

    return run


def best_rows(rows: DataFrame, anchors: DataFrame, parts: int, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows of the same or of other labels in every slot of each anchor.

    ``tops`` holds the upper limits of an anchor's slots, highest first, and
    ``floor`` the least score wanted. Rows are dealt into ``parts`` blocks and
    each anchor goes to all of them."""
    columns = ("id", "label", "vector", "tops", "floor")
    own = rows.withColumn("tops", F.lit(None).cast("array<long>")).withColumn("floor", F.lit(None).cast("long"))
    own = own.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), *columns)
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True).alias("asks"), *columns)
    dealt = own.unionAll(asked).repartition(parts, "part").sortWithinPartitions("part", "asks", "id", "label", "vector")
    found = dealt.mapInArrow(_scored(same, most), "anchor long, slot long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).filter(F.col("place") <= most)


def hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for every row whose id ``every`` divides.

    A score is the inner product of components taken as ``floor(scale * x)``,
    held within 2^23. An anchor's positives are the ``positives`` best other
    rows of its label. For each of them the ``negatives`` best rows of other
    labels are returned whose score lies in ``window``, in percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. Equal scores go by
    the smaller id. A positive with a negative score has no window.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part. Vectors are compared with those of their length. Of rows that
    share an id one counts, that with the smallest label, then vector. An empty
    table gives an empty result; other columns are ignored.
    """
    low, high = window
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    rows = materialize(rows.dropna().mapInArrow(_whole(scale), "id long, label long, vector array<int>"))
    n = rows.count()
    parts = max(1, -(-n // BLOCK), min(rows.sparkSession.sparkContext.defaultParallelism, n // SMALL))
    anchors = rows.filter(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")

    whole = F.lit(2**62).cast("long")
    liked = best_rows(rows, anchors.withColumn("tops", F.array(whole)).withColumn("floor", -whole), parts, True, positives)
    liked = liked.filter("score >= 0").withColumn("top", F.expr(f"score * {high} div 100")).withColumn("least", F.expr(f"(score * {low} + 99) div 100"))
    windows = materialize(liked.groupBy("anchor").agg(F.collect_list(F.struct("id", "score", "top", "least")).alias("windows")))
    limits = windows.select("anchor", F.reverse(F.array_sort(F.array_distinct("windows.top"))).alias("tops"), F.array_min("windows.least").alias("floor"))

    found = best_rows(rows, anchors.join(limits, F.col("id") == F.col("anchor")).drop("anchor"), parts, False, negatives)
    # Slots hold ``negatives`` rows each and follow one another downwards.
    slots = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("slots"))
    each = windows.join(slots, "anchor").select("anchor", "slots", F.explode("windows").alias("w"))
    within = F.slice(F.filter("slots", lambda s: (s["score"] <= F.col("w.top")) & (s["score"] >= F.col("w.least"))), 1, negatives)
    return each.select("anchor", "w", F.posexplode(within).alias("at", "s")).select(
        F.col("anchor").alias("anchor_id"),
        F.col("w.id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("s.id").alias("negative_id"),
        F.col("w.score").alias("positive_score"),
        F.col("s.score").alias("negative_score"),
    )
