"""A random forest for training tables of many million rows.

MLlib keeps each row's weight and node for every tree and writes them anew at
each level, which sets its time on large tables. Here a row is one number: its
seven binned features and its label. For each level of all trees, the tasks
count classes per node and bin over their own rows, Spark adds up the counts of
each tree, and the best split of every node follows from the sums. Bootstrap
weights come from a seed per tree and task, so nothing is stored per tree.

Every row takes part in every tree. Splits lie between 32 bins of nearly equal
size, whose borders are multiples of 1/256 of a standard deviation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
FIELD = 2 * BINS  # a feature's bin and the label, 6 bits
CELLS_PER_DEVIATION = 256
WIDEST_DEVIATION = 16
TRIED = 2
# The counts that tasks send grow with their number, not with the rows: a task takes up to 16 MB of rows.
TASKS = 24
TASK_ROWS = 2_000_000
CHUNK_ROWS = 1 << 15
TREES_SCHEMA = "tree int, feature array<int>, border array<double>, gain array<double>, up array<double>"
# Times that a bootstrap sample of n from n rows holds a row (Poisson, mean 1), by 16 random bits.
_SHARES = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
SAMPLED = np.searchsorted(_SHARES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype("uint8")


@dataclass(frozen=True)
class LargeForest:
    """Complete binary trees in heap order. Node ``n`` sends a row right to ``2n + 2``
    where its ``feature`` is at least ``border`` (infinite if the node was not split),
    else left. ``up`` is the share of label 1 in each lowest node."""

    columns: tuple[str, ...]
    feature: np.ndarray
    border: np.ndarray
    gain: np.ndarray
    up: np.ndarray

    @property
    def getNumTrees(self) -> int:
        return len(self.feature)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's part of a tree's total gain, averaged over the trees."""
        by_feature = np.stack([np.where(self.feature == i, self.gain, 0.0).sum(axis=1) for i in range(len(self.columns))], axis=1)
        total = by_feature.sum(axis=1, keepdims=True)
        shares = np.divide(by_feature, total, out=np.zeros_like(by_feature), where=total > 0).sum(axis=0)
        return Vectors.dense(shares / max(shares.sum(), 1e-300))

    @property
    def toDebugString(self) -> str:
        """Per tree, its splits as node, feature and border."""
        lines = []
        for i, (features, borders) in enumerate(zip(self.feature, self.border)):
            splits = ", ".join(f"{n}: {self.columns[features[n]]} >= {borders[n]}" for n in np.flatnonzero(np.isfinite(borders)))
            lines.append(f"Tree {i}: {splits}")
        return "\n".join(lines)

    def getProbabilityCol(self) -> str:
        return "probability_0"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds the class probabilities: the mean over the trees of the reached node's shares."""
        trees = rows.sparkSession.sparkContext.broadcast((self.feature, self.border, self.up))

        def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                x = np.stack([c.to_numpy("float64") for c in batch], axis=1)
                at, total = np.arange(len(x)), np.zeros(len(x))
                for feature, border, up in zip(*trees.value):
                    node = np.zeros(len(x), "int64")
                    while len(node) and node[0] < len(feature):
                        node = 2 * node + 1 + (x[at, feature[node]] >= border[node])
                    total += up[node - len(feature)]
                yield pd.Series(total / len(trees.value[0]))

        score.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.Series]}
        up = F.pandas_udf(score, "double")(*self.columns)
        scored = rows.withColumn("_up", up)
        return scored.withColumn(self.getProbabilityCol(), array_to_vector(F.array(1 - F.col("_up"), F.col("_up")))).drop("_up")

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per tree."""
        trees = zip(self.feature, self.border, self.gain, self.up)
        return spark.createDataFrame([(i, *(a.tolist() for a in tree)) for i, tree in enumerate(trees)], TREES_SCHEMA)

    @classmethod
    def from_table(cls, trees: DataFrame, columns: Sequence[str]) -> LargeForest:
        rows = trees.orderBy("tree").collect()
        return cls(tuple(columns), *(np.array([row[c] for row in rows]) for c in ("feature", "border", "gain", "up")))


def bin_borders(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Per column, 31 borders that part its values into bins of nearly equal size (infinite where fewer do)."""
    bounded = [F.greatest(F.lit(-WIDEST_DEVIATION), F.least(F.lit(WIDEST_DEVIATION), F.col(c))) for c in columns]
    cells = F.array(*[F.floor(c * CELLS_PER_DEVIATION).cast("int") for c in bounded])
    counts = rows.select(F.posexplode(cells).alias("column", "cell")).groupBy("column", "cell").count().toPandas()
    borders = np.full((len(columns), BINS - 1), np.inf)
    for i, cells_of in counts.sort_values("cell").groupby("column"):
        below = cells_of["count"].cumsum().to_numpy()
        ends = np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)
        found = np.unique(cells_of["cell"].to_numpy()[ends[ends < len(below) - 1]] + 1) / CELLS_PER_DEVIATION
        borders[i, : len(found)] = found
    return borders


def binned_rows(rows: DataFrame, columns: Sequence[str], label: str, spread: Sequence[str], borders: np.ndarray, tasks: int) -> DataFrame:
    """Every row as one number, in an order that depends on the rows alone."""

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            up, row = pdf[label].to_numpy("int64"), np.zeros(len(pdf), "int64")
            for i, c in enumerate(columns):
                row |= (2 * np.searchsorted(borders[i], pdf[c].to_numpy(), side="right") + up) << (6 * i)
            yield pd.DataFrame({"row": row})

    spread_out = rows.select(*spread, *columns, label).repartition(tasks, *spread)
    return spread_out.select(*columns, label).mapInPandas(binned, "row long").sortWithinPartitions("row")


def _class_counts(level: int, seed: int, shift: np.ndarray, cut: np.ndarray, tried: np.ndarray):
    """Per tree, a task's class counts by node of the level, tried feature and bin."""
    width = 2**level

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = np.concatenate([np.empty(0, "int64"), *(pdf["row"].to_numpy() for pdf in batches)])
        task = TaskContext.get().partitionId()
        # in sorted order, neighbours would wait for each other's counter
        rows = np.random.default_rng([seed, task]).permutation(rows)
        for tree in range(len(tried)):
            bits = np.random.SFC64([seed, tree, task]).random_raw(len(rows) // 4 + 1).view("uint16")
            # nodes count from 1 here, so that the children of n are 2n and 2n + 1
            place = np.concatenate([[0], shift[tree]]).astype("int64")
            fields, cuts = (FIELD - 1) << place, np.concatenate([[0], cut[tree]]).astype("int64") << place
            tries = tried[tree].T.astype("int64") * 6
            counts = np.zeros((TRIED, width * FIELD))
            for start in range(0, len(rows), CHUNK_ROWS):
                x = rows[start : start + CHUNK_ROWS]
                times = SAMPLED.take(bits[start : start + len(x)], mode="clip")
                drawn = np.flatnonzero(times > 0)
                x, weight = x[drawn], times[drawn].astype("float64")
                node = np.ones(len(x), "int64")
                for _ in range(level):
                    right = (x & fields.take(node, mode="clip")) > cuts.take(node, mode="clip")
                    node <<= 1
                    node |= right
                node -= width
                for i, tries_of in enumerate(tries):
                    field = (x >> tries_of.take(node, mode="clip")) & (FIELD - 1)
                    field += node * FIELD
                    counts[i] += np.bincount(field, weight, width * FIELD)
            kind = "uint16" if counts.max() < 1 << 16 else "int64"
            yield pd.DataFrame({"tree": [tree], "kind": [kind], "counts": [counts.astype(kind).tobytes()]})

    return count


def _best_splits(level: int, tried: np.ndarray):
    """The split of each node of one tree that lowers Gini impurity most; ``gain`` is 0 where none does."""

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        counts = np.zeros(TRIED * 2**level * FIELD)
        for kind, part in zip(pdf["kind"], pdf["counts"]):
            counts += np.frombuffer(part, kind)
        counts = counts.reshape(TRIED, 2**level, BINS, 2).transpose(1, 0, 2, 3)
        left = counts.cumsum(axis=2)
        total = left[:, :, -1:]
        purity = [(c**2).sum(axis=3) / np.maximum(c.sum(axis=3), 1) for c in (left, total - left, total)]
        gains = (purity[0] + purity[1] - purity[2]).reshape(2**level, -1)
        at, node = gains.argmax(axis=1), np.arange(2**level)
        size = total[:, 0, 0].sum(axis=1)
        chosen = left.reshape(2**level, -1, 2)[node, at]
        gain = np.where(gains[node, at] > 1e-9 * size, gains[node, at], 0.0)
        columns = {"tree": tree, "node": node, "feature": tried[tree][node, at // BINS], "bin": at % BINS, "gain": gain}
        sums = {"down": total[:, 0, 0, 0], "up": total[:, 0, 0, 1], "left_down": chosen[:, 0], "left_up": chosen[:, 1]}
        return pd.DataFrame(columns | sums)[size > 0]

    return best


SPLITS_SCHEMA = "tree int, node int, feature int, bin int, gain double, down double, up double, left_down double, left_up double"


def fit_large_forest(
    z: DataFrame, columns: Sequence[str], label: str, spread: Sequence[str], rows: int, trees: int, depth: int, seed: int
) -> LargeForest:
    """Grow ``trees`` trees on all ``rows`` of ``z``, dealt out by the ``spread`` columns."""
    borders = bin_borders(z, columns)
    binned = binned_rows(z, columns, label, spread, borders, max(TASKS, -(-rows // TASK_ROWS))).persist()
    inner = 2**depth - 1
    feature, cut = np.zeros((trees, inner), "uint8"), np.full((trees, inner), FIELD, "uint8")
    gain, split = np.zeros((trees, inner)), np.zeros((trees, inner), bool)
    share = np.zeros((trees, 2 * inner + 1))
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        tried = np.random.default_rng([seed, level]).random((trees, width, len(columns))).argsort(axis=2)[:, :, :TRIED].astype("uint8")
        counts = binned.mapInPandas(_class_counts(level, seed, feature * 6, cut, tried), "tree int, kind string, counts binary")
        found = counts.groupBy("tree").applyInPandas(_best_splits(level, tried), SPLITS_SCHEMA).toPandas()
        node = found["node"].to_numpy() + first
        if level:
            found = found[split[found["tree"], (node - 1) // 2]]
            node = found["node"].to_numpy() + first
        else:
            share[found["tree"], 0] = found["up"] / (found["down"] + found["up"])
        share[:, 2 * first + 1 : 2 * first + 1 + 2 * width] = share[:, first : first + width].repeat(2, axis=1)
        parted = found["gain"].to_numpy() > 0
        found, node = found[parted], node[parted]
        at = (found["tree"].to_numpy(), node)
        split[at], gain[at], feature[at], cut[at] = True, found["gain"], found["feature"], 2 * found["bin"] + 1
        left = found["left_down"] + found["left_up"]
        share[at[0], 2 * node + 1] = found["left_up"] / left
        share[at[0], 2 * node + 2] = (found["up"] - found["left_up"]) / (found["down"] + found["up"] - left)
    binned.unpersist()
    border = np.where(split, borders[feature, np.minimum(cut // 2, BINS - 2)], np.inf)
    return LargeForest(tuple(columns), feature.astype("int32"), border, gain, share[:, inner:])
