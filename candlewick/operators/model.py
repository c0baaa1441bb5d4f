"""Next-bar direction model: features, per-series z-scores and a random forest.

Features, in order: close, ma7, ma30, rsi, volatility, macd, macd_signal (the
Bollinger bands are not features). Each is z-scored within its own series with
the *population* deviation; a constant feature scores 0.

The forest is MLlib's: 300 trees, depth at most 10, seed 42, Gini impurity,
bootstrap samples, 2 of 7 features tried per split. It trains on every
indicator row, each series' last row included, although that row's label is 0
only because it has no successor; this biases signals toward SELL. Confidence
is an in-sample probability, not a measured accuracy. From a million training
rows on, ``large_forest`` grows a forest of the same settings instead.

``forest_score`` fits one model over all series (a deliberate difference from
fitting one per series, which is what ``forest_score_per_series`` does).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.frames import BAR_SERIES, series_window, whole_series
from candlewick.operators.large_forest import TREES_SCHEMA, LargeForest, fit_large_forest
from candlewick.plans.storage import read_if_written

FEATURES = ("close", "ma7", "ma30", "rsi", "volatility", "macd", "macd_signal")
LABEL = "target"
FOREST = {
    "numTrees": 300,
    "maxDepth": 10,
    "seed": 42,
    "impurity": "gini",
    "featureSubsetStrategy": "2",
    "bootstrap": True,
    "subsamplingRate": 1.0,
}
# Cached node ids avoid re-walking trees for every row. Every concurrent task
# holds the histogram budget, so it is a deployment setting. A budget that holds
# the widest level of all trees changes speed, not the fitted trees; a smaller one
# would change which features each node draws, so it is refused.
FOREST_TRAINING = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
HISTOGRAM_MEMORY_CONF = "spark.candlewick.forest.histogramMemoryMB"
# The forest samples rows per partition, so its trees depend on the number of
# partitions. It follows from the number of training rows and from no setting of
# the session unless the last one is set: equal input gives equal trees.
TRAINING_PARTITIONS = 16
PARTITION_ROWS = 200_000
TRAINING_PARTITIONS_CONF = "spark.candlewick.forest.partitions"
# A fit keeps each row's weight and node for every tree that it grows, about 10
# bytes a row and tree, and reads them again at each level. So a partition's rows
# times the trees grown together are bounded: larger inputs grow the same number
# of trees in several passes, each with its own seed.
PASS_TREE_ROWS = 7_500_000
PASS_SEED_STEP = 1_000_003
# From this many training rows on, ``large_forest`` grows the trees: same method and
# settings, its own random stream, and no state per row and tree.
LARGE_FIT_ROWS = 1_000_000
Z_COLUMNS = [f"z_{c}" for c in FEATURES]


@dataclass(frozen=True)
class Forest:
    """One random forest; ``parts`` are the trees of each pass over the training rows."""

    parts: tuple[RandomForestClassificationModel | LargeForest, ...]

    @property
    def shares(self) -> list[float]:
        """Each part's share of all trees."""
        trees = [part.getNumTrees for part in self.parts]
        return [n / sum(trees) for n in trees]

    @property
    def toDebugString(self) -> str:
        return "\n".join(part.toDebugString for part in self.parts)

    def save(self, path: str) -> None:
        """Replace the parts stored under ``path``."""
        spark, large = SparkSession.active(), isinstance(self.parts[0], LargeForest)
        trees = self.parts[0].table(spark) if large else spark.createDataFrame([], TREES_SCHEMA)
        trees.write.mode("overwrite").parquet(f"{path}/large")
        for i, part in enumerate(() if large else self.parts):
            part.write().overwrite().save(f"{path}/part_{i}")

    @classmethod
    def load(cls, path: str, parts: int) -> Forest:
        large = LargeForest.from_table(read_if_written(SparkSession.active(), f"{path}/large", TREES_SCHEMA), Z_COLUMNS)
        if large.getNumTrees:
            return cls((large,))
        return cls(tuple(RandomForestClassificationModel.load(f"{path}/part_{i}") for i in range(parts)))


def feature_matrix(indicators: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """Keys, ts, the seven features in order, then the label."""
    return indicators.select(*keys, "ts", *FEATURES, LABEL)


def standardize(
    features: DataFrame, keys: Sequence[str] = BAR_SERIES, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``z_<f>`` per feature: ``(f - mean) / sd`` over the whole series
    (population deviation); 0 when the feature is constant in the series."""
    w = whole_series(keys)
    zs = {}
    for c in cols:
        x = F.col(c)
        flat = F.min(x).over(w) == F.max(x).over(w)
        z = F.try_divide(x - F.avg(x).over(w), F.stddev_pop(x).over(w))
        zs[f"z_{c}"] = F.when(flat, F.lit(0.0)).otherwise(F.coalesce(z, F.lit(0.0)))
    return features.withColumns(zs)


def scaling_statistics(
    features: DataFrame, keys: Sequence[str] = BAR_SERIES, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """One row per series: ``mean_<f>`` and ``sd_<f>`` (population deviation, 0
    for a constant feature) and ``last_ts``, its latest row."""
    stats = [F.max("ts").alias("last_ts")]
    for c in cols:
        deviation = F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(c))
        stats += [F.avg(c).alias(f"mean_{c}"), deviation.alias(f"sd_{c}")]
    return features.groupBy(*keys).agg(*stats)


def scale(
    features: DataFrame, statistics: DataFrame, keys: Sequence[str] = BAR_SERIES, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``z_<f>`` by statistics of other rows, such as those a model was
    trained on (0 where the deviation is 0). Series without any are left out."""
    joined = features.join(statistics.withColumnRenamed("last_ts", "_last_ts"), list(keys))
    zs = [F.coalesce(F.try_divide(F.col(c) - F.col(f"mean_{c}"), F.col(f"sd_{c}")), F.lit(0.0)).alias(f"z_{c}") for c in cols]
    return joined.select(*[F.col(c) for c in features.columns], *zs)


def with_next_bar(bars: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """Adds ``next_ts`` and ``next_close`` of the series' following bar."""
    w = series_window(keys)
    return bars.withColumns({"next_ts": F.lead("ts").over(w), "next_close": F.lead("close").over(w)})


def drop_unknown_labels(indicators: DataFrame) -> DataFrame:
    """Rows whose label is known: the next bar exists and has a close. Bars need
    ``with_next_bar`` before their indicators are computed."""
    return indicators.filter(F.col("next_close").isNotNull())


def _assembled(scored: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features")
    return assembler.transform(scored)


def training_partitions(spark: SparkSession, rows: int) -> int:
    """``spark.candlewick.forest.partitions`` if set, else one per 200,000 rows and at least 16."""
    return int(spark.conf.get(TRAINING_PARTITIONS_CONF, None) or max(TRAINING_PARTITIONS, -(-rows // PARTITION_ROWS)))


def training_frame(z: DataFrame, keys: Sequence[str] = BAR_SERIES, partitions: int | None = None) -> DataFrame:
    """Assembled, labelled rows in a fixed layout for reproducible fits.

    The forest samples per partition, so rows are hash-partitioned into a known
    number of partitions (``training_partitions``) and sorted within them: the
    same seed, input and number give the same forest.
    """
    n = partitions or training_partitions(z.sparkSession, z.count())
    df = _assembled(z).withColumn("label", F.col(LABEL).cast("double"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys, "ts")


def widest_level_mb(trees: int, depth: int, features: int = 2, bins: int = 32) -> float:
    """Histogram memory of the widest level of all trees: per node and bin of a
    tried feature, two class weights and a row count."""
    return trees * 2 ** max(depth - 1, 0) * features * bins * 3 * 8 / 2**20


def trees_by_pass(trees: int, rows: int, partitions: int) -> list[int]:
    """How many of the forest's trees each pass grows: all at once if a partition's rows allow it."""
    passes = min(trees, max(1, -(-rows * trees // (partitions * PASS_TREE_ROWS))))
    return [trees // passes + (i < trees % passes) for i in range(passes)]


def forest_fit(z: DataFrame, keys: Sequence[str] = BAR_SERIES, **overrides) -> Forest | None:
    """Fit one forest on every standardized row; None when labels hold one class."""
    rows, classes = z.agg(F.count(F.lit(1)), F.countDistinct(LABEL)).first()
    if classes < 2:
        return None
    budget = z.sparkSession.conf.get(HISTOGRAM_MEMORY_CONF, None)
    training = {**FOREST_TRAINING, **({"maxMemoryInMB": int(budget)} if budget else {})}
    params = {**FOREST, **training, **overrides}
    needed = widest_level_mb(params["numTrees"], params["maxDepth"])
    if params["maxMemoryInMB"] < needed:
        raise ValueError(f"{HISTOGRAM_MEMORY_CONF} must be at least {needed:.0f} for this forest")
    if rows >= LARGE_FIT_ROWS and set(overrides) <= {"numTrees", "maxDepth", "seed", "maxMemoryInMB"}:
        sizes = (params["numTrees"], params["maxDepth"], params["seed"])
        return Forest((fit_large_forest(z, Z_COLUMNS, LABEL, [*keys, "ts"], rows, *sizes),))
    partitions = training_partitions(z.sparkSession, rows)
    frame = training_frame(z, keys, partitions).select("features", "label").persist()
    parts = []
    for i, trees in enumerate(trees_by_pass(params["numTrees"], rows, partitions)):
        seeded = {**params, "numTrees": trees, "seed": params["seed"] + i * PASS_SEED_STEP}
        columns = {"probabilityCol": f"probability_{i}", "rawPredictionCol": "", "predictionCol": ""}
        parts.append(RandomForestClassifier(featuresCol="features", labelCol="label", **columns, **seeded).fit(frame))
    frame.unpersist()
    return Forest(tuple(parts))


def forest_probabilities(
    model: Forest | None, rows: DataFrame, keys: Sequence[str] = BAR_SERIES
) -> DataFrame:
    """``prob_down`` and ``prob_up`` for ``rows`` (standardized). NULL when no
    model could be fitted."""
    if model is None:
        return rows.select(
            *keys,
            "ts",
            F.lit(None).cast("double").alias("prob_down"),
            F.lit(None).cast("double").alias("prob_up"),
        )
    scored = reduce(lambda df, part: part.transform(df), model.parts, _assembled(rows))
    by_part = [(vector_to_array(F.col(part.getProbabilityCol())), share) for part, share in zip(model.parts, model.shares)]
    down, up = (reduce(add, [F.element_at(p, i) * F.lit(share) for p, share in by_part]) for i in (1, 2))
    return scored.select(*keys, "ts", down.alias("prob_down"), up.alias("prob_up"))


def latest_rows(z: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """The latest standardized row of each series (scored after training)."""
    others = [c for c in z.columns if c not in keys]
    return (
        z.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col("ts")).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def forest_score(indicators: DataFrame, keys: Sequence[str] = BAR_SERIES, **overrides) -> DataFrame:
    """One forest over all series; probabilities of each series' latest row."""
    z = standardize(feature_matrix(indicators, keys), keys)
    model = forest_fit(z, keys, **overrides)
    return forest_probabilities(model, latest_rows(z, keys), keys)


def feature_importances(model: Forest | None) -> list[tuple[str, float]]:
    """The fitted forest's importance per feature (NULL without a model)."""
    if model is None:
        return [(f, None) for f in FEATURES]
    imp = sum(part.featureImportances.toArray() * share for part, share in zip(model.parts, model.shares))
    return [(f, float(v)) for f, v in zip(FEATURES, imp)]
