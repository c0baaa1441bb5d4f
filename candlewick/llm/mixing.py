"""Mixing sources to target weights by Pareto order sampling.

Each source has a target share of the corpus, in words. Its documents are
expected to occur ``target / size`` times; the whole part of that is certain.
The rest is drawn without replacement: documents are ranked by their random
odds divided by their inclusion odds, and the lowest ranks fill the source up
to its target. Ranks are counted in bins first, so that only the one bin in which
a source's target is reached has to be ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.words import count_words
from candlewick.operators.joins import checked_broadcast
from candlewick.plans.storage import materialize

#: Most copies of a document that a mix may hold.
MOST_COPIES = 3
#: Bins of the ranks in one source.
BINS = 4096
#: Levels of liking for each factor of two, up to a million-fold either way.
LEVELS, FARTHEST = 8, 160
#: Sources up to this number are sent to every task.
FEW_SOURCES = 100_000


def shared_rate(total: Column, ties: list[Column], *group: str) -> Column:
    """What each row gets per ``weight`` when a group's rows share ``total`` and
    none takes more than its ``limit``; null where all are at their limits.

    Rows in order of ``limit / weight`` reach their limits one after another, so
    running sums tell the rate of those left at every step."""
    whole = Window.partitionBy(*group)
    order = whole.orderBy(F.col("limit") / F.col("weight"), *ties)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    return (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)


def settled_rate(*group: str) -> Column:
    """The lowest ``rate`` at which a row keeps within its limit, from ``shared_rate``."""
    return F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))).over(Window.partitionBy(*group))["rate"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources take ``weights`` in the order of their names (code points, null
    last), repeating them, and share the size of all sources by weight. A
    target stops at ``most`` times its source's size; what that leaves over
    goes to the others by weight."""
    name = F.encode("source", "UTF-8")
    place = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    sized = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    rated = sized.withColumn("rate", shared_rate(F.sum("source_size").over(Window.partitionBy()), [name.asc_nulls_last()])).withColumn("final", settled_rate())
    return rated.select("source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"))


def liking_rates(levels: DataFrame) -> DataFrame:
    """Per source ``name``, the copies that a document of liking 1 is expected to
    have, so that its target is met though documents stop at MOST_COPIES; null
    where all stop there. ``levels`` has the ``size`` of each level of liking."""
    df = levels.filter("size > 0").withColumn("weight", F.col("size") * liking_of(F.col("level"))).withColumn("limit", F.col("size") * float(MOST_COPIES))
    df = df.withColumn("rate", shared_rate(F.col("target"), [F.col("level")], "name")).withColumn("final", settled_rate("name"))
    return df.groupBy("name").agg(F.first("final").alias("rate"))


def liking_of(level: Column) -> Column:
    return F.pow(F.lit(2.0), level / LEVELS)


def by_length(text: Column) -> Column:
    """A preference for whole texts: fragments of under 300 characters count half."""
    return F.when(F.length(text) < 300, 0.5).otherwise(1.0)


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    preference: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``size`` (words of the text),
    ``source_size``, ``target`` (its source's), ``taken`` (``copies * size``)
    and ``copies``. The words taken from a source differ from its target
    by less than one document. The same rows and ``seed`` give the same mix,
    whatever their order. A positive ``preference`` multiplies a document's
    expected copies relative to others of its source, up to three copies; it
    counts to the nearest eighth of a factor of two, and targets stay.

    A null text has size 0 and is never needed to fill a target. Rows with a null source form one
    source. Repeated rows are drawn one by one. An empty table gives an empty result; other columns are ignored.
    """
    level = F.lit(0) if preference is None else F.coalesce(F.round(F.log2(preference.cast("double")) * LEVELS).cast("int"), F.lit(0))
    level = F.greatest(F.least(level, F.lit(FARTHEST)), F.lit(-FARTHEST))
    rows = materialize(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), level.alias("level")))
    # a few hundred rows per source at most
    levels = rows.groupBy("source", "level").agg(F.sum("size").alias("size"))
    targets = materialize(source_targets(levels.groupBy("source").agg(F.sum("size").alias("source_size")), weights).withColumnRenamed("source", "name"))
    rates = liking_rates(levels.join(targets, F.col("source").eqNullSafe(F.col("name")))).withColumnRenamed("name", "of")
    rates = targets.join(rates, F.col("name").eqNullSafe(F.col("of")), "left").drop("of")
    rows = rows.join(checked_broadcast(rates, FEW_SOURCES), F.col("source").eqNullSafe(F.col("name")))

    most = F.lit(float(MOST_COPIES))
    expected = F.when(F.col("target") > 0, F.least(most, F.coalesce(F.col("rate") * liking_of(F.col("level")), most))).otherwise(0.0)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / float(1 << 53)
    rows = rows.withColumn("expected", expected).withColumn("whole", F.floor("expected")).withColumn("part", F.col("expected") - F.col("whole")).withColumn("chance", chance)
    # odds of the chance over odds of inclusion; rank / (1 + rank) orders alike and lies in 0..1
    own, wanted = F.col("chance") * (1 - F.col("part")), F.col("part") * (1 - F.col("chance"))
    rows = rows.withColumn("rank", F.when(F.col("part") > 0, own / (own + wanted))).withColumn("bin", F.floor(F.col("rank") * BINS))

    bins = rows.groupBy("name", "bin").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"), F.sum("size").alias("held"), F.first("target").alias("target"))
    source = Window.partitionBy("name")
    bins = bins.withColumn("rest", F.col("target") - F.sum("certain").over(source)).filter("bin is not null")
    bins = bins.withColumn("before", F.sum("held").over(source.orderBy("bin")) - F.col("held"))
    cuts = bins.filter("before <= rest").groupBy("name").agg(F.max_by(F.struct("bin", "before", "rest"), "bin").alias("cut"))
    rows = rows.join(checked_broadcast(cuts.withColumnRenamed("name", "cut_name"), FEW_SOURCES), F.col("name").eqNullSafe(F.col("cut_name")), "left")

    at_cut = F.coalesce(F.col("bin") == F.col("cut.bin"), F.lit(False))
    settled = rows.filter(~at_cut).withColumn("extra", F.coalesce(F.col("bin") < F.col("cut.bin"), F.lit(False)).cast("long"))
    ordered = Window.partitionBy("name").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("cut.before") + F.sum("size").over(ordered) - F.col("size") / 2
    drawn = rows.filter(at_cut).withColumn("extra", (middle <= F.col("cut.rest")).cast("long"))
    copies = F.col("whole") + F.col("extra")
    return settled.unionByName(drawn).select(F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
