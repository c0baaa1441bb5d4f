"""Bars as they were known at a past instant.

Every landed copy of a bar is valid from its download until the next one of the
same bar. What was known of a series changes only when something lands, so a
snapshot is named by the latest landing before the instant asked for, and all
questions between two landings share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import lookback_filter, lookback_months
from candlewick.operators.joins import asof_latest
from candlewick.sources.vendor import bars_normalize

SERIES = ("symbol", "interval")


def bar_versions(vendor_bars: DataFrame) -> DataFrame:
    """Every landed copy of a bar with ``superseded_at``, the next download of
    the bar (NULL for the latest). Copies of one download count once."""
    copies = bars_normalize(vendor_bars).dropDuplicates([*SERIES, "ts", "downloaded_at"])
    downloads = Window.partitionBy(*SERIES, "ts").orderBy("downloaded_at")
    return copies.withColumn("superseded_at", F.lead("downloaded_at").over(downloads))


def landings(versions: DataFrame) -> DataFrame:
    """``landed_at`` of every download of a series and ``last_ts``, its latest bar known by then."""
    each = versions.groupBy(*SERIES, F.col("downloaded_at").alias("landed_at")).agg(F.max("ts").alias("last_ts"))
    so_far = Window.partitionBy(*SERIES).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    return each.withColumn("last_ts", F.max("last_ts").over(so_far))


def latest_landing(questions: DataFrame, landed: DataFrame, asked_at: str) -> DataFrame:
    """Adds ``landed_at``, the series' latest landing at or before ``asked_at`` (NULL if none)."""
    return asof_latest(questions, landed, SERIES, asked_at, "landed_at", "landed_at", "landed_at", "landed_at")


def _month(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def snapshot_bars(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lookback bars of every snapshot ``(symbol, interval, landed_at, last_ts)``, as known then.

    Snapshots meet the versions of their own months only, however long a series is."""
    first = F.col("last_ts") - F.make_ym_interval(F.lit(0), lookback_months(F.col("interval")))
    asked = snapshots.withColumn("month", F.explode(F.sequence(_month(first), _month(F.col("last_ts")))))
    known = versions.withColumn("month", _month(F.col("ts"))).join(asked, [*SERIES, "month"])
    valid = (F.col("downloaded_at") <= F.col("landed_at")) & (F.col("superseded_at").isNull() | (F.col("superseded_at") > F.col("landed_at")))
    bars = lookback_filter(known.filter(valid), as_of=F.col("last_ts"))
    return bars.select(*SERIES, "landed_at", "ts", "open", "high", "low", "close", "volume")
