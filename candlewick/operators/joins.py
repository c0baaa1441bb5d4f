"""Join helpers: a size-checked broadcast and an as-of lookup without pairs.

Broadcasting is only safe for a side whose size is bounded; ``checked_broadcast``
measures it first and otherwise leaves the join to the planner (AQE still turns
it into a broadcast at run time when the shuffled side turns out small).

``asof_latest`` finds, for each probe row, the latest reference row of the same
key at or before the probe time with a time-bucketed equi-join, instead of a
join that pairs every probe with every reference row or a window that gathers a
whole key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def touched_partitions(table: DataFrame, changes: DataFrame, key: str, date: str) -> DataFrame:
    """Rows of ``table``, partitioned by ``key`` and ``date``, whose partition
    ``changes`` also has. The dates of the changes, which the calendar bounds,
    become a filter of the scan, so other dates are not read however the join runs."""
    touched = changes.select(key, date).distinct()
    dates = [row[0] for row in touched.select(date).distinct().collect()]
    return table.filter(F.col(date).isin(dates)).join(touched, on=[key, date], how="left_semi")


def asof_latest(
    probes: DataFrame,
    refs: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    ref_time: str,
    ref_value: str,
    tie_breaker: str,
    out: str,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Add ``out`` to each probe: ``ref_value`` of the latest ref row with the
    same ``keys`` and ``ref_time <= probe_time``; ties in time go to the larger
    ``tie_breaker``. Probes without such a ref get NULL.

    A bucketed interval join, so no key is ever gathered into one task and no
    probe is paired with every ref of its key:

    1. Each ref is valid from its own time until the next ref of its key (refs
       ordered by time, then tie breaker). A window over the refs alone (few
       rows) gives that end.
    2. Each ref is repeated once per time bucket its validity overlaps; probes
       join them on ``(keys, bucket)`` and keep the one whose interval holds
       the probe time. A key's last ref is open-ended, so it is repeated only in
       its own bucket, and probes after that bucket join a one-row-per-key table
       of last refs instead.
    """
    size = bucket_seconds * 1_000_000
    r = refs.select(
        *[F.col(k) for k in keys],
        F.col(ref_time).alias("_t"),
        F.col(tie_breaker).cast("long").alias("_tb"),
        F.col(ref_value).alias("_v"),
    )
    nxt = Window.partitionBy(*keys).orderBy("_t", "_tb")
    r = r.withColumn("_next_t", F.lead("_t").over(nxt))
    first_b = F.floor(F.unix_micros(F.col("_t")) / F.lit(size)).cast("long")
    last_b = F.coalesce(F.floor(F.unix_micros(F.col("_next_t")) / F.lit(size)).cast("long"), first_b)
    spans = r.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.explode(F.sequence(first_b, last_b)).alias("_s_b"),
        F.col("_t").alias("_s_t"),
        F.col("_next_t").alias("_s_next"),
        F.col("_v").alias("_s_v"),
    )
    last_refs = r.filter(F.col("_next_t").isNull()).select(
        *[F.col(k).alias(f"_l_{k}") for k in keys],
        first_b.alias("_l_b"),
        F.col("_v").alias("_l_v"),
    )
    p = probes.withColumn("_b", F.floor(F.unix_micros(F.col(probe_time)) / F.lit(size)).cast("long"))
    pt = F.col(probe_time)
    # Within a bucket the validity intervals of one key are disjoint, so each
    # probe matches at most one ref copy, and at most one open-ended last ref.
    in_span = F.col("_b") == F.col("_s_b")
    for k in keys:
        in_span = in_span & (F.col(k) == F.col(f"_s_{k}"))
    in_span = in_span & (F.col("_s_t") <= pt) & (F.col("_s_next").isNull() | (F.col("_s_next") > pt))
    after_last = F.col("_b") > F.col("_l_b")
    for k in keys:
        after_last = after_last & (F.col(k) == F.col(f"_l_{k}"))
    joined = p.join(spans, on=in_span, how="left").join(last_refs, on=after_last, how="left")
    return joined.select(*[F.col(c) for c in probes.columns], F.coalesce(F.col("_s_v"), F.col("_l_v")).alias(out))
