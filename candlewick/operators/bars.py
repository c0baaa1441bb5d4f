"""Bar-level operators: lookbacks, history gate, complete rows, resampling and
synthetic OHLC bars from price-only series.

Time buckets are computed from epoch microseconds, so they are UTC-aligned
whatever the session zone, and labelled by their start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.frames import BAR_SERIES, series_window, whole_series

MIN_BARS = 31
# Lookback per bar size, in calendar months (1 year, 1 month, 3 months).
LOOKBACK_MONTHS = {"1d": 12, "1h": 1, "4h": 3}
# Bar sizes in seconds.
BAR_SECONDS = {"1h": 3600, "4h": 4 * 3600, "1d": 86400}
SYNTHETIC_UP = 1.002
SYNTHETIC_DOWN = 0.998


def lookback_months(interval: Column) -> Column:
    """Lookback length in months for a bar-size column (NULL when unknown)."""
    expr = None
    for size, months in LOOKBACK_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(interval == size, F.lit(months))
    return expr


def lookback_filter(
    bars: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    months: Column | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Keep rows with ``ts`` in ``(as_of - lookback, as_of]``.

    ``as_of`` is each series' own last ``ts`` unless given, never the clock. The
    lookback is a calendar step in the session zone (UTC), a day past a month's
    end clamped to its last day. By default it follows the ``interval`` column.
    """
    months = lookback_months(F.col("interval")) if months is None else months
    if as_of is not None:
        return bars.filter((F.col("ts") > as_of - F.make_ym_interval(F.lit(0), months)) & (F.col("ts") <= as_of))
    last = F.max("ts").over(whole_series(keys))
    start = last - F.make_ym_interval(F.lit(0), months)
    return bars.withColumn("_start", start).filter(F.col("ts") > F.col("_start")).drop("_start")


def min_history_gate(
    bars: DataFrame, keys: Sequence[str] = BAR_SERIES, min_bars: int = MIN_BARS
) -> DataFrame:
    """Keep whole series with at least ``min_bars`` rows, rows with nulls included."""
    n = F.count(F.lit(1)).over(whole_series(keys))
    return bars.withColumn("_n", n).filter(F.col("_n") >= min_bars).drop("_n")


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)).cast("long") * F.lit(size))


def bar_volume(volume: str, order: Column) -> Column:
    """A bar's volume from its parts: traded amounts add up (``"sum"``); of a
    running level the latest known one counts (``"last"``). NULL if none is known.
    Both combine before a shuffle and from finer bars to coarser ones."""
    if volume not in ("sum", "last"):
        raise ValueError(f"volume must be 'sum' or 'last', not {volume!r}")
    return F.sum("volume") if volume == "sum" else F.max_by("volume", F.when(F.col("volume").isNotNull(), order))


def resample_ticks(
    ticks: DataFrame,
    bar_seconds: int = 3600,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("ts", "seq"),
    volume: str = "sum",
) -> DataFrame:
    """OHLCV bars from priced ticks: first and last price by ``order``, max,
    min, volume (see ``bar_volume``) and tick count.

    All are aggregates with partial (map-side) aggregation, so a hot symbol is
    reduced per input partition before the shuffle, and its rows spread over
    one group per bucket.
    """
    at = F.struct(*[F.col(c) for c in order])
    return (
        ticks.filter(F.col("price").isNotNull())
        .withColumn("bucket", bucket_start(F.col("ts"), bar_seconds))
        .groupBy(*keys, "bucket")
        .agg(
            F.min_by("price", at).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", at).alias("close"),
            bar_volume(volume, at).alias("volume"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def rollup_bars(
    bars: DataFrame, sizes: dict[str, int], keys: Sequence[str] = ("symbol",), volume: str = "sum"
) -> DataFrame:
    """Combine fine bars into coarser ones, one output per entry of ``sizes``
    (name to seconds): first open, last close by ``ts``, max, min, volume (see
    ``bar_volume``) and summed tick count."""
    expanded = bars.withColumn(
        "_sizes",
        F.array(*[F.struct(F.lit(n).alias("bar_size"), F.lit(s).alias("secs")) for n, s in sizes.items()]),
    ).select("*", F.explode("_sizes").alias("_s"))
    size_exprs = None
    for name, secs in sizes.items():
        b = bucket_start(F.col("ts"), secs)
        size_exprs = (F.when if size_exprs is None else size_exprs.when)(F.col("_s.bar_size") == name, b)
    return (
        expanded.withColumn("bar_size", F.col("_s.bar_size"))
        .withColumn("bucket", size_exprs)
        .groupBy(*keys, "bar_size", "bucket")
        .agg(
            F.min_by("open", F.col("ts")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.col("ts")).alias("close"),
            bar_volume(volume, F.col("ts")).alias("volume"),
            F.sum("n_ticks").alias("n_ticks"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def synthetic_ohlc(
    points: DataFrame,
    keys: Sequence[str] = ("payload_id",),
    order: Sequence[str] = ("seq",),
    up: float = SYNTHETIC_UP,
    down: float = SYNTHETIC_DOWN,
) -> DataFrame:
    """Bars from a price-only series: open is the previous price, high and low
    the price times ``up`` and ``down``; rows with any missing value are dropped
    (always the first row, and a null price drops its own row and the next).

    The open may lie outside ``[low, high]`` after a move above about 0.2%.
    """
    prev = F.lag("price").over(series_window(keys, order))
    price = F.col("price")
    bars = points.select(
        "*",
        prev.alias("open"),
        (price * F.lit(up)).alias("high"),
        (price * F.lit(down)).alias("low"),
        price.alias("close"),
    )
    return bars.dropna(how="any", subset=["open", "high", "low", "close", "volume"])
