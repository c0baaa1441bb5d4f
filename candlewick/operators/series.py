"""Per-series summaries of the indicator table: latest row, history tail, last
price change and recent trend.

They count *surviving* indicator rows (after incomplete rows are dropped), as
the board and the forecast do. Latest-row selection is an aggregate
(``max_by`` on ``ts``) over the partitioning the lag windows already produced,
so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.functions.frames import BAR_SERIES, series_window

TAIL_ROWS = 14
TREND_POINTS = 7


def latest_row(df: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """The row with the greatest ``ts`` of each series, all columns unchanged."""
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col("ts")).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def history_tail(df: DataFrame, keys: Sequence[str] = BAR_SERIES, n: int = TAIL_ROWS) -> DataFrame:
    """The last ``n`` rows of each series (all if fewer), ``rank`` 1 the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def with_lags(df: DataFrame, keys: Sequence[str] = BAR_SERIES, points: int = TREND_POINTS) -> DataFrame:
    """Add the previous close (``_prev``), the close ``points - 1`` rows back
    (``_base``) and whether a previous row exists (``_has_prev``)."""
    w = series_window(keys)
    return df.withColumns(
        {
            "_prev": F.lag("close").over(w),
            "_has_prev": F.lag(F.lit(True), 1, False).over(w),
            "_base": F.lag("close", points - 1).over(w),
        }
    )


def price_change(df: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """Per series: ``ts``, ``last_price``, ``change_pct`` against the close
    before (0 with one row, NULL when that close is 0) and ``direction``."""
    last = latest_row(with_lags(df, keys).select(*keys, "ts", "close", "_prev", "_has_prev"), keys)
    change = F.when(~F.col("_has_prev"), F.lit(0.0)).otherwise(
        F.try_divide(F.col("close") - F.col("_prev"), F.col("_prev")) * F.lit(100.0)
    )
    return last.select(
        *keys,
        "ts",
        F.col("close").alias("last_price"),
        change.alias("change_pct"),
    ).withColumn("direction", rules.direction(F.col("change_pct")))


def recent_trend(
    df: DataFrame, keys: Sequence[str] = BAR_SERIES, points: int = TREND_POINTS
) -> DataFrame:
    """Per series: ``ts`` and ``close`` of the last row and ``trend``, the return
    from the ``points``-th-last close (NULL with fewer rows or a zero base)."""
    last = latest_row(with_lags(df, keys, points).select(*keys, "ts", "close", "_base"), keys)
    trend = F.try_divide(F.col("close") - F.col("_base"), F.col("_base"))
    return last.select(*keys, "ts", "close", trend.alias("trend"))


def series_summary(df: DataFrame, keys: Sequence[str] = BAR_SERIES, points: int = TREND_POINTS) -> DataFrame:
    """``price_change`` and ``recent_trend`` in one pass: ts, last_price,
    change_pct, direction, trend."""
    last = latest_row(
        with_lags(df, keys, points).select(*keys, "ts", "close", "_prev", "_has_prev", "_base"), keys
    )
    change = F.when(~F.col("_has_prev"), F.lit(0.0)).otherwise(
        F.try_divide(F.col("close") - F.col("_prev"), F.col("_prev")) * F.lit(100.0)
    )
    trend = F.try_divide(F.col("close") - F.col("_base"), F.col("_base"))
    return last.select(
        *keys,
        "ts",
        F.col("close").alias("last_price"),
        change.alias("change_pct"),
        trend.alias("trend"),
    ).withColumn("direction", rules.direction(F.col("change_pct")))
