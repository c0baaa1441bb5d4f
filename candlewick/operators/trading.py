"""What following the trend advice would have earned.

The advice at a bar depends on that bar and earlier ones only. A BUY without a
holding buys at the bar's close, a SELL with one sells at it, and everything else
changes nothing; so whether something is held follows from the latest BUY or
SELL before, and the whole rule is window functions over each series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.frames import BAR_SERIES, series_window
from candlewick.operators.series import TREND_POINTS


def with_trend(rows: DataFrame, keys: Sequence[str] = BAR_SERIES, points: int = TREND_POINTS) -> DataFrame:
    """Adds each row's ``trend``: the return from the close ``points - 1`` rows
    before (NULL on earlier rows and after a close of 0)."""
    base = F.lag("close", points - 1).over(series_window(keys))
    return rows.withColumn("trend", F.try_divide(F.col("close") - base, base))


def follow_advice(rows: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """Per series with ``ts``, ``close`` and ``advice``: ``n_buys`` and
    ``follow_pct``, the percentage earned over all holdings.

    The last row's advice is not acted on; a holding still open is sold at its
    close. Without holdings ``follow_pct`` is 0; it is NULL if something was
    bought at a price of 0. There are no costs and no short sales.
    """
    w = series_window(keys)
    df = rows.withColumn("_last", F.lead(F.lit(False), 1, True).over(w))
    acts = F.when(~F.col("_last") & F.col("advice").isin("BUY", "SELL"), F.col("advice"))
    df = df.withColumn("_acts", acts)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_held", F.coalesce(F.last("_acts", ignorenulls=True).over(before) == "BUY", F.lit(False)))
    buys = F.coalesce(F.col("_acts") == "BUY", F.lit(False)) & ~F.col("_held")
    df = df.withColumn("_buys", buys).withColumn("_paid", F.last(F.when(buys, F.col("close")), ignorenulls=True).over(before))
    sells = F.col("_held") & (F.col("_last") | (F.col("_acts") == "SELL"))
    earned = F.coalesce(F.product(F.when(sells, F.try_divide(F.col("close"), F.col("_paid")))), F.lit(1.0))
    unknown = F.max(F.coalesce(sells & (F.col("_paid") == 0), F.lit(False)))
    return df.groupBy(*keys).agg(
        F.count_if("_buys").alias("n_buys"),
        F.when(~unknown, (earned - 1) * 100).alias("follow_pct"),
    )


def hold(rows: DataFrame, keys: Sequence[str] = BAR_SERIES, points: int = TREND_POINTS) -> DataFrame:
    """Per series with at least ``points`` rows: ``hold_pct``, the percentage
    earned from the close of the first row that has a trend to the last close
    (NULL if the former is 0)."""
    w = series_window(keys)
    first = F.when(F.row_number().over(w) == points, F.col("close"))
    ends = rows.withColumn("_first", first).groupBy(*keys).agg(
        F.max("_first").alias("_first"), F.max_by("close", "ts").alias("_close"), F.count(F.lit(1)).alias("_n")
    )
    change = (F.try_divide(F.col("_close"), F.col("_first")) - 1) * 100
    return ends.filter(F.col("_n") >= points).select(*keys, change.alias("hold_pct"))
