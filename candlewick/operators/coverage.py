"""How complete the bars of each series are.

No exchange calendar is landed, so it is learned from the data: the times of a
market and bar size are those at which any of its series has a bar. A series'
bars take their places in it, and holes are jumps between places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CALENDAR = ("market", "interval")
SERIES = ("symbol", "interval", "market")


def market_of(symbol: Column) -> Column:
    """'forex' for tickers that end with ``=X``, else 'stock'."""
    return F.when(symbol.endswith("=X"), F.lit("forex")).otherwise(F.lit("stock"))


def calendars(bars: DataFrame) -> DataFrame:
    """Every ``ts`` of a market and bar size with its ``place`` and the number of places.

    It has one row per time, whatever the number of series."""
    times = bars.select(*CALENDAR, "ts").distinct()
    whole = Window.partitionBy(*CALENDAR)
    return times.withColumns({"place": F.row_number().over(whole.orderBy("ts")), "places": F.count(F.lit(1)).over(whole)})


def bar_coverage(bars: DataFrame) -> DataFrame:
    """Per series of clean bars: first and last ``ts``, bars, missing bars, bars
    without a close, the longest hole between its ends (in calendar times
    without a bar or close) and how many times it lags its market."""
    bars = bars.withColumn("market", market_of(F.col("symbol")))
    placed = bars.join(calendars(bars), [*CALENDAR, "ts"])
    closed = F.when(F.col("close").isNotNull(), F.col("place"))
    before = Window.partitionBy(*SERIES).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    hole = F.col("_closed") - F.max("_closed").over(before) - 1
    return placed.withColumn("_closed", closed).withColumn("_hole", hole).groupBy(*SERIES).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_bars"),
        (F.max("place") - F.min("place") + 1 - F.count(F.lit(1))).cast("long").alias("n_missing"),
        F.count_if(F.col("close").isNull()).alias("n_null"),
        # holes inside, before the first close and after the last one; all of it where no bar has a close
        F.coalesce(
            F.greatest(F.max("_hole"), F.min("_closed") - F.min("place"), F.max("place") - F.max("_closed")),
            F.max("place") - F.min("place") + 1,
        ).cast("long").alias("longest_gap"),
        (F.max("places") - F.max("place")).cast("long").alias("n_behind"),
    )
