"""Trend projection: a six-bar return used as a per-day rate, uncompounded.

``predicted = close * (1 + trend * h)`` for a horizon of ``h`` days (1-7,
default 3); the path steps one calendar day at a time even for hourly bars,
and may go negative. No model is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.functions.frames import series_window

DEFAULT_HORIZON = 3
MAX_HORIZON = 7
BACKTEST_DAYS = 3


def projected_price(close: Column, trend: Column, horizon: Column) -> Column:
    """Close projected with the trend as a per-day rate, uncompounded."""
    return close * (F.lit(1.0) + trend * horizon)


def projected_pct(predicted: Column, close: Column) -> Column:
    """Projected change in percent of the close (NULL when the close is 0)."""
    return F.try_divide(predicted - close, close) * F.lit(100.0)


def price_projection(trends: DataFrame, horizons: Sequence[int] = range(1, MAX_HORIZON + 1)) -> DataFrame:
    """One row per series and horizon with ``predicted_price`` and ``predicted_pct``."""
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    df = trends.filter(F.col("trend").isNotNull()).withColumn("horizon", F.explode(hs))
    predicted = projected_price(F.col("close"), F.col("trend"), F.col("horizon"))
    return df.withColumn("predicted_price", predicted).withColumn(
        "predicted_pct", projected_pct(F.col("predicted_price"), F.col("close"))
    )


def forecast_path(trends: DataFrame, horizon: Column | int = DEFAULT_HORIZON) -> DataFrame:
    """One row per series and step 1..h: ``ts`` is the last ts plus ``step``
    days and ``price`` moves linearly from close to the projected price.

    ``horizon`` may be a column (one per row, e.g. per request); rows with a
    NULL or non-positive horizon give no steps.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    df = trends.filter(F.col("trend").isNotNull() & h.isNotNull() & (h >= 1)).withColumn("_h", h)
    df = df.withColumn("_predicted", projected_price(F.col("close"), F.col("trend"), F.col("_h")))
    df = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("_h"))))
    price = F.col("close") + (F.col("_predicted") - F.col("close")) * F.col("step") / F.col("_h")
    return df.withColumns(
        {
            "ts": F.col("ts") + F.make_dt_interval(F.col("step")),
            "price": price,
        }
    ).drop("_h", "_predicted")


def forecast_summary(trends: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per series: trend, projected price and change at ``horizon``, and advice.

    A NULL trend gives NULL projections and advice.
    """
    predicted = projected_price(F.col("close"), F.col("trend"), F.lit(horizon))
    return trends.withColumn("predicted_price", predicted).withColumns(
        {
            "predicted_pct": projected_pct(F.col("predicted_price"), F.col("close")),
            "advice": rules.trend_advice(F.col("trend")),
        }
    )


def forecast_backtest(
    indicators: DataFrame,
    keys: Sequence[str] = ("symbol",),
    days: int = BACKTEST_DAYS,
    points: int = 7,
) -> DataFrame:
    """How the ``days``-day trend projection fared on history.

    For each row with a row ``points - 1`` rows earlier (non-zero close): the
    projection from that row is compared with the close of the last row at or
    before ``ts + days`` (found with a forward range frame, no self-join). A row
    is evaluated only if its series reaches that day. Per series: ``n``,
    ``mae_pct`` and ``hit_rate`` (signs of predicted and actual move agree, zero
    being its own sign).
    """
    w = series_window(keys)
    ahead = (
        Window.partitionBy(*keys).orderBy(F.unix_seconds(F.col("ts"))).rangeBetween(0, days * 86400)
    )
    df = indicators.select(
        *keys,
        "ts",
        "close",
        F.lag("close", points - 1).over(w).alias("_base"),
        F.last("close").over(ahead).alias("_actual"),
        F.max("ts").over(Window.partitionBy(*keys)).alias("_end"),
    )
    target = F.col("ts") + F.make_dt_interval(F.lit(days))
    df = df.filter(
        F.col("_base").isNotNull()
        & (F.col("_base") != 0)
        & (F.col("_end") >= target)
        & (F.col("_actual") != 0)
    )
    trend = F.try_divide(F.col("close") - F.col("_base"), F.col("_base"))
    predicted = F.col("close") * (F.lit(1.0) + F.lit(float(days)) * trend)
    df = df.withColumn("_pred", predicted)
    err = F.try_divide(F.abs(F.col("_pred") - F.col("_actual")), F.col("_actual")) * F.lit(100.0)
    hit = F.signum(F.col("_pred") - F.col("close")) == F.signum(F.col("_actual") - F.col("close"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae_pct"),
        F.avg(hit.cast("double")).alias("hit_rate"),
    )
