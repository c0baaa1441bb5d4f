"""Technical indicators per bar, for many series at once.

Input is a bars DataFrame with ``keys`` columns, ``ts`` and ``close`` (plus any
other columns, which pass through). Rolling indicators are JVM window functions
over one hash partitioning by series key; the exponential averages, which are
recurrences, run in a single grouped pandas pass placed *after* the windows so
that it reuses their shuffle.

Semantics:

- Rolling results need a full window of non-null values (``full_frame``).
- RSI uses plain 14-bar means (no Wilder smoothing) and an absolute epsilon of
  1e-9: a window without moves gives 0, only gains give just under 100.
- Volatility and the Bollinger deviation are *sample* deviations of the price
  level over 14 and 20 rows.
- EMAs are seeded at the first non-null value. A null repeats the previous
  average; after ``k`` nulls the previous average weighs ``(1 - a)^(k + 1)``
  against ``a`` for the new value (``a = 2 / (span + 1)``).
- The direction label is 1 when the next stored close is strictly higher, and
  0 otherwise, including on each series' last bar (which has no successor and
  is still trained on and scored downstream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.frames import BAR_SERIES, full_frame, series_window, trailing

RSI_BARS = 14
RSI_EPSILON = 1e-9
SMA_BARS = (7, 30)
VOLATILITY_BARS = 14
BOLLINGER_BARS = 20
BOLLINGER_WIDTH = 2.0
EMA_FAST = 12
EMA_SLOW = 26
SIGNAL_SPAN = 9

INDICATOR_COLUMNS = (
    "rsi",
    "ma7",
    "ma30",
    "volatility",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
    "target",
)


def price_delta(bars: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """``delta``: close minus the previous stored close of the series."""
    return bars.withColumn("delta", F.col("close") - F.lag("close").over(series_window(keys)))


def avg_gain_loss(
    bars: DataFrame, keys: Sequence[str] = BAR_SERIES, n: int = RSI_BARS
) -> DataFrame:
    """Plain ``n``-bar means of up-moves and of down-move sizes.

    A missing delta counts as no move; both means are NULL on rows 1 to n-1.
    """
    df = bars if "delta" in bars.columns else price_delta(bars, keys)
    delta = F.col("delta")
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    w = trailing(keys, n)
    full = F.count(F.lit(1)).over(w) == n
    return df.withColumn("avg_gain", F.when(full, F.avg(gain).over(w))).withColumn(
        "avg_loss", F.when(full, F.avg(loss).over(w))
    )


def rsi(
    bars: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    n: int = RSI_BARS,
    eps: float = RSI_EPSILON,
) -> DataFrame:
    """``rsi = 100 - 100 / (1 + avg_gain / (avg_loss + eps))``."""
    df = bars if "avg_gain" in bars.columns else avg_gain_loss(bars, keys, n)
    rs = F.col("avg_gain") / (F.col("avg_loss") + F.lit(eps))
    return df.withColumn("rsi", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs))


def sma(
    bars: DataFrame, keys: Sequence[str] = BAR_SERIES, windows: Sequence[int] = SMA_BARS
) -> DataFrame:
    """``ma<n>``: mean close of this row and the n-1 before it."""
    close = F.col("close")
    return bars.withColumns({f"ma{n}": full_frame(close, keys, n, F.avg) for n in windows})


def volatility(
    bars: DataFrame, keys: Sequence[str] = BAR_SERIES, n: int = VOLATILITY_BARS
) -> DataFrame:
    """Sample standard deviation of the close level over ``n`` rows."""
    return bars.withColumn("volatility", full_frame(F.col("close"), keys, n, F.stddev_samp))


def bollinger(
    bars: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    n: int = BOLLINGER_BARS,
    width: float = BOLLINGER_WIDTH,
) -> DataFrame:
    """Upper and lower bands: ``n``-row mean plus and minus ``width`` sample deviations."""
    close = F.col("close")
    mean = full_frame(close, keys, n, F.avg)
    sd = full_frame(close, keys, n, F.stddev_samp)
    return bars.withColumns(
        {"bb_upper": mean + F.lit(width) * sd, "bb_lower": mean - F.lit(width) * sd}
    )


def direction_label(bars: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """``target``: 1 if the next stored close is strictly higher, else 0."""
    nxt = F.lead("close").over(series_window(keys))
    return bars.withColumn(
        "target", F.when(nxt > F.col("close"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def _ema_pass(value_col: str, order_cols: list[str], spans: dict[str, float], signal: tuple):
    """Build the per-series pandas function of the EMA pass.

    Kept free of package imports so Python workers only need pandas.
    ``spans`` maps output column to span; ``signal`` is
    ``(fast_col, slow_col, macd_col, signal_col, signal_span)`` or empty.
    """

    def run(pdf):
        pdf = pdf.sort_values(order_cols, kind="mergesort")
        x = pdf[value_col].astype("float64")
        for name, span in spans.items():
            pdf[name] = x.ewm(span=span, adjust=False).mean().to_numpy()
        if signal:
            fast, slow, macd_col, signal_col, signal_span = signal
            macd = pdf[fast] - pdf[slow]
            pdf[macd_col] = macd.to_numpy()
            pdf[signal_col] = macd.ewm(span=signal_span, adjust=False).mean().to_numpy()
        return pdf

    return run


def ema(
    df: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    value: str = "close",
    spans: Sequence[int] = (EMA_FAST, EMA_SLOW),
    with_macd: bool = False,
    signal_span: int = SIGNAL_SPAN,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Add ``ema_<span>`` columns (and optionally ``macd`` and ``macd_signal``).

    One grouped pass per series, sorted inside the group. A series must fit in
    one task's memory; bar series are bounded by their bar count. For tick
    series of unbounded length use ``operators.ema_blocked``.
    """
    names = {f"ema_{s}": float(s) for s in spans}
    fields = list(df.schema.fields)
    present = {f.name for f in fields}
    out = [f for f in fields]
    for name in names:
        if name not in present:
            out.append(T.StructField(name, T.DoubleType(), True))
    signal = ()
    if with_macd:
        signal = (f"ema_{EMA_FAST}", f"ema_{EMA_SLOW}", "macd", "macd_signal", float(signal_span))
        for name in ("macd", "macd_signal"):
            if name not in present:
                out.append(T.StructField(name, T.DoubleType(), True))
        for needed in (EMA_FAST, EMA_SLOW):
            names.setdefault(f"ema_{needed}", float(needed))
    fn = _ema_pass(value, list(order), names, signal)
    return df.groupBy(*keys).applyInPandas(fn, schema=T.StructType(out))


def macd(df: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """EMA 12 minus EMA 26 of close, and the span-9 signal line of it."""
    return ema(df, keys, with_macd=True)


def rolling_indicators(bars: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """All window-function indicators (one shuffle, one sort by series)."""
    df = rsi(bars, keys)
    df = sma(df, keys)
    df = volatility(df, keys)
    df = bollinger(df, keys)
    return direction_label(df, keys)


def all_indicators(bars: DataFrame, keys: Sequence[str] = BAR_SERIES) -> DataFrame:
    """Every indicator per bar, before incomplete rows are dropped."""
    df = rolling_indicators(bars, keys).drop("delta", "avg_gain", "avg_loss")
    return macd(df, keys)


WINDOW_COLUMNS = ("rsi", "ma7", "ma30", "volatility", "bb_upper", "bb_lower", "target")


def surviving_rows(
    bars: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    required: Sequence[str] = ("open", "high", "low", "close", "volume"),
) -> DataFrame:
    """The rows ``indicator_table`` keeps, with the window indicators but
    without the exponential averages, computed entirely by JVM windows.

    The EMAs, MACD and its signal line are present on every row whose close is
    present (they are seeded at the first non-null close and carried forward),
    so they never decide which rows survive. Jobs that need only surviving
    closes, RSI, averages, bands or labels use this and skip the grouped
    Python pass.
    """
    df = rolling_indicators(bars, keys).drop("delta", "avg_gain", "avg_loss")
    cond = F.lit(True)
    for c in (*keys, "ts", *required, *WINDOW_COLUMNS):
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def indicator_table(
    bars: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    required: Sequence[str] = ("open", "high", "low", "close", "volume"),
) -> DataFrame:
    """Indicators on each whole series, then only rows where every value is present.

    A clean series of n rows keeps rows 30 to n; a null close also removes the
    next 29 rows, a null volume only its own row.
    """
    df = all_indicators(bars, keys).drop("ema_12", "ema_26")
    cond = F.lit(True)
    for c in (*keys, "ts", *required, *INDICATOR_COLUMNS):
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)
