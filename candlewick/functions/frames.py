"""Window frames over one series.

A series is identified by ``keys`` (``("symbol", "interval")`` for vendor bars)
and ordered by ``ts``. Rolling frames count stored rows, not time, so gaps such
as weekends are not filled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

BAR_SERIES = ("symbol", "interval")


def series_window(keys: Sequence[str], order: Sequence[str] = ("ts",)) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(*order)


def whole_series(keys: Sequence[str]) -> WindowSpec:
    """All rows of one series (unordered), for whole-series aggregates."""
    return Window.partitionBy(*keys)


def trailing(keys: Sequence[str], n: int, order: Sequence[str] = ("ts",)) -> WindowSpec:
    """This row and the ``n - 1`` stored rows before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def full_frame(
    value: Column, keys: Sequence[str], n: int, agg: Callable[[Column], Column]
) -> Column:
    """``agg(value)`` over the trailing ``n`` rows, NULL unless all ``n`` rows
    exist and hold a non-null value (a rolling result needs a full window)."""
    w = trailing(keys, n)
    return F.when(F.count(value).over(w) == n, agg(value).over(w))
