"""Shared stages of the jobs: clean bars, lookback-gated bars, indicator tables.

Every job takes the Spark session and the folder holding the landed tables,
and pins the session zone to UTC before building its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.bars import lookback_filter, min_history_gate
from candlewick.operators.indicators import indicator_table, surviving_rows
from candlewick.plans.storage import materialize
from candlewick.session import ensure_utc
from candlewick.sources.tables import read_table
from candlewick.sources.vendor import bars_ingest

BAR_VALUES = ("symbol", "interval", "ts", "open", "high", "low", "close", "volume")
INDICATOR_OUTPUT = (
    "symbol",
    "interval",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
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


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (session pinned to UTC)."""
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars, latest download per bar, lower-case schema."""
    return bars_ingest(load(spark, data_dir, "vendor_bars")).select(*BAR_VALUES)


def lookback_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars inside each series' lookback."""
    return lookback_filter(clean_bars(spark, data_dir))


def gated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars inside each series' lookback, series with more than 30 of them."""
    return min_history_gate(lookback_bars(spark, data_dir))


def whole_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator table over each whole clean series."""
    return indicator_table(clean_bars(spark, data_dir)).select(*INDICATOR_OUTPUT)


def board_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator table over the gated lookback of each series (EMAs seeded at
    the first bar in the lookback), as the board and forecast jobs use it."""
    return indicator_table(gated_bars(spark, data_dir)).select(*INDICATOR_OUTPUT)


SURVIVOR_OUTPUT = tuple(c for c in INDICATOR_OUTPUT if c not in ("macd", "macd_signal"))


def whole_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving indicator rows of each whole series, without the EMA columns."""
    return surviving_rows(clean_bars(spark, data_dir)).select(*SURVIVOR_OUTPUT)


def board_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving indicator rows of the gated lookback, without the EMA columns."""
    return surviving_rows(gated_bars(spark, data_dir)).select(*SURVIVOR_OUTPUT)




