"""Jobs over vendor bars: scan, normalize, ingest, merge, and the per-bar
indicator outputs over each whole clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.functions.frames import series_window
from candlewick.operators import indicators as ind
from candlewick.operators.bars import complete_rows, lookback_filter, min_history_gate
from candlewick.operators.coverage import bar_coverage
from candlewick.plans.common import (
    BAR_VALUES,
    INDICATOR_OUTPUT,
    clean_bars,
    load,
    lookback_bars,
)
from candlewick.plans.storage import materialize, output_path, save_and_reload
from candlewick.sources import vendor

KEY = ("symbol", "interval", "ts")
# Vendor rows downloaded from this instant on form the merge batch of the
# upsert job; earlier rows build the table it merges into.
UPSERT_CUTOFF = "2025-12-20 00:00:00"


def bars_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed vendor bars of every stock or forex ticker users asked for."""
    return vendor.bars_scan(load(spark, data_dir, "vendor_bars"), load(spark, data_dir, "signal_requests"))


def bars_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars in the lower-case bar schema, one row per landed row."""
    return vendor.bars_normalize(load(spark, data_dir, "vendor_bars"))


def bars_ingest_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build and write the clean bars table (partitioned by interval and bar
    date, replaced on rerun); return it as read back."""
    bars = vendor.bars_ingest(load(spark, data_dir, "vendor_bars")).select(*vendor.BAR_COLUMNS)
    path = output_path(spark, "bars", out_root)
    vendor.write_bars(bars, path)
    return spark.read.schema(bars.schema).parquet(path).select(*vendor.BAR_COLUMNS)


def bars_upsert_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, cutoff: str = UPSERT_CUTOFF
) -> DataFrame:
    """Build the bars table from downloads before ``cutoff``, merge the later
    ones into it in place, and return the bars the merge inserted or changed."""
    raw = load(spark, data_dir, "vendor_bars")
    cut = F.to_timestamp(F.lit(cutoff))
    path = output_path(spark, "bars_merged", out_root)
    vendor.write_bars(vendor.bars_ingest(raw.filter(F.col("downloaded_at") < cut)), path)
    return vendor.bars_upsert(spark, raw.filter(F.col("downloaded_at") >= cut), path)


def lookback_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars inside each series' lookback before its own last bar."""
    return lookback_filter(clean_bars(spark, data_dir))


def min_history_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback bars of series with more than 30 of them."""
    return min_history_gate(lookback_bars(spark, data_dir))


def complete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback bars with no missing value."""
    return complete_rows(lookback_bars(spark, data_dir), BAR_VALUES)


def bar_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each series is beside its market's calendar, and how far it lags."""
    return bar_coverage(materialize(clean_bars(spark, data_dir).select(*KEY, "close")))


def price_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, close minus the previous stored close."""
    return ind.price_delta(clean_bars(spark, data_dir)).select(*KEY, "close", "delta")


def avg_gain_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the plain 14-bar means of up-moves and down-move sizes."""
    return ind.avg_gain_loss(clean_bars(spark, data_dir)).select(*KEY, "avg_gain", "avg_loss")


def rsi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the 14-bar RSI with plain means and an absolute epsilon."""
    return ind.rsi(clean_bars(spark, data_dir)).select(*KEY, "rsi")


def sma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the 7- and 30-bar means of close over full windows."""
    return ind.sma(clean_bars(spark, data_dir)).select(*KEY, "ma7", "ma30")


def volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the 14-bar sample deviation of the close level."""
    return ind.volatility(clean_bars(spark, data_dir)).select(*KEY, "volatility")


def volatility_regime(volatilities: DataFrame) -> DataFrame:
    """Per series, whether its latest volatility lies above its own exact median
    (``volatile``) or not (``calm``), and the share of its bars above it. Bars
    without a volatility don't count. A series is bounded by its calendar."""
    known = volatilities.filter(F.col("volatility").isNotNull())
    median = F.median("volatility").over(Window.partitionBy("symbol", "interval"))
    return (
        known.withColumn("median_volatility", median)
        .groupBy("symbol", "interval")
        .agg(
            F.max("ts").alias("ts"),
            F.max_by("volatility", "ts").alias("volatility"),
            F.first("median_volatility").alias("median_volatility"),
            F.avg((F.col("volatility") > F.col("median_volatility")).cast("int")).alias("share_above"),
        )
        .withColumn("regime", F.when(F.col("volatility") > F.col("median_volatility"), "volatile").otherwise("calm"))
    )


def volatility_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series labelled calm or volatile by its latest 14-bar volatility."""
    return volatility_regime(volatility_job(spark, data_dir))


def bollinger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the 20-bar mean plus and minus two sample deviations."""
    return ind.bollinger(clean_bars(spark, data_dir)).select(*KEY, "bb_upper", "bb_lower")


def direction_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, 1 when the next stored close is strictly higher, else 0."""
    return ind.direction_label(clean_bars(spark, data_dir)).select(*KEY, "target")


def ema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the 12- and 26-bar exponential averages seeded at the first close."""
    bars = clean_bars(spark, data_dir).select(*KEY, "close")
    return ind.ema(bars).select(*KEY, "ema_12", "ema_26")


def macd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, EMA 12 minus EMA 26."""
    bars = clean_bars(spark, data_dir).select(*KEY, "close")
    return ind.macd(bars).select(*KEY, "macd")


def macd_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the span-9 exponential average of MACD."""
    bars = clean_bars(spark, data_dir).select(*KEY, "close")
    return ind.macd(bars).select(*KEY, "macd_signal")


def indicator_table_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Compute the indicator table over each whole series, write it partitioned
    by interval, and return it as read back."""
    table = ind.indicator_table(clean_bars(spark, data_dir)).select(*INDICATOR_OUTPUT)
    return save_and_reload(table, output_path(spark, "indicators", out_root), partition_by=("interval",))


def rsi_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the RSI and its zone (overbought above 70, oversold below 30)."""
    df = ind.rsi(clean_bars(spark, data_dir))
    return df.select(*KEY, "rsi", rules.rsi_zone(F.col("rsi")).alias("zone"))


def rsi_zone_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where a series' RSI zone changes from its previous bar's zone."""
    zones = rsi_zone_job(spark, data_dir)
    prev = F.lag("zone").over(series_window(("symbol", "interval")))
    return (
        zones.withColumn("from_zone", prev)
        .filter(
            F.col("zone").isNotNull()
            & F.col("from_zone").isNotNull()
            & (F.col("zone") != F.col("from_zone"))
        )
        .select(*KEY, "from_zone", F.col("zone").alias("to_zone"), "rsi")
    )


# SQL stating what the jobs above return (DuckDB dialect, landed tables as views
# under their names).
# Timestamps are UTC instants.

CLEAN_BARS_CTE = """
clean_bars AS (
    SELECT symbol, interval, ts, open, high, low, close, volume, downloaded_at
    FROM (
        SELECT symbol, interval, timezone('UTC', Date) AS ts,
               CASE WHEN isfinite(Open) THEN Open END AS open,
               CASE WHEN isfinite(High) THEN High END AS high,
               CASE WHEN isfinite(Low) THEN Low END AS low,
               CASE WHEN isfinite(Close) THEN Close END AS close,
               CAST(Volume AS DOUBLE) AS volume,
               timezone('UTC', downloaded_at) AS downloaded_at,
               row_number() OVER (PARTITION BY symbol, interval, Date ORDER BY downloaded_at DESC) AS rn
        FROM vendor_bars
    )
    WHERE rn = 1
)"""

LOOKBACK_CTE = """
lookback_bars AS (
    SELECT symbol, interval, ts, open, high, low, close, volume
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY symbol, interval) AS as_of
        FROM clean_bars
    )
    WHERE ts > as_of - CASE interval WHEN '1d' THEN INTERVAL 12 MONTH
                                     WHEN '1h' THEN INTERVAL 1 MONTH
                                     WHEN '4h' THEN INTERVAL 3 MONTH END
)"""

BARS_NORMALIZE_SQL = """
SELECT symbol, interval, timezone('UTC', Date) AS ts,
       CASE WHEN isfinite(Open) THEN Open END AS open,
       CASE WHEN isfinite(High) THEN High END AS high,
       CASE WHEN isfinite(Low) THEN Low END AS low,
       CASE WHEN isfinite(Close) THEN Close END AS close,
       CAST(Volume AS DOUBLE) AS volume,
       timezone('UTC', downloaded_at) AS downloaded_at
FROM vendor_bars
"""

BARS_INGEST_SQL = "WITH" + CLEAN_BARS_CTE + "\nSELECT * FROM clean_bars"

BARS_SCAN_SQL = """
SELECT symbol, interval, timezone('UTC', Date) AS Date, Open, High, Low, Close, Volume,
       timezone('UTC', downloaded_at) AS downloaded_at
FROM vendor_bars
WHERE symbol IN (
    SELECT upper(asset) FROM signal_requests
    WHERE market IN ('stock', 'forex') AND asset IS NOT NULL
)
"""

LOOKBACK_FILTER_SQL = "WITH" + CLEAN_BARS_CTE + "," + LOOKBACK_CTE + "\nSELECT * FROM lookback_bars"

MIN_HISTORY_GATE_SQL = (
    "WITH" + CLEAN_BARS_CTE + "," + LOOKBACK_CTE + """
SELECT symbol, interval, ts, open, high, low, close, volume
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, interval) AS n FROM lookback_bars)
WHERE n >= 31
"""
)

COMPLETE_ROWS_SQL = (
    "WITH" + CLEAN_BARS_CTE + "," + LOOKBACK_CTE + """
SELECT * FROM lookback_bars
WHERE symbol IS NOT NULL AND interval IS NOT NULL AND ts IS NOT NULL AND open IS NOT NULL
  AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""
)

BAR_COVERAGE_SQL = (
    "WITH" + CLEAN_BARS_CTE + """,
bars AS (SELECT *, CASE WHEN symbol LIKE '%=X' THEN 'forex' ELSE 'stock' END AS market FROM clean_bars),
calendar AS (SELECT DISTINCT market, interval, ts FROM bars),
ends AS (
    SELECT symbol, interval, market, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars,
           count(*) FILTER (close IS NULL) AS n_null
    FROM bars GROUP BY symbol, interval, market
),
times AS (
    SELECT e.symbol, e.interval, c.ts, c.ts > e.last_ts AS is_later, b.ts IS NULL AS is_missing, b.close IS NULL AS is_hole,
           count(b.close) OVER (PARTITION BY e.symbol, e.interval ORDER BY c.ts) AS run
    FROM ends e JOIN calendar c ON c.market = e.market AND c.interval = e.interval AND c.ts >= e.first_ts
    LEFT JOIN bars b ON b.symbol = e.symbol AND b.interval = e.interval AND b.ts = c.ts
),
runs AS (
    SELECT symbol, interval, run, count(*) FILTER (NOT is_later AND is_hole) AS hole,
           count(*) FILTER (NOT is_later AND is_missing) AS missing, count(*) FILTER (is_later) AS later
    FROM times GROUP BY symbol, interval, run
)
SELECT e.symbol, e.interval, e.market, e.first_ts, e.last_ts, e.n_bars, sum(r.missing) AS n_missing, e.n_null,
       max(r.hole) AS longest_gap, sum(r.later) AS n_behind
FROM ends e JOIN runs r ON r.symbol = e.symbol AND r.interval = e.interval
GROUP BY ALL
"""
)

_SERIES_WINDOWS = """
WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts),
       w7 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

DELTA_CTE = """
deltas AS (
    SELECT symbol, interval, ts, close,
           close - lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts) AS delta
    FROM clean_bars
)"""

GAIN_LOSS_CTE = """
gain_loss AS (
    SELECT symbol, interval, ts,
           CASE WHEN count(*) OVER w14 = 14
                THEN avg(CASE WHEN delta > 0 THEN delta ELSE 0.0 END) OVER w14 END AS avg_gain,
           CASE WHEN count(*) OVER w14 = 14
                THEN avg(CASE WHEN delta < 0 THEN -delta ELSE 0.0 END) OVER w14 END AS avg_loss
    FROM deltas
    WINDOW w14 AS (PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)"""

RSI_CTE = """
rsi_rows AS (
    SELECT symbol, interval, ts,
           100.0 - 100.0 / (1.0 + avg_gain / (avg_loss + CAST(1e-9 AS DOUBLE))) AS rsi
    FROM gain_loss
)"""

PRICE_DELTA_SQL = "WITH" + CLEAN_BARS_CTE + "," + DELTA_CTE + "\nSELECT * FROM deltas"

AVG_GAIN_LOSS_SQL = "WITH" + CLEAN_BARS_CTE + "," + DELTA_CTE + "," + GAIN_LOSS_CTE + "\nSELECT * FROM gain_loss"

RSI_SQL = (
    "WITH" + CLEAN_BARS_CTE + "," + DELTA_CTE + "," + GAIN_LOSS_CTE + "," + RSI_CTE
    + "\nSELECT * FROM rsi_rows"
)

RSI_ZONE_SQL = (
    "WITH" + CLEAN_BARS_CTE + "," + DELTA_CTE + "," + GAIN_LOSS_CTE + "," + RSI_CTE + """
SELECT symbol, interval, ts, rsi,
       CASE WHEN rsi IS NULL THEN NULL WHEN rsi > 70 THEN 'overbought'
            WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM rsi_rows
"""
)

RSI_ZONE_ALERTS_SQL = (
    "WITH" + CLEAN_BARS_CTE + "," + DELTA_CTE + "," + GAIN_LOSS_CTE + "," + RSI_CTE + """,
zones AS (
    SELECT symbol, interval, ts, rsi,
           CASE WHEN rsi IS NULL THEN NULL WHEN rsi > 70 THEN 'overbought'
                WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
    FROM rsi_rows
),
changes AS (
    SELECT *, lag(zone) OVER (PARTITION BY symbol, interval ORDER BY ts) AS from_zone FROM zones
)
SELECT symbol, interval, ts, from_zone, zone AS to_zone, rsi
FROM changes
WHERE zone IS NOT NULL AND from_zone IS NOT NULL AND zone <> from_zone
"""
)

SMA_SQL = (
    "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, interval, ts,
       CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma7,
       CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma30
FROM clean_bars
""" + _SERIES_WINDOWS
)

VOLATILITY_SQL = (
    "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, interval, ts,
       CASE WHEN count(close) OVER w14 = 14 THEN stddev_samp(close) OVER w14 END AS volatility
FROM clean_bars
""" + _SERIES_WINDOWS
)

VOLATILITY_REGIME_SQL = (
    "WITH volatilities AS (" + VOLATILITY_SQL + """),
medians AS (
    SELECT symbol, interval, median(volatility) AS median_volatility, max_by(volatility, ts) AS volatility, max(ts) AS ts
    FROM volatilities WHERE volatility IS NOT NULL GROUP BY symbol, interval
)
SELECT m.symbol, m.interval, m.ts, m.volatility, m.median_volatility,
       avg(CASE WHEN v.volatility > m.median_volatility THEN 1.0 ELSE 0.0 END) AS share_above,
       CASE WHEN m.volatility > m.median_volatility THEN 'volatile' ELSE 'calm' END AS regime
FROM medians m JOIN volatilities v ON v.symbol = m.symbol AND v.interval = m.interval AND v.volatility IS NOT NULL
GROUP BY ALL
"""
)

BOLLINGER_SQL = (
    "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, interval, ts,
       CASE WHEN count(close) OVER w20 = 20
            THEN avg(close) OVER w20 + 2.0 * stddev_samp(close) OVER w20 END AS bb_upper,
       CASE WHEN count(close) OVER w20 = 20
            THEN avg(close) OVER w20 - 2.0 * stddev_samp(close) OVER w20 END AS bb_lower
FROM clean_bars
""" + _SERIES_WINDOWS
)

DIRECTION_LABEL_SQL = (
    "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, interval, ts,
       CAST(CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS INTEGER) AS target
FROM clean_bars
""" + _SERIES_WINDOWS
)
