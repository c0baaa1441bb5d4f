"""Jobs over the exchange tick feed: clean ticks, bars at several sizes, the
derived 24-hour quote, its reconciliation with vendor quotes, and tick-level
exponential averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import BAR_SECONDS, resample_ticks, rollup_bars
from candlewick.operators.ema_blocked import ema_blocked
from candlewick.operators.joins import checked_broadcast
from candlewick.plans.common import load, materialize
from candlewick.plans.storage import output_path, save_and_reload
from candlewick.sources import payloads as pl
from candlewick.sources.ticks import quote_24h, tick_dedup, write_ticks

CATALOG_MAX_ROWS = 100_000
BAR_OUTPUT = ("symbol", "ts", "open", "high", "low", "close", "volume", "n_ticks")


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticks, one row per seq (earliest arrival)."""
    return tick_dedup(load(spark, data_dir, "ticks"))


def tick_dedup_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One row per seq (earliest arrival); written partitioned by trade date."""
    ticks = clean_ticks(spark, data_dir)
    path = output_path(spark, "ticks", out_root)
    write_ticks(ticks, path)
    return spark.read.schema(ticks.schema).parquet(path).select(*ticks.columns)


def resample_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars from the clean priced ticks."""
    return resample_ticks(clean_ticks(spark, data_dir), BAR_SECONDS["1h"]).select(*BAR_OUTPUT)


def multi_timeframe_bars(ticks: DataFrame) -> DataFrame:
    """1-hour bars from ticks, then 1-hour, 4-hour and daily bars from those in
    one aggregation (each coarse bar is the combination of its hourly bars)."""
    hourly = resample_ticks(ticks, BAR_SECONDS["1h"])
    return rollup_bars(hourly, {"1h": BAR_SECONDS["1h"], "4h": BAR_SECONDS["4h"], "1d": BAR_SECONDS["1d"]})


def multi_timeframe_bars_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Bars of three sizes from the clean ticks, written as the bars table
    partitioned by bar size."""
    bars = multi_timeframe_bars(clean_ticks(spark, data_dir)).select(
        "symbol", "bar_size", "ts", "open", "high", "low", "close", "volume", "n_ticks"
    )
    return save_and_reload(bars, output_path(spark, "tick_bars", out_root), partition_by=("bar_size",))


def quote_24h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, last price, 24-hour volume and 24-hour change from ticks."""
    return quote_24h(clean_ticks(spark, data_dir)).select(
        "symbol", "ts", "last_price", "volume_24h", "change_24h_pct"
    )


def quote_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's latest vendor quote beside the quote derived from ticks."""
    vendor = pl.latest_quotes(pl.quote_ingest(load(spark, data_dir, "quote_payloads")))
    feed = quote_24h(clean_ticks(spark, data_dir)).withColumnRenamed("symbol", "coin")
    df = vendor.join(feed, on="coin")
    gap = F.try_divide(F.col("last_price") - F.col("usd"), F.col("usd")) * F.lit(100.0)
    lag = F.expr("(unix_micros(ts) - unix_micros(fetched_at)) div 1000000")
    return df.select(
        "coin",
        F.col("usd").alias("quote_usd"),
        F.col("last_price").alias("tick_price"),
        gap.alias("gap_pct"),
        F.col("usd_24h_change").alias("quote_change"),
        F.col("change_24h_pct").alias("tick_change"),
        lag.cast("long").alias("lag_seconds"),
    )


def ema_blocked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-level EMAs of price per symbol over the clean ticks, in blocks."""
    ticks = materialize(clean_ticks(spark, data_dir).select("symbol", "ts", "seq", "price"))
    return ema_blocked(ticks).select("symbol", "ts", "seq", "ema_12", "ema_26")


SESSION_HOURS = (2, 9)


def intraday_session_stats(ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Per stock ticker and UTC day, the trading session (02:00 to 09:00 UTC):
    first and last price, volume, and price weighted by volume.

    Ticks outside the session and those of ``coins`` (a fixed catalog) go before
    repeated deliveries are resolved. VWAP is NULL where no volume was traded."""
    opens, closes = SESSION_HOURS
    coins = checked_broadcast(coins.select("symbol").distinct(), CATALOG_MAX_ROWS)
    stocks = tick_dedup(ticks.join(coins, on="symbol", how="left_anti"))
    session = stocks.filter(
        F.col("price").isNotNull() & (F.hour("ts") >= opens) & (F.hour("ts") < closes)
    )
    order = F.struct("ts", "seq")
    return (
        session.groupBy("symbol", F.to_date("ts").alias("trade_date"))
        .agg(
            F.min_by("price", order).alias("session_open"),
            F.max_by("price", order).alias("session_close"),
            F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
            F.sum("volume").alias("volume"),
        )
    )


def intraday_session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session open, close, VWAP and volume per stock ticker and trading day."""
    return intraday_session_stats(load(spark, data_dir, "ticks"), load(spark, data_dir, "asset_catalog"))


def quote_staleness(catalog: DataFrame, quotes: DataFrame, ticks: DataFrame, silent_seconds: int = 3600) -> DataFrame:
    """Per catalog coin, how old its latest usable quote and its latest tick are.

    Ages are measured from the latest landing of either source, never from the
    clock. A source silent for more than ``silent_seconds``, or never heard for
    the coin, is flagged."""
    as_of = F.greatest(quotes.select(F.max("fetched_at")).scalar(), ticks.select(F.max("ts")).scalar())
    last_quotes = pl.quote_ingest(quotes).groupBy("coin").agg(F.max("fetched_at").alias("last_quote_at"))
    last_ticks = ticks.groupBy(F.col("symbol").alias("coin")).agg(F.max("ts").alias("last_tick_at"))
    coins = catalog.select(F.col("symbol").alias("coin")).distinct()
    heard = coins.join(last_quotes, on="coin", how="left").join(last_ticks, on="coin", how="left")
    heard = heard.withColumn("as_of", as_of)

    def age(last: str) -> F.Column:
        return F.unix_micros("as_of") - F.unix_micros(last)

    def silent(last: str) -> F.Column:
        return F.coalesce(age(last) > silent_seconds * 1_000_000, F.lit(True))

    return heard.select(
        "coin",
        "as_of",
        "last_quote_at",
        "last_tick_at",
        F.floor(age("last_quote_at") / 1_000_000).alias("quote_age_seconds"),
        F.floor(age("last_tick_at") / 1_000_000).alias("tick_age_seconds"),
        silent("last_quote_at").alias("quote_silent"),
        silent("last_tick_at").alias("tick_silent"),
    )


def quote_staleness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each coin's latest quote and tick, flagging silent sources."""
    tables = [load(spark, data_dir, t) for t in ("asset_catalog", "quote_payloads", "ticks")]
    return quote_staleness(*tables)


# SQL stating what the jobs above return (DuckDB dialect, landed tables as views
# under their names).

CLEAN_TICKS_CTE = """
clean_ticks AS (
    SELECT symbol, timezone('UTC', ts) AS ts, seq, price, volume,
           timezone('UTC', received_at) AS received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM ticks
    )
    WHERE rn = 1
)"""

TICK_DEDUP_SQL = "WITH" + CLEAN_TICKS_CTE + "\nSELECT * FROM clean_ticks"

RESAMPLE_BARS_SQL = (
    "WITH" + CLEAN_TICKS_CTE + """
SELECT symbol, date_trunc('hour', ts) AS ts,
       first(price ORDER BY ts, seq) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts, seq) AS close,
       sum(volume) AS volume,
       count(*) AS n_ticks
FROM clean_ticks
WHERE price IS NOT NULL
GROUP BY symbol, date_trunc('hour', ts)
"""
)

QUOTE_24H_SQL = (
    "WITH" + CLEAN_TICKS_CTE + """,
priced AS (SELECT * FROM clean_ticks WHERE price IS NOT NULL),
last_tick AS (
    SELECT symbol, last(ts ORDER BY ts, seq) AS last_ts, last(price ORDER BY ts, seq) AS last_price
    FROM priced GROUP BY symbol
),
agg AS (
    SELECT p.symbol, l.last_ts, l.last_price,
           sum(CASE WHEN p.ts > l.last_ts - INTERVAL 24 HOUR THEN p.volume END) AS volume_24h,
           last(p.price ORDER BY p.ts, p.seq) FILTER (WHERE p.ts <= l.last_ts - INTERVAL 24 HOUR) AS ref
    FROM priced p JOIN last_tick l USING (symbol)
    GROUP BY p.symbol, l.last_ts, l.last_price
)
SELECT symbol, last_ts AS ts, last_price, volume_24h,
       CASE WHEN ref IS NULL OR ref = 0 THEN NULL ELSE (last_price - ref) / ref * 100.0 END AS change_24h_pct
FROM agg
"""
)

INTRADAY_SESSION_STATS_SQL = (
    "WITH" + CLEAN_TICKS_CTE + """
SELECT symbol, CAST(ts AS DATE) AS trade_date,
       first(price ORDER BY ts, seq) AS session_open,
       last(price ORDER BY ts, seq) AS session_close,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       sum(volume) AS volume
FROM clean_ticks
WHERE price IS NOT NULL AND hour(ts) BETWEEN 2 AND 8
  AND symbol NOT IN (SELECT symbol FROM asset_catalog WHERE symbol IS NOT NULL)
GROUP BY symbol, CAST(ts AS DATE)
"""
)
