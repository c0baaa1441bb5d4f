"""Request jobs: resolve user requests, attach their history, give each one an
outcome, and produce per-request forecasts and signals.

Requests often name the same series, so per-series work (bar counts,
indicators, trends, the forest) is done once per distinct series and joined
back to the requests at the end.

A series is identified by one string key: ``bars|<symbol>|<bar size>`` for
vendor bars and ``chart|<payload_id>`` for a coin's chart payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import forecast as fc
from candlewick.operators import model, series
from candlewick.operators.indicators import indicator_table, surviving_rows
from candlewick.operators.joins import asof_latest
from candlewick.operators.requests import (
    asset_lookup,
    chart_days,
    request_resolve,
    symbol_normalize,
    timeframe_resolve,
)
from candlewick.plans.coin_jobs import parsed_charts
from candlewick.plans.common import BAR_VALUES, load, lookback_bars, materialize
from candlewick.sources import payloads as pl

MIN_BARS = 31
SERIES_KEY = ("series",)


def resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with symbol, source, lookback, bar size and checked horizon."""
    return request_resolve(load(spark, data_dir, "signal_requests"), load(spark, data_dir, "asset_catalog"))


def request_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request resolved to symbol, source, lookback, bar size and horizon."""
    return resolved_requests(spark, data_dir).select(
        "request_id", "market", "timeframe", "symbol", "source", "lookback", "bar_size", "horizon"
    )


def symbol_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and forex requests with their normalized ticker."""
    return symbol_normalize(load(spark, data_dir, "signal_requests")).select("request_id", "market", "asset", "symbol")


def timeframe_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with the source, lookback and bar size of its timeframe."""
    return timeframe_resolve(load(spark, data_dir, "signal_requests")).select(
        "request_id", "market", "timeframe", "source", "lookback", "bar_size"
    )


def asset_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto requests with the catalog coin their display name resolves to."""
    return asset_lookup(load(spark, data_dir, "signal_requests"), load(spark, data_dir, "asset_catalog")).select(
        "request_id", "asset", "symbol"
    )


def _vendor_key(symbol: F.Column, bar_size: F.Column) -> F.Column:
    return F.concat_ws("|", F.lit("bars"), symbol, bar_size)


def _chart_key(payload_id: F.Column) -> F.Column:
    return F.concat_ws("|", F.lit("chart"), payload_id.cast("string"))


def request_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock or forex request with the lookback bars of its series."""
    req = resolved_requests(spark, data_dir).filter(F.col("source") == "vendor_bars")
    req = req.select("request_id", "symbol", F.col("bar_size").alias("interval"))
    bars = lookback_bars(spark, data_dir)
    return req.join(bars, on=["symbol", "interval"]).select("request_id", *BAR_VALUES)


def crypto_choices(resolved: DataFrame, charts: DataFrame) -> DataFrame:
    """Crypto requests with the chart payload each one uses: the coin's landing
    with the timeframe's history length and the latest fetch at or before the
    request (ties to the larger payload_id), with that payload's reason.
    ``charts`` is the parsed distinct landings."""
    probes = resolved.filter(F.col("market") == "crypto").withColumn("days", chart_days(F.col("timeframe")))
    refs = charts.select(F.col("coin").alias("symbol"), "days", "fetched_at", "payload_id")
    chosen = asof_latest(
        probes, refs, ["symbol", "days"], "requested_at", "fetched_at", "payload_id", "payload_id", "used_payload"
    )
    reasons = charts.select(F.col("payload_id").alias("used_payload"), "reason")
    return chosen.join(reasons, on="used_payload", how="left")


def chart_series_bars(charts: DataFrame, payload_ids: DataFrame) -> DataFrame:
    """Synthetic bars of the given chart payloads, keyed by series."""
    ticks = pl.chart_ticks(charts.join(payload_ids, on="payload_id", how="left_semi"))
    return pl.chart_bars(ticks).select(
        _chart_key(F.col("payload_id")).alias("series"), "ts", "open", "high", "low", "close", "volume"
    )


def request_outcomes(spark: SparkSession, data_dir: str, charts: DataFrame | None = None) -> DataFrame:
    """Every request with its series key, ``n_bars`` and ``status``."""
    charts = parsed_charts(spark, data_dir) if charts is None else charts
    resolved = materialize(resolved_requests(spark, data_dir))
    vend = resolved.filter(F.col("source") == "vendor_bars").withColumn(
        "series", _vendor_key(F.col("symbol"), F.col("bar_size"))
    )
    bars = lookback_bars(spark, data_dir)
    counts = bars.groupBy(_vendor_key(F.col("symbol"), F.col("interval")).alias("series")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    vend = vend.join(counts, on="series", how="left").withColumn("n_bars", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    vend = vend.withColumn(
        "status",
        F.when(F.col("n_bars") == 0, F.lit("not_found"))
        .when(F.col("n_bars") < MIN_BARS, F.lit("insufficient_history"))
        .otherwise(F.lit("ok")),
    )

    crypto = crypto_choices(resolved, charts)
    chosen_ids = crypto.filter(F.col("used_payload").isNotNull()).select(F.col("used_payload").alias("payload_id")).distinct()
    chart_counts = (
        chart_series_bars(charts, chosen_ids)
        .groupBy("series")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    crypto = crypto.withColumn(
        "series", F.when(F.col("used_payload").isNotNull(), _chart_key(F.col("used_payload")))
    ).join(chart_counts, on="series", how="left")
    missing = F.col("symbol").isNull() | F.col("used_payload").isNull()
    crypto = crypto.withColumn(
        "n_bars",
        F.when(missing, F.lit(0))
        .when(F.col("reason").isNotNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)))
        .cast("long"),
    ).withColumn(
        "status",
        F.when(missing, F.lit("not_found"))
        .when(F.col("reason").isNotNull(), F.lit("fetch_failed"))
        .when(F.col("n_bars") < MIN_BARS, F.lit("insufficient_history"))
        .otherwise(F.lit("ok")),
    )
    cols = ("request_id", "market", "timeframe", "symbol", "horizon", "series", "n_bars", "status")
    other = resolved.filter(F.col("source").isNull() & (F.col("market") != "crypto")).select(
        "request_id", "market", "timeframe", "symbol", "horizon",
        F.lit(None).cast("string").alias("series"),
        F.lit(0).cast("long").alias("n_bars"),
        F.lit("not_found").alias("status"),
    )
    return vend.select(*cols).unionByName(crypto.select(*cols)).unionByName(other)


def request_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's outcome and bar count."""
    return request_outcomes(spark, data_dir).select("request_id", "n_bars", "status")


def request_outcome_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each status per market and timeframe."""
    out = request_outcomes(spark, data_dir)
    counts = out.groupBy("market", "timeframe", "status").agg(F.count(F.lit(1)).alias("n_requests"))
    group_total = F.sum("n_requests").over(Window.partitionBy("market", "timeframe"))
    return counts.withColumn("share", F.col("n_requests").cast("double") / group_total.cast("double"))


def ok_series_bars(spark: SparkSession, data_dir: str, outcomes: DataFrame, charts: DataFrame) -> DataFrame:
    """Bars of every distinct series some ok request uses, keyed by series."""
    ok = outcomes.filter(F.col("status") == "ok").select("series").distinct()
    vend = lookback_bars(spark, data_dir).select(
        _vendor_key(F.col("symbol"), F.col("interval")).alias("series"), "ts", "open", "high", "low", "close", "volume"
    ).join(ok, on="series", how="left_semi")
    chart_ids = ok.filter(F.col("series").startswith("chart|")).select(
        F.element_at(F.split(F.col("series"), "\\|"), 2).cast("long").alias("payload_id")
    )
    return vend.unionByName(chart_series_bars(charts, chart_ids))


def ok_series_indicators(spark: SparkSession, data_dir: str, outcomes: DataFrame, charts: DataFrame) -> DataFrame:
    """Indicator tables of every distinct series some ok request uses."""
    return indicator_table(ok_series_bars(spark, data_dir, outcomes, charts), keys=SERIES_KEY)


def request_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ok request with a valid horizon, its daily projected path over
    that horizon, with the series' trend and advice."""
    charts = parsed_charts(spark, data_dir)
    outcomes = materialize(request_outcomes(spark, data_dir, charts))
    survivors = surviving_rows(ok_series_bars(spark, data_dir, outcomes, charts), keys=SERIES_KEY)
    trends = series.recent_trend(survivors, SERIES_KEY)
    req = outcomes.filter((F.col("status") == "ok") & F.col("horizon").isNotNull()).select(
        "request_id", "series", "horizon"
    )
    joined = req.join(trends, on="series")
    path = fc.forecast_path(joined, F.col("horizon"))
    return path.select(
        "request_id",
        F.col("step").cast("int").alias("step"),
        "ts",
        "price",
        "trend",
        rules.trend_advice(F.col("trend")).alias("advice"),
    )


def request_signal_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: every request with its outcome and, when ok, the last
    price, change, forest probabilities (one forest over all requested series),
    confidence and BUY, SELL or HOLD."""
    charts = parsed_charts(spark, data_dir)
    outcomes = materialize(request_outcomes(spark, data_dir, charts))
    ind = ok_series_indicators(spark, data_dir, outcomes, charts)
    z = materialize(model.standardize(model.feature_matrix(ind, SERIES_KEY), SERIES_KEY))
    fitted = model.forest_fit(z, SERIES_KEY)
    probs = model.forest_probabilities(fitted, model.latest_rows(z, SERIES_KEY), SERIES_KEY)
    per_series = series.price_change(z, SERIES_KEY).join(probs.drop("ts"), on="series", how="left")
    conf = rules.confidence(F.col("prob_down"), F.col("prob_up"))
    per_series = per_series.withColumn("confidence", conf).withColumn(
        "signal", rules.signal(F.col("confidence"), F.col("prob_up"))
    )
    ok = F.col("status") == "ok"
    board = outcomes.join(per_series, on="series", how="left")
    value_cols = ("ts", "last_price", "change_pct", "direction", "prob_down", "prob_up", "confidence", "signal")
    return board.select(
        "request_id", "market", "timeframe", "symbol", "status", "n_bars",
        *[F.when(ok, F.col(c)).alias(c) for c in value_cols],
    )


# SQL stating what the jobs above return (DuckDB dialect, landed tables as views
# under their names).

SYMBOL_NORMALIZE_SQL = """
SELECT request_id, market, asset,
       coalesce(upper(asset), CASE market WHEN 'stock' THEN 'BBCA.JK' ELSE 'USDIDR=X' END) AS symbol
FROM signal_requests
WHERE market IN ('stock', 'forex')
"""

_TIMEFRAME_CASES = """
       CASE WHEN market IN ('stock', 'forex') AND timeframe IN ('Daily', 'H1', 'H4') THEN 'vendor_bars'
            WHEN market = 'crypto' AND timeframe IN ('Daily', 'H1', 'H4') THEN 'chart_payloads' END AS source,
       CASE WHEN market IN ('stock', 'forex') THEN
                 CASE timeframe WHEN 'Daily' THEN '1y' WHEN 'H1' THEN '1mo' WHEN 'H4' THEN '3mo' END
            WHEN market = 'crypto' THEN
                 CASE timeframe WHEN 'Daily' THEN '90d' WHEN 'H1' THEN '30d' WHEN 'H4' THEN '30d' END
       END AS lookback,
       CASE WHEN market IN ('stock', 'forex') THEN
                 CASE timeframe WHEN 'Daily' THEN '1d' WHEN 'H1' THEN '1h' WHEN 'H4' THEN '4h' END
       END AS bar_size"""

TIMEFRAME_RESOLVE_SQL = "SELECT request_id, market, timeframe," + _TIMEFRAME_CASES + "\nFROM signal_requests"

ASSET_LOOKUP_SQL = """
SELECT r.request_id, r.asset,
       CASE WHEN r.asset IS NULL THEN (SELECT symbol FROM asset_catalog WHERE position = 1)
            ELSE c.symbol END AS symbol
FROM signal_requests r
LEFT JOIN asset_catalog c ON c.display_name = r.asset
WHERE r.market = 'crypto'
"""

REQUEST_RESOLVE_SQL = """
WITH sym AS (
    SELECT r.request_id,
           CASE WHEN r.market IN ('stock', 'forex')
                     THEN coalesce(upper(r.asset), CASE r.market WHEN 'stock' THEN 'BBCA.JK' ELSE 'USDIDR=X' END)
                WHEN r.market = 'crypto' AND r.asset IS NULL
                     THEN (SELECT symbol FROM asset_catalog WHERE position = 1)
                WHEN r.market = 'crypto' THEN c.symbol END AS symbol
    FROM signal_requests r
    LEFT JOIN asset_catalog c ON r.market = 'crypto' AND c.display_name = r.asset
)
SELECT r.request_id, r.market, r.timeframe, s.symbol,""" + _TIMEFRAME_CASES + """,
       CAST(CASE WHEN r.horizon IS NULL THEN 3
                 WHEN r.horizon BETWEEN 1 AND 7 THEN r.horizon END AS INTEGER) AS horizon
FROM signal_requests r JOIN sym s USING (request_id)
"""
