"""Each deterministic job equals the SQL statement that states its result,
on the regular tables and on the odd ones (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from candlewick.plans import bar_jobs, coin_jobs, request_jobs, series_jobs, tick_jobs
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf

CASES = {
    "bars_normalize": (bar_jobs.bars_normalize_job, bar_jobs.BARS_NORMALIZE_SQL),
    "bars_ingest": (bar_jobs.bars_ingest_job, bar_jobs.BARS_INGEST_SQL),
    "bars_scan": (bar_jobs.bars_scan_job, bar_jobs.BARS_SCAN_SQL),
    "lookback_filter": (bar_jobs.lookback_filter_job, bar_jobs.LOOKBACK_FILTER_SQL),
    "min_history_gate": (bar_jobs.min_history_gate_job, bar_jobs.MIN_HISTORY_GATE_SQL),
    "complete_rows": (bar_jobs.complete_rows_job, bar_jobs.COMPLETE_ROWS_SQL),
    "price_delta": (bar_jobs.price_delta_job, bar_jobs.PRICE_DELTA_SQL),
    "avg_gain_loss": (bar_jobs.avg_gain_loss_job, bar_jobs.AVG_GAIN_LOSS_SQL),
    "rsi": (bar_jobs.rsi_job, bar_jobs.RSI_SQL),
    "rsi_zone": (bar_jobs.rsi_zone_job, bar_jobs.RSI_ZONE_SQL),
    "rsi_zone_alerts": (bar_jobs.rsi_zone_alerts_job, bar_jobs.RSI_ZONE_ALERTS_SQL),
    "sma": (bar_jobs.sma_job, bar_jobs.SMA_SQL),
    "volatility": (bar_jobs.volatility_job, bar_jobs.VOLATILITY_SQL),
    "bollinger": (bar_jobs.bollinger_job, bar_jobs.BOLLINGER_SQL),
    "direction_label": (bar_jobs.direction_label_job, bar_jobs.DIRECTION_LABEL_SQL),
    "symbol_normalize": (request_jobs.symbol_normalize_job, request_jobs.SYMBOL_NORMALIZE_SQL),
    "timeframe_resolve": (request_jobs.timeframe_resolve_job, request_jobs.TIMEFRAME_RESOLVE_SQL),
    "asset_lookup": (request_jobs.asset_lookup_job, request_jobs.ASSET_LOOKUP_SQL),
    "request_resolve": (request_jobs.request_resolve_job, request_jobs.REQUEST_RESOLVE_SQL),
    "tick_dedup": (tick_jobs.tick_dedup_job, tick_jobs.TICK_DEDUP_SQL),
    "resample_bars": (tick_jobs.resample_bars_job, tick_jobs.RESAMPLE_BARS_SQL),
    "quote_24h": (tick_jobs.quote_24h_job, tick_jobs.QUOTE_24H_SQL),
    "intraday_session_stats": (tick_jobs.intraday_session_stats_job, tick_jobs.INTRADAY_SESSION_STATS_SQL),
    "volatility_regime": (bar_jobs.volatility_regime_job, bar_jobs.VOLATILITY_REGIME_SQL),
    "bar_coverage": (bar_jobs.bar_coverage_job, bar_jobs.BAR_COVERAGE_SQL),
    "advice_backtest": (series_jobs.advice_backtest_job, series_jobs.ADVICE_BACKTEST_SQL),
    "ingest_quarantine": (coin_jobs.ingest_quarantine_job, coin_jobs.INGEST_QUARANTINE_SQL),
    "quote_ingest": (coin_jobs.quote_ingest_job, coin_jobs.QUOTE_INGEST_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    data_dir = scale_dir(tables)
    job, sql = CASES[name]
    actual = spark_pdf(job(spark, data_dir))
    expected = duck(data_dir, sql)
    assert_same_rows(actual, expected)
