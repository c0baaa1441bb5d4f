"""Long null runs, forest settings, silent coin sources and the coin board."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from candlewick.operators import model
from candlewick.operators.ema_blocked import ema_blocked
from candlewick.plans import coin_jobs, tick_jobs
from candlewick.plans.common import load
from candlewick.sources import payloads as pl
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf


def test_blocked_average_crosses_any_number_of_nulls(spark):
    price = np.r_[100.0, 200.0, np.full(12_000, np.nan), 1.0, 2.0]
    start = pd.Timestamp("2025-01-01", tz="UTC")
    rows = pd.DataFrame({"symbol": "A", "ts": start + pd.to_timedelta(np.arange(len(price)), "s"), "seq": np.arange(len(price))})
    rows["price"] = price
    df = spark.createDataFrame(rows).withColumn("price", F.expr("nanvl(price, null)"))
    got = spark_pdf(ema_blocked(df, spans=(1000,), block_seconds=900)).sort_values("seq").ema_1000.to_numpy()
    want = pd.Series(price).ewm(span=1000, adjust=False).mean().to_numpy()
    assert np.allclose(got, want, rtol=1e-11, atol=0)


def test_forest_refuses_a_budget_that_would_change_its_trees(spark):
    assert model.widest_level_mb(model.FOREST["numTrees"], model.FOREST["maxDepth"]) < 1024
    columns = ", ".join(f"double(id) AS z_{c}" for c in model.FEATURES)
    z = spark.range(40).selectExpr("'A' AS symbol", "'1d' AS interval", "timestamp_seconds(id) AS ts", "int(id % 2) AS target", *columns.split(", "))
    with pytest.raises(ValueError, match="histogramMemoryMB"):
        model.forest_fit(z, maxMemoryInMB=4)


def test_silent_sources_are_flagged(spark):
    """The coins and their quotes are made up for the test."""
    t = dt.datetime(2025, 12, 1, 12)
    hour = dt.timedelta(hours=1)
    body = '{"%s": {"usd": 1, "usd_market_cap": 2, "usd_24h_vol": 3, "usd_24h_change": null}}'
    catalog = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "symbol string")
    quotes = spark.createDataFrame(
        [(1, "a", t - hour, body % "a"), (2, "b", t - 2 * hour, body % "b"), (3, "b", t, "broken")],
        "payload_id long, coin string, fetched_at timestamp, payload string",
    )
    tick = "symbol string, ts timestamp, seq long, price double, volume double, received_at timestamp"
    ticks = spark.createDataFrame([("a", t - hour - dt.timedelta(microseconds=1), 1, None, None, t)], tick)
    rows = {r.coin: r for r in tick_jobs.quote_staleness(catalog, quotes, ticks).collect()}
    found = {c: (r.quote_age_seconds, r.tick_age_seconds, r.quote_silent, r.tick_silent) for c, r in rows.items()}
    assert found == {"a": (3600, 3600, False, True), "b": (7200, None, True, True), "c": (None, None, True, True)}
    assert {r.as_of for r in rows.values()} == {t}


def test_coin_board_rows(spark, out_root):
    """Each coin's latest usable 30-day chart, its last price and change, and the gate of 30 bars."""
    data = scale_dir("sf0.01")
    board = spark_pdf(coin_jobs.coin_signal_board_job(spark, data, out_root=out_root))
    usable = duck(data, coin_jobs.INGEST_QUARANTINE_SQL).query("kind == 'chart' and reason.isna()").payload_id
    charts = spark_pdf(load(spark, data, "chart_payloads").drop("payload"))
    coins = spark_pdf(load(spark, data, "asset_catalog")).symbol
    charts = charts[charts.payload_id.isin(usable) & (charts.days == 30) & charts.coin.isin(coins)]
    chosen = charts.sort_values(["fetched_at", "payload_id"]).groupby("coin").tail(1).payload_id
    bars = spark_pdf(pl.chart_bars(pl.market_chart_ingest(load(spark, data, "chart_payloads"))))
    expected = []
    for (coin, payload), g in bars[bars.payload_id.isin(chosen)].groupby(["coin", "payload_id"]):
        if len(g) > 30:
            whole = bf.indicators(g.assign(symbol=coin, interval="1h")).dropna()
            last, before = whole.close.iloc[-1], whole.close.iloc[-2]
            expected.append((coin, payload, last, (last - before) / before * 100))
    want = pd.DataFrame(expected, columns=["coin", "payload_id", "last_price", "change_pct"])
    assert len(want)
    assert_same_rows(board[want.columns], want)
    assert ((board.prob_down + board.prob_up - 1).abs() < 1e-9).all()
