"""Past requests, the advice followed on history and coin bars, against plain
single-machine versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from candlewick.operators.snapshots import bar_versions, landings, snapshot_bars
from candlewick.operators.trading import follow_advice
from candlewick.plans import bar_jobs, coin_jobs, replay_jobs, request_jobs, series_jobs
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf


def known_then(normal: pd.DataFrame, symbol, interval, at) -> pd.DataFrame:
    landed = normal[(normal.symbol == symbol) & (normal.interval == interval) & (normal.downloaded_at <= at)]
    return landed.sort_values("downloaded_at").groupby("ts", as_index=False).tail(1).sort_values("ts")


def plain_replay(spark, data_dir) -> pd.DataFrame:
    """Every request answered one by one from the rows that had landed."""
    requests = duck(data_dir, f"SELECT q.*, timezone('UTC', r.requested_at) AS at FROM ({request_jobs.REQUEST_RESOLVE_SQL}) q JOIN signal_requests r USING (request_id)")
    normal = duck(data_dir, bar_jobs.BARS_NORMALIZE_SQL)
    reasons = duck(data_dir, coin_jobs.INGEST_QUARANTINE_SQL).query("kind == 'chart'")
    charts = duck(data_dir, "SELECT DISTINCT payload_id, coin, days, timezone('UTC', fetched_at) AS fetched_at FROM chart_payloads").merge(reasons[["payload_id", "reason"]])
    coin_bars = {k: g for k, g in spark_pdf(coin_jobs.synthetic_ohlc_job(spark, data_dir)).groupby("payload_id")}
    rows = []
    for r in requests.itertuples():
        if r.market == "crypto":
            days = 90 if r.timeframe == "Daily" else 30
            seen = charts[(charts.coin == r.symbol) & (charts.days == days) & (charts.fetched_at <= r.at)].sort_values(["fetched_at", "payload_id"])
            bars = coin_bars.get(seen.payload_id.iloc[-1]) if len(seen) and pd.isna(seen.reason.iloc[-1]) else None
            bars = None if bars is None else bars.assign(symbol=r.symbol, interval="coin").drop(columns=["coin", "payload_id"])
        else:
            bars = known_then(normal, r.symbol, r.bar_size, r.at).drop(columns="downloaded_at")
            bars = bf.lookback(bars) if len(bars) else None
        if bars is None or len(bars) < 31:
            continue
        kept = bf.indicator_table(bars)
        if len(kept):
            last = bf.summaries(kept).iloc[0]
            rows.append((r.request_id, r.symbol, last.ts, last.close, last.change_pct, last.trend, bf.advice(last.trend), r.horizon, last.interval))
    columns = ["request_id", "symbol", "ts", "last_price", "change_pct", "trend", "advice", "horizon", "interval"]
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_requests_replayed_and_followed_up(spark, tables):
    data_dir = scale_dir(tables)
    want = plain_replay(spark, data_dir)
    assert len(want) > 50
    assert_same_rows(spark_pdf(replay_jobs.request_replay_job(spark, data_dir)), want.drop(columns=["horizon", "interval"]))

    bars = bf.clean_bars(data_dir).rename(columns={"close": "price"})
    coins = spark_pdf(coin_jobs.coin_history_merge_job(spark, data_dir)).rename(columns={"coin": "symbol"}).assign(interval="coin")
    history = pd.concat([bars, coins])[["symbol", "interval", "ts", "price"]].dropna().sort_values("ts")
    series = {k: g for k, g in history.groupby(["symbol", "interval"])}
    rows = []
    for r in want[want.trend.notna() & want.horizon.notna()].itertuples():
        due = r.ts + pd.Timedelta(days=int(r.horizon))
        later = series[(r.symbol, r.interval)].query("ts >= @due").price
        actual = later.iloc[0] if len(later) else math.nan
        predicted = r.last_price * (1 + r.trend * r.horizon)
        error = abs(predicted - actual) / actual * 100 if actual else math.nan
        right = {"BUY": actual > r.last_price, "SELL": actual < r.last_price}.get(r.advice) if actual == actual else None
        rows.append((r.request_id, r.symbol, due, r.last_price, predicted, actual, error, r.advice, right))
    columns = ["request_id", "symbol", "due_at", "last_price", "predicted_price", "actual_price", "error_pct", "advice", "advice_right"]
    assert_same_rows(spark_pdf(replay_jobs.forecast_followup_job(spark, data_dir)), pd.DataFrame(rows, columns=columns))


def test_a_snapshot_keeps_the_old_close(spark):
    day = lambda d, h=0: dt.datetime(2025, 6, d, h)
    rows = [("A", "1d", day(1), 1.0, day(1, 9)), ("A", "1d", day(2), 2.0, day(2, 9)), ("A", "1d", day(1), 9.0, day(3, 9)), ("A", "1d", day(2), 2.0, day(2, 9))]
    schema = "symbol string, interval string, Date timestamp, Close double, downloaded_at timestamp"
    raw = spark.createDataFrame(rows, schema).selectExpr("*", "Close AS Open", "Close AS High", "Close AS Low", "1L AS Volume")
    versions = bar_versions(raw)
    known = snapshot_bars(versions, landings(versions)).collect()
    closes = {at: {r.ts: r.close for r in known if r.landed_at == at} for at in {r.landed_at for r in known}}
    assert closes == {day(1, 9): {day(1): 1.0}, day(2, 9): {day(1): 1.0, day(2): 2.0}, day(3, 9): {day(1): 9.0, day(2): 2.0}}


def plain_trades(closes, advice):
    """Step by step: what is held, what was paid, what it earned."""
    paid, earned, buys = None, 1.0, 0
    for k, (close, said) in enumerate(zip(closes, advice, strict=True)):
        last = k == len(closes) - 1
        if paid is not None and (last or said == "SELL"):
            earned = math.nan if paid == 0 else earned * close / paid
            paid = None
        elif paid is None and said == "BUY" and not last:
            paid, buys = close, buys + 1
    return buys, (earned - 1) * 100


def test_following_advice_step_by_step(spark):
    rng = np.random.default_rng(5)
    rows, want = [], []
    for s in range(60):
        n = int(rng.integers(1, 30))
        closes = [float(c) for c in rng.integers(0 if s % 5 == 0 else 1, 9, n)]
        advice = [[None, "BUY", "SELL", "WAIT"][k] for k in rng.integers(0, 4, n)]
        rows += [(str(s), "1d", dt.datetime(2025, 1, 1) + dt.timedelta(days=k), c, a) for k, (c, a) in enumerate(zip(closes, advice, strict=True))]
        want.append((str(s), "1d", *plain_trades(closes, advice)))
    df = spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, close double, advice string").repartition(7)
    assert_same_rows(spark_pdf(follow_advice(df)), pd.DataFrame(want, columns=["symbol", "interval", "n_buys", "follow_pct"]))


def test_thresholds_are_chosen_on_earlier_rows(spark):
    data_dir = scale_dir("sf0.01")
    rows = bf.indicator_table(bf.clean_bars(data_dir))
    rows["market"] = np.where(rows.symbol.str.endswith("=X"), "forex", "stock")
    rows["trend"] = rows.groupby(["symbol", "interval"]).close.transform(lambda c: (c - c.shift(6)) / c.shift(6))
    want = []
    for (market, interval), g in rows.groupby(["market", "interval"]):
        tests = g.ts >= g.ts.min() + (g.ts.max() - g.ts.min()) / 2
        means = []
        for threshold in series_jobs.THRESHOLDS:
            advice = np.where(g.trend > threshold, "BUY", np.where(g.trend < -threshold, "SELL", "WAIT"))
            earned = g.assign(advice=advice).groupby([tests.rename("tests"), "symbol"]).apply(lambda s: plain_trades(s.close.tolist(), s.advice.tolist())[1], include_groups=False)
            means.append((threshold, *(earned[part].mean() if part in earned.index.get_level_values(0) else math.nan for part in (False, True))))
        best = max(means, key=lambda m: (round(m[1], 6), -m[0]))[0]
        want += [(market, interval, *m, m[0] == best) for m in means]
    columns = ["market", "interval", "threshold", "choose_pct", "test_pct", "chosen"]
    assert_same_rows(spark_pdf(series_jobs.advice_tuning_job(spark, data_dir)), pd.DataFrame(want, columns=columns))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_coin_bars(spark, tables, out_root):
    """Each size straight from the points; the job derives coarse bars from hourly ones."""
    data_dir = scale_dir(tables)
    points = spark_pdf(coin_jobs.coin_history_merge_job(spark, data_dir, out_root)).dropna(subset="price").sort_values("ts")
    want = []
    for size in ("1h", "4h", "1d"):
        for (coin, ts), g in points.groupby(["coin", points.ts.dt.floor(size.replace("1d", "D"))]):
            volumes = g.volume.dropna()
            want.append((coin, size, ts, g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], volumes.iloc[-1] if len(volumes) else math.nan))
    columns = ["coin", "bar_size", "ts", "open", "high", "low", "close", "volume"]
    assert_same_rows(spark_pdf(coin_jobs.coin_bars_job(spark, data_dir, out_root)), pd.DataFrame(want, columns=columns))
