"""Payload decoding, coin history, requests and tick jobs against plain Python."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from candlewick.plans import coin_jobs, request_jobs, tick_jobs
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf

TABLES = ["sf0.01", "odd"]


def landed(data_dir, name):
    df = duck(data_dir, f"SELECT * FROM {name}")
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df.drop_duplicates("payload_id") if "payload_id" in df.columns else df


def chart_points(data_dir):
    rows = []
    for r in landed(data_dir, "chart_payloads").itertuples():
        if r.payload is None:
            continue
        try:
            body = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        p, v = body.get("prices"), body.get("total_volumes")
        if not isinstance(p, list) or not isinstance(v, list) or len(p) != len(v):
            continue
        for i, (pp, vv) in enumerate(zip(p, v), start=1):
            rows.append((r.coin, r.payload_id, r.days, r.fetched_at, i, int(pp[0]), pp[1], vv[1]))
    df = pd.DataFrame(rows, columns=["coin", "payload_id", "days", "fetched_at", "seq", "epoch_ms", "price", "volume"])
    df["ts"] = pd.to_datetime(df["epoch_ms"], unit="ms")
    df["price"] = df["price"].astype("float64")
    df["volume"] = df["volume"].astype("float64")
    return df


def synthetic(points):
    out = []
    for pid, g in points.sort_values(["payload_id", "seq"]).groupby("payload_id"):
        g = g.copy()
        g["open"] = g["price"].shift(1)
        g["high"] = g["price"] * 1.002
        g["low"] = g["price"] * 0.998
        g["close"] = g["price"]
        out.append(g.dropna(subset=["open", "high", "low", "close", "volume"]))
    return pd.concat(out, ignore_index=True) if out else points.iloc[:0]


@pytest.fixture(scope="module", params=TABLES)
def data_dir(request):
    return scale_dir(request.param)


def test_chart_decoding(spark, data_dir):
    pts = chart_points(data_dir)
    got = spark_pdf(coin_jobs.price_volume_align_job(spark, data_dir))
    assert_same_rows(got, pts[["payload_id", "seq", "epoch_ms", "price", "volume"]])
    got = spark_pdf(coin_jobs.market_chart_ingest_job(spark, data_dir))
    assert_same_rows(got, pts[["coin", "payload_id", "seq", "ts", "price", "volume"]])
    got = spark_pdf(coin_jobs.synthetic_ohlc_job(spark, data_dir))
    exp = synthetic(pts)[["coin", "payload_id", "ts", "open", "high", "low", "close", "volume"]]
    assert_same_rows(got, exp)


def test_coin_history_merge_and_idempotence(spark, data_dir, out_root):
    pts = chart_points(data_dir).sort_values(["fetched_at", "payload_id"])
    exp = pts.groupby(["coin", "ts"]).tail(1)[["coin", "ts", "price", "volume", "payload_id"]]
    got = spark_pdf(coin_jobs.coin_history_merge_job(spark, data_dir, out_root=out_root))
    assert_same_rows(got, exp)
    from candlewick.sources import payloads as pl
    from candlewick.plans.common import load
    from candlewick.plans.storage import output_path

    path = output_path(spark, "coin_history", out_root)
    again = pl.market_chart_ingest(load(spark, data_dir, "chart_payloads"))
    table = coin_jobs.merge_coin_history(spark, again, path)
    assert_same_rows(spark_pdf(table.select("coin", "ts", "price", "volume", "payload_id")), exp)


def test_request_status_and_summary(spark, data_dir):
    req = landed(data_dir, "signal_requests")
    cat = landed(data_dir, "asset_catalog")
    bars = bf.lookback(bf.clean_bars(data_dir))
    counts = bars.groupby(["symbol", "interval"]).size().to_dict()
    charts = landed(data_dir, "chart_payloads")
    reasons = spark_pdf(coin_jobs.ingest_quarantine_job(spark, data_dir))
    bad = set(reasons[(reasons.kind == "chart") & reasons.reason.notna()].payload_id)
    syn = synthetic(chart_points(data_dir)).groupby("payload_id").size().to_dict()
    names = dict(zip(cat.display_name, cat.symbol))
    default_coin = cat[cat.position == 1].symbol.iloc[0]
    bar_size = {"Daily": "1d", "H1": "1h", "H4": "4h"}
    rows = []
    for r in req.itertuples():
        if r.market in ("stock", "forex"):
            sym = r.asset.upper() if r.asset is not None else ("BBCA.JK" if r.market == "stock" else "USDIDR=X")
            n = counts.get((sym, bar_size[r.timeframe]), 0)
            status = "not_found" if n == 0 else ("insufficient_history" if n <= 30 else "ok")
        else:
            sym = default_coin if r.asset is None else names.get(r.asset)
            days = 90 if r.timeframe == "Daily" else 30
            c = charts[(charts.coin == sym) & (charts.days == days) & (charts.fetched_at <= r.requested_at)]
            if sym is None or c.empty:
                n, status = 0, "not_found"
            else:
                pid = c.sort_values(["fetched_at", "payload_id"]).payload_id.iloc[-1]
                if pid in bad:
                    n, status = None, "fetch_failed"
                else:
                    n = syn.get(pid, 0)
                    status = "insufficient_history" if n <= 30 else "ok"
        rows.append((r.request_id, n, status, r.market, r.timeframe))
    exp = pd.DataFrame(rows, columns=["request_id", "n_bars", "status", "market", "timeframe"])
    exp["n_bars"] = exp["n_bars"].astype("float64")
    got = spark_pdf(request_jobs.request_status_job(spark, data_dir))
    assert_same_rows(got, exp[["request_id", "n_bars", "status"]])
    summ = exp.groupby(["market", "timeframe", "status"]).size().rename("n_requests").reset_index()
    summ["share"] = summ["n_requests"] / summ.groupby(["market", "timeframe"])["n_requests"].transform("sum")
    assert_same_rows(spark_pdf(request_jobs.request_outcome_summary_job(spark, data_dir)), summ)


def test_request_bars(spark, data_dir):
    resolved = spark_pdf(request_jobs.request_resolve_job(spark, data_dir))
    vend = resolved[resolved.source == "vendor_bars"][["request_id", "symbol", "bar_size"]]
    bars = bf.lookback(bf.clean_bars(data_dir))
    exp = vend.merge(bars, left_on=["symbol", "bar_size"], right_on=["symbol", "interval"])
    cols = ["request_id", "symbol", "interval", "ts", "open", "high", "low", "close", "volume"]
    assert_same_rows(spark_pdf(request_jobs.request_bars_job(spark, data_dir)), exp[cols])


def test_request_forecast(spark, data_dir):
    status = spark_pdf(request_jobs.request_status_job(spark, data_dir))
    resolved = spark_pdf(request_jobs.request_resolve_job(spark, data_dir))
    req = landed(data_dir, "signal_requests")[["request_id", "requested_at", "timeframe", "market"]]
    ok = status[status.status == "ok"].merge(resolved, on="request_id")
    ok = ok[ok.horizon.notna()]
    bars = bf.lookback(bf.clean_bars(data_dir))
    charts = landed(data_dir, "chart_payloads")
    syn = synthetic(chart_points(data_dir))
    rows = []
    for r in ok.merge(req[["request_id", "requested_at"]], on="request_id").itertuples():
        if r.source == "vendor_bars":
            g = bars[(bars.symbol == r.symbol) & (bars.interval == r.bar_size)]
        else:
            days = 90 if r.timeframe == "Daily" else 30
            c = charts[(charts.coin == r.symbol) & (charts.days == days) & (charts.fetched_at <= r.requested_at)]
            pid = c.sort_values(["fetched_at", "payload_id"]).payload_id.iloc[-1]
            g = syn[syn.payload_id == pid].assign(symbol="x", interval="x")
        t = bf.indicator_table(g[["symbol", "interval", "ts", "open", "high", "low", "close", "volume"]])
        if len(t) < 7:
            continue
        t = t.sort_values("ts")
        last, base = t.close.iloc[-1], t.close.iloc[-7]
        if base == 0:
            continue
        trend = (last - base) / base
        h = int(r.horizon)
        pred = last * (1 + trend * h)
        for step in range(1, h + 1):
            rows.append((r.request_id, step, t.ts.iloc[-1] + pd.Timedelta(days=step), last + (pred - last) * step / h, trend, bf.advice(trend)))
    exp = pd.DataFrame(rows, columns=["request_id", "step", "ts", "price", "trend", "advice"])
    assert_same_rows(spark_pdf(request_jobs.request_forecast_job(spark, data_dir)), exp)


def test_multi_timeframe_and_reconcile(spark, data_dir, out_root):
    from candlewick.plans.tick_jobs import TICK_DEDUP_SQL

    ticks = duck(data_dir, TICK_DEDUP_SQL)
    ticks = ticks[ticks.price.notna()].sort_values(["symbol", "ts", "seq"])
    rows = []
    for size, freq in (("1h", "1h"), ("4h", "4h"), ("1d", "1D")):
        b = ticks.assign(bucket=ticks.ts.dt.floor(freq)).groupby(["symbol", "bucket"])
        agg = b.agg(open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
                    volume=("volume", lambda v: v.sum() if v.notna().any() else np.nan), n_ticks=("price", "size"))
        agg = agg.reset_index().rename(columns={"bucket": "ts"})
        agg.insert(1, "bar_size", size)
        rows.append(agg)
    exp = pd.concat(rows, ignore_index=True)[["symbol", "bar_size", "ts", "open", "high", "low", "close", "volume", "n_ticks"]]
    got = spark_pdf(tick_jobs.multi_timeframe_bars_job(spark, data_dir, out_root=out_root))
    assert_same_rows(got, exp)
    quotes = spark_pdf(coin_jobs.quote_ingest_job(spark, data_dir, out_root=out_root))
    latest = quotes.sort_values(["fetched_at", "payload_id"]).groupby("coin").tail(1)
    feed = spark_pdf(tick_jobs.quote_24h_job(spark, data_dir)).rename(columns={"symbol": "coin"})
    m = latest.merge(feed, on="coin")
    exp = pd.DataFrame({
        "coin": m.coin, "quote_usd": m.usd, "tick_price": m.last_price,
        "gap_pct": np.where((m.usd == 0) | m.usd.isna(), np.nan, (m.last_price - m.usd) / m.usd * 100),
        "quote_change": m.usd_24h_change, "tick_change": m.change_24h_pct,
        "lag_seconds": [int((a - b).total_seconds()) if (a - b).total_seconds() >= 0 else -int(-(a - b).total_seconds()) for a, b in zip(m.ts, m.fetched_at)],
    })
    assert_same_rows(spark_pdf(tick_jobs.quote_reconcile_job(spark, data_dir)), exp)


def test_ema_blocked(spark, data_dir):
    from candlewick.operators.ema_blocked import ema_blocked
    from candlewick.plans.tick_jobs import TICK_DEDUP_SQL, clean_ticks

    ticks = duck(data_dir, TICK_DEDUP_SQL).sort_values(["symbol", "ts", "seq"])
    parts = []
    for sym, g in ticks.groupby("symbol"):
        x = [None if pd.isna(v) else float(v) for v in g.price]
        parts.append(pd.DataFrame({"symbol": sym, "ts": g.ts.values, "seq": g.seq.values,
                                   "ema_12": bf.ema_values(x, 12), "ema_26": bf.ema_values(x, 26)}))
    exp = pd.concat(parts, ignore_index=True)
    for c in ("ema_12", "ema_26"):
        exp[c] = exp[c].astype("float64")
    for block, rows in ((86400, None), (900, None), (None, None), (None, 40)):
        extra = {"block_rows": rows} if rows else {}
        out = ema_blocked(clean_ticks(spark, data_dir), block_seconds=block, **extra)
        got = spark_pdf(out.select("symbol", "ts", "seq", "ema_12", "ema_26"))
        assert_same_rows(got, exp, rtol=1e-12, atol=1e-12)
