"""Jobs without reference SQL, checked against row-by-row versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from candlewick.plans import bar_jobs, series_jobs
from conftest import scale_dir
from helpers import assert_same_rows, spark_pdf

TABLES = ["sf0.01", "odd"]
KEY = ["symbol", "interval", "ts"]


@pytest.fixture(scope="module", params=TABLES)
def case(request):
    data_dir = scale_dir(request.param)
    bars = bf.clean_bars(data_dir)
    ind_all = bf.indicators(bars)
    table = bf.indicator_table(bars)
    return data_dir, bars, ind_all, table


def test_ema(spark, case):
    data_dir, _, ind_all, _ = case
    assert_same_rows(spark_pdf(bar_jobs.ema_job(spark, data_dir)), ind_all[KEY + ["ema_12", "ema_26"]])


def test_macd_and_signal(spark, case):
    data_dir, _, ind_all, _ = case
    assert_same_rows(spark_pdf(bar_jobs.macd_job(spark, data_dir)), ind_all[KEY + ["macd"]])
    assert_same_rows(spark_pdf(bar_jobs.macd_signal_job(spark, data_dir)), ind_all[KEY + ["macd_signal"]])


def test_indicator_table(spark, case, out_root):
    data_dir, _, _, table = case
    got = spark_pdf(bar_jobs.indicator_table_job(spark, data_dir, out_root=out_root))
    assert_same_rows(got, table)


def test_series_summaries(spark, case):
    data_dir, _, _, table = case
    s = bf.summaries(table)
    got = spark_pdf(series_jobs.price_change_job(spark, data_dir))
    exp = s[["symbol", "interval", "ts", "close", "change_pct"]].rename(columns={"close": "last_price"})
    exp["direction"] = np.where(exp["change_pct"].isna(), None, np.where(exp["change_pct"] >= 0, "up", "down"))
    assert_same_rows(got, exp)
    got = spark_pdf(series_jobs.recent_trend_job(spark, data_dir))
    assert_same_rows(got, s[["symbol", "interval", "ts", "close", "trend"]])
    got = spark_pdf(series_jobs.trend_advice_job(spark, data_dir))
    exp = s[["symbol", "interval", "trend"]].copy()
    exp["advice"] = [bf.advice(t) for t in exp["trend"]]
    assert_same_rows(got, exp)


def test_latest_row_and_tail(spark, case):
    data_dir, _, _, table = case
    t = table.sort_values(KEY)
    last = t.groupby(["symbol", "interval"]).tail(1)
    cols = ["symbol", "interval", "ts", "close", "rsi", "ma7", "ma30", "volatility", "macd", "macd_signal", "bb_upper", "bb_lower", "target"]
    assert_same_rows(spark_pdf(series_jobs.latest_row_job(spark, data_dir)), last[cols])
    tail = t.groupby(["symbol", "interval"]).tail(14).copy()
    tail["rank"] = tail.groupby(["symbol", "interval"])["ts"].rank(ascending=False).astype("int64")
    assert_same_rows(spark_pdf(series_jobs.history_tail_job(spark, data_dir)), tail[["symbol", "interval", "ts", "close", "rank"]])


def test_projection_path_and_timeline(spark, case):
    data_dir, _, _, table = case
    s = bf.summaries(table)
    s = s[s["trend"].notna()]
    proj = []
    path = []
    for r in s.itertuples():
        for h in range(1, 8):
            p = r.close * (1 + r.trend * h)
            proj.append((r.symbol, r.interval, h, r.close, r.trend, p, None if r.close == 0 else (p - r.close) / r.close * 100))
        p3 = r.close * (1 + r.trend * 3)
        for step in (1, 2, 3):
            path.append((r.symbol, r.interval, step, r.ts + pd.Timedelta(days=step), r.close + (p3 - r.close) * step / 3))
    exp = pd.DataFrame(proj, columns=["symbol", "interval", "horizon", "close", "trend", "predicted_price", "predicted_pct"])
    exp["predicted_pct"] = exp["predicted_pct"].astype("float64")
    assert_same_rows(spark_pdf(series_jobs.price_projection_job(spark, data_dir)), exp)
    exp_path = pd.DataFrame(path, columns=["symbol", "interval", "step", "ts", "price"])
    assert_same_rows(spark_pdf(series_jobs.forecast_path_job(spark, data_dir)), exp_path)
    t = table.sort_values(KEY)
    t = t.merge(s[["symbol", "interval"]], on=["symbol", "interval"])
    hist = t.groupby(["symbol", "interval"]).tail(14)[["symbol", "interval", "ts", "close"]].rename(columns={"close": "price"})
    hist["kind"] = "historical"
    pred = exp_path[["symbol", "interval", "ts", "price"]].copy()
    pred["kind"] = "prediction"
    assert_same_rows(spark_pdf(series_jobs.history_with_forecast_job(spark, data_dir)), pd.concat([hist, pred], ignore_index=True))


def test_top_movers(spark, case):
    data_dir, _, _, table = case
    s = bf.summaries(table)
    s = s[s["change_pct"].notna()]
    rows = []
    for interval, g in s.groupby("interval"):
        up = sorted(g.itertuples(), key=lambda r: (-r.change_pct, r.symbol.encode()))[:10]
        dn = sorted(g.itertuples(), key=lambda r: (r.change_pct, r.symbol.encode()))[:10]
        rows += [(interval, "gainers", i + 1, r.symbol, r.change_pct) for i, r in enumerate(up)]
        rows += [(interval, "losers", i + 1, r.symbol, r.change_pct) for i, r in enumerate(dn)]
    exp = pd.DataFrame(rows, columns=["interval", "side", "rank", "symbol", "change_pct"])
    assert_same_rows(spark_pdf(series_jobs.top_movers_job(spark, data_dir)), exp)


def test_rsi_screen_and_signal_rule(spark, case):
    data_dir, _, _, table = case
    last = table.sort_values(KEY).groupby(["symbol", "interval"]).tail(1)
    scr = last[(last["rsi"] > 70) | (last["rsi"] < 30)][["symbol", "interval", "ts", "close", "rsi"]].copy()
    scr["zone"] = np.where(scr["rsi"] > 70, "overbought", "oversold")
    assert_same_rows(spark_pdf(series_jobs.rsi_screen_job(spark, data_dir)), scr)
    pu = table.groupby(["symbol", "interval"])["target"].mean().rename("prob_up").reset_index()
    pu["prob_down"] = 1.0 - pu["prob_up"]
    pu["confidence"] = np.maximum(pu["prob_down"], pu["prob_up"]) * 100.0
    pu["signal"] = np.where(pu["confidence"] < 58, "HOLD", np.where(pu["prob_up"] > 0.5, "BUY", "SELL"))
    exp = pu[["symbol", "interval", "prob_down", "prob_up", "confidence", "signal"]]
    assert_same_rows(spark_pdf(series_jobs.signal_rule_job(spark, data_dir)), exp)


def test_standardize(spark, case):
    data_dir, _, _, table = case
    feats = ["close", "ma7", "ma30", "rsi", "volatility", "macd", "macd_signal"]
    exp = table[KEY].copy()
    for f in feats:
        g = table.groupby(["symbol", "interval"])[f]
        mean, sd = g.transform("mean"), g.transform(lambda x: x.std(ddof=0))
        flat = g.transform("min") == g.transform("max")
        exp[f"z_{f}"] = np.where(flat, 0.0, (table[f] - mean) / sd)
    got = spark_pdf(series_jobs.standardize_job(spark, data_dir))
    assert_same_rows(got, exp, rtol=1e-7, atol=1e-7)
    got = spark_pdf(series_jobs.feature_matrix_job(spark, data_dir))
    assert_same_rows(got, table[KEY + feats + ["target"]])


def test_forecast_report_family(spark, case, out_root):
    data_dir, bars, _, _ = case
    gated = bf.gate(bf.lookback(bars))
    table = bf.indicator_table(gated)
    s = bf.summaries(table)
    rep = s[["symbol", "interval", "ts", "close", "trend"]].copy()
    rep["predicted_price"] = rep["close"] * (1 + rep["trend"] * 3)
    rep["predicted_pct"] = (rep["predicted_price"] - rep["close"]) / rep["close"] * 100
    rep["advice"] = [bf.advice(t) for t in rep["trend"]]
    got = spark_pdf(series_jobs.forecast_report_job(spark, data_dir, out_root=out_root))
    assert_same_rows(got, rep)
    rep["market"] = np.where(rep["symbol"].str.endswith("=X"), "forex", "stock")
    summ = rep.groupby(["market", "interval", "advice"], dropna=False).agg(n_series=("symbol", "size"), avg_trend=("trend", "mean")).reset_index()
    got = spark_pdf(series_jobs.market_advice_summary_job(spark, data_dir))
    assert_same_rows(got, summ[["market", "interval", "advice", "n_series", "avg_trend"]])


def test_forecast_backtest(spark, case):
    data_dir, _, _, table = case
    rows = []
    for sym, g in table[table["interval"] == "1d"].groupby("symbol"):
        g = g.sort_values("ts").reset_index(drop=True)
        errs, hits = [], []
        for i in range(6, len(g)):
            base, c, ts = g.loc[i - 6, "close"], g.loc[i, "close"], g.loc[i, "ts"]
            if base == 0:
                continue
            target = ts + pd.Timedelta(days=3)
            if g["ts"].max() < target:
                continue
            actual = g[g["ts"] <= target]["close"].iloc[-1]
            if actual == 0:
                continue
            pred = c * (1 + 3 * ((c - base) / base))
            errs.append(abs(pred - actual) / actual * 100)
            hits.append(float(np.sign(pred - c) == np.sign(actual - c)))
        if errs:
            rows.append((sym, len(errs), float(np.mean(errs)), float(np.mean(hits))))
    exp = pd.DataFrame(rows, columns=["symbol", "n", "mae_pct", "hit_rate"])
    assert_same_rows(spark_pdf(series_jobs.forecast_backtest_job(spark, data_dir)), exp)


def test_survivors_equal_indicator_table_rows(spark, case):
    from candlewick.plans.common import whole_survivors

    data_dir, _, _, table = case
    got = spark_pdf(whole_survivors(spark, data_dir))
    cols = [c for c in bf.INDICATOR_COLUMNS if c not in ("macd", "macd_signal")]
    assert_same_rows(got, table[cols])


def test_metric_labels(spark, case):
    data_dir, bars, _, _ = case
    table = bf.indicator_table(bf.gate(bf.lookback(bars)))
    s = bf.summaries(table)
    share = table.groupby(["symbol", "interval"])["target"].mean().rename("up").reset_index()
    s = s.merge(share, on=["symbol", "interval"])
    rows = []
    for r in s.itertuples():
        conf = max(1.0 - r.up, r.up) * 100.0
        pred_pct = None if pd.isna(r.trend) else ((r.close * (1 + r.trend * 3)) - r.close) / r.close * 100
        chg = None if pd.isna(r.change_pct) else r.change_pct
        rows.append((
            r.symbol, r.interval,
            f"${r.close:,.2f}",
            None if chg is None else ("▲ " if chg >= 0 else "▼ ") + f"{abs(chg):.2f}%",
            f"{conf:.1f}%",
            None if pred_pct is None else f"{pred_pct:.2f}%",
        ))
    exp = pd.DataFrame(rows, columns=["symbol", "interval", "price_label", "change_label", "confidence_label", "predicted_label"])
    assert_same_rows(spark_pdf(series_jobs.metric_labels_job(spark, data_dir)), exp)


def test_chart_series_round_trip(spark, case, out_root):
    data_dir, _, _, table = case
    long = spark_pdf(series_jobs.chart_series_job(spark, data_dir, out_root=out_root))
    assert len(long) == 11 * len(table)
    wide = long.pivot_table(index=KEY, columns="series", values="value", aggfunc="first").reset_index()
    cols = ["open", "high", "low", "close", "ma7", "ma30", "bb_upper", "bb_lower", "rsi", "macd", "macd_signal"]
    assert_same_rows(wide[KEY + cols], table[KEY + cols])
    panels = long.groupby("series")["panel"].unique().to_dict()
    assert {k: list(v) for k, v in panels.items()} == {
        **{c: ["price"] for c in ["open", "high", "low", "close", "ma7", "ma30", "bb_upper", "bb_lower"]},
        **{c: ["oscillator"] for c in ["rsi", "macd", "macd_signal"]},
    }
