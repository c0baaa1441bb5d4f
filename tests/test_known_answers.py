"""Known answers on small hand-built series (values worked out from the
definitions; bars are one day apart)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import forecast as fc
from candlewick.operators import series
from candlewick.operators.bars import min_history_gate, resample_ticks, synthetic_ohlc
from candlewick.operators.indicators import all_indicators, ema, indicator_table

BAR_SCHEMA = "symbol string, interval string, ts timestamp, open double, high double, low double, close double, volume double"
START = dt.datetime(2025, 1, 1)


def bars(spark, closes, symbol="S", volumes=None):
    rows = []
    for i, c in enumerate(closes):
        v = 1.0 if volumes is None else volumes[i]
        rows.append((symbol, "1d", START + dt.timedelta(days=i), c, c, c, c, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_ts(df):
    return {r["ts"]: r for r in df.orderBy("ts").collect()}


def day(i):
    return START + dt.timedelta(days=i - 1)


def test_ramp_indicators(spark):
    df = by_ts(all_indicators(bars(spark, [float(i) for i in range(1, 41)])))
    r2, r30, r40 = df[day(2)], df[day(30)], df[day(40)]
    assert r2["ma7"] is None and r2["volatility"] is None and r2["bb_upper"] is None
    assert r2["ema_12"] == pytest.approx(1.153846, abs=1e-6)
    assert r2["ema_26"] == pytest.approx(1.074074, abs=1e-6)
    assert r2["macd"] == pytest.approx(0.079772, abs=1e-6)
    assert r2["macd_signal"] == pytest.approx(0.015954, abs=1e-6)
    assert r2["target"] == 1
    assert r30["ma7"] == pytest.approx(27) and r30["ma30"] == pytest.approx(15.5)
    assert r30["volatility"] == pytest.approx(4.183300, abs=1e-6)
    assert r30["bb_upper"] == pytest.approx(32.332160, abs=1e-6)
    assert r30["bb_lower"] == pytest.approx(8.667840, abs=1e-6)
    assert r30["ema_12"] == pytest.approx(24.543291, abs=1e-6)
    assert r30["macd_signal"] == pytest.approx(5.172207, abs=1e-6)
    assert r40["ma30"] == pytest.approx(25.5) and r40["target"] == 0
    assert r40["macd"] == pytest.approx(6.386727, abs=1e-6)
    assert r40["rsi"] == pytest.approx(99.9999999, abs=1e-9)


def test_ramp_table_summary_and_forecast(spark):
    ind = indicator_table(bars(spark, [float(i) for i in range(1, 41)]))
    assert ind.count() == 11
    summary = series.series_summary(ind).first()
    assert summary["change_pct"] == pytest.approx(2.564103, abs=1e-6)
    assert summary["trend"] == pytest.approx(6 / 34)
    assert rules_advice(spark, summary["trend"]) == "BUY"
    path = fc.forecast_path(series.recent_trend(ind), 3).orderBy("step").collect()
    assert [round(r["price"], 6) for r in path] == [47.058824, 54.117647, 61.176471]
    assert [r["ts"] for r in path] == [day(41), day(42), day(43)]
    proj = fc.forecast_summary(series.recent_trend(ind)).first()
    assert proj["predicted_pct"] == pytest.approx(52.941176, abs=1e-6)


def rules_advice(spark, trend):
    return spark.createDataFrame([(trend,)], "t double").select(rules.trend_advice(F.col("t"))).first()[0]


def test_flat_series(spark):
    df = all_indicators(bars(spark, [10.0] * 40)).orderBy("ts").collect()
    last = df[-1]
    assert last["rsi"] == 0.0 and last["volatility"] == 0.0 and last["macd"] == 0.0
    assert last["bb_upper"] == 10.0 and last["bb_lower"] == 10.0 and last["target"] == 0
    trend = series.recent_trend(indicator_table(bars(spark, [10.0] * 40))).first()["trend"]
    assert trend == 0.0 and rules_advice(spark, trend) == "WAIT"


def test_falling_series(spark):
    ind = indicator_table(bars(spark, [float(i) for i in range(40, 0, -1)]))
    last = series.latest_row(ind).first()
    assert last["rsi"] == pytest.approx(0.0, abs=1e-9)
    trend = series.recent_trend(ind).first()
    assert trend["trend"] == pytest.approx(-0.857143, abs=1e-6)
    path = fc.forecast_path(series.recent_trend(ind), 3).orderBy("step").collect()
    assert path[-1]["price"] == pytest.approx(-1.571429, abs=1e-6)


def test_zigzag_rsi(spark):
    closes = [10.0 if i % 2 == 0 else 11.0 for i in range(30)]
    df = all_indicators(bars(spark, closes)).orderBy("ts").collect()
    assert all(r["rsi"] is None for r in df[:13])
    assert df[13]["rsi"] == pytest.approx(53.846154, abs=1e-6)
    assert all(r["rsi"] == pytest.approx(50.0, abs=1e-6) for r in df[14:])


@pytest.mark.parametrize("n,kept,rows,trend", [(30, False, 0, None), (31, True, 2, None), (35, True, 6, None), (36, True, 7, 0.2)])
def test_short_series(spark, n, kept, rows, trend):
    gated = min_history_gate(bars(spark, [float(i) for i in range(1, n + 1)]))
    assert (gated.count() > 0) == kept
    if kept:
        ind = indicator_table(gated)
        assert ind.count() == rows
        t = series.recent_trend(ind).first()["trend"]
        assert (t is None) if trend is None else t == pytest.approx(trend)


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_null_close_removes_window(spark, missing):
    closes = [float(i) for i in range(1, 71)]
    closes[34] = missing
    df = bars(spark, closes).withColumn("close", F.nanvl("close", F.lit(None).cast("double")))
    kept = [r["ts"] for r in indicator_table(df).orderBy("ts").collect()]
    assert kept == [day(i) for i in list(range(30, 35)) + list(range(65, 71))]


def test_null_volume_removes_only_its_row(spark):
    closes = [float(i) for i in range(1, 41)]
    vols = [1.0] * 40
    vols[38] = None
    ind = indicator_table(bars(spark, closes, volumes=vols))
    assert ind.count() == 10
    s = series.series_summary(ind).first()
    assert s["change_pct"] == pytest.approx(5.263158, abs=1e-6)
    assert s["trend"] == pytest.approx(7 / 33)


def test_ema_gap(spark):
    df = bars(spark, [1.0, None, 3.0]).select("symbol", "interval", "ts", "close")
    got = [r["ema_9"] for r in ema(df, spans=(9,)).orderBy("ts").collect()]
    assert got[0] == 1.0 and got[1] == 1.0
    assert got[2] == pytest.approx(1.476190, abs=1e-6)


def test_zero_base_change_is_null(spark):
    closes = [float(i) for i in range(1, 41)]
    closes[-2], closes[-1] = 0.0, 5.0
    ind = indicator_table(bars(spark, closes))
    assert series.price_change(ind).first()["change_pct"] is None


def test_synthetic_bar(spark):
    pts = spark.createDataFrame(
        [(1, 1, START, 100.0, 1.0), (1, 2, day(2), 110.0, 1.0)],
        "payload_id long, seq int, ts timestamp, price double, volume double",
    )
    out = synthetic_ohlc(pts).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["open"], r["close"]) == (100.0, 110.0)
    assert r["high"] == pytest.approx(110.22) and r["low"] == pytest.approx(109.78)


def test_resample_hour(spark):
    t0 = dt.datetime(2025, 12, 1)
    rows = [
        ("c", t0, 1, 5.0, 1.0),
        ("c", t0 + dt.timedelta(minutes=10), 2, 9.0, None),
        ("c", t0 + dt.timedelta(minutes=20), 3, 2.0, 2.0),
        ("c", t0 + dt.timedelta(minutes=59), 4, 4.0, 1.0),
        ("c", t0 + dt.timedelta(hours=1), 5, 7.0, None),
        ("c", t0 + dt.timedelta(hours=1, minutes=5), 6, None, 3.0),
    ]
    ticks = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, price double, volume double")
    got = resample_ticks(ticks, 3600).orderBy("ts").collect()
    assert [(r["open"], r["high"], r["low"], r["close"]) for r in got] == [(5.0, 9.0, 2.0, 4.0), (7.0, 7.0, 7.0, 7.0)]
    assert got[0]["volume"] == 4.0 and got[1]["volume"] is None
    assert [r["n_ticks"] for r in got] == [4, 1]


def test_signal_rule(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.42, 0.58), (0.41, 0.59), (0.59, 0.41), (None, None)], "d double, u double")
    conf = rules.confidence(F.col("d"), F.col("u"))
    got = [r[0] for r in df.select(rules.signal(conf, F.col("u"))).collect()]
    assert got == ["HOLD", "HOLD", "BUY", "SELL", None]


def test_trend_advice_edges(spark):
    df = spark.createDataFrame([(0.02,), (0.021,), (-0.02,), (-0.021,), (None,)], "t double")
    assert [r[0] for r in df.select(rules.trend_advice(F.col("t"))).collect()] == ["WAIT", "BUY", "WAIT", "SELL", None]


def test_rsi_zone_edges(spark):
    df = spark.createDataFrame([(70.0,), (70.1,), (30.0,), (29.9,), (None,)], "r double")
    assert [r[0] for r in df.select(rules.rsi_zone(F.col("r"))).collect()] == ["neutral", "overbought", "neutral", "oversold", None]


def test_labels(spark):
    df = spark.createDataFrame([(1234.5, 2.675, 57.99999, -0.5), (-3.1, -1.0, 60.0, 12345.678)], "p double, c double, k double, x double")
    got = df.select(
        rules.price_label(F.col("p")), rules.change_label(F.col("c")),
        rules.confidence_label(F.col("k")), rules.signed_pct_label(F.col("x")),
    ).collect()
    assert tuple(got[0]) == ("$1,234.50", "▲ 2.67%", "58.0%", "-0.50%")
    assert tuple(got[1]) == ("$-3.10", "▼ 1.00%", "60.0%", "12345.68%")


def test_isolation(spark):
    a = bars(spark, [float(i) for i in range(1, 41)], symbol="A")
    b = bars(spark, [10.0] * 40, symbol="B")
    c = bars(spark, [float(i) for i in range(40, 0, -1)], symbol="C")
    mixed = indicator_table(a.unionByName(b).unionByName(c).repartition(3))
    alone = indicator_table(a)
    cols = ["ts", "rsi", "ma7", "ma30", "volatility", "macd", "macd_signal", "bb_upper", "bb_lower", "target"]
    x = [tuple(r) for r in mixed.filter("symbol = 'A'").select(*cols).orderBy("ts").collect()]
    y = [tuple(r) for r in alone.select(*cols).orderBy("ts").collect()]
    assert len(x) == len(y) == 11
    for p, q in zip(x, y):
        for u, v in zip(p, q):
            assert u == v or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12))
