"""Straightforward single-machine versions of the jobs, row by row, used only
to check the Spark plans on small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from helpers import duck


def clean_bars(data_dir: str) -> pd.DataFrame:
    from candlewick.plans.bar_jobs import BARS_INGEST_SQL

    df = duck(data_dir, BARS_INGEST_SQL)
    return df.sort_values(["symbol", "interval", "ts"]).reset_index(drop=True)


def lookback(bars: pd.DataFrame) -> pd.DataFrame:
    months = {"1d": 12, "1h": 1, "4h": 3}
    out = []
    for (s, i), g in bars.groupby(["symbol", "interval"], sort=False):
        as_of = g["ts"].max()
        start = as_of - pd.DateOffset(months=months[i])
        out.append(g[g["ts"] > start])
    return pd.concat(out, ignore_index=True)


def gate(bars: pd.DataFrame, n: int = 31) -> pd.DataFrame:
    sizes = bars.groupby(["symbol", "interval"])["ts"].transform("size")
    return bars[sizes >= n].reset_index(drop=True)


def ema_values(x, span):
    a = 2.0 / (span + 1.0)
    out = []
    e = None
    k = 0
    for v in x:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            if e is not None:
                k += 1
            out.append(e)
            continue
        if e is None:
            e = v
        else:
            w = (1.0 - a) ** (k + 1)
            e = (w * e + a * v) / (w + a)
        k = 0
        out.append(e)
    return out


def _full(c, i, n, fn):
    if i + 1 < n:
        return None
    win = c[i - n + 1 : i + 1]
    if any(v is None or math.isnan(v) for v in win):
        return None
    return fn(np.array(win, dtype=float))


def series_indicators(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("ts").reset_index(drop=True).copy()
    c = [None if pd.isna(v) else float(v) for v in g["close"]]
    n = len(c)
    delta = [None] + [None if (c[i] is None or c[i - 1] is None) else c[i] - c[i - 1] for i in range(1, n)]
    gain = [d if (d is not None and d > 0) else 0.0 for d in delta]
    loss = [-d if (d is not None and d < 0) else 0.0 for d in delta]
    rsi, ma7, ma30, vol, up, lo, tgt = [], [], [], [], [], [], []
    for i in range(n):
        if i + 1 >= 14:
            ag = sum(gain[i - 13 : i + 1]) / 14.0
            al = sum(loss[i - 13 : i + 1]) / 14.0
            rsi.append(100.0 - 100.0 / (1.0 + ag / (al + 1e-9)))
        else:
            rsi.append(None)
        ma7.append(_full(c, i, 7, np.mean))
        ma30.append(_full(c, i, 30, np.mean))
        vol.append(_full(c, i, 14, lambda w: np.std(w, ddof=1)))
        m = _full(c, i, 20, np.mean)
        sd = _full(c, i, 20, lambda w: np.std(w, ddof=1))
        up.append(None if m is None else m + 2.0 * sd)
        lo.append(None if m is None else m - 2.0 * sd)
        nxt = c[i + 1] if i + 1 < n else None
        tgt.append(1 if (nxt is not None and c[i] is not None and nxt > c[i]) else 0)
    e12 = ema_values(c, 12)
    e26 = ema_values(c, 26)
    macd = [None if (a is None or b is None) else a - b for a, b in zip(e12, e26)]
    sig = ema_values(macd, 9)
    g["delta"] = delta
    g["rsi"], g["ma7"], g["ma30"], g["volatility"] = rsi, ma7, ma30, vol
    g["bb_upper"], g["bb_lower"], g["target"] = up, lo, tgt
    g["ema_12"], g["ema_26"], g["macd"], g["macd_signal"] = e12, e26, macd, sig
    for col in ("delta", "rsi", "ma7", "ma30", "volatility", "bb_upper", "bb_lower", "ema_12", "ema_26", "macd", "macd_signal"):
        g[col] = g[col].astype("float64")
    return g


def indicators(bars: pd.DataFrame) -> pd.DataFrame:
    parts = [series_indicators(g) for _, g in bars.groupby(["symbol", "interval"], sort=False)]
    return pd.concat(parts, ignore_index=True)


INDICATOR_COLUMNS = [
    "symbol", "interval", "ts", "open", "high", "low", "close", "volume",
    "rsi", "ma7", "ma30", "volatility", "macd", "macd_signal", "bb_upper", "bb_lower", "target",
]


def indicator_table(bars: pd.DataFrame) -> pd.DataFrame:
    ind = indicators(bars)[INDICATOR_COLUMNS]
    return ind.dropna().reset_index(drop=True)


def summaries(ind: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (s, i), g in ind.groupby(["symbol", "interval"], sort=False):
        g = g.sort_values("ts")
        closes = g["close"].tolist()
        last = closes[-1]
        if len(closes) == 1:
            change = 0.0
        else:
            prev = closes[-2]
            change = None if prev == 0 else (last - prev) / prev * 100.0
        base = closes[-7] if len(closes) >= 7 else None
        trend = None if (base is None or base == 0) else (last - base) / base
        rows.append(
            {"symbol": s, "interval": i, "ts": g["ts"].iloc[-1], "close": last, "change_pct": change, "trend": trend}
        )
    out = pd.DataFrame(rows)
    out["change_pct"] = out["change_pct"].astype("float64")
    out["trend"] = out["trend"].astype("float64")
    return out


def advice(t):
    if t is None or (isinstance(t, float) and math.isnan(t)):
        return None
    return "BUY" if t > 0.02 else "SELL" if t < -0.02 else "WAIT"
