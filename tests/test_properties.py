"""Laws that hold for any input: results do not depend on row order or
partitioning, RSI stays within [0, 100], bands are ordered, EMAs stay within
the range of closes seen so far."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.operators.indicators import all_indicators, indicator_table

SCHEMA = "symbol string, interval string, ts timestamp, open double, high double, low double, close double, volume double"
START = dt.datetime(2025, 1, 1)

closes = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1e5, allow_nan=False)),
    min_size=1,
    max_size=60,
)


def rows_for(series):
    rows = []
    for sym, values in series.items():
        for i, c in enumerate(values):
            rows.append((sym, "1h", START + dt.timedelta(hours=i), c, c, c, c, 1.0))
    return rows


@settings(max_examples=8, deadline=None)
@given(a=closes, b=closes, seed=st.integers(0, 10_000))
def test_order_and_partition_independence(spark, a, b, seed):
    rows = rows_for({"A": a, "B": b})
    import random

    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    x = indicator_table(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    y = indicator_table(spark.createDataFrame(shuffled, SCHEMA).repartition(5))
    key = ["symbol", "interval", "ts"]
    xs = [tuple(r) for r in x.orderBy(*key).collect()]
    ys = [tuple(r) for r in y.orderBy(*key).collect()]
    assert len(xs) == len(ys)
    for p, q in zip(xs, ys):
        for u, v in zip(p, q):
            assert u == v or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9))


@settings(max_examples=8, deadline=None)
@given(a=closes)
def test_ranges(spark, a):
    df = all_indicators(spark.createDataFrame(rows_for({"A": a}), SCHEMA)).orderBy("ts").collect()
    seen = []
    for r in df:
        if r["close"] is not None:
            seen.append(r["close"])
        if r["rsi"] is not None:
            assert -1e-9 <= r["rsi"] <= 100.0 + 1e-9
        if r["bb_upper"] is not None:
            assert r["bb_upper"] >= r["bb_lower"] - 1e-9 * max(1.0, abs(r["bb_upper"]))
        if r["ema_12"] is not None:
            lo, hi = min(seen), max(seen)
            tol = 1e-9 * max(1.0, hi)
            assert lo - tol <= r["ema_12"] <= hi + tol
        assert r["target"] in (0, 1)


prices = st.lists(
    st.one_of(st.none(), st.none(), st.floats(min_value=0.5, max_value=2e4, allow_nan=False)),
    min_size=1,
    max_size=80,
)


@settings(max_examples=8, deadline=None)
@given(a=prices, b=prices, block=st.sampled_from([60, 300, 3600]), gap=st.sampled_from([40, 7200]))
def test_blocked_ema_equals_recursion(spark, a, b, block, gap):
    from bruteforce import ema_values

    from candlewick.operators.ema_blocked import ema_blocked

    rows = []
    seq = 0
    for sym, values in (("A", a), ("B", b)):
        for i, p in enumerate(values):
            seq += 1
            # Ticks 40 s or 2 h apart, so null runs cross several blocks and days.
            rows.append((sym, START + dt.timedelta(seconds=gap * i), seq, p))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, price double")
    got = {r["seq"]: r for r in ema_blocked(df, block_seconds=block).collect()}
    assert len(got) == len(rows)
    for sym, values in (("A", a), ("B", b)):
        seqs = [r[2] for r in rows if r[0] == sym]
        scale = max([abs(v) for v in values if v is not None] or [1.0])
        for span in (12, 26):
            want = ema_values(values, span)
            for s, w in zip(seqs, want):
                have = got[s][f"ema_{span}"]
                if w is None:
                    assert have is None
                else:
                    assert abs(have - w) <= 1e-12 * scale
