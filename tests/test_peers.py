"""Closest peers against SQL and against a plain comparison of every pair."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from candlewick.operators.peers import closest_peers
from candlewick.plans.peer_jobs import CLOSEST_PEERS_SQL, closest_peers_job
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_equals_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(spark_pdf(closest_peers_job(spark, folder)), duck(folder, CLOSEST_PEERS_SQL), atol=2e-6)


def plain_peers(closes: dict[str, dict[int, float | None]]) -> list[tuple]:
    returns = {}
    for name, bars in closes.items():
        days = sorted(bars)
        pairs = [(d, bars[p], bars[d]) for p, d in zip(days, days[1:])]
        returns[name] = {d: now / before - 1 for d, before, now in pairs if before and now is not None}
    rows = []
    for name, own in returns.items():
        found = []
        for peer, other in returns.items():
            days = sorted(own.keys() & other.keys())
            a, b = [own[d] for d in days], [other[d] for d in days]
            if peer != name and len(days) > 30 and len(set(a)) > 1 and len(set(b)) > 1:
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 6), peer, len(days)))
        rows += [(name, rank, peer, -c, n) for rank, (c, peer, n) in enumerate(sorted(found)[:5], 1)]
    return rows


def test_odd_series_in_every_block_size(spark):
    """Made-up prices: copies (ties), a rescaled series, one that stands still, one
    that moves only where others have no bar, a steady climb, gaps, zeros and a short one."""
    draw = np.random.default_rng(5)
    walk = lambda: {d: float(c) for d, c in enumerate(100 * np.exp(np.cumsum(draw.normal(0, 0.02, 90))))}
    closes = {f"S{i}": walk() for i in range(6)}
    closes["COPY"] = dict(closes["S1"])
    closes["copy"] = dict(closes["S1"])
    closes["TIMES4"] = {d: 4 * c for d, c in closes["S1"].items()}
    closes["STILL"] = {d: 7.0 for d in range(90)}
    closes["LATE"] = {d: 8.0 if d < 90 else float(d) for d in range(130)}
    closes["DOUBLES"] = {d: 2.0**d if d < 90 else float(d) for d in range(130)}
    closes["GAPS"] = {d: None if d % 9 == 0 else c for d, c in closes["S2"].items()}
    closes["ZEROS"] = {d: 0.0 if d == 40 else c for d, c in closes["S3"].items()}
    closes["SHORT"] = {d: c for d, c in closes["S4"].items() if d < 31}
    closes["ENOUGH"] = {d: c for d, c in closes["S4"].items() if d < 32}
    start = datetime(2025, 1, 1)
    rows = [(name, start + timedelta(days=d), close) for name, bars in closes.items() for d, close in bars.items()]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double").repartition(3)
    expected = pd.DataFrame(plain_peers(closes), columns=["symbol", "rank", "peer", "correlation", "n_common"])
    for block_series in (1_000, 4):
        assert_same_rows(spark_pdf(closest_peers(bars, block_series=block_series)), expected, atol=2e-6)


def test_no_bars(spark):
    assert closest_peers(spark.createDataFrame([], "symbol string, ts timestamp, close double")).count() == 0
