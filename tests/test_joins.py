"""The bucketed as-of lookup equals a brute-force scan."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from candlewick.operators.joins import asof_latest


def test_asof_latest_matches_scan(spark):
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2025, 1, 1)
    refs = []
    for i in range(60):
        key = ["a", "b", "c"][i % 3]
        # Several refs share a time to exercise the tie breaker.
        t = t0 + dt.timedelta(hours=int(rng.integers(0, 24 * 20)) // 7 * 7)
        refs.append((key, 30 if i % 2 else 90, t, i + 1))
    probes = []
    for j in range(400):
        key = [None, "a", "b", "c", "zzz"][j % 5]
        probes.append((j, key, 30 if j % 3 else 90, t0 + dt.timedelta(minutes=int(rng.integers(-600, 60 * 24 * 30)))))
    r = spark.createDataFrame(refs, "coin string, days int, fetched_at timestamp, payload_id long")
    p = spark.createDataFrame(probes, "request_id long, coin string, days int, requested_at timestamp")
    got = asof_latest(p, r, ["coin", "days"], "requested_at", "fetched_at", "payload_id", "payload_id", "used", bucket_seconds=3600 * 6)
    got = got.toPandas().set_index("request_id")["used"]
    rp = pd.DataFrame(refs, columns=["coin", "days", "t", "id"])
    assert len(got) == len(probes)
    for j, key, days, t in probes:
        c = rp[(rp.coin == key) & (rp.days == days) & (rp.t <= t)].sort_values(["t", "id"])
        want = None if c.empty else int(c.id.iloc[-1])
        have = got.loc[j]
        assert (want is None and pd.isna(have)) or want == have, (j, key, days, t, want, have)
