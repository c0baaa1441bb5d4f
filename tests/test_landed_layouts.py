"""Streams over both layouts of a landed table, and payloads that break the usual form."""

from __future__ import annotations

import tempfile
from candlewick.sources.payloads import market_chart_ingest, parse_charts, parse_quotes


def test_malformed_payloads_get_a_reason(spark):
    """The payloads are deliberately corrupted for the test."""
    good = '{"prices": [[1, 2.5], [2, null]], "total_volumes": [[1, 7], [2, 8]]}'
    bodies = {
        good: None,
        good + " \n": None,
        good + " tail": "bad_json",
        good + " {}": "bad_json",
        good + ", {}": "bad_json",
        '{"prices": [[1]], "total_volumes": [[1, 2]]}': "bad_points",
        '{"prices": [null], "total_volumes": [[1, 2]]}': "bad_points",
        '{"prices": [[1, "a"]], "total_volumes": [[1, 2]]}': "bad_points",
        '{"prices": [[1, 2]], "total_volumes": []}': "length_mismatch",
    }
    df = spark.createDataFrame([(k, "x", b) for k, b in enumerate(bodies)], "payload_id long, coin string, payload string")
    assert [r.reason for r in parse_charts(df).orderBy("payload_id").collect()] == list(bodies.values())
    assert market_chart_ingest(df).count() == 4
    quote = '{"x": {"usd": 1, "usd_market_cap": 2, "usd_24h_vol": 3, "usd_24h_change": 4}}'
    df = spark.createDataFrame([(1, "x", quote), (2, "x", quote + " tail")], "payload_id long, coin string, payload string")
    assert [r.reason for r in parse_quotes(df).orderBy("payload_id").collect()] == [None, "bad_json"]
