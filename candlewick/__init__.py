"""candlewick: market time-series analytics on Spark.

Turns landed stock, currency and coin market data into OHLCV bars, technical
indicators (RSI, moving averages, volatility, MACD, Bollinger bands), a random
forest signal on next-bar direction and short trend projections, for many
series at once.

Layout:

- ``sources``: declared-schema readers, payload decoding, ingest and merges.
- ``functions``: column expressions (rules, labels, window frames).
- ``operators``: DataFrame-to-DataFrame building blocks (bars, indicators,
  series summaries, forecasts, the forest, request resolution).
- ``plans``: runnable jobs that read landed tables from a folder and return
  (and where the job says so, write) their result.
- ``streaming``: Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
