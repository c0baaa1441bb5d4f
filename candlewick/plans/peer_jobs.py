"""Jobs that compare series with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.peers import closest_peers
from candlewick.plans.bar_jobs import CLEAN_BARS_CTE
from candlewick.plans.common import clean_bars


def closest_peers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and currency pair, the five others whose daily returns move most like its own."""
    return closest_peers(clean_bars(spark, data_dir).filter(F.col("interval") == "1d").select("symbol", "ts", "close"))


# SQL stating what the job returns (DuckDB dialect, landed tables as views under their names).

CLOSEST_PEERS_SQL = (
    "WITH" + CLEAN_BARS_CTE + """,
returns AS (
    SELECT symbol, ts, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS value
    FROM clean_bars WHERE interval = '1d'
),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, round(corr(a.value, b.value), 6) AS correlation, count(*) AS n_common
    FROM returns a JOIN returns b ON a.ts = b.ts AND a.symbol <> b.symbol
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY a.symbol, b.symbol
    HAVING count(*) > 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank, peer, correlation, n_common
FROM pairs
QUALIFY rank <= 5
"""
)
