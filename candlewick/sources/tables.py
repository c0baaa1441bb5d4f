"""Declared schemas of the landed tables and readers that never infer.

Every landed table is one Parquet data set named after the table inside a data
folder. Readers take the folder as an argument; nothing here knows where data
lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SIGNAL_REQUESTS = (
    "request_id bigint, requested_at timestamp, market string, timeframe string, "
    "asset string, horizon int"
)
ASSET_CATALOG = "position int, display_name string, symbol string"
VENDOR_BARS = (
    "symbol string, interval string, Date timestamp, Open double, High double, "
    "Low double, Close double, Volume bigint, downloaded_at timestamp"
)
CHART_PAYLOADS = "payload_id bigint, coin string, days int, fetched_at timestamp, payload string"
QUOTE_PAYLOADS = "payload_id bigint, coin string, fetched_at timestamp, payload string"
TICKS = (
    "symbol string, ts timestamp, seq bigint, price double, volume double, "
    "received_at timestamp"
)

SCHEMAS = {
    "signal_requests": SIGNAL_REQUESTS,
    "asset_catalog": ASSET_CATALOG,
    "vendor_bars": VENDOR_BARS,
    "chart_payloads": CHART_PAYLOADS,
    "quote_payloads": QUOTE_PAYLOADS,
    "ticks": TICKS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
