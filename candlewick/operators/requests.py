"""User requests: resolve each (market, timeframe, asset, horizon) choice to a
symbol, a data source, a lookback, a bar size and a checked horizon.

Stock and forex tickers are the typed asset upper-cased (no trimming), with a
fixed default when unset. Coins are looked up by exact display name in the
asset catalog, a NULL asset meaning the catalog's first coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.joins import checked_broadcast

# Default tickers when a stock or forex request leaves the asset unset.
DEFAULT_TICKER = {"stock": "BBCA.JK", "forex": "USDIDR=X"}
# (market, timeframe) -> (source, lookback, bar size). Coin bars are used as
# delivered, so their bar size is NULL and H1 equals H4.
TIMEFRAMES = {
    ("stock", "Daily"): ("vendor_bars", "1y", "1d"),
    ("stock", "H1"): ("vendor_bars", "1mo", "1h"),
    ("stock", "H4"): ("vendor_bars", "3mo", "4h"),
    ("forex", "Daily"): ("vendor_bars", "1y", "1d"),
    ("forex", "H1"): ("vendor_bars", "1mo", "1h"),
    ("forex", "H4"): ("vendor_bars", "3mo", "4h"),
    ("crypto", "Daily"): ("chart_payloads", "90d", None),
    ("crypto", "H1"): ("chart_payloads", "30d", None),
    ("crypto", "H4"): ("chart_payloads", "30d", None),
}
# Chart history (days) fetched per crypto timeframe, and for any other one.
CHART_DAYS, OTHER_CHART_DAYS = {"Daily": 90}, 30
DEFAULT_HORIZON = 3
HORIZON_RANGE = (1, 7)
CATALOG_MAX_ROWS = 100_000

TICKER_MARKETS = ("stock", "forex")


def symbol_normalize(requests: DataFrame) -> DataFrame:
    """Stock and forex requests with ``symbol``: the asset upper-cased by
    Unicode rules, untrimmed, or the market's default ticker when unset."""
    default = F.when(F.col("market") == "stock", F.lit(DEFAULT_TICKER["stock"])).otherwise(
        F.lit(DEFAULT_TICKER["forex"])
    )
    return requests.filter(F.col("market").isin(*TICKER_MARKETS)).withColumn(
        "symbol", F.coalesce(F.upper(F.col("asset")), default)
    )


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct tickers named by stock or forex requests (NULL assets ignored)."""
    return (
        requests.filter(F.col("market").isin(*TICKER_MARKETS) & F.col("asset").isNotNull())
        .select(F.upper(F.col("asset")).alias("symbol"))
        .distinct()
    )


def _lookup(field: int) -> F.Column:
    expr = None
    for (market, timeframe), values in TIMEFRAMES.items():
        cond = (F.col("market") == market) & (F.col("timeframe") == timeframe)
        val = F.lit(values[field]).cast("string")
        expr = (F.when if expr is None else expr.when)(cond, val)
    return expr


def timeframe_resolve(requests: DataFrame) -> DataFrame:
    """Add ``source``, ``lookback`` and ``bar_size`` from (market, timeframe)."""
    return requests.withColumns(
        {"source": _lookup(0), "lookback": _lookup(1), "bar_size": _lookup(2)}
    )


def asset_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Crypto requests with ``symbol``: the catalog coin whose display name
    equals the asset exactly; a NULL asset means the coin at position 1; an
    unknown name gives NULL.

    An equi-join on ``(asset is null, asset)``: the catalog side carries each
    display name plus one extra row for the NULL asset. The catalog is a small
    dimension table, broadcast only after its size is checked.
    """
    keyed = catalog.select(
        F.lit(False).alias("_unset"), F.col("display_name").alias("_name"), F.col("symbol")
    ).unionByName(
        catalog.filter(F.col("position") == 1).select(
            F.lit(True).alias("_unset"), F.lit("").alias("_name"), F.col("symbol")
        )
    )
    crypto = requests.filter(F.col("market") == "crypto").withColumns(
        {"_unset": F.col("asset").isNull(), "_name": F.coalesce(F.col("asset"), F.lit(""))}
    )
    if "symbol" in crypto.columns:
        crypto = crypto.drop("symbol")
    return crypto.join(
        checked_broadcast(keyed, CATALOG_MAX_ROWS), on=["_unset", "_name"], how="left"
    ).drop("_unset", "_name")


def checked_horizon(horizon: F.Column) -> F.Column:
    """The requested horizon when within 1-7, 3 when unset, NULL when invalid."""
    lo, hi = HORIZON_RANGE
    return (
        F.when(horizon.isNull(), F.lit(DEFAULT_HORIZON))
        .when((horizon >= lo) & (horizon <= hi), horizon)
        .otherwise(F.lit(None).cast("int"))
    )


def request_resolve(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every request with symbol, source, lookback, bar size and checked horizon."""
    tickers = symbol_normalize(requests)
    coins = asset_lookup(requests, catalog)
    resolved = tickers.unionByName(coins.select(*tickers.columns))
    other = requests.filter(~F.col("market").isin(*TICKER_MARKETS, "crypto")).withColumn(
        "symbol", F.lit(None).cast("string")
    )
    resolved = resolved.unionByName(other)
    return timeframe_resolve(resolved).withColumn("horizon", checked_horizon(F.col("horizon")))


def chart_days(timeframe: F.Column) -> F.Column:
    """History length in days fetched for a crypto timeframe."""
    expr = None
    for tf, days in CHART_DAYS.items():
        expr = (F.when if expr is None else expr.when)(timeframe == tf, F.lit(days))
    return expr.otherwise(F.lit(OTHER_CHART_DAYS))
