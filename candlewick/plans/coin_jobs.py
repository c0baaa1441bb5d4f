"""Coin jobs over landed vendor payloads: quarantine, chart decoding, quotes,
per-coin history merge and the coin signal board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import model, series
from candlewick.operators.bars import BAR_SECONDS, min_history_gate, resample_ticks, rollup_bars
from candlewick.operators.indicators import indicator_table
from candlewick.operators.joins import checked_broadcast, touched_partitions
from candlewick.plans.common import load, materialize
from candlewick.plans.storage import output_path, read_if_written, save_and_reload, spread_by, write_table
from candlewick.sources import payloads as pl

COIN_KEYS = ("coin", "payload_id")
BOARD_DAYS = 30
CATALOG_MAX_ROWS = 100_000


def parsed_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chart landings parsed once (reason, typed arrays), materialized
    so quarantine, payload choice and decoding share one parse."""
    return materialize(pl.parse_charts(pl.distinct_landings(load(spark, data_dir, "chart_payloads"))).drop("payload"))


def quarantine(
    spark: SparkSession, data_dir: str, out_root: str | None = None, charts: DataFrame | None = None
) -> DataFrame:
    """Classify every landed payload and write the rejected ones, with their
    reason, to the quarantine table. Returns all classified payloads."""
    classified = pl.ingest_quarantine(
        load(spark, data_dir, "chart_payloads"), load(spark, data_dir, "quote_payloads"), charts
    )
    classified = materialize(classified)
    write_table(classified.filter(F.col("reason").isNotNull()), output_path(spark, "quarantine", out_root))
    return classified


def ingest_quarantine_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every distinct landed payload with its rejection reason (NULL when usable)."""
    return quarantine(spark, data_dir, out_root).select("kind", "payload_id", "coin", "reason")


def market_chart_ingest_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Usable chart payloads as one price tick per point; rejects are quarantined."""
    charts = parsed_charts(spark, data_dir)
    quarantine(spark, data_dir, out_root, charts)
    return pl.chart_ticks(charts).select("coin", "payload_id", "seq", "ts", "price", "volume")


def price_volume_align_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart prices paired with volumes by position, raw epoch milliseconds kept."""
    parsed = pl.parse_charts(pl.distinct_landings(load(spark, data_dir, "chart_payloads")))
    return pl.chart_points(parsed).select("payload_id", "seq", "epoch_ms", "price", "volume")


def quote_ingest_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Usable quotes with their four USD figures; written as the quotes table."""
    quarantine(spark, data_dir, out_root)
    quotes = pl.quote_ingest(load(spark, data_dir, "quote_payloads"))
    return save_and_reload(quotes, output_path(spark, "quotes", out_root))


def synthetic_ohlc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """OHLC bars made from each chart payload's price-only series."""
    ticks = pl.market_chart_ingest(load(spark, data_dir, "chart_payloads"))
    return pl.chart_bars(ticks).select("coin", "payload_id", "ts", "open", "high", "low", "close", "volume")


def merge_coin_history(spark: SparkSession, points: DataFrame, path: str, fresh: bool = False) -> DataFrame:
    """Upsert chart points into the per-coin history table at ``path``.

    One row per ``(coin, ts)``: the point of the latest fetch (ties to the
    larger payload_id). Only the ``(coin, point_date)`` partitions the new
    points touch are read and rewritten; merging the same points again leaves
    the table unchanged. ``fresh`` builds the table from ``points`` alone.
    """
    cols = ("coin", "ts", "price", "volume", "payload_id", "fetched_at")
    incoming = points.select(*cols).withColumn("point_date", F.to_date("ts"))
    both = incoming
    if not fresh:
        incoming = materialize(incoming)
        current = read_if_written(spark, path, incoming.schema)
        both = touched_partitions(current, incoming, "coin", "point_date").unionByName(incoming)
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    keep = F.struct(*[F.col(c) for c in ("price", "volume", "payload_id", "fetched_at")])
    merged = (
        both.groupBy("coin", "point_date", "ts")
        .agg(F.max_by(keep, order).alias("_m"))
        .select("coin", "point_date", "ts", "_m.*")
    )
    merged = materialize(merged)
    replaced = "static" if fresh else "dynamic"
    writer = spread_by(merged, "coin", "point_date").write.partitionBy("coin", "point_date")
    writer.mode("overwrite").option("partitionOverwriteMode", replaced).parquet(path)
    return spark.read.schema(merged.schema).parquet(path).select(*merged.columns)


def coin_history_merge_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge every usable chart fetch into the per-coin history table (rejected
    payloads are quarantined and never merged); return the table."""
    charts = parsed_charts(spark, data_dir)
    quarantine(spark, data_dir, out_root, charts)
    points = pl.chart_ticks(charts)
    path = output_path(spark, "coin_history", out_root)
    table = merge_coin_history(spark, points, path, fresh=True)
    return table.select("coin", "ts", "price", "volume", "payload_id")


def coin_bars(history: DataFrame) -> DataFrame:
    """1-hour, 4-hour and daily bars of merged coin prices. A point's volume is
    that of the 24 hours before it, so a bar takes the latest one known."""
    hourly = resample_ticks(history, BAR_SECONDS["1h"], keys=("coin",), order=("ts",), volume="last")
    return rollup_bars(hourly, BAR_SECONDS, keys=("coin",), volume="last")


def coin_bars_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Real bars per coin from its merged chart history, written partitioned by bar size."""
    bars = coin_bars(coin_history_merge_job(spark, data_dir, out_root))
    bars = bars.select("coin", "bar_size", "ts", "open", "high", "low", "close", "volume")
    return save_and_reload(bars, output_path(spark, "coin_bars", out_root), partition_by=("bar_size",))


def latest_chart_per_coin(spark: SparkSession, data_dir: str, charts: DataFrame, days: int = BOARD_DAYS) -> DataFrame:
    """Per catalog coin, its usable chart payload of ``days`` with the latest
    fetch (ties to the larger payload_id)."""
    usable = charts.filter(F.col("reason").isNull() & (F.col("days") == days))
    catalog = load(spark, data_dir, "asset_catalog").select(F.col("symbol").alias("coin"))
    usable = usable.join(checked_broadcast(catalog, CATALOG_MAX_ROWS), on="coin", how="left_semi")
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    return usable.groupBy("coin").agg(F.max_by(F.col("payload_id"), order).alias("payload_id"))


def coin_board(spark: SparkSession, data_dir: str, charts: DataFrame | None = None) -> DataFrame:
    """Per catalog coin, its latest 30-day chart's bars, indicators and forest signal."""
    charts = parsed_charts(spark, data_dir) if charts is None else charts
    chosen = latest_chart_per_coin(spark, data_dir, charts)
    ticks = pl.chart_ticks(charts.join(chosen, on=["coin", "payload_id"], how="left_semi"))
    bars = pl.chart_bars(ticks).select(*COIN_KEYS, "ts", "open", "high", "low", "close", "volume")
    bars = min_history_gate(bars, keys=COIN_KEYS)
    ind = indicator_table(bars, keys=COIN_KEYS)
    z = materialize(model.standardize(model.feature_matrix(ind, COIN_KEYS), COIN_KEYS))
    fitted = model.forest_fit(z, COIN_KEYS)
    probs = model.forest_probabilities(fitted, model.latest_rows(z, COIN_KEYS), COIN_KEYS)
    df = series.price_change(z, COIN_KEYS).join(probs.drop("ts"), on=list(COIN_KEYS), how="left")
    conf = rules.confidence(F.col("prob_down"), F.col("prob_up"))
    return df.withColumn("confidence", conf).withColumn(
        "signal", rules.signal(F.col("confidence"), F.col("prob_up"))
    )


def coin_signal_board_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per catalog coin: bars from its latest 30-day chart, indicators, one
    shared forest and a signal; written as the coin board table."""
    charts = parsed_charts(spark, data_dir)
    quarantine(spark, data_dir, out_root, charts)
    cols = ("coin", "payload_id", "ts", "last_price", "change_pct", "direction", "prob_down", "prob_up", "confidence", "signal")
    board = coin_board(spark, data_dir, charts).select(*cols)
    return save_and_reload(board, output_path(spark, "coin_board", out_root))


# SQL stating what the jobs above return (DuckDB dialect, landed tables as views
# under their names).

_CHART_REASON = """
    CASE WHEN payload IS NULL THEN 'missing'
         WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(payload, '$.prices'), '') <> 'ARRAY'
              OR coalesce(json_type(payload, '$.total_volumes'), '') <> 'ARRAY' THEN 'no_prices'
         WHEN json_array_length(payload, '$.prices') <> json_array_length(payload, '$.total_volumes')
              THEN 'length_mismatch'
    END"""

_QUOTE_ENTRY = "json_extract(payload, '$.\"' || coin || '\"')"

_QUOTE_REASON = """
    CASE WHEN payload IS NULL THEN 'missing'
         WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
         WHEN NOT list_contains(json_keys(payload), coin) THEN 'coin_absent'
         WHEN coalesce(json_type(ENTRY), '') <> 'OBJECT'
              OR NOT list_has_all(json_keys(ENTRY), ['usd', 'usd_market_cap', 'usd_24h_vol', 'usd_24h_change'])
              THEN 'bad_fields'
    END""".replace("ENTRY", _QUOTE_ENTRY)

INGEST_QUARANTINE_SQL = (
    """
SELECT 'chart' AS kind, payload_id, coin,""" + _CHART_REASON + """ AS reason
FROM (SELECT DISTINCT ON (payload_id) * FROM chart_payloads)
UNION ALL
SELECT 'quote' AS kind, payload_id, coin,""" + _QUOTE_REASON + """ AS reason
FROM (SELECT DISTINCT ON (payload_id) * FROM quote_payloads)
"""
)

QUOTE_INGEST_SQL = (
    """
WITH q AS (
    SELECT payload_id, coin, timezone('UTC', fetched_at) AS fetched_at, payload,""" + _QUOTE_REASON + """ AS reason
    FROM (SELECT DISTINCT ON (payload_id) * FROM quote_payloads)
)
SELECT payload_id, coin, fetched_at,
       CAST(json_extract(ENTRY, '$.usd') AS DOUBLE) AS usd,
       CAST(json_extract(ENTRY, '$.usd_market_cap') AS DOUBLE) AS usd_market_cap,
       CAST(json_extract(ENTRY, '$.usd_24h_vol') AS DOUBLE) AS usd_24h_vol,
       CAST(json_extract(ENTRY, '$.usd_24h_change') AS DOUBLE) AS usd_24h_change
FROM q WHERE reason IS NULL
""".replace("ENTRY", _QUOTE_ENTRY)
)
