"""Jobs that look back: what past requests would have shown at their time, and
what came of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import series
from candlewick.operators.bars import min_history_gate
from candlewick.operators.forecast import projected_price
from candlewick.operators.indicators import surviving_rows
from candlewick.operators.joins import asof_latest
from candlewick.operators.snapshots import bar_versions, landings, latest_landing, snapshot_bars
from candlewick.plans.coin_jobs import parsed_charts
from candlewick.plans.common import clean_bars, load, materialize
from candlewick.plans.request_jobs import SERIES_KEY, chart_series_bars, crypto_choices, resolved_requests
from candlewick.sources import payloads as pl

VALUES = ("ts", "open", "high", "low", "close", "volume")
SNAPSHOT = ("symbol", "interval", "landed_at")


def _snapshot_key() -> F.Column:
    return F.concat_ws("|", F.lit("bars"), "symbol", "interval", F.unix_micros("landed_at"))


def replayed_requests(spark: SparkSession, data_dir: str, charts: DataFrame) -> DataFrame:
    """Every request with enough history at its time: ``horizon``, ``interval``
    (NULL for coins) and ts, last price, change, trend and advice as known then."""
    resolved = materialize(resolved_requests(spark, data_dir))
    versions = materialize(bar_versions(load(spark, data_dir, "vendor_bars")))
    landed = materialize(landings(versions))
    tickers = resolved.filter(F.col("source") == "vendor_bars").withColumn("interval", F.col("bar_size"))
    tickers = materialize(latest_landing(tickers, landed, "requested_at").filter(F.col("landed_at").isNotNull()))
    asked = tickers.select(*SNAPSHOT).distinct().join(landed, list(SNAPSHOT))
    bars = snapshot_bars(versions, asked).select(_snapshot_key().alias("series"), *VALUES)

    coins = materialize(crypto_choices(resolved, charts).filter(F.col("used_payload").isNotNull() & F.col("reason").isNull()))
    chart_bars = chart_series_bars(charts, coins.select(F.col("used_payload").alias("payload_id")).distinct())
    known = min_history_gate(bars.unionByName(chart_bars), SERIES_KEY)
    summary = series.series_summary(surviving_rows(known, SERIES_KEY), SERIES_KEY)

    columns = ("request_id", "symbol", "horizon", "interval", "series")
    requests = tickers.withColumn("series", _snapshot_key()).select(*columns).unionByName(
        coins.withColumn("series", F.concat_ws("|", F.lit("chart"), "used_payload")).withColumn("interval", F.lit(None).cast("string")).select(*columns)
    )
    return requests.join(summary, "series").withColumn("advice", rules.trend_advice(F.col("trend")))


def request_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request, price, change, trend and advice from data that had landed when it was made."""
    replayed = replayed_requests(spark, data_dir, parsed_charts(spark, data_dir))
    return replayed.select("request_id", "symbol", "ts", "last_price", "change_pct", "trend", "advice")


def first_price_after(questions: DataFrame, prices: DataFrame, keys: list[str], due: str, out: str) -> DataFrame:
    """Adds ``out``, the price of the first row of ``prices`` at or after ``due`` (NULL if none).

    It is the latest one at or before that time on a clock that runs backwards."""
    backwards = lambda ts: F.timestamp_micros(-F.unix_micros(ts))
    asked = questions.withColumn("_due", backwards(F.col(due)))
    seen = prices.select(*keys, backwards(F.col("ts")).alias("_ts"), "price")
    return asof_latest(asked, seen, keys, "_due", "_ts", "price", "_ts", out).drop("_due")


def forecast_followup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request with a forecast, the price predicted at its time beside that of the day forecast."""
    charts = parsed_charts(spark, data_dir)
    given = replayed_requests(spark, data_dir, charts).filter(F.col("trend").isNotNull() & F.col("horizon").isNotNull())
    given = materialize(
        given.select(
            "request_id", "symbol", "last_price", "advice",
            F.coalesce("interval", F.lit("coin")).alias("interval"),
            (F.col("ts") + F.make_dt_interval(F.col("horizon"))).alias("due_at"),
            projected_price(F.col("last_price"), F.col("trend"), F.col("horizon")).alias("predicted_price"),
        )
    )
    order = F.struct("fetched_at", "payload_id")
    coins = pl.chart_ticks(charts).groupBy(F.col("coin").alias("symbol"), "ts").agg(F.max_by("price", order).alias("price"))
    bars = clean_bars(spark, data_dir).select("symbol", "interval", "ts", F.col("close").alias("price"))
    prices = bars.unionByName(coins.withColumn("interval", F.lit("coin"))).filter(F.col("price").isNotNull())
    df = first_price_after(given, prices, ["symbol", "interval"], "due_at", "actual_price")
    error = F.try_divide(F.abs(F.col("predicted_price") - F.col("actual_price")), F.col("actual_price")) * 100
    right = F.when(F.col("advice") == "BUY", F.col("actual_price") > F.col("last_price")).when(
        F.col("advice") == "SELL", F.col("actual_price") < F.col("last_price")
    )
    return df.select(
        "request_id", "symbol", "due_at", "last_price", "predicted_price", "actual_price",
        error.alias("error_pct"), "advice", right.alias("advice_right"),
    )
