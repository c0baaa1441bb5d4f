"""Per-series jobs over the indicator table: summaries, forecasts, screens and
reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import forecast as fc
from candlewick.operators import series, trading
from candlewick.operators.coverage import market_of
from candlewick.operators.model import feature_matrix, standardize
from candlewick.plans.bar_jobs import CLEAN_BARS_CTE
from candlewick.plans.common import board_survivors, whole_indicators, whole_survivors
from candlewick.plans.storage import materialize, output_path, save_and_reload

SERIES = ("symbol", "interval")
TOP_N = 10
CHART_PANELS = (
    ("price", ("open", "high", "low", "close", "ma7", "ma30", "bb_upper", "bb_lower")),
    ("oscillator", ("rsi", "macd", "macd_signal")),
)


def latest_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last surviving indicator row."""
    cols = ("ts", "close", "rsi", "ma7", "ma30", "volatility", "macd", "macd_signal", "bb_upper", "bb_lower", "target")
    return series.latest_row(whole_indicators(spark, data_dir).select(*SERIES, *cols)).select(*SERIES, *cols)


def history_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last 14 surviving closes, rank 1 the latest."""
    df = whole_survivors(spark, data_dir).select(*SERIES, "ts", "close")
    return series.history_tail(df).select(*SERIES, "ts", "close", "rank")


def price_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the last close and its percent change from the close before."""
    df = series.price_change(whole_survivors(spark, data_dir))
    return df.select(*SERIES, "ts", "last_price", "change_pct", "direction")


def recent_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the return from the seventh-last to the last surviving close."""
    return series.recent_trend(whole_survivors(spark, data_dir)).select(*SERIES, "ts", "close", "trend")


def trend_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the trend and its BUY, SELL or WAIT advice."""
    trends = series.recent_trend(whole_survivors(spark, data_dir))
    return trends.select(*SERIES, "trend", rules.trend_advice(F.col("trend")).alias("advice"))


def price_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with a trend, projected price and change for horizons 1 to 7."""
    trends = series.recent_trend(whole_survivors(spark, data_dir))
    return fc.price_projection(trends).select(
        *SERIES, "horizon", "close", "trend", "predicted_price", "predicted_pct"
    )


def forecast_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with a trend, the 3-day projected path."""
    trends = series.recent_trend(whole_survivors(spark, data_dir))
    return fc.forecast_path(trends, fc.DEFAULT_HORIZON).select(
        *SERIES, F.col("step").cast("int").alias("step"), "ts", "price"
    )


def history_with_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 14 closes tagged historical, then the 3-day path tagged
    prediction, for series with a trend.

    One pass over one partitioning: the lag, the descending rank and the
    series' trend (taken from its latest row) are windows on the same key; the
    latest row then also emits the three path points.
    """
    h = fc.DEFAULT_HORIZON
    df = series.with_lags(whole_survivors(spark, data_dir).select(*SERIES, "ts", "close"))
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("ts").desc()))
    df = df.withColumn("_rank", rank)
    own_trend = F.when(F.col("_rank") == 1, F.try_divide(F.col("close") - F.col("_base"), F.col("_base")))
    df = df.withColumn("_trend", F.max(own_trend).over(Window.partitionBy(*SERIES)))
    df = df.filter((F.col("_rank") <= series.TAIL_ROWS) & F.col("_trend").isNotNull())
    predicted = fc.projected_price(F.col("close"), F.col("_trend"), F.lit(h))

    def point(ts, price, kind):
        return F.struct(ts.alias("ts"), price.alias("price"), F.lit(kind).alias("kind"))

    steps = [
        point(
            F.col("ts") + F.make_dt_interval(F.lit(i)),
            F.col("close") + (predicted - F.col("close")) * F.lit(i) / F.lit(h),
            "prediction",
        )
        for i in range(1, h + 1)
    ]
    emitted = F.when(
        F.col("_rank") == 1, F.array(point(F.col("ts"), F.col("close"), "historical"), *steps)
    ).otherwise(F.array(point(F.col("ts"), F.col("close"), "historical")))
    return df.select(*SERIES, F.inline(emitted))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's seven features and the label per indicator row."""
    return feature_matrix(whole_indicators(spark, data_dir))


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features z-scored within each series."""
    z = standardize(feature_matrix(whole_indicators(spark, data_dir)))
    return z.select(*SERIES, "ts", *[c for c in z.columns if c.startswith("z_")])


def stand_in_probabilities(indicators: DataFrame) -> DataFrame:
    """A deterministic stand-in for the forest: the share of up labels."""
    up = F.avg(F.col("target").cast("double"))
    return indicators.groupBy(*SERIES).agg(up.alias("prob_up")).withColumn(
        "prob_down", F.lit(1.0) - F.col("prob_up")
    )


def signal_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and signal from the stand-in probability (share of up labels)."""
    probs = stand_in_probabilities(whole_survivors(spark, data_dir))
    conf = rules.confidence(F.col("prob_down"), F.col("prob_up"))
    return probs.select(*SERIES, "prob_down", "prob_up", conf.alias("confidence")).withColumn(
        "signal", rules.signal(F.col("confidence"), F.col("prob_up"))
    )


def chart_series_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Long export of the two chart panels, written partitioned by panel."""
    ind = whole_indicators(spark, data_dir)
    entries = [(panel, name) for panel, names in CHART_PANELS for name in names]
    pairs = F.array(
        *[
            F.struct(F.lit(p).alias("panel"), F.lit(n).alias("series"), F.col(n).cast("double").alias("value"))
            for p, n in entries
        ]
    )
    long = ind.select(*SERIES, "ts", F.inline(pairs))
    return save_and_reload(long, output_path(spark, "chart_series", out_root), partition_by=("panel",))


def top_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interval, the ten biggest gainers and losers by last change.

    The changes (one row per series) are computed once. Each side has its own
    ranking and filter, so each task keeps only its top rows before the shuffle.
    """
    moves = series.price_change(whole_survivors(spark, data_dir)).filter(F.col("change_pct").isNotNull())
    moves = materialize(moves.select("interval", "symbol", "change_pct"))

    def top(side: str, order: F.Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("interval").orderBy(order, "symbol"))
        ranked = moves.withColumn("rank", rank).filter(F.col("rank") <= TOP_N)
        return ranked.select("interval", F.lit(side).alias("side"), "rank", "symbol", "change_pct")

    return top("gainers", F.desc("change_pct")).unionByName(top("losers", F.asc("change_pct")))


def rsi_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose latest RSI is overbought or oversold."""
    last = series.latest_row(whole_survivors(spark, data_dir).select(*SERIES, "ts", "close", "rsi"))
    zone = rules.rsi_zone(F.col("rsi"))
    return last.withColumn("zone", zone).filter(F.col("zone").isin("overbought", "oversold")).select(
        *SERIES, "ts", "close", "rsi", "zone"
    )


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily series, error and hit rate of the 3-day trend projection."""
    daily = whole_survivors(spark, data_dir).filter(F.col("interval") == "1d")
    return fc.forecast_backtest(daily, keys=("symbol",)).select("symbol", "n", "mae_pct", "hit_rate")


def forecast_report(indicators: DataFrame) -> DataFrame:
    """Trend, 3-day projection and advice per series of an indicator table."""
    trends = series.recent_trend(indicators)
    return fc.forecast_summary(trends).select(
        *SERIES, "ts", "close", "trend", "predicted_price", "predicted_pct", "advice"
    )


def forecast_report_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Trend, 3-day projection and advice per gated series; written as the
    forecast table."""
    report = forecast_report(board_survivors(spark, data_dir))
    return save_and_reload(report, output_path(spark, "forecast", out_root))


def market_advice_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series count and mean trend per market, bar size and advice."""
    report = forecast_report(board_survivors(spark, data_dir))
    return (
        report.withColumn("market", market_of(F.col("symbol")))
        .groupBy("market", "interval", "advice")
        .agg(F.count(F.lit(1)).alias("n_series"), F.avg("trend").alias("avg_trend"))
    )


def metric_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels per forecast series, with the stand-in confidence.

    The up-label share is a whole-series window on the same partitioning as
    the lags, so last price, change, trend and confidence come from one pass.
    """
    ind = board_survivors(spark, data_dir)
    ind = ind.withColumn("_up", F.avg(F.col("target").cast("double")).over(Window.partitionBy(*SERIES)))
    last = series.latest_row(
        series.with_lags(ind).select(*SERIES, "ts", "close", "_prev", "_has_prev", "_base", "_up")
    )
    change = F.when(~F.col("_has_prev"), F.lit(0.0)).otherwise(
        F.try_divide(F.col("close") - F.col("_prev"), F.col("_prev")) * F.lit(100.0)
    )
    trend = F.try_divide(F.col("close") - F.col("_base"), F.col("_base"))
    predicted = fc.projected_price(F.col("close"), trend, F.lit(fc.DEFAULT_HORIZON))
    conf = rules.confidence(F.lit(1.0) - F.col("_up"), F.col("_up"))
    return last.select(
        *SERIES,
        rules.price_label(F.col("close")).alias("price_label"),
        rules.change_label(change).alias("change_label"),
        rules.confidence_label(conf).alias("confidence_label"),
        rules.signed_pct_label(fc.projected_pct(predicted, F.col("close"))).alias("predicted_label"),
    )


def advice_backtest(rows: DataFrame) -> DataFrame:
    """Per series of surviving rows with a trend: number of purchases, percentage
    earned by the trend advice and by buying once and holding."""
    advised = trading.with_trend(rows).withColumn("advice", rules.trend_advice(F.col("trend")))
    return trading.follow_advice(advised).join(trading.hold(rows), list(SERIES)).select(
        *SERIES, "n_buys", "follow_pct", "hold_pct"
    )


def advice_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following the trend advice would have earned, beside buying and holding."""
    return advice_backtest(materialize(whole_survivors(spark, data_dir).select(*SERIES, "ts", "close")))


THRESHOLDS = (0.0025, 0.005, 0.01, 0.02, 0.04)


def advice_tuning(rows: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Per market and bar size, what each trend threshold earned on the earlier
    half of the time, where the best one is ``chosen``, and on the later half."""
    df = trading.with_trend(rows).withColumn("market", market_of(F.col("symbol")))
    group = ("market", "interval")
    ends = df.groupBy(*group).agg(F.min(F.unix_micros("ts")).alias("_a"), F.max(F.unix_micros("ts")).alias("_b"))
    df = df.join(ends, list(group)).withColumn("tests", 2 * F.unix_micros("ts") >= F.col("_a") + F.col("_b"))
    df = df.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    df = df.withColumn("advice", rules.trend_advice(F.col("trend"), F.col("threshold")))
    earned = trading.follow_advice(df, (*group, "symbol", "threshold", "tests"))
    mean = lambda tests: F.avg(F.when(F.col("tests") == tests, F.col("follow_pct")))
    means = earned.groupBy(*group, "threshold").agg(mean(False).alias("choose_pct"), mean(True).alias("test_pct"))
    best = Window.partitionBy(*group).orderBy(F.round("choose_pct", 6).desc_nulls_last(), "threshold")
    chosen = (F.row_number().over(best) == 1) & F.col("choose_pct").isNotNull()
    return means.select(*group, "threshold", "choose_pct", "test_pct", chosen.alias("chosen"))


def advice_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend threshold that would have earned most, per market and bar size."""
    return advice_tuning(whole_survivors(spark, data_dir).select(*SERIES, "ts", "close"))


# SQL stating what the advice backtest returns (DuckDB dialect, landed tables as
# views under their names). A row survives when the 30 closes up to it are known.

ADVICE_BACKTEST_SQL = (
    "WITH" + CLEAN_BARS_CTE + """,
survivors AS (
    SELECT symbol, interval, ts, close
    FROM (
        SELECT *, count(close) OVER (PARTITION BY symbol, interval ORDER BY ts ROWS 29 PRECEDING) AS known
        FROM clean_bars
    )
    WHERE known = 30 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
),
trends AS (
    SELECT *, row_number() OVER w AS n, lead(ts) OVER w IS NULL AS is_last,
           (close - lag(close, 6) OVER w) / nullif(lag(close, 6) OVER w, 0) AS trend
    FROM survivors
    WINDOW w AS (PARTITION BY symbol, interval ORDER BY ts)
),
acts AS (
    SELECT *, CASE WHEN is_last THEN NULL WHEN trend > 0.02 THEN 'BUY' WHEN trend < -0.02 THEN 'SELL' END AS act FROM trends
),
turns AS (
    SELECT *, coalesce(last_value(act IGNORE NULLS) OVER (
                  PARTITION BY symbol, interval ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'SELL') AS before
    FROM acts
),
trades AS (
    SELECT symbol, interval, close AS sold, lag(close) OVER (PARTITION BY symbol, interval ORDER BY ts) AS bought, buys
    FROM (
        SELECT *, coalesce(act = 'BUY', false) AND before = 'SELL' AS buys,
               before = 'BUY' AND (is_last OR coalesce(act = 'SELL', false)) AS sells
        FROM turns
    )
    WHERE buys OR sells
),
earned AS (
    SELECT symbol, interval, count(*) FILTER (NOT buys) AS n_buys,
           CASE WHEN count(*) FILTER (NOT buys AND bought = 0) = 0
                THEN (product(sold / nullif(bought, 0)) FILTER (NOT buys) - 1) * 100 END AS follow_pct
    FROM trades GROUP BY ALL
)
SELECT t.symbol, t.interval, coalesce(any_value(e.n_buys), 0) AS n_buys,
       CASE WHEN any_value(e.n_buys) IS NULL THEN 0.0 ELSE any_value(e.follow_pct) END AS follow_pct,
       (max_by(t.close, t.ts) / nullif(max(t.close) FILTER (t.n = 7), 0) - 1) * 100 AS hold_pct
FROM trends t LEFT JOIN earned e ON e.symbol = t.symbol AND e.interval = t.interval
GROUP BY t.symbol, t.interval HAVING count(*) >= 7
"""
)
