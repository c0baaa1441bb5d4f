"""Model jobs: one forest over all gated series, the signal board, and the
per-series forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import rules
from candlewick.operators import model, series
from candlewick.operators.forest_per_series import forest_score_per_series
from candlewick.operators.bars import lookback_filter, min_history_gate
from candlewick.operators.indicators import indicator_table
from candlewick.plans.common import BAR_VALUES, board_indicators, board_survivors, clean_bars, gated_bars, load, materialize
from candlewick.plans.series_jobs import forecast_report
from candlewick.plans.storage import output_path, save_and_reload
from candlewick.sources.vendor import bars_ingest

SERIES = ("symbol", "interval")
# The instant that divides what a model may learn from what it is measured on.
CUTOFF = "2025-12-20 00:00:00"
BOARD_COLUMNS = (
    "ts",
    "last_price",
    "change_pct",
    "direction",
    "prob_down",
    "prob_up",
    "confidence",
    "signal",
)


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = board_indicators(spark, data_dir)
    return materialize(model.standardize(model.feature_matrix(ind)))


def forest_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled forest once and describe it: one row per feature with
    its importance, the tree count, depth limit and training size."""
    z = _standardized(spark, data_dir)
    fitted = model.forest_fit(z)
    stats = z.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(*SERIES).alias("s")).first()
    rows = [
        (
            i + 1,
            name,
            imp,
            model.FOREST["numTrees"] if fitted is not None else 0,
            model.FOREST["maxDepth"],
            int(stats["n"]),
            int(stats["s"]),
        )
        for i, (name, imp) in enumerate(model.feature_importances(fitted))
    ]
    schema = (
        "feature_index int, feature string, importance double, num_trees int, max_depth int, "
        "training_rows bigint, series bigint"
    )
    return spark.createDataFrame(rows, schema)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probabilities of each gated series' latest row."""
    z = _standardized(spark, data_dir)
    fitted = model.forest_fit(z)
    return model.forest_probabilities(fitted, model.latest_rows(z))


def forest_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gated series, down and up probabilities from one forest over all series."""
    return scores(spark, data_dir).select(*SERIES, "ts", "prob_down", "prob_up")


def board(summary: DataFrame, probs: DataFrame, keys=SERIES) -> DataFrame:
    """Join per-series price change and probabilities into the signal board."""
    df = summary.join(probs.drop("ts"), on=list(keys), how="left")
    conf = rules.confidence(F.col("prob_down"), F.col("prob_up"))
    return df.withColumn("confidence", conf).withColumn(
        "signal", rules.signal(F.col("confidence"), F.col("prob_up"))
    )


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized rows keep every surviving row's ``ts`` and ``close``,
    so the price change comes from the same materialized table as the fit."""
    z = _standardized(spark, data_dir)
    fitted = model.forest_fit(z)
    probs = model.forest_probabilities(fitted, model.latest_rows(z))
    return board(series.price_change(z), probs).select(*SERIES, *BOARD_COLUMNS)


def signal_board_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per gated series: last price, change, forest confidence and signal;
    written as the board table."""
    return save_and_reload(signal_board(spark, data_dir), output_path(spark, "board", out_root))


def advice_disagreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model signal beside the trend advice, flagging opposite calls."""
    sig = signal_board(spark, data_dir).select(*SERIES, "signal")
    report = forecast_report(board_survivors(spark, data_dir)).select(*SERIES, "advice", "trend")
    df = sig.join(report, on=list(SERIES))
    opposite = ((F.col("signal") == "BUY") & (F.col("advice") == "SELL")) | (
        (F.col("signal") == "SELL") & (F.col("advice") == "BUY")
    )
    conflict = F.when(F.col("signal").isNull() | F.col("advice").isNull(), F.lit(None).cast("boolean")).otherwise(
        opposite
    )
    return df.select(*SERIES, "signal", "advice", "trend", conflict.alias("conflict"))


def forest_score_per_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gated series, probabilities from a forest fitted on that series alone."""
    z = _standardized(spark, data_dir)
    return forest_score_per_series(z).select(*SERIES, "ts", "prob_down", "prob_up")


def split_by_time(indicators: DataFrame, cutoff: F.Column) -> DataFrame:
    """Rows with a known label that serve for training (the next bar comes
    before ``cutoff``) or testing (their own ts does not), marked ``trains``.
    Series that lack either kind are left out."""
    trains = F.when(F.col("next_ts") < cutoff, F.lit(True)).when(F.col("ts") >= cutoff, F.lit(False))
    marked = model.drop_unknown_labels(indicators).withColumn("trains", trains).filter(F.col("trains").isNotNull())
    both = marked.groupBy(*SERIES).agg(F.countDistinct("trains").alias("kinds")).filter(F.col("kinds") == 2)
    return marked.join(both.select(*SERIES), list(SERIES), "left_semi")


def with_signal(probabilities: DataFrame) -> DataFrame:
    """Adds ``confidence`` and ``signal`` to rows with class probabilities."""
    conf = rules.confidence(F.col("prob_down"), F.col("prob_up"))
    return probabilities.withColumn("confidence", conf).withColumn("signal", rules.signal(F.col("confidence"), F.col("prob_up")))


def signal_backtest(bars: DataFrame, cutoff: str = CUTOFF, **forest) -> DataFrame:
    """How often the signals of gated ``bars`` from ``cutoff`` on came true.

    The forest and each series' scaling come from training rows alone, so later
    bars never influence the fit. Per series: ``n_test`` rows, ``up_share`` of
    them that went up, ``n_signals`` that got BUY or SELL and ``hit_rate``, the
    share of those that came true (NULL if none)."""
    rows = split_by_time(indicator_table(model.with_next_bar(bars)), F.to_timestamp(F.lit(cutoff)))
    rows = materialize(rows.select(*SERIES, "ts", *model.FEATURES, model.LABEL, "trains"))
    trained = rows.filter("trains")
    statistics = materialize(model.scaling_statistics(trained))
    fitted = model.forest_fit(materialize(model.scale(trained, statistics)), **forest)
    tested = rows.filter("not trains")
    scores = model.forest_probabilities(fitted, model.scale(tested, statistics))
    scored = with_signal(tested.select(*SERIES, "ts", model.LABEL).join(scores, [*SERIES, "ts"]))
    signals = F.col("signal").isin("BUY", "SELL")
    hit = F.when(signals, ((F.col("signal") == "BUY") == (F.col(model.LABEL) == 1)).cast("double"))
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.col(model.LABEL).cast("double")).alias("up_share"),
        F.count_if(signals).alias("n_signals"),
        F.avg(hit).alias("hit_rate"),
    )


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of the forest's signals on bars later than those it was fitted on."""
    return signal_backtest(gated_bars(spark, data_dir))


def save_model(bars: DataFrame, path: str, **forest) -> None:
    """Fit the forest on the lookback of clean ``bars`` and save it under
    ``path`` with a table of every series' scaling statistics, the start of its
    lookback and its last training row. Without two kinds of labels there is no
    forest, only the table."""
    gated = materialize(min_history_gate(lookback_filter(bars)))
    features = materialize(model.feature_matrix(indicator_table(gated)))
    starts = gated.groupBy(*SERIES).agg(F.min("ts").alias("first_ts"))
    statistics = save_and_reload(model.scaling_statistics(features).join(starts, list(SERIES)), f"{path}/statistics")
    fitted = model.forest_fit(materialize(model.scale(features, statistics)), **forest)
    if fitted is not None:
        fitted.save(f"{path}/forest")
    parts = len(fitted.parts) if fitted is not None else 0
    save_and_reload(bars.sparkSession.createDataFrame([(parts,)], "forest_parts int"), f"{path}/about")


def score_with_saved(bars: DataFrame, path: str) -> DataFrame:
    """Signals of the rows of clean ``bars`` that are later than their series'
    last training row, by the model saved under ``path`` and without a fit."""
    spark = bars.sparkSession
    statistics = spark.read.parquet(f"{path}/statistics")
    parts = spark.read.parquet(f"{path}/about").first().forest_parts
    forest = model.Forest.load(f"{path}/forest", parts) if parts else None
    span = statistics.select(*SERIES, "first_ts", "last_ts")
    known = bars.join(span, list(SERIES)).filter(F.col("ts") >= F.col("first_ts"))
    rows = indicator_table(known).filter(F.col("ts") > F.col("last_ts"))
    rows = materialize(rows.select(*SERIES, "ts", *model.FEATURES))
    scores = model.forest_probabilities(forest, model.scale(rows, statistics.drop("first_ts")))
    return with_signal(rows.select(*SERIES, "ts", "close").join(scores, [*SERIES, "ts"]))


def saved_model_scores_job(
    spark: SparkSession, data_dir: str, out_root: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Fit on what had been downloaded by ``cutoff``, save, load, and score the bars that came later."""
    raw = load(spark, data_dir, "vendor_bars")
    path = output_path(spark, "signal_model", out_root)
    early = raw.filter(F.col("downloaded_at") < F.to_timestamp(F.lit(cutoff)))
    save_model(bars_ingest(early).select(*BAR_VALUES), path)
    scored = score_with_saved(clean_bars(spark, data_dir), path)
    return scored.select(*SERIES, "ts", "close", "prob_down", "prob_up", "confidence", "signal")
