"""Models measured on bars later than those they were fitted on, and saved ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from candlewick.operators import model
from candlewick.plans import model_jobs
from candlewick.plans.common import gated_bars, load
from candlewick.sources.vendor import bars_ingest
from conftest import scale_dir
from helpers import assert_same_rows, spark_pdf

CUT = pd.Timestamp(model_jobs.CUTOFF)
TREES = {"numTrees": 20, "maxDepth": 5}


def plain_split(data_dir):
    """Rows with a known label, marked as training or test rows, of series that have both."""
    gated = bf.gate(bf.lookback(bf.clean_bars(data_dir)))
    table = bf.indicators(gated)
    table[["next_ts", "next_close"]] = table.groupby(["symbol", "interval"])[["ts", "close"]].shift(-1)
    table = table.dropna(subset=[*bf.INDICATOR_COLUMNS, "next_close"])
    table = table[(table.next_ts < CUT) | (table.ts >= CUT)].assign(trains=lambda t: t.next_ts < CUT)
    return table[table.groupby(["symbol", "interval"]).trains.transform("nunique") == 2]


def test_backtest_counts_test_rows(spark):
    data_dir = scale_dir("sf0.01")
    got = spark_pdf(model_jobs.signal_backtest(gated_bars(spark, data_dir), **TREES))
    tests = plain_split(data_dir).query("not trains").groupby(["symbol", "interval"], as_index=False)
    want = tests.agg(n_test=("target", "size"), up_share=("target", "mean"))
    assert len(want) and got.n_signals.sum() > 0
    assert_same_rows(got[["symbol", "interval", "n_test", "up_share"]], want)
    assert (got.n_signals <= got.n_test).all()
    assert (got.hit_rate.isna() == (got.n_signals == 0)).all()
    hits = (got.hit_rate * got.n_signals).dropna()
    assert np.allclose(hits, hits.round())


def test_later_bars_never_change_the_fit(spark, monkeypatch):
    """The closes of all test rows are replaced; what is trained on and the fitted trees stay."""
    fits = []
    fit = model.forest_fit
    monkeypatch.setattr(model, "forest_fit", lambda z, *a, **k: fits.append((spark_pdf(z), fit(z, *a, **k))) or fits[-1][1])
    bars = gated_bars(spark, scale_dir("sf0.01"))
    later = F.col("ts") >= F.to_timestamp(F.lit(model_jobs.CUTOFF))
    for prices in (bars, bars.withColumn("close", F.when(later, F.col("close") * (1 + F.rand(1))).otherwise(F.col("close")))):
        model_jobs.signal_backtest(prices, **TREES).collect()
    assert_same_rows(fits[0][0], fits[1][0])
    trees = [fitted.toDebugString.split("\n", 1)[1] for _, fitted in fits]
    assert trees[0] == trees[1]


def test_hit_rate_is_a_plain_recount(spark, monkeypatch):
    """With probabilities that follow from the close, every signal is known."""
    def by_close(fitted, rows, keys=model.BAR_SERIES):
        up = F.when(F.col("close").cast("long") % 3 == 0, 0.9).when(F.col("close").cast("long") % 3 == 1, 0.1).otherwise(0.5)
        return rows.select(*keys, "ts", (1 - up).alias("prob_down"), up.alias("prob_up"))

    monkeypatch.setattr(model, "forest_probabilities", by_close)
    data_dir = scale_dir("sf0.01")
    got = spark_pdf(model_jobs.signal_backtest(gated_bars(spark, data_dir), **TREES))
    tests = plain_split(data_dir).query("not trains").assign(kind=lambda t: t.close.astype(int) % 3)
    tests["hit"] = np.where(tests.kind == 2, np.nan, (tests.kind == 0) == (tests.target == 1))
    want = tests.groupby(["symbol", "interval"], as_index=False).agg(n_signals=("hit", "count"), hit_rate=("hit", "mean"))
    assert_same_rows(got[["symbol", "interval", "n_signals", "hit_rate"]], want)


def test_saved_model_scores_as_the_fitted_one(spark, out_root):
    data_dir = scale_dir("sf0.01")
    raw = load(spark, data_dir, "vendor_bars")
    cut = F.to_timestamp(F.lit(model_jobs.CUTOFF))
    early, whole = bars_ingest(raw.filter(F.col("downloaded_at") < cut)), bars_ingest(raw)
    path = f"{out_root}/saved_model"
    model_jobs.save_model(early, path, **TREES)
    got = spark_pdf(model_jobs.score_with_saved(whole, path))
    again = spark_pdf(model_jobs.score_with_saved(whole, path))
    assert_same_rows(again, got)

    normal = spark_pdf(early).sort_values(["symbol", "interval", "ts"])
    gated = bf.gate(bf.lookback(normal))
    trained = bf.indicator_table(gated)
    features = list(model.FEATURES)
    rows = []
    for key, g in trained.groupby(["symbol", "interval"]):
        now = spark_pdf(whole.filter((F.col("symbol") == key[0]) & (F.col("interval") == key[1])))
        start = gated[(gated.symbol == key[0]) & (gated.interval == key[1])].ts.min()
        new = bf.indicator_table(now[now.ts >= start]).query("ts > @g.ts.max()")
        sd = g[features].std(ddof=0)
        z = ((new[features] - g[features].mean()) / sd.where(sd > 0)).fillna(0.0)
        rows.append(pd.concat([new[["symbol", "interval", "ts", "close"]], z.add_prefix("z_")], axis=1))
    want = pd.concat(rows)
    assert_same_rows(got[["symbol", "interval", "ts", "close"]], want[["symbol", "interval", "ts", "close"]])

    z = model.standardize(model.feature_matrix(spark.createDataFrame(trained.astype({"target": "int32"}))))
    fitted = model.forest_fit(z, **TREES)
    scores = spark_pdf(model.forest_probabilities(fitted, spark.createDataFrame(want)))
    both = got.merge(scores, on=["symbol", "interval", "ts"])
    # splits lie between values that may differ in their last digits
    assert (np.abs(both.prob_up_x - both.prob_up_y) < 1e-6).mean() > 0.98


def test_a_forest_of_several_passes_is_saved_whole(spark, out_root, monkeypatch):
    monkeypatch.setattr(model, "PASS_TREE_ROWS", 1000)
    fits = []
    fit = model.forest_fit
    monkeypatch.setattr(model, "forest_fit", lambda *a, **k: fits.append(fit(*a, **k)) or fits[-1])
    raw = load(spark, scale_dir("sf0.01"), "vendor_bars")
    early = bars_ingest(raw.filter(F.col("downloaded_at") < F.to_timestamp(F.lit(model_jobs.CUTOFF))))
    path = f"{out_root}/model_of_passes"
    model_jobs.save_model(early, path, **TREES)
    parts = fits[0].parts
    assert len(parts) > 1 and sum(part.getNumTrees for part in parts) == TREES["numTrees"]
    kept = model.Forest.load(f"{path}/forest", spark.read.parquet(f"{path}/about").first().forest_parts)
    trees = [[tree.toDebugString.split("\n", 1)[1] for part in forest.parts for tree in part.trees] for forest in (fits[0], kept)]
    assert trees[0] == trees[1]
    scored = spark_pdf(model_jobs.score_with_saved(bars_ingest(raw), path))
    assert len(scored) and np.allclose(scored.prob_down + scored.prob_up, 1.0)


def test_partitions_follow_the_rows(spark):
    assert model.training_partitions(spark, 1000) == 16
    assert model.training_partitions(spark, 16_000_001) == 81


def test_without_two_labels_there_is_no_forest(spark, out_root):
    days = spark.range(60).selectExpr("'A' AS symbol", "'1d' AS interval", "timestamp_seconds(id * 86400) AS ts", "double(100 - id) AS close")
    bars = days.selectExpr("*", "close AS open", "close AS high", "close AS low", "1.0D AS volume")
    model_jobs.save_model(bars.filter("ts < timestamp_seconds(50 * 86400)"), f"{out_root}/no_model", **TREES)
    scored = spark_pdf(model_jobs.score_with_saved(bars, f"{out_root}/no_model"))
    assert len(scored) == 10 and scored.signal.isna().all()


@pytest.mark.parametrize("volume", ["mean", ""])
def test_unknown_volume_rule(spark, volume):
    from candlewick.operators.bars import bar_volume

    with pytest.raises(ValueError, match="volume"):
        bar_volume(volume, F.col("ts"))
