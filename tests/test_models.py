"""Model checks: probabilities are proper, one-class input gives NULL, a
separable pattern is learned, series do not affect each other, and the board
follows from the probabilities."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import model
from candlewick.operators.forest_per_series import _path_forest_fn, forest_score_per_series
from candlewick.operators.large_forest import LargeForest
from candlewick.plans import model_jobs
from conftest import scale_dir
from helpers import spark_pdf

FEATURES = list(model.FEATURES)


def feature_rows(spark, series_specs):
    """Indicator-like rows: ``series_specs`` maps a symbol to (n, label rule)."""
    rng = np.random.default_rng(7)
    rows = []
    for sym, (n, rule) in series_specs.items():
        for i in range(n):
            x = rng.normal(size=len(FEATURES))
            rows.append((sym, "1d", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), *map(float, x), int(rule(x, i, n))))
    schema = "symbol string, interval string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES) + ", target int"
    return spark.createDataFrame(rows, schema)


def test_pooled_forest_probabilities(spark):
    data_dir = scale_dir("sf0.001")
    got = spark_pdf(model_jobs.forest_score_job(spark, data_dir))
    assert len(got) == len(got.drop_duplicates(["symbol", "interval"]))
    assert np.allclose(got.prob_down + got.prob_up, 1.0)
    assert ((got.prob_up >= 0) & (got.prob_up <= 1)).all()
    again = spark_pdf(model_jobs.forest_score_job(spark, data_dir))
    m = got.merge(again, on=["symbol", "interval"])
    assert np.allclose(m.prob_up_x, m.prob_up_y)


def test_board_follows_probabilities(spark):
    data_dir = scale_dir("sf0.001")
    b = spark_pdf(model_jobs.signal_board_job(spark, data_dir))
    assert np.allclose(b.confidence, np.maximum(b.prob_down, b.prob_up) * 100)
    exp = np.where(b.confidence < 58, "HOLD", np.where(b.prob_up > 0.5, "BUY", "SELL"))
    assert (b.signal.to_numpy() == exp).all()
    d = spark_pdf(model_jobs.advice_disagreement_job(spark, data_dir))
    opp = ((d.signal == "BUY") & (d.advice == "SELL")) | ((d.signal == "SELL") & (d.advice == "BUY"))
    known = d.signal.notna() & d.advice.notna()
    assert (d.conflict[known].astype(bool) == opp[known]).all()
    assert d.conflict[~known].isna().all()


def test_one_class_gives_null(spark):
    rows = feature_rows(spark, {"A": (40, lambda x, i, n: 0)})
    z = model.standardize(model.feature_matrix(rows))
    assert model.forest_fit(z) is None
    got = spark_pdf(model.forest_probabilities(None, model.latest_rows(z)))
    assert got.prob_up.isna().all()
    per = spark_pdf(forest_score_per_series(z))
    assert per.prob_up.isna().all() and per.prob_down.isna().all()


def test_separable_pattern_is_learned(spark):
    def rule(x, i, n):
        return x[0] > 0 if i < n - 1 else 1

    rows = feature_rows(spark, {"A": (200, rule)})
    last = rows.orderBy(F.col("ts").desc()).first()
    z = model.standardize(model.feature_matrix(rows))
    per = spark_pdf(forest_score_per_series(z))
    expected_up = last["close"] > 0
    assert (per.prob_up.iloc[0] > 0.5) == expected_up
    pooled = spark_pdf(model.forest_probabilities(model.forest_fit(z, numTrees=50), model.latest_rows(z)))
    assert (pooled.prob_up.iloc[0] > 0.5) == expected_up


def test_per_series_forest_isolation(spark):
    def rule(x, i, n):
        return x[1] + 0.3 * x[2] > 0

    both = feature_rows(spark, {"A": (120, rule), "B": (90, rule)})
    z_both = model.standardize(model.feature_matrix(both))
    z_a = z_both.filter("symbol = 'A'")
    a_alone = spark_pdf(forest_score_per_series(z_a))
    a_mixed = spark_pdf(forest_score_per_series(z_both)).query("symbol == 'A'")
    assert a_alone.prob_up.iloc[0] == pytest.approx(a_mixed.prob_up.iloc[0], abs=1e-12)
    assert np.allclose(a_mixed.prob_up + a_mixed.prob_down, 1.0)


def test_forest_fit_summary(spark):
    data_dir = scale_dir("sf0.001")
    got = spark_pdf(model_jobs.forest_fit_job(spark, data_dir))
    assert got.feature.tolist() == FEATURES
    assert (got.num_trees == 300).all() and (got.max_depth == 10).all()
    assert np.isclose(got.importance.sum(), 1.0)
    assert (got.training_rows > 0).all() and (got.series > 0).all()


def test_request_board_agrees_with_status(spark):
    from candlewick.plans import request_jobs

    data_dir = scale_dir("sf0.01")
    board = spark_pdf(request_jobs.request_signal_board_job(spark, data_dir))
    status = spark_pdf(request_jobs.request_status_job(spark, data_dir))
    m = board.merge(status, on="request_id", suffixes=("", "_s"))
    assert len(m) == len(board) == len(status)
    assert (m.status == m.status_s).all()
    assert ((m.n_bars == m.n_bars_s) | (m.n_bars.isna() & m.n_bars_s.isna())).all()
    ok = m[m.status == "ok"]
    assert ok.last_price.notna().all()
    assert m[m.status != "ok"].signal.isna().all()
    known = ok[ok.prob_up.notna()]
    assert np.allclose(known.prob_up + known.prob_down, 1.0)


def test_large_partitions_are_fitted_in_passes(spark, monkeypatch, out_root):
    """Each pass holds a bounded number of rows times trees, and together they are one forest."""
    assert model.trees_by_pass(300, 390_000, 16) == [300]
    for rows in (4_000_000, 24_000_000):
        trees = model.trees_by_pass(300, rows, model.training_partitions(spark, rows))
        assert sum(trees) == 300 and max(trees) * model.PARTITION_ROWS <= 1.1 * model.PASS_TREE_ROWS

    monkeypatch.setattr(model, "PASS_TREE_ROWS", 100)
    rows = feature_rows(spark, {"A": (150, lambda x, i, n: x[0] > 0), "B": (90, lambda x, i, n: x[0] > 0)})
    z = model.standardize(model.feature_matrix(rows)).cache()
    forest = model.forest_fit(z, numTrees=20)
    assert [part.getNumTrees for part in forest.parts] == [7, 7, 6]
    assert len({part.trees[0].toDebugString.split("\n", 1)[1] for part in forest.parts}) == 3
    assert np.isclose(sum(v for _, v in model.feature_importances(forest)), 1.0)
    got = spark_pdf(model.forest_probabilities(forest, z)).sort_values(["symbol", "ts"])
    labels = spark_pdf(z).sort_values(["symbol", "ts"]).target
    assert np.allclose(got.prob_down + got.prob_up, 1.0)
    assert ((got.prob_up > 0.5).to_numpy() == (labels == 1).to_numpy()).mean() > 0.95
    forest.save(f"{out_root}/passes")
    loaded = model.Forest.load(f"{out_root}/passes", len(forest.parts))
    assert np.array_equal(spark_pdf(model.forest_probabilities(loaded, z)).sort_values(["symbol", "ts"]).prob_up, got.prob_up)


def test_large_tables_get_a_forest_without_state_per_row(spark, monkeypatch, out_root):
    """It learns the labels, agrees with MLlib's forest, repeats itself and is saved whole."""
    rows = feature_rows(spark, {"A": (900, lambda x, i, n: x[0] + x[3] > 0), "B": (700, lambda x, i, n: x[0] + x[3] > 0)})
    z = model.standardize(model.feature_matrix(rows)).cache()
    by_mllib = spark_pdf(model.forest_probabilities(model.forest_fit(z, numTrees=40), z)).sort_values(["symbol", "ts"])
    monkeypatch.setattr(model, "LARGE_FIT_ROWS", 1000)
    forest = model.forest_fit(z, numTrees=40)
    assert isinstance(forest.parts[0], LargeForest) and forest.parts[0].getNumTrees == 40
    got = spark_pdf(model.forest_probabilities(forest, z)).sort_values(["symbol", "ts"])
    labels = spark_pdf(z).sort_values(["symbol", "ts"]).target.to_numpy()
    assert len(got) == 1600 and np.allclose(got.prob_down + got.prob_up, 1.0)
    assert ((got.prob_up > 0.5).to_numpy() == (labels == 1)).mean() > 0.97
    assert np.abs(got.prob_up.to_numpy() - by_mllib.prob_up.to_numpy()).mean() < 0.05
    assert np.isclose(sum(v for _, v in model.feature_importances(forest)), 1.0)
    again = model.forest_fit(z.repartition(5), numTrees=40)
    assert again.toDebugString == forest.toDebugString
    forest.save(f"{out_root}/large")
    loaded = model.Forest.load(f"{out_root}/large", len(forest.parts))
    assert np.array_equal(spark_pdf(model.forest_probabilities(loaded, z)).sort_values(["symbol", "ts"]).prob_up, got.prob_up)


def test_per_series_forest_looks_at_its_nodes_rows_only():
    """A level weighs the rows of each tree's node for the features it tries, not all rows for all features."""
    rng = np.random.default_rng(7)
    n, trees = 1000, 300
    series = pd.DataFrame(rng.normal(size=(n, len(FEATURES))), columns=[f"z_{f}" for f in FEATURES])
    series = series.assign(symbol="A", ts=pd.date_range("2025-01-01", periods=n), target=rng.integers(0, 2, n))
    score = _path_forest_fn(["symbol"], [f"z_{f}" for f in FEATURES], trees, 10, 2, 42)
    score(series.head(40))
    tracemalloc.start()
    up = score(series).prob_up[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert up == float.fromhex("0x1.8e2001dd5e25ep-2")
    assert peak < 100 * n * trees
