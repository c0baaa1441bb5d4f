"""One random forest per series, each scoring its own latest bar.

This is the single-series setup scaled out: every gated series is fitted on
its own standardized rows and labels (last row included) and nothing is shared
between series, so Spark spreads series over tasks with one grouped pass. A
series is bounded by its lookback, so one group fits in a task.

Only the latest row is scored, and a tree's prediction for a row depends only
on the nodes along that row's path, so each tree grows just that path: at each
node the split is chosen from the node's own bootstrap samples exactly as a
full tree would choose it, and only the child holding the scored row is
followed. The forest has 300 trees of depth at most 10, bootstrap samples,
Gini impurity and 2 of 7 features tried per split (more are drawn only when
the drawn ones are constant in the node); the random stream is seeded per
series from ``seed`` and the tree number, so a series' values do not depend on
other series. The probabilities are the mean over trees of the class shares
(bootstrap-weighted) in the leaf reached by the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick.functions.frames import BAR_SERIES
from candlewick.operators.model import FEATURES, FOREST, LABEL


def _path_forest_fn(keys: list[str], zcols: list[str], trees: int, depth: int, tried: int, seed: int):
    label_col = LABEL

    # Series of equal length share their draws; a few lengths are kept at a time.
    drawn = {}

    def draws(n, m):
        """Per tree, bootstrap counts and then one feature order per level, from the
        tree's own stream; they depend on the number of rows alone."""
        import numpy as np

        if n in drawn:
            return drawn[n]
        if len(drawn) >= 16:
            drawn.clear()
        counts = np.empty((trees, n))
        perms = np.empty((trees, depth, m), dtype="int64")
        for t in range(trees):
            rng = np.random.default_rng([seed, t])
            counts[t] = np.bincount(rng.integers(0, n, n), minlength=n)
            for level in range(depth):
                perms[t, level] = rng.permutation(m)
        drawn[n] = counts, perms
        return drawn[n]

    def score(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["ts"] = [pdf["ts"].iloc[-1]]
        y = pdf[label_col].to_numpy(dtype="float64")
        if len(np.unique(y)) < 2:
            out["prob_down"] = [None]
            out["prob_up"] = [None]
            return pd.DataFrame(out)
        X = pdf[zcols].to_numpy(dtype="float64")
        q = X[-1]
        n, m = X.shape
        counts, perms = draws(n, m)
        order = np.argsort(X, axis=0, kind="mergesort")
        xs = np.take_along_axis(X, order, axis=0)
        inside = counts > 0
        active = np.ones(trees, dtype=bool)
        for level in range(depth):
            # Work only on trees whose path is still splitting.
            act = np.flatnonzero(active)
            if not act.size:
                break
            ins_a = inside[act]
            w = np.where(ins_a, counts[act], 0.0)
            tot = w.sum(axis=1)
            pos = (w * y).sum(axis=1)
            keep_going = (ins_a.sum(axis=1) >= 2) & (pos > 0) & (pos < tot)
            active[act[~keep_going]] = False
            act, ins_a, w, tot, pos = act[keep_going], ins_a[keep_going], w[keep_going], tot[keep_going], pos[keep_going]
            if not act.size:
                break
            k = len(act)
            rows = np.arange(k)
            # Each tree's own rows in the order of each feature.
            ordered = [ins_a[:, order[:, f]] for f in range(m)]
            varies = np.empty((k, m), dtype=bool)
            for f, ins in enumerate(ordered):
                varies[:, f] = xs[n - 1 - ins[:, ::-1].argmax(axis=1), f] > xs[ins.argmax(axis=1), f]
            order_l = perms[act, level]
            ranked = np.take_along_axis(varies, order_l, axis=1)
            candidate_in_order = ranked & (np.cumsum(ranked, axis=1) <= tried)
            candidate = np.zeros((k, m), dtype=bool)
            np.put_along_axis(candidate, order_l, candidate_in_order, axis=1)
            cost = np.full((k, m), np.inf)
            thr = np.zeros((k, m))
            for f in range(m):
                trying = np.flatnonzero(candidate[:, f])
                if not trying.size:
                    continue
                # Only the node's rows, padded to the largest node by rows of no weight.
                ins = ordered[f][trying]
                size = ins.sum(axis=1)[:, None]
                filled = np.arange(size.max()) < size
                member = np.zeros(filled.shape, dtype="int64")
                member[filled] = order[np.nonzero(ins)[1], f]
                ws = np.where(filled, counts[act[trying][:, None], member], 0.0)
                x = X[member, f]
                cw = np.cumsum(ws, axis=1)[:, :-1]
                cp = np.cumsum(ws * y[member], axis=1)[:, :-1]
                rw = tot[trying, None] - cw
                rp = pos[trying, None] - cp
                with np.errstate(divide="ignore", invalid="ignore"):
                    fl = cp / cw
                    fr = rp / rw
                    c = cw * (1.0 - fl**2 - (1.0 - fl) ** 2) + rw * (1.0 - fr**2 - (1.0 - fr) ** 2)
                c = np.where((x[:, 1:] > x[:, :-1]) & (rw > 0), c, np.inf)
                i = np.argmin(c, axis=1)
                each = np.arange(len(trying))
                cost[trying, f] = c[each, i]
                left, right = x[each, i], x[each, i + 1]
                mid = (left + right) / 2.0
                thr[trying, f] = np.where(mid == right, left, mid)
            in_order = np.take_along_axis(cost, order_l, axis=1)
            in_order = np.where(candidate_in_order, in_order, np.inf)
            pick = np.argmin(in_order, axis=1)
            feat = order_l[rows, pick]
            has_split = np.isfinite(in_order[rows, pick])
            active[act[~has_split]] = False
            t_thr = thr[rows, feat]
            goes_left = q[feat] <= t_thr
            row_left = X[:, feat].T <= t_thr[:, None]
            keep = np.where(goes_left[:, None], row_left, ~row_left)
            split_rows = act[has_split]
            inside[split_rows] = ins_a[has_split] & keep[has_split]
        w = np.where(inside, counts, 0.0)
        share_up = (w * y).sum(axis=1) / w.sum(axis=1)
        prob_up = float(share_up.mean())
        out["prob_down"] = [1.0 - prob_up]
        out["prob_up"] = [prob_up]
        return pd.DataFrame(out)

    return score


def forest_score_per_series(
    z: DataFrame,
    keys: Sequence[str] = BAR_SERIES,
    trees: int = FOREST["numTrees"],
    depth: int = FOREST["maxDepth"],
    tried: int = 2,
    seed: int = FOREST["seed"],
) -> DataFrame:
    """Per series: ``ts`` of its latest row, ``prob_down`` and ``prob_up`` from
    a forest fitted on that series alone (NULL when its labels hold one class)."""
    zcols = [f"z_{c}" for c in FEATURES]
    fields = [z.schema[k] for k in keys] + [
        T.StructField("ts", T.TimestampType()),
        T.StructField("prob_down", T.DoubleType()),
        T.StructField("prob_up", T.DoubleType()),
    ]
    fn = _path_forest_fn(list(keys), zcols, trees, depth, tried, seed)
    # Each group is CPU-heavy but its rows are few, so spread series over a
    # fixed number of tasks (an explicit repartition is never coalesced).
    n = int(z.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = z.select(*keys, "ts", *zcols, LABEL).repartition(n, *keys)
    return rows.groupBy(*keys).applyInPandas(fn, schema=T.StructType(fields))
