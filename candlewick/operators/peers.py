"""Series whose returns move together.

Every series is compared with every other one, so the work grows with the
square of their number, but rows don't: series are dealt into blocks, and each
task gets two blocks, compares them by matrix products and keeps the few closest
of each series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.frames import series_window
from candlewick.plans.storage import materialize

PEERS = 5
LEAST_COMMON = 31
BLOCK_SERIES = 1_000
# Times that one matrix holds; longer histories are added up slice by slice.
SLICE_TIMES = 2_048
DECIMALS = 6
PEER_COLUMNS = "symbol string, peer string, correlation double, n_common bigint"


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per symbol, its returns (``close`` over the previous row's, minus 1) by time.

    A row has none if either close is null or the previous one is 0. Symbols that
    can't have a peer, with too few returns or only equal ones, are left out."""
    change = F.try_divide(F.col("close"), F.lag("close").over(series_window(("symbol",)))) - 1
    returns = bars.select("symbol", F.unix_micros("ts").alias("at"), change.alias("value")).filter("symbol is not null and value is not null")
    found = returns.groupBy("symbol").agg(
        F.collect_list("at").alias("at"),
        F.collect_list("value").alias("value"),
        (F.min("value") < F.max("value")).alias("_moves"),
    )
    return found.filter(F.col("_moves") & (F.size("at") >= LEAST_COMMON)).drop("_moves")


def closest_peers(bars: DataFrame, peers: int = PEERS, block_series: int = BLOCK_SERIES) -> DataFrame:
    """Per symbol of ``bars`` (one row per symbol and ``ts``), the ``peers`` others
    with the highest correlation of returns, ties by name.

    Two symbols are compared over the times at which both have a return, 31 at
    least; a pair is left out if either one's returns there are all equal."""
    series = materialize(daily_returns(bars))
    blocks = max(1, -(-series.count() // block_series))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return closest_in_tile(tile, peers)

    near = dealt.select("low", "high", "own", "symbol", "at", "value").groupBy("low", "high").applyInPandas(compare, PEER_COLUMNS)
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= peers)
    return ranked.select("symbol", "rank", "peer", "correlation", "n_common")


def closest_in_tile(tile: pd.DataFrame, peers: int) -> pd.DataFrame:
    """The closest of each series of two blocks in the other one; of one block, in itself."""
    tile = tile.sort_values("symbol")
    first = tile[tile["own"] == tile["low"]]
    second = tile[tile["own"] == tile["high"]]
    alone = tile["low"].iloc[0] == tile["high"].iloc[0]
    if first.empty or second.empty:
        nothing = np.empty((len(first), len(second)))
        return _closest(first["symbol"], second["symbol"], nothing, nothing, peers)
    correlation, common = correlations(first, second)
    if alone:
        # one value for both directions of a pair, and none of a series with itself
        correlation = np.triu(correlation, 1) + np.triu(correlation, 1).T
        np.fill_diagonal(correlation, np.nan)
        return _closest(first["symbol"], second["symbol"], correlation, common, peers)
    return pd.concat(
        [
            _closest(first["symbol"], second["symbol"], correlation, common, peers),
            _closest(second["symbol"], first["symbol"], correlation.T, common.T, peers),
        ]
    )


def correlations(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each two series over their common times, NaN where they
    don't qualify, and the number of these times."""
    shape = (len(first), len(second))
    n, x, y, xx, yy, xy = (np.zeros(shape) for _ in range(6))
    for (a, has_a), (b, has_b) in _slices(first, second):
        n += has_a @ has_b.T
        x += a @ has_b.T
        y += has_a @ b.T
        xx += (a * a) @ has_b.T
        yy += has_a @ (b * b).T
        xy += a @ b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = xx - x * x / n, yy - y * y / n
        result = (xy - x * y / n) / np.sqrt(spread_x * spread_y)
        # Sums lose digits where returns hardly vary beside their level: those pairs are compared one by one.
        unsure = (n >= LEAST_COMMON) & (xx > 0) & (yy > 0) & ~((spread_x > 1e-4 * xx) & (spread_y > 1e-4 * yy))
    result[(n < LEAST_COMMON) | (xx == 0) | (yy == 0)] = np.nan
    for i, j in zip(*np.nonzero(unsure)):
        result[i, j] = pair_correlation(first.iloc[i], second.iloc[j])
    return np.round(np.clip(result, -1, 1), DECIMALS) + 0.0, n


def pair_correlation(one: pd.Series, other: pd.Series) -> float:
    """Correlation of two series over their common times; NaN if either doesn't vary there."""
    _, i, j = np.intersect1d(one["at"], other["at"], assume_unique=True, return_indices=True)
    a, b = np.asarray(one["value"])[i], np.asarray(other["value"])[j]
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def _slices(*blocks: pd.DataFrame) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Per slice of all times, each block's returns and where it has one.

    Returns are taken from their series' median, which changes no correlation and
    makes those of a series that mostly stands still exactly 0."""
    flat = []
    for block in blocks:
        rows = np.repeat(np.arange(len(block)), block["at"].map(len))
        level = np.repeat([np.median(v) for v in block["value"]], block["at"].map(len))
        flat.append((rows, np.concatenate(block["at"].to_list()), np.concatenate(block["value"].to_list()) - level))
    times = np.intersect1d(flat[0][1], flat[1][1])
    for start in range(0, len(times), SLICE_TIMES):
        part = times[start : start + SLICE_TIMES]
        matrices = []
        for block, (rows, at, values) in zip(blocks, flat):
            place = np.minimum(np.searchsorted(part, at), len(part) - 1)
            here = part[place] == at
            value, has = np.zeros((len(block), len(part))), np.zeros((len(block), len(part)))
            value[rows[here], place[here]] = values[here]
            has[rows[here], place[here]] = 1
            matrices.append((value, has))
        yield matrices


def _closest(names: pd.Series, others: pd.Series, correlation: np.ndarray, common: np.ndarray, peers: int) -> pd.DataFrame:
    """The highest correlations of each row; ``others`` are in order, so ties keep it."""
    order = np.argsort(-correlation, axis=1, kind="stable")[:, :peers]
    rows = np.repeat(np.arange(len(names)), order.shape[1])
    found = pd.DataFrame(
        {
            "symbol": names.to_numpy()[rows],
            "peer": others.to_numpy()[order.ravel()],
            "correlation": correlation[rows, order.ravel()],
            "n_common": common[rows, order.ravel()].astype("int64"),
        }
    )
    return found[found["correlation"].notna()]
