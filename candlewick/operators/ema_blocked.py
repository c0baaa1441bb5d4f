"""Exponential averages over very long series, computed in bounded pieces.

A tick series (one coin may carry a large share of all ticks) cannot be held
in one task. The EMA recurrence is affine in the carried average, so the
series is cut into time blocks and scanned in three phases:

1. Per block: a summary of how the block maps the incoming state to its
   outgoing one: row and observation counts, leading and trailing null runs,
   the first value ``x1``, the block's own EMA end value when seeded at ``x1``
   and the product ``A`` of the decay factors after it, so that
   ``end(e1) = end(x1) + A * (e1 - x1)``.
2. Over block summaries only (one small row per block): each block's incoming
   state ``(e_in, k_in)``, the average before the block and the null run
   pending at its start. A summary of a run of rows has the same form as a
   block's, so blocks compose into one summary per UTC day, the days of a
   symbol are scanned in order (a few hundred rows a year), and the blocks of
   each day are scanned from that day's incoming state; no scan holds more
   than one day of blocks or one symbol's days.
3. Per block again: the exact recurrence. The block's first value is merged
   with ``e_in``, whose weight follows from the number of nulls between them.

Every phase hash-partitions its rows, sorts within partitions and streams
through them with one pass per Arrow batch (phases 1 and 3 as a grouped EWM
over all blocks in the batch; a group cut by a batch boundary is carried into
the next batch). Memory per task is bounded by the batch plus one block, set by
``block_seconds``.

The result equals the one-pass recursion up to floating-point rounding (well
within 1e-12 of the series' largest price); no tick is dropped or repeated and
series never affect each other.

Null handling matches the bar EMAs: seeded at the first non-null value, a null
repeats the previous average, and after ``k`` nulls the previous average weighs
``(1 - a)^(k + 1)`` against ``a``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.bars import bucket_start
from candlewick.operators.joins import checked_broadcast
from candlewick.plans.storage import materialize

# Target ticks per block when block sizes adapt to each symbol's rate.
DEFAULT_BLOCK_ROWS = 200_000
# Block lengths to choose from, in seconds; each divides a day.
BLOCK_CHOICES = (1, 2, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600, 7200, 14400, 21600, 43200, 86400)
# Symbols whose block lengths may be broadcast: one short row each.
MAX_BROADCAST_SYMBOLS = 1_000_000


def _batch_helpers():
    """Helpers shared by the per-partition passes, built inside the pickled
    closures so Python workers only need numpy and pandas."""

    def _blocks(batches, fn):
        """Feed ``fn`` whole blocks: rows arrive sorted by (symbol, block), and the
        last block of a batch may continue in the next one."""
        import pandas as pd

        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = (pdf["symbol"] == pdf["symbol"].iloc[-1]) & (pdf["block"] == pdf["block"].iloc[-1])
            carry = pdf[last]
            done = pdf[~last]
            if len(done):
                yield fn(done.reset_index(drop=True))
        if carry is not None and len(carry):
            yield fn(carry.reset_index(drop=True))


    def _group_ids(pdf):
        import numpy as np

        new = (pdf["symbol"] != pdf["symbol"].shift()) | (pdf["block"] != pdf["block"].shift())
        return np.cumsum(new.to_numpy()) - 1

    return _blocks, _group_ids


def _summary_fn(spans: Sequence[int], value: str):
    spans = [int(s) for s in spans]
    _blocks, _group_ids = _batch_helpers()

    def summarize(pdf):
        import numpy as np
        import pandas as pd

        gid = _group_ids(pdf)
        x = pdf[value].to_numpy(dtype="float64")
        obs = ~np.isnan(x)
        pos = pdf.groupby(gid).cumcount().to_numpy()
        first_rows = np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])
        out = pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy()[first_rows],
                "block": pdf["block"].to_numpy()[first_rows],
                "n": np.bincount(gid).astype("int64"),
            }
        )
        ngroups = len(out)
        out["nobs"] = np.bincount(gid, weights=obs, minlength=ngroups).astype("int64")
        o = pd.DataFrame({"g": gid[obs], "pos": pos[obs], "x": x[obs]})
        firsts = o.groupby("g").agg(lead=("pos", "min"), lastpos=("pos", "max"), x1=("x", "first"))
        firsts = firsts.reindex(range(ngroups))
        out["lead"] = firsts["lead"].fillna(out["n"]).to_numpy().astype("int64")
        out["trail"] = np.where(
            out["nobs"] > 0, out["n"] - 1 - firsts["lastpos"].fillna(0).to_numpy(), out["n"]
        ).astype("int64")
        out["x1"] = firsts["x1"].to_numpy()
        gaps = o.groupby("g")["pos"].diff().to_numpy() - 1.0
        series = pd.Series(x)
        for s in spans:
            a = 2.0 / (s + 1.0)
            ew = series.groupby(gid).ewm(span=s, adjust=False).mean().to_numpy()
            last_rows = np.r_[first_rows[1:] - 1, len(x) - 1]
            out[f"end_{s}"] = ew[last_rows]
            w = (1.0 - a) ** (gaps + 1.0)
            logc = np.where(np.isnan(gaps), 0.0, np.log(w) - np.log(w + a))
            out[f"a_{s}"] = np.exp(np.bincount(o["g"].to_numpy(), weights=logc, minlength=ngroups))
        return out

    def run(batches):
        yield from _blocks(batches, summarize)

    return run


def _compose_fn(spans: Sequence[int], key: str):
    """Fold consecutive block summaries of each ``(symbol, key)`` into one
    summary of the same form (the summary of a run of rows is closed under
    concatenation). Rows arrive sorted by symbol, ``key`` and block; groups may
    straddle Arrow batches."""
    spans = [int(s) for s in spans]
    numeric = ("n", "nobs", "lead", "trail", "x1", *[f"end_{s}" for s in spans], *[f"a_{s}" for s in spans])

    def combine(acc, cur):
        if cur["nobs"] == 0:
            acc["n"] += cur["n"]
            acc["trail"] += cur["n"]
            if acc["nobs"] == 0:
                acc["lead"] += cur["n"]
            return acc
        if acc["nobs"] == 0:
            cur["n"] += acc["n"]
            cur["lead"] += acc["n"]
            return cur
        for s in spans:
            a = 2.0 / (s + 1.0)
            w = (1.0 - a) ** (acc["trail"] + cur["lead"] + 1.0)
            c, d = w / (w + a), a * cur["x1"] / (w + a)
            acc[f"end_{s}"] = cur[f"end_{s}"] + cur[f"a_{s}"] * (c * acc[f"end_{s}"] + d - cur["x1"])
            acc[f"a_{s}"] = cur[f"a_{s}"] * c * acc[f"a_{s}"]
        acc["n"] += cur["n"]
        acc["nobs"] += cur["nobs"]
        acc["trail"] = cur["trail"]
        return acc

    def run(batches):
        import pandas as pd

        group, acc, out = None, None, []
        for pdf in batches:
            cols = {c: pdf[c].tolist() for c in ("symbol", key, *numeric)}
            for i in range(len(pdf)):
                g = (cols["symbol"][i], cols[key][i])
                cur = {c: cols[c][i] for c in numeric}
                for c in ("n", "nobs", "lead", "trail"):
                    cur[c] = int(cur[c])
                if g != group:
                    if acc is not None:
                        out.append({"symbol": group[0], key: group[1], **acc})
                    group, acc = g, cur
                else:
                    acc = combine(acc, cur)
            if out:
                yield pd.DataFrame(out)
                out = []
        if acc is not None:
            yield pd.DataFrame([{"symbol": group[0], key: group[1], **acc}])

    return run


def _carry_fn(spans: Sequence[int], group_cols: Sequence[str], key: str, seeded: bool):
    """Scan summaries sorted by ``group_cols`` then ``key``, giving each its
    incoming state ``(e_in, k_in)``. Each group starts from the state in its
    ``e0_*``/``k0`` columns when ``seeded``, else from nothing seen yet."""
    spans = [int(s) for s in spans]
    group_cols = list(group_cols)

    def run(batches):
        import math

        import pandas as pd

        group, e, k = None, None, 0
        for pdf in batches:
            cols = {c: pdf[c].tolist() for c in pdf.columns}
            out = {"symbol": cols["symbol"], key: cols[key], "k_in": []}
            for s in spans:
                out[f"e_in_{s}"] = []
            for i in range(len(pdf)):
                g = tuple(cols[c][i] for c in group_cols)
                if g != group:
                    group = g
                    if seeded:
                        e = {s: cols[f"e0_{s}"][i] for s in spans}
                        k = int(cols["k0"][i])
                    else:
                        e = {s: math.nan for s in spans}
                        k = 0
                for s in spans:
                    out[f"e_in_{s}"].append(e[s])
                out["k_in"].append(k)
                if cols["nobs"][i] == 0:
                    k += int(cols["n"][i])
                    continue
                x1 = cols["x1"][i]
                for s in spans:
                    a = 2.0 / (s + 1.0)
                    prev = e[s]
                    if prev is None or math.isnan(prev) or prev == x1:
                        e1 = x1
                    else:
                        w = (1.0 - a) ** (k + int(cols["lead"][i]) + 1.0)
                        e1 = (w * prev + a * x1) / (w + a)
                    e[s] = cols[f"end_{s}"][i] + cols[f"a_{s}"][i] * (e1 - x1)
                k = int(cols["trail"][i])
            yield pd.DataFrame(out)

    return run


def _replay_fn(spans: Sequence[int], value: str):
    spans = [int(s) for s in spans]
    _blocks, _group_ids = _batch_helpers()

    def replay(pdf):
        import numpy as np
        import pandas as pd

        gid = _group_ids(pdf)
        is_state = pdf["_kind"].to_numpy() == 0
        states, rows = pdf[is_state], pdf[~is_state]
        block = gid[~is_state]
        blocks = int(gid[-1]) + 1
        x = rows[value].to_numpy(dtype="float64")
        observed = np.flatnonzero(~np.isnan(x))
        first = observed[np.unique(block[observed], return_index=True)[1]]
        pending = np.zeros(blocks)
        pending[gid[is_state]] = states["k_in"].fillna(0).to_numpy()
        nulls = pending[block[first]] + first - np.searchsorted(block, block[first])
        out = pd.DataFrame(
            {
                "symbol": rows["symbol"].to_numpy(),
                "ts": rows["ts"].to_numpy(),
                "seq": rows["seq"].to_numpy(),
            }
        )
        for s in spans:
            a = 2.0 / (s + 1.0)
            carried = np.full(blocks, np.nan)
            carried[gid[is_state]] = states[f"e_in_{s}"].to_numpy(dtype="float64")
            before, x1 = carried[block[first]], x[first]
            w = (1.0 - a) ** (nulls + 1.0)
            merged = x.copy()
            merged[first] = np.where(np.isnan(before) | (before == x1), x1, (w * before + a * x1) / (w + a))
            ew = pd.Series(merged).groupby(block).ewm(span=s, adjust=False).mean().to_numpy()
            out[f"ema_{s}"] = np.where(np.isnan(ew), carried[block], ew)
        return out

    def run(batches):
        yield from _blocks(batches, replay)

    return run


def adaptive_block_seconds(ticks: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per symbol, the longest block length from ``BLOCK_CHOICES`` with which a
    block holds at most ``block_rows`` ticks at the pace of its busiest hour.

    One small aggregation (partial counts per symbol and hour): a hot symbol or
    one with bursts gets short blocks, a sparse one day-long blocks.
    """
    hourly = ticks.groupBy("symbol", bucket_start(F.col("ts"), 3600).alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    busiest = hourly.groupBy("symbol").agg(F.max("_n").alias("_n"))
    pick = None
    for secs in sorted(BLOCK_CHOICES, reverse=True):
        fits = F.col("_n") * F.lit(secs) <= F.lit(block_rows * 3600)
        pick = (F.when if pick is None else pick.when)(fits, F.lit(secs))
    return busiest.select("symbol", pick.otherwise(F.lit(BLOCK_CHOICES[0])).alias("_block_seconds"))


def ema_blocked(
    ticks: DataFrame,
    spans: Sequence[int] = (12, 26),
    value: str = "price",
    block_seconds: int | None = None,
    partitions: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per tick ``(symbol, ts, seq)``, ``ema_<span>`` of ``value`` ordered by
    ``(ts, seq)`` within each symbol, computed block by block.

    Blocks are ``block_seconds`` long when given; otherwise each symbol's
    block length adapts to its busiest hour so a block holds about
    ``block_rows`` ticks at most. The ticks are read several times, so pass a
    written table rather than a plan that must be computed again.
    """
    spark = ticks.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if block_seconds is None:
        lengths = materialize(adaptive_block_seconds(ticks, block_rows))
        sized = ticks.join(checked_broadcast(lengths, MAX_BROADCAST_SYMBOLS), on="symbol")
        micros = F.col("_block_seconds").cast("long") * F.lit(1_000_000)
        block = F.timestamp_micros(F.floor(F.unix_micros(F.col("ts")) / micros).cast("long") * micros)
    else:
        sized = ticks
        block = bucket_start(F.col("ts"), block_seconds)
    keyed = sized.select(
        "symbol", "ts", "seq", F.col(value).cast("double").alias(value), block.alias("block"),
    )
    summary_fields = [
        T.StructField("symbol", T.StringType()),
        T.StructField("block", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("nobs", T.LongType()),
        T.StructField("lead", T.LongType()),
        T.StructField("trail", T.LongType()),
        T.StructField("x1", T.DoubleType()),
    ]
    for s in spans:
        summary_fields += [
            T.StructField(f"end_{s}", T.DoubleType()),
            T.StructField(f"a_{s}", T.DoubleType()),
        ]
    summaries = (
        keyed.repartition(n, "symbol", "block")
        .sortWithinPartitions("symbol", "block", "ts", "seq")
        .mapInPandas(_summary_fn(spans, value), schema=T.StructType(summary_fields))
    )

    # Carry in two bounded levels: blocks compose into one summary per UTC
    # day; days are scanned per symbol (a few hundred rows a year); then the
    # blocks of each day are scanned from that day's incoming state. Each level
    # is one streaming pass over rows sorted within hash partitions.
    summaries = materialize(summaries.withColumn("day", F.to_date(F.col("block"))))
    day_fields = [T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType())] + summary_fields[2:]
    days = (
        summaries.repartition(n, "symbol", "day")
        .sortWithinPartitions("symbol", "day", "block")
        .mapInPandas(_compose_fn(spans, "day"), schema=T.StructType(day_fields))
    )
    state_tail = [T.StructField("k_in", T.LongType())] + [T.StructField(f"e_in_{s}", T.DoubleType()) for s in spans]
    day_states = (
        days.repartition(n, "symbol")
        .sortWithinPartitions("symbol", "day")
        .mapInPandas(
            _carry_fn(spans, ["symbol"], "day", seeded=False),
            schema=T.StructType([T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType())] + state_tail),
        )
        .select("symbol", "day", *[F.col(f"e_in_{s}").alias(f"e0_{s}") for s in spans], F.col("k_in").alias("k0"))
    )
    states = (
        summaries.join(day_states, on=["symbol", "day"])
        .repartition(n, "symbol", "day")
        .sortWithinPartitions("symbol", "day", "block")
        .mapInPandas(
            _carry_fn(spans, ["symbol", "day"], "block", seeded=True),
            schema=T.StructType([T.StructField("symbol", T.StringType()), T.StructField("block", T.TimestampType())] + state_tail),
        )
    )
    tagged_ticks = keyed.select(
        "symbol", "block", F.lit(1).alias("_kind"), "ts", "seq", value,
        *[F.lit(None).cast("double").alias(f"e_in_{s}") for s in spans],
        F.lit(None).cast("long").alias("k_in"),
    )
    tagged_states = states.select(
        "symbol", "block", F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("double").alias(value),
        *[F.col(f"e_in_{s}") for s in spans], "k_in",
    )
    out_fields = [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ] + [T.StructField(f"ema_{s}", T.DoubleType()) for s in spans]
    return (
        tagged_ticks.unionByName(tagged_states)
        .repartition(n, "symbol", "block")
        .sortWithinPartitions("symbol", "block", "_kind", "ts", "seq")
        .mapInPandas(_replay_fn(spans, value), schema=T.StructType(out_fields))
    )
