"""Extend indicators bar by bar as streamed bars close, without rereading history.

Per series the state is bounded: the last 29 closes (enough for every rolling
window up to 30 bars), the last bar time, the three running
exponential averages (12, 26 and the span-9 signal of MACD) and their pending
null runs. Each micro-batch's new bars of a series are sorted, bars at or
before the last one seen are ignored, and the indicators of the new bars are
computed from the state plus those bars with the batch definitions: plain
14-bar RSI with the 1e-9 epsilon, 7- and 30-bar means, 14-bar sample
deviation, 20-bar Bollinger bands, and EMAs seeded at the first bar. The
indicator table has no label, as that needs the next bar; ``labelled_stream``
holds each bar until that one arrives.

The written table also holds the running averages of price, so that
``preview_indicators`` can extend it over hours that are still open without
touching the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

DEFAULT_TRIGGER = {"processingTime": "300 seconds"}
HISTORY = 29
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("ma7", T.DoubleType()),
        T.StructField("ma30", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("macd", T.DoubleType()),
        T.StructField("macd_signal", T.DoubleType()),
        T.StructField("bb_upper", T.DoubleType()),
        T.StructField("bb_lower", T.DoubleType()),
    ]
)
AVERAGES = ("ema_12", "ema_26")
STORED_SCHEMA = T.StructType(OUTPUT_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in AVERAGES])
STATE_SCHEMA = T.StructType(
    [
        T.StructField("closes", T.ArrayType(T.DoubleType())),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("e12", T.DoubleType()),
        T.StructField("e26", T.DoubleType()),
        T.StructField("esig", T.DoubleType()),
        T.StructField("k_close", T.LongType()),
        T.StructField("k_macd", T.LongType()),
    ]
)
# A bar as the model needs it: its indicators, its volume and, once the next bar is known, its label.
LABELLED_SCHEMA = T.StructType(OUTPUT_SCHEMA.fields + [T.StructField("volume", T.DoubleType()), T.StructField("target", T.IntegerType())])
HOLDING_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("held", T.ArrayType(T.DoubleType()))])


def _extender(history: int = HISTORY):
    """A function from a series' state (None before its first bar) and its new
    bars in time order to their indicators and the next state. It is
    self-contained: workers need numpy and pandas only."""

    def extend(symbol, carried, new):
        import numpy as np
        import pandas as pd

        if carried is None:
            closes, e12, e26, esig, k_close, k_macd = [], np.nan, np.nan, np.nan, 0, 0
        else:
            closes, _, e12, e26, esig, k_close, k_macd = carried
        hist = np.asarray(list(closes or []), dtype="float64")
        x = new["close"].to_numpy(dtype="float64")
        allc = pd.Series(np.concatenate([hist, x]))
        h = len(hist)

        def full(n, fn):
            return fn(allc.rolling(n, min_periods=n)).to_numpy()[h:]

        delta = allc.diff()
        gain = delta.where(delta > 0, 0.0)
        loss = (-delta).where(delta < 0, 0.0)
        cnt = pd.Series(np.ones(len(allc))).rolling(14, min_periods=14).sum()
        ag = gain.rolling(14, min_periods=1).mean().where(cnt == 14)
        al = loss.rolling(14, min_periods=1).mean().where(cnt == 14)
        rsi = (100.0 - 100.0 / (1.0 + ag / (al + 1e-9))).to_numpy()[h:]
        ma7 = full(7, lambda r: r.mean())
        ma30 = full(30, lambda r: r.mean())
        vol = full(14, lambda r: r.std(ddof=1))
        m20 = full(20, lambda r: r.mean())
        s20 = full(20, lambda r: r.std(ddof=1))

        def seeded(values, prev, pending, span):
            if np.isnan(prev):
                seq, skip = values, 0
            else:
                seq = np.concatenate([[prev], np.full(int(pending), np.nan), values])
                skip = 1 + int(pending)
            return pd.Series(seq).ewm(span=span, adjust=False).mean().to_numpy()[skip:]

        def trailing_nulls(values, pending, seen):
            obs = np.flatnonzero(~np.isnan(values))
            if len(obs) == 0:
                return pending + len(values) if seen else 0
            return len(values) - 1 - obs[-1]

        n12 = seeded(x, e12, k_close, 12)
        n26 = seeded(x, e26, k_close, 26)
        macd = n12 - n26
        sig = seeded(macd, esig, k_macd, 9)
        out = pd.DataFrame(
            {
                "symbol": symbol,
                "ts": new["ts"].to_numpy(),
                "close": x,
                "rsi": rsi,
                "ma7": ma7,
                "ma30": ma30,
                "volatility": vol,
                "macd": macd,
                "macd_signal": sig,
                "bb_upper": m20 + 2.0 * s20,
                "bb_lower": m20 - 2.0 * s20,
                "ema_12": n12,
                "ema_26": n26,
            }
        )
        keep = allc.to_numpy()[-history:].tolist()
        return out, (
            keep,
            pd.Timestamp(new["ts"].iloc[-1]).to_pydatetime(),
            float(n12[-1]),
            float(n26[-1]),
            float(sig[-1]),
            int(trailing_nulls(x, k_close, not np.isnan(e12))),
            int(trailing_nulls(macd, k_macd, not np.isnan(esig))),
        )

    return extend


def extend_indicators_fn(history: int = HISTORY):
    """The per-series state function."""
    extend = _extender(history)

    def step(key, batches, state):
        import pandas as pd

        new = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="mergesort")
        carried = state.get if state.exists else None
        if carried is not None:
            new = new[new["ts"] > pd.Timestamp(carried[1])]
        if len(new):
            out, after = extend(key[0], carried, new)
            state.update(after)
            yield out

    return step


def label_fn(history: int = HISTORY):
    """The per-series state function that also gives labels: each bar comes out
    with its label when the next one arrives, and the newest without one."""
    extend = _extender(history)
    values = LABELLED_SCHEMA.names[2:-1]
    carried_fields = len(STATE_SCHEMA)

    def step(key, batches, state):
        import pandas as pd

        new = pd.concat(list(batches), ignore_index=True).sort_values("ts", kind="mergesort")
        carried = state.get if state.exists else None
        if carried is not None:
            new = new[new["ts"] > pd.Timestamp(carried[1])]
        if not len(new):
            return
        rows, after = extend(key[0], carried and carried[:carried_fields], new)
        rows["volume"] = new["volume"].to_numpy(dtype="float64")
        rows = rows[["symbol", "ts", *values]]
        state.update((*after, rows[values].iloc[-1].astype("float64").tolist()))
        if carried is not None:
            held = pd.DataFrame([[key[0], pd.Timestamp(carried[1]), *carried[carried_fields]]], columns=rows.columns)
            rows = pd.concat([held.astype(rows.dtypes), rows], ignore_index=True)
        target = (rows["close"].shift(-1) > rows["close"]).astype("Int32")
        target.iloc[-1] = pd.NA
        yield rows.assign(target=target)

    return step


def labelled_stream(bars: DataFrame) -> DataFrame:
    """Rows of ``LABELLED_SCHEMA`` per symbol, with bounded state. A bar that is
    the newest of its micro-batch comes twice: at once, and later with its label."""
    return bars.select("symbol", "ts", "close", "volume").groupBy("symbol").applyInPandasWithState(
        label_fn(),
        outputStructType=LABELLED_SCHEMA,
        stateStructType=HOLDING_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def model_rows(labelled: DataFrame) -> DataFrame:
    """What ``indicator_table`` keeps of all bars, from the rows that
    ``labelled_stream`` gave so far: complete ones, each symbol's newest bar with label 0."""
    newest = labelled.filter("target is null").groupBy("symbol").agg(F.max_by(F.struct(*LABELLED_SCHEMA.names[1:-1]), "ts").alias("bar"))
    newest = newest.select("symbol", "bar.*", F.lit(0).alias("target"))
    return labelled.filter("target is not null").unionByName(newest).dropna()


def preview_indicators(stored: DataFrame, open_bars: DataFrame) -> DataFrame:
    """Indicators of bars that follow the stored ones, from the last rows that
    the stream wrote for each symbol. A group holds those rows and the open bars."""
    extend, columns = _extender(), OUTPUT_SCHEMA.names

    def continue_series(key, rows):
        rows = rows.sort_values("ts", kind="mergesort")
        old, new = rows[~rows["is_open"]], rows[rows["is_open"]]
        if not len(new):
            return rows.iloc[:0].reindex(columns=columns)
        carried = None
        if len(old):
            end = old.iloc[-1]
            carried = (old["close"].tolist(), end["ts"], end["ema_12"], end["ema_26"], end["macd_signal"], 0, 0)
        return extend(key[0], carried, new)[0][columns]

    needed = ("symbol", "ts", "close", "macd_signal", *AVERAGES)
    latest = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    tail = stored.select(*needed).withColumn("n", F.row_number().over(latest)).filter(F.col("n") <= HISTORY).drop("n")
    rows = tail.withColumn("is_open", F.lit(False)).unionByName(
        open_bars.select("symbol", "ts", "close", F.lit(True).alias("is_open")), allowMissingColumns=True
    )
    return rows.groupBy("symbol").applyInPandas(continue_series, OUTPUT_SCHEMA)


def indicator_stream(bars: DataFrame) -> DataFrame:
    """Indicators extended per symbol with bounded state."""
    return bars.select("symbol", "ts", "close").groupBy("symbol").applyInPandasWithState(
        extend_indicators_fn(),
        outputStructType=STORED_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def start_stream_indicators(
    bars: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the indicator query over a stream of closed bars."""
    trigger = trigger or DEFAULT_TRIGGER
    return (
        indicator_stream(bars)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out_path)
    )
