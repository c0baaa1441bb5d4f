"""Streams equal their batch rule however the input is split into
micro-batches, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from candlewick.operators.indicators import indicator_table
from candlewick.operators.model import FEATURES
from candlewick.sources import payloads as pl
from candlewick.sources.tables import QUOTE_PAYLOADS, TICKS, table_path
from candlewick.streaming import quotes as squotes
from conftest import scale_dir
from helpers import assert_same_rows, spark_pdf

DRAIN = {"availableNow": True}


def split_into_files(spark, data_dir, table, schema, order_col, parts, folder):
    """Write a landed table as ``parts`` files in arrival order (oldest first)."""
    df = spark.read.schema(schema).parquet(table_path(data_dir, table)).toPandas()
    df = df.sort_values(order_col, kind="mergesort").reset_index(drop=True)
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]) and df[c].dt.tz is None:
            df[c] = df[c].dt.tz_localize("UTC")
    chunks = np.array_split(np.arange(len(df)), parts)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(df.iloc[idx], preserve_index=False), path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def drain(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


def test_stream_quotes_equals_batch_across_restart(spark, data_dir):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = split_into_files(spark, data_dir, "quote_payloads", QUOTE_PAYLOADS, "fetched_at", 4, staging)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    for round_ in range(2):
        if round_ == 1:
            for f in files[2:]:
                os.link(f, os.path.join(src, os.path.basename(f)))
        stream = squotes.read_quote_stream(spark, src, max_files=1)
        drain(squotes.start_stream_quotes(stream, f"{out}/latest", f"{out}/quarantine", f"{out}/cp", DRAIN))
    got = spark_pdf(spark.read.parquet(f"{out}/latest").select(*squotes.LATEST_COLUMNS))
    batch = pl.latest_quotes(pl.quote_ingest(spark.read.schema(QUOTE_PAYLOADS).parquet(table_path(data_dir, "quote_payloads"))))
    exp = spark_pdf(batch.select(*squotes.LATEST_COLUMNS))
    assert_same_rows(got, exp)

    # Half of the payloads land once more.
    for f in files[:2]:
        shutil.copy(f, os.path.join(src, "again-" + os.path.basename(f)))
    drain(squotes.start_stream_quotes(squotes.read_quote_stream(spark, src, max_files=1), f"{out}/latest", f"{out}/quarantine", f"{out}/cp", DRAIN))
    aside = spark.read.parquet(f"{out}/quarantine").select("payload_id", "reason")
    landed = pl.parse_quotes(pl.distinct_landings(spark.read.schema(QUOTE_PAYLOADS).parquet(table_path(data_dir, "quote_payloads"))))
    assert_same_rows(spark_pdf(aside), spark_pdf(landed.filter("reason is not null").select("payload_id", "reason")))


def batch_bar_rule(spark, data_dir):
    t = spark.read.schema(TICKS).parquet(table_path(data_dir, "ticks")).toPandas()
    first = t.sort_values("received_at").groupby("seq").head(1)
    on_time = first[(first.received_at - first.ts) <= pd.Timedelta(hours=1)]
    on_time = on_time[on_time.price.notna()].sort_values(["symbol", "ts", "seq"])
    b = on_time.assign(hour=on_time.ts.dt.floor("1h")).groupby(["symbol", "hour"])
    agg = b.agg(open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
                volume=("volume", lambda v: v.sum() if v.notna().any() else np.nan), n_ticks=("price", "size"))
    return agg.reset_index().rename(columns={"hour": "ts"})
