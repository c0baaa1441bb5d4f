"""Bars from CSV and JSON-lines files, and corrections of the stored indicator table."""

from __future__ import annotations

import json
import math
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from candlewick.operators.indicators import indicator_table
from candlewick.plans import correction_jobs as cj
from candlewick.plans.common import INDICATOR_OUTPUT, clean_bars
from candlewick.sources.files import FIELDS, import_bars
from conftest import scale_dir
from helpers import assert_same_rows, spark_pdf

STAMP = datetime(2025, 12, 1, 9, 0, 0, 123456)
TEXTS = ["A", "", " a b ", 'say "x", twice', "two\nlines", "two\r\nlines", "\\N", "\\", "Größe,株", "NaN", "null", "#a", "'", '""', "\t"]


def plain_csv(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n') else value


def test_values_survive_both_kinds_of_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/csv")
    os.makedirs(f"{folder}/json")
    numbers = [0.1 + 0.2, 1e300, -5e-324, math.nan, None]
    rows = [(t, "1d", STAMP, numbers[k % 5], 1.0, None, math.nan, [None, 2**62, 0][k % 3], STAMP) for k, t in enumerate(TEXTS)]
    fields = lambda r: [r[0], r[1], r[2].isoformat() + "Z", *(None if v is None else "NaN" if v != v else repr(v) for v in r[3:8]), r[8].isoformat() + "Z"]
    odd = ["A,1d,2025-12-01T00:00:00Z,1", "A,1d,2025-12-01T00:00:00Z,x1,1,1,1,1,2025-12-01T00:00:00Z", ",1d,2025-12-01T00:00:00Z,1,1,1,1,1,2025-12-01T00:00:00Z"]
    with open(f"{folder}/csv/a.csv", "w", newline="") as out:
        out.write("\n".join([",".join(FIELDS), *(",".join(map(plain_csv, fields(r))) for r in rows), *odd]) + "\n")
    with open(f"{folder}/json/a.json", "w") as out:
        for r in rows:
            typed = [*fields(r)[:3], *("NaN" if v is not None and v != v else v for v in r[3:8]), fields(r)[8]]
            out.write(json.dumps({k: v for k, v in zip(FIELDS, typed, strict=True) if v is not None}) + "\n")
        out.write('{"symbol": "A", "interval"\n{"symbol": "A", "interval": "1d", "Date": "soon", "downloaded_at": "2025-12-01"}\n')
    found = import_bars(spark, f"{folder}/csv", f"{folder}/json", f"{folder}/rejected")
    assert dict(found.dtypes) == {**FIELDS}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows * 2))
    reasons = sorted(r.reason for r in spark.read.parquet(f"{folder}/rejected").collect())
    assert reasons == ["bad Date", "bad Open", "malformed", "malformed", "missing symbol"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_corrections_give_the_new_table(spark, tables):
    data_dir, out = scale_dir(tables), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corrections = cj.indicators_upsert_job(spark, data_dir, out_root=out)
    whole = indicator_table(clean_bars(spark, data_dir)).select(*INDICATOR_OUTPUT)
    path = f"{out}/corrected_indicators"
    assert corrections.count() > 0
    assert_same_rows(spark_pdf(cj.read_indicators(spark, path)), spark_pdf(whole))
    none = cj.indicators_upsert(spark, corrections.limit(0), clean_bars(spark, data_dir), path)
    assert none.collect() == []


def test_a_lost_value_deletes_its_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/indicators"
    days = spark.range(45).selectExpr("explode(array('A', 'B')) AS symbol", "'1d' AS interval", "timestamp_seconds(id * 86400) AS ts", "double(100 + id % 7) AS close")
    bars = days.selectExpr("*", "close AS open", "close AS high", "close AS low", "1.0D AS volume")
    cj.write_indicators(indicator_table(bars), out)
    lost = (F.col("symbol") == "A") & (F.col("ts") == F.timestamp_seconds(F.lit(40 * 86400)))
    revised = bars.withColumn("close", F.when(~lost, F.col("close")))
    found = cj.indicators_upsert(spark, revised.filter(lost).select("symbol", "interval", "ts"), revised, out)
    assert sorted((r.symbol, r.ts.day, r.action, r.close is None) for r in found.collect()) == [("A", 9, "write", False), *(("A", d, "delete", True) for d in range(10, 15))]
    assert_same_rows(spark_pdf(cj.read_indicators(spark, out)), spark_pdf(indicator_table(revised).select(*INDICATOR_OUTPUT)))
