"""In-place merges are idempotent and equal a rebuild; plans stay JVM-side and
shuffle only where needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators.joins import touched_partitions
from candlewick.plans import bar_jobs, series_jobs
from candlewick.plans.common import load
from candlewick.plans.storage import output_path
from candlewick.sources import vendor
from conftest import scale_dir
from helpers import assert_same_rows, duck, spark_pdf

# Bars that downloads since the cutoff insert or change, by comparing the latest
# copy of each bar before the cutoff with the latest of all.
MERGE_CHANGES_SQL = f"""
WITH clean AS (
    SELECT symbol, interval, timezone('UTC', "Date") AS ts, downloaded_at,
           timezone('UTC', downloaded_at) < TIMESTAMP '{bar_jobs.UPSERT_CUTOFF}' AS early,
           struct_pack(o := nullif("Open", 'nan'), h := nullif("High", 'nan'), l := nullif("Low", 'nan'),
                       c := nullif("Close", 'nan'), v := "Volume") AS bar
    FROM vendor_bars
),
latest AS (
    SELECT symbol, interval, ts, arg_max(bar, downloaded_at) AS bar,
           arg_max(bar, downloaded_at) FILTER (early) AS old, count(*) FILTER (early) AS n_early
    FROM clean GROUP BY symbol, interval, ts
)
SELECT symbol, interval, ts, CASE WHEN n_early = 0 THEN 'insert' ELSE 'update' END AS action,
       old.c AS close_before, bar.c AS close_after
FROM latest WHERE n_early = 0 OR old IS DISTINCT FROM bar
"""


def test_bars_upsert_equals_rebuild_and_is_idempotent(spark, out_root):
    data_dir = scale_dir("odd")
    changes = spark_pdf(bar_jobs.bars_upsert_job(spark, data_dir, out_root=out_root))
    assert_same_rows(changes, duck(data_dir, MERGE_CHANGES_SQL))
    assert set(changes.action) == {"insert", "update"}
    path = output_path(spark, "bars_merged", out_root)
    merged = spark_pdf(vendor.read_bars(spark, path))
    rebuilt = spark_pdf(vendor.bars_ingest(load(spark, data_dir, "vendor_bars")).select(*vendor.BAR_COLUMNS))
    assert_same_rows(merged, rebuilt)
    cut = F.to_timestamp(F.lit(bar_jobs.UPSERT_CUTOFF))
    batch = load(spark, data_dir, "vendor_bars").filter(F.col("downloaded_at") >= cut)
    again = vendor.bars_upsert(spark, batch, path)
    assert again.count() == 0


def explain(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_reads_only_touched_dates(spark, out_root):
    bars = vendor.bars_ingest(load(spark, scale_dir("sf0.001"), "vendor_bars"))
    vendor.write_bars(bars, f"{out_root}/touched")
    table = spark.read.schema(vendor.BAR_TABLE_SCHEMA).parquet(f"{out_root}/touched")
    plan = explain(touched_partitions(table, table.limit(1), "interval", "bar_date"))
    assert "bar_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_each_side_of_top_movers_is_limited_before_the_shuffle(spark):
    plan = explain(series_jobs.top_movers_job(spark, scale_dir("sf0.001")))
    assert plan.count("Partial") == 2 and plan.count("WindowGroupLimit") == 4, plan


def test_indicator_plan_shape(spark):
    data_dir = scale_dir("sf0.001")
    plan = explain(bar_jobs.ema_job(spark, data_dir).select("*"))
    assert "BatchEvalPython" not in plan
    ind = series_jobs.whole_indicators(spark, data_dir) if hasattr(series_jobs, "whole_indicators") else None
    plan = explain(ind)
    assert "BatchEvalPython" not in plan
    # One shuffle for the latest-download aggregate, one for the series windows;
    # the grouped EMA pass reuses the window partitioning.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_scan_prunes_columns(spark):
    data_dir = scale_dir("sf0.001")
    df = series_jobs.recent_trend_job(spark, data_dir)
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "downloaded_at" in formatted
    plan = bar_jobs.rsi_job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" not in plan or "Volume" not in plan.split("ReadSchema")[1].split("\n")[0]
