"""Correct the stored indicator table after later downloads add or revise bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.indicators import indicator_table
from candlewick.operators.joins import touched_partitions
from candlewick.plans.bar_jobs import UPSERT_CUTOFF
from candlewick.plans.common import BAR_VALUES, INDICATOR_OUTPUT, load
from candlewick.plans.storage import materialize, output_path, spread_by, write_table
from candlewick.sources import vendor

SERIES, KEY = ("symbol", "interval"), ("symbol", "interval", "ts")
VALUES = tuple(c for c in INDICATOR_OUTPUT if c not in KEY)
PARTITIONS = ("interval", "bar_date")
STORED = "symbol string, interval string, ts timestamp, " + ", ".join(f"{c} {'int' if c == 'target' else 'double'}" for c in VALUES) + ", bar_date date"


def write_indicators(rows: DataFrame, path: str) -> None:
    """Write the indicator table partitioned by interval and bar date, replacing it."""
    dated = rows.select(*INDICATOR_OUTPUT).withColumn("bar_date", F.to_date("ts"))
    write_table(spread_by(dated, *PARTITIONS), path, partition_by=PARTITIONS)


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows. Of a deleted one only the key is stored, so that its partition is rewritten too."""
    return spark.read.schema(STORED).parquet(path).filter(F.col("close").isNotNull()).select(*INDICATOR_OUTPUT)


def indicator_corrections(changes: DataFrame, bars: DataFrame, stored: DataFrame) -> DataFrame:
    """What the bars that ``changes`` reports change in ``stored``.

    ``bars`` holds all bars as they are now. Averages run from a series' first
    bar, so affected series are computed whole, but returned only from the bar
    before the earliest change on, whose label may change. ``action`` is
    'write', or 'delete' (without values) for rows that are no longer complete."""
    first = changes.groupBy(*SERIES).agg(F.min("ts").alias("first_ts"))
    affected = materialize(bars.select(*BAR_VALUES).join(first, list(SERIES)))
    before = F.max(F.when(F.col("ts") < F.col("first_ts"), F.col("ts")))
    starts = affected.groupBy(*SERIES).agg(F.coalesce(before, F.min("first_ts")).alias("start"))
    since = lambda rows: rows.join(starts, list(SERIES)).filter(F.col("ts") >= F.col("start"))
    now = materialize(since(indicator_table(affected.drop("first_ts"))).select(*INDICATOR_OUTPUT))
    gone = since(stored).join(now, list(KEY), "left_anti").select(*KEY, F.lit("delete").alias("action"))
    return now.withColumn("action", F.lit("write")).unionByName(gone, allowMissingColumns=True).select(*KEY, "action", *VALUES)


def indicators_upsert(spark: SparkSession, changes: DataFrame, bars: DataFrame, path: str) -> DataFrame:
    """Write the corrections into the indicator table at ``path`` and return them.

    Only the dates they touch are read and rewritten. Without changes nothing is written."""
    corrections = materialize(indicator_corrections(changes, bars, read_indicators(spark, path)))
    if corrections.isEmpty():
        return corrections
    dated = corrections.drop("action").withColumn("bar_date", F.to_date("ts"))
    touched = touched_partitions(spark.read.schema(STORED).parquet(path), dated, *PARTITIONS)
    kept = touched.join(dated.select(*KEY), list(KEY), "left_anti")
    # Materialized before the partitions that the plan reads are rewritten.
    rows = materialize(kept.unionByName(dated))
    spread_by(rows, *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path)
    return corrections


def indicators_upsert_job(spark: SparkSession, data_dir: str, out_root: str | None = None, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Store bars and indicators as of ``cutoff``, merge the later downloads and correct the indicators."""
    raw, cut = load(spark, data_dir, "vendor_bars"), F.to_timestamp(F.lit(cutoff))
    bars_path, path = output_path(spark, "corrected_bars", out_root), output_path(spark, "corrected_indicators", out_root)
    vendor.write_bars(vendor.bars_ingest(raw.filter(F.col("downloaded_at") < cut)), bars_path)
    write_indicators(indicator_table(vendor.read_bars(spark, bars_path).select(*BAR_VALUES)), path)
    changes = vendor.bars_upsert(spark, raw.filter(F.col("downloaded_at") >= cut), bars_path)
    return indicators_upsert(spark, changes, vendor.read_bars(spark, bars_path), path)
