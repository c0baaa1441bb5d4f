"""Vendor OHLCV bars: scan, normalize, ingest and merge.

Landed vendor bars repeat bars across overlapping downloads (some copies carry
a revised High, Low and Close; the latest download is the truth), mark missing
bars with NaN prices, and land in download order. The clean ``bars`` table has
one row per ``(symbol, interval, ts)`` from its latest download, lower-case
columns, NaN read as NULL and volume as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.joins import checked_broadcast, touched_partitions
from candlewick.operators.requests import requested_tickers
from candlewick.plans.storage import materialize, spread_by, write_table

BAR_KEY = ("symbol", "interval", "ts")
MAX_BROADCAST_TICKERS = 1_000_000
PRICE_FIELDS = (("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"))
BAR_COLUMNS = (
    "symbol",
    "interval",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "downloaded_at",
)


def _nan_to_null(c: F.Column) -> F.Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def bars_scan(vendor_bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Vendor rows of every stock or forex ticker some request names, unchanged.

    A left-semi join against the distinct requested tickers: a ticker named by
    many requests still returns each vendor row once. The requested set is one
    row per ticker and is broadcast after its size is checked.
    """
    wanted = checked_broadcast(requested_tickers(requests), MAX_BROADCAST_TICKERS)
    return vendor_bars.join(wanted, on="symbol", how="left_semi")


def bars_normalize(vendor_bars: DataFrame) -> DataFrame:
    """Lower-case bar schema; NaN prices become NULL, volume becomes a double.

    One output row per input row: nothing is de-duplicated or sorted.
    """
    cols = [F.col("symbol"), F.col("interval"), F.col("Date").alias("ts")]
    cols += [_nan_to_null(F.col(src)).alias(dst) for src, dst in PRICE_FIELDS]
    cols += [F.col("Volume").cast("double").alias("volume"), F.col("downloaded_at")]
    return vendor_bars.select(*cols)


def latest_download(vendor_bars: DataFrame) -> DataFrame:
    """Keep, per ``(symbol, interval, Date)``, the copy with the latest download.

    ``max_by`` is an aggregate with map-side partial aggregation, so repeated
    downloads collapse before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in ("Open", "High", "Low", "Close", "Volume", "downloaded_at")])
    return (
        vendor_bars.groupBy("symbol", "interval", "Date")
        .agg(F.max_by(payload, F.col("downloaded_at")).alias("_b"))
        .select("symbol", "interval", "Date", "_b.*")
    )


def bars_ingest(vendor_bars: DataFrame) -> DataFrame:
    """The clean bars table: latest copy per bar, normalized."""
    return bars_normalize(latest_download(vendor_bars))


def write_bars(bars: DataFrame, path: str) -> None:
    """Write the bars table partitioned by interval and bar date, replacing it.

    Rows are first brought together by the same columns, so file counts follow
    the size of each date and not the number of tasks.
    """
    dated = bars.withColumn("bar_date", F.to_date("ts"))
    write_table(
        spread_by(dated, "interval", "bar_date"),
        path,
        partition_by=("interval", "bar_date"),
    )


BAR_TABLE_SCHEMA = (
    "symbol string, interval string, ts timestamp, open double, high double, low double, "
    "close double, volume double, downloaded_at timestamp, bar_date date"
)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a bars table with its declared schema."""
    return spark.read.schema(BAR_TABLE_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def _same(a: F.Column, b: F.Column) -> F.Column:
    return a.eqNullSafe(b)


def bars_upsert(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of vendor downloads into the bars table in place.

    Only the ``(interval, bar_date)`` partitions the batch touches are read and
    rewritten (dynamic partition overwrite). Each bar keeps its latest download.
    Returns one row per bar the merge inserted or changed, with ``action``
    ('insert' or 'update'), ``close_before`` and ``close_after``. Merging the same
    batch again finds no change and writes nothing.
    """
    incoming = materialize(bars_ingest(batch).withColumn("bar_date", F.to_date("ts")))
    before = touched_partitions(spark.read.schema(BAR_TABLE_SCHEMA).parquet(table_path), incoming, "interval", "bar_date")

    both = before.unionByName(incoming)
    payload = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "volume", "downloaded_at")])
    merged = (
        both.groupBy("symbol", "interval", "ts", "bar_date")
        .agg(F.max_by(payload, F.col("downloaded_at")).alias("_m"))
        .select("symbol", "interval", "ts", "bar_date", "_m.*")
    )
    old = before.select(
        *BAR_KEY,
        *[F.col(c).alias(f"{c}_before") for c in ("open", "high", "low", "close", "volume", "downloaded_at")],
    )
    unchanged = F.lit(True)
    for c in ("open", "high", "low", "close", "volume"):
        unchanged = unchanged & _same(F.col(c), F.col(f"{c}_before"))
    # A key is new when the left join finds no row from before the merge.
    existed = F.col("_existed")
    joined = merged.join(old.withColumn("_existed", F.lit(True)), on=list(BAR_KEY), how="left")
    joined = joined.withColumns(
        {
            "_report": existed.isNull() | ~unchanged,
            "_rewrite": existed.isNull() | ~(unchanged & _same(F.col("downloaded_at"), F.col("downloaded_at_before"))),
        }
    )
    # Materialize before rewriting the partitions the plan reads from.
    joined = materialize(joined.filter(F.col("_rewrite")))
    changes = joined.filter(F.col("_report")).select(
        *BAR_KEY,
        F.when(existed.isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.col("close_before"),
        F.col("close").alias("close_after"),
    )
    if joined.isEmpty():
        return changes
    # Every bar whose stored copy differs (a later download, even with the same
    # prices) is rewritten with its whole partition; only value changes are reported.
    rewrite = materialize(touched_partitions(merged, joined, "interval", "bar_date"))
    (
        spread_by(rewrite.select(*BAR_COLUMNS, "bar_date"), "interval", "bar_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("interval", "bar_date")
        .parquet(table_path)
    )
    return changes
