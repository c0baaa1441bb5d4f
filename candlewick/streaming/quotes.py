"""Keep the latest usable quote per coin current as quote payloads land.

Payloads are classified as they arrive; rejected ones go to a quarantine
table (file sink, exactly once) and never touch the quotes. A payload that lands
again is not set aside again: its id is remembered for 30 days of fetch times. Usable ones feed a
streaming aggregation holding, per coin, the quote with the latest
``fetched_at`` (ties to the larger payload_id). Its complete result, one row
per coin, replaces the latest-quotes table on every micro-batch, so replays and
repeated landings change nothing. Both queries are checkpointed; the default
trigger refreshes every 300 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.sources import payloads as pl
from candlewick.sources.tables import QUOTE_PAYLOADS

DEFAULT_TRIGGER = {"processingTime": "300 seconds"}
REMEMBERED = "30 days"
LATEST_COLUMNS = ("coin", "payload_id", "fetched_at", *pl.QUOTE_FIELDS)


def read_quote_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Quote payloads as a file stream with their declared schema."""
    reader = spark.readStream.schema(QUOTE_PAYLOADS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def latest_quote_state(parsed: DataFrame) -> DataFrame:
    """Per coin, the usable quote with the latest fetch."""
    usable = parsed.filter(F.col("reason").isNull()).select("payload_id", "coin", "fetched_at", *pl.QUOTE_FIELDS)
    return pl.latest_quotes(usable)


def start_stream_quotes(
    stream: DataFrame,
    quotes_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the quarantine and latest-quote queries over a payload stream."""
    trigger = trigger or DEFAULT_TRIGGER
    parsed = pl.parse_quotes(stream)
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        F.lit("quote").alias("kind"), "payload_id", "coin", "fetched_at", "reason"
    )
    q1 = (
        rejected.withWatermark("fetched_at", REMEMBERED)
        .dropDuplicatesWithinWatermark(["payload_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .trigger(**trigger)
        .start(quarantine_path)
    )

    def replace_latest(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(quotes_path)

    q2 = (
        latest_quote_state(parsed)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/latest")
        .foreachBatch(replace_latest)
        .trigger(**trigger)
        .start()
    )
    return [q1, q2]
