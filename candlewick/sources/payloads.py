"""Coin vendor payloads: quarantine, market-chart decoding and quote extraction.

Payloads land as raw JSON text. Each is parsed once into typed columns; a
payload that cannot be used gets exactly one reason and no rows, and never
fails the job.

Chart reasons, first that applies: ``missing`` (NULL body), ``bad_json`` (not a
JSON object), ``no_prices`` (``prices`` or ``total_volumes`` absent or not an
array), ``length_mismatch`` (their lengths differ). Quote reasons: ``missing``,
``bad_json``, ``coin_absent`` (no key equal to the requested coin),
``bad_fields`` (that entry lacks one of the four figures; NULL values are
allowed). Empty chart arrays are usable and give no points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.bars import synthetic_ohlc

QUOTE_FIELDS = ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change")
POINTS = "array<array<double>>"


def distinct_landings(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``: repeated landings are identical copies."""
    return payloads.dropDuplicates(["payload_id"])


def _is_object(payload: F.Column) -> F.Column:
    """The text is one JSON object and nothing else (parsers stop at its end, so it is also read as an array's only element)."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.json_object_keys(payload).isNotNull() & F.coalesce(alone, F.lit(False))


def _are_pairs(points: F.Column) -> F.Column:
    return F.forall(points, lambda p: F.coalesce(F.size(p) == 2, F.lit(False)))


def _json_array(raw: F.Column) -> F.Column:
    """The raw text holds a JSON array (Spark keeps nested JSON as compact text)."""
    return raw.isNotNull() & F.ltrim(raw).startswith("[")


def parse_charts(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` and, for usable payloads, typed ``prices`` and ``volumes``.

    A payload with elements that are no pairs of numbers gets ``bad_points``.
    A usable payload is parsed once, straight into its typed arrays. Only a
    payload whose arrays do not come out typed takes the diagnostic path (is it
    an object, are the fields arrays, do their lengths agree), which parses
    its text again.
    """
    typed = F.from_json(F.col("payload"), f"prices {POINTS}, total_volumes {POINTS}")
    df = payloads.withColumn("_typed", typed).withColumns(
        {"prices": F.col("_typed.prices"), "volumes": F.col("_typed.total_volumes")}
    )
    both_typed = F.col("prices").isNotNull() & F.col("volumes").isNotNull()
    raw = F.from_json(F.col("payload"), "prices string, total_volumes string")
    raw_prices, raw_volumes = raw.getField("prices"), raw.getField("total_volumes")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(~_is_object(F.col("payload")), F.lit("bad_json"))
        .when(both_typed & (F.size("prices") != F.size("volumes")), F.lit("length_mismatch"))
        .when(both_typed & _are_pairs(F.col("prices")) & _are_pairs(F.col("volumes")), F.lit(None).cast("string"))
        .when(~_json_array(raw_prices) | ~_json_array(raw_volumes), F.lit("no_prices"))
        .when(F.json_array_length(raw_prices) != F.json_array_length(raw_volumes), F.lit("length_mismatch"))
        .otherwise(F.lit("bad_points"))
    )
    return df.withColumn("reason", reason).drop("_typed")


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` and, for usable payloads, the four figures as doubles,
    taken from the entry keyed by the row's own coin."""
    body = F.from_json(F.col("payload"), "map<string,string>")
    df = payloads.withColumn("_body", body)
    entry = F.from_json(F.element_at(F.col("_body"), F.col("coin")), "map<string,string>")
    df = df.withColumn("_entry", F.when(F.map_contains_key(F.col("_body"), F.col("coin")), entry))
    has_all = F.lit(True)
    for f in QUOTE_FIELDS:
        has_all = has_all & F.coalesce(F.map_contains_key(F.col("_entry"), F.lit(f)), F.lit(False))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(~_is_object(F.col("payload")) | F.col("_body").isNull(), F.lit("bad_json"))
        .when(~F.map_contains_key(F.col("_body"), F.col("coin")), F.lit("coin_absent"))
        .when(~has_all, F.lit("bad_fields"))
    )
    figures = {f: F.element_at(F.col("_entry"), F.lit(f)).try_cast("double") for f in QUOTE_FIELDS}
    return df.withColumn("reason", reason).withColumns(figures).drop("_body", "_entry")


def ingest_quarantine(
    chart_payloads: DataFrame, quote_payloads: DataFrame, parsed_charts: DataFrame | None = None
) -> DataFrame:
    """One row per distinct ``(kind, payload_id)``: ``kind``, ``payload_id``,
    ``coin`` and ``reason`` (NULL when usable). ``parsed_charts`` reuses an
    earlier ``parse_charts`` of the distinct chart landings."""
    if parsed_charts is None:
        parsed_charts = parse_charts(distinct_landings(chart_payloads))
    charts = parsed_charts.select(
        F.lit("chart").alias("kind"), "payload_id", "coin", "reason"
    )
    quotes = parse_quotes(distinct_landings(quote_payloads)).select(
        F.lit("quote").alias("kind"), "payload_id", "coin", "reason"
    )
    return charts.unionByName(quotes)


def chart_points(parsed: DataFrame) -> DataFrame:
    """Usable parsed charts to one row per position (``seq`` from 1): raw
    ``epoch_ms``, ``price`` and the volume at the same position, whatever the
    volume's own timestamp."""
    usable = parsed.filter(F.col("reason").isNull())
    keep = [c for c in ("coin", "payload_id", "days", "fetched_at") if c in parsed.columns]
    exploded = usable.select(
        *keep,
        F.posexplode(F.arrays_zip(F.col("prices").alias("p"), F.col("volumes").alias("v"))).alias(
            "_pos", "_pt"
        ),
    )
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.element_at(F.col("_pt.p"), 1).cast("long").alias("epoch_ms"),
        F.element_at(F.col("_pt.p"), 2).alias("price"),
        F.element_at(F.col("_pt.v"), 2).alias("volume"),
    )


def chart_ticks(parsed: DataFrame) -> DataFrame:
    """Parsed charts to price ticks: ``coin, payload_id, seq, ts, price, volume``
    (plus ``days`` and ``fetched_at`` when present)."""
    points = chart_points(parsed)
    return points.withColumn("ts", F.timestamp_millis(F.col("epoch_ms"))).drop("epoch_ms")


def market_chart_ingest(chart_payloads: DataFrame) -> DataFrame:
    """Usable chart payloads to price ticks (see ``chart_ticks``)."""
    return chart_ticks(parse_charts(distinct_landings(chart_payloads)))


def quote_ingest(quote_payloads: DataFrame) -> DataFrame:
    """One row per usable quote payload with its four USD figures."""
    parsed = parse_quotes(distinct_landings(quote_payloads)).filter(F.col("reason").isNull())
    return parsed.select("payload_id", "coin", "fetched_at", *QUOTE_FIELDS)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per coin, the quote with the latest ``fetched_at`` (ties: larger payload_id)."""
    cols = [c for c in quotes.columns if c != "coin"]
    order = F.struct(F.col("fetched_at"), F.col("payload_id"))
    return (
        quotes.groupBy("coin")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_q"))
        .select("coin", *[F.col(f"_q.{c}").alias(c) for c in cols])
    )


def chart_bars(chart_ticks: DataFrame) -> DataFrame:
    """Synthetic OHLC bars per chart payload (each payload is its own series)."""
    return synthetic_ohlc(chart_ticks, keys=("payload_id",), order=("seq",))
