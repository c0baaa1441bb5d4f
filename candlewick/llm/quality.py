"""Quality rules whose thresholds follow each language and source.

Documents get counts of words, symbols, repeated lines and repeated word
windows. Two rates vary among good texts too: marks a word and characters a word.
They are summarised by quantile sketches per language and source: counts per
value bucket, which merge by addition, so a language's sketch is the sum of its
sources'. A group's median and the spread below it set how large a rate may be.
Junk has large rates, so it moves neither while it is less than half of a group.
Documents are joined with their group's limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.words import bind, words
from candlewick.operators.joins import checked_broadcast
from candlewick.plans.storage import materialize

#: Sketch buckets for each factor e of a rate: quantiles are off by an eighth of a percent. Lower rates than the least share a bucket.
BUCKETS, LEAST = 400, 0.001
#: The language's quantiles count as much as so many documents of the group's own.
SHARED = 10
#: A limit lies above the median by so many times the distance from the lower decile to the median, or this where all texts are alike.
ABOVE, ALIKE = 9, 0.01
RATES = {"marks": "n_marks", "word length": "word_chars"}


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Window hashes share a long with the window's position, sorted to bring
    equal ones together. What repeats by one hash is looked at again by another,
    so that texts of millions of words are counted right too."""

    def of_positions(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b)

    def of_words(w: Column) -> Column:
        last = F.size(w) - 2
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(last))) - 1
        high = F.bitwise_not(mask)

        def repeated(at: Column, *seed: Column) -> Column:
            packed = F.transform(at, lambda k: F.xxhash64(F.get(w, k.cast("int")), F.get(w, k.cast("int") + 1), F.get(w, k.cast("int") + 2), *seed).bitwiseAND(high).bitwiseOR(k.cast("long")))
            return bind(F.sort_array(packed), twice)

        def twice(s: Column) -> Column:
            same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(high) == 0, F.lit(False))
            found = F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
            return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask)))

        again = bind(repeated(F.sequence(F.lit(0), last - 1)), lambda at: repeated(at, F.lit(1)))
        return F.when(last > 1, bind(again, of_positions)).otherwise(F.lit(0).cast("long"))

    return bind(words, of_words)


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of a text that the rules use; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long"),
    }


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rate_limits(counts: DataFrame) -> DataFrame:
    """``(lang, source, rate, most)``: the largest rate each group allows.

    Documents that fail the base rules do not count. A small group leans on its
    language, the less the more documents it has."""
    rate = F.explode(F.array(*[F.struct(F.lit(k).alias("rate"), (F.col(c) / F.col("n_words")).alias("value")) for k, c in RATES.items()]))
    values = counts.filter("n_words > 0").select("lang", "source", F.when(base_failed(), 0).otherwise(1).alias("counts"), rate.alias("r"))
    bucket = F.round(F.log(F.greatest(F.col("r.value"), F.lit(LEAST))) * BUCKETS).cast("int")
    sketch = values.groupBy("lang", "source", "r.rate", bucket.alias("bucket")).agg(F.sum("counts").alias("count"))
    merged = sketch.groupBy("lang", "rate", "bucket").agg(F.sum("count").alias("count"))

    def quantiles(s: DataFrame, *keys: str) -> DataFrame:
        group = Window.partitionBy(*keys, "rate")
        s = s.withColumn("total", F.sum("count").over(group)).withColumn("below", F.sum("count").over(group.orderBy("bucket")))
        quantile = lambda q: F.exp(F.min(F.when((F.col("count") > 0) & (F.col("below") >= F.col("total") * q), F.col("bucket"))) / BUCKETS)
        return s.groupBy(*keys, "rate").agg(quantile(0.1).alias("low"), quantile(0.5).alias("mid"), F.first("total").alias("total"))

    whole = quantiles(merged, "lang").select(F.col("lang").alias("of"), F.col("rate").alias("for"), F.col("low").alias("usual_low"), F.col("mid").alias("usual_mid"))
    joined = quantiles(sketch, "lang", "source").join(whole, F.col("lang").eqNullSafe(F.col("of")) & (F.col("rate") == F.col("for")))
    blend = lambda own, usual: (F.coalesce(own, F.lit(0.0)) * F.col("total") + usual * SHARED) / (F.col("total") + SHARED)
    mid = blend(F.col("mid"), F.col("usual_mid"))
    spread = blend(F.col("mid") - F.col("low"), F.col("usual_mid") - F.col("usual_low"))
    return joined.select("lang", "source", "rate", (mid + ABOVE * F.greatest(spread, F.lit(ALIKE))).alias("most"))


def quality_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict of every document.

    Returns one row per input row: ``id_col``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words
    in 3-word windows found twice or more), ``base_failed`` (fewer than 50
    words, or more than half of them repeated), ``kept`` and ``failed`` (the
    rates above their group's limit). A null text is empty; null languages
    and sources are groups like others. Repeated rows are judged alike. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    rows = rows.withColumn("words", words(F.col("text")))
    counts = materialize(rows.select("id", "lang", "source", *[c.alias(k) for k, c in text_counts(F.col("text")).items()]))
    limits = rate_limits(counts).groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct("rate", "most"))).alias("most"))
    limits = checked_broadcast(limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "most"), 100_000)
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    over = [F.when(F.col(c) > F.col("most")[k] * F.col("n_words"), k) for k, c in RATES.items()]
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"), F.array_compact(F.array(*over)).alias("failed")
    ).select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed")
