"""A training corpus from landed documents.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, sources are mixed to their target weights and the texts are encoded
as token ids. Every stage is written as a table and read again, so a lost
executor costs no more than its own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.byte_bpe import encode_texts
from candlewick.llm.jobs import landed, vocabulary
from candlewick.llm.mixing import by_length, mix_sources
from candlewick.llm.ngram_join import ngram_join
from candlewick.llm.secrets import mask_secrets
from candlewick.llm.toxicity import drop_toxic, fit_toxicity
from candlewick.plans.storage import output_path, save_and_reload


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the folder's labels does not find toxic. Null
    and empty texts stay, and repeated rows are judged alike."""
    labels = landed(spark, data_dir, "labels").select("doc_id", "toxic")
    return drop_toxic(docs, fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group sharing 80% of
    their 5-word shingles. Documents without an id all stay."""
    groups = ngram_join(docs)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.filter("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked. Null texts stay null."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it. Documents that share an id are taken equally often."""
    mix = mix_sources(docs, preference=by_length(F.col("text"))).filter("copies > 0")
    copies = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").cast("int").alias("copies"))
    taken = docs.select(F.struct(*docs.columns).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select(F.inline(F.array_repeat("row", F.col("copies"))))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; none for a null or empty text."""
    return encode_texts(docs, vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_copies),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the folder's documents and returns the last one's result."""
    docs = landed(spark, data_dir, "documents")
    folder = output_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_and_reload(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
