"""Jobs of ``(spark, data_dir)``: each applies one operator, with production
settings, to a whole landed table and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from candlewick.llm.centroids import centroid_clusters
from candlewick.llm.chats import format_chats
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.mixing import by_length, mix_sources
from candlewick.llm.near_vectors import near_vectors
from candlewick.llm.ngram_join import ngram_join
from candlewick.llm.pseudonyms import pseudonymize
from candlewick.llm.quality import quality_rules
from candlewick.llm.secrets import scan_secrets
from candlewick.llm.toxicity import fit_toxicity, score_toxicity
from candlewick.llm.urls import filter_urls

#: Sites and sections that the crawl takes or leaves.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Session setting that holds the key of pseudonyms, and the key of sessions without one.
PSEUDONYM_KEY, TRIAL_KEY = "spark.candlewick.pseudonymKey", "trial"


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table of the folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.read(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings (cosine 0.95 or more), whatever their labels."""
    return near_vectors(landed(spark, data_dir, "embeddings"))


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return ngram_join(landed(spark, data_dir, "documents"), width=3, percent=90)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The other fifth (``held_out``, by a checksum of the id) is left to measure
    accuracy on."""
    documents = landed(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = landed(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(documents, fit_toxicity(documents.select("doc_id", "text").join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "clauses")


def chats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that no other one continues, as chat text."""
    return format_chats(landed(spark, data_dir, "conversations"))


def urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page by its address."""
    return filter_urls(landed(spark, data_dir, "pages"), SITE_RULES)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return scan_secrets(landed(spark, data_dir, "documents"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents with sources weighing 1, 2, 3 in turn, of whole texts rather than fragments."""
    return mix_sources(landed(spark, data_dir, "documents"), weights=(1, 2, 3), preference=by_length(F.col("text")))


def pseudonyms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    return pseudonymize(landed(spark, data_dir, "documents"), spark.conf.get(PSEUDONYM_KEY, TRIAL_KEY))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes that they decode to."""
    words = vocabulary()
    decoded = decode_ids(encode_texts(landed(spark, data_dir, "documents"), words), words)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    return quality_rules(landed(spark, data_dir, "documents"))


def centroid_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all 64-dimensional embeddings, after ten rounds."""
    return centroid_clusters(landed(spark, data_dir, "embeddings"))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return scan_licenses(landed(spark, data_dir, "documents"))
