"""Corpus jobs over a folder of stored tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.contamination import contamination_report
from tablesmith.llm.mixing import mixing_plan
from tablesmith.llm.near_duplicates import near_duplicate_groups
from tablesmith.llm.neighbour_quality import fit_quality, score_quality
from tablesmith.llm.passages import near_duplicate_passages
from tablesmith.llm.personal_data import fit_spans, personal_data_report
from tablesmith.llm.repeated_text import repeated_text_report
from tablesmith.llm.repetition import repetition_coverage
from tablesmith.llm.sentencepieces import decode_ids, encode_texts
from tablesmith.llm.shards import assign_shards
from tablesmith.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by length, symbols and repetition."""
    return repetition_coverage(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the benchmark text found in every document."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents by their four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan how many words of every document a mix of all sources takes."""
    return mixing_plan(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MiB of text."""
    docs = read_table(spark, tables_dir, "documents")
    return assign_shards(docs).select("doc_id", "shard", "shard_bytes", "shard_docs")


def neighbour_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality by its nearest labelled neighbours."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data and credentials found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data_report(docs, fit_spans(docs))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what stays of every document once text that also starts earlier is removed."""
    return repeated_text_report(read_table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of 50 words and more that documents share, exactly or nearly."""
    return near_duplicate_passages(read_table(spark, tables_dir, "documents"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the piece ids of every document, the source places of its pieces, and the text the ids decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"))
    named = encoded.select(
        F.struct("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.xxhash64("starts", "ends").alias("places_hash")).alias("key"),
        "ids",
    )
    return decode_ids(named, key="key").select("key.doc_id", "key.n_tokens", "key.ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"), "key.places_hash")
