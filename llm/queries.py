"""Corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.session import work_dir
from llm import (boilerplate, collisions, contamination, divergence, neardup, packing, passages, pivots, quality, suffixes, surrogates,
                 warc)
from llm.common import table


def tokenizer_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def added_tokens(name: str = "byte_bpe_50k.json", folder: str | None = None) -> dict[str, int]:
    """The ids of the tokens that a tokenizer file adds to its vocabulary."""
    return {token["content"]: token["id"] for token in json.loads(tokenizer_ranks(name, folder))["added_tokens"]}


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a classifier fitted on the labels that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = quality.held_out(F.col("doc_id"))
    model = quality.fit(docs.where(~out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    cleaned = boilerplate.remove_shared_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines_removed", "text")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that start earlier in the corpus."""
    return suffixes.remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier document holds."""
    return passages.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", F.col("n_items").alias("n_words"), "n_removed", "kept_sha256")


def replace_personal_data(spark: SparkSession, folder: str, secret: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), secret).select("doc_id", "text", "n_replaced")


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = work_dir(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to")
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.max("own_bytes").alias("original_bytes"))
    return records.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return contamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_ranks(), added=added_tokens())


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster around 40 centroids."""
    return pivots.cluster_vectors(table(spark, folder, "embeddings"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each language's sources differs, and the terms that each source prefers."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return collisions.nearest_neighbours(table(spark, folder, "embeddings"))
