"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes (spark, docs, folder), where the folder holds the tables
`labels` and `benchmark`, and returns a DataFrame. Each but the last returns
documents with the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.session import stored
from llm import boilerplate, contamination, neardup, packing, quality
from llm.common import table
from llm.queries import added_tokens, tokenizer_ranks


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs.select("doc_id", "text"), table(spark, folder, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sites share out of the texts."""
    cleaned = boilerplate.remove_shared_lines(docs).drop("n_lines_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    drop = neardup.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(drop, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(docs, tokenizer_ranks(), added=added_tokens())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's `documents`; each stage's result is stored before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
