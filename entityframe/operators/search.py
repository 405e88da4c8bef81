"""Finding the entities whose texts best match a question, by BM25 over an inverted index."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.operators.entities import ENTITY

# How soon repeated words stop adding to a score, and how much long documents lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """The runs of letters and digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def build_index(texts: DataFrame, path: str) -> None:
    """Store an inverted index of `texts` (patient_id, text, n: how often the text counts) under `path`.

    It lists, sorted by word, how often each patient has each word and how
    many words the patient has in all, so that a question reads only the row
    groups of its own words.
    """
    counted = texts.select(ENTITY, "n", F.explode(words("text")).alias("word")).groupBy(ENTITY, "word").agg(F.sum("n").alias("frequency"))
    postings = counted.withColumn("length", F.sum("frequency").over(Window.partitionBy(ENTITY)))
    postings.repartitionByRange("word", ENTITY).sortWithinPartitions("word", ENTITY).write.parquet(f"{path}/postings")
    stored = texts.sparkSession.read.parquet(f"{path}/postings")
    # A patient's words add up to its length, whichever of them are read.
    stored.agg(F.sum("frequency").alias("words"), F.count_distinct(ENTITY).alias("patients")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, questions: Sequence[str], k: int) -> DataFrame:
    """(question, rank, patient_id, score) of the `k` best patients for each question, under a stored index.

    Case, order and repeats of a question's words don't matter. Patients with
    none of its words are left out; equal scores rank by patient_id.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string").select(
        "question", F.explode(F.array_distinct(words("question"))).alias("word"))
    # As many rows as the questions have words.
    terms = sorted({r.word for r in asked.select("word").collect()})
    totals = spark.read.parquet(f"{path}/totals").first()
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(terms))
    held = found.groupBy("word").agg(F.count("*").alias("_held"))
    rarity = F.log(1 + (F.lit(totals.patients) - F.col("_held") + 0.5) / (F.col("_held") + 0.5))
    weights = asked.join(held, "word").select("question", "word", rarity.alias("_rarity"))
    mean = (totals.words or 0) / (totals.patients or math.inf)
    relative = F.lit(1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0)
    part = F.col("_rarity") * (SATURATION + 1) * F.col("frequency") / (F.col("frequency") + SATURATION * relative)
    # The parts are summed in one order, so that equal documents have equal scores.
    total = F.aggregate(F.sort_array(F.collect_list(part)), F.lit(0.0), lambda a, b: a + b)
    scored = found.join(F.broadcast(weights), "word").groupBy("question", ENTITY).agg(F.round(total, 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), ENTITY))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("question", "rank", ENTITY, "score")
