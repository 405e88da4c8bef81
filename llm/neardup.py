"""A join of documents on the Jaccard similarity of their word shingles, by MinHash banding.

Each band, called a tree here, is a sequence of MinHash values. Documents meet
where they agree in a whole band. Its length is the largest at which a pair at
the threshold meets in some band with the wanted probability. Documents that
meet are compared exactly, on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.operators.components import connected
from entityframe.session import stored
from llm.common import mix, run_hashes, word_hashes
from llm.links import classes, linked_members

TREES, FULL_PREFIX = 32, 16
# Cells of the incidence matrix that are compared at a time.
CELLS = 1 << 22


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = FULL_PREFIX) -> int:
    """The longest shared prefix that still finds a pair at the threshold with probability `recall`."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingles(text: str | None, words: int) -> np.ndarray:
    """The different hashes of all runs of `words` words; a shorter text is one run, one without words has none."""
    hashes = word_hashes((text or "").encode())[0]
    return np.unique(run_hashes(hashes, min(words, max(1, len(hashes)))))


def paths(shingle: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A key for each tree: its number and the MinHash prefix."""
    low = (shingle >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.shape[1], 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i:i + 1024, None] * factors[0] + factors[1]).min(0), out=least)
    values, key = least.reshape(TREES, -1).astype(np.uint64), np.arange(TREES, dtype=np.uint64)
    for step in values.T:
        key = mix(key, step)
    return key.view(np.int64)


def jaccard(rows: list[tuple], threshold: float) -> np.ndarray:
    """Which pairs of rows (node, copies, shingle bytes) reach the threshold."""
    sets = [np.frombuffer(r[2], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    shared, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(len(sets)), sizes), count > 1
    column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
    both, chunk = np.zeros((len(sets), len(sets))), max(1, CELLS // len(sets))
    for start in range(0, int(several.sum()), chunk):
        inside = (column >= start) & (column < start + chunk)
        held = np.zeros((len(sets), min(chunk, int(several.sum()) - start)), np.float32)
        held[row[inside], column[inside] - start] = 1
        both += held @ held.T
    return both >= threshold * (sizes[:, None] + sizes - both) - 1e-9


def text_key() -> Column:
    """Stands for a whole text: 96 bits of hashes and its length."""
    return F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("n"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.995) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `threshold` or more.

    Takes doc_id and text. Returns one row per row: doc_id, n_links (other
    rows linked directly, copies included), class_id (the smallest doc_id that
    links lead to) and kept (doc_id = class_id). Null texts and texts without
    words link with nothing, nor do rows with a null doc_id; those have a null
    class and are kept. Differing texts under one doc_id share its links.
    """
    length = prefix_length(threshold, recall)
    factors = np.random.default_rng(3).integers(0, 1 << 32, (2, TREES * length), np.uint32)
    factors[0] |= 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = docs.where("doc_id IS NOT NULL AND text RLIKE '[^ \\\\t-\\\\r]'")

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = [paths(shingles(t, words), factors) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["key"], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "key", "paths"])

    signed = stored(usable.select("doc_id", text_key().alias("key"), "text").mapInArrow(
        forest, "doc_id long, key struct<a: long, b: int, n: int>, paths array<long>"), "forest")
    copies = stored(signed.groupBy("key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
                                              F.first("paths").alias("paths")), "texts")
    met = copies.select("node", F.explode("paths").alias("path"))
    least = met.groupBy("path").agg(F.min("node").alias("b"), F.max("node").alias("_last")).where("b < _last")
    group = connected(met.join(least, "path").select(F.col("node").alias("a"), "b")).withColumnRenamed("component", "group")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = pa.array([shingles(t, words).tobytes() for t in b["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([b["group"], b["node"], b["copies"], own], ["group", "node", "copies", "shingles"])

    wanted = copies.select("key", "node", "copies").join(group, "node")
    texts = usable.select(F.col("doc_id").alias("node"), text_key().alias("key"), "text")
    members = texts.join(wanted, ["node", "key"]).dropDuplicates(["node", "key"]).select("group", "node", "copies", "text").mapInArrow(
        sets, "group long, node long, copies long, shingles binary")
    found = stored(linked_members(stored(members, "shingles"), lambda rows, _: jaccard(rows, threshold), F.length("shingles")), "near-links")
    result = classes(copies, found)
    return (docs.select("doc_id", F.when(F.col("doc_id").isNotNull(), text_key()).alias("key")).join(result, "key", "left")
            .select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))
