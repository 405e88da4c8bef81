"""Removing repeated passages of words by comparing hashes of windows around shared anchors.

Consecutive windows with one anchor form a stretch. A stretch that repeats as
a whole is known by the hash of its content; only the windows of stretches
that differ around one anchor are compared one by one. The place where a
window occurs first decides which document keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored
from llm.common import every_run, running_sums
from llm.repeats import Kind, remove_repeats, with_text


def branching_edges(texts: DataFrame, stretches: DataFrame, kind: Kind) -> DataFrame:
    """The windows of differing stretches that a document with a smaller id holds.

    Windows are equal if both their own hash and their anchor's are, 128 bits in all.
    """
    def hashes(data: bytes, places: list[tuple[int, int]]) -> list[bytes]:
        edges = every_run(running_sums(kind.items(data)), kind.window).astype(">u8")
        return [edges[first:first + n].tobytes() for first, n in places]

    paths = with_text(texts, stretches, hashes, "edges")
    edges = stored(paths.select("doc", "anchor", "content", F.posexplode(F.expr(
        "transform(sequence(0, int(n) - 1), i -> substring(edges, i * 8 + 1, 8))")).alias("window", "edge")), "edges")
    first = edges.groupBy("anchor", "edge").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    return edges.join(first, ["anchor", "edge"]).where("least < doc").select("anchor", "content", "window")


def remove_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """Remove each word covered by `words` consecutive words that a document with a smaller doc_id holds too.

    See `remove_repeats` for the columns returned and for null and repeated rows.
    """
    return remove_repeats(docs, Kind(True, words, max(1, words * 2 // 5)), False, branching_edges)
