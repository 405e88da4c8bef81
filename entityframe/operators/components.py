"""Connected components of a link table by alternating star contractions.

A large-star step hangs every larger neighbour of a node on the node's
smallest neighbour; a small-star step does so with its smaller neighbours.
Both are one aggregation and one join over the links, and together they turn
any component, a long chain included, into a star around its smallest node
in a logarithmic number of rounds. A node with very many links costs one
partial aggregate per task; adaptive execution splits its side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored


def _star(links: DataFrame) -> DataFrame:
    """(child, parent) links for rows (a, b): every b, and a itself, hangs on the smallest of a's group."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    return links.join(least, "a").select("a", "b", "m")


def _stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other, on which nothing but leaves hang."""
    child, parent = links.select(F.col("a").alias("n"), F.lit(1).alias("up")), links.select(F.col("b").alias("n"), F.lit(0).alias("up")).distinct()
    return child.unionByName(parent).groupBy("n").agg(F.count("*").alias("c")).where("c > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Repeated links and links of a node with itself change nothing; rows with
    a null end are ignored. A node linked only with itself is in no row.
    """
    up = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _stars(up):
        both = up.unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small = _star(large)
        up = stored(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct(),
                    "links")
    return up.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        up.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
