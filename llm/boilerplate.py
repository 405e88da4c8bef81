"""Removing lines that many different sites share.

Every line's sites are gathered in a HyperLogLog sketch; sketches merge
inside the map-side and final aggregation, so a line found in a third of all
documents is no hot key. Where an estimate lies so near the threshold that
its error could decide, the line's distinct sites are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored

# Registers of a sketch, as a power of two, and the estimate's standard errors that count as near.
SKETCH_BITS = 12
NEAR_ERRORS = 4


def line_key(line: Column) -> Column:
    """96 bits that stand for a line without its outer blanks; null for a blank line."""
    line = F.trim(line)
    return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The keys of lines found on `min_sites` sites or more, from rows of (line, site)."""
    sketches = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
        .select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") > min_sites / 2), "line-sites")
    margin = max(1, math.ceil(NEAR_ERRORS * 1.04 / math.sqrt(1 << SKETCH_BITS) * min_sites))
    near = F.abs(F.col("sites") - min_sites) <= margin
    exact = (lines.join(sketches.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sketches.where(~near & (F.col("sites") > min_sites)).select("line").unionByName(exact)


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Drop from every `text` the lines that `min_sites` sites or more share.

    Lines are compared without their outer blanks; blank lines stay. Returns
    the given columns, with the text that is left, and `n_lines_removed`.
    Null texts stay null and rows with a null site keep and lose lines like
    others, but count for no site. Repeated rows are treated alike.
    """
    keyed = docs.withColumn("_row", F.xxhash64("text", F.length("text")))
    lines = (keyed.select("_row", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
             .select("_row", "site", line_key(F.col("line")).alias("line")).where(F.col("line").isNotNull()))
    shared = shared_lines(lines.where(F.col("site").isNotNull()).select("line", "site"), min_sites)
    drops = lines.select("_row", "line").distinct().join(shared, "line").groupBy("_row").agg(
        F.collect_set("line").alias("_drop"))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("_drop", line_key(x)), F.lit(False)))
    n = F.size(F.split("text", "\n"))
    return (keyed.join(drops, "_row", "left").withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
            .select(*[F.coalesce(F.array_join("_kept", "\n"), "text").alias("text") if c == "text" else F.col(f"`{c}`")
                      for c in docs.columns],
                    F.coalesce(n - F.size("_kept"), F.lit(0)).cast("int").alias("n_lines_removed")))
