"""Comparing the members of candidate groups, and the classes that links form.

Groups may be of any size. A group is dealt into blocks of bounded size, and
each pair of blocks is compared by one task, which returns one row per linked
member: how many others it links with, and the smallest member that links
between the two blocks lead to. Pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.operators.components import connected
from llm.common import consecutive

# Members of a block at most, on average; of small members, more make up a block.
BLOCK, LARGE_BLOCK, BLOCK_BYTES = 64, 512, 1 << 20


def smallest_linked(link: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For every row of a link matrix, the smallest node that links lead to, itself included."""
    link = link | np.eye(len(node), dtype=bool)
    while True:
        least = np.where(link, node, np.iinfo(np.int64).max).min(1)
        if (least == node).all():
            return node
        node = least


def linked_members(members: DataFrame, compare: Callable[[list[tuple], object], np.ndarray], size: Column | None = None) -> DataFrame:
    """(node, n_links, other) for each block pair in which `node` has links.

    `other` is the smallest node that links of the block pair lead to from `node`.
    `members` has the columns group, node, copies and others for `compare`.
    That gets rows (node, copies, ...) and the group, and returns which pairs
    of them link, as a matrix. Links between rows of one node don't count.
    Every member is sent once per block of its group. Where `size` tells how
    many bytes a member has, small ones share larger blocks and are sent less often.
    """
    size = F.lit(BLOCK_BYTES) if size is None else size
    sizes = members.groupBy("group").agg(F.count("*").alias("_n"), F.sum(size).alias("_size")).where("_n > 1")
    rest = [c for c in members.columns if c not in ("group", "node", "copies")]
    blocks = F.least(F.ceil(F.col("_n") / BLOCK), F.greatest(F.ceil(F.col("_n") / LARGE_BLOCK), F.ceil(F.col("_size") / BLOCK_BYTES))).cast("int")
    dealt = (members.join(sizes, "group")
             .withColumn("_own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("group", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "_own",
                     "node", "copies", *rest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in consecutive(batches, 3):
            group, i, j = rows[0][:3]
            own = np.array([r[3] for r in rows])
            rows = [r[4:] for r in rows]
            if len(rows) < 2 or (i != j and len(set(own.tolist())) < 2):
                continue
            node, copies = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
            link = compare(rows, group) & (node[:, None] != node)
            if i != j:
                link &= own[:, None] != own
            count = link @ copies
            found = np.flatnonzero(count)
            if len(found):
                columns = node, count, smallest_linked(link, node)
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in columns], ["node", "n_links", "other"])

    keys = ["group", "_i", "_j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node long, n_links long, other long")


def classes(copies: DataFrame, found: DataFrame) -> DataFrame:
    """(key, n_links, class_id) for every group of copies.

    `copies` has key, node (the smallest id among the copies) and copies;
    `found` is stored output of `linked_members`.
    """
    links = found.groupBy("node").agg(F.sum("n_links").alias("_links"))
    parts = connected(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    return copies.join(links, "node", "left").join(parts, "node", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("class_id"))
