"""Nearest neighbours by counting collisions on single projections.

Vectors are projected on random lines, and each line keeps them sorted. A
window around the query grows on all lines at once; a vector that lies in
the windows of enough lines is likely near, and its exact distance is
measured. The search ends when the windows are so wide that a vector as near
as the last of the neighbours found would almost surely have been measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityframe.session import stored

# Lines, the share of them that must collide, how surely a neighbour does, and how windows grow.
LINES, ENOUGH, SURE, GROWTH = 64, 0.5, 0.95, 1.3
# Rows and queries that one task compares.
ROWS, QUERIES = 20_000, 10_000


def random_lines(width: int, seed: int = 13) -> np.ndarray:
    """`LINES` directions as columns, at right angles within each run of `width`; a vector's projections have its length on average."""
    random, blocks = np.random.default_rng(seed), []
    while sum(b.shape[1] for b in blocks) < LINES:
        blocks.append(np.linalg.qr(random.normal(size=(width, min(width, LINES))))[0] * np.sqrt(width))
    return np.hstack(blocks)[:, :LINES]


def sure_reach(lines: np.ndarray, seed: int = 17) -> float:
    """The half window, for a distance of 1, in which enough lines collide with probability `SURE`; measured on random differences."""
    away = np.random.default_rng(seed).normal(size=(4_000, len(lines)))
    on_lines = np.abs(away / np.linalg.norm(away, axis=1, keepdims=True) @ lines)
    return float(np.quantile(np.sort(on_lines, 1)[:, int(LINES * ENOUGH) - 1], SURE))


class Lines:
    """Vectors sorted along every line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = random_lines(vectors.shape[1])
        self.reach = sure_reach(self.lines)
        on_lines = (vectors @ self.lines).T
        self.order = np.argsort(on_lines, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(on_lines, self.order, 1)

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the `k` nearest vectors found, nearest first, without those of the id `own`."""
        n, at = len(self.ids), query @ self.lines
        low = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at)])
        high, seen = low.copy(), np.zeros(n, np.int64)
        measured, distance = self.ids == own, np.full(n, np.inf)
        edge = np.clip([low - n // 8 - 1, low + n // 8], 0, n - 1)
        half = float(np.median(np.abs(np.take_along_axis(self.sorted, edge.T, 1) - at[:, None])))
        while True:
            new = []
            for i, (line, x) in enumerate(zip(self.sorted, at)):
                first, last = np.searchsorted(line, x - half), np.searchsorted(line, x + half, "right")
                first, last = min(first, low[i]), max(last, high[i])
                new += [self.order[i, first:low[i]], self.order[i, high[i]:last]]
                low[i], high[i] = first, last
            seen += np.bincount(np.concatenate(new), minlength=n)
            found = np.flatnonzero((seen >= int(LINES * ENOUGH)) & ~measured)
            measured[found] = True
            distance[found] = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
            last = np.partition(distance, k - 1)[k - 1] if n >= k else np.inf
            if (high - low == n).all() or half >= self.reach * last or half == np.inf:
                near = np.flatnonzero(distance <= last) if np.isfinite(last) else np.flatnonzero(np.isfinite(distance))
                near = near[np.lexsort([self.ids[near], distance[near]])][:k]
                return self.ids[near], distance[near]
            # Once enough vectors are known, the window that makes sure of them is known as well.
            half = self.reach * last if np.isfinite(last) else max(half * GROWTH, np.finfo(float).tiny)


def vector_matrix(table: pa.Table) -> np.ndarray:
    return np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The `k` nearest other vectors found for each row whose vec_id is divisible by `every`.

    Takes vec_id and embedding; other columns are ignored. Returns query_id,
    rank (from 1), vec_id and score, the Euclidean distance; of equally near
    vectors the smaller vec_id comes first. Vectors that are null, empty,
    zero or hold null or non-finite components, and rows without a vec_id,
    take no part. Vectors of different length aren't compared. Rows that
    repeat a vec_id and its vector count once.

    Queries meet all rows, in blocks that one task compares: the work grows
    with the product of both. Of any number of equal vectors, only the
    k + 1 smallest ids can be in a result, so only they are dealt.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"), F.size("embedding").alias("width"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(usable.withColumn("_copy", F.dense_rank().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy"), "candidates")
    asked = usable.where(F.col("vec_id") % every == 0)
    blocks, shares = (max(1, -(-df.count() // size)) for df, size in ((rows, ROWS), (asked, QUERIES)))

    def deal(df: DataFrame, own: str, n: int, other: str, copies_: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies_ - 1).cast("long"))))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            ids, first = np.unique(np.array(candidates["vec_id"]), return_index=True)
            lines = Lines(ids, vector_matrix(candidates)[first])
            for query, x in zip(queries["vec_id"].to_pylist(), vector_matrix(queries)):
                out += [(query, i, d) for i, d in zip(*(a.tolist() for a in lines.nearest(x, query, k)))]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, [pa.int64(), pa.int64(), pa.float64()])], ["query_id", "vec_id", "score"])

    keys = ["width", "block", "share"]
    found = deal(rows, "block", blocks, "share", shares).groupBy(*keys).cogroup(
        deal(asked, "share", shares, "block", blocks).groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
