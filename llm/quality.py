"""A document quality classifier on kernel features, trained from labelled documents.

Each whole text becomes a short vector of statistics. Random Fourier features
of it approximate a Gaussian kernel, ridge scores follow from normal equations
that every partition sums for itself, and isotonic regression on labelled rows
kept out of the fit turns the scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored

# Kinds of byte that are counted, as strings; every other printable ASCII sign is "other".
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!", "?'\"()-",
         "#$%&*@^~", "|<>{}[]=/\\_+`")
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _i, _signs in enumerate(KINDS):
    KIND_OF[np.frombuffer(_signs.encode(), np.uint8)] = _i
KIND_OF[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
N_STATISTICS = N_KINDS + 8


def statistics(text: str | None) -> np.ndarray:
    """A text's statistics: shares of byte kinds, sizes, repetition. Null counts as empty."""
    out = np.zeros(N_STATISTICS)
    data = (text or "").encode()
    if not data:
        return out
    out[:N_KINDS] = np.sqrt(np.bincount(KIND_OF[np.frombuffer(data, np.uint8)], minlength=N_KINDS) / len(data))
    words, lines = text.split(), text.split("\n")
    n, distinct = max(1, len(words)), max(1, len(set(words)))
    out[N_KINDS:] = (
        np.log1p(len(data)) / 4, np.log1p(n) / 4, len(data) / n / 10, distinct / n, np.log1p(distinct) / np.log1p(n),
        len(set(lines)) / len(lines), np.log1p(n / len(lines)) / 4, len(zlib.compress(data, 1)) / (len(data) + 20))
    return out


@dataclass(frozen=True)
class Model:
    """A fitted classifier; small and of fixed size, so it travels with the tasks."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def kernel(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.directions + self.phases
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(z), np.ones((len(x), 1))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.kernel(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(x), self.steps, self.levels)


def isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: mean scores and non-decreasing levels of the pooled blocks."""
    blocks: list[list[float]] = []
    for s, y, w in zip(score, label, weight):
        blocks.append([s * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    s, y, w = np.array(blocks).T
    return s / w, y / w


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 200_000, n_features: int = 256, ridge: float = 1e-2,
        width: float = 1.5, partitions: int = 32, seed: int = 7) -> Model:
    """Fit the classifier on `docs` (doc_id, text) with `labels` (doc_id, quality).

    About `fit_rows` labelled rows, chosen by a hash of their id, bound the
    work; a quarter of them calibrates. Each of `partitions` tasks returns one
    matrix of the normal equations. Rows without a label or with a null id
    teach nothing; differing labels of one id are averaged.
    """
    def measure(text: pd.Series) -> pd.Series:
        return text.map(lambda t: statistics(t).tolist())

    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    n = max(1, known.count())
    pick = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
    measured = docs.where(pick < int(min(1, fit_rows / n) * (1 << 20))).select(
        "doc_id", F.pandas_udf(measure, "array<double>")("text").alias("x"))
    rows = stored(measured.join(known, "doc_id").select("x", "label", (F.pmod(pick, F.lit(4)) == 0).alias("calibrates")),
                  "labelled-statistics")
    learn = rows.where(~F.col("calibrates"))
    got = learn.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    if got[0] is None:
        raise ValueError("no labelled documents to learn from")
    random = np.random.default_rng(seed)
    model = Model(np.array(got[:N_STATISTICS]), np.maximum(got[N_STATISTICS:], 1e-3),
                  random.normal(0, 1 / (width * np.sqrt(N_STATISTICS)), (N_STATISTICS, n_features)),
                  random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for b in batches:
            z = model.kernel(b["x"].flatten().to_numpy().reshape(-1, N_STATISTICS))
            total += z.T @ np.hstack([z, b["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = learn.select("x", "label").repartition(partitions).mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"]).reshape(n_features + 1, -1) for p in parts)
    weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(n_features + 1), total[:, -1])
    model = Model(**{**model.__dict__, "weights": weights})

    held = rows.where("calibrates")
    ridge_score = F.pandas_udf(lambda x: pd.Series(model.ridge(np.stack(x.to_numpy()))), "double")
    bins = sorted(held.groupBy(F.round(ridge_score("x"), 3).alias("s")).agg(F.avg("label"), F.count("*")).collect())
    if not bins:
        bins = [(0.0, 0.0, 1), (1.0, 1.0, 1)]
    steps, levels = isotonic(*np.array(bins, float).T)
    return Model(**{**model.__dict__, "steps": steps, "levels": levels})


def quality_score(model: Model, text: Column) -> Column:
    """The probability that a text is of good quality; null and empty texts get that of an empty text."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, N_STATISTICS)))

    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
