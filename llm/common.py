"""Shared pieces of the corpus operators: tables, words and their hashes, rows by group."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than space and the ASCII control blanks.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

# One random odd 64-bit number per byte, and a base for polynomial hashes modulo 2^64 with its inverse.
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
BLANK = np.zeros(258, bool)
BLANK[[0x20, *range(0x09, 0x0E), 256, 257]] = True


def powers(n: int) -> list[np.ndarray]:
    """The base's and its inverse's powers up to the n-th, kept for the next call."""
    if len(POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return [p[:n] for p in POWERS]


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A hash of two columns of 64-bit numbers, in that order."""
    x = a * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(b) if isinstance(b, int) else a * np.uint64(0xC2B2AE3D27D4EB4F) + b
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def running_sums(items: np.ndarray) -> np.ndarray:
    """Sums of the items before each place, each item times the power of its place."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers(len(items))[0], out=sums[1:])
    return sums


def stretch_sums(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for the items from each start to its end, wherever they stand; `mix` makes a hash of it."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def every_run(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive items."""
    return mix((sums[length:] - sums[:-length]) * powers(len(sums))[1][:-length])


def word_hashes(text: bytes, blanks: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, first byte and end; words lie between `blanks`, by default as `WORD` matches them."""
    data = np.frombuffer(text, np.uint8)
    blank = blanks[np.concatenate([[256], data, [257]])]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    return mix(stretch_sums(running_sums(BYTE_CODES[data]), start, end), (end - start).astype(np.uint64)), start, end


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive items."""
    if len(items) < length:
        return items[:0]
    out, size = mix(items), 1
    while size * 2 <= length:
        out = mix(out[:-size], out[size:])
        size *= 2
    return mix(out[:len(out) - (length - size)], out[length - size:]) if size < length else out


def consecutive(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Lists of rows that follow each other with equal values in their first `keys` columns."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for _, group in groupby(rows, key=lambda r: r[:keys]):
        yield list(group)
