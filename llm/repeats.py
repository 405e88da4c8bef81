"""Removing long repeated passages: windows of a fixed length that an earlier document holds too.

Every window has an anchor, the run of `k` items inside it with the smallest
hash, so equal windows have equal anchors. Consecutive windows with one anchor
form a stretch. An anchor that occurs once in all documents rules its stretch
out; where all stretches of an anchor are equal, each but the first is
repeated as a whole. Only anchors with differing stretches, found where
repeats begin, end or were edited, need their windows compared: that is left
to a function, so the two kinds of passage removal differ in it alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored, stored_meanwhile
from llm.common import BYTE_CODES, every_run, mix, running_sums, stretch_sums, word_hashes

# Windows whose anchors are chosen together; positions within fit the low bits of an anchor's rank.
BLOCK, LOW_BITS = 1 << 20, np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Kind:
    """What passages are made of."""

    words: bool
    window: int
    anchor: int

    def items(self, text: bytes) -> np.ndarray:
        """A hash for every item of a text."""
        return word_hashes(text)[0] if self.words else BYTE_CODES[np.frombuffer(text, np.uint8)]


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest hash is among every `width` consecutive ones."""
    out = []
    for begin in range(0, len(hashes) - width + 1, BLOCK):
        part = hashes[begin:begin + BLOCK + width - 1]
        rank = part & ~LOW_BITS | np.arange(len(part), dtype=np.uint64)
        out.append((sliding_least(rank, width) & LOW_BITS).astype(np.int64) + begin)
    return np.concatenate(out)


def stretches(items: np.ndarray, kind: Kind) -> np.ndarray:
    """Columns anchor hash, content hash, first window and number of windows, as 64-bit numbers."""
    out = []
    for begin in range(0, len(items) - kind.window + 1, BLOCK):
        part = items[begin:begin + BLOCK + kind.window - 1]
        sums = running_sums(part)
        anchors = every_run(sums, kind.anchor)
        at = least_places(anchors, kind.window - kind.anchor + 1)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        n = np.diff(np.append(first, len(at)))
        content = mix(stretch_sums(sums, first, first + n + kind.window - 1), n.astype(np.uint64))
        out.append(np.stack([anchors[at[first]].view(np.int64), content.view(np.int64), first + begin, n]))
    return np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)


ROW = "doc long, text_key int"
STRETCH = f"{ROW}, anchor long, content long, first long, n long"


def all_stretches(texts: DataFrame, kind: Kind) -> DataFrame:
    """The stretches of every text (doc, text_key, text)."""
    names = [c.split()[0] for c in STRETCH.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [stretches(kind.items(t.encode()), kind) for t in b["text"].to_pylist()]
            sizes = [f.shape[1] for f in found]
            ids = [np.repeat(b[c].to_numpy(), sizes) for c in ("doc", "text_key")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*ids, *np.concatenate(found, axis=1))], names)

    return texts.mapInArrow(run, STRETCH)


def remove_repeats(docs: DataFrame, kind: Kind, within: bool,
                   compare: Callable[[DataFrame, DataFrame, Kind], DataFrame]) -> DataFrame:
    """Remove every item covered by a window that starts earlier too.

    Earlier means in a document with a smaller doc_id or, if `within`, before
    in the same one. `compare` gets the texts and the differing stretches, each
    with the place where its content starts first, and returns the windows
    (anchor, content, window) that another stretch holds at an earlier place.

    Returns doc_id, n_items, n_removed, n_spans, kept_text and kept_sha256. Null
    texts count as empty; rows with a null doc_id count as last; equal rows are
    treated alike and aren't repeats of each other.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.hash("text"))
    with stored_meanwhile(all_stretches(texts.select("doc", "text_key", "text"), kind), "stretches") as every:
        # Stored first, so that the join can split the stretches of a very frequent anchor.
        anchors = stored(every.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor"), "anchors")
        shared = stored(every.join(anchors, "anchor"), "shared-stretches")
    contents = stored(shared.groupBy("anchor", "content").agg(F.min(F.struct("doc", "text_key", "first")).alias("source"), F.first("n").alias("n")),
                      "contents")
    differing = contents.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    partly = compare(texts.select("doc", "text_key", "text"), contents.join(differing, "anchor").select("anchor", "content", "n", "source.*"), kind)
    partly = partly.groupBy("anchor", "content").agg(F.collect_set("window").alias("windows"))
    known = stored(contents.select("anchor", "content", "source").join(partly, ["anchor", "content"], "left"), "known")
    own = F.struct("doc", "text_key", "first")
    earlier = (F.col("source") < own) if within else (F.col("source.doc") < F.col("doc"))
    covered = (shared.join(known, ["anchor", "content"])
               .select("doc", "text_key", F.when(earlier, F.array(F.struct(F.col("first").alias("a"), (F.col("first") + F.col("n")).alias("b"))))
                       .otherwise(F.transform("windows", lambda w: F.struct((F.col("first") + w).alias("a"), (F.col("first") + w + 1).alias("b")))).alias("r"))
               .where("size(r) > 0").groupBy("doc", "text_key").agg(F.flatten(F.collect_list("r")).alias("r"))
               .select("doc", "text_key", F.col("r.a").alias("a"), F.col("r.b").alias("b")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                start, end = word_hashes(data)[1:] if kind.words else (np.arange(len(data)), None)
                edge = np.zeros(len(start) + 1, np.int64)
                np.add.at(edge, np.array(a or [], np.int64), 1)
                np.add.at(edge, np.array(b or [], np.int64) + kind.window - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
                if kind.words:
                    kept = b" ".join(data[s:e] for s, e in zip(start[~gone].tolist(), end[~gone].tolist()))
                else:
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc, len(gone), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_items", "n_removed", "n_spans", "kept", "kept_sha256"]
    types = [pa.int64()] * 4 + [pa.binary(), pa.string()]
    return texts.join(covered, ["doc", "text_key"], "left").select("doc_id", "text", "a", "b").withColumn(
        "doc_id", F.col("doc_id").cast("long")).mapInArrow(
        cut, "doc_id long, n_items long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def with_text(texts: DataFrame, wanted: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]], name: str) -> DataFrame:
    """The stretches of `wanted`, each with a binary column `name` that `cut` makes of a text and its (first, n)."""
    lists = wanted.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "content", "first", "n")).alias("s"))
    schema = f"{STRETCH}, {name} binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in (batch.slice(i, 256) for i in range(0, len(batch), 256))):
            rows = []
            for doc, key, text, own in zip(*(c.to_pylist() for c in b.columns)):
                parts = cut(text.encode(), [(s["first"], s["n"]) for s in own])
                rows += [(doc, key, *s.values(), part) for s, part in zip(own, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts.join(lists, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]).select("doc", "text_key", "text", "s").mapInArrow(run, schema)
