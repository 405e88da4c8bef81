"""Packing tokenized documents into training sequences by minimum bin slack.

A document longer than a sequence is cut into full pieces; only its first
piece may be shorter. Pieces of equal length are interchangeable, so packing
needs only how many pieces of each length there are: at most `capacity`
numbers, whatever the size of the corpus. For one bin after another, a bitset
subset-sum over the available lengths finds the combination that leaves the
least slack around the longest piece left. That combination is repeated for
as many bins as its lengths last, which exhausts at least one length. Pieces
then take their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityframe.operators.entities import number_rows
from entityframe.session import work_dir
from entityframe.sources.tables import ORDER_COLS, read_parquet_table

# How the tokenizer splits a text before merging: the last of several blanks goes with what follows.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts without two blanks in a row, and much faster.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
BLANKS = re.compile(r"\s\s")
# Runs of blanks too long for the pattern's look-ahead, without the last blank before other text.
LONG_BLANKS = re.compile("([ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}(?![^ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]))")

PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64())])


class TokenIds:
    """Token ids of texts under a byte-level BPE vocabulary, given as a file of ranks.

    Each line of `ranks` holds a token in base64 and its id. `added` has the
    ids of tokens that are never split or merged, wherever a text holds them.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        import tiktoken

        merges = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.added = added or {}
        self.any, self.single = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=merges, special_tokens=self.added)
                                 for p in (SPLIT, SPLIT_SINGLE))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if len(text) >= 50_000 and LONG_BLANKS.search(text):
            # Each such run is a piece of its own under the pattern.
            parts = LONG_BLANKS.split(text)
            return b"".join(np.array(self.any._encode_single_piece(part), "<u4").tobytes() if i % 2 else self.encode(part) for i, part in enumerate(parts))
        encoding = self.any if BLANKS.search(text) else self.single
        holds_added = any(token in text for token in self.added)
        ids = encoding.encode(text, allowed_special="all") if holds_added else encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but, where it doesn't divide, the first."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((s, capacity) for s in range(first, length, capacity))]


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int, capacity: int, added: dict[str, int] | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document; a null text has only its end id."""
    end = np.asarray([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(ranks, added)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), map(encoder.encode, batch["text"].to_pylist())):
                ids += end
                rows += [(doc, i, s, n, zlib.crc32(ids[4 * s:4 * (s + n)]))
                         for i, (s, n) in enumerate(cut(len(ids) // 4, capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), PIECE.types)], schema=PIECE)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Pattern:
    """A bin's content, (length, pieces of it) from its start on, and how many bins repeat it."""

    content: tuple[tuple[int, int], ...]
    bins: int


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The pieces, by length, that fill `room` best; longer lengths are tried first."""
    keep = (1 << (room + 1)) - 1
    layers, used = [1], []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        sums = layers[-1]
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & keep
            if more == sums:
                break
            sums = more
        layers.append(sums)
        used.append(length)
        if sums >> room:
            break
    total, chosen = layers[-1].bit_length() - 1, {}
    for length, before in zip(reversed(used), reversed(layers[:-1])):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Minimum bin slack over a histogram of lengths."""
    left, plan = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        content = fullest(capacity - longest, left)
        left[longest] += 1
        content[longest] = content.get(longest, 0) + 1
        bins = min(left[x] // n for x, n in content.items())
        for x, n in content.items():
            left[x] -= n * bins
            if not left[x]:
                del left[x]
        plan.append(Pattern(tuple(sorted(content.items(), reverse=True)), bins))
    return plan


def places(plan: Sequence[Pattern]) -> np.ndarray:
    """Rows (length, first rank, pieces per bin, first sequence, offset), sorted by length and rank."""
    rows, taken, sequence = [], {}, 0
    for pattern in plan:
        offset = 0
        for length, n in pattern.content:
            rows.append((length, taken.get(length, 0), n, sequence, offset))
            taken[length] = taken.get(length, 0) + n * pattern.bins
            offset += length * n
        sequence += pattern.bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, added: dict[str, int] | None = None) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens.

    Takes `doc_id` and `text`; other columns are ignored. `ranks` and `added`
    are the vocabulary, as `TokenIds` takes them. Returns one row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Null and empty texts hold only the end id. Rows that repeat a doc_id are
    separate documents; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    token_pieces(docs, ranks, end_id, capacity, added).write.parquet(path)
    pieces = read_parquet_table(spark, path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    table = places(plan_bins(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(table[:, 1].max()) + 1 if len(table) else 1
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, per_bin, sequence, offset = table[
                np.searchsorted(keys, length * span + np.minimum(rank, span - 1), "right") - 1].T
            bins, slot = np.divmod(rank - first, per_bin)
            placed = [pa.array(sequence + bins), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *placed], [*PIECE.names, "sequence_id", "offset"])

    ranked = number_rows(pieces, ["length"], "rank").drop(*ORDER_COLS)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
