"""Removing repeated byte strings with suffix arrays.

Suffix arrays are built in linear time by grouping. Suffixes start out grouped
by their first symbol. Groups are taken in descending order; each suffix of a
group points to the last one before it in a smaller group, and the suffixes
pointed to move up, by how often they were pointed to, into groups of their
own. In the end suffixes of a group share their Lyndon prefix, and one pass
over the emerging order lines up every group without renaming anything.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from llm.common import BYTE_CODES, consecutive, every_run, mix, running_sums, stretch_sums
from llm.repeats import Kind, least_places, remove_repeats, with_text

# Bytes of text that are sorted together at least, where there are as many, and bytes worked on at a time.
BATCH, CHUNK = 1 << 19, 1 << 18


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes in ascending order; the last symbol must be smaller than all others."""
    n = len(symbols)
    order = np.argsort(np.asarray(symbols), kind="stable").tolist()
    place, group, size, before = [0] * n, [0] * n, [0] * n, [-1] * n
    start = 0
    for i, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[start]]:
            start = i
        place[suffix], group[suffix] = i, start
        size[start] += 1
    end = n
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            p = suffix - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[suffix] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count = defaultdict(list)
        for p, count in pointed.items():
            by_count[count].append(p)
        for count in sorted(by_count, reverse=True):
            for p in by_count[count]:
                g = group[p]
                size[g] -= 1
                to, at = g + size[g], place[p]
                other = order[to]
                order[to], order[at], place[p], place[other] = p, other, to, at
            tops = {g: g + size[g] for g in {group[p] for p in by_count[count]}}
            for p in by_count[count]:
                group[p] = tops[group[p]]
                size[group[p]] += 1
        end = start
    out, placed, free = [n - 1] * n, [False] * n, list(range(n))
    placed[n - 1] = True
    for i in range(n):
        p = out[i] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            out[free[g]], placed[p] = p, True
            free[g] += 1
            p = before[p]
    return out


def equal_windows(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, a number for every window of `width` bytes; equal windows have equal numbers.

    Only some suffixes are sorted. Each window points to one, which starts at the short run of bytes with the
    smallest hash in the window's first half. Equal windows point to the same place within them, so they are
    equal before it and their suffixes agree from there to the window's end, which puts these next to each other.
    """
    half, gram = max(1, width // 2), max(1, width // 8)
    block, size = half + gram, sum(map(len, texts))
    data = np.frombuffer(b"".join(texts) + bytes(2 * (width + block)), np.uint8)
    before = np.empty(size + width, np.int32)
    for i in range(0, len(before), CHUNK):
        sums = running_sums(BYTE_CODES[data[i:i + min(CHUNK, len(before) - i) + block - 2]])
        least = least_places(every_run(sums, gram), half)
        before[i:i + CHUNK] = least - np.arange(len(least))
    starts = np.unique(np.arange(len(before)) + before)
    # The bytes of a block decide how far the next sorted suffix is, so blocks serve as symbols.
    blocks = np.lib.stride_tricks.sliding_window_view(data, block)[starts].view(f"S{block}").ravel()
    order = np.array(suffix_array([*(np.unique(blocks, return_inverse=True)[1] + 1).tolist(), 0]))[1:]
    views, agree = np.lib.stride_tricks.sliding_window_view(data, width), np.zeros(len(order), np.int32)
    for i in range(1, len(order), CHUNK >> 4):
        part = order[i - 1:i + (CHUNK >> 4)]
        differ = np.ones((len(part) - 1, width + 1), bool)
        differ[:, :width] = views[starts[part[1:]]] != views[starts[part[:-1]]]
        agree[i:i + (CHUNK >> 4)] = differ.argmax(1)
    # For each number of bytes before a suffix, the class of suffixes that agree on the rest of the window.
    kinds = np.empty((half, len(order)), np.int32)
    for d in range(half):
        kinds[d, order] = np.cumsum(agree < width - d)
    number = np.empty(size, np.uint64)
    for i in range(0, size, CHUNK):
        own = before[i:min(i + CHUNK, size)]
        at = np.arange(len(own))
        lead = stretch_sums(running_sums(BYTE_CODES[data[i:i + len(own) + half]]), at, at + own)
        kind = kinds[own, np.searchsorted(starts, i + at + own)].astype(np.uint64)
        number[i:i + CHUNK] = mix(lead, kind * np.uint64(half) + own.astype(np.uint64))
    ends = np.cumsum([len(t) for t in texts])
    return [number[e - len(t):max(e - len(t), e - width + 1)] for e, t in zip(ends.tolist(), texts)]


def repeated_windows(rows: list[tuple], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, content, window) that start earlier too, of rows (anchor, doc, text_key, content, first, n, text)."""
    rows = sorted(rows, key=lambda r: (r[1], r[2], r[4]))
    numbers = equal_windows([r[6] for r in rows], width)
    ends = np.cumsum([len(n) for n in numbers])
    number = np.concatenate(numbers)
    order = np.argsort(number, kind="stable")
    number = number[order]
    later = order[1:][number[1:] == number[:-1]]
    row = np.searchsorted(ends, later, "right")
    anchor, content, n = (np.array([r[c] for r in rows])[row] for c in (0, 3, 5))
    return anchor, content, later - ends[row] + n


def sorted_stretches(texts: DataFrame, stretches: DataFrame, kind: Kind) -> DataFrame:
    """The windows of differing stretches that start earlier too; one task sorts all stretches of an anchor."""
    def cut(data: bytes, places: list[tuple[int, int]]) -> list[bytes]:
        return [data[first:first + n + kind.window - 1] for first, n in places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            columns = repeated_windows(rows, kind.window)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "window"])

        rows, size = [], 0
        for group in consecutive(batches, 1):
            rows += group
            size += sum(len(r[6]) for r in group)
            if size >= BATCH:
                yield found(rows)
                rows, size = [], 0
        if rows:
            yield found(rows)

    parts = with_text(texts, stretches, cut, "part").select("anchor", "doc", "text_key", "content", "first", "n", "part")
    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, content long, window long")


def remove_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove each byte covered by a string of `width` bytes that starts earlier too, in this or a document before it.

    See `remove_repeats` for the columns returned and for null and repeated rows.
    """
    return remove_repeats(docs, Kind(False, width, max(1, width // 3)), True, sorted_stretches)
