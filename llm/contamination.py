"""Finding benchmark items in documents, with up to a fifth of an item's words changed.

A CGK embedding walks over a sequence of words: at every step it notes the
word it stands on, and a random bit of that word and step tells whether it
goes on. Two sequences a few edits apart fall into step again, so their edit
distance becomes a Hamming distance, and a few positions sampled from the
embedding often agree. Windows as long as an item are embedded again and
again until a true match is found with the wanted probability; matches are
then measured by exact edit distance. Walks drift apart in long items, so
these are embedded in parts, one of which has no more than its share of the
edits. How often is enough is measured for each length, on randomly edited
copies.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.common import BLANK, mix, word_hashes

# Words here are runs of letters and digits; case doesn't count.
SIGNS = BLANK.copy()
SIGNS[:128] = [not chr(c).isalnum() for c in range(128)]

# Words of an item that are embedded together at most.
PART = 60
# Sampled positions of an embedding.
SAMPLED = 3
# Edited copies of items of one length, walks over each, and samples of each walk, that agreement is measured on.
COPIES, TRIALS, DRAWS = 128, 16, 32
# Steps per word that are walked. A walk takes two on average; past its end, all sequences would agree.
WALKED = 1.7
# Characters of benchmark text that are sent to the tasks at a time.
ITEM_CHARS = 16_000_000
# Words of documents, and candidate windows among them, that a task works on at a time.
WORDS, WINDOWS = 1 << 20, 1 << 13


def item_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode(), SIGNS)[0]


def parts(words: np.ndarray) -> list[np.ndarray]:
    """An item in as few parts as need be, of equal length but for a word."""
    return np.array_split(words, -(-len(words) // PART)) if len(words) else []


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of two or three words, along the last axis."""
    pairs = mix(words[..., :-1], words[..., 1:])
    return pairs if size == 2 else mix(pairs[..., :-1], words[..., 2:])


def walk(windows: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """CGK embeddings of rows of `length` words, step by step; the rest of a row is blank."""
    n, width = windows.shape
    padded = np.hstack([windows, np.zeros((n, 1), np.uint64)])
    at, rows, out = np.zeros(n, np.int64), np.arange(n), np.empty((int(WALKED * width) + 1, n), np.uint64)
    for step in range(len(out)):
        out[step] = word = padded[rows, at]
        at = np.minimum(at + (mix(word, seed * 100_003 + step) >> np.uint64(63)).astype(np.int64), length)
    return out


def sample_keys(windows: np.ndarray, length: np.ndarray, repeats: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that are embedded once more, and hashes of their length and a few random positions of the embedding."""
    for seed in range(max(repeats, default=0)):
        rows = np.flatnonzero(repeats > seed)
        own = length[rows]
        embedded, key = walk(windows[rows, :own.max()], own, seed), own.astype(np.uint64)
        for share in np.random.default_rng(seed).random(SAMPLED):
            key = mix(key, embedded[(share * WALKED * own).astype(np.int64), np.arange(len(key))])
        yield rows, key


def edits_within(items: np.ndarray, length: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the least edit distance of an item to any part of a text, and where the best part ends."""
    steps = np.arange(texts.shape[1] + 1)
    row, out = np.zeros((len(items), len(steps)), np.int64), np.zeros((len(items), len(steps)), np.int64)
    for i in range(items.shape[1]):
        new = np.minimum(row + 1, i + 1 + steps)
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i, None]))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        out[length == i + 1] = row[length == i + 1]
    return out.min(1), out.argmin(1)


class Items:
    """Benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, np.ndarray]], similarity: float, repeats: dict[int, int]):
        self.items, self.similarity = items, similarity
        cut = [(i, part) for i, (_, words) in enumerate(items) for part in parts(words)]
        # Rows are parts of items: the item, the words of it up to the part's end, and the part's own.
        self.item, self.length = np.array([i for i, _ in cut], np.int64), np.array([len(part) for _, part in cut], np.int64)
        total = np.cumsum(self.length)
        self.until = total - np.concatenate([[0], total])[np.searchsorted(self.item, self.item)]
        self.words = np.zeros((len(cut), max(self.length, default=1)), np.uint64)
        for row, (_, part) in zip(self.words, cut):
            row[:len(part)] = part
        self.allowed = self.edits_allowed(self.length)
        self.repeats = np.zeros(self.words.shape[1] + 1, np.int64)
        for n in set(self.length.tolist()):
            self.repeats[n] = repeats[n]
        self.keys = [defaultdict(list) for _ in range(self.repeats.max())]
        for known, (rows, keys) in zip(self.keys, sample_keys(self.words, self.length, self.repeats[self.length])):
            for i, key in zip(rows.tolist(), keys.tolist()):
                known[key].append(i)
        self.runs = {}
        for size in (2, 3):
            own = {n: np.unique(runs(self.words[self.length == n][:, :n], size)) for n in np.unique(self.length).tolist()
                   if n > 1 and self.run_size(n) == size}
            every = np.unique(np.concatenate([*own.values(), np.zeros(1, np.uint64)]))
            self.runs[size] = every, {n: np.isin(every, x) for n, x in own.items()}

    def edits_allowed(self, length: np.ndarray) -> np.ndarray:
        return (length * (1 - self.similarity) + 1e-9).astype(np.int64)

    def needed(self, n: int, size: int) -> int:
        """Runs of `size` words that an item of `n` words keeps at least: an edit spoils `size` of them at most."""
        return n - size + 1 - size * int(self.allowed[self.length == n][0])

    def run_size(self, n: int) -> int:
        return 3 if self.needed(n, 3) >= 3 else 2

    def starts(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(n, where windows of n words may match)."""
        if (self.length == 1).any():
            yield 1, np.flatnonzero(np.isin(words, self.words[self.length == 1, 0]))
        for size, (every, holds) in self.runs.items():
            hashes = runs(words, size)
            at = np.minimum(np.searchsorted(every, hashes), len(every) - 1)
            hits = np.flatnonzero(every[at] == hashes)
            for n, held in holds.items():
                own, needed = hits[held[at[hits]]], self.needed(n, size)
                first, last = np.maximum(own[needed - 1:] - (n - size), 0), own[:max(0, len(own) - needed + 1)]
                near = first <= last
                yield n, np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.arange, first[near], last[near] + 1)]))

    def search(self, words: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, edits, first word, end) of matches; `end` is where each word's document ends."""
        found = list(self.starts(words))
        length = np.repeat([n for n, _ in found], [len(x) for _, x in found]).astype(np.int64)
        start = np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)])
        for i in range(0, len(start), WINDOWS):
            yield from self._verify(words, end, start[i:i + WINDOWS], length[i:i + WINDOWS])

    def _verify(self, words: np.ndarray, end: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        slack = int(self.allowed.max())
        take = start[:, None] + np.arange(-slack, self.words.shape[1] + slack)
        inside = np.clip(take, 0, len(words) - 1)
        around = np.where((inside == take) & (end[inside] == end[start][:, None]), words[inside], np.uint64(0))
        windows = np.where(np.arange(self.words.shape[1]) < length[:, None], around[:, slack:around.shape[1] - slack], np.uint64(0))
        met = set()
        for known, (rows, keys) in zip(self.keys, sample_keys(windows, length, self.repeats[length])):
            met.update((row, i) for row, key in zip(rows.tolist(), keys.tolist()) if key in known for i in known[key])
        if met:
            row, part = np.array(sorted(met)).T
            edits, last = edits_within(self.words[part], self.length[part], around[row])
            near, stop, places = edits <= self.allowed[part], start[row] - slack + last, set()
            for k, found, at in zip(part[near].tolist(), edits[near].tolist(), stop[near].tolist()):
                item, own = self.items[self.item[k]]
                if len(own) <= PART:
                    yield item, found, max(at - len(own), 0), at
                else:
                    step = max(1, int(self.edits_allowed(np.array([len(own)]))[0]))
                    places.add((int(self.item[k]), (at - int(self.until[k])) // step * step, step, int(end[at - 1])))
            for place in places:
                yield from self._measure(words, end, *place)

    def _measure(self, words: np.ndarray, end: np.ndarray, item: int, begin: int, step: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """The best match of a whole long item that begins about there, in the document that ends at `stop`."""
        name, own = self.items[item]
        first = begin - 2 * step
        take = np.arange(first, begin + len(own) + 3 * step)
        inside = np.clip(take, 0, len(words) - 1)
        text = np.where((inside == take) & (end[inside] == stop), words[inside], np.uint64(0))
        edits, last = edits_within(own[None], np.array([len(own)]), text[None])
        if edits[0] <= self.edits_allowed(np.array([len(own)]))[0]:
            yield name, int(edits[0]), max(first + int(last[0]) - len(own), 0), first + int(last[0])


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """The words after random replacements, insertions and deletions."""
    out = words.tolist()
    for at in sorted(rng.choice(len(words), edits, replace=False).tolist(), reverse=True):
        removed, added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        out[at:at + removed] = rng.integers(1, 1 << 63, added, np.uint64).tolist()
    return np.array(out, np.uint64)


def repeats_needed(items: np.ndarray, similarity: float, recall: float) -> int:
    """Embeddings after which texts with the most edits allowed are met with probability `recall`; items are of one length."""
    n = items.shape[1]
    lookup, rng = Items([(0, words) for words in items], similarity, {n: 0}), np.random.default_rng(n)
    edits = int(lookup.allowed[0])
    if not edits:
        return 1
    items, texts = items[rng.integers(0, len(items), COPIES)], rng.integers(1, 1 << 63, (COPIES, 4 * n), np.uint64)
    for text, words in zip(texts, items):
        copy = edited(words, edits, rng)
        text[n:n + len(copy)] = copy
    start = np.concatenate([at for _, at in lookup.starts(texts.ravel())])
    start = start[start + n <= texts.size]
    copy, windows, met = start // texts.shape[1], texts.ravel()[start[:, None] + np.arange(n)], np.zeros(COPIES)
    for seed in range(TRIALS):
        same = walk(windows, np.full(len(windows), n), seed) == walk(items, np.full(COPIES, n), seed)[:, copy]
        for at in (rng.random((DRAWS, SAMPLED)) * WALKED * n).astype(np.int64):
            met += np.bincount(copy[same[at].all(0)], minlength=COPIES) > 0
    # A copy that was never met counts as met half a time.
    missed, repeats = np.log1p(-np.clip(met, 0.5, TRIALS * DRAWS - 0.5) / (TRIALS * DRAWS)), 1
    while np.exp(missed * repeats).mean() > 1 - recall:
        repeats += 1
    return repeats


def repeats_by_length(items: list[tuple[int, np.ndarray]], similarity: float, recall: float) -> dict[int, int]:
    """How often windows of each length that items or their parts have are embedded."""
    by_length = defaultdict(list)
    for _, words in items:
        for part in parts(words):
            by_length[len(part)].append(part)
    return {n: repeats_needed(np.stack(same), similarity, recall) for n, same in by_length.items()}


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, item_id, edits, first_word, end_word) for every benchmark item that a document holds.

    Takes docs (doc_id, text) and items (item_id, text). An item is held where
    a part of the document is at most (1 - similarity) of the item's words
    away from it in edits; the best such part is returned. Null texts and
    texts without words hold nothing and are held by nothing; repeated rows
    are searched alike and give one row. Items are sent to the tasks in blocks of bounded size.
    """
    spark = docs.sparkSession
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, out = chars // ITEM_CHARS + 1, None
    schema = "doc_id long, item_id long, edits int, first_word long, end_word long"
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        hashed_items = [(r.item_id, item_words(r.text)) for r in rows]
        known = spark.sparkContext.broadcast((hashed_items, repeats_by_length(hashed_items, similarity, recall)))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            lookup = Items(known.value[0], similarity, known.value[1])
            for b in batches:
                hashed = [item_words(t) for t in b["text"].to_pylist()]
                ids, best, begin = b["doc_id"].to_pylist(), {}, 0
                while begin < len(hashed):
                    stop, size = begin, 0
                    while stop < len(hashed) and (stop == begin or size + len(hashed[stop]) <= WORDS):
                        size += len(hashed[stop])
                        stop += 1
                    sizes = np.array([len(h) for h in hashed[begin:stop]])
                    ends = np.cumsum(sizes)
                    for item, edits, first, end in lookup.search(np.concatenate(hashed[begin:stop]), np.repeat(ends, sizes)):
                        doc = int(np.searchsorted(ends, end - 1, "right"))
                        base = int(ends[doc] - sizes[doc])
                        row = (edits, max(first - base, 0), end - base)
                        key = (begin + doc, item)
                        best[key] = min(best.get(key, row), row)
                    begin = stop
                found = [(ids[doc], item, *row) for (doc, item), row in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    list(zip(*found)) or [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "edits", "first_word", "end_word"])

        found = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return out.distinct()
