"""How far the sources of each language differ in their words.

A partition folds its whole documents into stripes, one per language and
term: the number of documents that hold the term, and its occurrences by
source. A full table of stripes spills and a new one begins, so memory stays
bounded. Stripes of one term then merge, at most one per spill. The merged
stripes of the frequent terms hold all that the measures need: a slice of
them gives its share of every two sources' difference, and its terms that a
source uses more than its language does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityframe.session import stored

# A term is a run of letters A-Z and of characters beyond ASCII; only A-Z lose their case.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
# Entries in a partition's stripes before they spill, and words between two looks at their number.
HELD, LOOK = 500_000, 200_000
# Entries of a slice of merged stripes, cells of a dense part of it, and sources that one task compares with all others.
SLICE, CELLS, SOURCES = 200_000, 1_000_000, 1_000
SMOOTHING = 5

STRIPE = pa.schema([("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()), ("sources", pa.list_(pa.string())),
                    ("counts", pa.list_(pa.int64()))])
STRIPES = "lang string, term string, documents long, sources array<string>, counts array<long>"


def stripe_batches(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), STRIPE.types)], schema=STRIPE)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), STRIPE.types)], schema=STRIPE)


def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents; the stripe of the empty term names every source of a language."""
    documents: dict[str, Counter] = {}
    counts: dict[str, dict[str, Counter]] = {}

    def spilled() -> Iterator[tuple]:
        for lang, sources in counts.items():
            stripes: dict[bytes, tuple[list, list]] = {b"": (list(sources), [0] * len(sources))}
            for source, terms in sources.items():
                for term, n in terms.items():
                    names, numbers = stripes.setdefault(term, ([], []))
                    names.append(source)
                    numbers.append(n)
            for term, (names, numbers) in stripes.items():
                yield lang, term.decode(), documents[lang][term], names, numbers
        counts.clear()
        documents.clear()

    words = 0
    for b in batches:
        for text, lang, source in zip(*(c.to_pylist() for c in b.columns)):
            terms = text.encode().translate(FOLDED).split()
            counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
            documents.setdefault(lang, Counter()).update(set(terms))
            words += len(terms)
            if words > LOOK:
                words = 0
                if sum(len(c) for sources in counts.values() for c in sources.values()) > HELD:
                    yield from stripe_batches(spilled())
    yield from stripe_batches(spilled())


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stripe for all those of a language and term, which follow each other."""
    def stripes() -> Iterator[tuple]:
        key, documents, counts = None, 0, Counter()
        for b in batches:
            for lang, term, n, names, numbers in zip(*(c.to_pylist() for c in b.columns)):
                if (lang, term) != key:
                    if key:
                        yield *key, documents, list(counts), list(counts.values())
                    key, documents, counts = (lang, term), 0, Counter()
                documents += n
                for name, number in zip(names, numbers):
                    counts[name] += number
        if key:
            yield *key, documents, list(counts), list(counts.values())

    yield from stripe_batches(stripes())


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), in three steps that fit 64 bits."""
    rest, whole, out = count + SMOOTHING, total + SMOOTHING * terms, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def compared(groups: pa.Table, stripes: pa.Table, ranks: int) -> pa.Table:
    """A slice's share of each two sources' difference, and the terms that each source prefers.

    `groups` has all sources of the language with their totals, `stripes` some of its terms. Only
    sources whose place falls in the slice's own part are compared with all others.
    """
    rows: list[tuple] = []
    if groups.num_rows:
        about = sorted(zip(groups["source"].to_pylist(), groups["total"].to_pylist()))
        names, totals = [a[0] for a in about], np.array([a[1] for a in about], np.int64)
        lang, n_terms, part = (groups[c][0].as_py() for c in ("lang", "terms", "part"))
        own, place = range(part * SOURCES, min(len(names), (part + 1) * SOURCES)), {name: i for i, name in enumerate(names)}
        differences = np.zeros((len(own), len(names)), np.int64)
        best: list[list[tuple[int, str]]] = [[] for _ in own]
        found = sorted(zip(stripes["term"].to_pylist(), stripes["sources"].to_pylist(), stripes["counts"].to_pylist()))
        step = max(1, CELLS // len(names))
        for at in range(0, len(found), step):
            terms = found[at:at + step]
            counts = np.zeros((len(terms), len(names)), np.int64)
            for row, (_, sources, numbers) in zip(counts, terms):
                row[[place[s] for s in sources]] = numbers
            p, q = share(counts, totals, n_terms), share(counts.sum(1), totals.sum(), n_terms)
            for i, source in enumerate(own):
                differences[i] += np.abs(p - p[:, source, None]).sum(0)
                more = np.where(counts[:, source] > 0, p[:, source] - q, 0)
                first = np.argsort(-more, kind="stable")[:ranks]
                best[i] = sorted(best[i] + [(-int(more[j]), terms[j][0]) for j in first if more[j] > 0])[:ranks]
        for i, source in enumerate(own):
            rows += [(lang, names[source], "pair", names[j], int(d)) for j, d in enumerate(differences[i]) if j != source]
            rows += [(lang, names[source], "term", term, -value) for value, term in best[i]]
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()])], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 30, ranks: int = 50) -> DataFrame:
    """Compare the word use of every two sources of a language, and of each source with its language.

    Takes text, lang and source; nulls count as ''. Terms in fewer than
    `least_documents` documents of a language don't count there. A term's
    probability is smoothed and in billionths. Returns lang, source, part,
    item, value and rank. Part `pair` has every other source, with the
    difference of probabilities summed over all terms: 0 where no term
    counts. Part `term` has up to `ranks` terms that the source uses more
    than its language. A source without any term is compared as well; an
    empty table gives no rows. Repeated rows count each.

    A term of all documents costs its task one row per spill, and a task
    compares a bounded number of terms and sources.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # Most terms are rare; their stripes go before the others merge, in the same partitions.
    total = F.sum("documents").over(Window.partitionBy("lang", "term"))
    frequent = texts.mapInArrow(folded, STRIPES).repartition("lang", "term").withColumn("_total", total).where(
        (F.col("_total") >= least_documents) | (F.col("term") == "")).drop("_total")
    kept = stored(frequent.sortWithinPartitions("lang", "term").mapInArrow(merged, STRIPES), "stripes")

    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy(
        "lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.ceil(F.sum(F.size("sources")) / SLICE).cast("int").alias("slices"),
                                     F.ceil(F.max(F.when(F.col("term") == "", F.size("sources"))) / SOURCES).cast("int").alias("parts"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    groups = totals.join(sizes, "lang").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        F.col("lang").alias("lang"), "slice", parts, "source", "total", "terms")
    slices = kept.where("term <> ''").join(sizes, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"), parts, "term", "sources", "counts")
    keys = ["lang", "slice", "part"]
    found = stored(groups.groupBy(*keys).cogroup(slices.groupBy(*keys)).applyInArrow(
        lambda a, b: compared(a, b, ranks), "lang string, source string, part string, item string, value long"), "divergences")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= ranks)
    return pairs.withColumn("rank", rank).unionByName(terms)
