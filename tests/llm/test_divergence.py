import random
import re
from collections import Counter

from llm import divergence
from llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least, ranks):
    """The same measures from counters of all groups, in Python integers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [tuple(v or "" for v in r) for r in rows]
    terms = [[t.translate(lower) for t in TERM.findall(text)] for text, _, _ in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        own = [i for i, r in enumerate(rows) if r[1] == lang]
        held = Counter(t for i in own for t in set(terms[i]))
        kept = {t for t, n in held.items() if n >= least}
        groups = {s: Counter() for s in {rows[i][2] for i in own}}
        for i in own:
            groups[rows[i][2]].update(t for t in terms[i] if t in kept)

        def share(counts):
            total = sum(counts.values()) + 5 * len(kept)
            return {t: 1 + 1000000000 * (counts[t] + 5) // total for t in kept}

        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            more = [(p[s][t] - q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", more)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < ranks}
    return out


def made_up_documents():
    draw = random.Random(6)
    words = ["the", "The", "é", "Éa", "x1y", "don't", "naïve", "日本", "a_b", "\x7f"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)]
    rows = []
    for _ in range(700):
        lang = draw.choice(["en", "en", "de", None])
        source = draw.choice(["hot", "hot", "hot", "b", "c", "é", None, ""])
        bias = sum(map(ord, source or "")) % 60
        rows.append((" ".join(draw.choice(words[bias:bias + 30]) for _ in range(draw.randrange(40))), lang, source))
    return rows + [(None, "en", "silent"), ("", "fr", "one"), ("rare words", "fr", "two"), ("the " * 20_000, "en", "long")]


def test_measures_equal_plain_counts(spark):
    rows = made_up_documents()
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)
    got = source_divergence(table, 30, 7).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_divergence(rows, 30, 7)
    assert source_divergence(table.limit(0)).collect() == []


def test_small_spills_slices_and_parts_change_nothing(spark, monkeypatch):
    rows = made_up_documents()
    table = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    monkeypatch.setattr(divergence, "SLICE", 40)
    want = plain_divergence(rows, 30, 7)
    assert {tuple(r) for r in source_divergence(table, 30, 7).collect()} == want

    batches = [b for b in table.fillna("").toArrow().to_batches()]
    whole = list(divergence.merged(iter(sorted_stripes(divergence.folded(iter(batches))))))
    monkeypatch.setattr(divergence, "LOOK", 100)
    monkeypatch.setattr(divergence, "HELD", 50)
    spilled = list(divergence.folded(iter(batches)))
    assert len(spilled) > 1
    assert counted(divergence.merged(iter(sorted_stripes(spilled)))) == counted(whole)


def sorted_stripes(batches):
    import pyarrow as pa

    return pa.Table.from_batches(list(batches)).sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(max_chunksize=11)


def counted(batches):
    return {(r["lang"], r["term"]): (r["documents"], dict(zip(r["sources"], r["counts"]))) for b in batches for r in b.to_pylist()}
