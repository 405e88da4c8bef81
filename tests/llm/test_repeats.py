import hashlib
import random
import re

from llm.passages import remove_repeated_passages
from llm.suffixes import equal_windows, remove_repeated_strings, suffix_array


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for case in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))]
        if case % 3 == 0:
            text = text[:7] * 5
        text.append(0)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_windows_have_equal_numbers_when_equal():
    rng = random.Random(2)
    for _ in range(200):
        signs, width = rng.choice([1, 2, 3, 60]), rng.choice([1, 2, 5, 9, 40])
        base, texts = [rng.randrange(signs) for _ in range(90)], []
        for _ in range(rng.randint(1, 8)):
            text = base[rng.randint(0, 40):rng.randint(50, 90)]
            text[rng.randrange(len(text))] = rng.randrange(signs)
            texts.append(bytes(text))
        numbers = [n.tolist() for n in equal_windows(texts, width)]
        windows = [[t[i:i + width] for i in range(len(t) - width + 1)] for t in texts]
        assert [len(n) for n in numbers] == [len(w) for w in windows]
        pairs = {(w, n) for ws, ns in zip(windows, numbers) for w, n in zip(ws, ns)}
        assert len(pairs) == len({w for w, _ in pairs}) == len({n for _, n in pairs})


def brute(docs, width, words, within):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        items = re.findall(r"[^\x20\x09-\x0D]+", text or "") if words else list((text or "").encode())
        gone, own = [False] * len(items), set()
        for i in range(len(items) - width + 1):
            window = tuple(items[i:i + width])
            if window in seen or within and window in own:
                gone[i:i + width] = [True] * width
            own.add(window)
        seen |= own
        kept = [x for x, g in zip(items, gone) if not g]
        data = " ".join(kept).encode() if words else bytes(kept)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(items), sum(gone), spans, hashlib.sha256(data).hexdigest())
    return out


def made_up(rng):
    """Documents that share, edit and repeat passages, made up for the test."""
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 6)))
    passages = [[word() for _ in range(rng.randint(3, 90))] for _ in range(12)]
    docs = []
    for doc in range(90):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = word()
            words += part[rng.randint(0, 3):] if rng.random() < 0.7 else [word() for _ in range(30)]
        docs.append((doc * 3, rng.choice([" ", "\n", "  "]).join(words)))
    return docs + [(300, None), (301, ""), (302, "a" * 5000), (303, "ab " * 900), (304, "b" + "a" * 400), (305, docs[7][1])]


def check(spark, remove, width, words, within):
    docs = made_up(random.Random(5))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, first string")
    got = {r.doc_id: (r.n_items, r.n_removed, r.n_spans, r.kept_sha256) for r in remove(frame, width).collect()}
    assert got == brute(docs, width, words, within)
    assert remove(frame.limit(0), width).count() == 0


def test_repeated_passages_match_brute_force(spark):
    check(spark, remove_repeated_passages, 20, True, False)


def test_repeated_strings_match_brute_force(spark):
    check(spark, remove_repeated_strings, 40, False, True)
