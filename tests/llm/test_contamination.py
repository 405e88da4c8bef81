import random

from llm.contamination import find_items


def test_finds_edited_items_and_leaves_others(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 5)))
    text = lambda n: " ".join(word() for _ in range(n))

    def edit(words, n):
        words = list(words)
        for _ in range(n):
            i = rng.randrange(1, len(words) - 1)
            words[i:i + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
        return words

    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 12, 20, 30, 45, 60] * 4)]
    docs, want = [], set()
    for i, (item, own) in enumerate(items):
        words = own.split()
        if len(words) > 2:
            docs.append((i, f"{text(50)} {' '.join(edit(words, len(words) // 5)).upper()}, {text(50)}"))
            want.add((i, item))
        docs.append((100 + i, text(200 + i)))
    docs += [(200, items[5][1]), (200, items[5][1]), (201, None), (202, ""), (203, ("x " * 3000) + items[6][1]), (None, items[7][1])]
    want |= {(200, 5), (203, 6), (None, 7)}
    items += [(90, None), (91, ""), (5, items[5][1])]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    long = {(r.doc_id, r.item_id) for r in got if r.item_id >= 32 or len(items[r.item_id][1].split()) > 2}
    assert want == long
    exact = next(r for r in got if r.doc_id == 203 and r.item_id == 6)
    assert (exact.edits, exact.first_word, exact.end_word) == (0, 3000, 3045)
    assert find_items(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_finds_long_items_with_a_fifth_of_their_words_changed(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    items = [text(n) for n in [120] * 60 + [61, 400, 1000, 3000]]
    docs = []
    for i, words in enumerate(items):
        words = list(words)
        for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at:at + rng.randint(0, 1)] = text(1)
        docs.append((i, " ".join(text(30) + words + text(30))))
    # Half of a long item, and one with a quarter of its words changed, aren't the item.
    docs += [(100, " ".join(items[62][:500])), (101, " ".join(text(1)[0] if i % 4 == 0 else w for i, w in enumerate(items[62])))]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(64)}
    assert all(r.edits <= len(items[r.item_id]) // 5 and abs(r.first_word - 30) <= len(items[r.item_id]) // 5 for r in got)
