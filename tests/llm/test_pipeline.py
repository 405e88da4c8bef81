import random

import corpus_pipeline


def test_known_documents_are_kept_and_dropped(spark, scratch):
    # Texts made up for this test: sentences of invented words, and rows of symbols as junk.
    draw = random.Random(9)
    words = ["".join(draw.choice(["ba", "lo", "mi", "te", "ru", "sa", "ne", "ko"]) for _ in range(draw.randrange(2, 5))) for _ in range(3000)]

    def prose(n):
        return " ".join(" ".join(draw.choice(words) for _ in range(9)).capitalize() + "." for _ in range(n))

    good = {i: prose(draw.randrange(6, 20)) for i in range(200)}
    junk = {1000 + i: " ".join(draw.choice(["$$", ">>>", "||", "#1", "###", "==", "%%", "0x0"]) for _ in range(120)) for i in range(100)}
    item = " ".join(draw.choice(words) for _ in range(30))
    copies = {300: good[5], 301: good[5] + " Zz.", 302: good[7]}
    leaks = {400: f"{prose(4)} {item} {prose(4)}"}
    banner = "Accept all cookies to read on this site"
    lined = {500 + i: f"{banner}\n{prose(8)}" for i in range(40)}
    texts = good | junk | copies | leaks | lined
    rows = [(i, t, "en", f"site{i % 40}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000), 0) for i in texts if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept == set(good) | set(lined)
    rooms = {}
    for r in packed:
        rooms[r.sequence_id] = rooms.get(r.sequence_id, 0) + r.length
    assert max(rooms.values()) <= 1024
