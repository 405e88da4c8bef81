import numpy as np
from pyspark.sql import functions as F

from llm.quality import fit, held_out, isotonic, quality_score


def test_isotonic_pools_violators():
    steps, levels = isotonic(np.array([1., 2, 3, 4]), np.array([0., 1, 0, 1]), np.ones(4))
    assert levels.tolist() == [0, .5, 1] and steps.tolist() == [1, 2.5, 4]


def test_classifier_separates_held_out_rows(spark):
    # Made-up texts: plain sentences are good, shouted and cluttered ones bad.
    words = ["river", "stone", "carries", "under", "seven", "quiet", "bridges", "and", "slowly", "turns"]
    random = np.random.default_rng(1)
    rows = []
    for i in range(600):
        text = " ".join(random.choice(words, 30 + i % 40))
        rows.append((i, text.capitalize() + "." if i % 3 else text.upper().replace(" ", "!! $$ "), int(i % 3 > 0)))
    data = spark.createDataFrame([*rows, (None, None, None), (1000, None, 1), (1001, "", None)], "doc_id long, text string, quality int")
    out = held_out(F.col("doc_id"))
    model = fit(data.select("doc_id", "text", "quality").where(~out), data.select("doc_id", "quality"))
    scored = data.select("*", out.alias("held"), quality_score(model, F.col("text")).alias("score")).collect()
    assert all(r.score is not None and 0 <= r.score <= 1 for r in scored)
    test = [r for r in scored if r.held and r.text and r.quality is not None]
    assert len(test) > 100 and np.mean([(r.score >= .5) == r.quality for r in test]) > 0.97
