import pytest

from entityframe.operators.search import build_index, search


def test_questions_in_any_form_find_the_same(spark, scratch):
    texts = [("b", "Insulin 10ML, insulin-pump", 1), ("a", "Insulin 10ML, insulin-pump", 1), ("c", "DIABÈTE type2", 3), ("d", "--", 1), ("e", None, 1)]
    build_index(spark.createDataFrame(texts, "patient_id string, text string, n int"), scratch)
    asked = ["insulin pump", "PUMP?? Insulin insulin", "diabète", "unknown", "", "insulin pump"]
    got = {}
    for r in search(spark, scratch, asked, 1).collect():
        got.setdefault(r.question, []).append((r.rank, r.patient_id, r.score))
    assert set(got) == {"insulin pump", "PUMP?? Insulin insulin", "diabète"}
    assert got["insulin pump"] == got["PUMP?? Insulin insulin"] and [g[:2] for g in got["insulin pump"]] == [(1, "a")]
    assert got["diabète"][0][:2] == (1, "c")
    # N = 3, n = 1, f = 3, L = 6, A = 14 / 3
    assert got["diabète"][0][2] == pytest.approx(0.980829 * 2.2 * 3 / (3 + 1.2 * (0.25 + 0.75 * 6 / (14 / 3))), abs=1e-5)


def test_no_texts(spark, scratch):
    build_index(spark.createDataFrame([], "patient_id string, text string, n int"), scratch)
    assert search(spark, scratch, ["insulin"], 3).count() == 0
