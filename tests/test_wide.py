from entityframe.operators import wide
from tests.test_entities import ordered_frame


def small_tables(spark):
    # Made-up patients: p1 has conditions and medications, p2 only medications,
    # p3 only a (repeated) roster row; "zz" is an orphan and None a null key.
    patients = ordered_frame(spark, [("p1", "Ann"), ("p2", "Bo"), ("p3", "Cy"), ("p3", "Cy")], "Id string, FIRST string")
    conditions = ordered_frame(spark, [("p1", "flu"), ("zz", "x"), ("p1", "cold"), (None, "y")],
                               "PATIENT string, DESCRIPTION string")
    medications = ordered_frame(spark, [("p2", "m1"), ("p1", "m2"), ("p2", "m3"), ("p2", "m1"), ("p1", "m4"),
                                        ("p1", "m5")], "PATIENT string, DESCRIPTION string")
    return {"patients": patients, "conditions": conditions, "medications": medications}


def test_wide_records_layout_lengths_and_blocks(spark):
    tables = small_tables(spark)
    w = wide.wide_records(tables)
    assert w.columns == ["patient_id", "pos", "PATIENT", "conditions_DESCRIPTION", "medications_DESCRIPTION",
                         "Id", "patients_FIRST"]
    rows = {(r["patient_id"], r["pos"]): r for r in w.collect()}
    lengths = {}
    for pid, pos in rows:
        lengths[pid] = max(lengths.get(pid, 0), pos + 1)
    assert lengths == {"p1": 3, "p2": 3, "p3": 2}
    assert [rows[("p1", i)]["conditions_DESCRIPTION"] for i in range(3)] == ["flu", "cold", None]
    assert [rows[("p1", i)]["medications_DESCRIPTION"] for i in range(3)] == ["m2", "m4", "m5"]
    assert [rows[("p2", i)]["medications_DESCRIPTION"] for i in range(3)] == ["m1", "m3", "m1"]
    assert [rows[("p3", i)]["patients_FIRST"] for i in range(2)] == ["Cy", "Cy"]


def test_shared_key_column_comes_from_first_present_table(spark):
    rows = {(r["patient_id"], r["pos"]): r for r in wide.wide_records(small_tables(spark)).collect()}
    # p1 has conditions: PATIENT follows the conditions block, padding included.
    assert [rows[("p1", i)]["PATIENT"] for i in range(3)] == ["p1", "p1", None]
    # p2 has no conditions: PATIENT comes from medications.
    assert [rows[("p2", i)]["PATIENT"] for i in range(3)] == ["p2", "p2", "p2"]
    assert rows[("p3", 0)]["PATIENT"] is None


def test_result_does_not_depend_on_partitioning(spark):
    tables = small_tables(spark)
    a = sorted(map(tuple, wide.wide_records(tables).collect()))
    b = sorted(map(tuple, wide.wide_records({k: v.repartition(3) for k, v in tables.items()}).collect()))
    assert a == b


def test_positional_merge_plan_has_no_python(spark):
    plan = wide.wide_records(small_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rows_are_shuffled_by_entity_alone_unless_it_is_large(spark, monkeypatch):
    import re

    tables = small_tables(spark)

    def by_position(df):
        return re.findall(r"hashpartitioning\(patient_id#\d+, pos#", df._jdf.queryExecution().executedPlan().toString())

    usual = wide.wide_records(tables)
    assert not by_position(usual)
    monkeypatch.setattr(wide, "LARGE_ROWS", 4)
    shared = wide.wide_records(tables)
    assert by_position(shared)
    assert usual.exceptAll(shared).isEmpty() and shared.exceptAll(usual).isEmpty()
