from pyspark.sql import functions as F

from entityframe.operators import runlog, summaries
from tests.test_entities import ordered_frame
from tests.test_runlog import LOG


def test_like_ignores_case_including_non_ascii(spark):
    # Made-up medication names.
    df = spark.createDataFrame([("Insulin ÉPAIS",), ("INSULIN épais",), ("insul in",), (None,)], "d string")
    assert df.where(F.col("d").ilike("%insulin é%")).count() == 2


def test_empty_run_log_gives_no_runs(spark):
    empty = spark.createDataFrame([], LOG)
    assert runlog.summarize(empty).count() == 0
    one = runlog.summarize(empty, by=()).first()
    assert one.patients == 0 and one.success_rate is None and one.queries_per_second is None


def test_first_row_values_apply_to_the_whole_patient(spark):
    # Expenses sit on the roster row only; every procedure row of the patient counts.
    p = ordered_frame(spark, [("a", 10.5, 1.0), ("b", None, 2.0)],
                      "Id string, HEALTHCARE_EXPENSES double, HEALTHCARE_COVERAGE double")
    procs = ordered_frame(spark, [("a", "x"), ("a", "y"), ("a", "x"), ("zz", "q")], "PATIENT string, CODE string")
    got = {r.patient_id: tuple(r)[1:] for r in
           summaries.healthcare_summary({"patients": p, "procedure_records": procs}).collect()}
    assert got == {"a": (10.5, 1.0, 2), "b": (None, 2.0, 0)}


def test_literal_row_groups_count_only_procedures_beside_row_zero(spark):
    # Made-up patient: expenses on the roster row, three procedure rows.
    p = ordered_frame(spark, [("a", 10.5, 1.0)], "Id string, HEALTHCARE_EXPENSES double, HEALTHCARE_COVERAGE double")
    procs = ordered_frame(spark, [("a", "x"), ("a", "y"), ("a", "z")], "PATIENT string, CODE string")
    tables = {"patients": p, "procedure_records": procs}
    spread = summaries.healthcare_summary(tables).collect()
    literal = summaries.healthcare_summary(tables, spread=False).collect()
    assert [tuple(r) for r in spread] == [("a", 10.5, 1.0, 3)]
    assert [tuple(r) for r in literal] == [("a", 10.5, 1.0, 1)]


def test_text_search_ignores_pattern_case(spark):
    from entityframe.plans import records
    from tests.conftest import data_dir

    folder = data_dir("odd")
    lower = records.text_search(spark, folder, pattern="%insulin%")
    upper = records.text_search(spark, folder, pattern="%INSULIN%")
    assert lower.count() > 0
    assert lower.exceptAll(upper).count() == 0 and upper.exceptAll(lower).count() == 0
