from pyspark.sql import functions as F

from entityframe.operators import runlog

LOG = ("run_id bigint, started_at timestamp, patient_id string, query_name string, success boolean, "
       "result string, rows_returned bigint, seconds double, error string")


def log_of(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_verdict_bounds_are_strict(spark):
    df = spark.createDataFrame([(0.95, 20.0), (0.9500001, 20.0001), (0.85, 10.0), (0.86, None)], "r double, q double")
    got = df.select(runlog.quality_verdict(F.col("r")), runlog.speed_verdict(F.col("q"))).collect()
    assert [tuple(r) for r in got] == [("GOOD", "DECENT"), ("EXCELLENT", "FAST"), ("NEEDS WORK", "SLOW"),
                                       ("GOOD", "SLOW")]


def test_summary_counts_repeats_once_and_handles_zero_time(spark):
    # Made-up log rows for the test.
    rows = [
        (1, None, "a", "q1", True, "{}", 1, 0.0, None),
        (1, None, "a", "q1", True, "{}", 1, 0.0, None),
        (1, None, "b", "q1", False, None, None, 0.0, "boom"),
    ]
    s = runlog.summarize(runlog.distinct_log(log_of(spark, rows))).first()
    assert (s.patients, s.successful_patients, s.failed_patients) == (2, 1, 1)
    assert s.queries_per_second is None and s.success_rate == 0.5


def test_top_errors_ties_and_width(spark):
    long = "x" * 40
    rows = [(1, None, p, "q", False, None, None, 0.0, e) for p, e in
            [("a", "b-err"), ("b", "a-err"), ("c", long), ("d", long + "y"), ("e", None)]]
    got = runlog.top_errors(log_of(spark, rows)).orderBy("rank").collect()
    assert [(r.rank, r.error_type, r.occurrences) for r in got] == [
        (1, "x" * 30, 2), (2, "a-err", 1), (3, "b-err", 1), (4, None, 1)]


def test_result_values_keep_numbers_as_written(spark):
    rows = [(1, None, "a", "q", True, '{"t": 20310.00, "n": "Ann", "z": null}', 1, 0.1, None),
            (1, None, "b", "q", True, "{}", 1, 0.1, None),
            (1, None, "c", "q", True, "not json", 1, 0.1, None)]
    got = sorted(tuple(r) for r in runlog.result_values(log_of(spark, rows)).select("patient_id", "field", "value").collect())
    assert got == [("a", "n", "Ann"), ("a", "t", "20310.00"), ("a", "z", None)]
