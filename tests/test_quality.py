import math
import re

import pandas as pd
import pyarrow.parquet as pq

from entityframe.operators.quality import dedupe
from entityframe.plans import quality, runs
from entityframe.sources.tables import ORDER_COLS, read_parquet_table
from tests.conftest import data_dir

BATTERY = {"patient_demographics", "clinical_record_count", "healthcare_summary"}
NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def frame(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def row_key(row):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return "<null>"
        if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
            return v.tz_convert("UTC").tz_localize(None)
        return v
    return tuple(norm(v) for v in row)


def test_run_log_rules_match_brute_force(spark, scratch):
    folder = data_dir("odd")
    log = frame(folder, "query_runs")
    want, seen = set(), set()
    for i, r in enumerate(log.itertuples(index=False)):
        ok, err, res, rr, sec = r.success, r.error, r.result, r.rows_returned, r.seconds
        err_null, res_null, rr_null = err is None, res is None, pd.isna(rr)
        if (ok and not err_null) or (not ok and err_null):
            want.add((i, "error_mismatch"))
        if (not ok and (not res_null or not rr_null)) or (ok and rr_null):
            want.add((i, "result_mismatch"))
        if sec < 0 or (not ok and sec != 0):
            want.add((i, "seconds_invalid"))
        if r.query_name not in BATTERY:
            want.add((i, "unknown_query"))
        k = row_key(r)
        if k in seen:
            want.add((i, "repeat"))
        seen.add(k)
    got = {(r.row_index, r.rule) for r in runs.validate_run_log(spark, folder, scratch + "/v").collect()}
    assert got == want


def test_source_row_reasons_match_brute_force(spark, scratch):
    folder = data_dir("odd")
    roster = set(frame(folder, "patients")["Id"].dropna())
    obs = frame(folder, "observations")
    want = set()
    for i, r in enumerate(obs.itertuples(index=False)):
        if r.PATIENT is None:
            want.add(("observations", i, "null_key"))
        elif r.PATIENT not in roster:
            want.add(("observations", i, "orphan_key"))
        v = r.VALUE
        if r.TYPE == "numeric" and (v is None or not NUMBER.match(v.strip(" "))):
            want.add(("observations", i, "bad_number"))
    got = {tuple(r) for r in quality.validate_source_tables(spark, folder, scratch + "/q")
           .where("table_name = 'observations'").collect()}
    assert got == want


def test_dedupe_keeps_first_copies_in_file_order(spark, scratch):
    folder = data_dir("odd")
    quality.dedupe_source_rows(spark, folder, scratch + "/clean")
    src = frame(folder, "observations")
    firsts, seen = [], set()
    for r in src.itertuples(index=False):
        k = row_key(r)
        if k not in seen:
            seen.add(k)
            firsts.append(k)
    stored = pq.read_table(scratch.replace("file:", "") + "/clean/observations").to_pandas()
    assert [row_key(r) for r in stored.itertuples(index=False)] == firsts


def test_dedupe_shuffles_once_and_keeps_the_first_copy_bit_by_bit(spark, scratch):
    # Made-up rows: equal numbers with different bits, nulls, and texts that differ in blanks.
    rows = [(-0.0, "a", None), (0.0, "a", None), (float("nan"), "b", 1), (float("nan"), "b", 1), (None, None, None), (None, None, None), (1.0, "a ", 2)]
    spark.createDataFrame(rows, "x double, s string, n int").coalesce(1).write.parquet(scratch + "/t")
    kept = dedupe(read_parquet_table(spark, scratch + "/t"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = [tuple(r) for r in kept.orderBy(*ORDER_COLS).select("x", "s", "n").collect()]
    assert [repr(r) for r in got] == [repr(rows[i]) for i in (0, 2, 4, 6)]
