import math

import pyarrow.parquet as pq

from entityframe.plans import quality, records, runs
from tests.conftest import data_dir
from tests.test_quality import NUMBER


def frame(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def test_row_position_matches_pandas(spark):
    folder = data_dir("odd")
    roster = set(frame(folder, "patients")["Id"].dropna())
    obs = frame(folder, "observations")
    want, seen = {}, {}
    for pid, code, value in zip(obs["PATIENT"], obs["CODE"], obs["VALUE"]):
        if pid in roster:
            pos = seen.get(pid, 0)
            want[(pid, pos)] = (code, value)
            seen[pid] = pos + 1
    got = {(r.patient_id, r.pos): (r.CODE, r.VALUE)
           for r in records.row_position(spark, folder).select("patient_id", "pos", "CODE", "VALUE").collect()}
    assert got == want


def test_positional_merge_lengths_and_blocks(spark):
    folder = data_dir("odd")
    patients, conds, meds = frame(folder, "patients"), frame(folder, "conditions"), frame(folder, "medications")
    roster = set(patients["Id"].dropna())
    slices = {
        "patients": patients[patients["Id"].isin(roster)].groupby("Id"),
        "conditions": conds[conds["PATIENT"].isin(roster)].groupby("PATIENT"),
        "medications": meds[meds["PATIENT"].isin(roster)].groupby("PATIENT"),
    }
    got = records.positional_merge(spark, folder).collect()
    lengths = {}
    for r in got:
        lengths[r.patient_id] = max(lengths.get(r.patient_id, 0), r.pos + 1)
    want = {}
    for g in slices.values():
        for k, part in g:
            want[k] = max(want.get(k, 0), len(part))
    assert lengths == want
    desc = {(r.patient_id, r.pos): r.medications_DESCRIPTION for r in got}
    for k, part in slices["medications"]:
        assert [desc[(k, i)] for i in range(len(part))] == list(part["DESCRIPTION"].where(part["DESCRIPTION"].notna(), None))


def test_null_profile_matches_pandas(spark):
    folder = data_dir("odd")
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.empty_texts, r.all_null)
           for r in quality.column_null_profile(spark, folder).collect()}
    for t in ("observations", "claims_transactions", "payers"):
        df = frame(folder, t)
        for c in df.columns:
            nulls = int(df[c].isna().sum())
            empty = int((df[c] == "").sum()) if df[c].dtype == object else 0
            assert got[(t, c)] == (len(df), nulls, empty, nulls == len(df))


def _within_rank(values, estimate, q, n):
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_observation_quantiles_are_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    obs = frame(folder, "observations")
    vals = {}
    for code, v in zip(obs["CODE"], obs["VALUE"]):
        if code is not None and v is not None and NUMBER.match(v.strip(" ")):
            vals.setdefault(code, []).append(float(v.strip(" ")))
    for r in quality.approx_observation_quantiles(spark, folder).collect():
        v = sorted(vals[r.CODE])
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in v and _within_rank(v, est, q, len(v))


def test_patients_per_code_estimates_are_close(spark):
    folder = data_dir("sf0.01")
    roster = set(frame(folder, "patients")["Id"].dropna())
    obs = frame(folder, "observations")
    obs = obs[obs["PATIENT"].isin(roster) & obs["CODE"].notna()]
    exact = obs.groupby("CODE")["PATIENT"].nunique().to_dict()
    rows = obs.groupby("CODE").size().to_dict()
    got = quality.approx_patients_per_code(spark, folder).collect()
    assert {r.CODE for r in got} == set(exact)
    for r in got:
        assert r.rows == rows[r.CODE]
        assert abs(r.patients_estimate - exact[r.CODE]) <= math.ceil(0.05 * exact[r.CODE])


def test_latency_quantiles_use_distinct_successful_rows(spark):
    folder = data_dir("odd")
    log = frame(folder, "query_runs").drop_duplicates()
    ok = log[log["success"]]
    for r in runs.approx_run_latency_quantiles(spark, folder).collect():
        v = sorted(ok[(ok["run_id"] == r.run_id) & (ok["query_name"] == r.query_name)]["seconds"])
        assert r.n == len(v)
        assert _within_rank(v, r.p50, 0.5, len(v)) and _within_rank(v, r.p99, 0.99, len(v))
