import glob

import pyarrow.parquet as pq

from entityframe.plans import histories
from entityframe.sources.tables import CLINICAL_TABLES
from tests.conftest import data_dir

KEYS = dict.fromkeys(CLINICAL_TABLES, "PATIENT") | {"claims_transactions": "PATIENTID", "patients": "Id"}


def source(table):
    return pq.read_table(f"{data_dir('odd')}/{table}.parquet").to_pylist()


def as_text(v):
    if hasattr(v, "hour"):
        return v.strftime("%Y-%m-%dT%H:%M:%SZ")
    if isinstance(v, float):
        return f"{v:.0f}" if v == int(v) else f"{v}"
    return str(v)


def test_timeline_is_every_row_in_time_order(spark):
    ids, want = {r["Id"] for r in source("patients")}, {}
    for table, column in histories.TIMES.items():
        for i, r in enumerate(source(table)):
            time = r[f"allergies_allergies_{column}" if table == "allergies" else column]
            if r[KEYS[table]] in ids - {None}:
                order = as_text(time) if hasattr(time, "hour") else f"{time}T00:00:00Z"
                want.setdefault(r[KEYS[table]], []).append((order, table, i, {k: as_text(v) for k, v in r.items() if v is not None and v == v}))
    got = {}
    for r in histories.patient_timeline(spark, data_dir("odd")).orderBy("patient_id", "position").collect():
        got.setdefault(r.patient_id, []).append((r.position, r.time.strftime("%Y-%m-%dT%H:%M:%SZ"), r.table_name, r.record))
    assert got == {p: [(i, t, table, record) for i, (t, table, _, record) in enumerate(sorted(rows, key=lambda e: e[:3]))] for p, rows in want.items()}


def test_merged_persons_have_one_id_in_all_tables(spark, scratch):
    patients = source("patients")
    person = {r["Id"]: r["Id"] for r in patients if r["Id"] is not None}
    while True:  # brute force: take over the smallest id of everybody who agrees, until nothing changes
        least = {}
        for r in patients:
            if r["Id"] is not None:
                for k in (r["SSN"], (r["FIRST"], r["LAST"], r["BIRTHDATE"])):
                    if k is not None and None not in (k if isinstance(k, tuple) else ()):
                        least[k] = min(least.get(k, person[r["Id"]]), person[r["Id"]])
        new = {r["Id"]: min(person[r["Id"]], least.get(r["SSN"], person[r["Id"]]), least.get((r["FIRST"], r["LAST"], r["BIRTHDATE"]), person[r["Id"]]))
               for r in patients if r["Id"] is not None}
        if new == person:
            break
        person = new
    got = {r.person_id: r for r in histories.merge_patient_identities(spark, data_dir("odd"), f"{scratch}/out").collect()}
    assert {p: r.merged_ids for p, r in got.items()} == {p: sorted(i for i, q in person.items() if q == p != i) for p in set(person.values())}
    assert any(r.merged_ids for r in got.values())

    def written(name):
        return [r for f in sorted(glob.glob(f"{scratch}/out/{name}/part-*")) for r in pq.read_table(f).to_pylist()]

    linked = dict.fromkeys(got, 0)
    for table in set(CLINICAL_TABLES) - {"patients"}:
        rows, key = written(f"{table}.parquet"), KEYS[table]
        assert repr(rows) == repr([r | {key: person.get(r[key], r[key])} for r in source(table)])
        for r in rows:
            if r[key] in linked:
                linked[r[key]] += 1
    assert {p: r.linked_rows for p, r in got.items()} == linked
    first = {}
    for r in patients:
        first.setdefault(r["Id"], r)
    assert repr(written("patients.parquet")) == repr([r for i, r in first.items() if i is not None and person[i] == i])
    assert len(written("merged_registrations")) == sum(r["Id"] is None or person[r["Id"]] != r["Id"] for r in patients)
    assert all(not r.merged_ids for r in histories.merge_patient_identities(spark, f"{scratch}/out").collect())


def test_tables_meet_the_merged_ids_alone(spark, scratch, monkeypatch):
    kept = {}
    monkeypatch.setattr(histories, "stored", lambda df, name, real=histories.stored: kept.setdefault(name, real(df, name)))
    persons = histories.merge_patient_identities(spark, data_dir("odd"), f"{scratch}/out").collect()
    assert kept["merged-ids"].count() == sum(len(r.merged_ids) for r in persons) < kept["person-ids"].count()
