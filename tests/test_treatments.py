import glob
import hashlib
import hmac

import pyarrow.parquet as pq

from entityframe.operators.entities import key_of
from entityframe.plans import encounters, privacy, treatments
from entityframe.sources.tables import CLINICAL_TABLES, load_tables
from tests.conftest import data_dir
from tests.sqlcheck import duck_rows, rows


def test_treatments_match_sql_but_for_open_descriptions(spark):
    folder, columns = data_dir("odd"), ["condition_code", "treatment_type", "treatment_code", "patients", "encounters", "last_given"]
    got = treatments.condition_treatments(spark, folder)
    assert rows(got.select(*columns).collect()) == duck_rows(folder, treatments.CONDITION_TREATMENTS_SQL, columns)


def test_cost_rollup_is_exact_but_for_patients(spark):
    folder, columns = data_dir("sf0.01"), ["level", "payer_id", "encounter_class", "month", "encounters", "total_claim_cost", "payer_coverage"]
    got = encounters.encounter_cost_rollup(spark, folder)
    assert rows(got.select(*columns).collect()) == duck_rows(folder, encounters.ENCOUNTER_COST_ROLLUP_SQL, columns)
    key = columns[:4]
    exact = {r[:4]: r[4] for r in duck_rows(folder, encounters.ENCOUNTER_COST_ROLLUP_SQL, [*key, "patients_estimate"])}
    off = [abs(r[4] - exact[r[:4]]) / max(1, 0.05 * exact[r[:4]]) for r in rows(got.select(*key, "patients_estimate").collect())]
    assert max(off) <= 2 and sum(o > 1 for o in off) <= 0.05 * len(off)


def test_chart_has_the_latest_row_of_every_code(spark):
    folder = data_dir("odd")
    got = {r.patient_id: r for r in treatments.patient_chart(spark, folder).collect()}
    assert set(got) == {r for r in pq.read_table(f"{folder}/patients.parquet")["Id"].to_pylist() if r is not None}
    for name, (table, time, _, open_only) in treatments.CHART_LISTS.items():
        latest = {}
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            own = {k.removeprefix("allergies_allergies_"): v for k, v in r.items()}
            if own["PATIENT"] in got and not (open_only and own["STOP"]):
                order = (own[time], *[(v is not None, (v or "").encode()) for v in (own["DESCRIPTION"], own.get("VALUE") if table == "observations" else None,
                                                                                    own.get("UNITS") if table == "observations" else None)])
                key = own["PATIENT"], own["CODE"]
                latest[key] = max(latest.get(key, (order, own)), (order, own), key=lambda e: e[0])
        want = {}
        for (patient, code), (_, own) in sorted(latest.items()):
            more = (own["VALUE"], own["UNITS"]) if table == "observations" else ()
            want.setdefault(patient, []).append((code, own["DESCRIPTION"], *more))
        assert {p: [tuple(e)[:-1] for e in r[name]] for p, r in got.items() if r[name]} == want


def test_export_holds_no_identifiers(spark, scratch):
    folder, secret = data_dir("odd"), "made up for this test"
    got = {r.pseudonym: r for r in privacy.pseudonymised_export(spark, folder, secret, f"{scratch}/out").collect()}
    patients = pq.read_table(f"{folder}/patients.parquet").to_pylist()
    name = {p["Id"]: hmac.new(secret.encode(), p["Id"].encode(), hashlib.sha256).hexdigest() for p in patients if p["Id"] is not None}
    assert set(got) == set(name.values())
    identifiers = {str(p[c]) for p in patients for c in ("Id", "SSN", "DRIVERS", "PASSPORT", "ADDRESS") if p[c]}
    linked, tables = dict.fromkeys(got, 0), load_tables(spark, folder, CLINICAL_TABLES)
    for table in CLINICAL_TABLES:
        written = [r for f in sorted(glob.glob(f"{scratch}/out/{table}/part-*")) for r in pq.read_table(f).to_pylist()]
        assert written and not identifiers & {str(v) for r in written for v in r.values()}
        if table == "patients":
            assert len(written) == len(got)
        else:
            key = key_of(tables[table], table)
            source = [r for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist() if r[key] in name]
            left_out = privacy.IDENTIFYING.get(table, ())
            assert written == [{c: name[v] if c == key else v for c, v in r.items() if c not in left_out} for r in source]
            for r in written:
                linked[r[key]] += 1
    assert {p: r.linked_rows for p, r in got.items()} == linked
