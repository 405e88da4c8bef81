import datetime
import json
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from entityframe.operators.timeline import count_active
from entityframe.plans import encounters
from tests.conftest import data_dir

# Dates made up for this test: periods that overlap, touch, never end, end at once or before they start.
DAY = datetime.datetime(2020, 1, 31)


def test_active_periods_equal_every_comparison(spark):
    draw = random.Random(5)

    def time(missing):
        return None if draw.random() < missing else DAY + datetime.timedelta(days=draw.randrange(120))

    points = [(i, draw.choice(["a", "a", "a", "b", None]), time(0.05)) for i in range(400)]
    periods = [(draw.choice(["a", "a", "c", None]), time(0.05), time(0.2)) for _ in range(300)]
    got = count_active(spark.createDataFrame(points, "i int, k string, at timestamp"), spark.createDataFrame(periods, "k string, s timestamp, e timestamp"),
                       ["k"], "at", F.col("s"), F.col("e"), "n").collect()
    want = {i: sum(k is not None and k == p and t is not None and s is not None and s <= t and (e is None or t < e) for p, s, e in periods)
            for i, k, t in points}
    assert len(got) == len(points) and {r.i: r.n for r in got} == want


def test_encounter_records_hold_every_row_once(spark, scratch):
    folder = data_dir("odd")
    got = {r.encounter_id: r for r in encounters.encounter_records(spark, folder, scratch).collect()}
    visits = {r["Id"]: r for r in pq.read_table(f"{folder}/encounters.parquet").to_pylist()}
    lists, unlinked = {v: {name: set() for name in encounters.VISIT_TABLES.values()} for v in visits}, {}
    for table, name in encounters.VISIT_TABLES.items():
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            own = {k.removeprefix("allergies_allergies_"): v for k, v in r.items()}
            visit = visits.get(own["ENCOUNTER"])
            if visit and own["PATIENT"] in (None, visit["PATIENT"]):
                time = (own["DATE"],) if table == "observations" else ()
                more = (own["VALUE"], own["UNITS"]) if table == "observations" else ()
                lists[own["ENCOUNTER"]][name].add((*time, own["CODE"], own["DESCRIPTION"], *more))
            else:
                key = table, own["ENCOUNTER"], own["PATIENT"], own["CODE"]
                unlinked[key] = unlinked.get(key, 0) + 1

    def order(entry):
        return [(v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False, b"") for v in entry]

    def utc(v):
        return v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v

    assert set(got) == set(visits)
    for v, r in got.items():
        assert (r.patient_id, r.encounter_class, r.description) == tuple(visits[v][c] for c in ("PATIENT", "ENCOUNTERCLASS", "DESCRIPTION"))
        for name, entries in lists[v].items():
            assert [tuple(utc(x) for x in e) for e in r[name]] == sorted(entries, key=order)
    for r in spark.read.parquet(f"{scratch}/unlinked").collect():
        own = {k.removeprefix("allergies_allergies_"): v for k, v in json.loads(r.row).items()}
        unlinked[r.table_name, own["ENCOUNTER"], own["PATIENT"], own["CODE"]] -= 1
    assert unlinked and not any(unlinked.values())
