import datetime
import os

from pyspark.sql import functions as F

from entityframe.streaming import core, jobs, readmissions


def drop(spark, rows, folder, name, schema="k string, v string, d double"):
    """Write made-up rows as one Parquet file into a stream's incoming folder."""
    tmp = folder + "_staging_" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def test_ingest_keeps_each_distinct_row_once_across_restarts(spark, scratch):
    incoming, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    schema = spark.createDataFrame([], "k string, v string, d double").schema
    drop(spark, [("a", "x", 1.0), ("a", "x", 1.0), ("b", None, None)], incoming, "f1")
    jobs.ingest(core.read_stream(spark, incoming, schema, 1), table, ck)
    drop(spark, [("b", None, None), ("a", "x", 1.0), ("c", "NA", 2.5)], incoming, "f2")
    drop(spark, [("a", "x", 1.5)], incoming, "f3")
    jobs.ingest(core.read_stream(spark, incoming, schema, 1), table, ck)
    jobs.ingest(core.read_stream(spark, incoming, schema, 1), table, ck)
    def key(r):
        return tuple(str(x) for x in r)

    got = sorted((tuple(r) for r in spark.read.parquet(table).collect()), key=key)
    want = sorted([("a", "x", 1.0), ("b", None, None), ("c", "NA", 2.5), ("a", "x", 1.5)], key=key)
    assert got == want


def test_upsert_log_keeps_latest_per_key(spark, scratch):
    path = f"{scratch}/log"
    core.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"), path, 0)
    core.write_batch(spark.createDataFrame([("a", 2)], "k string, n int"), path, 1)
    core.write_batch(spark.createDataFrame([("a", 3)], "k string, n int"), path, 1)
    log = core.read_log(spark, path, spark.createDataFrame([], "k string, n int").schema)
    got = sorted(tuple(r) for r in core.latest(log, ["k"]).collect())
    assert got == [("a", 3), ("b", 1)]
    assert core.read_log(spark, f"{scratch}/none", log.schema) is None


def at(day, micros=0):
    return datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=day, microseconds=micros)


def test_readmissions_are_corrected_by_late_rows_and_survive_a_restart(spark, scratch):
    incoming, store, ck = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ck"
    schema = "Id string, PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp"
    struct = spark.createDataFrame([], schema).schema

    def run(name, rows):
        """Deliver made-up encounters and follow them."""
        if rows:
            drop(spark, rows, incoming, name, schema)
        readmissions.follow_stays(core.read_stream(spark, incoming, struct, 1), store, ck)
        return {r.encounter_id: (r.readmission_id, r.outcome) for r in readmissions.current_readmissions(spark, store).collect()}

    stay = "inpatient"
    got = run("f1", [("a", "p", stay, at(0), at(5)), ("b", "p", stay, at(35), at(40)), ("c", "p", "wellness", at(6), at(6)),
                     ("d", "q", stay, at(0), at(10)), ("e", "q", stay, at(40, 1), None), ("f", None, stay, at(1), at(2)), ("z", "r", stay, at(3), at(3))])
    first = {"a": ("b", "readmitted"), "b": (None, "open"), "d": (None, "clear"), "e": (None, "open"), "f": (None, "clear"), "z": (None, "clear")}
    assert got == first and run("none", []) == first
    got = run("f2", [("h", "p", stay, at(20), at(21)), ("g", "p", stay, at(20), at(20)), ("y", "x", "wellness", at(900), None)])
    assert got == first | {"a": ("g", "readmitted"), "b": (None, "clear"), "g": ("h", "readmitted"), "h": ("b", "readmitted")}


# Made-up tables, with what the battery reads of them.
BATTERY_ROWS = {
    "patients": ([("p", "Ann", "Lee", "F", "1990", 1.5, 2.0)], "Id string, FIRST string, LAST string, GENDER string, BIRTHDATE string, "
                 "HEALTHCARE_EXPENSES double, HEALTHCARE_COVERAGE double"),
    "conditions": ([("p", "flu"), ("p", "cold"), (None, "flu")], "PATIENT string, DESCRIPTION string"),
    "medications": ([("p", "tea")], "PATIENT string, DESCRIPTION string"),
    "procedure_records": ([("p", "1"), ("q", "2")], "PATIENT string, CODE string"),
}


def counted_streams(spark, root, tables, read):
    """Streams of the tables that add to the accumulator `read` whenever a row is read."""
    def note(text):
        read.add(1)
        return text

    out = {}
    for t, (rows, schema) in tables.items():
        drop(spark, rows, f"{root}/{t}", "f1", schema)
        df = core.read_stream(spark, f"{root}/{t}", spark.createDataFrame([], schema).schema)
        out[t] = df.withColumn(df.columns[1], F.udf(note, "string")(df.columns[1]))
    return out


def test_battery_reads_a_batch_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)
    jobs.query_battery(counted_streams(spark, f"{scratch}/in", BATTERY_ROWS, read), f"{scratch}/store", f"{scratch}/ck")
    assert read.value == sum(len(rows) for rows, _ in BATTERY_ROWS.values())
    log = {r.query_name: r.result for r in jobs.current_battery_log(spark, f"{scratch}/store").collect()}
    assert log["clinical_record_count"] == {"total_records": "2", "unique_medications": "1", "unique_conditions": "2"}


def test_orphan_release_joins_a_batch_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)
    tables = {"patients": ([("p", "Ann")], "Id string, FIRST string"),
              "observations": ([("p", "1"), ("p", "1"), ("q", "2"), (None, "3")], "PATIENT string, VALUE string")}  # made up
    streams = counted_streams(spark, f"{scratch}/in", tables, read)
    jobs.orphan_release(streams["patients"], streams["observations"], f"{scratch}/store", f"{scratch}/ck")
    assert read.value <= 2 * 5  # once for the patients, once for the rows
    schema = spark.createDataFrame([], tables["observations"][1]).schema
    assert sorted(map(tuple, jobs.current_clean(spark, f"{scratch}/store", schema).collect())) == [("p", "1"), ("p", "1")]
    assert {tuple(r) for r in jobs.current_quarantine(spark, f"{scratch}/store", schema).collect()} == {("q", "2", "orphan_key"), (None, "3", "null_key")}
