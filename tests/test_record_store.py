from pyspark.sql import functions as F

from entityframe.operators import record_store
from entityframe.operators.wide import wide_records
from entityframe.sources.tables import CLINICAL_TABLES, load_tables
from tests.conftest import data_dir


def rows_by_patient(df):
    out = {}
    for r in df.select(*sorted(df.columns)).collect():
        out.setdefault(r.patient_id, {})[r.pos] = str(r)
    return out


def test_store_follows_deliveries(spark, scratch, monkeypatch):
    tables = load_tables(spark, data_dir("sf0.001"), CLINICAL_TABLES)
    ids = sorted(r.Id for r in tables["patients"].select("Id").distinct().collect())
    gone, late, moved = ids[0], ids[1], ids[2]
    first = tables | {"patients": tables["patients"].where(F.col("Id") != late)}
    # The change made up for this test moves a value to the column beside it, where nulls stood.
    swapped = tables["patients"].withColumn("DRIVERS", F.when(F.col("Id") == moved, F.lit("x"))).withColumn("PASSPORT", F.lit(None).cast("string"))
    other = swapped.withColumn("PASSPORT", F.col("DRIVERS")).withColumn("DRIVERS", F.lit(None).cast("string"))
    first["patients"] = swapped.where(F.col("Id") != late)
    second = tables | {"patients": other.where(F.col("Id") != gone)}

    def changes(delivery):
        return {r.patient_id: (r.change, r.row_count) for r in record_store.refresh(spark, delivery, scratch).collect()}

    def files():
        return {r.p for r in record_store.read_records(spark, scratch).select(F.col("_metadata.file_path").alias("p")).distinct().collect()}

    before = rows_by_patient(wide_records(first))
    assert changes(first) == {p: ("added", len(rows)) for p, rows in before.items()}
    assert rows_by_patient(record_store.read_records(spark, scratch)) == before

    # A refresh that stops before its index is complete leaves the store as it was.
    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(record_store, "wide_records", lambda t, r, real=wide_records, seen=[]: stopped() if seen else seen.append(1) or real(t, r))
        try:
            record_store.refresh(spark, second, scratch)
        except InterruptedError:
            pass
        else:
            raise AssertionError("the refresh was to stop")
    assert rows_by_patient(record_store.read_records(spark, scratch)) == before

    after = rows_by_patient(wide_records(second))
    assert changes(second) == {gone: ("removed", 0), late: ("added", len(after[late])), moved: ("changed", len(after[moved]))}
    assert rows_by_patient(record_store.read_records(spark, scratch)) == after
    assert changes(second) == {}
    assert rows_by_patient(record_store.read_records(spark, scratch)) == after


def test_deliveries_are_compared_by_hashes(spark, scratch, monkeypatch):
    tables = load_tables(spark, data_dir("sf0.001"), CLINICAL_TABLES)
    merged = []
    monkeypatch.setattr(record_store, "wide_records", lambda t, r, real=wide_records: merged.append(sum(len(df.columns) for df in t.values())) or real(t, r))
    monkeypatch.setattr(record_store, "SENT_PATIENTS", 0)  # more patients change than are sent to all tasks
    record_store.refresh(spark, tables, scratch)
    later = tables | {"encounters": tables["encounters"].where("ENCOUNTERCLASS <> 'virtual'")}
    record_store.refresh(spark, later, scratch)
    small, whole, again, _ = merged
    assert small == again < whole / 2
    assert rows_by_patient(record_store.read_records(spark, scratch)) == rows_by_patient(wide_records(later))
