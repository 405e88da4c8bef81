import pytest

from entityframe.plans import catalog
from tests.conftest import data_dir


def test_publish_then_view_reads_one_bucket(spark, scratch):
    folder = data_dir("sf0.001")
    per = catalog.publish_patient_tables(spark, folder, scratch + "/wide")
    rows = per.collect()
    some = max(rows, key=lambda r: r.row_count)
    name = catalog.entity_view(spark, some.patient_id)
    assert name == some.table_name
    view = spark.table(name)
    assert view.count() == some.row_count
    assert {r.patient_id for r in view.select("patient_id").distinct().collect()} == {some.patient_id}
    plan = view._jdf.queryExecution().executedPlan().toString()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f"SelectedBucketsCount: 1 out of {buckets}" in plan


def test_bad_sql_raises_a_clear_error(spark):
    with pytest.raises(catalog.QueryError, match="query failed"):
        catalog.run_sql(spark, "SELEC nothing FROM nowhere")
    with pytest.raises(catalog.QueryError, match="query failed"):
        catalog.run_sql(spark, "SELECT no_such_column FROM range(1)")


def test_a_second_query_publishes_nothing(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    first = catalog.adhoc_sql(spark, folder, "SELECT count(*) AS n FROM wide_records", f"{scratch}/wide").collect()
    monkeypatch.setattr(catalog, "publish", lambda *_: pytest.fail("published again"))
    assert catalog.adhoc_sql(spark, folder, "SELECT count(*) AS n FROM wide_records").collect() == first
    monkeypatch.undo()
    other = catalog.adhoc_sql(spark, data_dir("odd"), "SELECT count(*) AS n FROM wide_records", f"{scratch}/other").collect()
    assert other != first
