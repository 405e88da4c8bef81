"""Rows and file names that only turn up at size or in careless exports."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from entityframe.functions.values import is_decimal_text
from entityframe.operators import runlog
from entityframe.operators.components import connected
from entityframe.plans import catalog, records
from entityframe.sources.tables import FILE_COL, file_order, read_parquet_table


def test_long_chain_is_one_component(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(501)}


def test_part_numbers_sort_as_numbers(spark):
    names = ["/d/part-99999-x.parquet", "/d/part-100000-x.parquet", "/d/a.parquet"]
    got = spark.createDataFrame([(n,) for n in names], "n string").orderBy(file_order(F.col("n"))).collect()
    assert [r.n for r in got] == [names[2], names[0], names[1]]


def test_only_long_part_numbers_are_padded(spark, scratch):
    for folder, numbers in (("short", ("00002", "00010")), ("long", ("99999", "100000"))):
        for n, number in enumerate(numbers):
            spark.range(n, n + 1).coalesce(1).write.parquet(f"{scratch}/{folder}-{n}")
            (part,) = glob.glob(f"{scratch}/{folder}-{n}/part-*")
            os.makedirs(f"{scratch}/{folder}", exist_ok=True)
            shutil.copy(part, f"{scratch}/{folder}/part-{number}-x.parquet")
    rows = {f: read_parquet_table(spark, f"{scratch}/{f}").orderBy(FILE_COL).select("id", FILE_COL).collect() for f in ("short", "long")}
    assert [[r.id for r in rs] for rs in rows.values()] == [[0, 1], [0, 1]]
    assert [r[FILE_COL].rsplit("/", 1)[1] for r in rows["short"]] == ["part-00002-x.parquet", "part-00010-x.parquet"]


def test_result_fields_keep_their_text(spark):
    log = [(1, "p", "q", True, t) for t in ('{"a":{"b":1.50},"b":"x","c":20310.00,"d":null,"e":true}', '{"a":1} junk', "{'a': 1}", "{}", "[1]", '{"a":NaN}')]
    got = runlog.result_values(spark.createDataFrame(log, "run_id long, patient_id string, query_name string, success boolean, result string"))
    assert sorted((r.field, r.value) for r in got.collect()) == [
        ("a", '{"b":1.50}'), ("b", "x"), ("c", "20310.00"), ("d", None), ("e", "true")]


def test_number_with_a_line_break_is_text(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",)], "v string").select(is_decimal_text(F.col("v")).alias("n")).collect()
    assert [r.n for r in rows] == [True, True, False]


def test_backslash_in_a_search_is_itself(spark, scratch):
    spark.createDataFrame([("a\\b",), ("ab",)], "DESCRIPTION string").write.parquet(f"{scratch}/medications.parquet")
    assert [r[0] for r in records.text_search(spark, scratch, pattern="%A\\b%").collect()] == ["a\\b"]


def test_publishing_replaces_no_other_table(spark, scratch):
    spark.range(3).write.option("path", f"{scratch}/mine").saveAsTable("edge_case_other")
    with pytest.raises(ValueError, match="something else"):
        catalog.publish(spark, spark.createDataFrame([("a", 0)], "patient_id string, pos int"), f"{scratch}/new", "edge_case_other", 2)
    assert spark.table("edge_case_other").count() == 3
    spark.sql("DROP TABLE edge_case_other")


def test_ids_that_differ_in_case_are_refused_and_odd_ids_have_views(spark, scratch):
    wide = spark.createDataFrame([("x.y'z", 0), ("b", 0)], "patient_id string, pos int")
    catalog.publish(spark, wide, f"{scratch}/one", "edge_case_records", 2)
    name = catalog.entity_view(spark, "x.y'z", "edge_case_records")
    assert spark.sql(f"SELECT patient_id FROM `{name}`").collect()[0][0] == "x.y'z"
    with pytest.raises(ValueError, match="aB.*Ab|Ab.*aB"):
        catalog.publish(spark, spark.createDataFrame([("aB", 0), ("Ab", 0)], "patient_id string, pos int"), f"{scratch}/two", "edge_case_records", 2)
