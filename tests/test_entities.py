import random

import pytest
from pyspark.sql import functions as F

from entityframe.operators import entities
from entityframe.operators.entities import RosterError


def ordered_frame(spark, rows, schema):
    """Rows given in file order, spread over two files and blocks of 13 rows."""
    out = []
    for i, r in enumerate(rows):
        f = "file:/data/a.parquet" if i < len(rows) // 2 else "file:/data/b.parquet"
        out.append((*r, f, i // 13, i))
    return spark.createDataFrame(out, schema + ", _ef_file string, _ef_block long, _ef_row long")


def test_number_rows_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 300 + [f"k{i}" for i in range(40)] * 3 + [None] * 5
    rnd.shuffle(keys)
    rows = [(k, i) for i, k in enumerate(keys)]
    df = ordered_frame(spark, rows, "PATIENT string, v long")
    got = entities.positions(df, "observations").select("patient_id", "v", "pos").collect()
    expect, seen = {}, {}
    for k, v in rows:
        if k is None:
            continue
        expect[v] = seen.get(k, 0)
        seen[k] = expect[v] + 1
    assert {r["v"]: r["pos"] for r in got} == expect


def test_row_index_is_global_file_order(spark):
    rows = [(f"x{i}",) for i in range(50)]
    df = ordered_frame(spark, rows, "PATIENT string")
    got = sorted((r["row_index"], r["PATIENT"]) for r in entities.row_index(df).collect())
    assert got == [(i, f"x{i}") for i in range(50)]


def test_roster_distinct_and_errors(spark):
    p = ordered_frame(spark, [("a",), ("a",), (None,), ("b",)], "Id string")
    ids = sorted(r[0] for r in entities.roster({"patients": p}).collect())
    assert ids == ["a", "b"]
    with pytest.raises(RosterError, match="not found"):
        entities.roster({})
    with pytest.raises(RosterError, match="no key column"):
        entities.roster({"patients": ordered_frame(spark, [("a",)], "name string")})
    empty = spark.createDataFrame([], "Id string, _ef_file string, _ef_block long, _ef_row long")
    with pytest.raises(RosterError, match="no rows"):
        entities.roster({"patients": empty}, check_empty=True)


def test_semi_join_never_multiplies_and_drops_orphans(spark):
    roster = spark.createDataFrame([("a",), ("a",), ("b",)], "patient_id string")
    obs = ordered_frame(spark, [("a", 1), ("a", 2), ("c", 3), (None, 4), ("b", 5)], "PATIENT string, v long")
    kept = entities.on_roster(obs, roster.distinct(), "PATIENT")
    assert sorted(r["v"] for r in kept.collect()) == [1, 2, 5]


def test_entity_slice_does_not_consult_roster(spark):
    obs = ordered_frame(spark, [("z", 1), ("a", 2), ("z", 3), ("z", 3)], "PATIENT string, v long")
    got = entities.entity_slice(obs, "observations", "z").orderBy("pos").collect()
    assert [(r["v"], r["pos"]) for r in got] == [(1, 0), (3, 1), (3, 2)]
    assert entities.entity_slice(obs, "observations", "nobody").count() == 0


def test_coverage_counts_roster_rows_only(spark):
    p = ordered_frame(spark, [("a",), ("b",), ("b",)], "Id string")
    c = ordered_frame(spark, [("a", 1), ("q", 2), (None, 3), ("a", 4)], "PATIENT string, v long")
    tables = {"patients": p, "conditions": c}
    cov = entities.coverage(tables, entities.roster(tables))
    got = sorted((r["table_name"], r["patient_id"], r["rows"]) for r in cov.collect())
    assert got == [("conditions", "a", 2), ("patients", "a", 1), ("patients", "b", 2)]
    assert F is not None


def test_hot_key_is_numbered_by_several_tasks(spark):
    # One key holds most rows; its blocks hash to different partitions.
    rows = [("hot" if i % 10 else f"k{i}", i) for i in range(600)]
    df = ordered_frame(spark, rows, "PATIENT string, v long").repartition(4)
    numbered = entities.number_rows(df.withColumnRenamed("PATIENT", "patient_id"), ["patient_id"])
    parts = (numbered.where(F.col("patient_id") == "hot")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts > 1
