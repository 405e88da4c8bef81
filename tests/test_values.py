import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.values import is_decimal_text, plain_double_text, sql_literal, value_text


def test_plain_double_text_reads_back(spark):
    vals = [1.5e7, 1.23e-5, -2.5e20, 123.456, 0.1, 0.0, -7.0, 1e300, 5e-324, 12345678.9]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    out = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    for v, s in zip(vals, out):
        assert "E" not in s and float(s) == v


def test_decimal_text_classification(spark):
    rows = [("72.4",), ("120 ",), (" -3",), ("NA",), ("",), (None,), ("1e5",), ("7.",), ("+0.50",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(is_decimal_text(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, None, False, False, True]


def test_sql_literal_rules(spark):
    # Made-up values for the test, including awkward text.
    schema = "s string, d double, n bigint, b boolean, dt date"
    rows = [("it's\nx\r\\", float("nan"), 7, True, None), ("", float("inf"), None, None, None),
            (None, 2.5, -1, False, None)]
    df = spark.createDataFrame(rows, schema).withColumn("dt", F.to_date(F.lit("2020-01-02")))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(*[sql_literal(F.col(c), types[c]).alias(c) for c in df.columns]).collect()
    assert out[0]["s"] == "'it''s x\r\\'"
    assert out[0]["d"] == "NULL" and out[1]["d"] == "NULL" and out[2]["d"] == "2.5"
    assert out[0]["n"] == "7" and out[1]["n"] == "NULL"
    assert out[0]["b"] == "'true'" and out[1]["b"] == "NULL"
    assert out[1]["s"] == "NULL" and out[2]["s"] == "NULL"
    assert out[0]["dt"] == "'2020-01-02'"


def test_value_text_dates_and_numbers(spark):
    df = spark.sql("SELECT DATE'1929-02-02' AS d, CAST(20310.0 AS DOUBLE) AS x, CAST(12 AS BIGINT) AS n")
    types = {f.name: f.dataType for f in df.schema.fields}
    r = df.select(*[value_text(F.col(c), types[c]).alias(c) for c in df.columns]).first()
    assert (r["d"], r["x"], r["n"]) == ("1929-02-02", "20310.0", "12")
    assert not math.isnan(float(r["x"]))
    assert isinstance(types["x"], T.DoubleType)
