"""Any SQL query, answered for every patient from that patient's rows alone.

A query reads the wide records under the name `{records}`, as if they held a
single patient. It runs once for all patients: the text becomes a lateral
subquery of the roster, which Spark turns into joins and groups by patient.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.values import value_text
from entityframe.operators.entities import ENTITY, POS
from entityframe.operators.wide import PRESENT, Layout, has_table

OWN_ROWS = f"(SELECT * FROM {{records}} WHERE {ENTITY} = _ef_p._ef_id)"


@contextmanager
def unlogged() -> Iterator[None]:
    """Keep queries that are only tried out from filling the log with their errors."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    before, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = before


def needed_tables(spark: SparkSession, text: str, layout: Layout) -> list[tuple[str, ...]]:
    """The tables whose columns a query names; of each entry, a patient needs rows in one.

    The query is analysed without the columns that only those tables hold: if
    that fails, it needs them. One that can't be analysed at all raises.
    """
    types = {s.name: s.dtype for s in reversed(layout.slots)}
    holders = {name: tuple(s.table for s in layout.holders(name)) for name in layout.columns()}

    def analyse(names: list[str]) -> None:
        fields = [T.StructField(ENTITY, T.StringType()), T.StructField(POS, T.IntegerType()), *[T.StructField(n, types[n]) for n in names]]
        spark.sql(text, records=spark.createDataFrame([], T.StructType(fields)))

    analyse(list(holders))
    needed = []
    for tables in sorted(set(holders.values())):
        try:
            with unlogged():
                analyse([n for n, held in holders.items() if held != tables])
        except AnalysisException:
            needed.append(tables)
    return needed


def answers(records: DataFrame, text: str, layout: Layout) -> DataFrame:
    """(patient_id, result, rows_returned, error) of the query for every patient of `records`.

    `records` are stored wide records with their presence mask. `result` maps
    the columns of the first result row to text, and is empty without rows.
    A patient without rows in a table whose columns the query names has an
    error instead. `SELECT *` names no column.
    """
    spark = records.sparkSession
    needed = needed_tables(spark, text, layout)
    patients = records.groupBy(F.col(ENTITY).alias("_ef_id")).agg(F.max(PRESENT).alias(PRESENT))
    own = text.replace("{records}", OWN_ROWS)
    found = spark.sql(
        f"SELECT _ef_p.*, _ef_c.*, _ef_f.* FROM {{patients}} _ef_p LEFT JOIN LATERAL (SELECT count(*) FROM ({own})) _ef_c "
        f"LEFT JOIN LATERAL (({own}) LIMIT 1) _ef_f", patients=patients, records=records.drop(PRESENT))
    names, fields = found.columns[3:], found.schema.fields[3:]
    found = found.toDF(ENTITY, PRESENT, "rows_returned", *[f"_ef_{i}" for i in range(len(names))])

    missing: Column = F.lit(None).cast("string")
    for tables in reversed(needed):
        absent = ~F.greatest(F.lit(False), *[has_table(layout.tables.index(t)) for t in tables])
        missing = F.when(absent, f"missing source: {' or '.join(tables)}").otherwise(missing)
    values = F.array(*[value_text(F.col(f"_ef_{i}"), f.dataType) for i, f in enumerate(fields)])
    first = F.when(F.col("rows_returned") > 0, F.map_from_arrays(F.array(*map(F.lit, names)), values)).otherwise(
        F.create_map().cast("map<string,string>"))
    found = found.withColumn("error", missing)
    return found.select(ENTITY, *[F.when(F.col("error").isNull(), c).alias(n) for n, c in (("result", first), ("rows_returned", F.col("rows_returned")))],
                        "error")
