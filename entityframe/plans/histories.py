"""Jobs that put a person's whole history together: over all tables, and over all of their registrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.values import FLOATING_TYPES, shortest_number_text, value_text
from entityframe.operators.entities import ENTITY, key_of, roster
from entityframe.operators.identity import components
from entityframe.operators.summaries import source_column
from entityframe.operators.timeline import number_in_time
from entityframe.session import run_concurrently, stored, work_dir
from entityframe.sources.tables import CLINICAL_TABLES, ORDER_COLS, ROSTER_TABLE, data_columns, load_tables

# The column that dates each table's rows.
TIMES = {"allergies": "START", "claims_transactions": "FROMDATE", "conditions": "START", "encounters": "START", "immunizations": "DATE",
         "medications": "START", "observations": "DATE", "payer_transitions": "START_DATE", "procedure_records": "START"}

# Registrations belong to one person if they agree in all columns of one of these.
SAME_PERSON = [["SSN"], ["FIRST", "LAST", "BIRTHDATE"]]


def utc_time(df: DataFrame, column: Column) -> Column:
    """The column as a timestamp; dates count as midnight in UTC, whatever the session's zone."""
    time = column.cast("timestamp")
    return F.from_utc_timestamp(time, F.current_timezone()) if isinstance(df.select(column).schema[0].dataType, T.DateType) else time


def filled_values(df: DataFrame) -> Column:
    """A map from the row's own column names to their values as text, without nulls."""
    fields = [f for f in df.schema.fields if f.name not in ORDER_COLS]
    texts = [shortest_number_text(F.col(f.name)) if isinstance(f.dataType, FLOATING_TYPES) else value_text(F.col(f.name), f.dataType) for f in fields]
    return F.map_filter(F.map_from_arrays(F.array(*[F.lit(f.name) for f in fields]), F.array(*texts)), lambda _, v: v.isNotNull())


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster patient's rows of all clinical tables in time order, numbered from 0.

    Rows of one time go by table name, then in file order. `record` holds a
    row's filled columns as text.
    """
    tables = load_tables(spark, folder, [ROSTER_TABLE, *TIMES])

    def events(table: str) -> DataFrame:
        df = tables[table]
        return df.select(F.col(key_of(df, table)).alias(ENTITY), utc_time(df, source_column(df, table, TIMES[table])).alias("time"),
                         F.lit(table).alias("table_name"), filled_values(df).alias("record"), *ORDER_COLS)

    rows = reduce(DataFrame.unionByName, map(events, TIMES))
    return number_in_time(rows, ENTITY, "time", ["table_name", *ORDER_COLS], "position", roster(tables)).select(
        ENTITY, "position", "time", "table_name", "record")


def merge_patient_identities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the ten clinical tables under `out` with one id per person, and list the persons.

    The roster keeps the first row of each person's smallest id. Rows of the
    other ids, and rows without an id, go to `<out>/merged_registrations`
    with the person_id they belong to. In the other tables, keys of merged
    registrations become the person's id; all else stays, in file order.
    Returns person_id, merged_ids and linked_rows (rows of the other tables).
    """
    out = out or work_dir(spark, "merge_patient_identities")
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    patients, own = tables[ROSTER_TABLE], key_of(tables[ROSTER_TABLE], ROSTER_TABLE)
    ids = stored(components(patients, own, SAME_PERSON).select(F.col(ENTITY).alias("_ef_id"), "person_id"), "person-ids")
    # Stored by themselves, the few merged ids are seen to be few, and the tables are not shuffled to meet them.
    merged = stored(ids.where("_ef_id <> person_id"), "merged-ids")

    def renamed(table: str) -> DataFrame:
        df, key = tables[table], key_of(tables[table], table)
        return df.join(merged, F.col(key) == F.col("_ef_id"), "left").orderBy(*ORDER_COLS).select(
            *[F.coalesce("person_id", c).alias(c) if c == key else F.col(c) for c in data_columns(df)])

    columns, order = data_columns(patients), F.struct(*ORDER_COLS)
    kept = patients.join(merged, F.col(own) == F.col("_ef_id"), "left_anti").where(F.col(own).isNotNull())
    kept = kept.groupBy(own).agg(F.min_by(F.struct(*columns, *ORDER_COLS), order).alias("r")).select("r.*").orderBy(*ORDER_COLS).select(*columns)
    others = patients.join(merged, F.col(own) == F.col("_ef_id"), "left").where(F.col("person_id").isNotNull() | F.col(own).isNull())
    others = others.orderBy(*ORDER_COLS).select("person_id", *columns)
    linked_tables = [t for t in CLINICAL_TABLES if t != ROSTER_TABLE]
    run_concurrently([lambda: kept.write.parquet(f"{out}/{ROSTER_TABLE}.parquet"), lambda: others.write.parquet(f"{out}/merged_registrations"),
                      *[lambda t=t: renamed(t).write.parquet(f"{out}/{t}.parquet") for t in linked_tables]])

    rows = [spark.read.parquet(f"{out}/{t}.parquet").select(F.col(key_of(tables[t], t)).alias("person_id")) for t in linked_tables]
    linked = reduce(DataFrame.unionByName, rows).groupBy("person_id").agg(F.count("*").alias("linked_rows"))
    persons = ids.groupBy("person_id").agg(F.sort_array(F.collect_list(F.when(F.col("_ef_id") != F.col("person_id"), F.col("_ef_id")))).alias("merged_ids"))
    return persons.join(linked, "person_id", "left").withColumn("linked_rows", F.coalesce("linked_rows", F.lit(0)))
