"""Stored wide records that follow new deliveries of the source tables.

Layout under the store root:

* `records/<refresh>/` - the wide records of the patients that were new or
  changed at that refresh.
* `index/<refresh>/` - one row per patient of the delivery: the fingerprint
  and length of the record, and the refresh that stored it.
* `changes/<refresh>/` - what the refresh found.

A refresh never touches earlier files. Its index is written last and counts
only when complete, so one that stops midway changes nothing, and a new try
writes to folders of its own. Records that no index row points to any more
are no longer part of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.operators.entities import ENTITY, POS, key_of
from entityframe.operators.wide import layout_of, wide_records
from entityframe.session import child_names, path_exists
from entityframe.sources.tables import ORDER_COLS, ROSTER_TABLE

# Up to so many changed patients are sent to all tasks, which then pass on only these patients' rows.
SENT_PATIENTS = 1_000_000


def hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row's values in the given columns, nulls included."""
    # Spark's hash passes over nulls, so where they stand is hashed as well.
    values = [F.col(f"`{c}`") for c in columns] + [F.col(f"`{c}`").isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def digested(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> dict[str, DataFrame]:
    """The tables with two hashes in place of all columns that the wide record takes from one table only.

    Their wide records differ where those of the whole tables do, and are much smaller.
    """
    layout, out = layout_of(tables), {}
    for t, df in tables.items():
        key, slots = key_of(df, t, roster_table), [s for s in layout.slots if s.table == t]
        kept = [s.source for s in slots if s.source == key or len(layout.holders(s.name)) > 1]
        one, two = hashes([s.source for s in slots if s.source not in kept])
        out[t] = df.select(*[F.col(f"`{c}`") for c in kept], one.alias("_ef_hash1"), two.alias("_ef_hash2"), *ORDER_COLS)
    return out


def fingerprints(records: DataFrame) -> DataFrame:
    """(patient_id, fingerprint, row_count): two 64-bit hashes over every value at every position, nulls included."""
    return records.groupBy(ENTITY).agg(
        F.concat_ws("-", *[F.hex(F.bit_xor(h)) for h in hashes(sorted(c for c in records.columns if c != ENTITY))]).alias("fingerprint"),
        F.count("*").alias("row_count"))


def rows_of(tables: Mapping[str, DataFrame], patients: DataFrame, roster_table: str = ROSTER_TABLE) -> dict[str, DataFrame]:
    """The tables as far as the wide records of these patients need them.

    A wide record has only patients of the roster, so where they are too many
    to send to all tasks, the roster alone is cut down to them.
    """
    few = patients.count() <= SENT_PATIENTS
    ids = F.broadcast(patients) if few else patients
    return {t: df.join(ids.withColumnRenamed(ENTITY, key), key, "left_semi") if few or t == roster_table else df
            for t, df in tables.items() for key in [key_of(df, t, roster_table)]}


def latest(spark: SparkSession, store: str) -> str | None:
    """The name of the last complete refresh."""
    done = [n for n in child_names(spark, f"{store}/index") if path_exists(spark, f"{store}/index/{n}/_SUCCESS")]
    return max(done, default=None)


def read_records(spark: SparkSession, store: str) -> DataFrame:
    """The wide records as of the last complete refresh."""
    index = spark.read.parquet(f"{store}/index/{latest(spark, store)}")
    folders = [r.refresh for r in index.select("refresh").distinct().collect()]  # one per refresh at most
    records = spark.read.option("mergeSchema", True).parquet(*[f"{store}/records/{f}" for f in folders])
    return records.join(index.select(ENTITY, "refresh"), [ENTITY, "refresh"], "left_semi").drop("refresh")


def refresh(spark: SparkSession, tables: Mapping[str, DataFrame], store: str, roster_table: str = ROSTER_TABLE) -> DataFrame:
    """Bring the store up to a delivery of all source tables; an empty store takes all patients.

    Returns (patient_id, change, row_count) of the patients that were added,
    removed or changed. Only their rows are merged into wide records again.
    """
    before = latest(spark, store)
    name = f"{int(before.split('-')[0]) + 1 if before else 0:010d}-{uuid.uuid4().hex[:8]}"
    schema = f"{ENTITY} string, fingerprint string, row_count long, refresh string"
    old = spark.read.parquet(f"{store}/index/{before}") if before else spark.createDataFrame([], schema)
    new = fingerprints(wide_records(digested(tables, roster_table), roster_table))
    old = old.select(ENTITY, F.col("fingerprint").alias("_ef_was"), F.col("refresh").alias("_ef_in"))
    same = F.col("fingerprint").eqNullSafe(F.col("_ef_was"))
    change = F.when(F.col("_ef_was").isNull(), "added").when(F.col("fingerprint").isNull(), "removed").when(~same, "changed")
    new.join(old, ENTITY, "full").select(ENTITY, "fingerprint", F.coalesce("row_count", F.lit(0)).alias("row_count"), "_ef_in", change.alias("change")) \
        .write.parquet(f"{store}/changes/{name}")
    found = spark.read.parquet(f"{store}/changes/{name}")

    stale = found.where("change IN ('added', 'changed')").select(ENTITY)
    if not stale.isEmpty():
        # Wide records come by patient already, so each patient's rows lie together without another shuffle.
        own = rows_of(tables, stale, roster_table) if before else tables
        wide_records(own, roster_table).withColumn("refresh", F.lit(name)).sortWithinPartitions(ENTITY, POS).write.parquet(f"{store}/records/{name}")
    kept = found.where("fingerprint IS NOT NULL").select(
        ENTITY, "fingerprint", "row_count", F.when(F.col("change").isNull(), F.col("_ef_in")).otherwise(F.lit(name)).alias("refresh"))
    kept.write.parquet(f"{store}/index/{name}")
    return found.where("change IS NOT NULL").select(ENTITY, "change", "row_count")
