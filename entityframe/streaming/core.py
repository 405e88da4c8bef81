"""Building blocks for the streaming jobs.

* File streams of source tables, with the same hidden order columns as batch
  reads (file path and row index inside the file).
* An upsert log: each micro-batch writes its changed rows to
  `<path>/batch=<id>`, replacing that partition, so replaying a batch after a
  restart rewrites the same partition instead of adding to it; the current
  state is the latest row per key.
* Rows of many tables in one stream: each row is carried in a struct column
  of its own table, next to the table's name; the other tables' are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.session import path_exists
from entityframe.sources.tables import BLOCK_COL, BLOCK_ROWS, FILE_COL, ORDER_COLS, ROW_COL, data_columns

BATCH = "batch"

# Timestamps that differ in a microsecond have different texts.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with file order columns; new files are new rows."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    df = r.parquet(folder)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.expr(f"_metadata.row_index DIV {BLOCK_ROWS}").alias(BLOCK_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def row_digest(columns: Sequence[str]) -> Column:
    """A SHA-256 digest of a whole row (nulls included) for exact-repeat state."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS), 256)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the micro-batch's partition of an upsert log."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, path: str, schema: T.StructType, up_to: int | None = None) -> DataFrame | None:
    """All batches of an upsert log (optionally only those up to a batch id)."""
    if not path_exists(spark, path):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    return df if up_to is None else df.where(F.col(BATCH) <= up_to)


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an upsert log (largest batch id)."""
    cols = [c for c in df.columns if c not in keys and c != BATCH]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, F.col(BATCH)).alias("_ef_v"))
            .select(*keys, *[F.col(f"_ef_v.{c}").alias(c) for c in cols]))


def together(streams: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """The rows of many tables as one stream: (table_name, patient_id, order columns, one struct per table)."""
    types = {t: df.select(*data_columns(df)).schema for t, df in streams.items()}
    parts = [df.select(F.lit(t).alias("table_name"), F.col(keys[t]).cast("string").alias("patient_id"), *ORDER_COLS,
                       *[(F.struct(*types[t].names) if u == t else F.lit(None).cast(types[u])).alias(f"_ef_{u}") for u in streams])
             for t, df in streams.items()]
    return reduce(DataFrame.unionByName, parts)


def rows_of(rows: DataFrame, table: str) -> DataFrame:
    """One table's rows out of those that `together` gives, with their order columns."""
    return rows.where(F.col("table_name") == table).select(f"_ef_{table}.*", *ORDER_COLS)


def stamp_order(df: DataFrame, batch_id: int) -> DataFrame:
    """Prefix the file order column with the batch id, so later batches sort after."""
    return df.withColumn(FILE_COL, F.concat(F.lpad(F.lit(str(batch_id)), 12, "0"), F.lit("|"), F.col(FILE_COL)))
