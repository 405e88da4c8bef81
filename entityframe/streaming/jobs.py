"""Streaming jobs: ingest, clinical activity, run-log summary, orphan release, battery.

Every job reads file streams, keeps its progress in a checkpoint folder and
runs until the available input is consumed (`availableNow`); calling it again
with the same checkpoint resumes where it stopped. Stored outputs are written
per micro-batch into `batch=<id>` partitions that a replay overwrites, so a
restart at any point neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.operators import battery, runlog
from entityframe.operators.entities import ENTITY, key_of
from entityframe.operators.summaries import source_column
from entityframe.sources.tables import CLINICAL_TABLES, ORDER_COLS, ROSTER_TABLE, data_columns
from entityframe.streaming.core import (
    BATCH, latest, read_log, row_digest, rows_of, stamp_order, together, write_batch,
)


# -- ingest ------------------------------------------------------------------

def ingest(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Store each distinct streamed row exactly once, however far apart copies arrive.

    Deduplication state holds a SHA-256 digest per distinct row (no
    watermark, so late rows are never dropped); the Parquet file sink commits
    each batch exactly once through its own log.
    """
    cols = data_columns(stream)
    distinct = stream.select(*cols).withColumn("_ef_digest", row_digest(cols)).dropDuplicates(["_ef_digest"])
    (distinct.select(*cols).writeStream.format("parquet").option("path", table_path)
     .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True)
     .start().awaitTermination())


# -- clinical activity -------------------------------------------------------

_COUNTS = "counts"
_DISTINCTS = "distincts"


def clinical_activity(streams: Mapping[str, DataFrame], store: str, checkpoint: str) -> None:
    """Maintain per-patient row counts, distinct medications and procedures, latest encounter.

    Two stateful queries over one narrow union of the table streams: running
    per-patient counts and maxima, and distinct (patient, kind, value) pairs
    counted per patient. Both upsert their changed patients per batch.
    """
    parts = []
    for t, df in streams.items():
        key = key_of(df, t)
        med = source_column(df, t, "DESCRIPTION") if t == "medications" else F.lit(None).cast("string")
        proc = source_column(df, t, "CODE") if t == "procedure_records" else F.lit(None).cast("string")
        enc = source_column(df, t, "START").cast("timestamp") if t == "encounters" else F.lit(None).cast("timestamp")
        parts.append(df.select(F.col(key).cast("string").alias(ENTITY), F.lit(t).alias("table_name"),
                               med.alias("_m"), proc.alias("_p"), enc.alias("_e")))
    narrow = parts[0]
    for p in parts[1:]:
        narrow = narrow.unionByName(p)
    narrow = narrow.where(F.col(ENTITY).isNotNull())
    tables = sorted(streams)
    counts = narrow.groupBy(ENTITY).agg(
        *[F.count_if(F.col("table_name") == F.lit(t)).alias(f"n_{t}") for t in tables],
        F.max("_e").alias("latest_encounter"))
    pairs = narrow.select(ENTITY, F.when(F.col("_m").isNotNull(), F.lit("m")).when(F.col("_p").isNotNull(), F.lit("p"))
                          .alias("kind"), F.coalesce("_m", "_p").alias("value")).where(F.col("kind").isNotNull())
    distincts = pairs.dropDuplicates([ENTITY, "kind", "value"]).groupBy(ENTITY).agg(
        F.count_if(F.col("kind") == "m").alias("unique_medications"),
        F.count_if(F.col("kind") == "p").alias("unique_procedures"))
    for name, agg in ((_COUNTS, counts), (_DISTINCTS, distincts)):
        path = f"{store}/{name}"
        (agg.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/{name}")
         .foreachBatch(lambda df, bid, path=path: write_batch(df, path, bid))
         .trigger(availableNow=True).start().awaitTermination())


def current_clinical_activity(spark: SparkSession, store: str, tables=CLINICAL_TABLES) -> DataFrame:
    """The maintained summary: one row per patient seen on the roster so far."""
    tables = sorted(tables)
    cschema = T.StructType([T.StructField(ENTITY, T.StringType())]
                           + [T.StructField(f"n_{t}", T.LongType()) for t in tables]
                           + [T.StructField("latest_encounter", T.TimestampType())])
    dschema = T.StructType([T.StructField(ENTITY, T.StringType()), T.StructField("unique_medications", T.LongType()),
                            T.StructField("unique_procedures", T.LongType())])
    counts = latest(read_log(spark, f"{store}/{_COUNTS}", cschema), [ENTITY])
    dlog = read_log(spark, f"{store}/{_DISTINCTS}", dschema)
    on = counts.where(F.col(f"n_{ROSTER_TABLE}") > 0)
    if dlog is not None:
        on = on.join(latest(dlog, [ENTITY]), ENTITY, "left")
    else:
        on = on.withColumn("unique_medications", F.lit(None)).withColumn("unique_procedures", F.lit(None))
    return on.select(
        ENTITY, F.greatest(*[F.col(f"n_{t}") for t in tables]).cast("bigint").alias("total_records"),
        F.coalesce("unique_medications", F.lit(0)).cast("bigint").alias("unique_medications"),
        F.coalesce("unique_procedures", F.lit(0)).cast("bigint").alias("unique_procedures"),
        "latest_encounter")


# -- run-log summary ---------------------------------------------------------

_PER_PATIENT = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("patient_id", T.StringType()),
                             T.StructField("all_succeeded", T.BooleanType()),
                             T.StructField("total_seconds", T.DoubleType())])


def run_log_summary(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Maintain per-run battery summaries as the run log streams in.

    Exact repeats count once (digest dedup state, no watermark). Per (run,
    patient) outcomes are a running aggregation; each batch upserts them and
    recomputes the summary of the runs it touched from the stored outcomes.
    """
    cols = data_columns(stream)
    d = stream.select(*cols).withColumn("_ef_digest", row_digest(cols)).dropDuplicates(["_ef_digest"])
    per = d.groupBy("run_id", "patient_id").agg(F.bool_and("success").alias("all_succeeded"),
                                                 F.sum("seconds").alias("total_seconds"))

    def apply(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{store}/patients", bid)
        outcomes = latest(read_log(spark, f"{store}/patients", _PER_PATIENT, bid), ["run_id", "patient_id"])
        touched = spark.read.parquet(f"{store}/patients/{BATCH}={bid}").select("run_id").distinct()
        mine = outcomes.join(touched, "run_id", "left_semi")
        summary = mine.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("patients"), F.count_if("all_succeeded").alias("successful_patients"),
            F.sum("total_seconds").alias("total_query_seconds"), F.min("total_seconds").alias("fastest_patient_seconds"),
            F.max("total_seconds").alias("slowest_patient_seconds"), F.avg("total_seconds").alias("mean_patient_seconds"))
        write_batch(summary.select(
            "run_id", F.col("patients").cast("bigint"), F.col("successful_patients").cast("bigint"),
            (F.col("patients") - F.col("successful_patients")).cast("bigint").alias("failed_patients"),
            F.try_divide(F.col("successful_patients"), F.col("patients")).alias("success_rate"),
            "total_query_seconds",
            runlog.queries_per_second(F.lit(3) * F.col("patients"), F.col("total_query_seconds")).alias("queries_per_second"),
            "fastest_patient_seconds", "slowest_patient_seconds", "mean_patient_seconds"), f"{store}/summary", bid)

    (per.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
     .trigger(availableNow=True).start().awaitTermination())


RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("patients", T.LongType()),
    T.StructField("successful_patients", T.LongType()), T.StructField("failed_patients", T.LongType()),
    T.StructField("success_rate", T.DoubleType()), T.StructField("total_query_seconds", T.DoubleType()),
    T.StructField("queries_per_second", T.DoubleType()), T.StructField("fastest_patient_seconds", T.DoubleType()),
    T.StructField("slowest_patient_seconds", T.DoubleType()), T.StructField("mean_patient_seconds", T.DoubleType()),
])


def current_run_summary(spark: SparkSession, store: str) -> DataFrame:
    return latest(read_log(spark, f"{store}/summary", RUN_SUMMARY_SCHEMA), ["run_id"])


# -- orphan release ----------------------------------------------------------

def orphan_release(patients: DataFrame, observations: DataFrame, store: str, checkpoint: str,
                   table: str = "observations") -> None:
    """Route streamed rows to a clean table or quarantine; release them when their patient arrives.

    Per batch: the roster grows by the batch's patient ids; quarantined rows
    of earlier batches plus the batch's rows are split into released rows
    (patient on the roster, written to `clean/batch=<id>`) and held rows
    (`quarantine/batch=<id>` holds everything still waiting).
    """
    schema = observations.select(*data_columns(observations)).schema
    pkey = key_of(patients, ROSTER_TABLE)
    okey = key_of(observations, table)
    union = together({ROSTER_TABLE: patients, table: observations}, {ROSTER_TABLE: pkey, table: okey})

    def apply(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        ids = batch.where((F.col("table_name") == ROSTER_TABLE) & F.col(ENTITY).isNotNull()).select(ENTITY).distinct()
        write_batch(ids, f"{store}/roster", bid)
        roster_ids = read_log(spark, f"{store}/roster", T.StructType([T.StructField(ENTITY, T.StringType())]), bid) \
            .select(ENTITY).distinct()
        rows = stamp_order(rows_of(batch, table), bid).withColumn(ENTITY, F.col(okey).cast("string"))
        held_schema = T.StructType(list(schema.fields) + [T.StructField(c, t) for c, t in
                                   (("_ef_file", T.StringType()), ("_ef_block", T.LongType()), ("_ef_row", T.LongType()))])
        prev = read_log(spark, f"{store}/quarantine", held_schema)
        if prev is not None:
            prev = prev.where(F.col(BATCH) == bid - 1).drop(BATCH).withColumn(ENTITY, F.col(okey).cast("string"))
            rows = rows.unionByName(prev)
        cols = [*schema.fieldNames(), *ORDER_COLS]
        # Both tables are written from one join.
        matched = rows.join(roster_ids.withColumn("_ef_known", F.lit(True)), ENTITY, "left").select(*cols, "_ef_known").persist()
        write_batch(matched.where("_ef_known").select(*cols), f"{store}/clean", bid)
        write_batch(matched.where("_ef_known IS NULL").select(*cols), f"{store}/quarantine", bid)
        matched.unpersist()

    (union.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
     .trigger(availableNow=True).start().awaitTermination())


def current_quarantine(spark: SparkSession, store: str, schema: T.StructType, table_key: str = "PATIENT") -> DataFrame:
    """Rows still held after the last batch, with why: no key, or a key not on the roster."""
    full = T.StructType(list(schema.fields) + [T.StructField(c, t) for c, t in
                        (("_ef_file", T.StringType()), ("_ef_block", T.LongType()), ("_ef_row", T.LongType()))])
    log = read_log(spark, f"{store}/quarantine", full)
    last = log.agg(F.max(BATCH)).first()[0]
    held = log.where(F.col(BATCH) == last)
    return held.select(*schema.fieldNames(), F.when(F.col(table_key).isNull(), F.lit("null_key"))
                       .otherwise(F.lit("orphan_key")).alias("reason"))


def current_clean(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(c, t) for c, t in
                        (("_ef_file", T.StringType()), ("_ef_block", T.LongType()), ("_ef_row", T.LongType()))])
    return read_log(spark, f"{store}/clean", full).select(*schema.fieldNames())


# -- query battery -----------------------------------------------------------

# Stored battery rows are partitioned by a hash bucket of the patient key, so
# recomputing a batch's patients reads only the buckets they fall in. More
# buckets prune more for small batches but write more folders per batch.
BATTERY_BUCKETS = 16


def _bucket(c, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(c.cast("string")), F.lit(buckets)).cast("int")


def query_battery(streams: Mapping[str, DataFrame], store: str, checkpoint: str,
                  buckets: int = BATTERY_BUCKETS) -> None:
    """Keep the battery's log current: each batch reruns it for the patients it touched.

    Rows are stored per batch, table and patient-hash bucket, in one pass over
    the batch; its touched patients are the keys it carries. Their three
    outcomes are recomputed over their stored rows only (partition pruning
    skips other buckets) and upserted into the log.
    """
    union = together(streams, {t: key_of(df, t) for t, df in streams.items()})
    schema = T.StructType([*union.schema.fields, T.StructField("_ef_bucket", T.IntegerType())])

    def apply(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        rows = stamp_order(batch, bid).withColumn("_ef_bucket", _bucket(F.col(ENTITY), buckets))
        rows.write.mode("overwrite").partitionBy("table_name", "_ef_bucket").parquet(f"{store}/rows/{BATCH}={bid}")
        history = read_log(spark, f"{store}/rows", schema, bid)
        write_batch(history.where((F.col(BATCH) == bid) & F.col(ENTITY).isNotNull()).select(ENTITY, "_ef_bucket").distinct(), f"{store}/touched", bid)
        touched = spark.read.parquet(f"{store}/touched/{BATCH}={bid}")
        hit = [r[0] for r in touched.select("_ef_bucket").distinct().collect()]
        mine = history.where(F.col("_ef_bucket").isin(hit)).join(touched, ENTITY, "left_semi")
        tables = {t: rows_of(mine, t) for t in streams}
        outs = [battery.outcomes(q, tables) for q in battery.BATTERY]
        log = outs[0]
        for o in outs[1:]:
            log = log.unionByName(o)
        write_batch(log, f"{store}/log", bid)

    (union.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
     .trigger(availableNow=True).start().awaitTermination())


def current_battery_log(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType.fromDDL(battery.LOG_SCHEMA)
    return latest(read_log(spark, f"{store}/log", schema), ["patient_id", "query_name"])
