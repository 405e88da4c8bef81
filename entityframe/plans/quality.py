"""Data-quality jobs over the source tables: repeats, nulls, profiles, rules.

Jobs that store cleaned tables write them under a fresh work folder (or the
`out` folder given), one Parquet table per source, rows in file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.values import cents, is_decimal_text
from entityframe.operators import entities, quality
from entityframe.operators.entities import ENTITY
from entityframe.operators.summaries import source_column
from entityframe.session import run_concurrently, work_dir
from entityframe.sources.tables import (
    CLINICAL_TABLES, ORDER_COLS, ROSTER_TABLE, SOURCE_TABLES, data_columns, load_table, load_tables,
)

# Placeholder texts that stand for a missing value in exported tables.
DEFAULT_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# The event-time column of each clinical table, for time spans.
TIME_COLUMNS = {
    "allergies": "START",
    "claims_transactions": "FROMDATE",
    "conditions": "START",
    "encounters": "START",
    "immunizations": "DATE",
    "medications": "START",
    "observations": "DATE",
    "payer_transitions": "START_DATE",
    "procedure_records": "START",
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _write_in_file_order(df: DataFrame, path: str) -> None:
    """Store a table's own columns with rows in their original file order."""
    df.orderBy(*ORDER_COLS).select(*data_columns(df)).write.mode("overwrite").parquet(path)


def dedupe_source_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drop exact repeated rows of every table (first copy kept, file order) and count them."""
    out = out or work_dir(spark, "dedupe_source_rows")
    tables = load_tables(spark, folder, SOURCE_TABLES)
    run_concurrently([lambda name=name, df=df: _write_in_file_order(quality.dedupe(df), f"{out}/{name}")
                      for name, df in tables.items()])
    return _union([quality.repeat_counts(df, spark.read.schema(df.select(*data_columns(df)).schema).parquet(f"{out}/{name}"))
                   .select(F.lit(name).alias("table_name"), "*")
                   for name, df in tables.items()])


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, nulls, empty texts, all-null flag, type name."""
    tables = load_tables(spark, folder, SOURCE_TABLES)
    return _union([quality.null_profile(df, name) for name, df in tables.items()])


def observation_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per observation code: numeric, text and missing values and numeric range."""
    return quality.value_profile(load_table(spark, folder, "observations"))


def patient_table_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster patient and clinical table: rows and first and last event time."""
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    parts = []
    for name, col in TIME_COLUMNS.items():
        df = tables[name]
        key = entities.key_of(df, name)
        parts.append(df.select(
            F.col(key).alias(ENTITY), F.lit(name).alias("table_name"),
            source_column(df, name, col).cast("timestamp").alias("_ef_t"),
        ))
    per = (_union(parts).where(F.col(ENTITY).isNotNull())
           .groupBy(ENTITY, "table_name")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("_ef_t").alias("first_time"), F.max("_ef_t").alias("last_time")))
    return entities.on_roster(per, entities.roster(tables)).select(
        ENTITY, "table_name", F.col("rows").cast("bigint"), "first_time", "last_time")


def claims_totals_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster patient: claim lines, claims and money totals exact to the cent."""
    tables = load_tables(spark, folder, ["claims_transactions", ROSTER_TABLE])
    c = tables["claims_transactions"]
    key = entities.key_of(c, "claims_transactions")
    zero = F.lit(0).cast("decimal(38,2)")
    per = c.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(ENTITY)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CLAIMID").alias("claims"),
        F.sum(F.when(F.col("TYPE") == F.lit("CHARGE"), cents(F.col("AMOUNT")))).alias("charges"),
        *[F.sum(cents(F.col(m))).alias(m.lower()) for m in ("PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING")],
    )
    per = entities.on_roster(per, entities.roster(tables))
    return per.select(
        ENTITY, F.col("lines").cast("bigint"), F.col("claims").cast("bigint"),
        *[F.coalesce(F.col(m), zero).cast("decimal(38,2)").alias(m)
          for m in ("charges", "payments", "adjustments", "transfers", "outstanding")],
    )


def roster_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids listed more than once, and whether all copies are identical."""
    p = load_table(spark, folder, ROSTER_TABLE)
    key = entities.key_of(p, ROSTER_TABLE)
    whole = F.struct(*[F.col(c) for c in data_columns(p)])
    per_row = p.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(ENTITY), whole.alias("_ef_k")).count()
    per_id = per_row.groupBy(ENTITY).agg(F.sum("count").alias("copies"), F.count(F.lit(1)).alias("_ef_versions"))
    return per_id.where(F.col("copies") >= 2).select(
        ENTITY, F.col("copies").cast("bigint"), (F.col("_ef_versions") == 1).alias("identical"))


def battery_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster patient: which tables the battery needs are present, and what is missing."""
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    roster_ids = entities.roster(tables)
    needed = {"medications": "has_medications", "conditions": "has_conditions", "procedure_records": "has_procedures"}
    parts = []
    for name in needed:
        df = tables[name]
        key = entities.key_of(df, name)
        parts.append(df.select(F.col(key).alias(ENTITY), F.lit(name).alias("table_name")))
    present = _union(parts).where(F.col(ENTITY).isNotNull()).groupBy(ENTITY).agg(
        *[F.max(F.col("table_name") == F.lit(t)).alias(flag) for t, flag in needed.items()])
    joined = roster_ids.join(present, on=ENTITY, how="left")
    flags = {flag: F.coalesce(F.col(flag), F.lit(False)) for flag in needed.values()}
    missing = F.concat_ws(", ", *[F.when(~flags[flag], F.lit(t)) for t, flag in sorted(needed.items())])
    return joined.select(
        ENTITY, *[flags[f].alias(f) for f in ("has_medications", "has_conditions", "has_procedures")],
        (flags["has_medications"] & flags["has_conditions"] & flags["has_procedures"]).alias("ready"),
        missing.alias("missing"),
    )


def payer_periods_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster patient with insurance rows: periods, payers, first start, last end, open periods."""
    tables = load_tables(spark, folder, ["payer_transitions", ROSTER_TABLE])
    t = tables["payer_transitions"]
    key = entities.key_of(t, "payer_transitions")
    per = t.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(ENTITY)).agg(
        F.count(F.lit(1)).alias("periods"), F.count_distinct("PAYER").alias("payers"),
        F.min("START_DATE").alias("first_start"), F.max("END_DATE").alias("last_end"),
        F.count_if(F.col("END_DATE").isNull()).alias("open_periods"),
    )
    return entities.on_roster(per, entities.roster(tables)).select(
        ENTITY, F.col("periods").cast("bigint"), F.col("payers").cast("bigint"),
        "first_start", "last_end", F.col("open_periods").cast("bigint"))


def normalize_null_tokens(spark: SparkSession, folder: str, tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                          out: str | None = None) -> DataFrame:
    """Turn exact placeholder texts into nulls in every text column; store and count."""
    out = out or work_dir(spark, "normalize_null_tokens")
    tables = load_tables(spark, folder, SOURCE_TABLES)
    run_concurrently([lambda name=name, df=df: _write_in_file_order(quality.replace_tokens(df, tokens)[0], f"{out}/{name}")
                      for name, df in tables.items()])
    return _union([quality.token_counts(df, name, tokens) for name, df in tables.items()])


def validate_source_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every source row against the rules the joins rely on.

    Stores `<out>/rows/<table>/status=passed` (clean rows, file order),
    `<out>/rows/<table>/status=quarantine` (failing rows with their reasons),
    `<out>/quarantine` (table, row index, reason) and `<out>/counts` (rows per
    table and reason); returns (table_name, row_index, reason).
    """
    out = out or work_dir(spark, "validate_source_tables")
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    roster_ids = entities.roster(tables).withColumn("_ef_on", F.lit(True))
    failures, writes = [], []
    for name, df in tables.items():
        key = entities.key_of(df, name)
        indexed = entities.row_index(df)
        checks = {}
        if name != ROSTER_TABLE:
            indexed = indexed.join(roster_ids.withColumnRenamed(ENTITY, key), on=key, how="left")
            checks["null_key"] = F.col(key).isNull()
            checks["orphan_key"] = F.col(key).isNotNull() & F.col("_ef_on").isNull()
        if name == "observations":
            checks["bad_number"] = (F.col("TYPE") == F.lit("numeric")) & ~F.coalesce(is_decimal_text(F.col("VALUE")), F.lit(False))
        staged = indexed.select(
            *data_columns(df), "row_index", quality.reasons(checks).alias("reasons"),
        ).withColumn("status", F.when(F.size("reasons") == 0, F.lit("passed")).otherwise(F.lit("quarantine")))
        # One pass per table: passing and failing rows land in two partitions,
        # each in file order.
        writes.append(lambda staged=staged, name=name: staged.orderBy("row_index").write.mode("overwrite")
                      .partitionBy("status").parquet(f"{out}/rows/{name}"))
        failures.append(f"{out}/rows/{name}")
    run_concurrently(writes)
    stored = _union([
        spark.read.schema("row_index bigint, reasons array<string>, status string").parquet(path)
        .where(F.col("status") == F.lit("quarantine"))
        .select(F.lit(name).alias("table_name"), "row_index", F.explode("reasons").alias("reason"))
        for name, path in zip(tables, failures)
    ])
    stored.write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(f"{out}/counts")
    return quarantine


def approx_patients_per_code(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per observation code: exact rows and estimated distinct roster patients.

    HyperLogLog++ sketches merge map side, so a code shared by every patient
    costs one sketch per task, not a distinct (code, patient) shuffle.
    """
    tables = load_tables(spark, folder, ["observations", ROSTER_TABLE])
    obs = tables["observations"]
    kept = entities.on_roster(obs, entities.roster(tables), entities.key_of(obs, "observations"))
    out = kept.where(F.col("CODE").isNotNull()).groupBy("CODE").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("PATIENT", rsd).alias("patients_estimate"))
    return out.select("CODE", F.col("rows").cast("bigint"), F.col("patients_estimate").cast("bigint"))


def approx_observation_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per observation code: approximate p50, p90 and p99 of its numeric values."""
    obs = load_table(spark, folder, "observations")
    v = F.when(is_decimal_text(F.col("VALUE")), F.trim(F.col("VALUE")).try_cast("double"))
    vals = obs.where(F.col("CODE").isNotNull()).select("CODE", v.alias("_ef_v")).where(F.col("_ef_v").isNotNull())
    out = vals.groupBy("CODE").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_ef_v", [0.5, 0.9, 0.99], accuracy).alias("_ef_q"))
    return out.select("CODE", F.col("n").cast("bigint"),
                      F.col("_ef_q")[0].alias("p50"), F.col("_ef_q")[1].alias("p90"), F.col("_ef_q")[2].alias("p99"))


_NUMERIC_SQL = r"regexp_full_match(trim(VALUE), '[+-]?[0-9]+(\.[0-9]+)?')"

OBSERVATION_VALUE_PROFILE_SQL = f"""
SELECT CODE, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce({_NUMERIC_SQL}, false)) AS BIGINT) AS numeric_values,
       CAST(count(*) FILTER (WHERE NOT coalesce({_NUMERIC_SQL}, false)
                              AND VALUE IS NOT NULL AND trim(VALUE) <> '') AS BIGINT) AS text_values,
       CAST(count(*) FILTER (WHERE VALUE IS NULL OR trim(VALUE) = '') AS BIGINT) AS missing_values,
       min(CASE WHEN {_NUMERIC_SQL} THEN CAST(trim(VALUE) AS DOUBLE) END) AS min_value,
       max(CASE WHEN {_NUMERIC_SQL} THEN CAST(trim(VALUE) AS DOUBLE) END) AS max_value,
       avg(CASE WHEN {_NUMERIC_SQL} THEN CAST(trim(VALUE) AS DOUBLE) END) AS mean_value
FROM observations WHERE CODE IS NOT NULL GROUP BY CODE
"""

PATIENT_TABLE_SPANS_SQL = """
WITH roster AS (SELECT DISTINCT Id AS k FROM patients WHERE Id IS NOT NULL),
ev AS (
    SELECT PATIENT AS k, 'allergies' AS table_name, CAST(allergies_allergies_START AS TIMESTAMPTZ) AS t FROM allergies
    UNION ALL SELECT PATIENTID, 'claims_transactions', FROMDATE FROM claims_transactions
    UNION ALL SELECT PATIENT, 'conditions', CAST(START AS TIMESTAMPTZ) FROM conditions
    UNION ALL SELECT PATIENT, 'encounters', START FROM encounters
    UNION ALL SELECT PATIENT, 'immunizations', DATE FROM immunizations
    UNION ALL SELECT PATIENT, 'medications', START FROM medications
    UNION ALL SELECT PATIENT, 'observations', DATE FROM observations
    UNION ALL SELECT PATIENT, 'payer_transitions', START_DATE FROM payer_transitions
    UNION ALL SELECT PATIENT, 'procedure_records', START FROM procedure_records)
SELECT k AS patient_id, table_name, CAST(count(*) AS BIGINT) AS rows, min(t) AS first_time, max(t) AS last_time
FROM ev WHERE k IN (SELECT k FROM roster) GROUP BY k, table_name
"""

CLAIMS_TOTALS_PER_PATIENT_SQL = """
SELECT PATIENTID AS patient_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT CLAIMID) AS BIGINT) AS claims,
       CAST(coalesce(sum(CASE WHEN TYPE = 'CHARGE' THEN round(AMOUNT::DECIMAL(38,10), 2) END), 0) AS DECIMAL(38,2)) AS charges,
       CAST(coalesce(sum(round(PAYMENTS::DECIMAL(38,10), 2)), 0) AS DECIMAL(38,2)) AS payments,
       CAST(coalesce(sum(round(ADJUSTMENTS::DECIMAL(38,10), 2)), 0) AS DECIMAL(38,2)) AS adjustments,
       CAST(coalesce(sum(round(TRANSFERS::DECIMAL(38,10), 2)), 0) AS DECIMAL(38,2)) AS transfers,
       CAST(coalesce(sum(round(OUTSTANDING::DECIMAL(38,10), 2)), 0) AS DECIMAL(38,2)) AS outstanding
FROM claims_transactions WHERE PATIENTID IN (SELECT Id FROM patients WHERE Id IS NOT NULL) GROUP BY PATIENTID
"""

ROSTER_DUPLICATES_SQL = """
WITH per_row AS (SELECT Id, p, count(*) AS n FROM (SELECT Id, patients AS p FROM patients) WHERE Id IS NOT NULL GROUP BY Id, p)
SELECT Id AS patient_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM per_row GROUP BY Id HAVING sum(n) >= 2
"""

BATTERY_READINESS_SQL = """
WITH roster AS (SELECT DISTINCT Id AS patient_id FROM patients WHERE Id IS NOT NULL),
f AS (SELECT patient_id,
        patient_id IN (SELECT PATIENT FROM medications WHERE PATIENT IS NOT NULL) AS has_medications,
        patient_id IN (SELECT PATIENT FROM conditions WHERE PATIENT IS NOT NULL) AS has_conditions,
        patient_id IN (SELECT PATIENT FROM procedure_records WHERE PATIENT IS NOT NULL) AS has_procedures
      FROM roster)
SELECT patient_id, has_medications, has_conditions, has_procedures,
       has_medications AND has_conditions AND has_procedures AS ready,
       concat_ws(', ', CASE WHEN NOT has_conditions THEN 'conditions' END,
                       CASE WHEN NOT has_medications THEN 'medications' END,
                       CASE WHEN NOT has_procedures THEN 'procedure_records' END) AS missing
FROM f
"""

PAYER_PERIODS_PER_PATIENT_SQL = """
SELECT PATIENT AS patient_id, CAST(count(*) AS BIGINT) AS periods, CAST(count(DISTINCT PAYER) AS BIGINT) AS payers,
       min(START_DATE) AS first_start, max(END_DATE) AS last_end,
       CAST(count(*) FILTER (WHERE END_DATE IS NULL) AS BIGINT) AS open_periods
FROM payer_transitions WHERE PATIENT IN (SELECT Id FROM patients WHERE Id IS NOT NULL) GROUP BY PATIENT
"""

DEDUPE_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS removed_rows"
    for t in SOURCE_TABLES
)


def encounter_costs_per_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer: encounters, claim cost and payer coverage, exact to the cent.

    Encounters are totalled per payer id first, so the join sees one row per
    payer; ids that `payers` lacks keep their totals under a null name.
    """
    money = "decimal(38,2)"
    totals = load_table(spark, folder, "encounters").groupBy(F.col("PAYER").alias("payer_id")).agg(
        F.count("*").alias("encounters"), *[F.sum(cents(F.col(c))).cast(money).alias(c) for c in ("TOTAL_CLAIM_COST", "PAYER_COVERAGE")])
    names = load_table(spark, folder, "payers").select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t)
    return names.join(totals, "payer_id", "full").select(
        "payer_id", "payer_name", zero("encounters", "bigint").alias("encounters"),
        zero("TOTAL_CLAIM_COST", money).alias("total_claim_cost"), zero("PAYER_COVERAGE", money).alias("payer_coverage"))


ENCOUNTER_COSTS_PER_PAYER_SQL = """
SELECT payer_id, any_value(NAME) AS payer_name, count(e.PAYER) AS encounters,
       CAST(coalesce(sum(CAST(round(TOTAL_CLAIM_COST, 2) AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS total_claim_cost,
       CAST(coalesce(sum(CAST(round(PAYER_COVERAGE, 2) AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS payer_coverage
FROM (SELECT Id AS payer_id FROM payers UNION SELECT PAYER FROM encounters) ids
LEFT JOIN payers ON payers.Id = payer_id LEFT JOIN encounters e ON e.PAYER = payer_id
GROUP BY payer_id
"""
