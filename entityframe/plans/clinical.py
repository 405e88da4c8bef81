"""Per-patient clinical queries over a folder of source tables.

Each job takes a Spark session and the folder holding one Parquet file per
table, and returns a DataFrame with one row per roster patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityframe.operators import summaries
from entityframe.sources.tables import CLINICAL_TABLES, load_tables


def clinical_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct medications, distinct procedures and latest encounter per patient."""
    return summaries.clinical_activity(load_tables(spark, folder, CLINICAL_TABLES))


def clinical_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct medication and distinct condition descriptions per patient."""
    return summaries.clinical_record_count(load_tables(spark, folder, CLINICAL_TABLES))


def approx_clinical_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical record count with estimated distinct counts, for the full population."""
    return summaries.approx_clinical_record_count(load_tables(spark, folder, CLINICAL_TABLES))


def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Names, gender and birth date from each patient's first roster row."""
    return summaries.patient_demographics(load_tables(spark, folder, ["patients"]))


def healthcare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses, coverage and distinct procedure codes per patient."""
    return summaries.healthcare_summary(load_tables(spark, folder, ["patients", "procedure_records"]))


# Reference SQL (DuckDB dialect, one view per source table) for the
# per-patient summaries above; the tests compare the jobs with it.

# The patient key of every row of the ten clinical tables, with its table.
SLICE_KEYS_SQL = """
    SELECT PATIENT AS k, 'allergies' AS t FROM allergies
    UNION ALL SELECT PATIENTID, 'claims_transactions' FROM claims_transactions
    UNION ALL SELECT PATIENT, 'conditions' FROM conditions
    UNION ALL SELECT PATIENT, 'encounters' FROM encounters
    UNION ALL SELECT PATIENT, 'immunizations' FROM immunizations
    UNION ALL SELECT PATIENT, 'medications' FROM medications
    UNION ALL SELECT PATIENT, 'observations' FROM observations
    UNION ALL SELECT Id, 'patients' FROM patients
    UNION ALL SELECT PATIENT, 'payer_transitions' FROM payer_transitions
    UNION ALL SELECT PATIENT, 'procedure_records' FROM procedure_records
"""

CLINICAL_ACTIVITY_SUMMARY_SQL = f"""
WITH roster AS (SELECT DISTINCT Id AS patient_id FROM patients WHERE Id IS NOT NULL),
slices AS ({SLICE_KEYS_SQL}),
longest AS (SELECT k, max(n) AS n FROM (SELECT k, t, count(*) AS n FROM slices GROUP BY k, t) GROUP BY k),
meds AS (SELECT PATIENT AS k, count(DISTINCT DESCRIPTION) AS n FROM medications GROUP BY PATIENT),
procs AS (SELECT PATIENT AS k, count(DISTINCT CODE) AS n FROM procedure_records GROUP BY PATIENT),
encs AS (SELECT PATIENT AS k, max(START) AS latest FROM encounters GROUP BY PATIENT)
SELECT r.patient_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS total_records,
       CAST(coalesce(m.n, 0) AS BIGINT) AS unique_medications,
       CAST(coalesce(p.n, 0) AS BIGINT) AS unique_procedures,
       e.latest AS latest_encounter
FROM roster r
LEFT JOIN longest l ON l.k = r.patient_id
LEFT JOIN meds m ON m.k = r.patient_id
LEFT JOIN procs p ON p.k = r.patient_id
LEFT JOIN encs e ON e.k = r.patient_id
"""

CLINICAL_RECORD_COUNT_SQL = f"""
WITH roster AS (SELECT DISTINCT Id AS patient_id FROM patients WHERE Id IS NOT NULL),
slices AS ({SLICE_KEYS_SQL}),
longest AS (SELECT k, max(n) AS n FROM (SELECT k, t, count(*) AS n FROM slices GROUP BY k, t) GROUP BY k),
meds AS (SELECT PATIENT AS k, count(DISTINCT DESCRIPTION) AS n FROM medications GROUP BY PATIENT),
conds AS (SELECT PATIENT AS k, count(DISTINCT DESCRIPTION) AS n FROM conditions GROUP BY PATIENT)
SELECT r.patient_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS total_records,
       CAST(coalesce(m.n, 0) AS BIGINT) AS unique_medications,
       CAST(coalesce(c.n, 0) AS BIGINT) AS unique_conditions
FROM roster r
LEFT JOIN longest l ON l.k = r.patient_id
LEFT JOIN meds m ON m.k = r.patient_id
LEFT JOIN conds c ON c.k = r.patient_id
"""

# Copies of a roster id are identical rows, so any copy is the first row.
PATIENT_DEMOGRAPHICS_SQL = """
SELECT Id AS patient_id, any_value(FIRST) AS first_name, any_value(LAST) AS last_name,
       any_value(GENDER) AS gender, any_value(BIRTHDATE) AS birth_date
FROM patients WHERE Id IS NOT NULL GROUP BY Id
"""

HEALTHCARE_SUMMARY_SQL = """
WITH firsts AS (
    SELECT Id AS patient_id, any_value(HEALTHCARE_EXPENSES) AS total_expenses,
           any_value(HEALTHCARE_COVERAGE) AS coverage
    FROM patients WHERE Id IS NOT NULL GROUP BY Id),
procs AS (SELECT PATIENT AS k, count(DISTINCT CODE) AS n FROM procedure_records GROUP BY PATIENT)
SELECT f.patient_id, f.total_expenses, f.coverage, CAST(coalesce(p.n, 0) AS BIGINT) AS total_procedures
FROM firsts f LEFT JOIN procs p ON p.k = f.patient_id
"""
