"""Reports over the stored battery run log (`query_runs`).

Each job takes a Spark session and the folder holding the run-log table,
counts exact repeated log rows once, and returns one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.operators import entities, quality, runlog
from entityframe.session import path_exists, work_dir
from entityframe.sources.tables import data_columns, load_table

RUN_LOG_TABLE = "query_runs"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.distinct_log(load_table(spark, folder, RUN_LOG_TABLE))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: patients, successes, failures, success rate, time, queries/s."""
    return runlog.summarize(_log(spark, folder))


def run_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: quality label from the success rate, speed label from queries/s."""
    return runlog.verdicts(runlog.summarize(_log(spark, folder)))


def top_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the five most frequent 30-character error prefixes."""
    return runlog.top_errors(_log(spark, folder))


def successful_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: log rows of the first three fully successful patients by id."""
    return runlog.successful_sample(_log(spark, folder))


def query_success_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and query: attempts, failures, failure rate and mean success time."""
    return runlog.success_by_query(_log(spark, folder))


def slowest_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the ten patients with the most total query time."""
    return runlog.slowest_patients(_log(spark, folder))


def run_result_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field of every successful query's first result row."""
    return runlog.result_values(_log(spark, folder))


def patient_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: runs, fully successful runs and the latest run's outcome."""
    return runlog.patient_history(_log(spark, folder))


def run_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Patient queries that succeeded in one run and failed in the next covering run."""
    return runlog.regressions(_log(spark, folder))


def approx_run_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile query time per run and query."""
    return runlog.latency_quantiles(_log(spark, folder))


def validate_run_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every log row against the log's rules; store clean and quarantined rows.

    Writes `<out>/clean` (rows breaking no rule) and `<out>/quarantine` (rows
    with their broken rules) in one pass, and returns (row_index, rule).
    """
    out = out or work_dir(spark, "validate_run_log")
    log = load_table(spark, folder, RUN_LOG_TABLE)
    cols = data_columns(log)
    checked = quality.mark_repeats(entities.row_index(log), cols)
    broken = quality.reasons(runlog.log_rules(repeat=quality.REPEAT))
    staged = checked.select(
        *cols, "row_index", broken.alias("rules"),
        F.when(F.size(broken) == 0, F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(out)
    if not path_exists(spark, f"{out}/status=quarantine"):
        return spark.createDataFrame([], "row_index bigint, rule string")
    quarantine = spark.read.parquet(f"{out}/status=quarantine")
    return quarantine.select("row_index", F.explode("rules").alias("rule"))


_DISTINCT_LOG_SQL = "SELECT DISTINCT * FROM query_runs"

_PATIENTS_SQL = f"""
SELECT run_id, patient_id, bool_and(success) AS ok, sum(seconds) AS t, min(started_at) AS first_start
FROM ({_DISTINCT_LOG_SQL}) GROUP BY run_id, patient_id
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successful_patients,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_patients,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS success_rate,
       sum(t) AS total_query_seconds,
       CASE WHEN sum(t) > 0 THEN 3.0 * count(*) / sum(t) END AS queries_per_second,
       min(t) AS fastest_patient_seconds, max(t) AS slowest_patient_seconds, avg(t) AS mean_patient_seconds
FROM ({_PATIENTS_SQL}) GROUP BY run_id
"""

RUN_VERDICT_SQL = f"""
SELECT run_id, success_rate,
       CASE WHEN success_rate > 0.95 THEN 'EXCELLENT' WHEN success_rate > 0.85 THEN 'GOOD' ELSE 'NEEDS WORK' END
           AS quality_verdict,
       queries_per_second,
       CASE WHEN queries_per_second > 20 THEN 'FAST' WHEN queries_per_second > 10 THEN 'DECENT' ELSE 'SLOW' END
           AS speed_verdict
FROM ({RUN_SUMMARY_SQL})
"""

TOP_ERRORS_SQL = f"""
SELECT run_id, CAST(rank AS INTEGER) AS rank, error_type, occurrences FROM (
  SELECT run_id, error_type, occurrences,
         row_number() OVER (PARTITION BY run_id ORDER BY occurrences DESC, error_type ASC NULLS LAST) AS rank
  FROM (SELECT run_id, substring(error, 1, 30) AS error_type, CAST(count(*) AS BIGINT) AS occurrences
        FROM ({_DISTINCT_LOG_SQL}) WHERE NOT success GROUP BY run_id, substring(error, 1, 30)))
WHERE rank <= 5
"""

SUCCESSFUL_SAMPLE_SQL = f"""
WITH d AS ({_DISTINCT_LOG_SQL}),
firsts AS (SELECT run_id, patient_id FROM (
    SELECT run_id, patient_id, row_number() OVER (PARTITION BY run_id ORDER BY patient_id) AS r
    FROM ({_PATIENTS_SQL}) WHERE ok) WHERE r <= 3)
SELECT d.* FROM d JOIN firsts f ON d.run_id = f.run_id AND d.patient_id = f.patient_id
"""

QUERY_SUCCESS_BY_NAME_SQL = f"""
SELECT run_id, query_name, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failures,
       (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate,
       avg(seconds) FILTER (WHERE success) AS mean_success_seconds
FROM ({_DISTINCT_LOG_SQL}) GROUP BY run_id, query_name
"""

SLOWEST_PATIENTS_SQL = f"""
SELECT run_id, CAST(rank AS INTEGER) AS rank, patient_id, total_seconds, all_succeeded FROM (
  SELECT run_id, patient_id, t AS total_seconds, ok AS all_succeeded,
         row_number() OVER (PARTITION BY run_id ORDER BY t DESC, patient_id ASC) AS rank
  FROM ({_PATIENTS_SQL}))
WHERE rank <= 10
"""

PATIENT_RUN_HISTORY_SQL = f"""
SELECT patient_id, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successful_runs,
       arg_max(run_id, (first_start, run_id)) AS last_run_id, arg_max(ok, (first_start, run_id)) AS last_run_succeeded
FROM ({_PATIENTS_SQL}) GROUP BY patient_id
"""

RUN_REGRESSIONS_SQL = f"""
WITH d AS ({_DISTINCT_LOG_SQL}),
starts AS (SELECT run_id, min(started_at) AS rs FROM d GROUP BY run_id),
per AS (SELECT patient_id, query_name, run_id, bool_and(success) AS ok, max(error) AS error
        FROM d GROUP BY patient_id, query_name, run_id),
seq AS (SELECT p.*, lag(p.run_id) OVER w AS earlier_run_id, lag(p.ok) OVER w AS prev_ok
        FROM per p JOIN starts s USING (run_id)
        WINDOW w AS (PARTITION BY p.patient_id, p.query_name ORDER BY s.rs, p.run_id))
SELECT patient_id, query_name, earlier_run_id, run_id AS later_run_id, error FROM seq WHERE prev_ok AND NOT ok
"""
