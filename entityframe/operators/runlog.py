"""Analytics over a battery run log.

A run log has one row per (run, patient, query): run_id, started_at,
patient_id, query_name, success, result (JSON text of the first result row),
rows_returned, seconds and error. Exact repeated log rows count once.

Everything here is a grouped aggregation or a small ranking window over
per-run groups; nothing collects a run's rows in one place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityframe.sources.tables import data_columns

# The battery's query names.
BATTERY_QUERIES = ("patient_demographics", "clinical_record_count", "healthcare_summary")

LOG_COLUMNS = ("run_id", "started_at", "patient_id", "query_name", "success", "result",
               "rows_returned", "seconds", "error")

# Quality and speed labels with their strict lower bounds, best first.
QUALITY_LEVELS = (("EXCELLENT", 0.95), ("GOOD", 0.85))
QUALITY_FLOOR = "NEEDS WORK"
SPEED_LEVELS = (("FAST", 20.0), ("DECENT", 10.0))
SPEED_FLOOR = "SLOW"


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once (map-side pre-aggregated)."""
    return log.select(*data_columns(log)).dropDuplicates()


def patient_outcomes(log: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per (run, patient): whether all their queries succeeded and their total seconds."""
    aggs = [F.bool_and("success").alias("all_succeeded"), F.sum("seconds").alias("total_seconds")]
    if "started_at" in log.columns:
        aggs.append(F.min("started_at").alias("first_started_at"))
    return log.groupBy(*by, "patient_id").agg(*aggs)


def queries_per_second(queries: Column, seconds: Column) -> Column:
    """Queries divided by seconds; null when no time was logged."""
    return F.when(seconds > F.lit(0), queries.cast("double") / seconds)


def summarize(log: DataFrame, by: Sequence[str] = ("run_id",), queries_per_patient: int = 3) -> DataFrame:
    """Per run: patient counts, success rate, total time, queries/s, patient time extremes."""
    per = patient_outcomes(log, by)
    out = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if("all_succeeded").alias("successful_patients"),
        F.sum("total_seconds").alias("total_query_seconds"),
        F.min("total_seconds").alias("fastest_patient_seconds"),
        F.max("total_seconds").alias("slowest_patient_seconds"),
        F.avg("total_seconds").alias("mean_patient_seconds"),
    )
    return out.select(
        *by,
        F.col("patients").cast("bigint"),
        F.col("successful_patients").cast("bigint"),
        (F.col("patients") - F.col("successful_patients")).cast("bigint").alias("failed_patients"),
        F.try_divide(F.col("successful_patients"), F.col("patients")).cast("double").alias("success_rate"),
        F.col("total_query_seconds").cast("double"),
        queries_per_second(F.lit(queries_per_patient) * F.col("patients"), F.col("total_query_seconds"))
        .alias("queries_per_second"),
        F.col("fastest_patient_seconds").cast("double"),
        F.col("slowest_patient_seconds").cast("double"),
        F.col("mean_patient_seconds").cast("double"),
    )


def quality_verdict(rate: Column) -> Column:
    out = None
    for label, bound in QUALITY_LEVELS:
        out = F.when(rate > F.lit(bound), F.lit(label)) if out is None else out.when(rate > F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(QUALITY_FLOOR))


def speed_verdict(qps: Column) -> Column:
    out = None
    for label, bound in SPEED_LEVELS:
        out = F.when(qps > F.lit(bound), F.lit(label)) if out is None else out.when(qps > F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(SPEED_FLOOR))


def verdicts(summary: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    return summary.select(
        *by, "success_rate", quality_verdict(F.col("success_rate")).alias("quality_verdict"),
        "queries_per_second", speed_verdict(F.col("queries_per_second")).alias("speed_verdict"),
    )


def top_errors(log: DataFrame, by: Sequence[str] = ("run_id",), width: int = 30, keep: int = 5) -> DataFrame:
    """Per run, the most frequent error prefixes of failed queries, ranked."""
    groups = (
        log.where(~F.col("success"))
        .groupBy(*by, F.substring("error", 1, width).alias("error_type"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy(*by).orderBy(F.desc("occurrences"), F.asc_nulls_last("error_type"))
    ranked = groups.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= keep).select(
        *by, F.col("rank").cast("int"), "error_type", F.col("occurrences").cast("bigint"))


def successful_sample(log: DataFrame, by: Sequence[str] = ("run_id",), keep: int = 3) -> DataFrame:
    """Per run, all log rows of the first `keep` fully successful patients by id."""
    per = patient_outcomes(log, by).where("all_succeeded")
    w = Window.partitionBy(*by).orderBy("patient_id")
    first = per.withColumn("_ef_rank", F.row_number().over(w)).where(F.col("_ef_rank") <= keep)
    return log.join(first.select(*by, "patient_id"), on=[*by, "patient_id"], how="left_semi")


def success_by_query(log: DataFrame) -> DataFrame:
    out = log.groupBy("run_id", "query_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("success")).alias("failures"),
        F.avg(F.when(F.col("success"), F.col("seconds"))).alias("mean_success_seconds"),
    )
    return out.select(
        "run_id", "query_name", F.col("attempts").cast("bigint"), F.col("failures").cast("bigint"),
        (F.col("failures") / F.col("attempts")).cast("double").alias("failure_rate"),
        F.col("mean_success_seconds").cast("double"),
    )


def slowest_patients(log: DataFrame, keep: int = 10) -> DataFrame:
    per = patient_outcomes(log)
    w = Window.partitionBy("run_id").orderBy(F.desc("total_seconds"), F.asc("patient_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep)
    return ranked.select("run_id", F.col("rank").cast("int"), "patient_id",
                         F.col("total_seconds").cast("double"), "all_succeeded")


class _Number(str):
    """A JSON number as written."""


def _json_text(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def json_fields(text: str) -> list[tuple[str, str | None]]:
    """The top-level fields of a JSON object and their values as text; none if `text` is anything else."""
    try:
        found = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=lambda name: json.loads(""))
    except ValueError:
        return []
    return [(k, v if v is None or isinstance(v, str) else _json_text(v)) for k, v in found.items()] if isinstance(found, dict) else []


def result_values(log: DataFrame) -> DataFrame:
    """One row per top-level field of each successful query's JSON result.

    Strings lose their quotes, JSON null is null, and numbers keep their text
    as written (`20310.00` stays so), which Spark's own JSON functions would
    normalise. Results that aren't valid JSON objects give no rows.
    """
    fields = F.pandas_udf(lambda texts: texts.map(json_fields), "array<struct<field: string, value: string>>")
    ok = log.where(F.col("success") & F.col("result").isNotNull())
    return ok.select("run_id", "patient_id", "query_name", F.inline(fields("result")))


def patient_history(log: DataFrame) -> DataFrame:
    per = patient_outcomes(log)
    out = per.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("all_succeeded").alias("successful_runs"),
        F.max_by(F.struct("run_id", "all_succeeded"), F.struct("first_started_at", "run_id")).alias("_ef_last"),
    )
    return out.select(
        "patient_id", F.col("runs").cast("bigint"), F.col("successful_runs").cast("bigint"),
        F.col("_ef_last.run_id").alias("last_run_id"), F.col("_ef_last.all_succeeded").alias("last_run_succeeded"),
    )


def regressions(log: DataFrame) -> DataFrame:
    """Patient queries that succeeded in one run and failed in the next covering run."""
    run_start = log.groupBy("run_id").agg(F.min("started_at").alias("_ef_run_start"))
    per = log.groupBy("patient_id", "query_name", "run_id").agg(
        F.bool_and("success").alias("_ef_ok"), F.max("error").alias("error"))
    per = per.join(run_start, on="run_id", how="inner")
    w = Window.partitionBy("patient_id", "query_name").orderBy("_ef_run_start", "run_id")
    seq = per.select(
        "patient_id", "query_name", "run_id", "_ef_ok", "error",
        F.lag("run_id").over(w).alias("earlier_run_id"), F.lag("_ef_ok").over(w).alias("_ef_prev_ok"),
    )
    return seq.where(F.col("_ef_prev_ok") & ~F.col("_ef_ok")).select(
        "patient_id", "query_name", "earlier_run_id", F.col("run_id").alias("later_run_id"), "error")


def latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of successful query seconds per run and query.

    `percentile_approx` merges bounded sketches map side; its rank error is
    at most n / accuracy.
    """
    ok = log.where(F.col("success"))
    out = ok.groupBy("run_id", "query_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("_ef_q"),
    )
    return out.select("run_id", "query_name", F.col("n").cast("bigint"),
                      F.col("_ef_q")[0].alias("p50"), F.col("_ef_q")[1].alias("p95"), F.col("_ef_q")[2].alias("p99"))


def log_rules(known_queries: Sequence[str] = BATTERY_QUERIES, repeat: str = "_ef_repeat") -> dict[str, Column]:
    """The run log's own rules, each a condition that is true when a row breaks it.

    `repeat` names a boolean column marking copies of an earlier row.
    """
    s, err, res, rr, sec = (F.col(c) for c in ("success", "error", "result", "rows_returned", "seconds"))
    return {
        "error_mismatch": (s & err.isNotNull()) | (~s & err.isNull()),
        "result_mismatch": (~s & (res.isNotNull() | rr.isNotNull())) | (s & rr.isNull()),
        "seconds_invalid": (sec < F.lit(0)) | (~s & (sec != F.lit(0))),
        "unknown_query": F.col("query_name").isNull() | ~F.col("query_name").isin(*known_queries),
        "repeat": F.col(repeat),
    }
