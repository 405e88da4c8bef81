"""Jobs that answer a doctor's free-text questions from patient records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.operators.entities import ENTITY, key_of, on_roster, roster
from entityframe.operators.search import build_index, search
from entityframe.operators.summaries import source_column
from entityframe.session import work_dir
from entityframe.sources.tables import data_columns, load_tables

DESCRIBED_TABLES = ("allergies", "conditions", "immunizations", "medications", "procedure_records")
EXAMPLE_QUESTIONS = ("diabetes treated with insulin", "asthma inhaler", "renal dialysis, anemia")


def index_patients(spark: SparkSession, folder: str, path: str) -> None:
    """Store a search index of what each roster patient's clinical rows describe; exact repeats of a row count once."""
    tables = load_tables(spark, folder, ["patients", *DESCRIBED_TABLES])

    def texts(table: str) -> DataFrame:
        df = tables[table].select(*data_columns(tables[table])).distinct()
        return df.select(F.col(key_of(df, table)).alias(ENTITY), source_column(df, table, "DESCRIPTION").alias("text"))

    every = reduce(DataFrame.unionByName, map(texts, DESCRIBED_TABLES)).groupBy(ENTITY, "text").agg(F.count("*").alias("n"))
    build_index(on_roster(every, roster(tables)), path)


def prompt_patient_search(spark: SparkSession, folder: str, questions: Sequence[str] = EXAMPLE_QUESTIONS, k: int = 10,
                          path: str | None = None) -> DataFrame:
    """The `k` patients whose records best match each question; the index stays under `path` for `search`."""
    path = path or work_dir(spark, "patient_index")
    index_patients(spark, folder, path)
    return search(spark, path, questions, k)


_ROWS_SQL = " UNION ALL ".join(
    f"SELECT PATIENT AS patient_id, {'allergies_allergies_' if t == 'allergies' else ''}DESCRIPTION AS text FROM (SELECT DISTINCT * FROM {t})"
    for t in DESCRIBED_TABLES)

PROMPT_PATIENT_SEARCH_SQL = rf"""
WITH words AS (
    SELECT patient_id, lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{Nd}}]+'))) AS word
    FROM ({_ROWS_SQL}) WHERE patient_id IN (SELECT Id FROM patients)),
postings AS (SELECT patient_id, word, count(*) AS f FROM words GROUP BY ALL),
lengths AS (SELECT patient_id, count(*) AS l FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS patients, avg(l) AS mean FROM lengths),
asked AS (SELECT DISTINCT question, lower(unnest(regexp_extract_all(question, '[\p{{L}}\p{{Nd}}]+'))) AS word
          FROM (VALUES {", ".join(f"('{q}')" for q in EXAMPLE_QUESTIONS)}) t(question)),
held AS (SELECT word, count(*) AS n FROM postings GROUP BY ALL),
scored AS (
    SELECT question, patient_id, round(sum(ln(1 + (patients - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
    FROM asked JOIN held USING (word) JOIN postings USING (word) JOIN lengths USING (patient_id), totals GROUP BY ALL)
SELECT question, CAST(row_number() OVER (PARTITION BY question ORDER BY score DESC, patient_id) AS INTEGER) AS rank, patient_id, score
FROM scored QUALIFY rank <= 10
"""
