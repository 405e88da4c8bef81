"""Jobs that tell a doctor what a patient has, what was given for it, and what it did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.values import decimal_text_value
from entityframe.operators.entities import ENTITY, on_roster, roster
from entityframe.operators.summaries import patient_demographics, source_column
from entityframe.operators.timeline import last_reading
from entityframe.sources.tables import load_tables

DAY_MICROS = 86_400_000_000
# Where a course never ends.
FOREVER = "9999-12-31 00:00:00"


def end_of_day(time: Column) -> Column:
    """The last microsecond of a time's day in UTC."""
    return F.timestamp_micros((F.floor(F.unix_micros(time) / DAY_MICROS) + 1) * DAY_MICROS - 1)


def medication_response(spark: SparkSession, folder: str) -> DataFrame:
    """For each course of a medication, every measurement's last value before it and its last value while taking it.

    A course is a patient's medication code and start; readings of the first
    day count as before. Measurements without a value before are left out.
    """
    tables = load_tables(spark, folder, ["patients", "medications", "observations"])
    given, seen = (on_roster(tables[t], roster(tables), "PATIENT") for t in ("medications", "observations"))
    ends = F.when(F.count("STOP") == F.count("*"), F.max("STOP")).otherwise(F.lit(FOREVER).cast("timestamp"))
    courses = given.groupBy("PATIENT", F.col("CODE").alias("medication_code"), F.col("START").alias("start")).agg(ends.alias("end"))
    readings = seen.select("PATIENT", F.col("CODE").alias("observation_code"), "DATE", decimal_text_value(F.col("VALUE")).alias("value")).where("value IS NOT NULL")
    keys = ["PATIENT", "observation_code"]
    points = courses.join(readings.select(*keys).distinct(), "PATIENT").withColumn("first_day", end_of_day(F.col("start")))
    known = last_reading(points, readings, keys, "first_day", "DATE", "value", "before").where("before IS NOT NULL")
    both = last_reading(known, readings, keys, "end", "DATE", "value", "during")
    during = F.when(F.col("during.time") > F.col("first_day"), F.col("during"))
    return both.select(F.col("PATIENT").alias(ENTITY), "medication_code", "start", "observation_code", F.col("before.value").alias("before_value"),
                       F.col("before.time").alias("before_time"), during["value"].alias("during_value"), during["time"].alias("during_time"))


def condition_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """For each condition, the medications and procedures given because of it, to how many patients and at how many visits."""
    tables = load_tables(spark, folder, ["patients", "medications", "procedure_records"])

    def given(table: str, kind: str) -> DataFrame:
        return tables[table].where("REASONCODE IS NOT NULL").select(
            "PATIENT", "ENCOUNTER", "START", "REASONDESCRIPTION", "DESCRIPTION", F.col("REASONCODE").alias("condition_code"),
            F.lit(kind).alias("treatment_type"), F.col("CODE").alias("treatment_code"))

    rows = on_roster(given("medications", "medication").unionByName(given("procedure_records", "procedure")), roster(tables), "PATIENT")
    return rows.groupBy("condition_code", "treatment_type", "treatment_code").agg(
        F.max("REASONDESCRIPTION").alias("condition"), F.max("DESCRIPTION").alias("treatment"), F.count_distinct("PATIENT").alias("patients"),
        F.count_distinct("ENCOUNTER").alias("encounters"), F.max("START").alias("last_given")).select(
        "condition_code", "condition", "treatment_type", "treatment_code", "treatment", "patients", "encounters", "last_given")


# Each list of a chart: its table, the column that dates a row, the type of that date, and whether only rows without an end count.
CHART_LISTS = {"ongoing_conditions": ("conditions", "START", "date", True), "active_medications": ("medications", "START", "timestamp", True),
               "allergies": ("allergies", "START", "date", True), "latest_observations": ("observations", "DATE", "timestamp", False)}


def patient_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster patient's present state: ongoing conditions, active medications, allergies and latest observations.

    A list has one entry per code, from its latest row, sorted by code.
    """
    tables = load_tables(spark, folder, ["patients", *[t for t, *_ in CHART_LISTS.values()]])

    def rows(name: str) -> DataFrame:
        table, time, _, open_only = CHART_LISTS[name]
        df = tables[table]
        df = df.where(source_column(df, table, "STOP").isNull()) if open_only else df
        more = [(F.col(c) if table == "observations" else F.lit(None).cast("string")).alias(c.lower()) for c in ("VALUE", "UNITS")]
        return df.select(F.col("PATIENT").alias(ENTITY), F.lit(name).alias("list"), source_column(df, table, "CODE").alias("code"), F.struct(
            source_column(df, table, time).cast("timestamp").alias("time"), source_column(df, table, "DESCRIPTION").alias("description"), *more).alias("row"))

    latest = reduce(DataFrame.unionByName, map(rows, CHART_LISTS)).where(F.col(ENTITY).isNotNull()).groupBy(ENTITY, "list", "code").agg(F.max("row").alias("row"))

    def entry(name: str) -> Column:
        since = F.col("row.time").cast(CHART_LISTS[name][2])
        own = [F.col("row.value").alias("value"), F.col("row.units").alias("units"), since.alias("time")] if name == "latest_observations" else [since.alias("since")]
        return F.struct("code", F.col("row.description").alias("description"), *own)

    lists = latest.groupBy(ENTITY).agg(*[F.sort_array(F.collect_list(F.when(F.col("list") == name, entry(name)))).alias(name) for name in CHART_LISTS])
    people = patient_demographics(tables)
    return people.join(lists, ENTITY, "left").select(
        *people.columns, *[F.coalesce(name, F.array().cast(lists.schema[name].dataType)).alias(name) for name in CHART_LISTS])


def plain_words(text: Column) -> Column:
    """A text's words, lower-cased, with one space before, between and after them; null if it has none."""
    words = F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))
    return F.when(F.trim(words) != "", F.concat(F.lit(" "), F.trim(words), F.lit(" ")))


def allergy_medication_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Medications given to patients who are recorded as allergic to them.

    A medication conflicts if its description holds the words of the allergy's
    side by side. Both tables are first brought down to one row per patient,
    code and wording, and meet on the patient and the allergy's first word.
    """
    tables = load_tables(spark, folder, ["patients", "allergies", "medications"])
    allergies, given = (on_roster(tables[t], roster(tables), "PATIENT") for t in ("allergies", "medications"))
    category, stop, code, text, start = (source_column(allergies, "allergies", c) for c in ("CATEGORY", "STOP", "CODE", "DESCRIPTION", "START"))
    known = allergies.where((category == "medication") & stop.isNull()).groupBy(
        F.col("PATIENT").alias(ENTITY), code.alias("allergy_code"), plain_words(text).alias("_allergy")).agg(
        F.min(text).alias("allergy"), F.min(start).alias("allergy_since")).where("_allergy IS NOT NULL")
    taken = given.groupBy(F.col("PATIENT").alias(ENTITY), F.col("CODE").alias("medication_code"), plain_words(F.col("DESCRIPTION")).alias("_medication")).agg(
        F.min("DESCRIPTION").alias("medication"), F.max("START").alias("last_given"), F.bool_or(F.col("STOP").isNull()).alias("active"))
    by_word = taken.withColumn("_word", F.explode(F.array_distinct(F.split(F.trim("_medication"), " "))))
    met = known.withColumn("_word", F.split(F.trim("_allergy"), " ")[0]).join(by_word, [ENTITY, "_word"]).where(F.contains("_medication", "_allergy"))
    return met.groupBy(ENTITY, "allergy_code", "medication_code").agg(
        F.min("allergy").alias("allergy"), F.min("medication").alias("medication"), F.min("allergy_since").alias("allergy_since"),
        F.max("last_given").alias("last_given"), F.bool_or("active").alias("active"))


CONDITION_TREATMENTS_SQL = """
SELECT REASONCODE AS condition_code, max(REASONDESCRIPTION) AS condition, treatment_type, CODE AS treatment_code, max(DESCRIPTION) AS treatment,
       count(DISTINCT PATIENT) AS patients, count(DISTINCT ENCOUNTER) AS encounters, max(START) AS last_given
FROM (SELECT 'medication' AS treatment_type, PATIENT, ENCOUNTER, START, CODE, DESCRIPTION, REASONCODE, REASONDESCRIPTION FROM medications
      UNION ALL SELECT 'procedure', PATIENT, ENCOUNTER, START, CODE, DESCRIPTION, REASONCODE, REASONDESCRIPTION FROM procedure_records)
WHERE REASONCODE IS NOT NULL AND PATIENT IN (SELECT Id FROM patients)
GROUP BY ALL
"""

MEDICATION_RESPONSE_SQL = r"""
WITH courses AS (
    SELECT PATIENT, CODE, START, CASE WHEN count(STOP) = count(*) THEN max(STOP) ELSE TIMESTAMPTZ '9999-12-31 00:00:00+00' END AS ends
    FROM medications WHERE PATIENT IN (SELECT Id FROM patients) GROUP BY ALL),
readings AS (
    SELECT PATIENT, CODE, DATE, CAST(trim(VALUE, ' ') AS DOUBLE) AS value FROM observations WHERE regexp_full_match(trim(VALUE, ' '), '[+-]?[0-9]+(\.[0-9]+)?')),
found AS (
    SELECT c.PATIENT, c.CODE, c.START, r.CODE AS observation_code,
           max(struct_pack(t := DATE, v := value)) FILTER (DATE < date_trunc('day', c.START) + INTERVAL 1 DAY) AS before,
           max(struct_pack(t := DATE, v := value)) FILTER (DATE >= date_trunc('day', c.START) + INTERVAL 1 DAY AND DATE <= c.ends) AS during
    FROM courses c JOIN readings r USING (PATIENT) GROUP BY ALL)
SELECT PATIENT AS patient_id, CODE AS medication_code, START AS start, observation_code, before.v AS before_value, before.t AS before_time,
       during.v AS during_value, during.t AS during_time
FROM found WHERE before IS NOT NULL
"""

ALLERGY_MEDICATION_CONFLICTS_SQL = r"""
WITH a AS (SELECT *, trim(regexp_replace(lower(allergies_allergies_DESCRIPTION), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS words FROM allergies
           WHERE allergies_allergies_CATEGORY = 'medication' AND allergies_allergies_STOP IS NULL),
m AS (SELECT *, trim(regexp_replace(lower(DESCRIPTION), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS words FROM medications)
SELECT PATIENT AS patient_id, allergies_allergies_CODE AS allergy_code, CODE AS medication_code, min(allergies_allergies_DESCRIPTION) AS allergy,
       min(DESCRIPTION) AS medication, min(allergies_allergies_START) AS allergy_since, max(START) AS last_given, bool_or(STOP IS NULL) AS active
FROM a JOIN m USING (PATIENT)
WHERE a.words <> '' AND contains(' ' || m.words || ' ', ' ' || a.words || ' ') AND PATIENT IN (SELECT Id FROM patients)
GROUP BY ALL
"""
