"""Jobs about visits: what was recorded at each, whether insurance covered it, and what they cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.values import cents
from entityframe.operators.timeline import count_active
from entityframe.operators.summaries import source_column
from entityframe.session import stored, work_dir
from entityframe.sources.tables import data_columns, load_tables

# The tables whose rows name an encounter, and the list each fills.
VISIT_TABLES = {"conditions": "conditions", "procedure_records": "procedures", "medications": "medications",
                "immunizations": "immunizations", "allergies": "allergies", "observations": "observations"}
ENTRY_COLUMNS = {"time": "DATE", "code": "CODE", "description": "DESCRIPTION", "value": "VALUE", "units": "UNITS"}


def encounter_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """For every encounter, the insurance periods active at its start, and whether one names the billed payer."""
    tables = load_tables(spark, folder, ["encounters", "payer_transitions"])
    visits = tables["encounters"].select("Id", "PATIENT", "PAYER", "PAYER_COVERAGE", "START")
    periods = tables["payer_transitions"]
    start, end = F.col("START_DATE"), F.col("END_DATE")
    counted = count_active(visits, periods, ["PATIENT"], "START", start, end, "active_periods")
    named = periods.select("PATIENT", "START_DATE", "END_DATE", F.explode(F.array_distinct(F.array("PAYER", "SECONDARY_PAYER"))).alias("PAYER"))
    return count_active(counted, named, ["PATIENT", "PAYER"], "START", start, end, "_payer").select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), F.col("PAYER").alias("payer_id"),
        F.col("PAYER_COVERAGE").alias("payer_coverage"), "active_periods", (F.col("_payer") > 0).alias("payer_active"))


def encounter_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Everything recorded at each visit as one record, with a list of distinct entries per table.

    A row belongs to the encounter that it names, unless it names another
    patient. All other rows are stored under `<out>/unlinked`, as table_name
    and the row as JSON text. An encounter without rows has empty lists.
    """
    out = out or work_dir(spark, "encounter_records")
    tables = load_tables(spark, folder, ["encounters", *VISIT_TABLES])
    encounters = tables["encounters"]

    known = encounters.select(F.col("Id").alias("_visit"), F.col("PATIENT").alias("_owner"))

    def tagged(table: str) -> DataFrame:
        df = tables[table].select(*data_columns(tables[table]))
        fields = ENTRY_COLUMNS if table == "observations" else {k: ENTRY_COLUMNS[k] for k in ("code", "description")}
        entry = F.struct(*[(source_column(df, table, fields[k]) if k in fields else F.lit(None)).cast("timestamp" if k == "time" else "string").alias(k)
                           for k in ENTRY_COLUMNS])
        named = source_column(df, table, "ENCOUNTER")
        # Rows that name no encounter get a key of their own, which spreads them over all tasks.
        met = df.withColumn("_visit", F.coalesce(named, F.xxhash64(*df.columns).cast("string"))).join(known, "_visit", "left")
        linked = F.coalesce(named.isNotNull() & F.col("_owner").isNotNull() & (F.col("PATIENT").isNull() | (F.col("PATIENT") == F.col("_owner"))), F.lit(False))
        whole = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        return met.select(linked.alias("linked"), F.lit(table).alias("table_name"), F.col("_visit").alias("encounter_id"),
                          F.when(linked, entry).alias("entry"), F.when(~linked, whole).alias("row"))

    reduce(DataFrame.unionByName, map(tagged, VISIT_TABLES)).write.partitionBy("linked").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    linked = F.col("linked").cast("string") == "true"
    rows.where(~linked).select("table_name", "row").write.parquet(f"{out}/unlinked")

    entries = rows.where(linked).select("encounter_id", "table_name", "entry").distinct()
    lists = entries.groupBy("encounter_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("table_name") == table, F.col("entry") if table == "observations" else F.struct(
            F.col("entry.code").alias("code"), F.col("entry.description").alias("description"))))).alias(name) for table, name in VISIT_TABLES.items()])
    records = encounters.select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), F.col("START").alias("start"),
                                F.col("ENCOUNTERCLASS").alias("encounter_class"), F.col("DESCRIPTION").alias("description"))
    types = {f.name: f.dataType for f in lists.schema.fields}
    return records.join(lists, "encounter_id", "left").select(
        *records.columns, *[F.coalesce(name, F.array().cast(types[name])).alias(name) for name in VISIT_TABLES.values()])


ROLLUP_COLUMNS = {"payer_id": "string", "encounter_class": "string", "month": "date"}


def encounter_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, claim cost and payer coverage by payer, encounter class and month (UTC), with every subtotal.

    Encounters are read once. Each level is made of the rows of the next finer
    one, with sketches of their patients merged, so the estimates of distinct
    patients stay within about 2 % of the exact numbers as a rule.
    """
    visits = load_tables(spark, folder, ["encounters"])["encounters"]
    month = F.trunc(F.to_utc_timestamp("START", F.current_timezone()), "month")
    groups = stored(visits.groupBy(F.col("PAYER").alias("payer_id"), F.col("ENCOUNTERCLASS").alias("encounter_class"), month.alias("month")).agg(
        F.count("*").alias("encounters"), *[F.sum(cents(F.col(c.upper()))).cast("decimal(38,2)").alias(c) for c in ("total_claim_cost", "payer_coverage")],
        F.hll_sketch_agg("PATIENT", 12).alias("patients")), "costs")
    levels = []
    for level in range(len(ROLLUP_COLUMNS), -1, -1):
        own = list(ROLLUP_COLUMNS)[:level]
        if level < len(ROLLUP_COLUMNS):
            groups = groups.groupBy(*own).agg(
                F.sum("encounters").alias("encounters"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("total_claim_cost", "payer_coverage")],
                F.hll_union_agg("patients").alias("patients"))
        levels.append(groups.select(
            F.lit(level).alias("level"), *[F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in ROLLUP_COLUMNS.items()],
            "encounters", "total_claim_cost", "payer_coverage", F.hll_sketch_estimate("patients").alias("patients_estimate")))
    return reduce(DataFrame.unionByName, levels).where("encounters > 0")


ENCOUNTER_COVERAGE_CHECK_SQL = """
SELECT e.Id AS encounter_id, e.PATIENT AS patient_id, e.PAYER AS payer_id, e.PAYER_COVERAGE AS payer_coverage,
       count(p.START_DATE) AS active_periods,
       coalesce(bool_or(e.PAYER = p.PAYER OR e.PAYER = coalesce(p.SECONDARY_PAYER, '')), false) AS payer_active
FROM encounters e LEFT JOIN payer_transitions p
  ON p.PATIENT = e.PATIENT AND e.START >= p.START_DATE AND (p.END_DATE IS NULL OR e.START < p.END_DATE)
GROUP BY ALL
"""

# All but the estimated number of patients, for which this has the exact one.
ENCOUNTER_COST_ROLLUP_SQL = """
SELECT CAST(3 - grouping(payer_id) - grouping(encounter_class) - grouping(month) AS INTEGER) AS level, payer_id, encounter_class, month,
       count(*) AS encounters, sum(CAST(round(CAST(TOTAL_CLAIM_COST AS DECIMAL(28,8)), 2) AS DECIMAL(28,2))) AS total_claim_cost,
       sum(CAST(round(CAST(PAYER_COVERAGE AS DECIMAL(28,8)), 2) AS DECIMAL(28,2))) AS payer_coverage, count(DISTINCT PATIENT) AS patients_estimate
FROM (SELECT *, PAYER AS payer_id, ENCOUNTERCLASS AS encounter_class, CAST(date_trunc('month', START) AS DATE) AS month FROM encounters)
GROUP BY ROLLUP (payer_id, encounter_class, month)
"""
