"""Record-preparation queries: roster, keys, positions, wide records, columns.

Each job takes a Spark session and the folder holding one Parquet file per
source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.names import ROSTER_KEY_CANDIDATES, TABLE_KEY_CANDIDATES, resolve_key, sql_names
from entityframe.operators import entities, identity, wide
from entityframe.operators.entities import ENTITY, POS
from entityframe.sources.tables import CLINICAL_TABLES, ROSTER_TABLE, SOURCE_TABLES, data_columns, load_tables

MERGE_EXAMPLE_TABLES = ("conditions", "medications", "patients")


def entity_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patient ids of the roster; fails if it is missing, empty or keyless."""
    return entities.roster(load_tables(spark, folder, [ROSTER_TABLE]), check_empty=True)


def roster_semi_join(spark: SparkSession, folder: str, table: str = "observations") -> DataFrame:
    """The table's rows whose patient is on the roster, columns unchanged."""
    tables = load_tables(spark, folder, [ROSTER_TABLE, table])
    df = tables[table]
    key = entities.key_of(df, table)
    kept = entities.on_roster(df, entities.roster(tables), key)
    return kept.select(*data_columns(df))


def row_position(spark: SparkSession, folder: str, table: str = "observations") -> DataFrame:
    """Roster patients' rows of one table with patient_id and file-order pos."""
    tables = load_tables(spark, folder, [ROSTER_TABLE, table])
    df = tables[table]
    numbered = entities.positions(df, table, entities.roster(tables))
    cols = [c for c in data_columns(df) if c != ENTITY]
    return numbered.select(*cols, F.col(ENTITY).cast("string").alias(ENTITY), F.col(POS))


def positional_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Wide records of the conditions, medications and patients tables."""
    return wide.wide_records(load_tables(spark, folder, MERGE_EXAMPLE_TABLES))


def build_wide_records(spark: SparkSession, folder: str) -> DataFrame:
    """Wide records of all ten clinical tables for every roster patient."""
    return wide.wide_records(load_tables(spark, folder, CLINICAL_TABLES))


def entity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: roster patients with rows, roster size and on-roster rows."""
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    roster_ids = entities.roster(tables)
    cov = entities.coverage(tables, roster_ids)
    per_table = cov.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("patients_with_rows"), F.sum("rows").alias("rows"))
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    # Every roster patient has a roster row, so the roster table's patient
    # count is the roster size; spread it over the (one row per table) result.
    everywhere = Window.partitionBy()
    with_rows = F.coalesce("patients_with_rows", F.lit(0)).cast("bigint")
    return (
        names.join(per_table, "table_name", "left")
        .select(
            "table_name",
            with_rows.alias("patients_with_rows"),
            F.max(F.when(F.col("table_name") == F.lit(ROSTER_TABLE), with_rows)).over(everywhere)
            .cast("bigint").alias("roster_patients"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def hottest_entity(df: DataFrame, table: str) -> str | None:
    """The key value holding the most rows of a table (ties: smallest id)."""
    key = entities.key_of(df, table)
    top = (df.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.desc("count"), F.asc(key)).limit(1).collect())
    return top[0][0] if top else None


def entity_slice(spark: SparkSession, folder: str, entity_id: str | None = None,
                 table: str = "observations") -> DataFrame:
    """One patient's rows of one table with their file-order pos.

    Without an id, slices the patient holding the most rows of the table.
    """
    df = load_tables(spark, folder, [table])[table]
    if entity_id is None:
        entity_id = hottest_entity(df, table)
    return entities.entity_slice(df, table, entity_id)


def resolve_entity_key(spark: SparkSession, folder: str) -> DataFrame:
    """The patient key column of every source table, or null."""
    tables = load_tables(spark, folder, SOURCE_TABLES)
    rows = []
    for name, df in tables.items():
        cands = ROSTER_KEY_CANDIDATES if name == ROSTER_TABLE else TABLE_KEY_CANDIDATES
        rows.append((name, resolve_key(data_columns(df), cands)))
    return spark.createDataFrame(rows, "table_name string, key_column string")


def drop_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns kept when the ten tables sit side by side: first of each name."""
    layout = wide.layout_of(load_tables(spark, folder, CLINICAL_TABLES))
    seen, rows = set(), []
    for s in layout.slots:
        if s.name not in seen:
            seen.add(s.name)
            rows.append((len(rows) + 1, s.name, s.table))
    return spark.createDataFrame(rows, "ordinal int, column_name string, source_table string")


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-safe names of the wide-record columns; fails when two collide."""
    layout = wide.layout_of(load_tables(spark, folder, CLINICAL_TABLES))
    names = layout.columns()
    safe = sql_names(names)
    return spark.createDataFrame(
        [(i + 1, n, s) for i, (n, s) in enumerate(zip(names, safe))],
        "ordinal int, column_name string, sql_name string",
    )


# Identity groups: ids sharing all values of any group are linked.
IDENTITY_GROUPS = (("SSN",), ("FIRST", "LAST", "BIRTHDATE"))


def patient_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group roster ids that likely belong to one person (shared SSN, or name and birth date)."""
    p = load_tables(spark, folder, [ROSTER_TABLE])[ROSTER_TABLE]
    return identity.components(p, entities.key_of(p, ROSTER_TABLE), IDENTITY_GROUPS)


def text_search(spark: SparkSession, folder: str, table: str = "medications",
                column: str = "DESCRIPTION", pattern: str = "%insulin%") -> DataFrame:
    """Rows whose text column matches a LIKE pattern, ignoring letter case; a backslash stands for itself."""
    df = load_tables(spark, folder, [table])[table]
    return df.where(F.col(column).ilike(pattern.replace("\\", "\\\\"))).select(*data_columns(df))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-roster table: all rows, null-key rows and off-roster rows.

    Keys are counted first, so the roster join sees one row per key.
    """
    tables = load_tables(spark, folder, CLINICAL_TABLES)
    roster_ids = entities.roster(tables).withColumn("_on", F.lit(True))
    others = {t: df for t, df in tables.items() if t != ROSTER_TABLE}
    counts = entities.key_counts(others)
    marked = counts.join(roster_ids, on=ENTITY, how="left")
    per_table = marked.groupBy("table_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col(ENTITY).isNull(), F.col("rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(F.col(ENTITY).isNotNull() & F.col("_on").isNull(), F.col("rows")).otherwise(0)).alias("orphan_rows"),
    )
    names = spark.createDataFrame([(t,) for t in others], "table_name string")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "null_key_rows", "orphan_rows")],
    )


ENTITY_ROSTER_SQL = "SELECT DISTINCT Id AS patient_id FROM patients WHERE Id IS NOT NULL"

ROSTER_SEMI_JOIN_SQL = "SELECT * FROM observations WHERE PATIENT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)"

TEXT_SEARCH_SQL = "SELECT * FROM medications WHERE DESCRIPTION ILIKE '%insulin%'"

_KEYED_ROWS_SQL = """
    SELECT 'allergies' AS table_name, PATIENT AS k FROM allergies
    UNION ALL SELECT 'claims_transactions', PATIENTID FROM claims_transactions
    UNION ALL SELECT 'conditions', PATIENT FROM conditions
    UNION ALL SELECT 'encounters', PATIENT FROM encounters
    UNION ALL SELECT 'immunizations', PATIENT FROM immunizations
    UNION ALL SELECT 'medications', PATIENT FROM medications
    UNION ALL SELECT 'observations', PATIENT FROM observations
    UNION ALL SELECT 'patients', Id FROM patients
    UNION ALL SELECT 'payer_transitions', PATIENT FROM payer_transitions
    UNION ALL SELECT 'procedure_records', PATIENT FROM procedure_records
"""

ENTITY_COVERAGE_SQL = f"""
WITH roster AS (SELECT DISTINCT Id AS k FROM patients WHERE Id IS NOT NULL),
rows_ AS ({_KEYED_ROWS_SQL}),
onr AS (SELECT table_name, k FROM rows_ WHERE k IN (SELECT k FROM roster))
SELECT table_name, CAST(count(DISTINCT k) AS BIGINT) AS patients_with_rows,
       CAST((SELECT count(*) FROM roster) AS BIGINT) AS roster_patients,
       CAST(count(*) AS BIGINT) AS rows
FROM onr GROUP BY table_name
"""

ORPHAN_ROWS_SQL = f"""
WITH roster AS (SELECT DISTINCT Id AS k FROM patients WHERE Id IS NOT NULL),
rows_ AS ({_KEYED_ROWS_SQL})
SELECT table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM roster)) AS BIGINT) AS orphan_rows
FROM rows_ WHERE table_name <> 'patients' GROUP BY table_name
"""


def _values(rows) -> str:
    return ", ".join("(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in r) + ")" for r in rows)


_TABLE_CANDIDATES_SQL = _values((n, i) for i, n in enumerate(TABLE_KEY_CANDIDATES))
_ROSTER_CANDIDATES_SQL = _values((n, i) for i, n in enumerate(ROSTER_KEY_CANDIDATES))

RESOLVE_ENTITY_KEY_SQL = f"""
WITH cols AS (SELECT table_name, column_name FROM information_schema.columns),
tabs AS (SELECT * FROM (VALUES {_values((t,) for t in SOURCE_TABLES)}) t(table_name)),
cand AS (SELECT 'other' AS kind, * FROM (VALUES {_TABLE_CANDIDATES_SQL}) c(name, rnk)
         UNION ALL SELECT 'roster', * FROM (VALUES {_ROSTER_CANDIDATES_SQL}) c(name, rnk)),
hits AS (SELECT t.table_name, c.name, c.rnk FROM tabs t JOIN cols x ON x.table_name = t.table_name
         JOIN cand c ON c.name = x.column_name
          AND c.kind = CASE WHEN t.table_name = '{ROSTER_TABLE}' THEN 'roster' ELSE 'other' END)
SELECT t.table_name, arg_min(h.name, h.rnk) AS key_column
FROM tabs t LEFT JOIN hits h ON h.table_name = t.table_name GROUP BY t.table_name
"""

_EXEMPT_SQL = ", ".join(f"'{n}'" for n in ("patient_id", "id", "patient", "Id", "PATIENT", "PATIENTID"))

# Every clinical table column with its wide-record name (table prefix once, key names kept).
WIDE_COLUMN_NAMES_SQL = f"""
SELECT table_name, ordinal_position,
       CASE WHEN column_name IN ({_EXEMPT_SQL}) THEN column_name
            ELSE table_name || '_' || regexp_replace(column_name, '^(' || table_name || '_)+(.)', '\\2') END AS name
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in CLINICAL_TABLES)})
"""

DROP_DUPLICATE_COLUMNS_SQL = f"""
WITH named AS ({WIDE_COLUMN_NAMES_SQL}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY table_name, ordinal_position) AS k FROM named)
SELECT CAST(row_number() OVER (ORDER BY table_name, ordinal_position) AS INTEGER) AS ordinal,
       name AS column_name, table_name AS source_table
FROM firsts WHERE k = 1
"""

SANITIZE_COLUMNS_SQL = f"""
SELECT ordinal, column_name, regexp_replace(column_name, '[-. ]', '_', 'g') AS sql_name
FROM ({DROP_DUPLICATE_COLUMNS_SQL})
"""
