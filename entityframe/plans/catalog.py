"""Publishing wide records to the catalog and querying them with SQL.

Wide records are saved once as one catalog table bucketed and sorted by
patient. A patient's own table is a view over it, created on request; a
lookup of one patient reads only that patient's bucket.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from entityframe.functions.names import entity_table_name
from entityframe.operators import export, wide
from entityframe.operators.entities import ENTITY, POS
from entityframe.plans.clinical import SLICE_KEYS_SQL
from entityframe.session import modified, work_dir
from entityframe.sources.tables import CLINICAL_TABLES, load_tables, table_path

WIDE_TABLE = "wide_records"
# Marks the tables that `publish` made and may replace, and tells what state of which folder they hold.
PUBLISHED, SOURCE = "entityframe.published", "entityframe.source"


class QueryError(RuntimeError):
    """A user query failed; the message carries the engine's reason."""


def publish(spark: SparkSession, records: DataFrame, path: str, table: str = WIDE_TABLE,
            buckets: int | None = None) -> DataFrame:
    """Save wide records as a bucketed catalog table; one row per patient.

    Returns (patient_id, table_name, row_count). Fails, naming both, when
    two ids map to one SQL table name; names that differ only in case are one.
    An earlier publication under the name is replaced, any other table is not.
    """
    if spark.catalog.tableExists(table) and not spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == PUBLISHED).count():
        raise ValueError(f"{table} holds something else; publish under another name")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (records.write.mode("overwrite").bucketBy(buckets, ENTITY).sortBy(ENTITY, POS)
     .option("path", path).saveAsTable(table))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PUBLISHED}' = 'true')")
    stored = spark.table(table)
    per = stored.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("row_count"))
    per = per.select(ENTITY, export.entity_table(F.col(ENTITY)).alias("table_name"), F.col("row_count").cast("bigint"))
    clashes = (per.groupBy(F.lower("table_name").alias("table_name")).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(ENTITY)).alias("ids"))
               .where(F.col("n") > 1).limit(1).collect())
    if clashes:
        ids = clashes[0]["ids"]
        raise ValueError(f"patients {ids[0]!r} and {ids[1]!r} both map to table {clashes[0]['table_name']!r}")
    return per


def entity_view(spark: SparkSession, entity_id: str, table: str = WIDE_TABLE) -> str:
    """Create (or replace) the view of one patient's rows; returns its name.

    Bucketed scans are kept on, so the filter reads one bucket.
    """
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    name = entity_table_name(entity_id)
    spark.table(table).where(F.col(ENTITY) == F.lit(entity_id)).createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    return name


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over the published tables; a failing query raises QueryError."""
    try:
        return spark.sql(query, args) if args else spark.sql(query)
    except AnalysisException as e:
        raise QueryError(f"query failed: {e}") from e
    except Exception as e:
        if type(e).__name__ in ("ParseException", "SparkRuntimeException", "IllegalArgumentException"):
            raise QueryError(f"query failed: {e}") from e
        raise


def publish_patient_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save all wide records as one bucketed catalog table; per patient its table name and rows."""
    out = out or work_dir(spark, "publish_patient_tables")
    state = source_state(spark, folder)
    records = wide.wide_records(load_tables(spark, folder, CLINICAL_TABLES))
    published = publish(spark, records, out)
    spark.sql(f"ALTER TABLE {WIDE_TABLE} SET TBLPROPERTIES ('{SOURCE}' = '{state}')")
    return published


def source_state(spark: SparkSession, folder: str) -> str:
    """A digest of the folder's clinical tables and when each last changed."""
    changed = [modified(spark, table_path(folder, t)) for t in CLINICAL_TABLES]
    return hashlib.sha256(repr((folder.rstrip("/"), changed)).encode()).hexdigest()


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether the catalog holds the wide records of the folder's tables as they are now."""
    if not spark.catalog.tableExists(WIDE_TABLE):
        return False
    held = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {WIDE_TABLE}").collect()}
    return held.get(SOURCE) == source_state(spark, folder) and bool(spark.table(WIDE_TABLE).inputFiles())


# The clinical activity question over every patient's published rows.
CLINICAL_ACTIVITY_OVER_CATALOG = f"""
SELECT patient_id,
       COUNT(*) AS total_records,
       COUNT(DISTINCT medications_DESCRIPTION) AS unique_medications,
       COUNT(DISTINCT procedure_records_CODE) AS unique_procedures,
       MAX(encounters_START) AS latest_encounter
FROM {WIDE_TABLE}
GROUP BY patient_id
"""


def adhoc_sql(spark: SparkSession, folder: str, query: str = CLINICAL_ACTIVITY_OVER_CATALOG,
              out: str | None = None) -> DataFrame:
    """Run SQL text over the published wide records; they are published first where they are missing or out of date."""
    if not is_published(spark, folder):
        publish_patient_tables(spark, folder, out)
    return run_sql(spark, query)


# Per roster patient: the view name and the wide rows (the longest slice).
PUBLISH_PATIENT_TABLES_SQL = f"""
WITH roster AS (SELECT DISTINCT Id AS k FROM patients WHERE Id IS NOT NULL),
slices AS ({SLICE_KEYS_SQL})
SELECT k AS patient_id, 'patient_' || replace(replace(k, '-', '_'), ' ', '_') AS table_name,
       CAST(max(n) AS BIGINT) AS row_count
FROM (SELECT k, t, count(*) AS n FROM slices WHERE k IN (SELECT k FROM roster) GROUP BY k, t)
GROUP BY k
"""
