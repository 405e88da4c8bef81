"""Per-entity clinical summaries over the wide record, computed block by block.

A wide record places an entity's table slices side by side by row position,
so its length is the longest slice and every column belongs to one block.
Counts, distinct counts and maxima over a block therefore equal the same
aggregates over that table's slice. These summaries aggregate the narrow
slices directly (reading only the key and the measured columns) instead of
building the wide table first; the results are the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.functions.names import prefixed_name
from entityframe.operators.entities import ENTITY, key_of, keyed_union, roster
from entityframe.operators.wide import wide_records
from entityframe.sources.tables import ORDER_COLS, ROSTER_TABLE, data_columns


def source_column(df: DataFrame, table: str, column: str) -> Column:
    """The column of `table` that becomes `<table>_<column>` once prefixed.

    Finds it whether the table arrives raw (`DESCRIPTION`), prefixed once or
    prefixed several times (`allergies_allergies_START`).
    """
    want = prefixed_name(table, column)
    for c in data_columns(df):
        if prefixed_name(table, c) == want:
            return F.col(c)
    raise KeyError(f"table {table!r} has no column {column!r}")


def first_rows(df: DataFrame, key: str, columns: Mapping[str, Column]) -> DataFrame:
    """Per non-null key value, the named values of its first row in file order.

    One grouped aggregation with `min_by` over the file order: partial
    aggregation keeps it map side, so repeated keys cost one row per task.
    """
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    agg = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias(ENTITY))
        .agg(F.min_by(packed, order).alias("_ef_first"))
    )
    return agg.select(ENTITY, *[F.col(f"_ef_first.{n}").alias(n) for n in columns])


def patient_demographics(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> DataFrame:
    """First name, last name, gender and birth date from each entity's first roster row.

    Grouping the roster by its key yields exactly the distinct non-null ids,
    so no separate roster join is needed.
    """
    p = tables[roster_table]
    key = key_of(p, roster_table, roster_table)
    return first_rows(p, key, {
        "first_name": source_column(p, "patients", "FIRST"),
        "last_name": source_column(p, "patients", "LAST"),
        "gender": source_column(p, "patients", "GENDER"),
        "birth_date": source_column(p, "patients", "BIRTHDATE"),
    })


def _per_entity(tables: Mapping[str, DataFrame], distinct: Mapping[str, tuple[str, Column]],
                maxima: Mapping[str, tuple[str, Column]], roster_table: str) -> DataFrame:
    """Slice lengths, distinct counts and maxima per roster entity in one aggregation.

    Distinct measures are first reduced to distinct (key, value) pairs over
    their own table only, so the final aggregation counts plain rows: no
    distinct-aggregate expansion multiplies the rows of the other (larger)
    tables. Every table contributes its key (and a measured column where it
    owns one) to one narrow union aggregated per key, map-side combined;
    orphan and null keys fall out at the roster join.
    """
    names = sorted(tables)
    rows = keyed_union(tables, {t: {f"_x_{n}": c for n, (tt, c) in maxima.items() if tt == t} for t in names},
                       roster_table).withColumn("_ef_kind", F.lit(None).cast("string"))
    for n, (t, c) in distinct.items():
        df = tables[t]
        key = key_of(df, t, roster_table)
        pairs = (df.where(F.col(key).isNotNull() & c.isNotNull())
                 .select(F.col(key).cast("string").alias(ENTITY), c.alias("_ef_v")).distinct())
        rows = rows.unionByName(pairs.select(ENTITY, F.lit(n).alias("_ef_kind")), allowMissingColumns=True)
    counts = [F.count(F.when(F.col("table_name") == F.lit(t), F.lit(1))) for t in names]
    aggs = [(counts[0] if len(counts) == 1 else F.greatest(*counts)).alias("total_records")]
    aggs += [F.count(F.when(F.col("_ef_kind") == F.lit(n), F.lit(1))).alias(n) for n in distinct]
    aggs += [F.max(f"_x_{n}").alias(n) for n in maxima]
    per_key = rows.groupBy(ENTITY).agg(*aggs)
    return roster(tables, roster_table).join(per_key, on=ENTITY, how="left")


def clinical_activity(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> DataFrame:
    """Wide-record rows, distinct medications, distinct procedures and latest encounter."""
    out = _per_entity(tables, {
        "unique_medications": ("medications", source_column(tables["medications"], "medications", "DESCRIPTION")),
        "unique_procedures": ("procedure_records",
                              source_column(tables["procedure_records"], "procedure_records", "CODE")),
    }, {"latest_encounter": ("encounters", source_column(tables["encounters"], "encounters", "START"))}, roster_table)
    return out.select(
        ENTITY,
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("unique_medications", F.lit(0)).cast("bigint").alias("unique_medications"),
        F.coalesce("unique_procedures", F.lit(0)).cast("bigint").alias("unique_procedures"),
        F.col("latest_encounter"),
    )


def _record_count(tables: Mapping[str, DataFrame], roster_table: str, value) -> DataFrame:
    meds, conds = tables["medications"], tables["conditions"]
    out = _per_entity(tables, {
        "unique_medications": ("medications", value(source_column(meds, "medications", "DESCRIPTION"))),
        "unique_conditions": ("conditions", value(source_column(conds, "conditions", "DESCRIPTION"))),
    }, {}, roster_table)
    return out.select(
        ENTITY,
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("unique_medications", F.lit(0)).cast("bigint").alias("unique_medications"),
        F.coalesce("unique_conditions", F.lit(0)).cast("bigint").alias("unique_conditions"),
    )


def clinical_record_count(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> DataFrame:
    """Wide-record rows, distinct medication and distinct condition descriptions."""
    return _record_count(tables, roster_table, lambda c: c)


def approx_clinical_record_count(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> DataFrame:
    """As `clinical_record_count`, with distinct counts over 64-bit fingerprints.

    Per-patient distinct counts are small, where a HyperLogLog sketch (about
    12 KB per group at 1% error) costs far more than the values themselves.
    Deduplicating xxhash64 fingerprints instead shuffles 8 bytes per
    (patient, value) pair whatever the text length; the only error is a hash
    collision between two values of one patient, about n^2 / 2^65.
    """
    return _record_count(tables, roster_table, lambda c: F.when(c.isNotNull(), F.xxhash64(c)))


def healthcare_summary_by_row_groups(wide: DataFrame, expenses: str = "patients_HEALTHCARE_EXPENSES",
                                     coverage: str = "patients_HEALTHCARE_COVERAGE",
                                     code: str = "procedure_records_CODE") -> DataFrame:
    """The summary grouped literally over wide rows, keeping the group that holds row 0.

    Expenses and coverage sit on row 0 only, so the wide rows form a group
    with those values (row 0 alone, unless padding repeats them) and a group
    of nulls; only procedure codes beside row 0 count. Grouping keys compare
    nulls as equal.
    """
    groups = wide.groupBy(ENTITY, expenses, coverage).agg(
        F.count_distinct(code).alias("total_procedures"), F.min("pos").alias("_ef_first"))
    return groups.where(F.col("_ef_first") == 0).select(
        ENTITY, F.col(expenses).cast("double").alias("total_expenses"),
        F.col(coverage).cast("double").alias("coverage"), F.col("total_procedures").cast("bigint"))


def healthcare_summary(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE,
                       spread: bool = True) -> DataFrame:
    """Expenses and coverage from the first roster row, with distinct procedure codes.

    By default the first row's values apply to the whole entity, so every
    procedure row counts, not only the one beside them. With `spread=False`
    the wide rows are grouped literally (see `healthcare_summary_by_row_groups`).
    """
    if not spread:
        return healthcare_summary_by_row_groups(wide_records(tables, roster_table))
    p = tables[roster_table]
    key = key_of(p, roster_table, roster_table)
    first = first_rows(p, key, {
        "total_expenses": source_column(p, "patients", "HEALTHCARE_EXPENSES"),
        "coverage": source_column(p, "patients", "HEALTHCARE_COVERAGE"),
    })
    procs = tables["procedure_records"]
    pkey = key_of(procs, "procedure_records", roster_table)
    per_key = (
        procs.where(F.col(pkey).isNotNull())
        .groupBy(F.col(pkey).cast("string").alias(ENTITY))
        .agg(F.count_distinct(source_column(procs, "procedure_records", "CODE")).alias("total_procedures"))
    )
    return first.join(per_key, on=ENTITY, how="left").select(
        ENTITY,
        F.col("total_expenses").cast("double"),
        F.col("coverage").cast("double"),
        F.coalesce("total_procedures", F.lit(0)).cast("bigint").alias("total_procedures"),
    )
