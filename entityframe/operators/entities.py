"""Entity operators: keys, roster, roster semi join, row positions, slices.

An entity (a patient, for health records) is identified per table by a key
column chosen from a fixed candidate list. The roster table defines which
entities exist. All operators here are plain DataFrame transformations that
run over every entity at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityframe.functions.names import ROSTER_KEY_CANDIDATES, TABLE_KEY_CANDIDATES, resolve_key
from entityframe.sources.tables import BLOCK_COL, FILE_COL, ROSTER_TABLE, ROW_COL, data_columns

ENTITY = "patient_id"
POS = "pos"


class RosterError(ValueError):
    """The roster table is missing, empty or has no key column."""


def key_of(df: DataFrame, table: str, roster_table: str = ROSTER_TABLE,
           candidates: Sequence[str] | None = None) -> str | None:
    """The column that identifies the entity in `table`, or None."""
    if candidates is None:
        candidates = ROSTER_KEY_CANDIDATES if table == roster_table else TABLE_KEY_CANDIDATES
    return resolve_key(data_columns(df), candidates)


def keyed(df: DataFrame, table: str, roster_table: str = ROSTER_TABLE) -> DataFrame | None:
    """The table with a `patient_id` column copied from its key; None if keyless.

    A table that already names its key `patient_id` keeps it as is.
    """
    key = key_of(df, table, roster_table)
    if key is None:
        return None
    if key == ENTITY:
        return df
    return df.withColumn(ENTITY, F.col(key))


def roster(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE,
           check_empty: bool = False) -> DataFrame:
    """Distinct non-null entity ids of the roster table, as one `patient_id` column.

    Fails with a RosterError when the table is absent or has no key column,
    and, with `check_empty`, when it has no rows (a one-row probe job).
    """
    if roster_table not in tables:
        raise RosterError(f"roster table {roster_table!r} not found")
    df = tables[roster_table]
    key = key_of(df, roster_table, roster_table)
    if key is None:
        raise RosterError(
            f"roster table {roster_table!r} has no key column; tried {', '.join(ROSTER_KEY_CANDIDATES)}"
        )
    if check_empty and df.select(key).isEmpty():
        raise RosterError(f"roster table {roster_table!r} has no rows")
    return df.select(F.col(key).alias(ENTITY)).where(F.col(ENTITY).isNotNull()).distinct()


def on_roster(df: DataFrame, roster_ids: DataFrame, key: str = ENTITY) -> DataFrame:
    """Rows whose key is on the roster; null and orphan keys drop out.

    A left semi join never multiplies rows, however often an id repeats on
    the roster. Spark chooses broadcast or sort-merge from runtime sizes.
    """
    return df.join(roster_ids.withColumnRenamed(ENTITY, key) if key != ENTITY else roster_ids,
                   on=key, how="left_semi")


def number_rows(df: DataFrame, by: Sequence[str], out: str = POS, groups: DataFrame | None = None) -> DataFrame:
    """Add `out`: each row's 0-based rank within its `by` group in file row order.

    Skew-safe: rows are numbered inside (group, file, block) runs whose size
    is bounded by the file block, and each run is shifted by the row count of
    the group's earlier runs. A group holding a third of a table is therefore
    numbered by many tasks, not one; only per-run counts (one row per group,
    file and block) are ordered per group.

    With `groups`, whose keys are among `by`, only rows of its groups remain
    and get its other columns. It meets the few per-run counts, not the rows.
    """
    by = list(by)
    run = [*by, FILE_COL, BLOCK_COL]
    counts = df.groupBy(*run).agg(F.count(F.lit(1)).alias("_ef_n"))
    before = Window.partitionBy(*by).orderBy(FILE_COL, BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*run, F.coalesce(F.sum("_ef_n").over(before), F.lit(0)).alias("_ef_off"))
    if groups is not None:
        offsets = offsets.join(groups, on=[c for c in by if c in groups.columns], how="inner")
    numbered = df.withColumn("_ef_rn", F.row_number().over(Window.partitionBy(*run).orderBy(ROW_COL)))
    return (
        numbered.join(offsets, on=run, how="inner")
        .withColumn(out, F.col("_ef_off") + F.col("_ef_rn") - F.lit(1))
        .drop("_ef_off", "_ef_rn")
    )


def row_index(df: DataFrame, out: str = "row_index") -> DataFrame:
    """Add the row's 0-based position in the whole table (files in path order)."""
    return number_rows(df, [], out)


def positions(df: DataFrame, table: str, roster_ids: DataFrame | None = None,
              roster_table: str = ROSTER_TABLE) -> DataFrame:
    """A table's keyed rows with `patient_id` and `pos`, optionally roster-only.

    A key's rows are either all on the roster or all off it, so the roster
    filters the per-run counts of `number_rows`, whose hot-key-safe shuffle
    stays the only big one.
    """
    k = keyed(df, table, roster_table)
    if k is None:
        raise ValueError(f"table {table!r} has no entity key column")
    k = k.where(F.col(ENTITY).isNotNull())
    return number_rows(k, [ENTITY], groups=roster_ids).withColumn(POS, F.col(POS).cast("int"))


def entity_slice(df: DataFrame, table: str, entity_id: str, roster_table: str = ROSTER_TABLE) -> DataFrame:
    """One table's rows for one entity id, numbered by file position.

    The equality filter reaches the Parquet scan (row groups are skipped by
    their statistics); the roster is not consulted.
    """
    key = key_of(df, table, roster_table)
    if key is None:
        raise ValueError(f"table {table!r} has no entity key column")
    rows = df.where(F.col(key) == F.lit(entity_id))
    cols = data_columns(df)
    return number_rows(rows, [], POS).select(*cols, F.col(POS).cast("int"))


def key_counts(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> DataFrame:
    """Rows per (table, key value), pre-aggregated before any roster join.

    One narrow union of every keyed table: (table_name, patient_id, rows).
    Null keys form their own group. Partial aggregation runs map side, so a
    hot key costs one row per task in the shuffle.
    """
    parts = []
    for name, df in tables.items():
        key = key_of(df, name, roster_table)
        if key is None:
            continue
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias(ENTITY)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", ENTITY).agg(F.count(F.lit(1)).alias("rows"))


def keyed_union(tables: Mapping[str, DataFrame], measures: Mapping[str, Mapping[str, Column]],
                roster_table: str = ROSTER_TABLE) -> DataFrame:
    """One narrow union of all keyed tables for per-entity aggregation.

    Columns: patient_id, table_name, and one column per measure name, filled
    from the table that defines it and null elsewhere. Only the key and the
    measure columns are read from each table.
    """
    names = sorted({m for ms in measures.values() for m in ms})
    parts = []
    for name, df in tables.items():
        key = key_of(df, name, roster_table)
        if key is None:
            continue
        own = measures.get(name, {})
        cols = [F.col(key).cast("string").alias(ENTITY), F.lit(name).alias("table_name")]
        for m in names:
            cols.append(own[m].alias(m) if m in own else F.lit(None).alias(m))
        parts.append(df.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def coverage(tables: Mapping[str, DataFrame], roster_ids: DataFrame,
             roster_table: str = ROSTER_TABLE) -> DataFrame:
    """Per roster entity and table with rows: the slice length.

    Columns: patient_id, table_name, rows. Built from pre-aggregated key
    counts joined to the roster, so the join sees one row per key and table.
    """
    counts = key_counts(tables, roster_table).where(F.col(ENTITY).isNotNull())
    return counts.join(roster_ids, on=ENTITY, how="left_semi")
