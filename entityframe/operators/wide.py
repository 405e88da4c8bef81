"""Wide records: each entity's table slices side by side, by row position.

Row i of every slice of one entity lands on wide row (entity, i); shorter
slices are padded with nulls, so an entity has as many wide rows as its
longest slice. Columns are renamed `<table>_<column>` except the key names,
which several tables share; a shared name keeps only its first column, and
for each entity that column comes from the first table (in name order) in
which the entity has rows, padding included.

Physical plan: every table is packed into one struct column per table
("block") and the tables meet in one union. It is shuffled once, by entity:
numbering the rows, joining the per-entity presence mask (which drops rows off
the roster) and grouping by (entity, pos) all keep that partitioning. Only
entities with very many rows are numbered by the skew-safe `number_rows` and
shuffled again by (entity, pos), so that no task gets all their rows. No
per-entity loop, file or table exists at any point.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.names import prefixed_name
from entityframe.operators.entities import ENTITY, POS, key_counts, key_of, number_rows, roster
from entityframe.sources.tables import ORDER_COLS, ROSTER_TABLE, data_columns

PRESENT = "_ef_present"

# Rows over all tables from which on an entity is shared out among tasks.
LARGE_ROWS = 1 << 19


@dataclass(frozen=True)
class Slot:
    """One source column placed in the wide record."""

    index: int          # position among all (table, column) pairs, in table order
    table_index: int    # the table's position in name order
    table: str
    source: str         # column name in the source table
    name: str           # wide-record name (prefixed unless a key name)
    dtype: T.DataType
    earlier: tuple[int, ...]  # tables before this one that also hold `name`


@dataclass(frozen=True)
class Layout:
    tables: tuple[str, ...]
    slots: tuple[Slot, ...]

    def block(self, table_index: int) -> str:
        return f"_ef_b{table_index}"

    def columns(self) -> list[str]:
        """Wide-record column names in order, first occurrence of each name."""
        seen, out = set(), []
        for s in self.slots:
            if s.name not in seen:
                seen.add(s.name)
                out.append(s.name)
        return out

    def holders(self, name: str) -> list[Slot]:
        return [s for s in self.slots if s.name == name]


def layout_of(tables: Mapping[str, DataFrame]) -> Layout:
    """Place every column of every table (in name order) in the wide record."""
    names = tuple(sorted(tables))
    slots: list[Slot] = []
    holders: dict[str, list[int]] = {}
    for ti, t in enumerate(names):
        df = tables[t]
        types = {f.name: f.dataType for f in df.schema.fields}
        for c in data_columns(df):
            name = prefixed_name(t, c)
            earlier = tuple(holders.get(name, []))
            slots.append(Slot(len(slots), ti, t, c, name, types[c], earlier))
            holders.setdefault(name, []).append(ti)
    return Layout(names, tuple(slots))


def has_table(ti: int) -> Column:
    """True when the entity has rows in the table with index `ti`."""
    return (F.col(PRESENT).bitwiseAND(F.lit(1 << ti))) != F.lit(0)


def slot_active(s: Slot) -> Column:
    """True when this slot's column is in the entity's own wide table.

    The entity must have rows in the slot's table, and no earlier table
    holding the same name may have rows for it.
    """
    cond = has_table(s.table_index)
    for e in s.earlier:
        cond = cond & ~has_table(e)
    return cond


def slot_value(layout: Layout, s: Slot) -> Column:
    return F.col(layout.block(s.table_index)).getField(s.name)


def presence(tables: Mapping[str, DataFrame], roster_ids: DataFrame, layout: Layout,
             roster_table: str = ROSTER_TABLE) -> DataFrame:
    """One row per roster entity: a bit mask of the tables it has rows in."""
    index = {t: i for i, t in enumerate(layout.tables)}
    bit = F.lit(0)
    for t, i in index.items():
        bit = F.when(F.col("table_name") == F.lit(t), F.lit(1 << i)).otherwise(bit)
    counts = key_counts(tables, roster_table).where(F.col(ENTITY).isNotNull())
    mask = counts.groupBy(ENTITY).agg(F.bit_or(bit).alias(PRESENT))
    return roster_ids.join(mask, on=ENTITY, how="left").select(
        ENTITY, F.coalesce(F.col(PRESENT), F.lit(0)).alias(PRESENT)
    )


def merged_blocks(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE) -> tuple[DataFrame, Layout]:
    """Roster entities' wide rows as (patient_id, pos, presence mask, one struct per table).

    Blocks stay packed so callers can render per-entity column lists; use
    `wide_records` for the flat form.
    """
    layout = layout_of(tables)
    block_types = {}
    for ti, t in enumerate(layout.tables):
        fields = [T.StructField(s.name, s.dtype, True) for s in layout.slots if s.table_index == ti]
        block_types[ti] = T.StructType(fields)
    parts = []
    for ti, t in enumerate(layout.tables):
        df = tables[t]
        key = key_of(df, t, roster_table)
        own = F.struct(*[F.col(s.source).alias(s.name) for s in layout.slots if s.table_index == ti])
        cols = [F.col(key).cast("string").alias(ENTITY), F.lit(ti).alias("_ef_t"), *ORDER_COLS]
        for tj in range(len(layout.tables)):
            b = layout.block(tj)
            cols.append(own.alias(b) if tj == ti else F.lit(None).cast(block_types[tj]).alias(b))
        parts.append(df.where(F.col(key).isNotNull()).select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    mask = presence(tables, roster(tables, roster_table), layout, roster_table)
    blocks = [layout.block(i) for i in range(len(layout.tables))]

    def merge(numbered: DataFrame) -> DataFrame:
        return numbered.withColumn(POS, F.col(POS).cast("int")).groupBy(ENTITY, POS).agg(
            *[F.first(b, ignorenulls=True).alias(b) for b in blocks], F.first(PRESENT).alias(PRESENT))

    # All tables are numbered in one pass: positions count per (entity, table).
    large = [r[0] for r in key_counts(tables, roster_table).where(F.col(ENTITY).isNotNull()).groupBy(ENTITY)
             .agg(F.sum("rows").alias("rows")).where(F.col("rows") > LARGE_ROWS).select(ENTITY).collect()]
    order = Window.partitionBy(ENTITY, "_ef_t").orderBy(*ORDER_COLS)
    merged = merge(union.where(~F.col(ENTITY).isin(large)).repartition(ENTITY)
                   .withColumn(POS, F.row_number().over(order) - 1).join(mask, ENTITY))
    if large:
        merged = merged.unionByName(merge(number_rows(union.where(F.col(ENTITY).isin(large)), [ENTITY, "_ef_t"], groups=mask)))
    return merged, layout


def resolved_column(layout: Layout, name: str) -> Column:
    """A wide column's value: from the first table holding it that the entity has."""
    hs = layout.holders(name)
    if len(hs) == 1:
        return slot_value(layout, hs[0])
    expr = None
    for s in hs:
        expr = (F.when(has_table(s.table_index), slot_value(layout, s)) if expr is None
                else expr.when(has_table(s.table_index), slot_value(layout, s)))
    return expr


def flatten(merged: DataFrame, layout: Layout, keep_presence: bool = False) -> DataFrame:
    cols = [F.col(ENTITY), F.col(POS)]
    cols += [resolved_column(layout, n).alias(n) for n in layout.columns()]
    if keep_presence:
        cols.append(F.col(PRESENT))
    return merged.select(*cols)


def wide_records(tables: Mapping[str, DataFrame], roster_table: str = ROSTER_TABLE,
                 keep_presence: bool = False) -> DataFrame:
    """Every roster entity's wide record: patient_id, pos, then the wide columns."""
    merged, layout = merged_blocks(tables, roster_table)
    return flatten(merged, layout, keep_presence)
