"""Data-quality operators: exact repeats, null tokens, profiles, rule checks.

Exact repeats are rows equal in every column, nulls equal to nulls. They are
found by grouping whole rows (one struct key), which pre-aggregates map side:
a row repeated across a third of a table costs one row per task in the
shuffle, and the join back is split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.values import decimal_text_value, is_decimal_text, is_missing_text
from entityframe.sources.tables import ORDER_COLS, data_columns

REPEAT = "_ef_repeat"

# Types whose equal values are the same bits.
_BITWISE_EQUAL = (T.StringType, T.BooleanType, T.IntegralType, T.DateType, T.TimestampType, T.DecimalType)


def mark_repeats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add `_ef_repeat`: true when the row copies an earlier row in file order.

    Rows are compared on `columns` (default: all of the table's own columns).
    """
    cols = list(columns) if columns is not None else data_columns(df)
    whole = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    keyed = df.withColumn("_ef_k", whole).withColumn("_ef_o", order)
    firsts = keyed.groupBy("_ef_k").agg(F.min("_ef_o").alias("_ef_first"))
    return (
        keyed.join(firsts, on="_ef_k", how="inner")
        .withColumn(REPEAT, F.col("_ef_o") != F.col("_ef_first"))
        .drop("_ef_k", "_ef_o", "_ef_first")
    )


def dedupe(df: DataFrame) -> DataFrame:
    """The table with only the first copy of every row, order columns kept.

    Rows are grouped as they are and never joined back, so the table is shuffled once.
    """
    cols = data_columns(df)
    # Equal numbers may differ in their bits (0.0 and -0.0), so they are taken from the first copy.
    numbers = [f.name for f in df.schema.fields if f.name in cols and not isinstance(f.dataType, _BITWISE_EQUAL)]
    first = F.min(F.struct(*ORDER_COLS, *numbers))
    grouped = df.groupBy(*[F.col(c).alias(f"_ef_g{i}") for i, c in enumerate(cols)]).agg(first.alias("_ef_first"))
    return grouped.select(*[F.col("_ef_first").getField(c).alias(c) if c in numbers else F.col(f"_ef_g{i}").alias(c)
                            for i, c in enumerate(cols)], *[F.col("_ef_first").getField(c).alias(c) for c in ORDER_COLS])


def repeat_counts(df: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """One row: rows, distinct rows and removed rows of a table.

    Where the distinct rows are stored already, they are counted and not looked for again.
    """
    if distinct is not None:
        counts = df.agg(F.count(F.lit(1)).alias("rows")).crossJoin(distinct.agg(F.count(F.lit(1)).alias("distinct_rows")))
        return counts.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("removed_rows"))
    cols = data_columns(df)
    per_row = df.groupBy(F.struct(*[F.col(c) for c in cols]).alias("_ef_k")).agg(F.count(F.lit(1)).alias("n"))
    out = per_row.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("removed_rows"),
    )


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, empty texts, all-null flag and type name.

    One global aggregation per table; its partial aggregates are one row per
    task, so the single final reducer sees only task count many rows.
    """
    fields = [f for f in df.schema.fields if f.name in set(data_columns(df))]
    aggs = [F.count(F.lit(1)).alias("_ef_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_ef_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == F.lit("")).alias(f"_ef_e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_ef_e{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_ef_n{i}").cast("bigint").alias("nulls"), F.col(f"_ef_e{i}").cast("bigint").alias("empty_texts"),
        )
        for i, f in enumerate(fields)
    ])
    out = totals.select(F.col("_ef_rows").cast("bigint").alias("rows"), F.explode(entries).alias("e"))
    return out.select(
        F.lit(table).alias("table_name"), F.col("e.ordinal").cast("int").alias("ordinal"), "e.column_name",
        "e.data_type", "rows", "e.nulls", "e.empty_texts", (F.col("e.nulls") == F.col("rows")).alias("all_null"),
    )


def value_profile(df: DataFrame, code: str = "CODE", value: str = "VALUE") -> DataFrame:
    """Per code: numeric, text and missing values, and numeric min/max/mean."""
    v = F.col(value)
    numeric = F.coalesce(is_decimal_text(v), F.lit(False))
    missing = is_missing_text(v)
    num = decimal_text_value(v)
    out = df.where(F.col(code).isNotNull()).groupBy(code).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(numeric).alias("numeric_values"),
        F.count_if(~numeric & ~missing).alias("text_values"),
        F.count_if(missing).alias("missing_values"),
        F.min(num).alias("min_value"), F.max(num).alias("max_value"), F.avg(num).alias("mean_value"),
    )
    return out.select(
        code, *[F.col(c).cast("bigint") for c in ("rows", "numeric_values", "text_values", "missing_values")],
        *[F.col(c).cast("double") for c in ("min_value", "max_value", "mean_value")],
    )


def replace_tokens(df: DataFrame, tokens: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Turn text values equal to a token (exact text) into nulls; returns text columns."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name in data_columns(df)]
    if not tokens:
        return df, text
    toks = [F.lit(t) for t in tokens]
    cols = [F.when(F.col(c).isin(*toks), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in text
            else F.col(c) for c in df.columns]
    return df.select(*cols), text


def token_counts(df: DataFrame, table: str, tokens: Sequence[str]) -> DataFrame:
    """Per text column with at least one token value: how many values a token replaces."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name in data_columns(df)]
    if not tokens or not text:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, replaced bigint")
    toks = [F.lit(t) for t in tokens]
    totals = df.agg(*[F.count_if(F.col(c).isin(*toks)).alias(f"_ef_r{i}") for i, c in enumerate(text)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_ef_r{i}").cast("bigint").alias("replaced"))
                        for i, c in enumerate(text)])
    out = totals.select(F.explode(entries).alias("e")).select(F.lit(table).alias("table_name"), "e.column_name", "e.replaced")
    return out.where(F.col("replaced") > 0)


def reasons(checks: Mapping[str, Column]) -> Column:
    """An array of the names whose check is true (null counts as false)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()]))
