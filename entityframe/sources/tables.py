"""Reading source tables with their file row order.

Every table is read with three hidden order columns:

* `_ef_file`  - the path of the file a row came from,
* `_ef_block` - a bounded run of rows inside that file,
* `_ef_row`   - the row's order inside its block.

Sorting by the three gives file row order. No global sort or single task is
needed to get it: Parquet exposes each row's index in its file, and CSV
splits are ordered by their start offset. Blocks bound how many rows of one
file any later per-key step has to order in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_ef_file"
BLOCK_COL = "_ef_block"
ROW_COL = "_ef_row"
ORDER_COLS = (FILE_COL, BLOCK_COL, ROW_COL)

# Rows of one Parquet file numbered together by one task at most.
BLOCK_ROWS = 1 << 20

# The ten keyed clinical tables, in name order (the order blocks are laid out).
CLINICAL_TABLES = (
    "allergies",
    "claims_transactions",
    "conditions",
    "encounters",
    "immunizations",
    "medications",
    "observations",
    "patients",
    "payer_transitions",
    "procedure_records",
)

# Every source table of the record store, in name order.
SOURCE_TABLES = tuple(sorted(CLINICAL_TABLES + ("payers", "query_runs")))

ROSTER_TABLE = "patients"


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without the hidden order columns."""
    return [c for c in df.columns if c not in ORDER_COLS]


def has_order(df: DataFrame) -> bool:
    return all(c in df.columns for c in ORDER_COLS)


def order_columns() -> list[Column]:
    return [F.col(c) for c in ORDER_COLS]


def file_order(path: Column) -> Column:
    """A file's path, with the number of a `part-` file padded so that paths sort as numbers do.

    Spark writes five digits at least, and more from the 100,000th part on.
    """
    number = F.regexp_extract(path, r"/part-([0-9]+)[^/]*$", 1)
    padded = F.concat(F.lit("/part-"), F.lpad(number, 12, "0"), F.regexp_extract(path, r"/part-[0-9]+([^/]*)$", 1))
    return F.when(number != "", F.concat(F.regexp_extract(path, r"^(.*)/part-[0-9]+[^/]*$", 1), padded)).otherwise(path)


def file_column(df: DataFrame) -> Column:
    """Each row's file, sorting as `file_order` has it; the bare path, which costs nothing per row, where that will do."""
    files = df.inputFiles()
    by_number = sorted(files, key=lambda f: re.sub(r"/part-([0-9]+)(?=[^/]*$)", lambda m: f"/part-{m[1].zfill(12)}", f))
    path = F.col("_metadata.file_path")
    return path if by_number == sorted(files) else file_order(path)


def read_parquet_table(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet table (file or folder) with its file row order columns."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(
        "*",
        file_column(df).alias(FILE_COL),
        F.expr(f"_metadata.row_index DIV {BLOCK_ROWS}").alias(BLOCK_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = CLINICAL_TABLES
) -> dict[str, DataFrame]:
    """Load named Parquet tables of one folder, in name order."""
    return {n: read_parquet_table(spark, table_path(folder, n)) for n in sorted(names)}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, name))


def strip_order(df: DataFrame) -> DataFrame:
    """Drop the hidden order columns."""
    return df.select(*data_columns(df))
