"""Column expressions that classify and render values.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def trimmed_blanks(c: Column) -> Column:
    """The text with spaces removed at both ends."""
    return F.trim(c)


def is_decimal_text(c: Column) -> Column:
    """True when the text, trimmed of blanks, is a decimal number; null stays null."""
    return F.regexp_like(trimmed_blanks(c), F.lit(DECIMAL_NUMBER_PATTERN))


def is_missing_text(c: Column) -> Column:
    """True when the text is null, empty or only blanks."""
    return c.isNull() | (trimmed_blanks(c) == F.lit(""))


def decimal_text_value(c: Column) -> Column:
    """The double value of a decimal-number text, else null."""
    return F.when(is_decimal_text(c), trimmed_blanks(c).try_cast("double"))


# Decimal pattern for doubles: at least one fraction digit, no grouping, no
# exponent, and as many fraction digits as a double can need.
PLAIN_DOUBLE_PATTERN = "0.0" + "#" * 340


def plain_double_text(c: Column) -> Column:
    """Render a double in plain decimal without exponent.

    The digits are the shortest that read back as the same double; the
    point never floats (1.0E7 renders as 10000000.0, 1.0E-4 as 0.0001).
    """
    return F.call_function("format_number", c.cast("double"), F.lit(PLAIN_DOUBLE_PATTERN))


def shortest_number_text(c: Column) -> Column:
    """Like `plain_double_text`, but whole numbers have no fraction (42, not 42.0); NaN becomes null."""
    return F.call_function("format_number", F.nanvl(c.cast("double"), F.lit(None)), F.lit("0." + "#" * 340))


def utc_timestamp_text(c: Column) -> Column:
    """Render a timestamp as yyyy-MM-ddTHH:mm:ssZ in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), TIMESTAMP_TEXT_FORMAT)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text for a result map; null stays null.

    Dates as yyyy-MM-dd, timestamps as yyyy-MM-ddTHH:mm:ssZ, integers as
    digits, doubles in plain decimal with the fewest digits that read back.
    """
    if isinstance(dtype, FLOATING_TYPES):
        return plain_double_text(c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, TIMESTAMP_TEXT_FORMAT)
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    return c.cast("string")


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """Render a value as a SQL literal for an INSERT statement; never null.

    NULL for null, empty text, NaN and infinities. Text is single-quoted with
    quotes doubled and line feeds turned into spaces (carriage returns and
    backslashes are kept). Dates, timestamps and booleans are quoted; integers
    are bare digits; other numbers are bare plain decimals.
    """
    null = F.lit("NULL")
    if isinstance(dtype, T.StringType):
        body = F.replace(F.replace(c, F.lit("'"), F.lit("''")), F.lit("\n"), F.lit(" "))
        return F.when(c.isNull() | (c == F.lit("")), null).otherwise(F.concat(F.lit("'"), body, F.lit("'")))
    if isinstance(dtype, FLOATING_TYPES):
        d = c.cast("double")
        bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
        return F.when(bad, null).otherwise(plain_double_text(d))
    if isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, T.DecimalType):
        return F.coalesce(c.cast("string"), null)
    if isinstance(dtype, T.DateType):
        return F.when(c.isNull(), null).otherwise(F.concat(F.lit("'"), c.cast("string"), F.lit("'")))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        txt = value_text(c, dtype)
        return F.when(c.isNull(), null).otherwise(F.concat(F.lit("'"), txt, F.lit("'")))
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), null).otherwise(F.concat(F.lit("'"), c.cast("string"), F.lit("'")))
    text = c.cast("string")
    body = F.replace(F.replace(text, F.lit("'"), F.lit("''")), F.lit("\n"), F.lit(" "))
    return F.when(text.isNull() | (text == F.lit("")), null).otherwise(F.concat(F.lit("'"), body, F.lit("'")))


def sql_type_name(dtype: T.DataType) -> str:
    """SQL type an export declares for a column that holds at least one value."""
    if isinstance(dtype, INTEGRAL_TYPES):
        return "INTEGER"
    if isinstance(dtype, FLOATING_TYPES):
        return "REAL"
    return "TEXT"


def cents(c: Column) -> Column:
    """A money value rounded half-up to cents as an exact decimal."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)")
