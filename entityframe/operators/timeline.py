"""Joining points in time with what happened before them, per key.

Nothing here compares a point with every period or reading of its key. Events
and points are put on one time line, and a running aggregate over it tells at
each point how many periods are open, or what was read last. The aggregate is
taken month by month and combined with that of the months before, so a key
with very many rows is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Fold = Callable[[str], Column]


def running(points: DataFrame, events: DataFrame, keys: Sequence[str], at: str, fold: Fold, both: Callable[[Column, Column], Column], out: str) -> DataFrame:
    """Add to each row of `points` the aggregate `fold` of the events with equal `keys` up to and at its time.

    `events` has the keys, `_ef_at` and `_ef_value`. `both` combines the
    aggregates of two stretches of time, either of which may be null. Rows
    with a null key or time get null.
    """
    keys, month = list(keys), F.trunc("_ef_at", "month").alias("_ef_month")
    events = events.dropna(subset=[*keys, "_ef_at"])
    packed = points.select(*keys, F.col(at).alias("_ef_at"), F.struct("*").alias("_ef_point"))
    rows = events.unionByName(packed, allowMissingColumns=True).select("*", month)

    line = Window.partitionBy(*keys).orderBy("_ef_month")
    months = events.select(*keys, month, "_ef_value").groupBy(*keys, "_ef_month").agg(fold("_ef_value").alias("_ef_value"))
    until = months.select(*[F.col(k).alias(f"_ef_k{i}") for i, k in enumerate(keys)], F.col("_ef_month").alias("_ef_from"),
                          F.lead("_ef_month").over(line).alias("_ef_next"), fold("_ef_value").over(line).alias("_ef_before"))
    # A month that points fall in takes over from the last month with events before it.
    asked = packed.select(*keys, month).distinct()
    before = asked.join(until, [F.col(k) == F.col(f"_ef_k{i}") for i, k in enumerate(keys)] + [
        F.col("_ef_from") < F.col("_ef_month"), F.col("_ef_next").isNull() | (F.col("_ef_next") >= F.col("_ef_month"))]).select(*keys, "_ef_month", "_ef_before")

    # Events come before points of the same time.
    own = Window.partitionBy(*keys, "_ef_month").orderBy("_ef_at", F.col("_ef_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_ef_own", fold("_ef_value").over(own)).where("_ef_point IS NOT NULL")
    return found.join(before, [*keys, "_ef_month"], "left").select("_ef_point.*", both(F.col("_ef_before"), F.col("_ef_own")).alias(out))


def number_in_time(rows: DataFrame, key: str, at: str, ties: Sequence[str], out: str, groups: DataFrame) -> DataFrame:
    """Add `out`: each row's 0-based place among the rows of its `key`, by time and then by `ties`.

    Only keys of `groups` remain. Rows are numbered within their month and
    shifted by the row counts of the months before, so the rows of a key with
    very many are sorted by many tasks. Rows without a time come first.
    """
    rows = rows.where(F.col(key).isNotNull()).withColumn("_ef_month", F.coalesce(F.trunc(at, "month"), F.lit("0001-01-01").cast("date")))
    before = Window.partitionBy(key).orderBy("_ef_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(key, "_ef_month").agg(F.count("*").alias("_ef_n")).join(groups, key, "left_semi")
    shifts = months.select(key, "_ef_month", F.coalesce(F.sum("_ef_n").over(before), F.lit(0)).alias("_ef_before"))
    own = F.row_number().over(Window.partitionBy(key, "_ef_month").orderBy(at, *ties)) - 1
    return (rows.withColumn("_ef_own", own).join(shifts, [key, "_ef_month"])
            .withColumn(out, F.col("_ef_before") + F.col("_ef_own")).drop("_ef_month", "_ef_own", "_ef_before"))


def count_active(points: DataFrame, periods: DataFrame, keys: Sequence[str], at: str, start: Column, end: Column, out: str) -> DataFrame:
    """Add to each row of `points` the number of `periods` with equal `keys` that are active at its time.

    A period is active from its start until before its end; without an end it
    stays so. Periods without a start or that end before they start never
    are, and rows with a null key or time have none.
    """
    known = periods.where(start.isNotNull() & (end.isNull() | (start < end)))
    steps = known.select(*keys, F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))).alias("_ef_s"))
    events = steps.select(*keys, F.col("_ef_s.at").alias("_ef_at"), F.col("_ef_s.step").cast("bigint").alias("_ef_value"))
    return running(points, events, keys, at, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), out)


def last_reading(points: DataFrame, readings: DataFrame, keys: Sequence[str], at: str, time: str, value: str, out: str) -> DataFrame:
    """Add to each row of `points` the latest of the `readings` with equal `keys` up to its time, as a struct (time, value).

    Of several readings at that time the greatest counts. Null if there is none.
    """
    events = readings.select(*keys, F.col(time).alias("_ef_at"), F.struct(F.col(time).alias("time"), F.col(value).alias("value")).alias("_ef_value"))
    return running(points, events, keys, at, F.max, lambda a, b: F.coalesce(b, a), out)
