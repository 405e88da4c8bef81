"""Following hospital stays while encounters stream in, to see who had to come back.

Time is cut into periods as long as a stay is followed. State is kept per
patient and period: the admissions that fall into it, and the stays that an
admission in it would answer. A stay belongs to two periods at most, so one
key never holds more than a patient's stays around one period, however long
the stream runs. Rows may arrive years late, so no state expires; the state
store keeps it on disk (see `entityframe.session.DEFAULT_CONF`).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from entityframe.streaming.core import read_log, write_batch

DAY_MICROS = 86_400_000_000
ANSWER = "encounter_id string, patient_id string, stop long, back_at long, back_id string"
STATE = "admissions array<string>, starts array<long>, stays array<string>, stops array<long>, answers array<string>"
# A stay that nothing can answer, for want of an end or a patient, is a key of its own.
KEYS = ["patient_id", "unanswerable", "period"]


def period(time: Column, length: int) -> Column:
    return F.floor((time - F.pmod(time, F.lit(length))) / length).cast("long")


def routed(encounters: DataFrame, length: int, followed: str) -> DataFrame:
    """Each stay once as an admission, and once per period in which an admission would answer it."""
    stays = encounters.where(F.col("ENCOUNTERCLASS") == followed).select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), F.unix_micros("START").alias("start"), F.unix_micros("STOP").alias("stop"))
    alone = F.col("stop").isNull() | F.col("patient_id").isNull()
    first, none = period(F.col("stop"), length), F.lit(None).cast("long")
    watched = F.when(alone, F.array(F.struct(F.lit(0).cast("long").alias("period"), none.alias("start")))).otherwise(
        F.array(*[F.struct((first + i).alias("period"), none.alias("start")) for i in (0, 1)]))
    admitted = F.when(F.col("patient_id").isNotNull() & F.col("start").isNotNull(), F.array(
        F.struct(period(F.col("start"), length).alias("period"), F.col("start").alias("start"))))
    return stays.select("encounter_id", "patient_id", "stop", alone.alias("alone"), F.explode(F.concat(watched, F.coalesce(admitted, F.array().cast(
        "array<struct<period: long, start: long>>")))).alias("r")).select(
        "encounter_id", "patient_id", "stop", F.col("r.start").alias("start"), F.col("r.period").alias("period"),
        F.when(F.col("alone") & F.col("r.start").isNull(), F.col("encounter_id")).otherwise("").alias("unanswerable"))


def answer(order: list[tuple[int, str]], encounter: str, stop: int | None, length: int) -> tuple[int, str] | None:
    """The first of the sorted admissions (start, id) within `length` of a stay's end, other than the stay itself."""
    if stop is None:
        return None
    at = bisect_left(order, (stop, ""))
    while at < len(order) and order[at][1] == encounter:
        at += 1
    return order[at] if at < len(order) and order[at][0] <= stop + length else None


def follow_stays(stream: DataFrame, store: str, checkpoint: str, days: int = 30, followed: str = "inpatient") -> None:
    """Keep the answer to every stay current: the patient's next stay within `days` of its end.

    Reads a stream of encounters until the input is consumed; calling it again
    resumes. Each batch appends the stays whose answer is new or was corrected
    by a late row, and a replayed batch overwrites what it wrote before.
    """
    length = days * DAY_MICROS

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, starts, stays, stops, answers = state.get if state.exists else ([], [], [], [], [])
        admissions, watched, known = dict(zip(ids, starts)), dict(zip(stays, stops)), dict(zip(stays, answers))
        patient = None
        for frame in frames:
            for encounter, patient, stop, start in zip(*(frame[c].astype(object) for c in ("encounter_id", "patient_id", "stop", "start"))):
                if pd.isna(start):
                    watched[encounter] = None if pd.isna(stop) else int(stop)
                else:
                    admissions[encounter] = int(start)
        order = sorted((start, encounter) for encounter, start in admissions.items())
        found = {encounter: answer(order, encounter, stop, length) for encounter, stop in watched.items()}
        changed = [(e, patient, watched[e], *(a or (None, None))) for e, a in found.items() if e not in known or known[e] != (a and a[1])]
        state.update((list(admissions), list(admissions.values()), list(watched), list(watched.values()), [a and a[1] for a in found.values()]))
        if changed:
            out = pd.DataFrame(changed, columns=["encounter_id", "patient_id", "stop", "back_at", "back_id"], dtype=object)
            yield out.astype({"stop": "Int64", "back_at": "Int64"})

    answers = routed(stream, length, followed).groupBy(*KEYS).applyInPandasWithState(follow, ANSWER, STATE, "update", GroupStateTimeout.NoTimeout)
    # The latest start goes first: stopped between the two, stays look open for longer, never clear too early.
    for name, changes in (("latest", stream.agg(F.max("START").alias("latest"))), ("stays", answers)):
        (changes.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/{name}")
         .foreachBatch(lambda df, batch, name=name: write_batch(df, f"{store}/{name}", batch))
         .trigger(availableNow=True).start().awaitTermination())


def current_readmissions(spark: SparkSession, store: str, days: int = 30) -> DataFrame:
    """One row per stay so far: encounter_id, patient_id, stop, readmission_id and outcome.

    A stay is `readmitted`, or `open` while its days aren't over (by the latest
    encounter of all) or it has no end, or else `clear`. More admissions can
    only bring an answer forward, so the earliest of a stay's answers holds.
    """
    empty = spark.createDataFrame([], ANSWER)
    log = read_log(spark, f"{store}/stays", empty.schema)
    latest = read_log(spark, f"{store}/latest", spark.createDataFrame([], "latest timestamp").schema)
    until = latest.agg(F.max(F.unix_micros("latest"))).first()[0] if latest is not None else None
    back = F.min(F.when(F.col("back_id").isNotNull(), F.struct("back_at", "back_id")))
    stays = (empty if log is None else log).groupBy("encounter_id").agg(
        F.max("patient_id").alias("patient_id"), F.max("stop").alias("stop"), back.alias("back"))
    is_open = F.col("stop").isNull() | (F.lit(until).cast("long") <= F.col("stop") + days * DAY_MICROS)
    return stays.select("encounter_id", "patient_id", F.timestamp_micros("stop").alias("stop"), F.col("back.back_id").alias("readmission_id"),
                        F.when(F.col("back").isNotNull(), "readmitted").when(is_open, "open").otherwise("clear").alias("outcome"))
