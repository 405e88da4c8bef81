"""Exporting records without direct identifiers, linked by pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.operators.entities import key_of, roster
from entityframe.operators.summaries import first_rows
from entityframe.session import run_concurrently, work_dir
from entityframe.sources.tables import CLINICAL_TABLES, ORDER_COLS, ROSTER_TABLE, data_columns, load_tables

# Columns that may name a person, besides those of the roster.
IDENTIFYING = {"payer_transitions": ("MEMBERID", "OWNER_NAME"), "claims_transactions": ("NOTES", "LINENOTE")}
KEPT_OF_PATIENTS = {"gender": "GENDER", "race": "RACE", "ethnicity": "ETHNICITY", "state": "STATE"}


def pseudonymised_export(spark: SparkSession, folder: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write the ten clinical tables under `out` with pseudonyms for patient keys; list the patients as written.

    A pseudonym is a keyed hash (HMAC-SHA-256) of the id: equal in all tables
    and runs, and not to be found without the secret. The hash is worked out
    in Python, so that neither plans nor event logs hold the secret. Without a
    given secret a random one serves this export alone and is forgotten. Rows
    of patients off the roster are left out; the others keep their order.
    """
    secret = secret or secrets.token_hex(32)
    out = out or work_dir(spark, "pseudonymised_export")
    tables = load_tables(spark, folder, CLINICAL_TABLES)

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest())

    known = roster(tables).select(F.col("patient_id").alias("_ef_id"), pseudonym("patient_id").alias("pseudonym"))
    patients = tables[ROSTER_TABLE]
    people = first_rows(patients, key_of(patients, ROSTER_TABLE), {"birth_year": F.year("BIRTHDATE")} | {n: F.col(c) for n, c in KEPT_OF_PATIENTS.items()})
    people = people.join(known, F.col("patient_id") == F.col("_ef_id")).select("pseudonym", "birth_year", *KEPT_OF_PATIENTS)

    def write(table: str) -> None:
        df, key = tables[table], key_of(tables[table], table)
        kept = [c for c in data_columns(df) if c not in IDENTIFYING.get(table, ())]
        df.join(known, F.col(key) == F.col("_ef_id")).orderBy(*ORDER_COLS).select(
            *[F.col("pseudonym").alias(c) if c == key else F.col(c) for c in kept]).write.parquet(f"{out}/{table}")

    others = [t for t in CLINICAL_TABLES if t != ROSTER_TABLE]
    # In the order of the pseudonyms, which tells nothing about the roster's.
    run_concurrently([lambda: people.orderBy("pseudonym").write.parquet(f"{out}/{ROSTER_TABLE}"), *[lambda t=t: write(t) for t in others]])
    rows = [spark.read.parquet(f"{out}/{t}").select(F.col(key_of(tables[t], t)).alias("pseudonym")) for t in others]
    linked = reduce(DataFrame.unionByName, rows).groupBy("pseudonym").agg(F.count("*").alias("linked_rows"))
    return spark.read.parquet(f"{out}/{ROSTER_TABLE}").join(linked, "pseudonym", "left").withColumn("linked_rows", F.coalesce("linked_rows", F.lit(0)))
