"""Compare a DataFrame with reference SQL run by DuckDB over the same tables."""

import datetime
import decimal
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat() + "T00:00:00"
    return v


def rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rows(rel.fetchall())


def assert_matches(df, folder: str, sql: str):
    cols = df.columns
    got = rows(tuple(r) for r in df.collect())
    want = duck_rows(folder, sql, cols)
    assert len(got) == len(want)
    assert got == want
