"""Column-name rules: entity keys, table prefixes, SQL-safe names.

These work on lists of names only (schemas), never on rows, so they run on
the Spark driver and cost nothing at any data size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

# Candidate key columns of the roster table, in the order they are tried.
ROSTER_KEY_CANDIDATES = ("patient_id", "id", "Id", "PATIENTID", "PATIENT", "patients_Id")

# Candidate key columns of every other table, in the order they are tried.
# A table holding both its own `Id` and a `PATIENT` column keys on the patient.
TABLE_KEY_CANDIDATES = ("patient_id", "PATIENTID", "PATIENT", "patient", "patients_Id", "id", "Id")

# Column names that keep their name when a table's columns are prefixed.
PREFIX_EXEMPT = ("patient_id", "id", "patient", "Id", "PATIENT", "PATIENTID")

# Characters replaced by an underscore to make a column name SQL-friendly.
SQL_NAME_REPLACED = ("-", " ", ".")

_PLAIN_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def resolve_key(columns: Iterable[str], candidates: Sequence[str] = TABLE_KEY_CANDIDATES) -> str | None:
    """Return the first candidate present in `columns` (exact case), or None."""
    present = set(columns)
    for name in candidates:
        if name in present:
            return name
    return None


def prefixed_name(table: str, column: str, exempt: Sequence[str] = PREFIX_EXEMPT) -> str:
    """Name `column` of `table` as `<table>_<column>`.

    Leading repeats of the prefix are stripped first, so prefixing is
    idempotent: `allergies_allergies_START` becomes `allergies_START`.
    """
    if column in exempt:
        return column
    prefix = f"{table}_"
    base = column
    while base.startswith(prefix) and len(base) > len(prefix):
        base = base[len(prefix):]
    return prefix + base


def prefixed_names(table: str, columns: Sequence[str], exempt: Sequence[str] = PREFIX_EXEMPT) -> list[str]:
    return [prefixed_name(table, c, exempt) for c in columns]


def sql_name(column: str) -> str:
    """Replace hyphens, spaces and dots with underscores; nothing else changes."""
    out = column
    for ch in SQL_NAME_REPLACED:
        out = out.replace(ch, "_")
    return out


def sql_names(columns: Sequence[str]) -> list[str]:
    """Sanitise every name, failing when two different names collide."""
    seen: dict[str, str] = {}
    out = []
    for c in columns:
        s = sql_name(c)
        if s in seen and seen[s] != c:
            raise ValueError(f"columns {seen[s]!r} and {c!r} both become {s!r}")
        seen[s] = c
        out.append(s)
    return out


def quote_identifier(name: str) -> str:
    """Wrap a name in double quotes unless it is a plain identifier."""
    if _PLAIN_IDENTIFIER.match(name):
        return name
    return '"' + name.replace('"', '""') + '"'


def entity_table_name(entity_id: str) -> str:
    """SQL table name of one entity: `patient_` plus the id, '-' and ' ' -> '_'."""
    return "patient_" + entity_id.replace("-", "_").replace(" ", "_")


def first_occurrences(named: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Keep the first (column, source) pair of every column name, in order."""
    seen: set[str] = set()
    out = []
    for column, source in named:
        if column not in seen:
            seen.add(column)
            out.append((column, source))
    return out
