"""Linking roster ids that likely belong to one person.

Ids are linked when they share a value of any identity group (a non-null
SSN, or the same non-null first name, last name and birth date), and
components are the transitive closure of those links.

Groups are never expanded into pairs: each id links only to the smallest id
of its group, so a group holding a third of all ids stays as many links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.operators.components import connected
from entityframe.session import stored

ID = "patient_id"


def memberships(df: DataFrame, key: str, groups: Sequence[Sequence[str]]) -> DataFrame:
    """(patient_id, group) for every id and identity group whose columns are all non-null."""
    parts = []
    for i, cols in enumerate(groups):
        filled: Column = F.lit(True)
        for c in cols:
            filled = filled & F.col(c).isNotNull()
        g = F.struct(F.lit(i).alias("kind"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))
        parts.append(df.where(F.col(key).isNotNull() & filled).select(F.col(key).alias(ID), g.alias("group")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def components(df: DataFrame, key: str, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Per distinct id: the smallest id of its component and the component's size."""
    nodes = df.where(F.col(key).isNotNull()).select(F.col(key).alias(ID)).distinct()
    member = stored(memberships(df, key, groups), "identity-groups")
    first = member.groupBy("group").agg(F.min(ID).alias("b"))
    found = connected(member.join(first, "group").select(F.col(ID).alias("a"), "b"))
    labels = nodes.join(found.withColumnRenamed("node", ID), ID, "left").select(
        ID, F.coalesce("component", ID).alias("person_id"))
    sizes = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "person_id").select(ID, "person_id", "component_size")
