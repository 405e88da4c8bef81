from entityframe.operators import identity
from entityframe.plans import records
from entityframe.sources.tables import load_table
from tests.conftest import data_dir


def brute_force(rows, groups):
    """Union-find over every pair of ids sharing a group value."""
    ids = sorted({r[0] for r in rows if r[0] is not None})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for cols in groups:
        seen = {}
        for r in rows:
            vals = tuple(r[1][c] for c in cols)
            if r[0] is None or any(v is None for v in vals):
                continue
            if vals in seen:
                a, b = find(seen[vals]), find(r[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                seen[vals] = r[0]
    comp = {i: find(i) for i in ids}
    members = {}
    for i, c in comp.items():
        members.setdefault(c, []).append(i)
    return {i: (min(members[c]), len(members[c])) for i, c in comp.items()}


def test_chain_links_transitively(spark):
    # Made-up people: a-b share an SSN, b-c share name and birth date, d is alone.
    rows = [("a", "1", "X", "Y", "2000-01-01"), ("b", "1", "P", "Q", "1990-01-01"),
            ("c", None, "P", "Q", "1990-01-01"), ("d", "2", "P", "Q", None), ("a", "1", "X", "Y", "2000-01-01")]
    df = spark.createDataFrame(rows, "Id string, SSN string, FIRST string, LAST string, BIRTHDATE string")
    got = {r.patient_id: (r.person_id, r.component_size)
           for r in identity.components(df, "Id", records.IDENTITY_GROUPS).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_components_match_brute_force_on_roster(spark):
    folder = data_dir("odd")
    p = load_table(spark, folder, "patients")
    rows = [(r["Id"], r.asDict()) for r in p.select("Id", "SSN", "FIRST", "LAST", "BIRTHDATE").collect()]
    want = brute_force(rows, records.IDENTITY_GROUPS)
    got = {r.patient_id: (r.person_id, r.component_size)
           for r in records.patient_identity_components(spark, folder).collect()}
    assert got == want
