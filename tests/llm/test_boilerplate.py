from llm.boilerplate import remove_shared_lines


def test_lines_on_enough_sites_go(spark):
    rows = [(i, f"own {i}\n  Cookie notice \n\nshared by some", f"site{i % 12}") for i in range(12)]
    rows += [(20 + i, f"Cookie notice\nonly nine\nsame site\ntext {i}", f"site{i}") for i in range(9)]
    rows += [(40, "same site\n" * 50, "site1"), (41, None, "site2"), (42, "", None), (43, "Cookie notice", None), (43, "Cookie notice", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, line string")

    def brute(least):
        sites = {}
        for _, text, site in rows:
            for line in (text or "").split("\n"):
                if line.strip(" ") and site:
                    sites.setdefault(line.strip(" "), set()).add(site)
        gone = {line for line, s in sites.items() if len(s) >= least}
        return sorted((d, None if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in gone)) for d, t, _ in rows if t is not None)

    for least in (9, 10, 12):
        out = remove_shared_lines(docs, least)
        assert out.columns == ["doc_id", "text", "source", "line", "n_lines_removed"]
        got = out.collect()
        assert len(got) == len(rows)
        assert sorted((r.doc_id, r.text) for r in got if r.text is not None) == brute(least)
    assert remove_shared_lines(docs.limit(0)).count() == 0
