import hashlib
import io

import pytest
import zstandard

from llm.warc import SEPARATOR, read_archive, write_archive


def test_round_trip_and_revisits(spark, scratch):
    long, other = "<p>ü" * 60, "b" * 100
    rows = [(5, "u5", long), (3, "u3", long), (9, None, long), (4, "u\n4", other), (1, "u1", "short"), (2, "u2", "short"), (7, "u7", None),
            (8, "u8", ""), (None, "none", long), (3, "u3", long), (10, "u10", "\r\n\r\n" + "x" * 200_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, frame int").repartition(3)
    write_archive(pages, f"{scratch}/archive")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_digest, None if r.payload is None else bytes(r.payload))
           for r in read_archive(spark, f"{scratch}/archive").collect()}
    want = set()
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page not in (3, None)
        want.add((page, "revisit" if revisit else "response", 3 if revisit else None, hashlib.sha256(data).hexdigest(), None if revisit else data))
    assert got == want


def test_pages_that_hold_the_separator(spark, scratch):
    noise = "".join(chr(33 + int(hashlib.md5(str(i).encode()).hexdigest(), 16) % 90) for i in range(300))
    texts = [SEPARATOR, noise + SEPARATOR + noise[::-1], SEPARATOR * 40, noise + SEPARATOR[:5], SEPARATOR[3:] + noise]
    rows = [(i, "u" + SEPARATOR, t) for i, t in enumerate(texts)] + [(10 + i, None, f"page {i}") for i in range(40)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    got = {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, f"{scratch}/a").collect()}
    assert got == {page: html for page, _, html in rows}


def test_files_are_plain_zstandard_streams(spark, scratch):
    import glob
    write_archive(spark.createDataFrame([(i, f"u{i}", f"page {i} " * 40) for i in range(20)], "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    data = open(glob.glob(f"{scratch}/a/part-*")[0], "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    text = reader.stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 20


def test_empty_table_gives_an_empty_archive(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
