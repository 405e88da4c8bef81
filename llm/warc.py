"""Web archives compressed record by record with a shared Zstandard dictionary.

An archive file starts with a skippable frame that holds the dictionary, as
readers of .warc.zst files expect; every record is a frame of its own. An
empty skippable frame follows each record. Decoders pass over it, and it lets
Spark's text source write and split the files on any file system: it is the
line separator.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
# A skippable frame without content, all of it ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
# Payloads shorter than this are archived again rather than referred to.
REVISIT_BYTES = 100


def train_dictionary(pages: DataFrame, size: int = 64 << 10, records: int = 500, longest: int = 100_000) -> bytes:
    """A dictionary from `records` archived payloads at most, chosen by hash, none longer than `longest` characters."""
    usable, rank = pages.where(F.length("html").between(1, longest)), F.xxhash64("page_id", "html")
    # Hashes alone are sorted; then only the chosen pages travel.
    last = usable.select(rank.alias("rank")).orderBy("rank").limit(records).agg(F.max("rank")).first()[0]
    sample = usable.where(rank <= last).select("page_id", "url", "html").limit(records).collect() if last is not None else []
    # The dictionary stands in the archive as it is, so the separator has no place in it.
    texts = [record(r.page_id, r.url, "", "response", r.html.encode(), "", None).replace(SEPARATOR.encode(), b"") for r in sample]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: their own text serves as the dictionary
        return b"".join(texts)[:size] or b"WARC/1.1\r\nWARC-Type: response\r\n"


def compressed(writer: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """One frame of `data` that doesn't contain the separator."""
    frame, separator = writer.compress(data), SEPARATOR.encode()
    if separator in frame:
        # The data holds it and its bytes were kept as they are: a new block begins in the middle of each.
        pieces, stream = data.split(separator), writer.compressobj(size=len(data))
        frame = stream.compress(pieces[0])
        for piece in pieces[1:]:
            frame += stream.compress(separator[:4]) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) + stream.compress(separator[4:] + piece)
        frame += stream.flush()
        if separator in frame:
            raise ValueError("a record can't be told from the separator of records")
    return frame


def record(page_id: int | None, url: str | None, date: str, kind: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, dictionary: bytes | None = None, level: int = 3) -> None:
    """Write one record per row of `pages` (page_id, url, html) to archive files under `path`.

    Null html is an empty payload. Of equal payloads of 100 bytes or more, the
    one with the smallest page_id is a response and the others revisit it;
    rows that repeat that page_id are responses too, as is a row without one.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    dictionary = dictionary or train_dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.withColumn("digest", F.sha2("html", 256))
    first = (keyed.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("_last")).where("first < _last").drop("_last"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for b in batches:
            for page, url, html, digest, original in zip(*(c.to_pylist() for c in b.columns)):
                kind = "response" if original is None or page is None or page == original else "revisit"
                lead.append(compressed(writer, record(page, url, date, kind, html.encode(), digest, original)))
                if len(lead) >= 256:
                    yield pa.RecordBatch.from_arrays([pa.array(lead, pa.binary())], ["frame"])
                    lead = []
        if lead:
            yield pa.RecordBatch.from_arrays([pa.array(lead, pa.binary())], ["frame"])

    records = keyed.join(first, "digest", "left").select("page_id", "url", "html", "digest", "first")
    records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option(
        "lineSep", SEPARATOR).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, payload, payload_digest, refers_to) of every record under `path`.

    The digest of a response is taken from the payload as read; a revisit's is what its record states.
    """
    lines = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    magic = F.lit(struct.pack("<I", DICTIONARY_MAGIC))
    leading = F.substring("frame", 1, 4) == magic
    dictionaries = lines.where(leading).distinct().limit(2).collect()
    if len(dictionaries) > 1:
        raise ValueError(f"{path} has several dictionaries; read archives of one dictionary at a time")
    dictionary = bytes(dictionaries[0].frame)[8:] if dictionaries else b""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for b in batches:
            rows = []
            for frame in b["frame"].to_pylist():
                head, _, rest = reader.decompress(frame).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[:int(fields["Content-Length"])]
                number = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
                payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if payload is None else hashlib.sha256(payload).hexdigest()
                rows.append((int(number[0]) if number[0] else None, fields.get("WARC-Target-URI"), fields["WARC-Type"], payload, digest,
                             int(number[1]) if number[1] else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    names = ["page_id", "url", "record_type", "payload", "payload_digest", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64()]
    return lines.where(~leading).mapInArrow(
        parse, "page_id long, url string, record_type string, payload binary, payload_digest string, refers_to long")
