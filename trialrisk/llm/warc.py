"""Web archives: write pages as WARC records, index the records, read chosen ones back by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged, utf8

END = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INDEX = "archive string, offset long, length long, url string, digest string"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
CHUNK = 8_000_000
GAP = 65_536
TASK_BYTES = 32_000_000


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1 of a payload, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record without its closing blank lines: a response, or a revisit of page ``first_id``."""
    revisit = first_id is not None and first_id != page_id
    block = b"" if revisit else HTTP % len(payload) + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": f"<urn:page:{first_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in the folder ``path``.

    Of pages with equal payloads, the one with the smallest id is stored as a
    response, the others as revisits of it.  A null ``html`` is an empty
    payload; a null id never names a response for others; a null ``url`` leaves
    out the address.  Every task writes one file.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = staged(pages.select("page_id", F.sha1(html).alias("sha1")), "page-digests")
    firsts = staged(
        digests.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads"
    )
    repeats = digests.join(firsts, "sha1").where("page_id != first_id").select("page_id", "sha1", "first_id").distinct()
    repeats = staged(repeats, "repeated-pages")

    @F.arrow_udf("binary")
    def records(ids: pa.Array, urls: pa.Array, payloads: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), urls.to_pylist(), utf8(payloads), firsts.to_pylist(), strict=True)
        return pa.array([record(*row, date) for row in rows], pa.binary())

    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1")).join(repeats, ["page_id", "sha1"], "left")
    line = records(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", F.col("first_id").cast("long"))
    rows.select(line.cast("string").alias("record")).write.option("lineSep", END.decode()).text(path)


def head_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Offset, length, address and payload digest of every record in the archives below ``path``."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                yield from scan(archive)

    def scan(archive: str) -> Iterator[pa.RecordBatch]:
        files, name = FileSystem.from_uri(archive)
        rows, held, base = [], b"", 0
        with files.open_input_stream(name) as stream:
            while True:
                at = 0
                while (cut := held.find(END, at)) >= 0:
                    fields = head_fields(held[at:cut])
                    length = cut - at + len(END) + int(fields["Content-Length"])
                    if at + length + len(END) > len(held):
                        break
                    rows.append((archive, base + at, length, fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"]))
                    at += length + len(END)
                base, held = base + at, held[at:]
                if not (more := stream.read(max(CHUNK, len(held)))):
                    break
                held += more
        names = ["archive", "offset", "length", "url", "digest"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i : i + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return files.repartition("path").mapInArrow(indexed, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (as from :func:`index_archives`, filtered at will) lists.

    Records are read in the order of archive and offset; neighbours are
    fetched in one read of up to 8 MB.  Returns ``page_id``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``.  A
    revisit has no payload of its own: its length and digest come from its
    header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, spans in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=lambda r: r[0]):
                files, name = FileSystem.from_uri(archive)
                with files.open_input_file(name) as file:
                    group: list[tuple[int, int]] = []
                    for _, offset, length in spans:
                        if group and (offset > sum(group[-1]) + GAP or offset + length > group[0][0] + CHUNK):
                            yield fetched(file, group)
                            group = []
                        group.append((offset, length))
                    yield fetched(file, group)

    def fetched(file: pa.NativeFile, group: list[tuple[int, int]]) -> pa.RecordBatch:
        start = group[0][0]
        held = file.read_at(sum(group[-1]) - start, start)
        rows = [parsed(held[offset - start : offset - start + length]) for offset, length in group]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RECORDS.split(", ")])

    def parsed(held: bytes) -> tuple:
        head, block = held.split(END, 1)
        fields = head_fields(head)
        page = re.sub(r"[^-\d]", "", fields["WARC-Record-ID"])
        page_id = int(page) if page else None
        if fields["WARC-Type"] == "revisit":
            first = int(re.sub(r"[^-\d]", "", fields["WARC-Refers-To"]))
            return page_id, "revisit", first, int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"][5:], None
        payload = block.split(END, 1)[1]
        return page_id, "response", None, len(payload), digest_of(payload), payload

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(size / TASK_BYTES))
    spans = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return spans.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
