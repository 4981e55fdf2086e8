"""Write pages to WARC archives and read them back, segments put together again.

A page is an HTTP response in chunked transfer framing. Responses longer than a segment are
written as a first record and continuation records. A payload that several pages share is
written once; the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.llm.batches import map_slices
from bronzeflow.llm.tables import written
from bronzeflow.session import run_folder

SEGMENT = 16_384
CHUNK = 4_096
# Payloads shorter than this are written again each time.
SHARED = 1_000
# Bounds the size of an archive file, which one task reads.
RECORDS_PER_FILE = 2_048
SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, complete boolean"
)


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record; the line break that ends it is left to the file writer."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n"


def records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    own = f"<urn:uuid:{uuid4()}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
    }
    if refers_to is not None:
        yield record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    body = b"".join(b"%x\r\n%b\r\n" % (len(c := payload[i : i + CHUNK]), c) for i in range(0, len(payload), CHUNK))
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body + b"0\r\n\r\n"
    if len(block) <= SEGMENT:
        yield record(fields, block)
        return
    starts = range(0, len(block), SEGMENT)
    for number, start in enumerate(starts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Segment-Origin-ID": own}
        total = len(block) if number == len(starts) else None
        yield record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, block[start : start + SEGMENT])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``.

    Of equal payloads the page with the greatest id is a response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    shared = own.where(F.octet_length("html") >= SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = written(shared.where("n > 1").drop("n"), "shared_payloads")

    def make():
        def work(part):
            columns = (part.column(name).to_pylist() for name in ("page_id", "url", "html", "refers_to"))
            return {"record": [r for page_id, url, html, to in zip(*columns, strict=True) for r in records(page_id, url, html.encode(), to)]}

        return work

    to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    rows = map_slices(own.join(shared, "digest", "left").select("page_id", "url", "html", to), "record binary", make)
    options = {"lineSep": "\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    rows.select(F.col("record").cast("string")).write.options(**options).text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of an archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().strip(b"\r\n")) and b":" in line:
            name, value = line.decode().split(":", 1)
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response in chunked framing; null when the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and re.fullmatch(rb"[0-9A-Fa-f]+", size := body[at:end].split(b";")[0]):
        n = int(size, 16)
        if n == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 2 + n + 2
        if body[at - 2 : at] != b"\r\n":
            break
    return None


def put_together(segments: list[dict]) -> bytes | None:
    """The block of a record from its segments; null when one is missing or the length is wrong."""
    segments = sorted(segments, key=lambda s: s["number"])
    block = b"".join(s["block"] for s in segments)
    whole = [s["number"] for s in segments] == list(range(1, len(segments) + 1)) and segments[-1]["total"] == len(block)
    return block if whole else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per page of the WARC files below ``path`` its payload's size and digest, and its record.

    Continuation records are grouped by the record they continue. A payload with missing
    segments, broken framing or another digest than noted is not ``complete``.
    """

    def split():
        def work(part):
            names = ("origin", "number", "total", "block", "page_id", "payload_bytes", "digest", "record_type", "refers_to")
            rows = []
            for content in part.column("content").to_pylist():
                for fields, block in parse(gzip.open(io.BytesIO(content))):
                    number = lambda name: int(fields[name]) if name in fields else None
                    kind, segment = fields["warc-type"], number("warc-segment-number")
                    size = None
                    if kind == "revisit":
                        size = int(re.search(rb"(?i)content-length: *(\d+)", block)[1])
                    elif segment is None and (payload := payload_of(block)) is not None:
                        size = len(payload) if "sha1:" + hashlib.sha1(payload).hexdigest() == fields["warc-payload-digest"] else None
                    rows.append((
                        fields.get("warc-segment-origin-id", fields["warc-record-id"]), segment, number("warc-segment-total-length"),
                        block if segment else None, number("page-id"), size, fields.get("warc-payload-digest"),
                        None if kind == "continuation" else kind, number("refers-to-page-id"),
                    ))
            return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {name: [] for name in names}

        return work

    schema = (
        "origin string, number int, total long, block binary, page_id long, payload_bytes long,"
        " digest string, record_type string, refers_to long"
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    single = ("page_id", "payload_bytes", "digest", "record_type", "refers_to")
    segment = F.when(F.col("number").isNotNull(), F.struct("number", "total", "block"))
    pages = map_slices(files, schema, split).groupBy("origin").agg(F.collect_list(segment).alias("segments"), *(F.max(c).alias(c) for c in single))

    def join():
        def work(part):
            sizes = part.column("payload_bytes").to_pylist()
            digests = part.column("digest").to_pylist()
            for i, segments in enumerate(part.column("segments").to_pylist()):
                payload = payload_of(block) if segments and (block := put_together(segments)) is not None else None
                if payload is not None and "sha1:" + hashlib.sha1(payload).hexdigest() == digests[i]:
                    sizes[i] = len(payload)
            return {
                "payload_bytes": sizes,
                "payload_digest": [d and d.removeprefix("sha1:") for d in digests],
                "complete": [size is not None for size in sizes],
            } | {name: part.column(name) for name in ("page_id", "record_type", "refers_to")}

        return work

    return map_slices(pages, SCHEMA, join)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in the shared folder, and read them back.

    Null pages are empty. Repeated rows and null ids each get their own record; of equal
    payloads all rows with the greatest id are responses, and where no row has an id, all are.
    Other columns are not read.
    """
    path = run_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
