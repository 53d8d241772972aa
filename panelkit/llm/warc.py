"""Web archives: gzipped WARC files written by Spark, and a reader that salvages damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import map_batches

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
# The text writer puts this between records: a gzip member that holds their closing blank lines.
CLOSING = gzip.compress(b"\r\n\r\n", mtime=0)
RECORDS = (
    "file string, first bigint, end bigint, error string, record_type string, record_id string, "
    "refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary"
)


def link_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload``, its SHA-1 ``digest`` and ``refers_to``, the page whose record holds an equal payload.

    Of equal payloads of at least ``least_bytes`` bytes, that of the largest
    ``page_id`` is stored and the others refer to it; smaller payloads are
    always stored (``refers_to`` is null). Null html is an empty payload. Repeated rows of the stored page
    are stored too; a page without an id is stored.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    large = rows.filter(F.length("payload") >= least_bytes)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    stored = F.when((F.length("payload") >= least_bytes) & (F.col("page_id") < F.col("stored")), F.col("stored"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", stored.alias("refers_to"))


def _members(columns: list[list], date: str) -> Iterator[dict]:
    """A gzip member for each page: the record without its closing blank lines."""
    members = []
    for page, url, payload, digest, stored in zip(*columns, strict=True):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http + (payload if stored is None else b"")
        lines = [
            "WARC/1.1", f"WARC-Type: {'response' if stored is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
        ]
        if url is not None:
            lines.append("WARC-Target-URI: " + " ".join(url.split()))
        if stored is not None:
            lines.append(f"WARC-Refers-To: <urn:page:{stored}>")
            lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        members.append(gzip.compress(("\r\n".join(lines) + "\r\n\r\n").encode() + block, 6, mtime=0))
    yield {"value": members}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, file_bytes: int = 32_000_000) -> None:
    """Write a WARC record for each page into gzipped archives of about ``file_bytes`` of payload each.

    Spark's own writer commits the files, so lost or repeated tasks leave no half-written archive.
    """
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_batches(link_revisits(pages, least_bytes), partial(_members, date=date), "value binary")
    # A string column keeps any bytes; ISO-8859-1 keeps those of the separator.
    members.select(F.col("value").cast("string")).write.option("lineSep", CLOSING.decode("latin-1")).option(
        "encoding", "ISO-8859-1"
    ).option("maxRecordsPerFile", max(1, int(file_bytes / (mean + 500)))).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of the archives in ``folder``, damaged files included.

    One row per record, or per byte gap that held none: ``file``, the byte range
    ``first`` to ``end``, and ``error`` (null for records). After a failed check the
    reader searches for the next gzip member or version line that starts a valid
    record, also inside what a member held before it was damaged or cut off. Records and gaps inside
    a member have the member's byte range; a member that fails its own check has a row for that too.
    Blocks without a SHA-1 digest aren't checked. ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too; ``payloads=False`` leaves the payloads themselves out. An empty file has no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return map_batches(files, partial(_read_files, payloads=payloads), RECORDS)


def _read_files(columns: list[list], payloads: bool) -> Iterator[dict]:
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]
    for path, content in zip(*columns, strict=True):
        rows, size = [], 0
        for first, end, error, record in salvage(content):
            rows.append({"file": path, "first": first, "end": end, "error": error} | (record or {}))
            size += rows[-1].get("payload_bytes") or 0
            if not payloads:
                rows[-1].pop("payload", None)
            if size > 16_000_000:
                yield {n: [r.get(n) for r in rows] for n in names}
                rows, size = [], 0
        yield {n: [r.get(n) for r in rows] for n in names}


def salvage(content: bytes) -> Iterator[tuple[int, int, str | None, dict | None]]:
    """Records and gaps of one archive, compressed or not, as (first byte, end, error, record)."""
    at, gap, why = 0, None, ""
    while at < len(content):
        found, end, error = _next(content, at)
        lost = error or next((e for e, _ in found if e), None)
        search = at + 1
        if lost is None or any(record for _, record in found):
            if gap is not None:
                yield gap, at, why, None
                gap = None
            for inner, record in found:
                yield at, end, inner, record
            at = search = end
        if error is None and lost is not None and at < end:  # a sound member without records
            gap, why = (at, lost) if gap is None else (gap, why)
            at = end
        if error is None:
            continue
        if gap is None:
            gap, why = at, error
        starts = [p for p in (content.find(MEMBER, search), content.find(VERSION, search)) if p >= 0]
        at = min(starts, default=len(content))
    if gap is not None:
        yield gap, len(content), why, None


def _next(content: bytes, at: int) -> tuple[list[tuple[str | None, dict | None]], int, str | None]:
    """What the gzip member or plain record at ``at`` holds, as (error, record), and where it ends.

    With an error of its own, it ends behind the last record that could be read.
    """
    if not content.startswith(MEMBER, at):
        record, end, error = _parse(content, at)
        return [(None, record)] if record else [], end, error
    data, end, error = _inflate(content, at)
    found, last = _records(data)
    if error is not None:
        if found and found[-1][0]:
            found.pop()  # lost to the damage of the member
        end = _place(content[at:end], last) + at if last else at
    return found, end, error


def _records(data: bytes) -> tuple[list[tuple[str | None, dict | None]], int]:
    """Records and gaps of an inflated member, as (error, record), and the end of the last record."""
    found, at, last, why = [], 0, 0, None
    while 0 <= at < len(data):
        record, end, error = _parse(data, at)
        if error is not None:
            why = why or error
            at = data.find(VERSION, at + 1)
            continue
        if why:
            found.append((why, None))
            why = None
        if record:
            found.append((None, record))
            last = end
        at = end
    return found + ([(why, None)] if why else []), last


def _inflate(content: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The data of the gzip member at ``at`` up to its end or first damage, where that is, and what is wrong."""
    first, stream, parts = at, zlib.decompressobj(31), []
    try:
        while not stream.eof:
            if at >= len(content):
                return b"".join(parts), at, "truncated member"
            piece = content[at : at + 65536]
            parts.append(stream.decompress(piece))
            at += len(piece)
        return b"".join(parts), at - len(stream.unused_data), None
    except zlib.error as e:
        error = f"damaged member: {e}"
    # The failed call kept what it had inflated: repeat it byte by byte.
    stream = zlib.decompressobj(31)
    stream.decompress(content[first:at])
    try:
        while at < len(content):
            parts.append(stream.decompress(content[at : at + 1]))
            at += 1
    except zlib.error:
        pass
    return b"".join(parts), at, error


def _place(member: bytes, size: int) -> int:
    """How many bytes of a gzip member hold its first ``size`` bytes of data, but for the last of them.

    The last is left out because the stream would read on behind it, into the damage.
    """
    stream = zlib.decompressobj(31)
    stream.decompress(member, size - 1)
    return len(member) - len(stream.unconsumed_tail)


def _parse(data: bytes, at: int) -> tuple[dict | None, int, str | None]:
    """The record at ``at`` (None for the blank lines after one), its end, and what is wrong with it."""
    if data[at : at + 1] in (b"\r", b"\n"):
        return None, at + 1, None
    if not data.startswith(VERSION, at):
        return None, at, "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None, at, "unfinished header"
    head = _headers(data[at:head_end])
    try:
        end = head_end + 4 + int(head["content-length"])
    except (KeyError, ValueError):
        return None, at, "no content length"
    if end > len(data):
        return None, at, "truncated block"
    block = data[head_end + 4 : end]
    if not _agrees(head.get("warc-block-digest"), block):
        return None, at, "block digest differs"
    record = {
        "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
        "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"),
    }
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    if record["record_type"] == "revisit":
        length = _headers(http).get("content-length", "")
        digest = head.get("warc-payload-digest", "").partition(":")[2]
        record |= {"payload_bytes": int(length) if length.isdigit() else None, "payload_digest": _hex(digest)}
    else:
        if not _agrees(head.get("warc-payload-digest"), payload):
            return None, at, "payload digest differs"
        record |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}
    return record, end, None


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _hex(digest: str) -> str | None:
    """A SHA-1 digest given in base 32 or in hexadecimal."""
    try:
        return (base64.b32decode(digest.upper()) if len(digest) == 32 else bytes.fromhex(digest)).hex() or None
    except ValueError:
        return None


def _agrees(stated: str | None, data: bytes) -> bool:
    """Whether a stated SHA-1 digest is that of ``data``; other kinds of digest aren't checked."""
    return not stated or not stated.lower().startswith("sha1:") or _hex(stated[5:]) == hashlib.sha1(data).hexdigest()
