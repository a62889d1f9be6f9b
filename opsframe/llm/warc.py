"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

Writing: of all captures with one payload, the last is stored in full as a ``response``; the others become short
``revisit`` records that name it. Record bytes go through Spark's text writer with the record separator as its line
separator, so archives land on any file system Spark can write to.

Reading: each archive is parsed record by record. A record counts only if its length, its end mark and its digests
agree. After a failed check the reader searches onwards for the next gzip member or version line that does pass,
goes on from there, and reports the bytes between as one quarantined gap. Nothing is lost silently: records and gaps
cover the whole file. An archive is read by one task, so the writer starts a new one after about ``file_bytes``; only a
payload longer than that makes a file longer.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.words import slices
from opsframe.session import work_dir

END = b"\r\n\r\n"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
# Rows of a broadcast table of owners: 20 bytes of digest and an id each.
BROADCAST_ROWS = 200_000

_READ = (
    "archive string, position long, length long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record without its end mark: a full response, or a revisit if ``refers_to`` names the stored capture."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _line(uri) if uri else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def with_owners(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``owner``: the largest id with the same payload where another capture has that payload too, else null."""
    keyed = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    owners = (
        keyed.filter(F.length("payload") >= least_bytes).groupBy("sha1")
        .agg(F.max("id").alias("owner"), F.count(F.lit(1)).alias("captures"))
        .filter("captures > 1").drop("captures").checkpoint()
    )
    # Few owners travel to the pages; many meet them in a shuffle, where popular payloads can be split.
    few = owners.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return keyed.join(F.broadcast(owners) if few else owners, "sha1", "left").drop("sha1")


def write_warc(
    pages: DataFrame, path: str, payload: Column, least_bytes: int = 0, file_bytes: int = 128 << 20, date: datetime | None = None
) -> None:
    """Write ``pages(page_id, url, ...)`` as WARC files under ``path``, with the bytes of ``payload`` (null: none).

    Payloads of fewer than ``least_bytes`` are always stored in full. Repeated rows are separate captures; pages
    without an id refer to others but are never referred to.
    """
    work_dir(pages.sparkSession)
    # Whole records go to the text writer in runs of this size, so that it can count bytes by counting lines.
    run_bytes = min(file_bytes, 16 << 20)
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), F.col("url").cast("string"), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload", run_bytes):
            columns = (batch.column(c).to_pylist() for c in ("id", "url", "payload", "owner"))
            built = [
                record(page_uri(page), url, data, None if owner is None or owner == page else page_uri(owner), when)
                for page, url, data, owner in zip(*columns, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([END.join(built)], pa.binary())], ["value"])

    written = with_owners(rows, least_bytes).mapInArrow(build, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", END.decode()).option("maxRecordsPerFile", file_bytes // run_bytes).text(path)


def page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record whose version line is at ``at``: its fields, its block, and where the next one starts."""
    head_end = data.find(END, at)
    if head_end < 0:
        raise ValueError("the header has no end")
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("a header line has no colon")
        fields[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        raise ValueError("the header lacks a length or a type")
    start = head_end + len(END)
    end = start + int(fields["content-length"])
    if data[end : end + len(END)] != END:
        raise ValueError("the record does not end where its length says")
    block = data[start:end]
    said = fields.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != digest(block):
        raise ValueError("the block differs from its digest")
    return fields, block, end + len(END)


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("a compressed member is cut off")
        parts.append(member.decompress(data[at : at + 65536]))
        at += 65536
    return b"".join(parts), min(at, len(data)) - len(member.unused_data)


def _payload(fields: dict[str, str], block: bytes) -> tuple[bytes | None, int]:
    """The payload of a record, if it holds one, and the full payload's size."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block, len(block)
    http, _, payload = block.partition(END)
    if fields["warc-type"] != "revisit":
        said = fields.get("warc-payload-digest", "")
        if said.startswith("sha1:") and said[5:] != digest(payload):
            raise ValueError("the payload differs from its digest")
        return payload, len(payload)
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return None, int(size[1]) if size else 0


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes | None, int]]:
    """Records and gaps of an archive, in order: position, length, problem of a gap, fields, payload, payload size."""
    at, gap, why = 0, None, None
    while at < len(data):
        found = []
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end = _member(data, at)
                # a damaged record in a sound member is a gap the size of the member
                found = [(at, end - at, *rest) for _, _, *rest in salvage(content)]
            elif data.startswith(b"WARC/", at):
                fields, block, end = _parse(data, at)
                found = [(at, end - at, None, fields, *_payload(fields, block))]
            elif not data[at:].strip(b"\r\n"):
                end = len(data)
            else:
                raise ValueError("neither a record nor a compressed member starts here")
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, why = at, str(error)
            onward = _START.search(data, at + 1)
            at = onward.start() if onward else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, why, {}, None, 0
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data) - gap, why, {}, None, 0


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", *(x.strip().split()[0] for x in _READ.split(",")[1:])]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, held = [], 0
            for position, length, problem, fields, payload, size in salvage(content.as_py()):
                named = {key: fields[key].strip("<>") if key in fields else None for key in ("warc-record-id", "warc-target-uri", "warc-refers-to")}
                rows.append((
                    name.as_py(), position, length, problem, fields.get("warc-type"), *named.values(),
                    fields["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in fields else None,
                    size if problem is None else None, payload,
                ))
                held += len(payload or b"")
                if held > 16 << 20:
                    yield pack(rows)
                    rows, held = [], 0
            if rows:
                yield pack(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives under ``path``, plain or gzipped by record or file.

    A gap has a ``problem`` and no other fields than its place. A revisit has no ``payload``, but the size and digest
    of the full one. ``position`` and ``length`` are bytes of the stored file.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, _READ)
