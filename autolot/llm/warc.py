"""Write pages as web archives, and read archives even where they are damaged.

An archive is a row of records, each compressed by itself (or not at all).  The
reader checks every record: its compression, version line, headers, length and
digests.  Where a check fails, it looks for the next place at which a whole and
valid record begins, goes on there, and reports the bytes between as a gap.  The
same is done inside compressed members that hold several records.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes that are given to the decompressor at once.
_CHUNK = 1 << 16
#: Bytes of payload that leave a task in one batch.
_BATCH_BYTES = 4_000_000

_READ = (
    "path string, begin long, end long, kind string, record_id string, target_uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string, problem string"
)


class Damaged(ValueError):
    """A record that fails one of the checks."""


@dataclass
class Record:
    """One record of an archive; ``kind`` is gap for bytes that are in no valid record.

    What is inside a compressed member has the member's ``begin`` and ``end``.
    """

    begin: int
    end: int
    kind: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    problem: str | None = None
    #: Whether a digest of its own confirms the content.
    confirmed: bool = False


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_lines(raw: bytes) -> dict[str, str]:
    headers = {}
    for line in raw.split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("a header line without a colon")
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return headers


def _plain_record(data: bytes, at: int) -> Record:
    """The uncompressed record that begins at ``at``."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise Damaged("headers without an end")
    if _VERSION.search(data, at + 1, body):
        raise Damaged("another record begins inside the headers")
    headers = _header_lines(data[at : body - 4])
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no content length")
    end = body + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("the record doesn't end where its length says")
    block = data[body:end]
    stated = headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated != f"sha1:{digest(block)}":
        raise Damaged("the block's digest is another")
    record = Record(at, end + 4, headers.get("warc-type", ""), headers, block, len(block), confirmed=stated.startswith("sha1:"))
    if headers.get("content-type", "").startswith("application/http"):
        head, _, record.payload = block.partition(b"\r\n\r\n")
        record.payload_bytes = len(record.payload)
        if record.kind == "revisit":
            # The payload is elsewhere; the response's own headers give its length.
            told = _header_lines(head).get("content-length", "")
            record.payload, record.payload_bytes = None, int(told) if told.isdecimal() else None
        else:
            stated = headers.get("warc-payload-digest", "")
            if stated.startswith("sha1:") and stated != f"sha1:{digest(record.payload)}":
                raise Damaged("the payload's digest is another")
            record.confirmed |= stated.startswith("sha1:")
    return record


def _member(data: bytes, begin: int) -> tuple[bytes, int, str | None]:
    """The compressed member at ``begin``, unpacked as far as it can be, its end, and what is wrong with it."""
    unpack, out, at = zlib.decompressobj(31), [], begin
    try:
        while not unpack.eof:
            if at >= len(data):
                return b"".join(out), len(data), "a compressed member without an end"
            out.append(unpack.decompress(data[at : at + _CHUNK]))
            at += _CHUNK
    except zlib.error:
        # The call that fails keeps what it has unpacked, so its bytes are given again one by one.
        unpack = zlib.decompressobj(31)
        out = [unpack.decompress(data[begin:at])]
        with contextlib.suppress(zlib.error):
            for at in range(at, min(at + _CHUNK, len(data))):
                out.append(unpack.decompress(data[at : at + 1]))
        return b"".join(out), at, "a compressed member fails its check"
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data), None


def _packed_end(data: bytes, begin: int, end: int, length: int) -> int:
    """Where the first ``length`` unpacked bytes of a member end in ``data``, or a few bytes before."""
    unpack = zlib.decompressobj(31)
    unpack.decompress(data[begin:end], length)
    # The decompressor reads ahead, by less than the eight bytes that end a member.
    return max(begin + 1, end - len(unpack.unconsumed_tail) - 8)


def _plain_at(data: bytes, at: int) -> tuple[list[Record], int, None]:
    record = _plain_record(data, at)
    return [record], record.end, None


def _records_at(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """Records that begin at ``at``: one, or all of a compressed member; their end; and why what follows is lost."""
    if data[at : at + 3] != _MEMBER:
        return _plain_at(data, at)
    inside, end, problem = _member(data, at)
    found = list(_salvaged(inside, _VERSION, _plain_at))
    valid = [record for record in found if record.kind != "gap"]
    if not valid and (found or problem):
        raise Damaged(problem or found[0].problem)
    if problem:
        # What follows the last valid record is lost with the rest of the member.
        found = found[: found.index(valid[-1]) + 1]
        end = _packed_end(data, at, end, valid[-1].end)
    for record in found:
        if record.kind == "gap":
            record.problem += f" (unpacked bytes {record.begin} to {record.end})"
        elif problem and not record.confirmed:
            record.problem = f"{problem}, and the record has no digest to confirm it"
        record.begin, record.end = at, end
    return found, end, problem


def _salvaged(data: bytes, start: re.Pattern[bytes], read: Callable[[bytes, int], tuple[list[Record], int, str | None]]) -> Iterator[Record]:
    """What ``read`` finds in ``data``, and the gaps between; after damage it is tried wherever ``start`` fits."""
    at, lost, problem = 0, None, None
    while at < len(data):
        try:
            records, end, broken = read(data, at)
        except Damaged as error:
            if lost is None:
                lost, problem = at, str(error)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Record(lost, at, "gap", problem=problem)
            lost = None
        yield from records
        at = end
        if broken:
            lost, problem = end, broken
            following = start.search(data, end)
            at = following.start() if following else len(data)
    if lost is not None:
        yield Record(lost, len(data), "gap", problem=problem)


def read_records(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, and the gaps between them, in order."""
    return _salvaged(data, _START, _records_at)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archive files of a folder, one row per record and per gap.

    ``kind`` is the record's type (response, revisit, ...) or ``gap``; then
    ``begin`` and ``end`` are the lost bytes and ``problem`` is the check that
    failed first.  For a gap inside a compressed member they are the member's, and
    ``problem`` names the unpacked bytes.  A record has a ``problem`` only if its
    member is damaged and no digest confirms it.  ``payload`` is what was fetched, without protocol headers; a
    revisit has none, but the length and digest of the payload that it refers to.
    An empty file has no rows.  A file is read by one task, as compressed archives
    can't be split: keep files at some hundred megabytes.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _READ.split(", "))])
        for batch in batches:
            for row in range(batch.num_rows):
                path, held, size = batch.column(0)[row].as_py(), [], 0
                for record in read_records(batch.column(1)[row].as_py()):
                    headers = record.headers
                    held.append({
                        "path": path, "begin": record.begin, "end": record.end, "kind": record.kind, "record_id": headers.get("warc-record-id"),
                        "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"), "payload": record.payload,
                        "payload_bytes": record.payload_bytes, "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "problem": record.problem})
                    size += len(record.payload or b"") + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, _READ)


def _compressed(record: bytes) -> bytes:
    """One record as a compressed member, without its last byte, which is 0.

    A member ends with its length modulo 2^32, smallest byte first.  Where that
    doesn't end in 0 (from 16 MB on), an empty member follows, whose length does.
    """
    member = gzip.compress(record, 3, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    headers += [f"WARC-Payload-Digest: sha1:{payload_digest}", f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0,
) -> None:
    """Write one record per page into new archive files in ``folder``.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the one
    with the largest key is kept whole (response); the others refer to it
    (revisit).  A null html is an empty payload, a null url leaves its header out,
    and control characters in urls are percent-encoded.  Pages need a key; those
    with the same key and payload are each written, and refer to no other.

    The files are written by Spark, so that ``folder`` can be in any store it
    knows: records are binary lines that end with the byte 0, the last one of
    every compressed record.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    large = F.length("payload") >= revisit_from_bytes
    kept = rows.where(large).groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(kept, "sha1", "left").withColumn("refers_to", F.when(large & (F.col("kept") > F.col("page_id")), F.col("kept"))).drop("kept")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200).to_pylist()
                yield pa.record_batch({"record": pa.array([
                    _compressed(_record(r["page_id"], r["url"], r["payload"], base64.b32encode(bytes.fromhex(r["sha1"])).decode(), r["refers_to"], date))
                    for r in part], pa.binary())})

    written = rows.mapInArrow(records, "record binary")
    written.select(F.col("record").cast("string")).write.text(folder, lineSep="\0")
