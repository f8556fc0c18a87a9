"""Web pages in WARC files: write them with repeats as references, and read damaged files as far as they go.

Archives are written by Spark's text writer with the record separator as line
end, so they are plain WARC files on any storage Spark writes to, and a task
that is lost leaves nothing behind. The reader checks every record. Where a
check fails it looks for the next place that holds a valid record, goes on
there, and reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.runtime import ship_code, stored

SEPARATOR = "\r\n\r\n"
PAGES_PER_ARCHIVE = 10_000
_VERSION = b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
PIECE = 1024  # bytes unpacked at a time: what a damaged member loses before the damage
_ID = re.compile(r"<urn:page:(-?\d+)>")


@dataclass
class Record:
    """A record's place and headers, and the payload of its HTTP response."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes
    payload_length: int


@dataclass
class Gap:
    """Bytes that belong to no valid record, and what was wrong with the first of them."""

    offset: int
    length: int
    problem: str


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(data: bytes, at: int) -> Record:
    """The record at ``at``; a ``ValueError`` says which check failed."""
    if not _VERSION_LINE.match(data, at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise ValueError("unfinished header")
    if b"\r\n" + _VERSION in data[at:body]:
        raise ValueError("another record in the header")
    headers = _headers(data[at:body - 4])
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = body + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[body:end]
    payload, length = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        declared = _headers(head).get("content-length", "")
        length = int(declared) if declared.isdigit() else len(payload)
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha1" and headers.get("warc-type") != "revisit":
        found = hashlib.sha1(payload)
        if digest.lower() != found.hexdigest() and digest.upper() != b32encode(found.digest()).decode():
            raise ValueError("wrong payload digest")
    return Record(at, end + 4 - at, headers, payload, length)


def _plain_records(data: bytes) -> Iterator[Record | Gap]:
    at = 0
    while at < len(data):
        try:
            record = _record(data, at)
        except ValueError as problem:
            start, following = at, None
            while following is None:
                at = data.find(_VERSION, at + 1)
                if at < 0:
                    at = len(data)
                    break
                try:
                    following = _record(data, at)
                except ValueError:
                    continue
            yield Gap(start, at - start, str(problem))
        else:
            at += record.length
            yield record


def _member(data: bytes, at: int, most: int | None = None) -> tuple[bytes, int, str | None]:
    """A gzip member's content, its length in the file, and what is wrong with it, if anything.

    A damaged member gives the content up to the damage. ``most`` bytes are
    unpacked, if given, to see whether there is a member at all.
    """
    reader = zlib.decompressobj(31)
    view = memoryview(data)
    content: list[bytes] = []
    end = at
    last = len(data) if most is None else min(len(data), at + most)
    try:
        while end < last and not reader.eof:
            content.append(reader.decompress(view[end:end + PIECE]))
            end += PIECE
    except zlib.error:
        return b"".join(content), len(data) - at, "broken member"
    unused = len(reader.unused_data)
    return b"".join(content), min(end, len(data)) - unused - at, None if reader.eof else "unfinished member"


def _next_member(data: bytes, at: int) -> int:
    """Where the next member with a record starts after ``at``, or the end of the file."""
    while True:
        at = data.find(_GZIP, at + 1)
        if at < 0:
            return len(data)
        if _member(data, at, PIECE)[0].startswith(_VERSION):
            return at


def read_records(data: bytes) -> Iterator[Record | Gap]:
    """All valid records of a WARC file, plain or in gzip members, and the gaps between them.

    Offsets and lengths count bytes of the file; records that share a member
    share its offset. A gap in a member that can be unpacked covers the member.
    A damaged member gives the records before the damage, and then one gap,
    from its start to the next member.
    """
    if not data.startswith(_GZIP) and data.find(_VERSION) >= 0:
        yield from _plain_records(data)
        return
    at = 0
    while at < len(data):
        content, length, problem = _member(data, at)
        if problem:
            length = _next_member(data, at) - at
        for found in _plain_records(content):
            if problem is None or isinstance(found, Record):
                found.offset, found.length = at, length
                yield found
        if problem:
            yield Gap(at, length, problem)
        at += length


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 captured_at: str = "1970-01-01T00:00:00Z", least_repeat: int = 1000) -> DataFrame:
    """One WARC record per page, without its separator, in the column ``value``.

    Of pages with equal content of at least ``least_repeat`` bytes, the one with
    the largest id is written whole and the others refer to it; rows that
    share that id are all written whole. Null html counts as empty. A page
    without id is written whole unless one with an id has its content.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload")).withColumns({"digest": F.sha1("payload"), "size": F.length("payload")})
    # Stored first, so that Spark knows how many repeated contents there are when it picks the join.
    repeats, _ = stored(rows.where(F.col("size") >= least_repeat).groupBy(F.col("digest").alias("same")).agg(
        F.max("id").alias("whole"), F.count("*").alias("n")).where("n > 1 and whole is not null").drop("n"), "repeats")
    refers = F.col("whole").isNotNull() & ~F.col("id").eqNullSafe(F.col("whole"))

    def urn(column: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))

    def lines(*values) -> Column:
        return F.concat_ws("\r\n", *(v if isinstance(v, Column) else F.lit(v) for v in values))

    http = F.concat(lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                          F.concat(F.lit("Content-Length: "), F.col("size"))), F.lit(SEPARATOR))
    block_size = F.length(http) + F.when(refers, 0).otherwise(F.col("size"))
    # White space and control characters have no place in an address and would end its header line.
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20"), urn(F.col("id")))
    header = lines(
        "WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(refers, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))), f"WARC-Date: {captured_at}",
        F.concat(F.lit("WARC-Target-URI: "), address), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(refers, lines("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             F.concat(F.lit("WARC-Refers-To: "), urn(F.col("whole"))))),
        "Content-Type: application/http; msgtype=response", F.concat(F.lit("Content-Length: "), block_size))
    value = F.concat(header, F.lit(SEPARATOR), http, F.when(refers, "").otherwise(F.col("payload").cast("string")))
    return rows.join(repeats, (F.col("digest") == F.col("same")) & (F.col("size") >= least_repeat), "left").select(
        value.alias("value"))


def write_archives(pages: DataFrame, path: str, **options) -> None:
    """Write ``page_records(pages, **options)`` as plain WARC files to the new folder ``path``."""
    page_records(pages, **options).write.option("lineSep", SEPARATOR).option(
        "maxRecordsPerFile", PAGES_PER_ARCHIVE).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all WARC files in ``path``.

    ``problem`` is null for a record, and says for a gap which check its first
    bytes failed. ``payload_bytes`` and ``payload_digest`` describe the full
    payload, for a revisit as its headers do. ``page_id`` and ``refers_to`` are
    null where an id isn't one of ``write_archives``. Without ``payloads`` that
    column is null. An empty file has no rows.
    """
    ship_code(spark)

    def page(urn: str | None) -> int | None:
        found = _ID.fullmatch(urn or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "offset", "length", "problem", "page_id", "record_type", "url", "refers_to",
                 "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(),
                 pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                rows = []
                for r in read_records(data.as_py()):
                    if isinstance(r, Gap):
                        rows.append((file.as_py(), r.offset, r.length, r.problem, *[None] * 7))
                    else:
                        h = r.headers
                        kind = h.get("warc-type")
                        digest = (h.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit"
                                  else hashlib.sha1(r.payload).hexdigest())
                        rows.append((file.as_py(), r.offset, r.length, None, page(h.get("warc-record-id")), kind,
                                     h.get("warc-target-uri"), page(h.get("warc-refers-to")), r.payload_length, digest,
                                     r.payload if payloads else None))
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, "archive string, offset long, length long, problem string, page_id long, "
                                  "record_type string, url string, refers_to long, payload_bytes long, "
                                  "payload_digest string, payload binary")
