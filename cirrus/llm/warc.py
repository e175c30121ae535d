"""Web archives (WARC): write pages as records, read archives back record by record.

Each record is a gzip member of its own, so a reader can start at any record and a damaged
one costs only itself. The reader inflates a file piece by piece, frames each record by its
Content-Length and checks the payload against the digest in its header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.runtime import run_folder

#: Payloads of fewer bytes are always stored, never replaced by a reference.
LEAST_REVISIT_BYTES = 0
GZIP_LEVEL = 4
#: Bytes of a compressed archive inflated at a time.
PIECE_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"
RECORD_SCHEMA = (
    "record_type string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, verified boolean, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.

    A revisit keeps the HTTP header, with the payload's length, and leaves the payload out.
    """
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    block = http if refers_to is not None else http + payload
    return _member(fields, block)


def _member(fields: dict[str, str], block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    head = f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode("utf-8", "replace")
    return gzip.compress(head + block + b"\r\n\r\n", GZIP_LEVEL, mtime=0)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a compressed archive.

    A member that is cut off or damaged ends the archive with an error: a reader must not
    take a broken archive for a short one.
    """
    view, at = memoryview(content), 0
    while at < len(view):
        inflater, parts, start = zlib.decompressobj(wbits=31), [], at
        while not inflater.eof:
            piece = view[at : at + PIECE_BYTES]
            if not len(piece):
                raise ValueError(f"archive ends inside the record at byte {start}")
            parts.append(inflater.decompress(piece))
            at += len(piece)
        at -= len(inflater.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = int(fields["content-length"])
        if not lines[0].startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"no framed record at byte {start}")
        yield fields, rest[:length]


def _page_of(record_id: str | None) -> int | None:
    number = re.fullmatch(RECORD_ID.format(r"(-?\d+)"), record_id or "")
    return int(number[1]) if number else None


def _page_rows(content: bytes, payloads: bool) -> Iterator[dict]:
    for fields, block in read_records(content):
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if revisit else None
        digest = stated if revisit else payload_digest(payload)
        yield {
            "record_type": fields["warc-type"],
            "page_id": _page_of(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": int(length[1]) if length else None if revisit else len(payload),
            "payload_digest": digest,
            "refers_to": _page_of(fields.get("warc-refers-to")),
            "verified": None if revisit or not stated else digest == stated,
            "payload": payload if payloads and not revisit else None,
        }


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a larger id repeats."""
    html = F.coalesce("html", F.lit(""))
    slim = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    slim = slim.filter(F.col("bytes") >= least_bytes)
    latest = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return slim.join(latest, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = LEAST_REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write a record per page into gzip archives in the folder ``path``, on any storage Spark reaches.

    Of pages with equal payloads (at least ``least_bytes`` bytes) the one with the largest
    id is stored; the others refer to it. Rows that repeat an id with its payload are stored
    alike. A page without an id is always stored. Null html is an empty payload.

    Spark's text writer ends each row with a separator. The last byte of a gzip member is
    the top byte of its length, zero below 16 MiB, so the separator is that zero and the
    row leaves it out; a longer record is followed by a short metadata record.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    _revisits(pages, least_bytes).write.parquet(f"{folder}/revisits")
    # Read back, the table's size is known: a small one is broadcast and no html is shuffled.
    revisits = spark.read.parquet(f"{folder}/revisits").withColumnsRenamed({"page_id": "_page", "digest": "_digest"})
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    known = pages.join(revisits, (F.col("page_id") == F.col("_page")) & (digest == F.col("_digest")), "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(at, 256).columns), strict=True)
                members = []
                for row in rows:
                    member = write_record(*row, date)
                    if member[-1]:
                        member += _member({"WARC-Type": "metadata", "WARC-Record-ID": "<urn:x-end>", "WARC-Date": date}, b"")
                    members.append(member[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])

    (
        known.select("page_id", "url", "html", "refers_to")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\0")
        .text(path)
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per response or revisit record of the gzip archives in a folder.

    Returns record_type, page_id, url, payload_bytes, payload_digest (base32 SHA-1),
    refers_to (the page a revisit repeats), verified (payload agrees with its stated digest;
    null for revisits) and payload. A revisit has the length and digest its header states.
    A file is read by one task and must fit in its memory, inflated one record at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found, size = [], 0
                for row in _page_rows(content.as_py(), payloads):
                    found.append(row)
                    size += row["payload_bytes"] or 0
                    if size > 1 << 23 or len(found) >= 10_000:
                        yield pa.RecordBatch.from_pylist(found, schema=ROW_TYPES)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=ROW_TYPES)

    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    return files.select("content").mapInArrow(rows, RECORD_SCHEMA)


ROW_TYPES = pa.schema(
    [
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("verified", pa.bool_()),
        ("payload", pa.binary()),
    ]
)
