"""Distributed scan of zipped CSV deliveries.

An archive table holds one zip per row (``archive_name``, ``landed_at``, ``content``).
The unit of parallelism is the member: a first pass reads each archive's directory and
cuts its members out still compressed, the members are spread over tasks, and each task
streams its members through Python's CSV reader (quoted fields, CRLF or LF, a leading
byte order mark) and emits batches of at most ``BATCH_LINES`` lines.  So an archive with
many members is unpacked by many tasks, and only compressed bytes are shuffled.
Everything after that — missing-value tokens, types, time parsing, station keys — is
Spark expressions on the landed lines.
"""

from __future__ import annotations

import csv
import io
import math
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.timestamps import parse_utc
from cirrus.schema import CSV_COLUMNS, CSV_NUMERIC, NULL_TOKENS
from cirrus.sources.csv import NUMBER

BATCH_LINES = 20_000
ARCHIVES_PER_TASK = 16

# Where a member's local header states the lengths of its name and extra field, and the
# header's size without them.
_LENGTHS_AT, _LOCAL_HEADER = 26, 30

PACKED_SCHEMA = (
    "archive_name string, member string, is_csv boolean, uncompressed_bytes bigint, "
    "method int, crc bigint, packed binary"
)
MEMBER_SCHEMA = "archive_name string, member string, is_csv boolean, uncompressed_bytes bigint, data_lines bigint"
LINE_SCHEMA = (
    "archive_name string, member string, line bigint, n_fields int, raw string, "
    + ", ".join(f"f{i} string" for i in range(len(CSV_COLUMNS)))
)


class UnreadableArchive(RuntimeError):
    """An archive that cannot be opened as a zip file."""


def _open(name: str, content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, TypeError) as err:
        raise UnreadableArchive(f"cannot open archive {name!r}: {err}") from err


def is_csv_member(name: str) -> bool:
    return name.endswith(".csv")


def _records(stream) -> Iterator[tuple[int, list[str], str]]:
    """CSV records of a member as (first line number, fields, raw text without line end).

    Blank records are skipped but counted in the line numbers.
    """
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
    consumed: list[str] = []

    def lines():
        for physical in text:
            consumed.append(physical)
            yield physical

    csv.field_size_limit(2**31 - 1)  # a field may be as long as its member
    reader = csv.reader(lines())
    next_line = 1
    for fields in reader:
        raw = "".join(consumed)
        consumed.clear()
        start = next_line
        next_line = reader.line_num + 1
        if not fields or (len(fields) == 1 and not fields[0].strip()):
            continue
        if raw.endswith("\r\n"):
            raw = raw[:-2]
        elif raw.endswith("\n") or raw.endswith("\r"):
            raw = raw[:-1]
        yield start, fields, raw


def _packed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each archive's members, CSV members with their compressed bytes; one frame per member."""
    for pdf in batches:
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            with _open(name, content) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    packed = None
                    if is_csv_member(info.filename):
                        zf.open(info).close()  # raises on a damaged header or a password
                        lengths = struct.unpack_from("<HH", content, info.header_offset + _LENGTHS_AT)
                        start = info.header_offset + _LOCAL_HEADER + sum(lengths)
                        packed = bytes(content[start : start + info.compress_size])
                    yield pd.DataFrame({
                        "archive_name": [name], "member": [info.filename], "is_csv": [packed is not None],
                        "uncompressed_bytes": [info.file_size], "method": [info.compress_type], "crc": [info.CRC],
                        "packed": [packed],
                    })


def _unpacked(row) -> zipfile.ZipExtFile:
    """A packed member as a stream of its text, checked against its checksum at the end."""
    info = zipfile.ZipInfo(row.member)
    info.compress_type, info.CRC = row.method, row.crc
    info.compress_size, info.file_size = len(row.packed), row.uncompressed_bytes
    return zipfile.ZipExtFile(io.BytesIO(row.packed), "r", info)


def _member_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts = []
        for row in pdf.itertuples(index=False):
            lines = None
            if row.is_csv:
                with _unpacked(row) as stream:
                    lines = sum(1 for start, _, _ in _records(stream) if start > 1)
            counts.append(lines)
        listed = pdf[["archive_name", "member", "is_csv", "uncompressed_bytes"]]
        yield listed.assign(data_lines=pd.array(counts, "Int64"))


def _line_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = len(CSV_COLUMNS)
    cols = ["archive_name", "member", "line", "n_fields", "raw"] + [f"f{i}" for i in range(width)]
    buf: list[tuple] = []
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            with _unpacked(row) as stream:
                for start, fields, raw in _records(stream):
                    if start == 1:
                        continue
                    padded = (fields + [None] * width)[:width]
                    buf.append((row.archive_name, row.member, start, len(fields), raw, *padded))
                    if len(buf) >= BATCH_LINES:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
    if buf:
        yield pd.DataFrame(buf, columns=cols)


def archive_files(spark, folder: str) -> DataFrame:
    """Zip deliveries stored as ``*.zip`` files under ``folder``, in the archive table's
    columns (``archive_name``, ``landed_at``, ``content``).  A missing folder raises."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def _cut(archives: DataFrame) -> DataFrame:
    return archives.select("archive_name", "content").mapInPandas(_packed_rows, PACKED_SCHEMA)


def packed_members(archives: DataFrame, per_task: int = ARCHIVES_PER_TASK) -> DataFrame:
    """The members of all archives, still compressed, spread over tasks member by member.

    There is a task for every ``per_task`` archives, and at least one per core.  The count
    of archives comes from Parquet metadata; the shuffle moves each compressed member once.
    """
    parts = max(archives.sparkSession.sparkContext.defaultParallelism, math.ceil(archives.count() / per_task))
    return _cut(archives).repartition(parts, "archive_name", "member")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive: name, CSV flag, size and data-line count."""
    return packed_members(archives).mapInPandas(_member_rows, MEMBER_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per non-blank data line of every CSV member, fields still as text.

    Columns: ``archive_name, member, line`` (1-based, header is line 1), ``n_fields``,
    ``raw`` (the line without its end or a byte order mark) and ``f0..f10`` (the
    header's fields in order, null where a short line has none).
    """
    return packed_members(archives).where("is_csv").mapInPandas(_line_rows, LINE_SCHEMA)


def arriving_lines(archives: DataFrame) -> DataFrame:
    """:func:`archive_lines` for a stream of archives, each unpacked where it is read."""
    return _cut(archives).where("is_csv").mapInPandas(_line_rows, LINE_SCHEMA)


def missing_token(field) -> F.Column:
    """True where a field is empty or one of the missing-value tokens."""
    c = F.col(field) if isinstance(field, str) else field
    return c.isNull() | c.isin(*NULL_TOKENS)


def typed_readings(lines: DataFrame) -> DataFrame:
    """Landed readings from :func:`archive_lines`: tokens as null, measures as doubles,
    the station from the member name and ``observed_at`` in UTC."""
    fields = {}
    for i, name in enumerate(CSV_COLUMNS):
        raw = F.col(f"f{i}")
        value = F.when(missing_token(raw), F.lit(None).cast("string")).otherwise(raw)
        fields[name] = F.when(value.rlike(NUMBER), value.try_cast("double")) if name in CSV_NUMERIC else value
    return lines.select(
        "archive_name",
        "member",
        "line",
        F.substring_index("member", "/", 1).alias("station_code"),
        *[fields[n].alias(n) for n in CSV_COLUMNS],
        parse_utc(fields["formatted_date"]).alias("observed_at"),
    )


def ingest_archives(archives: DataFrame) -> DataFrame:
    """Every archive unpacked and typed: one landed reading per data line."""
    return typed_readings(archive_lines(archives))


def line_reasons() -> F.Column:
    """The rules a data line breaks, as an array: short_line, long_line or no_time."""
    width = len(CSV_COLUMNS)
    date = F.col("f0")
    reasons = F.array(
        F.when(F.col("n_fields") < width, F.lit("short_line")),
        F.when(F.col("n_fields") > width, F.lit("long_line")),
        F.when(missing_token(date) | parse_utc(date).isNull(), F.lit("no_time")),
    )
    return F.array_compact(reasons)


def line_problems(lines: DataFrame) -> DataFrame:
    """One row per data line and rule it breaks."""
    return lines.select("archive_name", "member", "line", F.explode(line_reasons()).alias("reason"), "raw")
