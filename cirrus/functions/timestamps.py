"""Parsing of local reading times that carry a UTC offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time, a space, then the zone offset as a sign and four digits (hhmm).
READING_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS Z"
# Length of a text in that layout.  Spark's parser alone would also take fewer
# fraction digits; with the length fixed every field must have its full width.
READING_LENGTH = 29


def to_utc_wall_clock(instant: Column) -> Column:
    """Turn a zoned ``timestamp`` into a ``timestamp_ntz`` holding its UTC wall clock.

    Goes through microseconds since the epoch, so the session time zone plays no part.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from one ``timestamp_ntz`` to another, as a decimal.

    ``timestamp_diff`` would read both in the session time zone, where an hour may be missing.
    """
    return (end - start).cast("interval second").cast("decimal(20,6)")


_OFFSET_LETTERS = set("ZXxOVz")


def has_offset(fmt: str) -> bool:
    """True when a datetime pattern carries a zone or offset field."""
    quoted = False
    for ch in fmt:
        if ch == "'":
            quoted = not quoted
        elif not quoted and ch in _OFFSET_LETTERS:
            return True
    return False


def parse_utc(text: Column | str, fmt: str = READING_FORMAT, length: int | None = READING_LENGTH) -> Column:
    """Parse local time with offset into UTC wall clock; anything else gives null.

    ``2020-01-01 00:00:00.000 +0100`` becomes ``2019-12-31 23:00:00``.  Impossible dates,
    other layouts and null give null, without raising under ANSI mode.  A ``fmt``
    without an offset field reads the text as UTC, whatever the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    if has_offset(fmt):
        parsed = to_utc_wall_clock(F.try_to_timestamp(c, F.lit(fmt)))
    else:
        parsed = to_utc_wall_clock(F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z")))
    if length is None:
        return parsed
    return F.when(F.length(c) == F.lit(length), parsed)


def parse_utc_strict(text: Column | str, fmt: str = READING_FORMAT, length: int | None = READING_LENGTH) -> Column:
    """Like :func:`parse_utc`, but a non-null text that does not parse raises an error."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = parse_utc(c, fmt, length)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable reading time: "), c)),
    ).otherwise(parsed)
