"""Calendar fields of a UTC wall-clock ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The date of a UTC wall-clock time (a day runs from 00:00 to 24:00 exclusive)."""
    return F.to_date(_col(ts))


def year_month(ts: Column | str) -> tuple[Column, Column]:
    """Integer year and month (1 to 12) of a time."""
    c = _col(ts)
    return F.year(c), F.month(c)


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` from integer year and month, the month zero-padded to two digits."""
    y, m = _col(year), _col(month)
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))


def normal_month_label(label: Column | str) -> Column:
    """Month labels such as ``2013.0-4.0``, left by a load of decimal numbers, as ``2013-04``."""
    c = _col(label)
    parts = [F.regexp_extract(c, r"^(\d{4})\.0-(\d{1,2})\.0$", i) for i in (1, 2)]
    return F.when(parts[0] != "", month_label(*parts)).otherwise(c)
