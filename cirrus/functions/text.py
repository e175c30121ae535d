"""Text and missing-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: The white space that codes may have around them: space, tab, line ends, form feed.
WHITE_SPACE = " \t\n\x0b\f\r"


def station_key(code: Column | str) -> Column:
    """Natural station key: the stored code trimmed of surrounding white space and upper-cased."""
    return F.upper(F.trim(_col(code), F.lit(WHITE_SPACE)))


def null_token(text: Column | str, token: str = "null") -> Column:
    """The text, except that exactly ``token`` becomes null (``NULL`` or `` null`` stay)."""
    c = _col(text)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def is_missing_text(text: Column | str, token: str = "null") -> Column:
    """True where a category is missing: null or exactly the text ``token``."""
    c = _col(text)
    return c.isNull() | (c == F.lit(token))


def nan_to_null(value: Column | str) -> Column:
    """A double with NaN turned into null, so that aggregates skip it."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))
