"""Column expressions: pure functions from ``Column`` to ``Column``.

They compile to Catalyst expressions, so they stay inside whole-stage code generation.
"""

from cirrus.functions.calendar import month_label, utc_day, year_month
from cirrus.functions.text import is_missing_text, nan_to_null, null_token, station_key
from cirrus.functions.timestamps import (
    READING_FORMAT,
    parse_utc,
    parse_utc_strict,
    to_utc_wall_clock,
)
from cirrus.functions.wind import WIND_CLASSES, wind_strength

__all__ = [
    "READING_FORMAT",
    "WIND_CLASSES",
    "is_missing_text",
    "month_label",
    "nan_to_null",
    "null_token",
    "parse_utc",
    "parse_utc_strict",
    "station_key",
    "to_utc_wall_clock",
    "utc_day",
    "wind_strength",
    "year_month",
]
