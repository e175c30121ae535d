"""The weather preset: the project's cleaning and summaries over raw readings.

Raw readings carry a station code, a local time with UTC offset, a category
(precipitation type), six measures and pass-through columns.  The generic operators in
this package do the work; this module only knows the names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.text import nan_to_null, null_token, station_key
from cirrus.functions.timestamps import parse_utc
from cirrus.functions.wind import TOP_CLASS, wind_strength
from cirrus.operators.cleaning import distinct_rows, fill_missing, fill_statistics
from cirrus.operators.joins import written
from cirrus.operators.summaries import daily_summary, monthly_summary
from cirrus.schema import DAILY_COLUMNS, DAILY_FIRST_COLUMNS, DAILY_MEANS, MEASURES, MONTHLY_MEANS

STATION = "station_code"
TIME = "formatted_date"
OBSERVED = "observed_at"

#: The columns of raw readings that the daily and monthly tables are made from.
SUMMARISED = ("obs_id", STATION, TIME, "precip_type", *MEASURES)


def keyed_readings(obs: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Stored readings with the station key, ``observed_at`` in UTC, NaN as null and the
    ``null`` category text as null.  Nothing is filled."""
    return obs.withColumns(
        {
            STATION: station_key(STATION),
            OBSERVED: parse_utc(TIME),
            "precip_type": null_token("precip_type"),
            **{m: nan_to_null(m) for m in measures},
        }
    )


def entry_normalised(obs: DataFrame) -> DataFrame:
    """Readings as cleaning sees them before filling: station key, UTC time in
    ``formatted_date``, NaN and the ``null`` text turned into nulls."""
    return obs.withColumns(
        {
            STATION: station_key(STATION),
            TIME: parse_utc(TIME),
            "precip_type": null_token("precip_type"),
            **{m: nan_to_null(m) for m in MEASURES},
        }
    )


def station_fills(normalised: DataFrame) -> DataFrame:
    """Per station, the exact median of each measure and the mode of the category,
    over every row (untimed rows and repeats included)."""
    return fill_statistics(normalised, MEASURES, ["precip_type"], [STATION])


def clean_readings(
    obs: DataFrame,
    dedup: bool = False,
    stats: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw readings: UTC times, per-station median and mode fills, wind labels.

    One row per input row (per distinct row with ``dedup``); other columns pass through.
    ``stats`` may replace the exact station fills (see ``station_fills``), and
    ``columns`` narrow the output, for example to ``SUMMARISED``.  Distinct rows are
    written once, as the fills and the cleaning each read them.
    """
    if dedup:
        obs, _ = written(distinct_rows(obs, columns), "distinct", rows=F.count(F.lit(1)))
    elif columns:
        obs = obs.select(*columns)
    normalised = entry_normalised(obs)
    filled = fill_missing(normalised, MEASURES, ["precip_type"], [STATION], stats=stats)
    return filled.withColumn("wind_strength", wind_strength("wind_speed_kmh", null_label=TOP_CLASS))


def daily_table(cleaned: DataFrame, tiebreak: Sequence[str] = ("obs_id",)) -> DataFrame:
    """Per station and UTC day: first non-null reading of each column and three means."""
    daily = daily_summary(cleaned, TIME, DAILY_FIRST_COLUMNS, DAILY_MEANS, [STATION], tiebreak, day=TIME)
    return daily.select(*DAILY_COLUMNS)


def monthly_table(cleaned: DataFrame, layout: str = "label") -> DataFrame:
    """Per station and UTC month: five means over the readings and the modal category."""
    return monthly_summary(cleaned, TIME, MONTHLY_MEANS, "precip_type", [STATION], layout)
