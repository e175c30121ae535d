"""Small hand-made inputs for the operator tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.schema import OBSERVATION_COLUMNS

OBS_DDL = (
    "obs_id bigint, station_code string, formatted_date string, summary string, precip_type string, "
    "temperature_c double, apparent_temperature_c double, humidity double, wind_speed_kmh double, "
    "wind_bearing_deg double, visibility_km double, pressure_millibars double, daily_summary string, "
    "source_file string, received_at timestamp_ntz"
)


def reading(obs_id, date, precip, t, a, h, w, v, p, station="WS0000001"):
    import datetime as dt

    return (obs_id, station, date, None, precip, t, a, h, w, 0.0, v, p, None, "f.csv", dt.datetime(2021, 1, 1))


# Seven readings: one moves to the previous year in UTC, one is out of order with a zero
# pressure, one lacks a temperature, one repeats another, one has the null text, one has
# no usable time; 2 January has no reading.
SEVEN = [
    reading(1, "2020-01-01 00:00:00.000 +0100", "rain", 1.0, 0.0, 0.5, 5.4, 10.0, 1000.0),
    reading(2, "2020-01-01 13:00:00.000 +0100", "rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0),
    reading(3, "2020-01-01 01:00:00.000 +0100", "snow", -2.0, -4.0, 1.0, 4.0, 2.0, 0.0),
    reading(4, "2020-01-03 07:00:00.000 +0100", "snow", None, 1.0, 0.25, 120.0, 6.0, 1020.0),
    reading(2, "2020-01-01 13:00:00.000 +0100", "rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0),
    reading(6, "2020-01-03 09:00:00.000 +0100", "null", 3.0, 5.0, 0.5, 20.0, 4.0, 1030.0),
    reading(7, "junk", "snow", 10.0, 9.0, 0.5, 30.0, 9.0, 1000.0),
]


def observations(spark: SparkSession, rows=SEVEN) -> DataFrame:
    df = spark.createDataFrame(rows, OBS_DDL)
    return df.select(*OBSERVATION_COLUMNS)
