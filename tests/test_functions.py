"""Scalar expressions: wind classes at their bounds, time parsing, calendar labels."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cirrus.functions import WIND_CLASSES, month_label, parse_utc, wind_strength
from cirrus.functions.text import station_key
from cirrus.functions.timestamps import seconds_between


def test_wind_bounds(spark):
    values = [-1.0]
    expected = ["Calm"]
    labels = [label for _, label in WIND_CLASSES] + ["Violent Storm"]
    for i, (bound, label) in enumerate(WIND_CLASSES):
        values += [bound, math.nextafter(bound, math.inf)]
        expected += [label, labels[i + 1]]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "w double")
    got = [r[0] for r in df.select(wind_strength("w")).collect()]
    assert got == expected + [None]
    assert df.where("w is null").select(wind_strength("w", "Violent Storm")).first()[0] == "Violent Storm"


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_parse_utc_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [
            "2020-01-01 00:00:00.000 +0100",
            "2016-07-01 12:00:00.000 -0430",
            "2013-02-29 10:00:00.000 +0100",  # impossible date
            "2016-07-01 24:00:00.000 +0100",  # impossible hour
            "2016-07-01 12:00:00.00 +0100",   # short fraction
            "2016-07-01 12:00",
            "n/a",
            None,
        ]
        df = spark.createDataFrame([(t,) for t in texts], "d string")
        got = [r[0] for r in df.select(parse_utc("d")).collect()]
        assert got[0] == dt.datetime(2019, 12, 31, 23, 0)
        assert got[1] == dt.datetime(2016, 7, 1, 16, 30)
        assert got[2:] == [None] * 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_month_label_pads(spark):
    df = spark.createDataFrame([(2013, 4), (2016, 12)], "y int, m int")
    assert [r[0] for r in df.select(month_label("y", "m")).collect()] == ["2013-04", "2016-12"]


def test_strict_parse_raises(spark):
    from cirrus.functions import parse_utc_strict

    df = spark.createDataFrame([("2020-01-01 00:00:00.000 +0100",), (None,)], "d string")
    assert df.select(parse_utc_strict("d")).count() == 2
    bad = spark.createDataFrame([("junk",)], "d string")
    with pytest.raises(Exception):
        bad.select(parse_utc_strict("d")).collect()


def test_layout_without_offset_reads_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2020-01-01 00:30",), ("2020-02-30 00:00",)], "d string")
        got = [r[0] for r in df.select(parse_utc("d", "yyyy-MM-dd HH:mm", None)).collect()]
        assert got == [dt.datetime(2020, 1, 1, 0, 30), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_station_codes_lose_any_white_space_around_them(spark):
    codes = spark.createDataFrame([("\t ws 1\r\n",)], "c string")
    assert codes.select(station_key("c")).first()[0] == "WS 1"


def test_seconds_between_do_not_depend_on_the_session_zone(spark):
    # Clocks in the session's zone skip from 02:00 to 03:00 on this date.
    times = spark.sql("SELECT TIMESTAMP_NTZ'2016-03-13 02:56:00.5' AS a, TIMESTAMP_NTZ'2016-03-13 03:00:00' AS b")
    assert float(times.select(seconds_between(F.col("a"), F.col("b"))).first()[0]) == 239.5
