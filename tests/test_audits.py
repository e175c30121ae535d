"""Audits of raw readings against rows worked out by hand (the readings are made up)."""

import datetime as dt

import pytest

from cirrus.plans import audits
from tests.fixtures import SEVEN, observations, reading


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Seven readings of one station, a second report of an instant, and one unregistered station."""
    path = tmp_path_factory.mktemp("audits")
    rows = [
        *SEVEN,
        reading(8, "2020-01-01 12:00:00.000 +0000", "rain", 6.5, 3.0, 0.75, 12.0, 8.0, 1010.0),
        reading(9, "2020-12-31 12:00:00.000 +0000", "rain", 1.0, 1.0, 0.5, 5.0, 8.0, 1010.0, station=" ws0000009"),
    ]
    observations(spark, rows).write.parquet(str(path / "observations.parquet"))
    spark.createDataFrame([("ws0000001 ",)], "station_code string").write.parquet(str(path / "stations.parquet"))
    return str(path)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_unregistered_stations(spark, folder):
    arrived = dt.datetime(2021, 1, 1)
    assert rows_of(audits.orphan_station_codes(spark, folder)) == [("WS0000009", 1, arrived, arrived)]


def test_instants_with_two_records(spark, folder):
    assert rows_of(audits.conflicting_instants(spark, folder)) == [("WS0000001", dt.datetime(2020, 1, 1, 12), 2, 4.0, 6.5)]


def test_instants_are_dealt_out_once_before_they_are_grouped(spark, folder, capsys):
    audits.conflicting_instants(spark, folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_repeated_deliveries(spark, folder):
    assert rows_of(audits.delivery_duplicates(spark, folder)) == [("WS0000001", 8, 7, 1, 7), ("WS0000009", 1, 1, 0, 1)]


def test_days_with_readings(spark, folder):
    first, last, only = dt.date(2019, 12, 31), dt.date(2020, 1, 3), dt.date(2020, 12, 31)
    assert rows_of(audits.station_day_coverage(spark, folder)) == [
        ("WS0000001", first, last, 4, 3, 1, 7), ("WS0000009", only, only, 1, 1, 0, 1),
    ]


def test_late_arrivals(spark, folder):
    # The first reading was taken 366 days and an hour before all arrived; the other station's, 12 hours before.
    assert rows_of(audits.late_arrivals(spark, folder)) == [("WS0000001", 7, 7, 366 * 86400 + 3600), ("WS0000009", 1, 0, 43200)]


def test_values_filled_in(spark, folder):
    found = {(r.station_code, r.column_name): r for r in audits.imputation_audit(spark, folder).collect()}
    temperature, precip = found["WS0000001", "temperature_c"], found["WS0000001", "precip_type"]
    assert (temperature.missing_rows, temperature.fill_number) == (1, 4.0)
    assert (precip.missing_rows, precip.fill_text) == (1, "rain")
