"""The registration in force on a day, with made-up registrations."""

import datetime as dt

from cirrus.operators.cleaning import distinct_rows
from cirrus.operators.enrich import registration_as_of

STATIONS = (
    "station_id bigint, station_code string, station_name string, latitude double, longitude double, "
    "elevation_m double, valid_from timestamp_ntz"
)


def test_registration_as_of(spark):
    stations = spark.createDataFrame(
        [
            (1, "WS1", "Old", 1.0, 1.0, 10.0, dt.datetime(2020, 1, 5)),
            (2, " ws1 ", "New", 2.0, 2.0, 20.0, dt.datetime(2020, 1, 10)),
            (3, "WS1", "Tie", 3.0, 3.0, 30.0, dt.datetime(2020, 1, 10)),
        ],
        STATIONS,
    )
    daily = spark.createDataFrame(
        [("WS1", dt.date(2020, 1, 1)), ("WS1", dt.date(2020, 1, 5)), ("WS1", dt.date(2020, 1, 9)),
         ("WS1", dt.date(2020, 1, 10)), ("WS9", dt.date(2020, 1, 10))],
        "station_code string, formatted_date date",
    )
    got = {(r["station_code"], r["formatted_date"].day): (r["station_id"], r["station_name"])
           for r in registration_as_of(daily, stations).collect()}
    assert got == {
        ("WS1", 1): (1, "Old"),   # every registration is later: the earliest one
        ("WS1", 5): (1, "Old"),   # in force from midnight of that day
        ("WS1", 9): (1, "Old"),
        ("WS1", 10): (3, "Tie"),  # equal valid_from: the larger id
        ("WS9", 10): (None, None),
    }


def test_columns_left_out_still_tell_rows_apart(spark):
    rows = [(1, None, "x"), (1, "x", None), (1, "x", None), (2, "y", "y"), (2, "y", "y")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    assert sorted(r["id"] for r in distinct_rows(df, ["id"]).collect()) == [1, 1, 2]
    assert distinct_rows(df).count() == 3
