"""The seven-reading fixture, with results worked out by hand."""

import datetime as dt

import pytest

from cirrus.operators import weather
from tests.fixtures import observations

D = dt.date


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("dedup,fill_t,fill_p", [(False, 3.5, "rain"), (True, 3.0, "snow")])
def test_fills(spark, dedup, fill_t, fill_p):
    cleaned = weather.clean_readings(observations(spark), dedup=dedup)
    got = {r["obs_id"]: r for r in cleaned.collect()}
    assert got[4]["temperature_c"] == fill_t
    assert got[6]["precip_type"] == fill_p
    assert got[7]["formatted_date"] is None
    assert cleaned.count() == (6 if dedup else 7)


def test_daily_without_dedup(spark):
    daily = weather.daily_table(weather.clean_readings(observations(spark)))
    cols = ["formatted_date", "precip_type", "temperature_c", "pressure_millibars", "wind_strength",
            "avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh"]
    got = rows(daily, cols)
    assert got[0] == (D(2019, 12, 31), "rain", 1.0, 1000.0, "Calm", 1.0, 0.5, 5.4)
    assert got[1][:6] == (D(2020, 1, 1), "snow", -2.0, 0.0, "Calm", 2.0)
    assert got[1][6] == pytest.approx(5 / 6) and got[1][7] == pytest.approx(28 / 3)
    assert got[2] == (D(2020, 1, 3), "snow", 3.5, 1020.0, "Violent Storm", 3.25, 0.375, 70.0)
    assert len(got) == 3


def test_daily_with_dedup(spark):
    daily = weather.daily_table(weather.clean_readings(observations(spark), dedup=True))
    got = rows(daily, ["formatted_date", "temperature_c", "avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh"])
    assert got[1] == (D(2020, 1, 1), -2.0, 1.0, 0.875, 8.0)
    assert got[2] == (D(2020, 1, 3), 3.0, 3.0, 0.375, 70.0)


@pytest.mark.parametrize("dedup,expected", [
    (False, ("2020-01", 2.5, 1.6, 0.65, 5.6, 814.0, "rain")),
    (True, ("2020-01", 2.0, 1.25, 0.625, 5.0, 765.0, "snow")),
])
def test_monthly(spark, dedup, expected):
    monthly = weather.monthly_table(weather.clean_readings(observations(spark), dedup=dedup))
    cols = ["month", "avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity", "avg_visibility_km",
            "avg_pressure_millibars", "mode_precip_type"]
    got = rows(monthly, cols)
    assert got[0] == ("2019-12", 1.0, 0.0, 0.5, 10.0, 1000.0, "rain")
    assert got[1][0] == expected[0] and got[1][-1] == expected[-1]
    assert got[1][1:-1] == pytest.approx(expected[1:-1])


def test_gap_fill_adds_empty_day(spark):
    from cirrus.operators.summaries import fill_calendar

    daily = fill_calendar(weather.daily_table(weather.clean_readings(observations(spark))), ["station_code"])
    empty = [r for r in daily.collect() if r["formatted_date"] == D(2020, 1, 2)]
    assert len(empty) == 1 and all(empty[0][c] is None for c in daily.columns[2:])


def test_results_do_not_depend_on_row_order_or_partitions(spark):
    base = observations(spark)
    a = rows(weather.daily_table(weather.clean_readings(base)), ["formatted_date", "precip_type", "avg_humidity"])
    shuffled = base.repartition(5).orderBy("precip_type", ascending=False)
    b = rows(weather.daily_table(weather.clean_readings(shuffled)), ["formatted_date", "precip_type", "avg_humidity"])
    assert a == b
