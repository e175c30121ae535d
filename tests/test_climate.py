"""Climate reports on hand-made rows (all readings are made up for the tests) and against plain versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus.models.forecast import forecast_next_day
from cirrus.operators.levels import month_levels
from cirrus.operators.places import pairs_within
from cirrus.operators.series import hourly_series
from cirrus.plans import audits
from tests.fixtures import observations, reading


def at(hour: int, minute: int = 0, day: int = 13) -> dt.datetime:
    return dt.datetime(2016, 3, day, hour, minute)


def test_hours_are_interpolated_over_short_gaps_only(spark):
    # 02:30 on this date is skipped by clocks in the session's zone; UTC has it.
    rows = [("A", at(0), 1.0, None), ("A", at(2, 30), 6.0, 5.0), ("A", at(5, 31), 9.0, None), ("A", at(6, 1), 9.5, 7.0), ("B", at(1, 10), 3.0, 3.0)]
    series = hourly_series(spark.createDataFrame(rows, "k string, t timestamp_ntz, x double, y double"), "t", ["x", "y"], "k")
    got = {r["observed_hour"].hour: (r["x"], r["y"]) for r in series.collect()}
    assert got == {0: (1.0, None), 1: (3.0, None), 2: (5.0, None), 3: (None, None), 4: (None, None), 5: (None, None), 6: (9.483333, None)}


def test_hours_run_on_over_midnight(spark):
    rows = [("A", at(23, 0, 12), 0.0), ("A", at(2), 3.0)]
    series = hourly_series(spark.createDataFrame(rows, "k string, t timestamp_ntz, x double"), "t", ["x"], "k")
    assert [r["x"] for r in series.orderBy("observed_hour").collect()] == [0.0, 1.0, 2.0, 3.0]


def test_no_frame_of_the_hourly_series_reaches_to_the_end(spark, capsys):
    hourly_series(spark.createDataFrame([("A", at(1), 1.0)], "k string, t timestamp_ntz, x double"), "t", ["x"], "k").explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_month_levels_equal_a_plain_least_squares_fit(spark):
    made = np.random.default_rng(5)
    rows = [(f"S{s}", 2010 + m // 12, m % 12 + 1, float(made.normal(s, 3))) for s in range(9) for m in range(20) if made.random() < 0.4]
    rows += [("Z", 2020, 5, 7.0), ("Z", 2021, 1, 9.0)]  # shares no month with the others
    got = {(r["series"], r["year"], r["month"]): (r["stations"], r["temperature_c"])
           for r in month_levels(spark.createDataFrame(rows, "station_code string, year int, month int, temperature_c double")).collect()}

    linked = rows[:-2]
    stations, months = sorted({r[0] for r in linked}), sorted({r[1:3] for r in linked})
    design = np.zeros((len(linked), len(stations) + len(months)))
    for i, (station, year, month, _) in enumerate(linked):
        design[i, [stations.index(station), len(stations) + months.index((year, month))]] = 1
    levels = np.linalg.lstsq(design, np.array([r[3] for r in linked]), rcond=None)[0]
    mean = design[:, : len(stations)] @ levels[: len(stations)]
    want = {(stations[0], *m): levels[len(stations) + i] + mean.mean() for i, m in enumerate(months)}
    assert got.pop(("Z", 2020, 5)) == (1, 7.0) and got.pop(("Z", 2021, 1)) == (1, 9.0)
    assert got.keys() == want.keys()
    assert all(got[k][1] == pytest.approx(want[k], abs=0.00051) for k in want)


def test_month_levels_of_nothing(spark):
    assert month_levels(spark.createDataFrame([], "station_code string, year int, month int, temperature_c double")).count() == 0


def test_near_places_meet_at_the_pole_and_the_date_line(spark):
    places = [("A", 0.0, 179.8), ("B", 0.0, -179.8), ("C", 89.9, 0.0), ("D", 89.9, 180.0), ("E", 0.0, 178.0), ("A", 0.0, 179.9)]
    pairs = pairs_within(spark.createDataFrame(places, "station_code string, latitude double, longitude double"), "station_code", 150.0)
    assert {(r["station_code"], r["other_station_code"]) for r in pairs.collect()} == {("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")}


def daily(spark, days: int, start: str):
    """A made-up station whose temperature swings every six days."""
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    swing = 10 + 5 * F.sin(F.unix_date(day) * (2 * np.pi / 6))
    return spark.range(days).select(F.lit("A").alias("station_code"), day.alias("formatted_date"), swing.alias("avg_temperature_c"))


def test_forecast_learns_from_the_past_only(spark):
    means = daily(spark, 400, "2014-01-01")
    got = {r[1]: r[2] for r in forecast_next_day(means).collect()}
    truth = {r[1]: r[2] for r in means.collect()}
    assert min(got) == dt.date(2015, 1, 1) and len(got) == 36
    assert all(abs(got[d] - truth[d]) < 0.5 for d in got if d in truth)
    changed = means.withColumn("avg_temperature_c", F.when(F.col("formatted_date") >= "2015-01-20", 60.0).otherwise(F.col("avg_temperature_c")))
    later = {r[1]: r[2] for r in forecast_next_day(changed).collect()}
    assert all(later[d] == pytest.approx(got[d], abs=1e-9) for d in got if d <= dt.date(2015, 1, 20))


def test_forecast_without_a_past_repeats_the_last_day(spark):
    rows = forecast_next_day(daily(spark, 1, "2016-01-01")).collect()
    assert [(r[1], round(r[2], 6)) for r in rows] == [(dt.date(2016, 1, 2), round(daily(spark, 1, "2016-01-01").first()[2], 6))]


def test_load_audit_names_what_differs(spark, tmp_path):
    observations(spark, [reading(1, "2020-01-01 13:00:00.000 +0100", "rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0),
                         reading(2, "2020-01-02 13:00:00.000 +0100", "rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0),
                         reading(3, "2020-01-03 13:00:00.000 +0100", "rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0)]
                 ).write.parquet(f"{tmp_path}/observations.parquet")
    same = ("rain", 4.0, 3.0, 0.75, 12.0, 8.0, 1010.0, "Light Breeze", 4.0, 0.75, 12.0)
    warmer = ("snow", 4.5, *same[2:8], float("nan"), 0.7500001, 12.0)
    loaded = [(1, 1, *same), (1, 1, *warmer), (2, 2, *same), (4, 1, *same)]
    rows = [(i, "WS0000001", dt.date(2020, 1, d), *values, dt.datetime(2021, 1, t)) for i, (d, t, *values) in enumerate(loaded)]
    columns = ("id bigint, station_code string, formatted_date date, precip_type string, temperature_c double, apparent_temperature_c double, "
               "humidity double, wind_speed_kmh double, visibility_km double, pressure_millibars double, wind_strength string, "
               "avg_temperature_c double, avg_humidity double, avg_wind_speed_kmh double, loaded_at timestamp_ntz")
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/loaded_daily.parquet")
    got = {r["formatted_date"].day: (r["loaded_rows"], r["status"], r["changed_columns"]) for r in audits.loaded_daily_audit(spark, str(tmp_path)).collect()}
    assert got == {1: (2, "changed", ["precip_type", "temperature_c", "avg_temperature_c"]), 2: (1, "same", []), 3: (0, "missing", []), 4: (1, "unsupported", [])}


def test_rows_are_compared_with_the_median_near_them_without_listing_pairs(spark, capsys):
    made = np.random.default_rng(3)
    rows = [(f"S{s}", d, float(made.uniform(44, 50)), float(made.uniform(-4, 4)), round(float(made.normal(9, 5)), 1)) for s in range(60) for d in range(3)]
    rows += [("P", 1, 89.9, 0.0, 1.0), ("Q", 1, 89.9, 180.0, 2.0), ("Q", 2, 89.9, 180.0, 3.0), ("S0", 0, 47.0, 0.0, 5.0)]
    given = spark.createDataFrame(rows, "k string, d int, latitude double, longitude double, t double")
    found = pairs_within(given, "k", 150.0, median_of="t", on=["d"])
    got = sorted((r["k"], r["d"], r["t"], r["near"], r["near_median"]) for r in found.collect())

    def km(a, b):
        (la, lo), (lb, mo) = np.radians(a[2:4]), np.radians(b[2:4])
        return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lb - la) / 2) ** 2 + np.cos(la) * np.cos(lb) * np.sin((mo - lo) / 2) ** 2))

    want = []
    for a in rows:
        near = [b[4] for b in rows if b[0] != a[0] and b[1] == a[1] and km(a, b) <= 150]
        want.append((a[0], a[1], a[4], len(near), float(np.median(near)) if near else None))
    assert got == sorted(want) and max(w[3] for w in want) > 3
    found.explain()
    assert "Join" not in capsys.readouterr().out
