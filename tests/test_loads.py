"""Loads of both targets: once per run, station by station, from CSV, repaired and published.

All rows are made up for the tests: the fixture's seven readings, and a second station that
fails the temperature check.
"""

import datetime as dt

from pyspark.sql import functions as F

from cirrus.operators import weather
from cirrus.plans import loads
from cirrus.plans.refresh import StationHistory
from cirrus.plans.targets import WeatherTargets
from tests.fixtures import SEVEN, observations, reading

FAILING = reading(20, "2020-02-01 00:00:00.000 +0000", "rain", 95.0, 0.0, 0.5, 1.0, 1.0, 1.0, station="WS0000002")


def rows_of(targets):
    found = loads.loaded_rows(targets).collect()
    return sorted((r["target"], r["id"], r["station_code"], r["period"]) for r in found)


ONCE = [("daily", i, "WS0000001", day) for i, day in enumerate(["2019-12-31", "2020-01-01", "2020-01-03"], 1)]
ONCE += [("monthly", i, "WS0000001", month) for i, month in enumerate(["2019-12", "2020-01"], 1)]


def test_a_run_stopped_between_both_loads_completes_once(spark, tmp_path, monkeypatch):
    targets = WeatherTargets(spark, str(tmp_path / "targets"))
    given = observations(spark, [*SEVEN, FAILING])

    def load(run):
        return loads.load_passing_stations(spark, given, targets, str(tmp_path / "run"), run)

    with monkeypatch.context() as stop:
        stop.setattr(targets.monthly, "numbered", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        try:
            load("first")
        except KeyboardInterrupt:
            pass
    assert not targets.daily.exists() and not targets.monthly.exists()
    verdicts = {r["station_code"]: (r["passed"], r["failed_check"]) for r in load("first").collect()}
    assert verdicts == {"WS0000001": (True, None), "WS0000002": (False, "temperature_range")}
    assert rows_of(targets) == ONCE
    load("first")
    assert rows_of(targets) == ONCE
    load("second")
    assert [row[1] for row in rows_of(targets)] == [1, 2, 3, 4, 5, 6, 1, 2, 3, 4]


def test_station_csv_reads_back_and_loads(spark, tmp_path):
    """A station code that looks like a missing value stays a code."""
    named = {"formatted_date": "Formatted Date", "precip_type": "Precip Type", "temperature_c": "Temperature (C)",
             "apparent_temperature_c": "Apparent Temperature (C)", "humidity": "Humidity", "wind_speed_kmh": "Wind Speed (km/h)",
             "visibility_km": "Visibility (km)", "pressure_millibars": "Pressure (millibars)"}
    given = observations(spark, SEVEN).withColumn("station_code", F.lit("NA"))
    given.select("obs_id", "station_code", *named).withColumnsRenamed(named).repartition(3).write.csv(str(tmp_path / "csv"), header=True)
    targets = loads.load_station_csv(spark, str(tmp_path / "csv"), str(tmp_path / "job"))
    assert rows_of(targets) == [(target, i, "NA", period) for target, i, _, period in ONCE]


def test_repair_keeps_the_last_load_and_finds_nothing_twice(spark, tmp_path):
    targets = WeatherTargets(spark, str(tmp_path), load_times=True)
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    days = [(1, "A", 1, early), (2, "A", 1, late), (3, "A", 2, early), (4, "A", 2, early), (5, "B", 1, early)]
    months = [(1, "A", "2013.0-4.0", late), (2, "A", "2013-04", early), (3, "A", "2013.0-12.0", early), (4, "A", "odd", early), (5, "A", "2014-04", early), (6, "A", "2014.0-4.0", early)]
    daily = spark.createDataFrame([(i, s, dt.date(2020, m, 1), t) for i, s, m, t in days], "id bigint, station_code string, formatted_date date, loaded_at timestamp_ntz")
    monthly = spark.createDataFrame(months, "id bigint, station_code string, month string, loaded_at timestamp_ntz")

    def filled(rows, table):
        missing = [f for f in table.schema.fields if f.name not in rows.columns]
        return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})

    targets.replace(filled(daily, targets.daily), filled(monthly, targets.monthly))
    before = dict(targets.daily.entries())
    log = {(r["target"], r["id"], r["period"], r["action"]) for r in loads.repair_targets(spark, targets).collect()}
    assert log == {
        ("daily", 1, "2020-01-01", "removed"), ("daily", 3, "2020-02-01", "removed"), ("monthly", 2, "2013-04", "removed"),
        ("monthly", 1, "2013-04", "relabelled"), ("monthly", 3, "2013-12", "relabelled"), ("monthly", 5, "2014-04", "removed"), ("monthly", 6, "2014-04", "relabelled"),
    }
    assert sorted(r["id"] for r in targets.daily.read().collect()) == [2, 4, 5]
    assert sorted((r["id"], r["month"]) for r in targets.monthly.read().collect()) == [(1, "2013-04"), (3, "2013-12"), (4, "odd"), (6, "2014-04")]
    assert loads.repair_targets(spark, targets).count() == 0
    assert set(before) == {"2020-01", "2020-02"}


def test_refresh_leaves_quiet_stations_and_runs_without_news_alone(spark, tmp_path):
    """A late reading changes its station's median and so an earlier day's filled value."""
    other = [reading(30 + i, f"2020-01-0{i} 12:00:00.000 +0000", "rain", float(i), 1.0, 0.5, 1.0, 1.0, 1.0, station="WS0000002") for i in (1, 2)]
    late = reading(40, "2020-01-01 14:00:00.000 +0100", "rain", 30.0, 3.0, 0.75, 12.0, 8.0, 1010.0, station=" ws0000001")
    history = StationHistory(spark, str(tmp_path))
    assert history.refresh(observations(spark, SEVEN + other)).count() == 2
    before = dict(history.daily.entries()), dict(history.monthly.entries())
    filled = history.daily.read().where("formatted_date = '2020-01-03'").first()["temperature_c"]
    assert [r[0] for r in history.refresh(observations(spark, [late]), "late").collect()] == ["WS0000001"]
    after = dict(history.daily.entries()), dict(history.monthly.entries())
    assert all(a["WS0000002"] == b["WS0000002"] and a["WS0000001"] != b["WS0000001"] for a, b in zip(after, before))
    whole = weather.clean_readings(observations(spark, [*SEVEN, *other, late]))
    for table, want in ((history.daily, weather.daily_table(whole)), (history.monthly, weather.monthly_table(whole))):
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, want.collect()))
    assert history.daily.read().where("formatted_date = '2020-01-03'").first()["temperature_c"] != filled
    committed = history.manifest.versions.committed()
    assert history.refresh(observations(spark, [])).count() == history.refresh(observations(spark, [late]), "late").count() == 0
    assert history.manifest.versions.committed() == committed


def test_refresh_writes_one_folder_for_all_its_stations(spark, tmp_path):
    rows = [reading(i, "2020-01-01 12:00:00.000 +0000", "rain", 1.0, 1.0, 0.5, 1.0, 1.0, 1.0, station=f"WS000000{i}") for i in range(5)]
    history = StationHistory(spark, str(tmp_path))
    history.refresh(observations(spark, rows))
    for table in (history.readings, history.daily, history.monthly):
        assert len(history.manifest.folders(table.name)) == 1 and table.read().count() == 5


def test_months_meet_their_days_through_published_names(spark, tmp_path):
    targets = WeatherTargets(spark, str(tmp_path))
    cleaned = weather.clean_readings(observations(spark))
    monthly = weather.monthly_table(cleaned)
    labels = monthly.withColumn("month", F.regexp_replace("month", "^(....)-0(.)$", "$1.0-$2.0")).unionByName(monthly.withColumn("month", F.lit("odd")))
    targets.append(weather.daily_table(cleaned), labels)
    targets.publish()
    rows = {(r["year"], r["month"]): (r["days"], r["daily_rows"], r["monthly_rows"]) for r in spark.sql(loads.MONTHS_AND_DAYS_SQL).collect()}
    assert rows == {(2019, 12): (1, 1, 1), (2020, 1): (2, 2, 1)}
    targets.append(weather.daily_table(cleaned), labels)
    assert spark.sql("SELECT count(*) FROM daily_weather").first()[0] == 6


def test_merge_of_months_without_ids(spark, tmp_path):
    """A month computed anew loses its old values and copies; others keep theirs."""
    target = loads.monthly_parts_target(spark, str(tmp_path / "monthly"))
    old = [("A", 2020, 1, 1.0), ("A", 2020, 1, 2.0), ("A", 2020, 2, 3.0), ("A", 2020, 2, 3.0), ("a", 2020, 1, 4.0), ("A", 2019, 1, 5.0)]
    new = [("A", 2020, 1, None), ("B", 2020, 1, 6.0)]

    def rows(given):
        frame = spark.createDataFrame(given, "station_code string, year int, month int, temperature_c double")
        return frame.withColumns({f.name: F.lit(None).cast(f.dataType) for f in target.schema.fields[4:]})

    target.replace(rows(old))
    for _ in range(2):
        target.merge(rows(new), ["station_code", "year", "month"])
        found = [(r["station_code"], r["year"], r["month"], r["temperature_c"]) for r in target.read().collect()]
        assert sorted(found, key=str) == sorted([*new, *old[2:]], key=str)


def test_a_run_started_again_goes_on_from_its_stages(spark, tmp_path, monkeypatch):
    targets, calls, clean = WeatherTargets(spark, str(tmp_path / "targets")), [], weather.clean_readings
    monkeypatch.setattr(weather, "clean_readings", lambda *a, **b: calls.append(1) or clean(*a, **b))
    for run, cleaned in (("a/b", 1), ("a/b", 1), (None, 2)):
        verdicts = loads.load_passing_stations(spark, observations(spark, SEVEN), targets, str(tmp_path / "run"), run)
        assert (len(calls), verdicts.count()) == (cleaned, 1)
    assert targets.daily.read().count() == 2 * 3
