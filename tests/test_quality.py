"""Quality rules at their bounds, gate order and empty tables."""

import pytest

COLS = ["temperature_c", "humidity"]


def table(spark, rows):
    return spark.createDataFrame(rows, "temperature_c double, humidity double")


def test_readings_are_quarantined_or_passed_on(spark, tmp_path):
    from cirrus.plans.loads import quarantine_and_pass
    from tests.fixtures import observations, reading

    good = "2020-01-01 00:00:00.000 +0100"
    rows = [  # made-up readings: bounds, a repeated bad one, two faults at once, an unknown station
        reading(1, good, "rain", 80.0, 0.0, 1.0, 5.0, 9.0, 1000.0),
        reading(2, good, "rain", 80.5, 0.0, 0.5, 5.0, 9.0, 1000.0),
        reading(2, good, "rain", 80.5, 0.0, 0.5, 5.0, 9.0, 1000.0),
        reading(3, "n/a", "rain", None, 0.0, 55.0, 5.0, 9.0, 1000.0),
        reading(4, good, "rain", 1.0, 0.0, float("nan"), 5.0, 9.0, 1000.0, station=" ws0000001 "),
        reading(5, good, "rain", 1.0, 0.0, 0.5, 5.0, 9.0, 1000.0, station="WS0000009"),
    ]
    observations(spark, rows).write.parquet(str(tmp_path / "observations.parquet"))
    spark.createDataFrame([("WS0000001",)], "station_code string").write.parquet(str(tmp_path / "stations.parquet"))
    held = quarantine_and_pass(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in held.collect()) == [
        (2, "WS0000001", "temperature_range"), (3, "WS0000001", "humidity_range"), (3, "WS0000001", "no_time"), (5, "WS0000009", "unknown_station"),
    ]
    from cirrus.sinks.versions import VersionedFolder

    passed = VersionedFolder(spark, str(tmp_path / "out/passed")).read()
    assert sorted((r["obs_id"], r["station_code"]) for r in passed.collect()) == [(1, "WS0000001"), (4, " ws0000001 ")]
