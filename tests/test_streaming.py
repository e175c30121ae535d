"""Stream jobs over dropped files, stopped and restarted from their checkpoint.

The readings are the seven made-up rows of the fixture, dropped as two files.
"""

import datetime as dt
import os
import random
import tempfile
import time
import zipfile

import pytest

from cirrus.sinks.versions import VersionedFolder
from cirrus.streaming import jobs
from cirrus.streaming.late import late_data_daily_means
from cirrus.streaming.sources import archive_stream, observation_stream
from tests.fixtures import SEVEN, observations, reading


def drop(spark, rows, folder):
    observations(spark, rows).coalesce(1).write.parquet(folder)


def test_land_once_per_record_across_restart(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    landing = os.path.join(root, "landing")
    drop(spark, SEVEN[:4], os.path.join(landing, "d1"))
    jobs.land_observations(observation_stream(spark, landing), f"{root}/landed", f"{root}/ckpt")
    drop(spark, SEVEN[4:] + SEVEN[:1], os.path.join(landing, "d2"))
    jobs.land_observations(observation_stream(spark, landing), f"{root}/landed", f"{root}/ckpt")
    ids = sorted(r["obs_id"] for r in spark.read.parquet(f"{root}/landed").collect())
    assert ids == [1, 2, 3, 4, 6, 7]


def test_small_files_share_a_batch(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    for i, row in enumerate(SEVEN):
        drop(spark, [row], f"{root}/landing/d{i}")
    query = jobs.land_observations(observation_stream(spark, f"{root}/landing"), f"{root}/landed", f"{root}/ckpt")
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [7]
    assert spark.read.parquet(f"{root}/landed").count() == 6


def test_state_has_no_more_partitions_than_cores(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    drop(spark, SEVEN, f"{root}/landing/d1")
    shuffled, cores = "spark.sql.shuffle.partitions", max(8, spark.sparkContext.defaultParallelism)
    before = spark.conf.get(shuffled)
    spark.conf.set(shuffled, 5 * cores)
    try:
        jobs.maintain(jobs.daily_means_stream, observation_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt")
        assert spark.conf.get(shuffled) == str(5 * cores)
    finally:
        spark.conf.set(shuffled, before)
    for operator in os.listdir(f"{root}/ckpt/state"):
        assert len([p for p in os.listdir(f"{root}/ckpt/state/{operator}") if p.isdigit()]) == cores


def test_alerts_come_once_and_only_they_are_remembered(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    broken = [reading(i, "2020-01-01 12:00:00.000 +0000", "rain", 99.0, 0.0, h, 1.0, 1.0, 1.0) for i, h in ((50, 0.5), (51, 2.0))]
    for i, rows in enumerate((SEVEN + broken[:1], broken + broken)):
        drop(spark, rows, f"{root}/landing/d{i}")
        query = jobs.land_alerts(observation_stream(spark, f"{root}/landing"), f"{root}/alerts", f"{root}/ckpt")
        seen = [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]]
        assert seen == [1]
    alerts = sorted((r["obs_id"], r["reason"]) for r in spark.read.parquet(f"{root}/alerts").collect())
    assert alerts == [(50, "temperature_range"), (51, "humidity_range"), (51, "temperature_range")]


def test_daily_means_across_restart(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    landing = os.path.join(root, "landing")
    drop(spark, SEVEN[:3], os.path.join(landing, "d1"))
    jobs.maintain(jobs.daily_means_stream, observation_stream(spark, landing), f"{root}/out", f"{root}/ckpt")
    drop(spark, SEVEN[3:], os.path.join(landing, "d2"))
    jobs.maintain(jobs.daily_means_stream, observation_stream(spark, landing), f"{root}/out", f"{root}/ckpt")
    got = {str(r["formatted_date"]): (r["readings"], r["avg_temperature_c"])
           for r in jobs.latest_rows(spark, f"{root}/out", ["station_code", "formatted_date"]).collect()}
    assert got == {"2019-12-31": (1, 1.0), "2020-01-01": (2, 1.0), "2020-01-03": (2, 3.0)}
    # The second run wrote only the day it changed.
    written = VersionedFolder(spark, f"{root}/out").read().groupBy("_batch").count().collect()
    assert sorted(r["count"] for r in written) == [1, 2]


def test_monthly_means_across_restart_with_one_task_per_core(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    shuffled, cores = "spark.sql.shuffle.partitions", max(8, spark.sparkContext.defaultParallelism)
    before = spark.conf.get(shuffled)
    for i, rows in enumerate((SEVEN[:3], SEVEN[3:] + SEVEN[:3])):
        drop(spark, rows, f"{root}/landing/d{i}")
        spark.conf.set(shuffled, 5 * cores)
        try:
            query = jobs.maintain(jobs.monthly_means_stream, observation_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt")
        finally:
            spark.conf.set(shuffled, before)
        for progress in query.recentProgress:
            assert all(operator["numShufflePartitions"] == cores for operator in progress["stateOperators"])
    months = jobs.latest_rows(spark, f"{root}/out", ["station_code", "year", "month"])
    assert sorted((r["year"], r["month"], r["readings"]) for r in months.collect()) == [(2019, 12, 1), (2020, 1, 4)]


def test_late_readings_are_diverted_and_days_close_once(spark):

    root = tempfile.mkdtemp(prefix="cirrus-late-")
    landing = os.path.join(root, "landing")

    def run():
        late_data_daily_means(observation_stream(spark, landing), f"{root}/daily", f"{root}/late",
                              f"{root}/ckpt", allowance_hours=48)

    drop(spark, [reading(1, "2020-01-01 12:00:00.000 +0000", "rain", 1.0, 0.0, 0.5, 1.0, 1.0, 1.0),
                 reading(2, "2020-01-05 12:00:00.000 +0000", "rain", 5.0, 0.0, 0.5, 1.0, 1.0, 1.0)], f"{landing}/d1")
    run()
    drop(spark, [reading(3, "2020-01-01 18:00:00.000 +0000", "rain", 9.0, 0.0, 0.5, 1.0, 1.0, 1.0),
                 reading(2, "2020-01-05 12:00:00.000 +0000", "rain", 5.0, 0.0, 0.5, 1.0, 1.0, 1.0),
                 reading(4, "2020-01-09 12:00:00.000 +0000", "rain", 7.0, 0.0, 0.5, 1.0, 1.0, 1.0)], f"{landing}/d2")
    run()
    daily = {str(r["formatted_date"]): (r["readings"], r["avg_temperature_c"])
             for r in VersionedFolder(spark, f"{root}/daily").read().collect()}
    late = [r["obs_id"] for r in VersionedFolder(spark, f"{root}/late").read().collect()]
    assert daily == {"2020-01-01": (1, 1.0), "2020-01-05": (1, 5.0)}
    assert late == [3]


def test_a_late_reading_joins_its_day_while_that_is_open(spark):

    root = tempfile.mkdtemp(prefix="cirrus-late-")
    days = [("2020-01-03 20:00", 1.0), ("2020-01-05 12:00", 5.0)], [("2020-01-03 06:00", 3.0)], [("2020-01-09 12:00", 7.0)]
    for i, part in enumerate(days):  # the watermark stands at noon of 3 January when the second file lands
        rows = [reading(10 * i + j, f"{time}:00.000 +0000", "rain", t, 0.0, 0.5, 1.0, 1.0, 1.0) for j, (time, t) in enumerate(part)]
        drop(spark, rows, f"{root}/landing/d{i}")
        late_data_daily_means(observation_stream(spark, f"{root}/landing"), f"{root}/daily", f"{root}/late", f"{root}/ckpt")
    daily = {str(r["formatted_date"]): (r["readings"], r["avg_temperature_c"]) for r in VersionedFolder(spark, f"{root}/daily").read().collect()}
    assert daily == {"2020-01-03": (2, 2.0), "2020-01-05": (1, 5.0)}
    assert VersionedFolder(spark, f"{root}/late").read().count() == 0


def test_a_file_with_an_old_date_lands(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    for i, age_days in enumerate((0, 30)):
        drop(spark, SEVEN[i : i + 1], f"{root}/landing/d{i}")
        for name in os.listdir(f"{root}/landing/d{i}"):
            stamp = time.time() - age_days * 86400
            os.utime(f"{root}/landing/d{i}/{name}", (stamp, stamp))
        jobs.land_observations(observation_stream(spark, f"{root}/landing"), f"{root}/landed", f"{root}/ckpt")
    assert spark.read.parquet(f"{root}/landed").count() == 2


def test_a_batch_stopped_while_writing_is_replayed(spark):
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    sink, rows = jobs.UpdateSink(spark, f"{root}/out"), spark.createDataFrame([("a", 1)], "k string, n int")
    sink(rows, 7)
    (written,) = sink.folder.committed()
    os.remove(f"{written.path.removeprefix('file:')}/_SUCCESS")  # as if the job had been stopped before its commit
    assert sink.folder.read() is None
    sink(rows, 7)
    sink(rows, 7)
    assert [tuple(r) for r in jobs.latest_rows(spark, f"{root}/out", ["k"]).collect()] == [("a", 1)]
    assert len(sink.folder.committed()) == 1


@pytest.mark.parametrize("files", [1, 3, 10])
def test_late_readings_do_not_depend_on_the_cut(spark, tmp_path, files):
    """Readings of two stations over ten days, a fifth of them days late, against a plain pass in order of arrival."""
    rng, rows = random.Random(4), []
    start = dt.datetime(2020, 1, 1)
    for i in range(300):
        taken = start + dt.timedelta(hours=i * 0.8)
        received = taken + dt.timedelta(minutes=5) + (dt.timedelta(hours=rng.randrange(20, 120)) if rng.random() < 0.2 else dt.timedelta())
        row = reading(i, f"{taken:%Y-%m-%d %H:%M}:00.000 +0000", "rain", float(rng.randrange(30)), 0.0, 0.5, 1.0, 1.0, 1.0, station=f"WS000000{i % 2}")
        rows.append((*row[:-1], received))
    rows.sort(key=lambda row: row[-1])
    rows += rows[50:60]  # repeated records
    rows.sort(key=lambda row: row[-1])
    newest, open_days, late, seen = {}, {}, set(), set()
    for row in rows:
        taken = dt.datetime.strptime(row[2][:16], "%Y-%m-%d %H:%M")
        ends = dt.datetime.combine(taken.date() + dt.timedelta(days=1), dt.time())
        if row[0] in seen:
            continue
        seen.add(row[0])
        if row[1] in newest and ends <= newest[row[1]] - dt.timedelta(hours=48):
            late.add(row[0])
        else:
            open_days.setdefault((row[1], taken.date()), []).append(row[5])
        newest[row[1]] = max(newest.get(row[1], taken), taken)
    ended = {k: v for k, v in open_days.items() if dt.datetime.combine(k[1], dt.time()) + dt.timedelta(days=3) <= newest[k[0]]}
    assert len(late) > 5 and len(ended) > 10
    edges = [len(rows) * i // files for i in range(files + 1)]
    while any(0 < e < len(rows) and rows[e - 1][-1] == rows[e][-1] for e in edges):
        edges = [e + (0 < e < len(rows) and rows[e - 1][-1] == rows[e][-1]) for e in edges]
    for i, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
        drop(spark, rows[begin:end], f"{tmp_path}/landing/d{i}")
        time.sleep(0.01)
    late_data_daily_means(observation_stream(spark, f"{tmp_path}/landing", 1), f"{tmp_path}/daily", f"{tmp_path}/late", f"{tmp_path}/ckpt")
    daily = VersionedFolder(spark, f"{tmp_path}/daily").read().collect()
    assert {(r["station_code"], r["formatted_date"]): (r["readings"], r["avg_temperature_c"]) for r in daily} == {
        key: (len(values), pytest.approx(sum(values) / len(values))) for key, values in ended.items()
    }
    assert len(daily) == len(ended)
    assert sorted(r["obs_id"] for r in VersionedFolder(spark, f"{tmp_path}/late").read().collect()) == sorted(late)


def test_silences_do_not_depend_on_batches_and_are_raised_while_they_last(spark, tmp_path):
    from cirrus.streaming.silences import SilenceWatch, silences

    # Made up: A falls silent twice, B is unknown but shows the time, C never sends.
    def at(day, hour=0):
        return dt.datetime(2020, 1, day, hour)

    arrivals = [("a ", at(1)), ("A", at(2)), ("A", at(4)), ("B", at(5, 1)), ("B", at(5, 2)), ("A", at(6)), ("A", at(6)), ("B", at(9))]
    known = spark.createDataFrame([("A",), ("C",)], "station_code string")
    want = {("A", at(2), at(4)), ("A", at(4), at(6)), ("A", at(6), None)}
    for cuts in ([8], [1, 2, 3, 4, 5, 6, 7, 8], [3, 5, 8]):
        folder, start = f"{tmp_path}/{len(cuts)}", 0
        for batch, end in enumerate(cuts):
            rows = spark.createDataFrame(arrivals[start:end], "station_code string, received_at timestamp_ntz")
            SilenceWatch(spark, known, folder)(rows, batch)
            SilenceWatch(spark, known, folder)(rows, batch)  # the batch runs again after a stop
            if end == 5:
                assert ("A", at(4), None) in {tuple(r) for r in silences(spark, folder).collect()}
            start = end
        assert {tuple(r) for r in silences(spark, folder).collect()} == want


def test_small_archives_share_a_batch(spark, tmp_path):
    # Made-up deliveries of one reading each.
    for i in range(6):
        with zipfile.ZipFile(tmp_path / f"d{i}.zip", "w") as made:
            made.writestr("WS1/2020-01.csv", f"Formatted Date,Summary\n2020-01-0{i + 1} 00:00:00.000 +0000,Clear\n")
    root = tempfile.mkdtemp(prefix="cirrus-stream-")
    query = jobs.land_archives(archive_stream(spark, str(tmp_path)), f"{root}/landed", f"{root}/ckpt")
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [6]
    assert spark.read.parquet(f"{root}/landed").count() == 6
