"""Target tables: running ids, replace, merge rules and stopped writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cirrus.sinks.manifest import Manifest
from cirrus.sinks.targets import PartitionedTargetTable, TargetTable
from cirrus.sinks.versions import VersionedFolder

SCHEMA = "id bigint, station_code string, formatted_date date, value double, loaded_at timestamp_ntz"


def new_rows(spark, days, value):
    return spark.createDataFrame(
        [(s, dt.date(2020, 1, d), value) for s in ("A", "B") for d in days],
        "station_code string, formatted_date date, value double",
    )


def fresh(spark):
    return TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="cirrus-target-"), "t"), SCHEMA)


def test_append_twice_gives_ids_one_to_2n(spark):
    t = fresh(spark)
    rows = new_rows(spark, [1, 2, 3], 1.0)
    t.append_with_ids(rows, ["station_code", "formatted_date"], "loaded_at")
    t.append_with_ids(rows, ["station_code", "formatted_date"], "loaded_at")
    got = t.read().orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, 13))
    assert [(r["station_code"], r["formatted_date"]) for r in got[:6]] == [
        (s, dt.date(2020, 1, d)) for s in ("A", "B") for d in (1, 2, 3)
    ]
    assert got[6]["loaded_at"] > got[0]["loaded_at"]


def test_replace_twice_keeps_n_rows(spark):
    t = TargetTable(spark, fresh(spark).path, "station_code string, formatted_date date, value double", None)
    t.replace(new_rows(spark, [1, 2], 1.0))
    t.replace(new_rows(spark, [1, 2], 2.0))
    assert t.read().count() == 4
    assert {r[0] for r in t.read().select("value").collect()} == {2.0}


def test_merge_rules(spark):
    t = fresh(spark)
    old = spark.createDataFrame(
        [
            (5, "A", dt.date(2020, 1, 1), 0.0, dt.datetime(2030, 1, 1)),
            (9, "A", dt.date(2020, 1, 1), 0.5, dt.datetime(2030, 1, 1)),  # repeated key
            (7, "B", dt.date(2020, 1, 9), 0.7, dt.datetime(2030, 1, 1)),  # untouched
            (8, "B", dt.date(2020, 1, 9), 0.8, dt.datetime(2030, 1, 1)),  # untouched repeat
        ],
        SCHEMA,
    )
    t.versions.replace(old)
    t.merge(new_rows(spark, [1, 2], 3.0), ["station_code", "formatted_date"], ["station_code", "formatted_date"],
            "loaded_at")
    got = {(r["id"], r["station_code"], r["formatted_date"]): r for r in t.read().collect()}
    assert set(got) == {
        (5, "A", dt.date(2020, 1, 1)),
        (7, "B", dt.date(2020, 1, 9)),
        (8, "B", dt.date(2020, 1, 9)),
        (10, "A", dt.date(2020, 1, 2)),
        (11, "B", dt.date(2020, 1, 1)),
        (12, "B", dt.date(2020, 1, 2)),
    }
    assert got[(5, "A", dt.date(2020, 1, 1))]["value"] == 3.0
    assert got[(5, "A", dt.date(2020, 1, 1))]["loaded_at"] > dt.datetime(2030, 1, 1)
    assert got[(7, "B", dt.date(2020, 1, 9))]["loaded_at"] == dt.datetime(2030, 1, 1)


def test_stopped_write_is_invisible_and_rerun_is_exact(spark):
    t = fresh(spark)
    t.versions.replace(spark.createDataFrame([(1, "A", dt.date(2020, 1, 1), 0.0, dt.datetime(2020, 1, 2))], SCHEMA))
    rows = new_rows(spark, [1, 2], 3.0)
    keys = ["station_code", "formatted_date"]
    merged = t.merged(rows, keys, keys, "loaded_at")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        merged.write.parquet(t.versions._next("base"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert t.read().count() == 1
    t.merge(rows, keys, keys, "loaded_at")
    once = sorted((r["id"], r["station_code"], r["formatted_date"], r["value"]) for r in t.read().collect())
    assert once == [(1, "A", dt.date(2020, 1, 1), 3.0), (2, "A", dt.date(2020, 1, 2), 3.0),
                    (3, "B", dt.date(2020, 1, 1), 3.0), (4, "B", dt.date(2020, 1, 2), 3.0)]
    t.merge(rows, keys, keys, "loaded_at")
    again = sorted((r["id"], r["station_code"], r["formatted_date"], r["value"]) for r in t.read().collect())
    assert again == once


def test_versioned_folder_reads_base_and_later_deltas(spark):
    v = VersionedFolder(spark, tempfile.mkdtemp(prefix="cirrus-versions-"))
    assert v.read() is None
    v.append(spark.range(3))
    v.append(spark.range(2))
    assert v.read().count() == 5
    v.replace(spark.range(1))
    v.append(spark.range(4))
    assert v.read().count() == 5


def partitioned(spark):
    return PartitionedTargetTable(
        spark, os.path.join(tempfile.mkdtemp(prefix="cirrus-ptarget-"), "t"), SCHEMA,
        "date_format(formatted_date, 'yyyy-MM')",
    )


def test_partitioned_merge_rewrites_only_touched_partitions(spark):
    t = partitioned(spark)
    t.replace(spark.createDataFrame(
        [
            (5, "A", dt.date(2020, 1, 1), 0.0, dt.datetime(2030, 1, 1)),
            (9, "A", dt.date(2020, 1, 1), 0.5, dt.datetime(2030, 1, 1)),
            (7, "B", dt.date(2020, 3, 9), 0.7, dt.datetime(2030, 1, 1)),
        ],
        SCHEMA,
    ))
    before = dict(t.entries())
    t.merge(new_rows(spark, [1, 2], 3.0), ["station_code", "formatted_date"], ["station_code", "formatted_date"],
            "loaded_at")
    after = dict(t.entries())
    assert after["2020-03"] == before["2020-03"]
    assert after["2020-01"] != before["2020-01"]
    got = sorted((r["id"], r["station_code"], r["formatted_date"], r["value"]) for r in t.read().collect())
    assert got == [
        (5, "A", dt.date(2020, 1, 1), 3.0),
        (7, "B", dt.date(2020, 3, 9), 0.7),
        (10, "A", dt.date(2020, 1, 2), 3.0),
        (11, "B", dt.date(2020, 1, 1), 3.0),
        (12, "B", dt.date(2020, 1, 2), 3.0),
    ]


def test_partitioned_append_and_uncommitted_write(spark):
    t = partitioned(spark)
    rows = new_rows(spark, [1, 2], 1.0)
    t.append_with_ids(rows, ["station_code", "formatted_date"], "loaded_at")
    t.append_with_ids(rows, ["station_code", "formatted_date"], "loaded_at")
    assert sorted(r["id"] for r in t.read().collect()) == list(range(1, 9))
    keys = ["station_code", "formatted_date"]
    _, _, merged = t.merged_partitions(new_rows(spark, [1], 9.0), keys, keys, "loaded_at")
    t.write_partitions(merged)
    assert t.read().count() == 8
    t.merge(new_rows(spark, [1], 9.0), keys, keys, "loaded_at")
    values = sorted((r["station_code"], str(r["formatted_date"]), r["value"]) for r in t.read().collect())
    assert values == [("A", "2020-01-01", 9.0), ("A", "2020-01-02", 1.0), ("A", "2020-01-02", 1.0),
                      ("B", "2020-01-01", 9.0), ("B", "2020-01-02", 1.0), ("B", "2020-01-02", 1.0)]


def test_a_published_target_answers_sql(spark):
    t = fresh(spark)
    t.append_with_ids(new_rows(spark, [1, 2], 1.5), ["station_code", "formatted_date"], "loaded_at")
    t.publish("daily_published")
    rows = spark.sql("SELECT station_code, sum(value) AS total, max(id) AS last FROM daily_published GROUP BY 1 ORDER BY 1").collect()
    assert [tuple(r) for r in rows] == [("A", 3.0, 2), ("B", 3.0, 4)]


@pytest.mark.parametrize("partition", ["date_format(formatted_date, 'yyyy-MM')", "station_code"])
def test_a_published_name_follows_later_loads(spark, partition):
    """Also before the first load, and where a load was written but not committed."""
    t = PartitionedTargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="cirrus-ptarget-"), "t"), SCHEMA, partition)
    t.create_if_absent()
    t.publish("followed")
    total = "SELECT count(*), sum(value), max(id) FROM followed"
    assert tuple(spark.sql(total).first()) == (0, None, None)
    keys = ["station_code", "formatted_date"]
    t.append_with_ids(new_rows(spark, [1, 2], 1.0), keys, "loaded_at")
    assert tuple(spark.newSession().sql(total).first()) == (4, 4.0, 4)
    t.write_partitions(t.numbered(new_rows(spark, [5], 9.0), keys, "loaded_at"))
    assert tuple(spark.sql(total).first()) == (4, 4.0, 4)
    t.merge(new_rows(spark, [2, 3], 2.0), keys, keys, "loaded_at")
    assert tuple(spark.sql(total).first()) == (6, 10.0, 6)
    t.replace(t.read().where("id = 5"))
    assert tuple(spark.sql(total).first()) == (1, 2.0, 5)
    spark.sql("DROP VIEW followed")


def test_null_and_empty_partitions_merge_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cirrus-ptarget-"), "t")
    t = PartitionedTargetTable(spark, path, "station_code string, value double", "station_code", None)
    rows = spark.createDataFrame([(None, 1.0), ("", 2.0), ("a/b=c", 3.0), ("7", 4.0)], t.schema)
    t.merge(rows, ["station_code"])
    t.merge(rows.withColumn("value", F.col("value") * 10), ["station_code"])
    assert {(r[0], r[1]) for r in t.read().collect()} == {(None, 10.0), ("", 20.0), ("a/b=c", 30.0), ("7", 40.0)}
    assert {part for part, _ in t.entries()} == {None, "", "a/b=c", "7"}


def test_tables_of_one_manifest_change_together(spark):
    root = tempfile.mkdtemp(prefix="cirrus-manifest-")
    manifest = Manifest(spark, f"{root}/_manifest")
    a, b = (PartitionedTargetTable(spark, f"{root}/{n}", "id bigint, v string", "v", manifest=manifest) for n in "ab")
    rows = spark.createDataFrame([("x",), ("y",)], "v string")
    first = {t.name: t.appended(t.numbered(rows, ["v"])) for t in (a, b)}
    assert not a.exists() and not manifest.has_run("one")
    manifest.commit(first, "one")
    assert manifest.has_run("one") and not manifest.has_run("two")
    a.append_with_ids(rows, ["v"])
    assert sorted(r["id"] for r in a.read().collect()) == [1, 2, 3, 4] and b.read().count() == 2
