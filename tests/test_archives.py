"""Zip archive scan: members, line numbers, tokens, short and long lines, bad archives.

The archives are built in the test; their readings are made up.
"""

import io
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cirrus.schema import CSV_HEADER
from cirrus.sources.archives import archive_lines, archive_members, ingest_archives, line_problems

HEADER = ",".join(CSV_HEADER)


def member_text(lines, crlf=False, bom=False):
    end = "\r\n" if crlf else "\n"
    text = end.join([HEADER, *lines]) + end + end
    return ("﻿" if bom else "") + text


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def archives_df(spark):
    a = make_zip({
        "WS0000001/2020-01.csv": member_text([
            "2020-01-01 00:00:00.000 +0100,Rain,rain,1.5,0.5,0.5,5.4,90,10,1000,plain",
            '2020-01-01 01:00:00.000 +0100,"Rain, light",NA,null,N/A,#N/A,nan,,<NA>,None,"quoted ""x"""',
            "",
            "2020-01-01 02:00:00.000 +0100,Rain,snow,2.0",
            "junk,Rain,rain,1,1,1,1,1,1,1,x,extra",
        ], crlf=True, bom=True),
        "README.txt": "not a reading\n",
    })
    b = make_zip({"ws0000002/2020-02.csv": member_text(["2020-02-01 00:00:00.000 -0200,Fog,snow,-1,-2,1,0,0,1,990,x"])})
    return spark.createDataFrame(
        [("a.zip", a), ("b.zip", b)], "archive_name string, content binary"
    ).selectExpr("archive_name", "current_timestamp() AS landed_at", "content")


def test_members(spark):
    got = {(r["archive_name"], r["member"]): r for r in archive_members(archives_df(spark)).collect()}
    assert got[("a.zip", "WS0000001/2020-01.csv")]["data_lines"] == 4
    assert got[("a.zip", "README.txt")]["is_csv"] is False
    assert got[("a.zip", "README.txt")]["data_lines"] is None
    assert got[("b.zip", "ws0000002/2020-02.csv")]["data_lines"] == 1


def test_ingest_values(spark):
    rows = {(r["member"], r["line"]): r for r in ingest_archives(archives_df(spark)).collect()}
    assert sorted(k[1] for k in rows if k[0].startswith("WS0000001")) == [2, 3, 5, 6]
    first = rows[("WS0000001/2020-01.csv", 2)]
    assert first["station_code"] == "WS0000001" and first["temperature_c"] == 1.5
    assert str(first["observed_at"]) == "2019-12-31 23:00:00"
    tokens = rows[("WS0000001/2020-01.csv", 3)]
    assert tokens["summary"] == "Rain, light" and tokens["daily_summary"] == 'quoted "x"'
    assert all(tokens[c] is None for c in ("precip_type", "temperature_c", "apparent_temperature_c", "humidity",
                                           "wind_speed_kmh", "wind_bearing_deg", "visibility_km", "pressure_millibars"))
    short = rows[("WS0000001/2020-01.csv", 5)]
    assert short["apparent_temperature_c"] is None and short["temperature_c"] == 2.0
    assert rows[("ws0000002/2020-02.csv", 2)]["station_code"] == "ws0000002"


def test_line_problems(spark):
    got = sorted((r["line"], r["reason"]) for r in line_problems(archive_lines(archives_df(spark))).collect())
    assert got == [(5, "short_line"), (6, "long_line"), (6, "no_time")]


def test_matches_pandas_reader(spark):
    df = archives_df(spark)
    ours = ingest_archives(df).where("member like 'WS0000001%'").orderBy("line").toPandas()
    content = df.where("archive_name = 'a.zip'").first()["content"]
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        ref = pd.read_csv(io.BytesIO(zf.read("WS0000001/2020-01.csv")), encoding="utf-8-sig", on_bad_lines="skip")
    assert list(ours["temperature_c"].iloc[:2].fillna(-999)) == list(ref["Temperature (C)"].iloc[:2].fillna(-999))


def test_unreadable_archive_fails(spark):
    bad = spark.createDataFrame([("x.zip", b"not a zip")], "archive_name string, content binary")
    with pytest.raises(Exception, match="cannot open archive"):
        archive_members(bad).collect()


def test_members_of_one_archive_are_unpacked_by_several_tasks(spark):
    line = "2020-01-01 00:00:00.000 +0000,Clear,rain,5,4,0.5,3,90,10,1010,x"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for month in range(1, 13):
            method = zipfile.ZIP_DEFLATED if month % 2 else zipfile.ZIP_STORED
            zf.writestr(f"WS0000001/2020-{month:02}.csv", member_text([line] * month), compress_type=method)
    one = spark.createDataFrame([("year.zip", buf.getvalue())], "archive_name string, content binary")
    lines = archive_lines(one).select("member", F.spark_partition_id().alias("task")).collect()
    assert sorted(Counter(r["member"] for r in lines).values()) == list(range(1, 13))
    assert len({r["task"] for r in lines}) > 1


def test_damaged_member_fails(spark):
    content = bytearray(make_zip({"WS0000001/2020-01.csv": member_text(["damaged on purpose for this test"])}))
    content[content.index(b"damaged")] ^= 1
    bad = spark.createDataFrame([("x.zip", bytes(content))], "archive_name string, content binary")
    with pytest.raises(Exception, match="Bad CRC"):
        archive_lines(bad).collect()


def test_zip_folder_reader(spark, tmp_path):
    from cirrus.sources.archives import archive_files

    (tmp_path / "one.zip").write_bytes(make_zip({"WS0000003/2020-03.csv": member_text(
        ["2020-03-01 00:00:00.000 +0000,Clear,rain,5,4,0.5,3,90,10,1010,x"])}))
    rows = ingest_archives(archive_files(spark, str(tmp_path))).collect()
    assert [(r["archive_name"], r["line"], r["temperature_c"]) for r in rows] == [("one.zip", 2, 5.0)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        archive_files(spark, str(tmp_path / "missing")).collect()


def test_an_archive_is_ingested_once(spark, tmp_path):
    from cirrus.plans.archives import LANDED_SCHEMA, ingest_new_archives
    from cirrus.sinks.versions import VersionedFolder

    empty = spark.createDataFrame([("c.zip", make_zip({"README.txt": "no readings\n"}))], "archive_name string, content binary")
    both = archives_df(spark).select("archive_name", "content").unionByName(empty)
    landed = VersionedFolder(spark, str(tmp_path / "landed"))
    ingest_new_archives(spark, both.where("archive_name != 'b.zip'"), landed)
    rows = ingest_new_archives(spark, both, landed)
    assert rows.count() == rows.select("archive_name", "member", "line").distinct().count() == 5
    names = landed.read(LANDED_SCHEMA).where("member is null").select("archive_name").collect()
    assert sorted(r["archive_name"] for r in names) == ["a.zip", "b.zip", "c.zip"]
