"""Untyped CSV reading and the CSV export round trip (rows made up for the test)."""

import datetime as dt
import os
import tempfile

from cirrus.schema import DAILY_SCHEMA
from cirrus.sinks.csv import read_csv, write_csv
from cirrus.sources.csv import infer_types, read_csv_inferred


def test_tokens_and_inferred_types(spark):
    folder = tempfile.mkdtemp(prefix="cirrus-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,when,kind,x\n1,2020-01-01,rain,1.5\n2,n/a,NULL,NaN\n3,,\"snow, wet\",#N/A\n4,x, null ,2\n")
    df = read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "when": "string", "kind": "string", "x": "double"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "2020-01-01", "rain", 1.5), (2, None, None, None), (3, None, "snow, wet", None),
                    (4, "x", " null ", 2.0)]


def test_export_round_trip_and_replace(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cirrus-export-"), "daily")
    cols = DAILY_SCHEMA
    row = ("WS1", dt.date(2020, 1, 1), "snow ", 0.1, 1e-4, 1.0, None, 16.0934, 0.0, "Calm", 1 / 3, 0.5, 2.0)
    df = spark.createDataFrame([row, ("WS2",) + (None,) * 12], cols)
    write_csv(df, folder)
    write_csv(df, folder)
    back = read_csv(spark, folder, cols)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_codes_that_end_in_a_letter_stay_text(spark):
    rows = spark.createDataFrame([("12D", "1.5", "3", "-1e3"), ("7F", None, "4", "inf")], "a string, b string, c string, d string")
    assert infer_types(rows) == {"a": "string", "b": "double", "c": "bigint", "d": "double"}


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n" + "".join(f'{i},"made up, {i}"\n' for i in range(5000)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        df = read_csv_inferred(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 2
        assert sorted(map(tuple, df.collect())) == [(i, f"made up, {i}") for i in range(5000)]
    finally:
        spark.conf.set(size, before)


def test_line_breaks_in_fields_are_kept(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,"a ""word"""\n')
    assert sorted(map(tuple, read_csv_inferred(spark, str(tmp_path)).collect())) == [(1, "two\nlines"), (2, 'a "word"')]
