"""Physical plans: shuffles per summary, no Python in the cleaning path, pushed limits,
and the size check in front of broadcasts."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cirrus.operators import weather
from cirrus.operators.joins import broadcast_limit, join_small, measured_bytes
from cirrus.operators.ordering import top_k
from cirrus.sources.tables import read_table

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def staged_cleaned(spark, data_root):
    path = os.path.join(tempfile.mkdtemp(prefix="cirrus-plan-"), "cleaned")
    weather.clean_readings(read_table(spark, os.path.join(data_root, "sf0.001"), "observations")).write.parquet(path)
    return spark.read.parquet(path)


def test_each_summary_adds_one_shuffle(spark, data_root):
    cleaned = staged_cleaned(spark, data_root)
    for df in (weather.daily_table(cleaned), weather.monthly_table(cleaned)):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            assert plan_of(df).count("Exchange hashpartitioning") == 1
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_python_in_cleaning_and_summaries(spark, data_root):
    obs = read_table(spark, os.path.join(data_root, "sf0.001"), "observations")
    cleaned = weather.clean_readings(obs)
    for df in (cleaned, weather.daily_table(cleaned), weather.monthly_table(cleaned)):
        assert not PYTHON_NODES.search(plan_of(df))


def test_scan_reads_only_needed_columns(spark, data_root):
    obs = read_table(spark, os.path.join(data_root, "sf0.001"), "observations")
    df = weather.keyed_readings(obs).groupBy("station_code").agg(F.avg("humidity"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(df))
    assert schemas
    for s in schemas:
        assert "daily_summary" not in s and "source_file" not in s and "temperature_c" not in s


def test_top_k_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("t"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(top_k(df, ["g"], [F.col("t")], 5))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One limit runs after the shuffle and a partial one on each map partition before it.
    assert plan.count("WindowGroupLimit") == 2


def test_small_side_broadcast_only_under_the_limit(spark):
    big = spark.range(5000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    small = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    fast = join_small(big, small, ["k"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        slow = join_small(big, small, ["k"], max_bytes=0)
        assert "BroadcastHashJoin" not in plan_of(slow)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan_of(fast)
    assert sorted(fast.collect()) == sorted(slow.collect())


@pytest.mark.parametrize(("setting", "limit"), [("-1", -1), ("10MB", 10 << 20), ("1m", 1 << 20), ("64k", 64 << 10), ("5000b", 5000), ("77", 77)])
def test_broadcast_limit_is_read_as_spark_reads_it(spark, setting, limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    try:
        assert broadcast_limit(spark.range(1)) == limit
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_arrays_count_with_their_length(spark):
    rows = spark.range(10).select("id", F.sequence(F.lit(1000), F.lit(1999)).alias("a"))
    assert measured_bytes(rows) > 10 * 1000 * 4
    assert measured_bytes(rows.limit(0)) == 0


def test_a_hot_key_is_dealt_anew_after_the_join(spark):
    big = spark.range(3000).select(F.when(F.col("id") % 50 == 0, 2).otherwise(1).alias("k"), (F.col("id") % 9).alias("day"), F.col("id").alias("v"))
    small = spark.createDataFrame([(1, 5), (2, 6)], "k int, w int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_small(big, small, ["k"])
        plan = plan_of(joined.groupBy("k", "day").agg(F.sum("w")))
        tasks = joined.groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert re.search(r"hashpartitioning\(k#\d+, day#\d+L?, ", plan) and "Broadcast" not in plan
    assert tasks > 4


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from cirrus.plans import readings, summaries
    from tests.compare import spark_rows

    data_dir = os.path.join(data_root, "sf0.001")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append([
                spark_rows(summaries.daily_weather(spark, data_dir)),
                spark_rows(summaries.monthly_weather_label(spark, data_dir)),
                spark_rows(readings.readings_in_time_order(spark, data_dir)),
            ])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
