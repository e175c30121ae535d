"""Exact medians and modes against pandas; approximate medians within their rank bound."""

import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from cirrus.functions.text import station_key
from cirrus.operators import stats
from cirrus.operators.stats import approx_medians, exact_medians, modes
from cirrus.schema import MEASURES
from cirrus.sources.tables import read_table


@pytest.fixture(scope="module")
def keyed(spark, data_root):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    return obs.withColumn("station_code", station_key("station_code"))


def test_exact_medians_match_numpy(keyed):
    got = {r["station_code"]: r for r in exact_medians(keyed, MEASURES, ["station_code"]).collect()}
    pdf = keyed.select("station_code", *MEASURES).toPandas()
    for code, grp in pdf.groupby("station_code"):
        for m in MEASURES:
            vals = grp[m].dropna().to_numpy()
            want = None if len(vals) == 0 else float(np.median(vals))
            assert got[code][m] == pytest.approx(want, rel=0, abs=1e-12) if want is not None else got[code][m] is None


def test_modes_prefer_smallest_on_ties(spark):
    df = spark.createDataFrame([("a", "snow"), ("a", "rain"), ("b", None), ("c", "Rain"), ("c", "rain")], "k string, v string")
    got = {r["k"]: (r["v"], r["mode_count"]) for r in modes(df, "v", ["k"]).collect()}
    assert got == {"a": ("rain", 1), "b": (None, 0), "c": ("Rain", 1)}


def test_modes_are_taken_without_medians(spark):
    df = spark.createDataFrame([("a", "snow"), ("a", "snow"), ("b", "rain"), ("b", None)], "k string, v string")
    assert [tuple(r) for r in stats.medians_and_modes(df, (), ["v"]).collect()] == [("snow",)]
    assert {tuple(r) for r in stats.medians_and_modes(df, (), ["v"], ["k"]).collect()} == {("a", "snow"), ("b", "rain")}


def test_approx_medians_rank_bound(keyed):
    got = {r["station_code"]: r for r in approx_medians(keyed, MEASURES, ["station_code"]).collect()}
    pdf = keyed.select("station_code", *MEASURES).toPandas()
    for code, grp in pdf.groupby("station_code"):
        for m in MEASURES:
            vals = grp[m].dropna().to_numpy()
            v = got[code][m]
            if len(vals) == 0:
                assert v is None
                continue
            assert v in set(vals.tolist())
            assert (vals < v).sum() <= 0.51 * len(vals) and (vals > v).sum() <= 0.51 * len(vals)


@pytest.mark.parametrize("spread", [(0.45, 0.55), (0.1, 0.2)])
def test_large_groups_are_bracketed(spark, monkeypatch, spread):
    """Also where the sample misleads: the second spread never encloses the middle."""
    monkeypatch.setattr(stats, "BRACKET", spread)
    monkeypatch.setattr(stats, "BRACKET_FROM", 500)
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 30 > 0, "cold").alias("k"),
        F.when(F.col("id") % 7 > 0, F.round(F.randn(5) * 50, 1)).alias("v"),
        F.when(F.col("id") % 11 == 0, float("nan")).otherwise(F.floor(F.rand(6) * 3).cast("double")).alias("few"),
        F.element_at(F.array(F.lit("b"), F.lit("a")), (F.col("id") % 2 + 1).cast("int")).alias("text"),
    ).persist()
    got = {r["k"]: r for r in stats.medians_and_modes(rows, ["v", "few"], ["text"], ["k"]).collect()}
    whole = stats.medians_and_modes(rows, ["v", "few"]).first()
    given = rows.na.fill("none", ["k"]).toPandas()
    assert set(got) == {"hot", "cold", None}
    for key, group in [*given.groupby("k"), ("all", given)]:
        row = whole if key == "all" else got[None if key == "none" else key]
        assert (row["v"], row["few"]) == (pytest.approx(group["v"].median()), group["few"].median())
    assert got["hot"]["text"] == "a"
