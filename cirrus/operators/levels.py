"""One series from many stations that cover different months.

Each monthly value is modelled as a station level plus a month level, fitted by least
squares. Taking the station levels out of the equations leaves one equation per month: its
size is set by the calendar, not by the stations. Spark sums the equations over all stations,
and one task solves them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = "series string, year int, month int, stations bigint, temperature_c double"


def _equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's share of the month equations; a row holds one station's months and values."""
    for batch in batches:
        sizes = batch["months"].str.len().to_numpy()
        if not len(sizes):
            continue
        months, column = np.unique(np.concatenate(batch["months"].to_list()), return_inverse=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        weights = np.zeros((len(sizes), len(months)))
        weights[row, column] = 1 / np.sqrt(sizes[row])
        shared = weights.T @ weights
        first, second = np.nonzero(shared)
        yield pd.DataFrame({"a": months[first], "b": months[second], "shared": shared[first, second]})


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest month linked with each of ``n`` months."""
    group = np.arange(n)
    while True:
        before = group.copy()
        np.minimum.at(group, a, group[b])
        group = group[group]
        if (group == before).all():
            return group


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    own = equations[equations["stations"].notna()].sort_values("a")
    months, n = own["a"].to_numpy(), len(own)
    pairs = equations[equations["stations"].isna()]
    a, b = np.searchsorted(months, pairs["a"]), np.searchsorted(months, pairs["b"])
    stations, total, excess = (own[c].to_numpy(float) for c in ("stations", "total", "excess"))
    group, out = _groups(a, b, n), []
    for head in np.unique(group):
        inside = np.flatnonzero(group == head)
        place = np.full(n, -1)
        place[inside] = np.arange(len(inside))
        here = group[a] == head
        matrix = np.diag(stations[inside])
        np.subtract.at(matrix, (place[a[here]], place[b[here]]), pairs["shared"].to_numpy()[here])
        # Levels are free up to a constant; adding one to every entry settles it without changing their differences.
        level = np.linalg.solve(matrix + 1, excess[inside])
        rows = stations[inside]
        level += (total[inside].sum() - (level * rows).sum()) / rows.sum()
        out.append(pd.DataFrame({
            "series": own["first_station"].iloc[inside].min(), "year": months[inside] // 12, "month": months[inside] % 12 + 1,
            "stations": rows.astype("int64"), "temperature_c": np.round(level, 3),
        }))
    return pd.concat(out)


def month_levels(monthly: DataFrame) -> DataFrame:
    """The common course of monthly temperatures, as if every station had reported every month.

    ``monthly`` has one row per station and month: station_code, year, month, temperature_c
    (not null). Stations linked by shared months, directly or through others, form a series,
    named by its smallest station code and fitted by itself. Returns a row per month with the
    number of its stations and its level plus the mean station level.
    """
    rows = monthly.select("station_code", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "temperature_c")
    usual = rows.groupBy("station_code").agg(F.avg("temperature_c").alias("usual"), F.collect_list("at").alias("months"))
    shared = usual.select("months").mapInPandas(_equations, "a int, b int, shared double")
    shared = shared.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    own = rows.join(usual.drop("months"), "station_code").groupBy(F.col("at").alias("a")).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("temperature_c").alias("total"),
        F.sum(F.col("temperature_c") - F.col("usual")).alias("excess"),
        F.min("station_code").alias("first_station"),
    )
    equations = shared.unionByName(own, allowMissingColumns=True)
    return equations.groupBy().applyInPandas(_solve, LEVELS)
