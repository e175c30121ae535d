"""Places on the globe that lie near each other."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Radius of the sphere that distances are measured on.
EARTH_KM = 6371.0

#: Edge of the cubes in which values are compared, in multiples of the distance asked for.
CUBE = 4
#: Parts of a cube by what rows must have in common, such as their day; a part goes to Python as one group.
PARTS = 256
#: Distances that a task holds at a time.
BLOCK = 2**18


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half_lat, half_lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    chord = half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_lon * half_lon
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def pairs_within(
    places: DataFrame, owner: str, km: float, median_of: str | None = None, on: Sequence[str] = ()
) -> DataFrame:
    """Pairs of places of different owners at most ``km`` apart, in both directions.

    With ``median_of`` the pairs of places that are equal in the columns ``on`` are summed up
    where they are found: each place comes once, with the number of its pairs in ``near`` and
    the median of that column over the other places in ``near_median``, null without any.

    ``places`` has the columns ``owner``, latitude and longitude; the other place's columns
    start with ``other_``. Space is cut into cubes with edges of ``km``: places that near lie
    in the same or in touching cubes, at the poles and the date line too, so only those meet.
    """
    if median_of is not None:
        return _pair_medians(places, owner, km, median_of, on)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.withColumns({axis: F.floor(at * EARTH_KM / km) for axis, at in axes.items()})
    others = cubes.withColumnsRenamed({c: f"other_{c}" for c in (owner, "latitude", "longitude")})
    for axis in axes:
        cubes = cubes.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    apart = distance_km(*[F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude")])
    near = cubes.join(others, list(axes)).where((F.col(owner) != F.col(f"other_{owner}")) & (apart <= km))
    return near.drop(*axes)


def _medians_near(owner: str, km: float, value: str, on: list[str], keep: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the rows of one cube: how many of the rows in and around it are near, and their median."""
    chord = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows.groupby(on, dropna=False).ngroup().to_numpy() if on else np.zeros(len(rows), "int64")
        order = np.lexsort((rows[value].to_numpy(), same))
        rows, same = rows.iloc[order], same[order]
        at, owners, values = rows[["_x", "_y", "_z"]].to_numpy(), pd.factorize(rows[owner])[0], rows[value].to_numpy()
        own, counts, medians = rows["_own"].to_numpy(), np.zeros(len(rows), "int64"), np.full(len(rows), np.nan)
        edges = np.flatnonzero(np.diff(same, prepend=-1, append=len(rows)))
        for begin, end in zip(edges[:-1], edges[1:]):
            mine, size = begin + np.flatnonzero(own[begin:end]), end - begin
            step = max(1, BLOCK // size)
            for block in (mine[i : i + step] for i in range(0, len(mine), step)):
                apart = sum((at[block, axis, None] - at[None, begin:end, axis]) ** 2 for axis in range(3))
                near = (apart <= chord**2) & (owners[block, None] != owners[None, begin:end])
                counts[block] = n = near.sum(axis=1)
                others = begin + np.flatnonzero(near) % size  # of each row in turn, by value
                some = n > 0
                first, n = (n.cumsum() - n)[some], n[some]
                medians[block[some]] = 0.5 * values[others[first + (n - 1) // 2]] + 0.5 * values[others[first + n // 2]]
        return rows[keep].assign(near=counts, near_median=medians)[own]

    return compare


def _pair_medians(rows: DataFrame, owner: str, km: float, value: str, on: Sequence[str]) -> DataFrame:
    """The pairs of each row summed up; ``value`` is never null.

    Each row travels to its own cube and to those that it is within ``km`` of, so what is
    shuffled grows with the rows, not with their pairs.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    keep, edge = [*dict.fromkeys([owner, *on, value])], CUBE * km
    placed = rows.select(*keep, *[(at * EARTH_KM).alias(axis) for axis, at in axes.items()])
    own = F.lit(True)
    for axis in axes:
        reach = [F.floor((F.col(axis) + by) / edge) for by in (-km, km)]
        placed = placed.withColumn(f"_cube{axis}", F.explode(F.sequence(*reach)))
        own = own & (F.col(f"_cube{axis}") == F.floor(F.col(axis) / edge))
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), "near bigint, near_median double"])
    part = F.pmod(F.xxhash64(*on), F.lit(PARTS)) if on else F.lit(0)
    dealt = placed.withColumns({"_own": own, "_part": part}).groupBy("_part", *[f"_cube{axis}" for axis in axes])
    found = dealt.applyInPandas(_medians_near(owner, km, value, list(on), keep), schema)
    return found.withColumn("near_median", F.when(F.col("near") > 0, F.col("near_median")))
