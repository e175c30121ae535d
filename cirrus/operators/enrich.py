"""Attaching the station registration in force on a day (an as-of join).

Registrations are few per station, so the join is an equi-join on the station key
followed by a pick among that station's registrations: the latest ``valid_from`` not
after the day's start (ties to the larger id), else the earliest one.  The candidate
set per daily row is the station's registrations only, bounded by how often a station
is re-registered, not by the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.text import station_key
from cirrus.operators.joins import join_small


def registration_as_of(
    daily: DataFrame,
    stations: DataFrame,
    day: str = "formatted_date",
    attributes: Sequence[str] = ("station_id", "station_name", "latitude", "longitude", "elevation_m"),
) -> DataFrame:
    """``daily`` with the attributes of the registration in force at 00:00 UTC of ``day``.

    A daily row whose code matches no registration keeps its values and gets nulls.
    """
    regs = stations.select(
        station_key("station_code").alias("station_code"),
        F.col("valid_from").cast("timestamp_ntz").alias("_valid_from"),
        *attributes,
    )
    regs = regs.groupBy("station_code").agg(
        F.sort_array(F.collect_list(F.struct("_valid_from", "station_id", *[a for a in attributes if a != "station_id"])))
        .alias("_regs")
    )
    joined = join_small(daily, regs, ["station_code"], "left")
    start = F.col(day).cast("timestamp_ntz")
    in_force = F.filter("_regs", lambda r: r["_valid_from"] <= start)
    pick = F.when(F.size(in_force) > 0, F.element_at(in_force, -1)).otherwise(F.element_at("_regs", 1))
    out = joined.withColumn("_reg", pick)
    return out.select(*daily.columns, *[F.col(f"_reg.{a}").alias(a) for a in attributes])
