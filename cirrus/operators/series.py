"""Regular series from readings taken at irregular times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.timestamps import seconds_between


def hourly_series(df: DataFrame, ts: str, measures: Sequence[str], key: str, reach: int = 3, digits: int = 6) -> DataFrame:
    """Per group, one row for every full hour from its first to its last row, as ``observed_hour``.

    Each measure is the value at that instant, else it lies on the line between the nearest
    earlier and later value if they are at most ``reach`` hours apart (less than a day), else
    it is null. ``df`` has one row per group and instant.

    The work is split by group and day. A value reaches no further than ``reach`` hours, so a
    day also gets the readings that near to it, and a group with very many rows is no single
    task.
    """
    around = F.array(*[F.to_date(F.col(ts) + F.expr(f"INTERVAL '{h}' HOUR")) for h in (-reach, 0, reach)])
    readings = df.select(key, ts, *measures, F.explode(F.array_distinct(around)).alias("_day"), F.lit(False).alias("_hour"))
    spans = df.groupBy(key).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    days = spans.withColumn("_day", F.explode(F.sequence(F.to_date("_first"), F.to_date("_last"))))
    hours = days.withColumn("_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    at = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_of_day"))
    hours = hours.withColumn(ts, at).where(F.col(ts).between(F.col("_first"), F.col("_last")))
    hours = hours.select(key, ts, *[F.lit(None).cast("double").alias(m) for m in measures], "_day", F.lit(True).alias("_hour"))

    day = Window.partitionBy(key, "_day").orderBy(ts)
    # Looking back from the day's end, as a frame that reaches to it is read anew for each row.
    back = Window.partitionBy(key, "_day").orderBy(F.desc(ts))
    until, since = (side.rangeBetween(Window.unboundedPreceding, 0) for side in (day, back))
    sides = {}
    for m in measures:
        point = F.when(F.col(m).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(m).alias("v")))
        sides[f"_before_{m}"] = F.last(point, ignorenulls=True).over(until)
        sides[f"_after_{m}"] = F.last(point, ignorenulls=True).over(since)
    known = readings.unionByName(hours).withColumns(sides).where("_hour")

    def value(m: str):
        before, after = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        gap = seconds_between(before["t"], after["t"]).cast("double")
        passed = seconds_between(before["t"], F.col(ts)).cast("double")
        line = before["v"] + (after["v"] - before["v"]) * passed / gap
        return F.round(F.when(before["t"] == F.col(ts), before["v"]).when(gap <= reach * 3600, line), digits).alias(m)

    return known.select(key, F.col(ts).alias("observed_hour"), *[value(m) for m in measures])
