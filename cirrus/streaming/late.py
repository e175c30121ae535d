"""Daily means that close after a lateness allowance, with late readings diverted.

Each station keeps its own event-time watermark: the latest reading time received so far
minus the allowance.  A day closes, and its row is emitted once, when its end is at or before
the watermark.  Readings are judged in the order in which they were received, also within a
micro-batch: one whose day was closed by earlier ones is late and goes to the late-data
table, the others join their open day.  So the result doesn't depend on how the stream is cut
into batches, as long as readings received at the same instant come together.  The state of a
station is its open days only, so it stays bounded however long the stream runs.  Repeated
deliveries of a record are counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cirrus.sinks.versions import VersionedFolder
from cirrus.streaming.jobs import typed_observations

OUTPUT_SCHEMA = (
    "kind string, station_code string, formatted_date date, readings bigint, avg_temperature_c double, "
    "avg_humidity double, avg_wind_speed_kmh double, obs_id bigint, observed_at timestamp_ntz, "
    "received_at timestamp_ntz"
)
STATE_SCHEMA = (
    "max_us bigint, days array<struct<day: date, ids: array<bigint>, n: bigint, "
    "st: double, ct: bigint, sh: double, ch: bigint, sw: double, cw: bigint>>"
)
_DAY_FIELDS = ("day", "ids", "n", "st", "ct", "sh", "ch", "sw", "cw")
_DAY_US = 86_400_000_000


def _late(pdf: pd.DataFrame, us: np.ndarray, newest: int | None, allowance_us: int) -> np.ndarray:
    """Which readings, ordered by ``received_at``, fall into a day that earlier ones had closed."""
    received = pdf["received_at"].to_numpy()
    first = np.searchsorted(received, received)  # the first reading received at the same instant
    lowest = np.iinfo(np.int64).min // 2
    latest = np.maximum.accumulate(np.concatenate(([lowest if newest is None else newest], us)))
    return (us // _DAY_US + 1) * _DAY_US <= latest[first] - allowance_us


def _close_days(allowance_us: int):
    """State function: split late readings off, fold the rest into open days, close days."""
    columns = [f.split()[0] for f in OUTPUT_SCHEMA.split(", ")]

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        station = key[0]
        newest, days = state.get if state.exists else (None, [])
        open_days = {d[0]: dict(zip(_DAY_FIELDS, d)) for d in (days or [])}
        pdf = pd.concat(list(batches)).drop_duplicates("obs_id").sort_values("received_at", kind="stable")
        us = pdf["observed_at"].astype("datetime64[us]").astype("int64").to_numpy()
        closed = _late(pdf, us, newest, allowance_us)
        late, fresh = pdf[closed], pdf[~closed]
        if len(late):
            rows = zip(late["obs_id"], late["observed_at"], late["received_at"])
            yield pd.DataFrame([("late", station, *[None] * 5, int(i), t, r) for i, t, r in rows], columns=columns)
        newest = int(us.max()) if newest is None else max(newest, int(us.max()))
        for day, grp in fresh.groupby(pd.to_datetime(fresh["observed_at"]).dt.date):
            acc = open_days.setdefault(day, {"day": day, "ids": [], "n": 0, "st": 0.0, "ct": 0, "sh": 0.0,
                                             "ch": 0, "sw": 0.0, "cw": 0})
            grp = grp[~grp["obs_id"].isin(set(acc["ids"]))]
            acc["ids"] = list(acc["ids"]) + [int(i) for i in grp["obs_id"]]
            acc["n"] += len(grp)
            for col, s_, c_ in (("temperature_c", "st", "ct"), ("humidity", "sh", "ch"), ("wind_speed_kmh", "sw", "cw")):
                vals = grp[col].dropna()
                acc[s_] += float(vals.sum())
                acc[c_] += int(len(vals))
        out = []
        limit = newest - allowance_us
        for day in sorted(open_days):
            end_us = int(pd.Timestamp(day).value // 1000) + _DAY_US
            if end_us <= limit:
                a = open_days.pop(day)
                mean = [a[s_] / a[c_] if a[c_] else None for s_, c_ in (("st", "ct"), ("sh", "ch"), ("sw", "cw"))]
                out.append(("daily", station, day, a["n"], *mean, None, None, None))
        state.update((newest, [tuple(d[f] for f in _DAY_FIELDS) for d in open_days.values()]))
        yield pd.DataFrame(out, columns=columns)

    return step


class SplitSink:
    """``foreachBatch`` sink: closed days and late readings to their own folders."""

    def __init__(self, spark: SparkSession, daily: str, late: str):
        self.daily = VersionedFolder(spark, daily)
        self.late = VersionedFolder(spark, late)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        token = f"{batch_id:012x}"
        batch = batch.cache()
        if not self.daily.has_token(token):
            self.daily.write(
                batch.where("kind = 'daily'").select(
                    "station_code", "formatted_date", "readings", "avg_temperature_c", "avg_humidity",
                    "avg_wind_speed_kmh",
                ),
                "delta",
                token,
            )
        if not self.late.has_token(token):
            self.late.write(
                batch.where("kind = 'late'").select("obs_id", "station_code", "observed_at", "received_at"),
                "delta",
                token,
            )
        batch.unpersist()


def late_data_daily_means(
    stream: DataFrame, daily: str, late: str, checkpoint: str, allowance_hours: int = 48
) -> StreamingQuery:
    """Run the closing daily means over ``stream`` until its available input is done."""
    timed = typed_observations(stream).where(F.col("observed_at").isNotNull())
    result = timed.groupBy("station_code").applyInPandasWithState(
        _close_days(allowance_hours * 3_600_000_000),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    query = (
        result.writeStream.outputMode("append")
        .foreachBatch(SplitSink(stream.sparkSession, daily, late))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
