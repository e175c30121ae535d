"""Alerts for stations that stop sending.

A station is silent when more than a day passes between two signs of life. What other
stations send shows how late it is, so an alert is raised while the station is still silent
and closed when it sends again. Each micro-batch commits its alerts together with the last
sign of life of every station as one version, so a batch that runs again after a stop adds
nothing twice. Batches must follow the order of arrival; within one the order is free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.text import station_key
from cirrus.sinks.versions import VersionedFolder

#: ``alert`` rows are silences, ``last`` rows each station's last sign of life, the ``clock``
#: row the latest arrival of all, both in silent_since.
ROWS = "kind string, station_code string, silent_since timestamp_ntz, resumed_at timestamp_ntz"


class SilenceWatch:
    """``foreachBatch`` sink that raises and closes the alerts of the stations it knows."""

    def __init__(self, spark: SparkSession, stations: DataFrame, folder: str, hours: int = 24):
        self.spark = spark
        self.known = stations.select(station_key("station_code").alias("station_code")).distinct()
        self.folder = VersionedFolder(spark, folder)
        self.allowed = F.expr(f"INTERVAL '{hours}' HOUR")

    def _state(self) -> DataFrame:
        versions = self.folder.current()
        if not versions:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).parquet(versions[-1].path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        token = f"{batch_id:012x}"
        if self.folder.has_token(token):
            return
        state = self._state()
        clock = state.where("kind = 'clock'").select(F.max("silent_since").cast("string")).first()[0]
        # No silence fits into one date, so each date's first and last sign of life are enough.
        arrived = batch.where(F.col("received_at").isNotNull())
        signs = arrived.groupBy(station_key("station_code").alias("station_code"), F.to_date("received_at")).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.lit(None).cast("timestamp_ntz").alias("before")
        )
        newest = arrived.select(F.max("received_at").cast("string")).first()[0]
        if newest is None:
            return
        before, now = F.lit(clock).cast("timestamp_ntz"), F.lit(max(newest, clock or newest)).cast("timestamp_ntz")
        last = F.col("silent_since")
        kept = state.where("kind = 'last'").select("station_code", last.alias("first"), last.alias("last"), last.alias("before"))
        seen = signs.select(*kept.columns).join(self.known, "station_code", "left_semi").unionByName(kept)

        in_order = Window.partitionBy("station_code").orderBy("first", "last")
        closed = seen.select("station_code", F.lag("last").over(in_order).alias("silent_since"), F.col("first").alias("resumed_at"))
        closed = closed.where(F.col("resumed_at") > last + self.allowed)
        lasts = seen.groupBy("station_code").agg(F.max("last").alias("silent_since"), F.max("before").alias("before"))
        raised = F.coalesce((F.col("before") == last) & (before > last + self.allowed), F.lit(False))
        silent = lasts.where((now > last + self.allowed) & ~raised)

        never = F.lit(None).cast("timestamp_ntz").alias("resumed_at")
        parts = [
            closed.select(F.lit("alert").alias("kind"), "*"),
            silent.select(F.lit("alert").alias("kind"), "station_code", "silent_since", never),
            lasts.select(F.lit("last").alias("kind"), "station_code", "silent_since", never),
            self.spark.range(1).select(F.lit("clock").alias("kind"), F.lit(None).cast("string").alias("station_code"), now.alias("silent_since"), never),
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        self.folder.write(rows, "delta", token)


def watch_silences(stream: DataFrame, stations: DataFrame, folder: str, checkpoint: str, hours: int = 24) -> StreamingQuery:
    """Watch ``stream`` for silences of ``stations`` until its available input is done."""
    query = (
        stream.select("station_code", "received_at")
        .writeStream.foreachBatch(SilenceWatch(stream.sparkSession, stations, folder, hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def silences(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence so far: station_code, silent_since and resumed_at, null while it lasts."""
    rows = VersionedFolder(spark, folder).read(ROWS)
    if rows is None:
        rows = spark.createDataFrame([], ROWS)
    return rows.where("kind = 'alert'").groupBy("station_code", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
