"""Continuous jobs over arriving readings and archives.

Every job runs from a checkpoint folder, so a stopped query restarts where its last
committed micro-batch ended.  Landing jobs use Spark's file sink, whose metadata log
makes each batch's files visible exactly once.  Aggregating jobs keep their groups in
streaming state and emit, in update mode, only the groups a batch changed; the sink
appends them as a version named by the batch id (a replayed batch is recognised and
skipped), and readers take each group's row from the latest batch, so a trigger writes
what it changed rather than the whole result.
Repeated deliveries of a source record are dropped in streaming state keyed by obs_id,
which is spread over the shuffle partitions by hash and kept on disk, as it grows with all
the readings ever seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.text import nan_to_null, null_token, station_key
from cirrus.functions.timestamps import parse_utc
from cirrus.operators.summaries import first_value
from cirrus.schema import DAILY_MEANS, MEASURES, MONTHLY_MEANS
from cirrus.sinks.versions import VersionedFolder
from cirrus.sources.archives import arriving_lines, typed_readings


def typed_observations(stream: DataFrame) -> DataFrame:
    """Landed form of a raw reading: station key, UTC time, null text and NaN as nulls."""
    return stream.select(
        "obs_id",
        station_key("station_code").alias("station_code"),
        parse_utc("formatted_date").alias("observed_at"),
        null_token("precip_type").alias("precip_type"),
        *[nan_to_null(m).alias(m) for m in MEASURES[:4]],
        nan_to_null("wind_bearing_deg").alias("wind_bearing_deg"),
        *[nan_to_null(m).alias(m) for m in MEASURES[4:]],
        "received_at",
    )


def once_per_record(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of each obs_id however late the copies come."""
    return stream.dropDuplicates(["obs_id"])


class UpdateSink:
    """``foreachBatch`` sink that appends each batch's updated groups as a new version.

    Rows carry their batch id in ``_batch``; a batch id already committed (a replay
    after a restart) is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = VersionedFolder(spark, folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        token = f"{batch_id:012x}"
        if self.folder.has_token(token):
            return
        self.folder.write(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), "delta", token)


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame | None:
    """The current result of an :class:`UpdateSink` folder: each key's latest row."""
    df = VersionedFolder(spark, folder).read()
    if df is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


#: Partitions of the state on a small machine, so that more cores can share it later.
LEAST_PARTITIONS = 8

#: State lives on disk. A batch saves its changes only, and keys are not counted, as that
#: would look up each one before it is written.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Start the query with its state on disk and run it until the available input is done.

    Each batch opens and commits every partition of the state, however little is in it, so
    there is one per core, or fewer if the session asks for fewer. A query that starts
    again keeps the number it began with.
    """
    spark = SparkSession.active()
    shuffled = "spark.sql.shuffle.partitions"
    partitions = min(int(spark.conf.get(shuffled)), max(spark.sparkContext.defaultParallelism, LEAST_PARTITIONS))
    settings = {**STATE_STORE, shuffled: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return query


def land_observations(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Land typed readings once per obs_id, appending to the Parquet folder ``sink``."""
    landed = typed_observations(once_per_record(stream))
    return _run(landed.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def _aggregate_to_versions(result: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    spark = result.sparkSession
    return _run(result.writeStream.outputMode("update").foreachBatch(UpdateSink(spark, sink)), checkpoint)


def _timed_records(stream: DataFrame) -> DataFrame:
    return typed_observations(once_per_record(stream)).where(F.col("observed_at").isNotNull())


def daily_means_stream(stream: DataFrame) -> DataFrame:
    """Per station and UTC day: readings and means of stored values, one row per record."""
    return _timed_records(stream).groupBy("station_code", F.to_date("observed_at").alias("formatted_date")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(f"avg_{c}") for c in DAILY_MEANS]
    )


def daily_first_stream(stream: DataFrame) -> DataFrame:
    """Per station and UTC day: each column's earliest non-missing value so far."""
    return _timed_records(stream).groupBy("station_code", F.to_date("observed_at").alias("formatted_date")).agg(
        *[first_value(c, "observed_at", ["obs_id"]).alias(c) for c in ("precip_type", *MEASURES)]
    )


def monthly_means_stream(stream: DataFrame) -> DataFrame:
    """Per station and UTC month: readings, five means and the modal precipitation type."""
    t = _timed_records(stream)
    return t.groupBy("station_code", F.year("observed_at").alias("year"), F.month("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(c).alias(f"avg_{c}") for c in MONTHLY_MEANS],
        F.mode("precip_type", deterministic=True).alias("mode_precip_type"),
    )


def range_alerts_stream(stream: DataFrame) -> DataFrame:
    """One alert per record and broken range: temperature outside [-80, 80], humidity
    outside [0, 1].

    Only records with an alert are remembered, so the state does not grow with all readings.
    """
    reasons = F.array_compact(
        F.array(
            F.when((F.col("temperature_c") < -80.0) | (F.col("temperature_c") > 80.0), F.lit("temperature_range")),
            F.when((F.col("humidity") < 0.0) | (F.col("humidity") > 1.0), F.lit("humidity_range")),
        )
    )
    broken = typed_observations(stream).withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return once_per_record(broken).select("obs_id", "station_code", "observed_at", F.explode("reasons").alias("reason"))


def maintain(
    build: Callable[[DataFrame], DataFrame], stream: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Run an aggregating stream job until the available input is processed."""
    return _aggregate_to_versions(build(stream), sink, checkpoint)


def land_alerts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit range alerts as readings arrive, appending to the Parquet folder ``sink``."""
    alerts = range_alerts_stream(stream)
    return _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def land_archives(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Unpack arriving archives and append their typed readings to ``sink``."""
    lines = arriving_lines(stream)
    readings = typed_readings(lines)
    return _run(readings.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
