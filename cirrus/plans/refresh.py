"""Keeping the daily and monthly targets up to date with new deliveries.

A day's summary depends on all readings of its station: missing values are filled with the
station's medians and mode, so one late reading can change every earlier day.  Other
stations stay as they are.  A refresh adds the new readings, computes the stations that sent
any from their whole history, and writes only those, all in one commit.

Each refresh writes its stations together as one load, as a folder for each of many thousand
stations would cost more than their rows.  A station's current rows are those of the latest
load that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.text import station_key
from cirrus.operators import weather
from cirrus.operators.joins import join_small, written
from cirrus.plans.jobs import stage
from cirrus.runtime import run_folder
from cirrus.schema import DAILY_SCHEMA, MONTHLY_LABEL_SCHEMA, STANDARD_SCHEMA
from cirrus.sinks.manifest import Folder, Manifest
from cirrus.sinks.targets import PartitionedTargetTable

STATION = "station_code"


class StationTable(PartitionedTargetTable):
    """A target whose loads each hold whole stations; a later load replaces a station's rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, manifest: Manifest):
        super().__init__(spark, path, schema, "'all'", None, manifest)

    def _current(self) -> tuple[DataFrame, DataFrame]:
        """All committed rows with the number of their load, and each station's latest load."""
        rows = self.spark.createDataFrame([], self.schema).withColumn("_load", F.lit(0))
        for number, folder in enumerate(self._folders()):
            rows = rows.unionByName(self.rows_of([folder]).withColumn("_load", F.lit(number)))
        return rows, rows.groupBy(STATION).agg(F.max("_load").alias("_latest"))

    def entries(self) -> list[tuple[str | None, str]]:
        """Each station with the folder that holds its current rows."""
        folders = self._folders()
        return [(r[STATION], folders[r["_latest"]].path) for r in self._current()[1].collect()]

    def read(self) -> DataFrame:
        if len(self._folders()) < 2:
            return super().read()
        rows, latest = self._current()
        current = join_small(rows, latest, [STATION], "inner").where(F.col("_load") == F.col("_latest"))
        return current.select(*self.schema.fieldNames())

    def refreshed(self, rows: DataFrame) -> list[Folder]:
        """The table's folders once ``rows`` replace those of their stations; not yet committed."""
        return self.appended(rows)


class StationHistory:
    """All readings so far and the summaries they give, by station, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.manifest = Manifest(spark, f"{root}/_manifest")
        self.readings = PartitionedTargetTable(spark, f"{root}/readings", STANDARD_SCHEMA, "'all'", None, self.manifest)
        self.daily = StationTable(spark, f"{root}/daily_weather", DAILY_SCHEMA, self.manifest)
        self.monthly = StationTable(spark, f"{root}/monthly_weather", MONTHLY_LABEL_SCHEMA, self.manifest)

    def refresh(self, arrived: DataFrame, run: str | None = None) -> DataFrame:
        """Bring both targets up to date with the readings that ``arrived``; returns their stations.

        The targets then equal a computation over all readings so far. Without new readings, or
        with a ``run`` that was committed before, nothing is written.
        """
        stations = arrived.select(station_key(STATION).alias(STATION)).distinct()
        if arrived.isEmpty() or (run is not None and self.manifest.has_run(run)):
            return stations.limit(0)
        folders = self.readings.appended(arrived.withColumn(STATION, station_key(STATION)))
        stations, _ = written(stations, "refreshed", stations=F.count(F.lit(1)))
        history = self.readings.rows_of(folders).select(*weather.SUMMARISED)
        if len(folders) > 1:
            history = join_small(history, stations, [STATION], "inner")
        cleaned = stage(self.spark, run_folder(self.spark, "refresh"), "cleaned", weather.clean_readings(history))
        self.manifest.commit(
            {
                self.readings.name: folders,
                self.daily.name: self.daily.refreshed(weather.daily_table(cleaned)),
                self.monthly.name: self.monthly.refreshed(weather.monthly_table(cleaned, "label")),
            },
            run,
        )
        return stations


def daily_after_refresh(history: StationHistory, arrived: DataFrame) -> DataFrame:
    """Refresh with ``arrived`` and return the daily target, with whether each row's station was computed anew."""
    refreshed = history.refresh(arrived).withColumn("station_refreshed", F.lit(True))
    daily = join_small(history.daily.read(), refreshed, [STATION], "left")
    return daily.withColumn("station_refreshed", F.coalesce("station_refreshed", F.lit(False)))
