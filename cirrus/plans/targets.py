"""The two tables every weather job loads, ``daily_weather`` and ``monthly_weather``.

Both belong to one manifest, so a load of daily and monthly rows is one commit: readers
see both or neither, and a run that was stopped between the two starts over without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.schema import DAILY_SCHEMA, MONTHLY_LABEL_SCHEMA
from cirrus.sinks.manifest import Manifest
from cirrus.sinks.targets import PartitionedTargetTable

MONTHLY_BARE_SCHEMA = (
    "station_code string, year int, month int, temperature_c double, apparent_temperature_c double, "
    "humidity double, visibility_km double, pressure_millibars double, mode_precip_type string"
)
MONTHLY_PARTS_SCHEMA = (
    "station_code string, year int, month int, avg_temperature_c double, avg_apparent_temperature_c double, "
    "avg_humidity double, avg_visibility_km double, avg_pressure_millibars double, mode_precip_type string"
)
MONTHLY_SCHEMAS = {"label": MONTHLY_LABEL_SCHEMA, "bare": MONTHLY_BARE_SCHEMA, "parts": MONTHLY_PARTS_SCHEMA}

# Partitions: the calendar month of a daily row, and the year of a monthly one (in the label
# layout its first four characters, also for stored labels such as 2013.0-4.0).
DAILY_PARTITION = "date_format(formatted_date, 'yyyy-MM')"
MONTHLY_PARTITIONS = {"label": "substring(month, 1, 4)", "bare": "cast(year AS string)", "parts": "cast(year AS string)"}


class WeatherTargets:
    """The daily and monthly targets under ``root``.

    ``ids`` adds running ids, ``load_times`` the column ``loaded_at``; ``layout`` is that of the
    monthly rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: str = "label", ids: bool = True, load_times: bool = False
    ):
        root = root.rstrip("/")
        self.manifest = Manifest(spark, f"{root}/_manifest")
        self.loaded_at = "loaded_at" if load_times else None
        self.month_order = ["station_code", "month"] if layout == "label" else ["station_code", "year", "month"]

        def table(name: str, schema: str, partition: str) -> PartitionedTargetTable:
            columns = ("id bigint, " if ids else "") + schema + (", loaded_at timestamp_ntz" if load_times else "")
            return PartitionedTargetTable(spark, f"{root}/{name}", columns, partition, "id" if ids else None, self.manifest)

        self.daily = table("daily_weather", DAILY_SCHEMA, DAILY_PARTITION)
        self.monthly = table("monthly_weather", MONTHLY_SCHEMAS[layout], MONTHLY_PARTITIONS[layout])

    def append(self, daily: DataFrame, monthly: DataFrame, run: str | None = None) -> bool:
        """Append both sets of rows with continuing ids in one commit.

        A ``run`` that was committed before adds nothing; returns whether rows were added.
        """
        if run is not None and self.manifest.has_run(run):
            return False
        days = self.daily.numbered(daily, ["station_code", "formatted_date"], self.loaded_at)
        months = self.monthly.numbered(monthly, self.month_order, self.loaded_at)
        self.manifest.commit(
            {self.daily.name: self.daily.appended(days), self.monthly.name: self.monthly.appended(months)}, run
        )
        return True

    def replace(self, daily: DataFrame, monthly: DataFrame) -> None:
        """Make both sets of rows the whole content, in one commit."""
        self.manifest.commit(
            {self.daily.name: self.daily.replaced(daily), self.monthly.name: self.monthly.replaced(monthly)}
        )

    def publish(self) -> None:
        """Make both tables readable in SQL under their names; see :meth:`PartitionedTargetTable.publish`."""
        for table in (self.daily, self.monthly):
            table.publish(table.name)
