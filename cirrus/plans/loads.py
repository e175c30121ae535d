"""Loading fresh summaries into existing targets: append, upsert merge and replace.

Most functions take the target as a :class:`~cirrus.sinks.targets.PartitionedTargetTable`,
load the summaries computed from ``observations`` and return the target after the load.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.calendar import normal_month_label
from cirrus.operators import weather
from cirrus.operators.joins import join_small
from cirrus.operators.quality import daily_rules, group_verdicts
from cirrus.plans.jobs import stage, stage_once
from cirrus.plans.quality import judged_readings, violations
from cirrus.plans.targets import MONTHLY_BARE_SCHEMA, MONTHLY_PARTITIONS, WeatherTargets
from cirrus.runtime import run_folder
from cirrus.schema import DAILY_COLUMNS
from cirrus.sinks.targets import PartitionedTargetTable, TargetTable
from cirrus.sinks.versions import VersionedFolder
from cirrus.sources.csv import read_station_csv
from cirrus.sources.tables import read_table

def _daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_table(weather.clean_readings(read_table(spark, data_dir, "observations")))


def _monthly_rows(spark: SparkSession, data_dir: str, layout: str = "label") -> DataFrame:
    return weather.monthly_table(weather.clean_readings(read_table(spark, data_dir, "observations")), layout)


def append_daily(spark: SparkSession, data_dir: str, target: TargetTable) -> DataFrame:
    """Append the daily rows with ids after the target's highest id and the run time."""
    target.append_with_ids(_daily_rows(spark, data_dir), ["station_code", "formatted_date"], "loaded_at")
    return target.read()


def merge_daily(spark: SparkSession, data_dir: str, target: TargetTable) -> DataFrame:
    """Upsert the daily rows on (station_code, formatted_date)."""
    target.merge(
        _daily_rows(spark, data_dir),
        ["station_code", "formatted_date"],
        ["station_code", "formatted_date"],
        "loaded_at",
    )
    return target.read()


def merge_monthly(spark: SparkSession, data_dir: str, target: TargetTable) -> DataFrame:
    """Upsert the monthly rows on (station_code, month), labels compared as text."""
    target.merge(_monthly_rows(spark, data_dir), ["station_code", "month"], ["station_code", "month"], "loaded_at")
    return target.read()


def replace_monthly(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Drop the monthly target at ``path`` and recreate it with the year-and-month rows.

    The new rows are computed inside the committing write, so a failure leaves the
    earlier target as it was.
    """
    target = monthly_parts_target(spark, path)
    target.replace(_monthly_rows(spark, data_dir, "bare"))
    return target.read()


def monthly_parts_target(spark: SparkSession, path: str) -> PartitionedTargetTable:
    """The monthly target in year-and-month layout, without ids, at ``path``, by year."""
    return PartitionedTargetTable(spark, path, MONTHLY_BARE_SCHEMA, MONTHLY_PARTITIONS["bare"], id_column=None)


def merge_monthly_parts(spark: SparkSession, data_dir: str, target: PartitionedTargetTable) -> DataFrame:
    """Upsert the year-and-month rows on (station_code, year, month).

    A month that is there and computed anew takes all its values from the new row.
    """
    target.merge(_monthly_rows(spark, data_dir, "bare"), ["station_code", "year", "month"])
    return target.read()


def load_passing_stations(
    spark: SparkSession,
    readings: DataFrame,
    targets: WeatherTargets,
    root: str,
    run: str | None = None,
) -> DataFrame:
    """Clean and summarise all stations; load those whose daily rows pass every check.

    Each station is judged by itself, before anything is loaded. Daily and monthly rows of the
    passing ones are appended in one commit, with continuing ids; the daily rows of the others
    go to a quarantine folder. Returns the verdicts: station_code, daily_rows, passed and
    failed_check, the first check that a station failed.

    With a ``run`` name the load happens once: after a stop the same name completes it, and
    after that it adds nothing. It goes on from the stages under ``root`` that were committed
    before the stop, so it loads the readings that it was first given.
    """
    stages = f"{root}/runs/{quote(run, safe='')}" if run is not None else f"{root}/runs/{uuid.uuid4().hex}"
    cleaned = stage_once(spark, stages, "cleaned", lambda: weather.clean_readings(readings))
    daily = stage_once(spark, stages, "daily", lambda: weather.daily_table(cleaned))
    monthly = stage_once(spark, stages, "monthly", lambda: weather.monthly_table(cleaned, "label"))
    verdicts = stage_once(
        spark, stages, "verdicts", lambda: group_verdicts(daily, daily_rules(DAILY_COLUMNS), ["station_code"], "daily_rows")
    )
    flags = verdicts.select("station_code", "passed")
    days = join_small(daily, flags, ["station_code"], "inner")
    months = join_small(monthly, flags, ["station_code"], "inner")
    targets.append(days.where("passed"), months.where("passed"), run)
    VersionedFolder(spark, f"{root}/quarantine_daily").replace(days.where(~F.col("passed")).drop("passed"))
    return verdicts


def station_gated_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate the daily rows per station, load passing stations and return the verdicts."""
    root = root or run_folder(spark, "per_station_gate")
    return load_passing_stations(spark, read_table(spark, data_dir, "observations"), WeatherTargets(spark, root), root)


def load_station_csv(spark: SparkSession, csv_path: str, root: str | None = None, run: str | None = None) -> WeatherTargets:
    """The main job over headered CSV files of many stations.

    The files have the columns obs_id and station_code beside those of weather CSV files. Each
    station is one series that passes or fails as a whole, see :func:`load_passing_stations`.
    """
    root = root or run_folder(spark, "load_station_csv")
    targets = WeatherTargets(spark, root)
    load_passing_stations(spark, read_station_csv(spark, csv_path), targets, root, run)
    return targets


def loaded_rows(targets: WeatherTargets) -> DataFrame:
    """Rows of both targets side by side: target, id, station_code, period and mean temperature."""
    daily = targets.daily.read().select(F.lit("daily").alias("target"), "id", "station_code", F.col("formatted_date").cast("string").alias("period"), "avg_temperature_c")
    return daily.unionByName(
        targets.monthly.read().select(F.lit("monthly").alias("target"), "id", "station_code", F.col("month").alias("period"), "avg_temperature_c")
    )


def _repaired(rows: DataFrame, period: Column) -> DataFrame:
    """``rows`` with ``_period`` and what a repair does to each: ``removed`` or nothing."""
    placed = rows.withColumn("_period", period)
    last = placed.groupBy("station_code", "_period").agg(F.max(F.struct("loaded_at", "id")).alias("_last"))
    last = last.select(F.col("station_code").alias("_station"), F.col("_period").alias("_key"), "_last")
    same = F.col("station_code").eqNullSafe(F.col("_station")) & F.col("_period").eqNullSafe(F.col("_key"))
    older = ~F.struct("loaded_at", "id").eqNullSafe(F.col("_last"))
    return placed.join(last, same).withColumn("_removed", older).select(*rows.columns, "_period", "_removed")


def repair_targets(spark: SparkSession, targets: WeatherTargets, root: str | None = None) -> DataFrame:
    """Undo what repeated appends left in both targets, in one commit, and return the log.

    Month labels such as ``2013.0-4.0`` become ``2013-04``. Of rows for the same station and
    day, or station and month, the last load stays, and of equal load times the highest id.
    The log has one row per row removed or relabelled: target, id, station_code, period, action.
    Only partitions with such rows are rewritten, and a repeated repair finds nothing. Ids of
    removed rows are not given again.
    """
    folder = root or run_folder(spark, "repair")
    repairs = {
        "daily": (targets.daily, "formatted_date", F.col("formatted_date").cast("string")),
        "monthly": (targets.monthly, "month", normal_month_label("month")),
    }
    changes, logs = {}, []
    for name, (table, column, period) in repairs.items():
        judged = _repaired(table.read(), period)
        relabelled = F.col("_period") != F.col(column).cast("string")
        action = F.when(F.col("_removed"), "removed").when(relabelled, "relabelled").alias("action")
        log = judged.select(F.lit(name).alias("target"), "id", "station_code", F.col("_period").alias("period"), action, column)
        log = log.where("action IS NOT NULL")
        log = stage(spark, folder, f"{name}_repairs", log)
        parts, current = table.touched(log)
        logs.append(log.drop(column))
        if parts:
            kept = _repaired(current, period).where(~F.col("_removed"))
            fixed = kept if name == "daily" else kept.withColumn(column, F.col("_period"))
            changes[table.name] = table.rewritten(parts, fixed)
    if changes:
        targets.manifest.commit(changes)
    return logs[0].unionByName(logs[1])


MONTHS_AND_DAYS_SQL = r"""
WITH days AS (
  SELECT station_code, year(formatted_date) AS year, month(formatted_date) AS month,
         count(DISTINCT formatted_date) AS days, count(*) AS daily_rows, avg(avg_temperature_c) AS daily_avg_temperature_c
  FROM daily_weather GROUP BY ALL
), labels AS (
  SELECT station_code, avg_temperature_c, regexp_extract(month, '^(\\d{4})(?:-\\d{2}|\\.0-\\d{1,2}\\.0)$', 1) AS y,
         regexp_extract(month, '^\\d{4}(?:\\.0)?-(\\d{1,2})(?:\\.0)?$', 1) AS m
  FROM monthly_weather
), months AS (
  SELECT station_code, CAST(y AS int) AS year, CAST(m AS int) AS month,
         count(*) AS monthly_rows, avg(avg_temperature_c) AS monthly_avg_temperature_c
  FROM labels WHERE y <> '' GROUP BY ALL
)
SELECT station_code, year, month, coalesce(days, 0) AS days, coalesce(daily_rows, 0) AS daily_rows,
       coalesce(monthly_rows, 0) AS monthly_rows, daily_avg_temperature_c, monthly_avg_temperature_c
FROM days FULL JOIN months USING (station_code, year, month)"""


def publish_and_reconcile(spark: SparkSession, data_dir: str, targets: WeatherTargets) -> DataFrame:
    """Merge fresh summaries into both targets, publish them for SQL, and compare months with their days.

    The comparison is a query over the published names ``daily_weather`` and ``monthly_weather``,
    which go on to follow later loads.
    """
    merge_daily(spark, data_dir, targets.daily)
    merge_monthly(spark, data_dir, targets.monthly)
    targets.publish()
    return spark.sql(MONTHS_AND_DAYS_SQL)


def quarantine_and_pass(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write readings that break a rule to a quarantine table and pass the rest on.

    The readings passed on (those with no reason, unchanged) are committed as a stage
    next to the quarantine; the quarantine table is returned.
    """
    root = root or run_folder(spark, "quarantine")
    obs = read_table(spark, data_dir, "observations")
    judged = judged_readings(obs, read_table(spark, data_dir, "stations"))
    folder = VersionedFolder(spark, f"{root}/quarantine")
    folder.replace(violations(judged))
    VersionedFolder(spark, f"{root}/passed").replace(judged.where(F.size("_reasons") == 0).select(*obs.columns))
    return folder.read()
